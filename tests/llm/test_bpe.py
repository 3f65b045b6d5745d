"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import random
from hashlib import sha256

import numpy as np
import pytest
import tiktoken

from lotwise.llm import bpe, presets, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support.comparing import collect_sorted_tuples


@pytest.fixture(scope="module")
def vocabulary():
    return presets.load_bpe_vocabulary()


def to_tiktoken_encoding(vocabulary: bpe.Vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks(),
        special_tokens={},
    )


def test_sample_corpus_digests_match_tiktoken(spark, sample_dir, corpus, vocabulary):
    encode = to_tiktoken_encoding(vocabulary).encode_ordinary
    expected = []
    for doc in corpus(
        "SELECT doc_id, coalesce(text, '') AS text FROM documents ORDER BY doc_id"
    ):
        ids = np.array(encode(doc["text"]), "<u4")
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                sha256(ids).hexdigest(),
                sha256(doc["text"].encode()).hexdigest(),
            )
        )
    assert collect_sorted_tuples(queries.bpe_round_trip(spark, sample_dir)) == expected


def test_edge_cases_round_trip_with_small_blocks(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "_BLOCK_BYTES", 10)
    long_texts = [
        "a" * 255,
        "ab" * 100_000,
        " " * 3000 + "x",
        "東" * 2000,
        "word, " * 200_000,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *long_texts,
        "I'll say <|endoftext|> 12345 times  \n\n  don'T",
        "one",
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts])
    )
    encoded = bpe.encode(docs, vocabulary, keep=("text", "row", "doc_id"))
    actual = encoded.select(
        "text", "row", "token_ids", bpe.decode("token_ids", vocabulary)
    ).collect()
    encode = to_tiktoken_encoding(vocabulary).encode_ordinary
    assert len(actual) == len(texts)
    for text, passthrough_value, ids, decoded in actual:
        assert (passthrough_value, ids, decoded) == (
            "theirs",
            encode(text or ""),
            (text or "").encode(),
        )


def test_merges_match_tiktoken_with_ties_and_shuffled_ranks(spark):
    """In a shuffled vocabulary, a token may rank before its parts or be unreachable by any merge."""
    rng = random.Random(1)
    multibyte_tokens = sorted(
        {"".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(70)}
    )
    shuffled_vocab = bpe.Vocabulary(
        [
            *(bytes([byte]) for byte in range(256)),
            *rng.sample(multibyte_tokens, len(multibyte_tokens)),
        ]
    )
    texts = [
        "".join(rng.choices("abc", [5, 2, 1], k=rng.choice([*range(1, 40), 400])))
        for _ in range(400)
    ]
    texts += map(bytes.decode, multibyte_tokens)
    encoded = bpe.encode(make_documents_df(spark, enumerate(texts)), shuffled_vocab)
    assert collect_sorted_tuples(encoded) == list(
        enumerate(map(to_tiktoken_encoding(shuffled_vocab).encode_ordinary, texts))
    )


def test_unknown_ids_decode_to_empty_bytes(spark):
    ids = spark.createDataFrame(
        [([1, None, -1, 9, 0],), ([],), (None,)], "ids array<int>"
    )
    assert collect_sorted_tuples(
        ids.select(bpe.concat_pieces("ids", [b"\xff", b"\x00a"]))
    ) == [(b"",), (b"",), (b"\x00a\xff",)]


@pytest.mark.parametrize("texts", [[], [None], ["a b"]])
def test_encode_handles_tiny_inputs_and_reuses_shuffle_exchange(spark, capsys, texts):
    encoded = bpe.encode(
        make_documents_df(spark, enumerate(texts)),
        bpe.Vocabulary([bytes([byte]) for byte in range(256)]),
    )
    assert [row.token_ids for row in encoded.collect()] == [
        list((text or "").encode()) for text in texts
    ]
    encoded.explain()
    assert not any(texts) or "ReusedExchange [block" in capsys.readouterr().out
