"""Tests for the WordPiece automaton against brute-force greedy matching and the `tokenizers` library."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import WordPiece

from lotwise.llm import queries
from lotwise.llm.token_counts import WordPieces, count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
    words_of,
)
from tests.support.comparing import collect_sorted_tuples

pieces = st.sets(st.text("abé", min_size=1, max_size=5), max_size=12)


def brute_force_token_count(word: str, initial: set[str], continuing: set[str]) -> int:
    num_tokens = 0
    while word:
        matching_pieces = [
            piece
            for piece in (continuing if num_tokens else initial)
            if word.startswith(piece)
        ]
        if not matching_pieces:
            return 0
        word, num_tokens = word[max(map(len, matching_pieces)) :], num_tokens + 1
    return num_tokens


@settings(deadline=None, database=None, max_examples=500)
@given(initial=pieces, continuing=pieces, data=st.data())
def test_counts_match_brute_force_greedy_matching(initial, continuing, data):
    automaton = WordPieces(initial, continuing)
    parts_strategy = st.lists(
        st.sampled_from(["a", "b", *sorted(initial | continuing)]),
        min_size=1,
        max_size=5,
    )
    for word in data.draw(st.lists(parts_strategy.map("".join), max_size=10)):
        assert automaton.count(word) == brute_force_token_count(
            word, initial, continuing
        )


def test_sample_corpus_counts_match_tokenizers_library(spark, sample_dir, corpus):
    model = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    vocabulary = {
        model.id_to_piece(i): i
        for i in range(len(model))
        if not (model.is_byte(i) or model.is_control(i))
    }
    reference_tokenizer = WordPiece(
        vocabulary,
        unk_token="<unk>",
        continuing_subword_prefix="",
        max_input_chars_per_word=10**6,
    )
    expected = []
    for doc in corpus("FROM documents ORDER BY doc_id"):
        tokens = [
            token.value
            for word in words_of(doc["text"])
            for token in reference_tokenizer.tokenize(f"▁{word}")
        ]
        expected.append(
            (
                doc["doc_id"],
                len(words_of(doc["text"])),
                len(tokens),
                tokens.count("<unk>"),
            )
        )
    assert collect_sorted_tuples(queries.token_counts(spark, sample_dir)) == expected


def test_handles_edge_case_rows_and_million_character_word(spark, tmp_path):
    (tmp_path / "pieces.txt").write_text("a\non\n##e\n##a\n##aaab\n", encoding="utf-8")
    vocabulary = WordPieces.from_list(tmp_path / "pieces.txt")
    texts = [*EDGE_CASE_TEXTS, "one", "a" * 1_000_000 + "b aab"]
    counts_df = count_tokens(
        with_conflicting_columns(
            make_documents_df(spark, [(None, text) for text in texts])
        ),
        vocabulary,
    )
    actual = {
        text: counts
        for text, *counts in collect_sorted_tuples(
            counts_df, "text", "n_words", "n_tokens", "n_unknown", "key"
        )
    }
    expected = {text: [len(words_of(text))] * 3 for text in texts} | {
        "one": [1, 2, 0],
        texts[-1]: [2, 999_999, 1],
    }
    assert actual == {text: [*counts, "theirs"] for text, counts in expected.items()}
    assert counts_df.count() == len(texts)
    assert (
        collect_sorted_tuples(count_tokens(make_documents_df(spark, []), vocabulary))
        == []
    )
