"""Tests for fingerprints: parity with a naive sliding-window reference, and similarity scores."""

import math
import random
from base64 import b64encode
from collections import Counter
from itertools import batched

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotwise.llm import fingerprints as fp
from lotwise.llm.batches import hash_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    with_conflicting_columns,
)
from tests.support.comparing import collect_sorted_tuples

HALVES_SWAPPED = -1


def entropy(window: bytes) -> int:
    probabilities = (count / len(window) for count in Counter(window).values())
    return sum(round(-p * math.log2(p) * fp.ENTROPY_UNIT) for p in probabilities)


def reference_fingerprint(text: str | None) -> str:
    data = bytes(fp.WINDOW // 2) + (text or "").encode() + bytes(fp.WINDOW // 2)
    rarity = [
        abs(entropy(data[pos : pos + fp.WINDOW]) - fp.TYPICAL_ENTROPY)
        for pos in range(len(data) - fp.WINDOW + 1)
    ]
    windows = (
        range(max(pos, 0), min(pos + fp.POPULARITY_WINDOW, len(rarity)))
        for pos in range(1 - fp.POPULARITY_WINDOW, len(rarity))
    )
    votes = Counter(max(window, key=rarity.__getitem__) for window in windows)
    starts = np.array(
        sorted(pos for pos, count in votes.items() if count >= fp.MIN_VOTES)
    )
    bloom_filters = b""
    for features in batched(
        hash_spans(np.frombuffer(data, np.uint8), starts, starts + fp.WINDOW).tolist(),
        160,
    ):
        bits = {
            feature >> 11 * hash_index & 2047
            for feature in features
            for hash_index in range(fp.BITS_PER_FEATURE)
        }
        bloom_filters += sum(1 << 2047 - bit for bit in bits).to_bytes(256)
    return b64encode(bloom_filters).decode()


def test_fingerprint_matches_reference_and_depends_only_on_text(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 5000,
        *(" ".join(random_words(rng, count)) for count in (*range(1, 30), 20_000)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts + texts[:12]])
    )
    actual = collect_sorted_tuples(docs.select("text", fp.fingerprint("text")))
    assert len(actual) == len(texts) + 12
    assert set(actual) == {(text, reference_fingerprint(text)) for text in texts}


@pytest.mark.parametrize("length", [200, 20_000])
def test_similarity_tracks_text_overlap_regardless_of_position(spark, length):
    rng = random.Random(length)
    words = random_words(rng, length)
    variants = {
        percent: (words[: length * percent // 100] + random_words(rng, length))[:length]
        for percent in (0, 25, 50, 75, 100)
    }
    variants[HALVES_SWAPPED] = words[length // 2 :] + words[: length // 2]
    pairs = [
        (percent, " ".join(words), " ".join(variant))
        for percent, variant in variants.items()
    ]
    left = fp.fingerprint("text")
    right = fp.fingerprint("other")
    scores = make_documents_df(spark, pairs, "other").select(
        "doc_id",
        fp.fingerprint_similarity(left, right),
        fp.fingerprint_similarity(right, left),
    )
    for percent, score, reverse_score in collect_sorted_tuples(
        scores.toDF("percent", "score", "mirrored")
    ):
        assert score == reverse_score
        if percent == HALVES_SWAPPED:
            assert score > 0.5
        else:
            assert score == pytest.approx(percent / 100, abs=0.1 * (percent < 100))


def test_null_fingerprint_has_zero_similarity(spark):
    docs = make_documents_df(spark, [(1, None)])
    assert collect_sorted_tuples(
        docs.select(fp.fingerprint_similarity(fp.fingerprint("text"), F.col("text")))
    ) == [(0,)]
    assert (
        collect_sorted_tuples(
            make_documents_df(spark, []).select(fp.fingerprint("text"))
        )
        == []
    )
