"""Tests for packed n-grams against brute-force enumeration."""

import random
from collections import defaultdict

import pytest

from lotwise.llm.packed_grams import PackedNgrams
from tests.llm.support import make_documents_df


def collect_packed_entries(
    spark, lines: dict[int, list[str]], n: int, lines_per_probe: int, num_shards: int
) -> list:
    """Collect the `bucket`, `gram` and `serial` of every entry across all shards."""
    docs_df = make_documents_df(
        spark, [(line_id, " ".join(words)) for line_id, words in lines.items()]
    )
    lines_df = docs_df.selectExpr(
        "doc_id serial", "size(split(text, ' ')) length", "text line"
    )
    packed = PackedNgrams(lines_df, n, lines_per_probe, num_shards)
    entries = []
    columns = [
        "bucket",
        f"{packed.gram('entry')} AS gram",
        f"{packed.serial('entry')} AS serial",
    ]
    for shard in range(num_shards):
        with packed.buckets(shard) as buckets_df:
            entries += (
                buckets_df.selectExpr("bucket", "explode(entries) AS entry")
                .selectExpr(*columns)
                .collect()
            )
    return entries


@pytest.mark.parametrize(("n", "shares"), [(1, 1), (4, 2)])
def test_each_occurrence_is_emitted_once_and_equal_ngrams_share_a_bucket(
    spark, n, shares
):
    rng = random.Random(n)
    lines = {
        (length % 3 << 33) + length: rng.choices("abcé", k=length)
        for length in range(1, 60)
    }
    expected = defaultdict(list)
    actual = defaultdict(list)
    for line_id, words in lines.items():
        padded = [""] * (n - 1) + words + [""] * (n - 1)
        for start in range(len(words) + n - 1):
            expected[tuple(padded[start : start + n])].append(line_id)
    for bucket, ngram, line_id in collect_packed_entries(
        spark, lines, n, 10**9, shares
    ):
        actual[bucket, ngram].append(line_id)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, expected.values())
    )


def test_ngram_shared_by_all_lines_does_not_skew_buckets(spark):
    lines = {line_id: ["same"] * 20 + [f"w{line_id}"] for line_id in range(400)}
    buckets = [entry.bucket for entry in collect_packed_entries(spark, lines, 2, 10, 1)]
    assert len(buckets) == 400 * 22
    assert max(map(buckets.count, set(buckets))) < len(buckets) / 4
