"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lotwise.llm import jaccard, queries, sql
from lotwise.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_connected_components,
    make_documents_df,
    random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support.comparing import assert_same_rows, rows_of, collect_sorted_tuples


def shingles(text: str | None, n: int) -> frozenset:
    words = [word.encode().lower() for word in words_of(text)]
    return frozenset(
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    )


def links(shingle_sets: list[frozenset], percent: int) -> list[tuple]:
    pair_sizes = (
        (i, j, len(a & b), len(a | b))
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and b
    )
    return [
        (i, j, overlap, union)
        for i, j, overlap, union in pair_sizes
        if 100 * overlap >= percent * union
    ]


@pytest.fixture
def families(monkeypatch) -> list[str | None]:
    """Generate clusters of slightly edited texts with many pairs near the threshold, and force tiny blocks and tiles."""
    monkeypatch.setattr(jaccard, "_BLOCK_ENTRIES", 150)
    monkeypatch.setattr(jaccard, "_VISITOR_ENTRIES", 1000)
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "ärger",
        "Ärger",
        "a b",
        "b a",
        "la " * 50,
        "la " * 9,
    ]
    common_prefix = random_words(rng, 25)
    for num_variants in (120, *[12] * 15):
        cluster = [common_prefix + random_words(rng, rng.randrange(70))]
        for _ in range(num_variants):
            words = rng.choice(cluster).copy()
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(4)] = random_words(rng, rng.randrange(4), 3)
            cluster.append(words)
        texts += map(" ".join, cluster)
    return rng.sample(texts, len(texts))


def test_sample_corpus_matches_reference_sql(spark, sample_dir, corpus):
    assert_same_rows(
        rows_of(queries.near_duplicates(spark, sample_dir)),
        corpus(sql.load_statement("near_duplicates")),
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4, 85), SimilarityConfig(2, 60)]
)
def test_groups_match_brute_force(spark, families, similarity):
    shingle_sets = [shingles(text, similarity.n) for text in families]
    component_ids = reference_connected_components(
        range(len(shingle_sets)),
        (edge[:2] for edge in links(shingle_sets, similarity.percent)),
    )
    actual = collect_sorted_tuples(
        near_duplicate_groups(make_documents_df(spark, enumerate(families)), similarity)
    )
    assert actual == [
        (doc_id, len(shingle_set), component_ids[doc_id])
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]


def test_similar_pairs_returns_all_edges_between_distinct_shingle_sets(spark, families):
    shingle_sets = [shingles(text, 5) for text in families]
    expected = [
        edge
        for edge in links(shingle_sets, 80)
        if {shingle_sets.index(shingle_sets[doc_id]) for doc_id in edge[:2]}
        <= set(edge[:2])
    ]
    assert (
        collect_sorted_tuples(
            similar_pairs(make_documents_df(spark, enumerate(families)))
        )
        == expected
    )


def test_large_cluster_needs_few_block_probes_per_document(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_BLOCK_ENTRIES", 2000)
    probe_counts = []
    original_multiply = jaccard._IncidenceMatrix.multiply

    def multiply_spy(matrix, probes_df):
        probe_counts.append(probes_df.select("node", "block").distinct().count())
        return original_multiply(matrix, probes_df)

    monkeypatch.setattr(jaccard._IncidenceMatrix, "multiply", multiply_spy)
    words = random_words(random.Random(2), 150)
    texts = (
        " ".join([*words[: doc_id % 150], str(doc_id), *words[doc_id % 150 + 1 :]])
        for doc_id in range(2000)
    )
    groups_df = near_duplicate_groups(make_documents_df(spark, enumerate(texts)))
    assert collect_sorted_tuples(groups_df.groupBy("component_id").count()) == [
        (0, 2000)
    ]
    assert sum(probe_counts) < 5 * 2000


def test_tile_does_not_scan_columns_shared_by_whole_cluster(monkeypatch):
    scan_sizes, original_ranges = [], jaccard.ranges

    def ranges_spy(starts, lengths):
        scan_sizes.append(lengths.sum())
        return original_ranges(starts, lengths)

    monkeypatch.setattr(jaccard, "ranges", ranges_spy)
    rng = random.Random(5)
    shingle_sets = [
        frozenset(rng.sample(range(-100, 100), 188) + rng.sample(range(100, 9000), 5))
        for _ in range(200)
    ]
    rows = [
        {"node": node_id, "size": len(shingle_set), "grams": sorted(shingle_set)}
        for node_id, shingle_set in enumerate(shingle_sets)
    ]
    tile = pa.Table.from_pylist(
        [row | {"visiting": is_probe} for row in rows for is_probe in (False, True)]
    )
    edges = np.concatenate(
        list(jaccard._find_tile_edges(tile, 85, spanning=False))
    ).tolist()
    assert (
        [tuple(edge) for edge in edges if edge[0] < edge[1]]
        == links(shingle_sets, 85)
        != []
    )
    assert max(scan_sizes) < 30


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    long_words = random_words(random.Random(3), 100_000)
    short_words = random_words(random.Random(4), 24)
    kept_rows = [
        (1, "same"),
        (2, None),
        (2, None),
        (3, ""),
        (4, " "),
        (None, "alone"),
        (5, " ".join(long_words)),
    ]
    # Document 8 has 16 of document 7's 20 shingles, which is exactly the threshold.
    kept_rows = [*kept_rows, (7, " ".join(short_words))]
    duplicate_rows = [(8, " ".join(short_words[:20]))]
    duplicate_rows += [(1, "same"), (None, "SAME"), (6, " ".join(long_words[5000:]))]
    result_df = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, kept_rows + duplicate_rows))
    )
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        with_conflicting_columns(make_documents_df(spark, kept_rows))
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_sorted_tuples(near_duplicate_groups(make_documents_df(spark, []))) == []
    )
