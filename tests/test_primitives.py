"""Tests for the generic primitives on worst-case inputs: hot keys, long chains and heavily overlapping intervals."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from lotwise.primitives import graphs, intervals, ordered, paths, tables
from lotwise.primitives.ordered import (
    OrderedGroups,
    running_last,
    materialize_prefix_sums,
    running_min,
    running_sum,
)
from lotwise.primitives.similarity import find_similar_sets
from lotwise.sources.locations import Location
from lotwise.sources.scratch import (
    materialize,
    materialize_counted,
    new_scratch_path,
    materialize_and_clean_up,
)
from tests.support.comparing import collect_sorted_tuples

LARGE_INT = 2**62


def make_df(spark, rows, schema):
    return materialize(spark.createDataFrame(list(rows), schema))


def make_edges_df(spark, pairs):
    return make_df(spark, pairs, "src long, dst long")


def test_running_aggregates_match_when_hot_keys_are_split(spark, configure):
    df = spark.range(600).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key",
        "IF(id % 100 < 5, hash(id) % 50, NULL) AS value",
    )

    def compute_aggregates(expect_hot: bool):
        groups = OrderedGroups(["key"], df)
        assert groups.hot == expect_hot
        return collect_sorted_tuples(
            groups.preceding(
                df,
                ["id"],
                sum=running_sum("value"),
                low=running_min("value"),
                last=running_last("value"),
            )
        )

    expected = compute_aggregates(expect_hot=False)
    configure({"spark.lotwise.rowsPerTask": 50})
    assert compute_aggregates(expect_hot=True) == expected


@pytest.mark.usefixtures("tiny_tasks")
def test_near_median_keeps_only_middle_values_for_hot_keys(spark):
    df = spark.range(201).selectExpr("id", "id % 2 AS key", "double(id) AS value")
    middle_df = OrderedGroups(["key"], df).near_median(df, "value", "id", "middle")
    assert collect_sorted_tuples(
        middle_df.groupBy("key").agg(F.count("middle"), F.median("middle"))
    ) == [(0, 1, 100), (1, 2, 100)]


def test_lookup_against_aggregated_table_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    skewed_df = spark.range(0, 80_000, 1, 16).selectExpr(
        "IF(id % 4 = 0, id, 1) AS key", "xxhash64(id) AS load"
    )
    joined_df = tables.lookup(
        skewed_df, skewed_df.groupBy("key").count(), "key", "left"
    )
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("count").alias("rows"), F.max("load"))
        .collect()
    )
    assert sum(partition.rows for partition in partition_stats) == 80_000
    assert max(partition.rows for partition in partition_stats) < 10_000


def test_prefix_sums_accumulate_across_partitions(spark):
    prefix_sums_df = materialize_prefix_sums(
        spark.range(100), ["id"], place=F.lit(1), sum=F.expr("nullif(id, 0)")
    )
    assert collect_sorted_tuples(prefix_sums_df) == [
        (key, key, sum(range(key))) for key in range(100)
    ]


def test_prefix_sums_of_constant_use_single_shuffle(spark, monkeypatch):
    plans = []
    original_materialize = ordered.materialize

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df)

    monkeypatch.setattr(ordered, "materialize", materialize_spy)
    unsorted_df = spark.range(101).selectExpr("id * 37 % 101 AS id")
    assert collect_sorted_tuples(
        materialize_prefix_sums(unsorted_df, ["id"], place=2)
    ) == [(key, 2 * key) for key in range(101)]
    assert [plan.count("Exchange") for plan in plans] == [1]


def test_materialized_result_is_readable_after_scratch_cleanup(spark):
    scratch_paths = []

    def compute():
        scratch_paths.append(new_scratch_path(spark))
        spark.range(3).write.parquet(scratch_paths[0])
        return spark.read.parquet(scratch_paths[0])

    assert collect_sorted_tuples(materialize_and_clean_up(spark, compute)) == [
        (0,),
        (1,),
        (2,),
    ]
    assert not Location(spark, scratch_paths[0]).exists()


@pytest.mark.parametrize("limit", [0, 100])
def test_semi_join_matches_with_and_without_broadcast(spark, monkeypatch, limit):
    monkeypatch.setattr(tables, "_BROADCAST_KEYS", limit)
    keys_df = spark.range(20).selectExpr("id % 2 * 7 AS id")
    assert collect_sorted_tuples(
        tables.semi_join_large_table(spark.range(10), keys_df, "id")
    ) == [(0,), (7,)]


def test_update_preserves_other_columns_and_column_order(spark):
    target_df = spark.createDataFrame(
        [("x", 1, 10), ("y", 2, 20)], "`odd.name` string, key long, value long"
    )
    updates_df = make_df(
        spark,
        [(1, 11, True), (2, None, None), (3, 30, True)],
        "key long, value long, new boolean",
    )
    assert collect_sorted_tuples(tables.update(target_df, updates_df, "key")) == [
        ("x", 1, 11, True),
        ("y", 2, 20, None),
    ]


def test_repeat_rows_distributes_copies_across_partitions(spark):
    copies_df = tables.repeat_rows(
        spark.range(2).selectExpr("id", "id * 50000 AS times"), ["id"], "times", "copy"
    )
    summary_df = copies_df.withColumn("task", F.spark_partition_id()).selectExpr(
        "count(*)", "count(DISTINCT copy)", "max(copy)", "count(DISTINCT task) > 3"
    )
    assert collect_sorted_tuples(summary_df) == [(50_000, 50_000, 49_999, True)]


def test_overlap_cells_compactly_encode_each_overlap_once(spark):
    intervals_df = spark.range(300).selectExpr(
        "0 AS key", "id", "id % 40 AS date_from", "id % 40 + 1 + id % 50 AS date_to"
    )
    cells_df = materialize(
        intervals.build_overlap_cells(
            intervals_df, OrderedGroups(["key"], intervals_df), "id"
        )
    )
    ranges_df, starts_df = [
        cells_df.where(cells_df.side == side).select("level", "cell", "id")
        for side in (True, False)
    ]
    pairs_df = ranges_df.join(
        starts_df.withColumnRenamed("id", "other"), ["level", "cell"]
    )
    spans = collect_sorted_tuples(intervals_df, "id", "date_from", "date_to")
    expected = [
        (a[0], b[0])
        for a, b in combinations(spans, 2)
        if max(a[1], b[1]) < min(a[2], b[2])
    ]
    assert (
        collect_sorted_tuples(
            pairs_df.selectExpr("least(id, other)", "greatest(id, other)")
        )
        == expected
    )
    assert cells_df.count() < len(expected) / 5


def test_path_searches_converge_in_few_iterations_on_long_chain_of_random_ids(
    spark, monkeypatch
):
    materialize_calls = []
    monkeypatch.setattr(
        paths,
        "materialize_counted",
        lambda *args: materialize_calls.append(1) or materialize_counted(*args),
    )
    nodes = [LARGE_INT + key for key in random.Random(1).sample(range(3000), 3000)]
    edges_df = make_edges_df(spark, pairwise(nodes))
    longest_df = paths.find_longest_paths(edges_df.withColumn("weight", F.lit(0.5)))
    assert collect_sorted_tuples(longest_df) == sorted(
        (node, links, links / 2) for links, node in enumerate(reversed(nodes)) if links
    )
    # Both searches materialize two tables per iteration.
    assert len(materialize_calls) <= 2 * 14
    materialize_calls.clear()
    nearest_df = paths.find_nearest_sources(
        edges_df, make_df(spark, [(nodes[0],)], "node long")
    )
    assert collect_sorted_tuples(nearest_df) == sorted(
        (node, hops, nodes[0]) for hops, node in enumerate(nodes)
    )
    assert len(materialize_calls) <= 2 * 18


def test_longest_paths_handle_hubs_and_return_null_for_cycles(spark):
    hub_edges = [(0, leaf) for leaf in range(100, 130)]
    edges_df = make_edges_df(
        spark, [*hub_edges, *pairwise(range(14)), (50, 51), (51, 50), (52, 50), (52, 0)]
    )
    actual = collect_sorted_tuples(
        paths.find_longest_paths(edges_df.withColumn("weight", F.lit(1.0))),
        "node",
        "links",
    )
    assert actual == [
        *((node, 13 - node) for node in range(13)),
        (50, None),
        (51, None),
        (52, None),
    ]


def test_connected_components_of_long_chain_and_star(spark):
    chain = random.Random(2).sample(range(500), 500)
    edges_df = make_edges_df(
        spark, [*pairwise(chain), *((1999, leaf) for leaf in range(1000, 1999))]
    )
    expected = [(node, 0) for node in range(500)] + [
        (node, 1000) for node in range(1000, 2000)
    ]
    assert collect_sorted_tuples(graphs.connected_components(edges_df)) == expected


def test_cycle_detection_excludes_nodes_between_cycles(spark):
    edges_df = make_edges_df(
        spark,
        [
            (5, 6),
            (6, 5),
            (6, 1),
            (1, 7),
            (7, 8),
            (8, 9),
            (9, 7),
            (9, 2),
            (2, 2),
            (2, 0),
        ],
    )
    assert collect_sorted_tuples(graphs.cycles(edges_df)) == [
        (2, 2),
        (5, 5),
        (6, 5),
        (7, 7),
        (8, 7),
        (9, 7),
    ]


def test_find_roots_handles_deep_chains_and_cycles(spark):
    edges_df = make_edges_df(
        spark,
        [*pairwise(range(300, -1, -1)), (900, 900), (901, 902), (902, 901), (903, 901)],
    )
    rootless_rows = [(node, None, None) for node in range(900, 904)]
    assert (
        collect_sorted_tuples(graphs.find_roots(edges_df))
        == [(node, 0, node) for node in range(1, 301)] + rootless_rows
    )


@pytest.mark.parametrize("threshold", [Fraction(3, 5), Fraction(1, 3)])
def test_similar_sets_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(3)
    sets = [{0, *rng.sample(range(14), rng.randint(2, 8))} for _ in range(150)] + [
        {1, 2, 3}
    ] * 20
    similar_df = find_similar_sets(
        make_df(spark, enumerate(map(sorted, sets)), "id long, items array<long>"),
        threshold,
    )
    assert collect_sorted_tuples(similar_df, "id_a", "id_b", "shared") == [
        (i, j, len(a & b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if len(a & b) >= threshold * len(a | b)
    ]
