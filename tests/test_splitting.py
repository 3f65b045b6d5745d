"""Tests for order splitting against hand-computed results."""

from typing import NamedTuple

import pytest
from pyspark.sql import functions as F

from lotwise import read_snapshot
from lotwise.operators.records import apply_split
from lotwise.operators.routing import estimate_duration_for_quantities
from lotwise.operators.splitting import OrderSplitter
from lotwise.queries.lots import split_lots
from tests.support.comparing import collect_sorted_tuples


class SplitCase(NamedTuple):
    """A test order and its route. Each step is (cycle minutes, capacity, setup minutes, efficiency)."""

    budget: float
    steps: list[tuple]
    bom_qty: float
    qty: float
    stored_minutes: float
    expected: list[float] | str


SIMPLE_ROUTE = [(10, 1, 0, 100)]
CASES = {
    "remainder last": SplitCase(60, SIMPLE_ROUTE, 1, 20, 200, [6, 6, 6, 2]),
    "no remainder": SplitCase(60, SIMPLE_ROUTE, 1, 18, 180, [6, 6, 6]),
    "fractional remainder": SplitCase(60, SIMPLE_ROUTE, 1, 12.5, 130, [6, 6, 0.5]),
    "exactly the budget": SplitCase(60, SIMPLE_ROUTE, 1, 6, 60, "FITS"),
    "capacity": SplitCase(60, [(10, 4, 5, 100)], 1, 50, 135, [20, 20, 10]),
    "efficiency": SplitCase(60, [(10, 1, 0, 200)], 1, 30, 150, [12, 12, 6]),
    "two steps": SplitCase(
        120, [(4, 2, 2, 100), (6, 3, 0, 80)], 1, 70, 322, [24, 24, 22]
    ),
    "setup overruns the guess": SplitCase(
        60, [(10, 1, 5, 100)], 1, 20, 205, "SEED_TOO_LONG"
    ),
    "yield inflates the guess": SplitCase(
        60, SIMPLE_ROUTE, 10, 20, 200, "SEED_TOO_LONG"
    ),
    "one unit overruns": SplitCase(60, [(90, 1, 0, 100)], 1, 3, 270, "ZERO_LOT"),
    "stale minutes": SplitCase(60, SIMPLE_ROUTE, 1, 4, 100, "LOT_EXCEEDS_QTY"),
    "below one machine load": SplitCase(
        60, [(15, 0.75, 0, 200)], 1, 0.5, 100, "LOT_EXCEEDS_QTY"
    ),
    "no running time": SplitCase(60, [(0, 1, 90, 100)], 1, 5, 90, "BAD_ROUTING"),
    "exactly one lot": SplitCase(60, SIMPLE_ROUTE, 1, 6, 100, [6]),
    "far above the guess": SplitCase(60, [(10, 1e9, 0, 100)], 1, 7e9, 70, [6e9, 1e9]),
}
CASE_IDS = {name: key for key, name in enumerate(CASES)}
WITHOUT_BOM, CONFIRMED = 50, 51


@pytest.fixture(scope="module")
def folder(extract):
    tables = {
        name: []
        for name in (
            "company",
            "bom",
            "production",
            "bom_operation",
            "workcenter",
            "workorder",
        )
    }
    for key, (name, case) in enumerate(CASES.items()):
        ids = {"production_id": key, "company_id": key, "bom_id": key}
        tables["company"].append(ids | {"split_hours": case.budget / 60})
        tables["bom"].append(
            ids | {"qty": case.bom_qty, "components": [{"component_id": 9, "qty": 2.0}]}
        )
        tables["production"].append(
            ids | {"name": name, "qty": case.qty, "state": "draft"}
        )
        for step_no, (cycle, capacity, setup, efficiency) in enumerate(case.steps):
            step_ids = ids | dict.fromkeys(
                ("operation_id", "workcenter_id", "workorder_id"), 10 * key + step_no
            )
            workcenter_fields = {
                "capacity": capacity,
                "time_stop": setup,
                "time_efficiency": efficiency,
            }
            minutes = case.stored_minutes / len(case.steps)
            tables["bom_operation"].append(step_ids | {"time_cycle": cycle})
            tables["workcenter"].append(step_ids | workcenter_fields)
            tables["workorder"].append(
                step_ids
                | {"duration_expected": minutes, "plan_id": 1, "booking_id": 500 + key}
            )
    tables["production"] += [
        {"production_id": WITHOUT_BOM, "state": "draft"},
        {"production_id": CONFIRMED},
    ]
    return extract(**tables)


def test_split_lots_does_not_divide_by_zero_lot_size(spark, folder):
    lot_sizes_by_order = {
        CASE_IDS[name]: case.expected
        for name, case in CASES.items()
        if isinstance(case.expected, list)
    }
    expected = [
        (key, lot_no, qty)
        for key, sizes in lot_sizes_by_order.items()
        for lot_no, qty in enumerate(sizes)
    ]
    assert collect_sorted_tuples(split_lots(spark, folder)) == expected


def test_search_down_splits_selected_order_when_seed_lot_is_too_large(spark, folder):
    selection_df = spark.createDataFrame(
        [(CASE_IDS["setup overruns the guess"],)], "production_id long"
    )
    decisions_df = OrderSplitter(
        read_snapshot(spark, folder), selection_df, search_down=True
    ).judged
    assert collect_sorted_tuples(decisions_df, "verdict", "lots", "lot") == [
        ("SPLIT", 4, 5)
    ]


def test_lots_use_specified_plan_and_get_new_plan_otherwise(spark, folder):
    selection_df = spark.createDataFrame(
        [(0, 1), (0, None), (1, None), (2, 1)], "production_id long, plan_id long"
    )
    splitter = OrderSplitter(read_snapshot(spark, folder), selection_df)
    assert collect_sorted_tuples(
        splitter.lots.select("source_id", "plan_id").distinct()
    ) == [(0, 1), (1, 2), (2, 1)]
    assert collect_sorted_tuples(splitter.plans()) == [(2, 1)]


def test_apply_split_distributes_skewed_order_across_partitions(
    spark, folder, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1m",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
        }
    )
    lots_df = spark.range(0, 1_000_000, 1, 16).selectExpr(
        "id DIV 1000000 AS source_id",
        "id * 100 AS production_id",
        "id AS lot_no",
        "1D AS qty",
        "id = 0 AS split_done",
    )
    orders_df = apply_split(read_snapshot(spark, folder).production, lots_df)
    partition_stats = (
        orders_df.groupBy(F.spark_partition_id())
        .agg(F.count("parent_id").alias("lots"), F.max("name"))
        .collect()
    )
    assert sum(partition.lots for partition in partition_stats) == 999_999
    assert max(partition.lots for partition in partition_stats) < 300_000


def test_duration_is_estimated_independently_for_each_quantity(spark, folder):
    expected = [
        (CASE_IDS["capacity"], 4.0, 15),
        (CASE_IDS["capacity"], 4.0, 15),
        (CASE_IDS["capacity"], 4.5, 25),
    ]
    expected += [
        (CASE_IDS["two steps"], 6.0, 29),
        (WITHOUT_BOM, 9.0, 0),
        (999, 1.0, None),
    ]
    quantities_df = spark.createDataFrame(
        [row[:2] for row in expected], "production_id long, qty double"
    )
    assert (
        collect_sorted_tuples(
            estimate_duration_for_quantities(
                quantities_df, read_snapshot(spark, folder)
            )
        )
        == expected
    )
