"""Physical plan checks for regressions that would otherwise only show up on a cluster."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from lotwise.queries.catalog import QUERIES


@pytest.fixture
def plan_of(spark, messy_dir, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, messy_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "split_verdict",
        "candidate_workcenters",
        "free_intervals",
        "best_workcenter",
        "work_in_progress",
    ],
)
def test_searches_and_sweeps_avoid_python_udfs_cross_joins_and_single_partitions(
    plan_of, name
):
    plan = plan_of(name)
    for forbidden_node in (
        "EvalPython",
        "MapInArrow",
        "CartesianProduct",
        "NestedLoopJoin",
        "SinglePartition",
    ):
        assert forbidden_node not in plan


def test_plan_routes_avoids_python_udfs_and_cross_joins_in_every_pass(
    plan_of, monkeypatch
):
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain("formatted")
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    plans = plan_of("plan_routes")
    assert "aggregate(" in plans
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plans)


def test_no_broadcast_when_auto_broadcast_is_disabled(plan_of, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert "BroadcastExchange" not in plan_of("allocate_capacity")


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    lines = plan_of("unmerged_backlog").splitlines()
    assert any("PushedFilters" in line and "state,sale" in line for line in lines)
    assert not any("ReadSchema" in line and "note" in line for line in lines)


@pytest.mark.parametrize("name", ["first_slot", "split_lots"])
def test_filter_does_not_reevaluate_search_expression(plan_of, name):
    assert not any(
        line.startswith("Condition") and "lambdafunction" in line
        for line in plan_of(name).splitlines()
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("production_span", 5), ("split_verdict", 15), ("free_intervals", 1)],
)
def test_shuffle_count_stays_within_limit(plan_of, configure, name, shuffles):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert plan_of(name).count(") Exchange") <= shuffles
