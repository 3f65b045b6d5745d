"""Queries for splitting manufacturing orders into lots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import lots, records, routing
from lotwise.operators.splitting import OrderSplitter
from lotwise.plans.orders import run_split
from lotwise.primitives.tables import lookup
from lotwise.reports import lots as reports
from lotwise.sources.scratch import new_scratch_path
from lotwise.sources.snapshot import read_snapshot


def split_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each order's plant has splitting enabled, and its time budget per lot."""
    snapshot = read_snapshot(spark, data_dir)
    with_policy = lots.with_split_policy(snapshot.production, snapshot.company)
    return with_policy.select("production_id", "split_enabled", "budget_minutes")


def split_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manufacturing orders that are eligible for splitting."""
    snapshot = read_snapshot(spark, data_dir)
    return lots.filter_split_eligible(snapshot.production, snapshot.company).select(
        "production_id", "name", "qty"
    )


def seed_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's initial lot size estimate and the actual duration of a lot of that size."""
    sized_orders = lots.with_initial_lot_size(
        lots.build_sizing_inputs(read_snapshot(spark, data_dir))
    )
    return sized_orders.select(
        "production_id", "seed", lots.lot_minutes("seed").alias("seed_minutes")
    )


def max_lot_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest lot size within budget for each order with a BOM, searching up from the initial estimate."""
    orders = lots.build_sizing_inputs(read_snapshot(spark, data_dir)).where(
        "bom_qty IS NOT NULL"
    )
    return lots.with_max_lot_size(orders).select(
        "production_id", "budget_minutes", "unit_minutes", "seed", "lot"
    )


def split_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's split eligibility and split decision, including the reason if it cannot be split."""
    decisions = lots.split_verdict(
        lots.build_sizing_inputs(read_snapshot(spark, data_dir))
    )
    return decisions.select(
        "production_id", lots.is_split_eligible().alias("eligible"), "verdict"
    )


def split_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lots each oversized order would be split into, ignoring its state and its plant's split setting."""
    decisions = lots.split_verdict(
        lots.build_sizing_inputs(read_snapshot(spark, data_dir))
    )
    return lots.split_lots(
        decisions.where(lots.should_split()), ["production_id"]
    ).select("production_id", "lot_no", "qty")


def split_productions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the split and return the resulting lots."""
    return run_split(spark, data_dir, new_scratch_path(spark))["lot"].drop(
        "lot_id", "given_plan_id", "plan_id"
    )


def split_into_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the split, keeping each order's lots in its first plan, and return them with the plan's work order count."""
    snapshot = read_snapshot(spark, data_dir)
    selection_path = new_scratch_path(spark)
    first_plans = snapshot.workorder.groupBy("production_id").agg(
        F.min("plan_id").alias("plan_id")
    )
    snapshot.production.select("production_id").join(
        first_plans, "production_id", "left"
    ).write.parquet(selection_path)
    output = run_split(
        spark, data_dir, new_scratch_path(spark), selection=selection_path
    )
    plan_sizes = output.workorder.groupBy("plan_id").agg(
        F.count("*").alias("plan_steps")
    )
    return lookup(output["lot"], plan_sizes, "plan_id", "left").selectExpr(
        "production_id",
        "lot_no",
        "qty",
        "given_plan_id",
        "plan_id",
        "coalesce(plan_steps, 0) AS plan_steps",
    )


def apply_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manufacturing order table with the split applied."""
    snapshot = read_snapshot(spark, data_dir)
    return records.apply_split(snapshot.production, OrderSplitter(snapshot).lots)


def split_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parent order of each lot added by the split."""
    return records.build_split_lineage(
        OrderSplitter(read_snapshot(spark, data_dir)).lots
    )


def tag_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan of each existing work order after split orders have been assigned their own plans."""
    snapshot = read_snapshot(spark, data_dir)
    workorders = records.assign_plan(
        snapshot.workorder, OrderSplitter(snapshot).plans()
    )
    return workorders.select("workorder_id", "production_id", "plan_id")


def lot_workorders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the work orders for each lot of the split, with per-lot durations and a shared plan key."""
    snapshot = read_snapshot(spark, data_dir)
    order_lots = lots.split_lots(
        OrderSplitter(snapshot).judged.where(lots.should_split()), ["production_id"]
    )
    return routing.generate_workorders(order_lots, snapshot).select(
        "production_id",
        "lot_no",
        "operation_id",
        "step_no",
        "workcenter_id",
        "has_next",
        "minutes",
        F.expr("'P' || production_id AS plan_key"),
    )


def lot_size_search_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest smaller lot size that fits the time budget, for orders whose initial estimate exceeds it."""
    return reports.find_reduced_lot_sizes(read_snapshot(spark, data_dir))


def split_budget_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the effect of time budgets from 2 to 24 hours on each plant's draft orders."""
    return reports.split_budget_comparison(read_snapshot(spark, data_dir))


def lot_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each order's lineage through repeated splits back to its root order."""
    return reports.lot_families(read_snapshot(spark, data_dir).production)
