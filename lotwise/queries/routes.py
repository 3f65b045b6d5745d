"""Queries on BOMs, routes and their durations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions import quantities
from lotwise.operators import routing
from lotwise.primitives.tables import lookup
from lotwise.sources.snapshot import read_snapshot


def resolve_bom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the BOM used for new orders of each product, with its nominal minutes per unit."""
    snapshot = read_snapshot(spark, data_dir)
    resolved_df = routing.resolve_bom(
        snapshot.product, snapshot.bom, snapshot.bom_operation
    )
    return resolved_df.select(
        "product_id", F.col("boms").cast("int"), "bom_id", "operations", "unit_minutes"
    )


def unit_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each BOM's output quantity, operation count and nominal minutes per unit."""
    snapshot = read_snapshot(spark, data_dir)
    return routing.compute_unit_duration(snapshot.bom, snapshot.bom_operation)


def total_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the stored work order minutes per manufacturing order."""
    snapshot = read_snapshot(spark, data_dir)
    totals_df = snapshot.workorder.groupBy("production_id").agg(
        routing.total_duration().alias("stored_minutes")
    )
    return (
        snapshot.production.select("production_id")
        .join(totals_df, "production_id", "left")
        .fillna(0.0)
    )


def min_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum work center capacity on each stored route."""
    steps_df = routing.get_workorder_steps(read_snapshot(spark, data_dir))
    return steps_df.groupBy("production_id").agg(
        routing.min_capacity().alias("min_capacity")
    )


def cycle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of machine cycles each work order requires on its work center."""
    cycles_col = quantities.cycle_count(routing.in_product_units(), "capacity")
    return routing.get_order_steps(read_snapshot(spark, data_dir)).select(
        "workorder_id", cycles_col.alias("cycles")
    )


def step_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work order's stored minutes and its minutes recomputed from current master data."""
    steps_df = routing.get_order_steps(read_snapshot(spark, data_dir))
    return steps_df.select(
        "workorder_id",
        routing.minutes_for_order().alias("minutes"),
        "duration_expected",
    )


def estimate_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manufacturing order's stored route minutes and an estimate from current master data."""
    return routing.estimate_duration(read_snapshot(spark, data_dir))


def what_if_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each order's route minutes for 1, 10 and 100 units, and for 0.5x, 1x and 2x its quantity."""
    snapshot = read_snapshot(spark, data_dir)
    scenarios_expr = (
        "posexplode(array(1, 10, 100, qty / 2, qty, qty * 2)) AS (place, asked)"
    )
    scenarios_df = snapshot.production.selectExpr("production_id", scenarios_expr)
    return routing.estimate_duration_for_quantities(
        scenarios_df.selectExpr("production_id", "place + 1 case_no", "asked qty"),
        snapshot,
    )


def generate_workorders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the work orders for each manufacturing order from its current BOM."""
    snapshot = read_snapshot(spark, data_dir)
    boms_df = routing.compute_unit_duration(snapshot.bom, snapshot.bom_operation)
    orders_df = lookup(
        routing.with_product_units(snapshot.production, snapshot.product),
        boms_df,
        "bom_id",
    )
    return routing.generate_workorders(orders_df, snapshot).select(
        "production_id",
        "operation_id",
        "step_no",
        "workcenter_id",
        "has_next",
        "minutes",
    )
