"""Find the candidate work centers for each work order and compute its duration on each."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions import codes
from lotwise.functions.columns import coalesce_zero
from lotwise.operators.routing import MACHINE_COLUMNS, minutes_for_order
from lotwise.primitives.tables import lookup
from lotwise.sources.snapshot import Snapshot


def is_sewing_team() -> Column:
    """Return whether a work center's name contains the sewing team keyword."""
    return F.col("name").contains(codes.SEWING_TEAM_KEYWORD)


def sewing_workcenters(workcenter: DataFrame) -> DataFrame:
    """Return the work centers that are eligible as sewing teams."""
    return workcenter.where(is_sewing_team())


def default_candidates(workorder: DataFrame, workcenter: DataFrame) -> DataFrame:
    """Add `candidate_ids`: the assigned work center followed by its direct alternatives, deduplicated."""
    candidates_expr = "array_distinct(array_compact(concat(array(workcenter_id), coalesce(alt_ids, array()))))"
    joined = lookup(
        workorder,
        workcenter.select("workcenter_id", "alt_ids"),
        "workcenter_id",
        "left",
    )
    return joined.withColumn("candidate_ids", F.expr(candidates_expr)).drop("alt_ids")


def candidate_workcenters(
    workorder: DataFrame, production: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Return one row per work order of `production` and candidate work center, ranked by `preference`.

    If a product has sewing teams, they are the only candidates for its sewing steps. `is_usable` is true only
    for work centers in the order's plant. Unusable candidates are kept, and a work order with no candidates
    still gets one row, so that planning can detect unschedulable steps.
    """
    steps = workorder.select(
        "workorder_id",
        "production_id",
        "seq",
        "has_next",
        "operation_id",
        "workcenter_id",
        "duration_expected",
    )
    orders = production.select(
        "production_id", "product_id", "company_id", "qty", "uom_units", "planned_start"
    )
    products = snapshot.product.selectExpr(
        "product_id", "uom_units AS product_units", "sewing_team_ids"
    )
    operations = snapshot.bom_operation.select(
        "operation_id", "is_sewing", "time_cycle"
    )
    candidates_expr = "IF(is_sewing AND size(sewing_team_ids) > 0, array_distinct(sewing_team_ids), candidate_ids)"
    workcenters = snapshot.workcenter.selectExpr(
        *MACHINE_COLUMNS, "company_id", "true AS is_usable"
    )
    return (
        lookup(steps, lookup(orders, products, "product_id", "left"), "production_id")
        .transform(lookup, operations, "operation_id", "left")
        .transform(default_candidates, snapshot.workcenter)
        .withColumnRenamed("workcenter_id", "own_id")
        .selectExpr(
            "*", f"posexplode_outer({candidates_expr}) AS (preference, workcenter_id)"
        )
        .transform(lookup, workcenters, ["workcenter_id", "company_id"], "left")
        .withColumn("is_own", F.expr("workcenter_id <=> own_id"))
    )


def with_candidate_durations(
    candidates: DataFrame, *, trust_stored: bool = True
) -> DataFrame:
    """Add `minutes` for each usable candidate, computed from its capacity, setup time and efficiency.

    With `trust_stored`, the assigned work center uses the stored duration, which may be a manual override.
    """
    stored_minutes = F.when(
        F.col("is_own") & trust_stored, coalesce_zero("duration_expected")
    )
    return candidates.withColumn(
        "minutes",
        F.when(F.col("is_usable"), stored_minutes.otherwise(minutes_for_order())),
    )
