"""Reconcile calendar bookings against the work orders that reference them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions import codes
from lotwise.functions.columns import coalesce_zero
from lotwise.functions.time import MICROS_PER_MINUTE
from lotwise.operators.calendars import Calendars
from lotwise.primitives.tables import lookup
from lotwise.sources.scratch import materialize
from lotwise.sources.snapshot import Snapshot

TOLERANCE_MINUTES = 1

# Work orders are pre-aggregated to min/max per booking. If any of them differs from a value, so does the min or max.
_PROBLEM_CONDITIONS = {
    "ORPHAN": f"time_type = '{codes.WORK}' AND holders = 0",
    "SHARED": "holders > 1",
    "CANCELLED": "any_cancelled",
    "WRONG_CENTER": """IF(workcenter_id IS NULL, placed > 0,
        placed < holders OR low_center <> workcenter_id OR high_center <> workcenter_id)""",
    "OTHER_PLANT": "low_plant <> company_id OR high_plant <> company_id",
    "WRONG_LENGTH": f"""
        round(greatest(work_minutes - low_minutes, high_minutes - work_minutes), 6) > {TOLERANCE_MINUTES}""",
}


def reconcile_bookings(snapshot: Snapshot) -> DataFrame:
    """Return one row per booking and `problem`, with its work order count (`holders`) and in-shift `work_minutes`.

    A work booking is an ORPHAN if no work order references it, and a booking is SHARED if several do. It is
    also flagged if a referencing work order is cancelled (CANCELLED), is assigned to another work center
    (WRONG_CENTER), belongs to another company (OTHER_PLANT), or has a different expected duration (WRONG_LENGTH).
    """
    bookings = snapshot.booking.select(
        "booking_id", "workcenter_id", "date_from", "date_to", "time_type"
    ).distinct()
    working_time = materialize(
        Calendars(snapshot.workcenter, snapshot.booking).working_clock()
    )
    for time_col in ("date_from", "date_to"):
        offsets = working_time.toDF("workcenter_id", time_col, f"worked_{time_col}")
        bookings = lookup(
            bookings,
            offsets,
            ["workcenter_id", time_col],
            "left",
            spread_nulls_by="booking_id",
        )
    work_micros = F.expr(
        "IF(date_from < date_to, worked_date_to - worked_date_from, 0)"
    )
    workcenters = snapshot.workcenter.select("workcenter_id", "company_id")
    problems = F.array_compact(
        F.array(
            *[F.when(F.expr(rule), name) for name, rule in _PROBLEM_CONDITIONS.items()]
        )
    )
    return (
        lookup(
            bookings, workcenters, "workcenter_id", "left", spread_nulls_by="booking_id"
        )
        .join(_aggregate_workorders_by_booking(snapshot), "booking_id", "left")
        .withColumns(
            {
                "holders": coalesce_zero("holders"),
                "work_minutes": coalesce_zero(work_micros) / MICROS_PER_MINUTE,
            }
        )
        .select(
            "booking_id",
            F.explode(problems).alias("problem"),
            "workcenter_id",
            "holders",
            "work_minutes",
        )
    )


def _aggregate_workorders_by_booking(snapshot: Snapshot) -> DataFrame:
    orders = snapshot.production.selectExpr(
        "production_id", "company_id", "state AS order_state"
    )
    workorders = lookup(
        snapshot.declared("workorder").where("booking_id IS NOT NULL"),
        orders,
        "production_id",
        "left",
    )
    agg_cols = {
        "center": F.col("workcenter_id"),
        "plant": F.col("company_id"),
        "minutes": coalesce_zero("duration_expected"),
    }
    return workorders.groupBy("booking_id").agg(
        F.count("*").alias("holders"),
        F.count("workcenter_id").alias("placed"),
        F.expr(f"any('{codes.CANCELLED}' IN (state, order_state)) AS any_cancelled"),
        *[F.min(column).alias(f"low_{name}") for name, column in agg_cols.items()],
        *[F.max(column).alias(f"high_{name}") for name, column in agg_cols.items()],
    )
