"""Reports on production progress and schedule adherence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions import codes
from lotwise.functions.columns import sum_where
from lotwise.functions.time import minutes_between, truncate_to_week
from lotwise.operators.bookings import (
    booked_workorders,
    exclude_cancelled,
    with_booking_dates,
)
from lotwise.primitives.intervals import (
    split_at_midnight,
    sweep,
    filter_valid_intervals,
)
from lotwise.primitives.ordered import OrderedGroups
from lotwise.primitives.tables import lookup
from lotwise.sources.snapshot import Snapshot

# Limits the rank error of approximate percentiles to 0.1% of the group size.
_PERCENTILE_ACCURACY = 1000
_BOTH_DURATIONS_KNOWN = "duration_actual > 0 AND duration_expected > 0"


def _is_done() -> Column:
    return F.col("state").eqNullSafe(codes.DONE)


def production_progress(workorder_df: DataFrame) -> DataFrame:
    """Summarize each order's completed and open work and identify its next step."""
    next_step = F.min(F.when(~_is_done(), F.struct("seq", "workorder_id")))
    return (
        exclude_cancelled(workorder_df)
        .groupBy("production_id")
        .agg(
            F.count("*").alias("steps"),
            F.count_if(_is_done()).alias("done_steps"),
            sum_where(~_is_done(), "duration_expected").alias("open_minutes"),
            next_step["workorder_id"].alias("next_workorder_id"),
            F.max(F.when(_is_done(), F.col("finished_at"))).alias("last_finished"),
        )
    )


def plan_progress(snapshot: Snapshot) -> DataFrame:
    """Return each plan's size, booked and completed step counts, and date range."""
    steps_df = exclude_cancelled(snapshot.declared("workorder")).where(
        "plan_id IS NOT NULL"
    )
    return (
        with_booking_dates(steps_df, snapshot.booking)
        .groupBy("plan_id")
        .agg(
            F.count_distinct("production_id").alias("productions"),
            F.count("*").alias("steps"),
            F.count("date_from").alias("booked_steps"),
            F.count_if(_is_done()).alias("done_steps"),
            sum_where(~_is_done(), "duration_expected").alias("open_minutes"),
            F.min("date_from").alias("first_start"),
            F.max("date_to").alias("last_finish"),
        )
    )


def work_in_progress(snapshot: Snapshot) -> DataFrame:
    """Return the total and `peak` concurrent number of in-progress orders per plant and day."""
    orders_df = exclude_cancelled(snapshot.production).select(
        "production_id", "company_id"
    )
    order_spans_df = (
        booked_workorders(
            snapshot.workorder.select("production_id", "booking_id"),
            filter_valid_intervals(snapshot.booking),
        )
        .groupBy("production_id")
        .agg(F.min("date_from").alias("date_from"), F.max("date_to").alias("date_to"))
        .join(orders_df, "production_id")
    )
    active_intervals_df = sweep(
        order_spans_df, OrderedGroups(["company_id"], orders_df), orders=F.lit(True)
    ).where("open.orders > 0")
    # Count orders started by the end of the day, minus those that finished before the day began.
    daily_order_count = F.expr(
        "max(begun.orders) - min(begun.orders - open.orders) AS productions"
    )
    return (
        split_at_midnight(active_intervals_df)
        .groupBy("company_id", "day")
        .agg(daily_order_count, F.max("open.orders").alias("peak"))
    )


def schedule_adherence(snapshot: Snapshot, grace_minutes: float = 60) -> DataFrame:
    """Return the late step count, exact median delay and actual-to-expected duration ratio per work center and week."""
    finished_df = (
        snapshot.declared("workorder")
        .where(_is_done() & F.isnotnull("workcenter_id") & F.isnotnull("finished_at"))
        .withColumn("week", truncate_to_week("finished_at"))
    )
    steps_df = booked_workorders(finished_df, snapshot.booking).withColumn(
        "delay", minutes_between("date_to", "finished_at")
    )
    weekly_groups = OrderedGroups(["workcenter_id", "week"], finished_df)
    has_durations = F.expr(_BOTH_DURATIONS_KNOWN)
    time_ratio = F.try_divide(
        sum_where(has_durations, "duration_actual"),
        sum_where(has_durations, "duration_expected"),
    )
    return (
        weekly_groups.near_median(steps_df, "delay", "workorder_id", "middle_delay")
        .groupBy(*weekly_groups.keys)
        .agg(
            F.count("*").alias("steps"),
            F.count_if(F.col("delay") > grace_minutes).alias("late_steps"),
            F.median("middle_delay").alias("median_delay"),
            time_ratio.alias("time_ratio"),
        )
    )


def overrun_quantiles(snapshot: Snapshot) -> DataFrame:
    """Return approximate percentiles of the actual-to-expected duration ratio per plant and step name, for sizing buffers."""
    ratios_df = snapshot.workorder.where(
        _is_done() & F.expr(_BOTH_DURATIONS_KNOWN)
    ).selectExpr(
        "production_id",
        "name AS step_name",
        "duration_actual / duration_expected AS ratio",
    )
    return (
        lookup(
            ratios_df,
            snapshot.production.select("production_id", "company_id"),
            "production_id",
        )
        .groupBy("company_id", "step_name")
        .agg(
            F.count("*").alias("steps"),
            F.percentile_approx("ratio", [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY).alias(
                "p"
            ),
        )
        .selectExpr(
            "company_id",
            "step_name",
            "steps",
            "p[0] AS p50",
            "p[1] AS p90",
            "p[2] AS p99",
        )
    )
