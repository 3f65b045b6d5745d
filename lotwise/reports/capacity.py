"""Reports on work center utilization, bottlenecks and redundancy."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions import codes
from lotwise.functions.columns import sum_where
from lotwise.functions.time import MICROS_PER_MINUTE, micros_between, timestamp_lit
from lotwise.operators.bookings import filter_by_state, plannable_workorders
from lotwise.operators.calendars import Calendars
from lotwise.operators.candidates import with_candidate_durations, candidate_workcenters
from lotwise.primitives.graphs import connected_components
from lotwise.primitives.intervals import split_at_midnight, find_overlapping_pairs
from lotwise.primitives.ordered import OrderedGroups
from lotwise.primitives.tables import append, lookup, semi_join
from lotwise.sources.scratch import materialize
from lotwise.sources.snapshot import Snapshot


def workcenter_utilization(snapshot: Snapshot) -> DataFrame:
    """Return shift, booked and downtime minutes and utilization per work center and working day."""
    shift_intervals_df = Calendars(
        snapshot.workcenter, snapshot.booking
    ).stretches.where("open.shift > 0")
    return (
        split_at_midnight(shift_intervals_df)
        .withColumn("length", micros_between("date_from", "date_to"))
        .groupBy("workcenter_id", "day")
        .agg(
            (F.sum("length") / MICROS_PER_MINUTE).alias("shift_minutes"),
            (sum_where(F.expr("open.booked > 0"), "length") / MICROS_PER_MINUTE).alias(
                "booked_minutes"
            ),
            (sum_where(F.expr("open.down > 0"), "length") / MICROS_PER_MINUTE).alias(
                "downtime_minutes"
            ),
        )
        .withColumn("utilization", F.expr("booked_minutes / shift_minutes"))
    )


def plant_bottlenecks(
    snapshot: Snapshot,
    as_of: datetime,
    horizon: timedelta = timedelta(weeks=4),
    top_n: int = 3,
) -> DataFrame:
    """Return each plant's `top_n` work centers with the least slack (free minus unbooked minutes) in `horizon`."""
    horizon_end = as_of + horizon
    free_minutes_df = (
        Calendars(snapshot.workcenter, snapshot.booking, as_of, horizon_end)
        .free_stretches()
        .groupBy("workcenter_id")
        .agg((F.sum("length") / MICROS_PER_MINUTE).alias("free_minutes"))
    )
    due_orders_df = filter_by_state(
        snapshot.production, codes.RELEASED_ORDER_STATES
    ).where(F.col("planned_start") < timestamp_lit(horizon_end))
    unstarted_df = semi_join(
        filter_by_state(snapshot.declared("workorder"), codes.UNSTARTED_STEP_STATES),
        due_orders_df,
        "production_id",
    )
    backlog_df = (
        plannable_workorders(unstarted_df, snapshot.booking)
        .groupBy("workcenter_id")
        .agg(F.sum("duration_expected").alias("waiting_minutes"))
        .where("waiting_minutes > 0")
    )
    slack_window = Window.partitionBy("company_id").orderBy(
        "slack_minutes", "workcenter_id"
    )
    return (
        snapshot.workcenter.select("workcenter_id", "company_id")
        .where("company_id IS NOT NULL")
        .join(backlog_df, "workcenter_id")
        .join(free_minutes_df, "workcenter_id", "left")
        .fillna(0.0, ["free_minutes"])
        .withColumn("slack_minutes", F.expr("round(free_minutes - waiting_minutes, 4)"))
        .withColumn("rank", F.row_number().over(slack_window))
        .where(F.col("rank") <= top_n)
        .select(
            "company_id",
            "rank",
            "workcenter_id",
            "free_minutes",
            "waiting_minutes",
            "slack_minutes",
        )
    )


def outage_exposure(snapshot: Snapshot) -> DataFrame:
    """Summarize, per work center, the unstarted steps that can use it and those with no alternative."""
    candidates_df = candidate_workcenters(
        filter_by_state(snapshot.workorder, codes.UNSTARTED_STEP_STATES),
        filter_by_state(snapshot.production, codes.RELEASED_ORDER_STATES),
        snapshot,
    )
    exposure_df = (
        with_candidate_durations(candidates_df)
        .where("minutes IS NOT NULL")
        .withColumn(
            "is_sole", F.count("*").over(Window.partitionBy("workorder_id")) == 1
        )
        .groupBy("workcenter_id")
        .agg(
            F.count("*").alias("possible_steps"),
            F.count_if("is_sole").alias("sole_steps"),
            sum_where("is_sole", "minutes").alias("sole_minutes"),
            F.expr(
                "count(DISTINCT IF(is_sole, production_id, NULL)) AS sole_productions"
            ),
        )
    )
    return (
        snapshot.workcenter.select("workcenter_id")
        .join(exposure_df, "workcenter_id", "left")
        .fillna(0)
    )


def booking_conflicts(booking_df: DataFrame) -> DataFrame:
    """Return each pair of overlapping bookings on the same work center, with the overlap interval."""
    assigned_df = booking_df.where("workcenter_id IS NOT NULL").select(
        "booking_id", "workcenter_id", "date_from", "date_to"
    )
    workcenter_groups = OrderedGroups(["workcenter_id"], assigned_df)
    return find_overlapping_pairs(
        workcenter_groups.colocate(assigned_df).distinct(),
        workcenter_groups,
        "booking_id",
    ).selectExpr(
        "least(earlier.booking_id, later.booking_id) AS booking_a",
        "greatest(earlier.booking_id, later.booking_id) AS booking_b",
        "workcenter_id",
        "later.date_from AS overlap_from",
        "least(earlier.date_to, later.date_to) AS overlap_to",
    )


def workcenter_pools(snapshot: Snapshot) -> DataFrame:
    """Group each plant's work centers into pools connected as alternatives or as sewing teams of the same product."""
    workcenters_df = snapshot.workcenter.select("workcenter_id", "company_id")
    alternative_edges_df = semi_join(
        snapshot.workcenter.selectExpr(
            "workcenter_id AS src", "company_id", "explode(alt_ids) AS dst"
        ),
        workcenters_df.toDF("dst", "company_id"),
        ["dst", "company_id"],
    )
    # Link each team to the minimum team ID for its product and plant to connect them without generating all pairs.
    team_edges_df = (
        snapshot.product.selectExpr("product_id", "explode(sewing_team_ids) AS dst")
        .transform(
            lookup,
            workcenters_df.where("company_id IS NOT NULL").toDF("dst", "company_id"),
            "dst",
        )
        .withColumn(
            "src", F.min("dst").over(Window.partitionBy("product_id", "company_id"))
        )
    )
    edges_df = (
        append(alternative_edges_df, team_edges_df)
        .where("src <> dst")
        .select("src", "dst")
        .distinct()
    )
    members_df = materialize(
        connected_components(edges_df).toDF("workcenter_id", "pool_id")
    )
    pools_df = lookup(
        members_df,
        members_df.groupBy("pool_id").agg(F.count("*").alias("pool_size")),
        "pool_id",
    )
    return workcenters_df.join(pools_df, "workcenter_id", "left").selectExpr(
        "workcenter_id",
        "coalesce(pool_id, workcenter_id) AS pool_id",
        "coalesce(pool_size, 1) AS pool_size",
    )
