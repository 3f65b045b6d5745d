"""Find the earliest slot for each work order independently, given the existing bookings.

Work may pause outside shifts, but a slot never overlaps a booking, even one that lies outside shifts.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.columns import with_pushdown_barrier
from lotwise.functions.time import (
    add_micros,
    earliest_start,
    micros_between,
    duration_to_micros,
)
from lotwise.operators.calendars import Calendars
from lotwise.operators.candidates import with_candidate_durations, candidate_workcenters
from lotwise.primitives.tables import lookup
from lotwise.sources.scratch import materialize
from lotwise.sources.snapshot import Snapshot


def build_slot_requests(
    workorder: DataFrame,
    production: DataFrame,
    snapshot: Snapshot,
    as_of: datetime,
    *,
    trust_stored: bool = True,
) -> DataFrame:
    """Build one request per work order and candidate work center, for `need` microseconds at or after `not_before`.

    `need` is null if the candidate cannot perform the work.
    """
    candidates = candidate_workcenters(workorder, production, snapshot)
    return with_candidate_durations(candidates, trust_stored=trust_stored).select(
        *(
            "workorder_id",
            "production_id",
            "company_id",
            "seq",
            "has_next",
            "planned_start",
        ),
        *("preference", "workcenter_id", "minutes"),
        earliest_start("planned_start", as_of).alias("not_before"),
        duration_to_micros("minutes").alias("need"),
    )


def first_slot(requests: DataFrame, calendars: Calendars) -> DataFrame:
    """Add the `date_from` and `date_to` of each request's earliest slot, or null if no slot is available.

    To avoid joining each request to a full calendar, a weekly summary identifies the pages with enough capacity
    and the page where the work ends, and only those pages are joined. The search uses the work center's cumulative
    free time (`clock`), in which a slot is a contiguous range within a run of intervals uninterrupted by bookings.
    """
    pages = materialize(calendars.free_time_pages())
    duration = F.col("need")
    not_before = F.col("not_before")
    # Zero-duration work still requires one free microsecond.
    required_micros = F.when(duration.isNotNull(), F.greatest(duration, F.lit(1)))

    def join_page(
        df: DataFrame, summaries: Column, index: int, output_col: str
    ) -> DataFrame:
        keyed_df = df.withColumn("page", F.get(summaries, index)["page"])
        return lookup(
            keyed_df,
            pages.withColumnRenamed("stretches", output_col),
            ["workcenter_id", "page"],
            "left",
        )

    def find_slot_start(interval: Column) -> Column:
        start = F.greatest(interval.date_from, not_before)
        start_offset = interval.clock + micros_between(interval.date_from, start)
        fits = (start < interval.date_to) & (
            start_offset + required_micros <= interval.closes
        )
        return F.when(
            fits,
            F.struct(
                start.alias("date_from"),
                (start_offset + required_micros - 1).alias("last_worked"),
            ),
        )

    def find_slot_end(interval: Column) -> Column:
        # Derive the end from the last microsecond worked, so an end on a shift boundary does not move to the next shift.
        return F.when(
            interval.clock <= last_worked,
            add_micros(
                interval.date_from,
                last_worked - interval.clock + duration - required_micros + 1,
            ),
        )

    last_worked = F.col("slot.last_worked")
    candidate_weeks = F.filter(
        "weeks", lambda week: (week.until > not_before) & (week.room >= required_micros)
    )
    # Two candidate pages suffice: free time on the first may precede `not_before`, but on the second it cannot.
    earliest_slot = F.coalesce(
        *[
            F.array_min(F.transform(page_col, find_slot_start))
            for page_col in ("near", "far")
        ]
    )
    return (
        lookup(requests, build_weekly_summaries(pages), "workcenter_id", "left")
        .withColumn("roomy", with_pushdown_barrier(F.slice(candidate_weeks, 1, 2)))
        .transform(join_page, F.col("roomy"), 0, "near")
        .transform(join_page, F.col("roomy"), 1, "far")
        .withColumn("slot", with_pushdown_barrier(earliest_slot))
        .transform(
            join_page,
            F.filter("weeks", lambda week: week.ends > last_worked),
            0,
            "final",
        )
        .withColumn(
            "date_to",
            with_pushdown_barrier(F.array_max(F.transform("final", find_slot_end))),
        )
        .select(*requests.columns, "slot.date_from", "date_to")
    )


def build_weekly_summaries(pages: DataFrame) -> DataFrame:
    """Summarize each work center's calendar pages in a sorted `weeks` array.

    Each element holds the page's end as a timestamp (`until`) and as cumulative free time (`ends`), and the
    longest duration that can start on the page (`room`).
    """
    summary_expr = """struct(
        page,
        array_max(stretches.date_to) AS until,
        array_max(transform(stretches, stretch -> stretch.clock + stretch.length)) AS ends,
        array_max(transform(stretches, stretch -> stretch.closes - stretch.clock)) AS room)"""
    return pages.groupBy("workcenter_id").agg(
        F.expr(f"sort_array(collect_list({summary_expr})) AS weeks")
    )


def best_workcenter(slots: DataFrame) -> DataFrame:
    """Return each work order's number of `options` and the earliest-finishing one, breaking ties by preference."""
    option_expr = "IF(date_to IS NULL, NULL, struct(date_to, preference, workcenter_id, date_from))"
    return (
        slots.selectExpr("workorder_id", f"{option_expr} AS offer")
        .groupBy("workorder_id")
        .agg(F.count("offer").alias("options"), F.min("offer").alias("best"))
        .selectExpr(
            "workorder_id",
            "IF(options > 0, 'PLANNED', 'NO_SLOT') AS status",
            "int(options) AS options",
            "best.workcenter_id",
            "best.date_from",
            "best.date_to",
        )
    )
