"""Compute work center working time and availability from shifts and bookings."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions import codes
from lotwise.functions.columns import coalesce_zero
from lotwise.functions.time import (
    micros_between,
    minutes_between,
    timestamp_lit,
    truncate_to_week,
)
from lotwise.primitives.intervals import sweep, find_maximal_intervals
from lotwise.primitives.ordered import OrderedGroups, running_sum
from lotwise.primitives.tables import append, repartition_for_shuffle
from lotwise.session import rows_per_task, get_shuffle_partitions


class Calendars:
    """Shifts and bookings of all work centers, optionally clipped to the range from `since` to `until`.

    `stretches` holds the sweep-line segments, with the layers `shift`, `booked` and `down`. Duplicate,
    overlapping and adjacent intervals are treated as their union.
    """

    def __init__(
        self,
        workcenter: DataFrame,
        booking: DataFrame,
        since: datetime | None = None,
        until: datetime | None = None,
    ):
        self._centers = OrderedGroups(
            ["workcenter_id"], booking.where("workcenter_id IS NOT NULL")
        )
        num_partitions = _estimate_sweep_partitions(
            _build_intervals(workcenter, booking, since, until)
        )
        workcenter = repartition_for_shuffle(
            workcenter, num_partitions, "workcenter_id"
        )
        booking = repartition_for_shuffle(
            booking, num_partitions, "workcenter_id", "date_from", "date_to"
        )
        self.stretches = sweep(
            _build_intervals(workcenter, booking, since, until),
            self._centers,
            num_partitions,
            shift=F.col("is_shift"),
            booked=~F.col("is_shift"),
            down=F.col("time_type") == codes.DOWNTIME,
        )

    def free_intervals(self) -> DataFrame:
        """Return the maximal contiguous intervals of unbooked working time."""
        return find_maximal_intervals(self.stretches, self._centers, _is_free).select(
            "workcenter_id",
            F.col("date_from").alias("free_from"),
            F.col("date_to").alias("free_to"),
            minutes_between("date_from", "date_to").alias("minutes"),
        )

    def free_stretches(self) -> DataFrame:
        """Return the free sweep segments with their `length` in microseconds. Adjacent segments are not merged."""
        free_segments = self.stretches.where(_is_free(F.col("open")))
        return free_segments.withColumn(
            "length", micros_between("date_from", "date_to")
        )

    def working_clock(self) -> DataFrame:
        """Return the cumulative working microseconds (`worked`) at each `instant` where a booking starts or ends."""
        working_micros = coalesce_zero(
            F.when(F.col("open.shift") > 0, micros_between("date_from", "date_to"))
        )
        is_booking_boundary = F.expr(
            "beginning.booked > 0 OR open_next.booked <> open.booked AS at_booking"
        )
        segments = self.stretches.select(
            "workcenter_id",
            "date_to",
            working_micros.alias("length"),
            is_booking_boundary,
        )
        boundaries = self._centers.preceding(
            segments, ["date_to"], earlier=running_sum("length")
        ).where("at_booking")
        return boundaries.selectExpr(
            "workcenter_id", "date_to AS instant", "earlier + length AS worked"
        )

    def free_time_pages(self) -> DataFrame:
        """Return one row per work center and week (`page`), with the free segments (`stretches`) that start in it.

        `clock` is a segment's offset in the work center's cumulative free time. `closes` is the offset at which
        the next booking ends its run of free segments, even if that booking falls in a later page.
        """
        segments = self._centers.preceding(
            self.free_stretches(), ["date_from"], clock=running_sum("length")
        )
        run_window = Window.partitionBy("workcenter_id", "begun.booked")
        return (
            segments.withColumn(
                "closes", F.max(F.expr("clock + length")).over(run_window)
            )
            .groupBy("workcenter_id", truncate_to_week("date_from").alias("page"))
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(clock, date_from, date_to, length, closes))) AS stretches"
                )
            )
        )


def free_intervals(workcenter: DataFrame, booking: DataFrame) -> DataFrame:
    """Return each work center's free intervals: its shifts minus its bookings."""
    return Calendars(workcenter, booking).free_intervals()


def busy_intervals(booking: DataFrame, groups: OrderedGroups) -> DataFrame:
    """Merge each work center's bookings into non-overlapping, non-adjacent intervals."""
    return find_maximal_intervals(
        sweep(booking, groups, booked=F.lit(True)),
        groups,
        lambda counts: counts.booked > 0,
    )


def _build_intervals(
    workcenter: DataFrame,
    booking: DataFrame,
    since: datetime | None,
    until: datetime | None,
) -> DataFrame:
    intervals = append(
        workcenter.selectExpr("workcenter_id", "explode(shifts) AS shift").selectExpr(
            "workcenter_id", "shift.date_from", "shift.date_to", "true AS is_shift"
        ),
        booking.selectExpr(
            "workcenter_id", "date_from", "date_to", "false AS is_shift", "time_type"
        ),
    ).where("workcenter_id IS NOT NULL AND date_from < date_to")
    if since:
        ending_after = intervals.where(F.col("date_to") > timestamp_lit(since))
        intervals = ending_after.withColumn(
            "date_from", F.greatest("date_from", timestamp_lit(since))
        )
    if until:
        starting_before = intervals.where(F.col("date_from") < timestamp_lit(until))
        intervals = starting_before.withColumn(
            "date_to", F.least("date_to", timestamp_lit(until))
        )
    return intervals


def _estimate_sweep_partitions(intervals: DataFrame) -> int:
    """Size partitions by row count: endpoints compress so well that Spark would assign millions to a single task."""
    spark = intervals.sparkSession
    min_partitions = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return max(min_partitions, intervals.count() // rows_per_task(spark) + 1)


def _is_free(counts: Column) -> Column:
    return (counts.shift > 0) & (counts.booked == 0)
