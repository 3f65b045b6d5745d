"""Streaming jobs that compute work center load and double-booking alerts from the booking feed.

No watermark is used, so each booking is counted exactly once regardless of how late it or its duplicates arrive.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions import codes
from lotwise.functions.columns import sum_where
from lotwise.functions.time import minutes_between
from lotwise.primitives.intervals import split_at_midnight, build_overlap_cells
from lotwise.primitives.ordered import OrderedGroups, running_min, running_sum
from lotwise.primitives.tables import append, lookup
from lotwise.sources.outputs import Folder
from lotwise.sources.schemas import SCHEMAS
from lotwise.sources.scratch import materialize
from lotwise.sources.snapshot import Snapshot
from lotwise.streaming.feeds import FeedJob, Sink
from lotwise.streaming.tables import AppendTable, UpsertTable

_RESERVES_TIME = "workcenter_id IS NOT NULL AND date_from < date_to"


class BookedLoadJob(FeedJob):
    """Maintain booked time per work center and day, and quarantine bookings with no work center or valid interval."""

    feed = "booking"

    def __init__(self, snapshot: Snapshot, output_dir: Folder):
        super().__init__(snapshot, output_dir)
        schema = "workcenter_id long, day date, bookings long, minutes double, leave_minutes double"
        self.load = UpsertTable(
            self.folder / "booked_load", schema, ["workcenter_id", "day"]
        )
        self.quarantine = AppendTable(
            self.folder / "quarantine", f"{SCHEMAS['booking']}, problem string"
        )

    def sinks(self, stream_df: DataFrame) -> dict[str, Sink]:
        daily_load = (
            split_at_midnight(
                stream_df.where(_RESERVES_TIME)
                .drop("name")
                .dropDuplicates(["booking_id"])
            )
            .withColumn("minutes", minutes_between("date_from", "date_to"))
            .groupBy("workcenter_id", "day")
            .agg(
                F.count("*").alias("bookings"),
                F.sum("minutes").alias("minutes"),
                sum_where(F.col("time_type") == codes.DOWNTIME, "minutes").alias(
                    "leave_minutes"
                ),
            )
        )
        invalid_bookings = (
            stream_df.where(f"({_RESERVES_TIME}) IS NOT TRUE")
            .dropDuplicates(["booking_id"])
            .withColumn(
                "problem",
                F.expr("IF(workcenter_id IS NULL, 'NO_WORKCENTER', 'NO_LENGTH')"),
            )
        )
        return {
            "booked_load": Sink(daily_load, self.load.upsert),
            "quarantine": Sink(invalid_bookings, self.quarantine.append),
        }

    def result(self) -> DataFrame:
        return self.load.read()


class BookingAlertsJob(FeedJob):
    """Maintain an alert for every booking that overlaps an older one on the same work center.

    Bookings are ordered by creation time, not arrival time, so a late booking can create or update the alert of
    one processed earlier. Each micro-batch counts only the conflicts it introduces and adds them to the stored alerts.
    """

    feed = "booking"

    def __init__(self, snapshot: Snapshot, output_dir: Folder):
        super().__init__(snapshot, output_dir)
        self._seen = AppendTable(
            self.folder / "seen_booking",
            """booking_id long, workcenter_id long, date_from timestamp_ntz, date_to timestamp_ntz,
            created_at timestamp_ntz""",
            cluster_by="workcenter_id",
        )
        self.alerts = UpsertTable(
            self.folder / "alert",
            """booking_id long, workcenter_id long, clashes long,
            oldest struct<created_at: timestamp_ntz, booking_id: long>""",
            ["booking_id"],
        )

    def sinks(self, stream_df: DataFrame) -> dict[str, Sink]:
        new_bookings = (
            stream_df.where(_RESERVES_TIME)
            .select(self._seen.columns)
            .dropDuplicates(["booking_id"])
        )
        return {"alerts": Sink(new_bookings, self._raise_alerts)}

    def result(self) -> DataFrame:
        return self.alerts.read().selectExpr(
            "booking_id",
            "workcenter_id",
            "clashes",
            "oldest.booking_id AS oldest_booking_id",
        )

    def _raise_alerts(self, batch_df: DataFrame, batch_id: int) -> None:
        self._seen.append(batch_df, batch_id)
        time_ranges = batch_df.groupBy("workcenter_id").agg(
            F.min("date_from").alias("since"), F.max("date_to").alias("until")
        )
        candidates = (
            self._seen.read(before=batch_id, near=batch_df)
            .transform(lookup, time_ranges, "workcenter_id")
            .where("date_from < until AND date_to > since")
            .selectExpr(*batch_df.columns, "false AS is_fresh")
        )
        new_conflicts = materialize(
            _find_new_conflicts(
                append(batch_df.selectExpr("*", "true AS is_fresh"), candidates)
            )
        )
        alerts = append(
            new_conflicts, self.alerts.read(before=batch_id, keys=new_conflicts)
        )
        self.alerts.upsert(_aggregate_by_booking(alerts), batch_id)


def _find_new_conflicts(bookings: DataFrame) -> DataFrame:
    """Count the older bookings that each booking overlaps, including only pairs where at least one `is_fresh`.

    Within each overlap cell, ordered by creation time, a booking conflicts with all preceding rows on the other side.
    """
    cells = materialize(
        build_overlap_cells(
            bookings, OrderedGroups(["workcenter_id"], bookings), "booking_id"
        )
    )
    running_aggs = {}
    for suffix, side_condition in (("a", "side"), ("b", "NOT side")):
        running_aggs[f"all_{suffix}"] = running_sum(F.expr(f"int({side_condition})"))
        running_aggs[f"fresh_{suffix}"] = running_sum(
            F.expr(f"int({side_condition} AND is_fresh)")
        )
        running_aggs[f"oldest_{suffix}"] = running_min(
            F.expr(f"IF({side_condition}, struct(created_at, booking_id), NULL)")
        )
    with_counts = OrderedGroups(["workcenter_id", "level", "cell"], cells).preceding(
        cells, ["created_at", "booking_id"], **running_aggs
    )
    conflicts = with_counts.selectExpr(
        "booking_id",
        "workcenter_id",
        "IF(side, IF(is_fresh, all_b, fresh_b), IF(is_fresh, all_a, fresh_a)) AS clashes",
        "IF(side, oldest_b, oldest_a) AS oldest",
    )
    return _aggregate_by_booking(conflicts.where("clashes > 0"))


def _aggregate_by_booking(conflicts: DataFrame) -> DataFrame:
    return conflicts.groupBy("booking_id", "workcenter_id").agg(
        F.sum("clashes").alias("clashes"), F.min("oldest").alias("oldest")
    )
