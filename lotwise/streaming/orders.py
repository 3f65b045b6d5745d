"""Streaming jobs that split, schedule and track manufacturing orders from the order and work order feeds."""

from datetime import datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions import codes
from lotwise.functions.time import timestamp_lit
from lotwise.operators import lots
from lotwise.operators.allocation import allocate_capacity
from lotwise.operators.bookings import (
    filter_by_state,
    create_bookings,
    reject_unplanned_orders,
    plannable_workorders,
)
from lotwise.operators.records import REJECTS_SCHEMA, lineage_message
from lotwise.operators.splitting import OrderSplitter
from lotwise.primitives.tables import append, lookup, semi_join
from lotwise.reports.progress import production_progress
from lotwise.session import run_concurrently
from lotwise.sources.outputs import Folder
from lotwise.sources.schemas import SCHEMAS
from lotwise.sources.scratch import lasting_scratch, materialize
from lotwise.sources.snapshot import Snapshot, empty_table
from lotwise.streaming.feeds import FILE_ORDER_COLUMNS, FeedJob, Sink
from lotwise.streaming.tables import AppendTable, UpsertTable

_STEP_KEY = ("production_id", "workorder_id")
_PLANNED_STEP_COLUMNS = (
    *_STEP_KEY,
    "seq",
    "name",
    "operation_id",
    "workcenter_id",
    "has_next",
    "duration_expected",
)


class SplitOrdersJob(FeedJob):
    """Split oversized draft orders into lots as soon as they arrive.

    Generated IDs could collide with those of future orders, so a lot is keyed by its parent and `lot_no`.
    Each order is evaluated only once, the first time it arrives as an unsplit draft.
    """

    feed = "production"

    def __init__(self, snapshot: Snapshot, output_dir: Folder):
        super().__init__(snapshot, output_dir)
        self.lots = AppendTable(
            self.folder / "lot", "production_id long, lot_no int, qty double"
        )
        self.lineage = AppendTable(
            self.folder / "lineage", "parent_id long, lot_no int, message string"
        )
        self.rejects = AppendTable(self.folder / "rejects", REJECTS_SCHEMA)

    def sinks(self, stream_df: DataFrame) -> dict[str, Sink]:
        drafts = stream_df.where(lots.is_unsplit_draft()).dropDuplicates(
            ["production_id"]
        )
        return {"split_orders": Sink(drafts, self._split)}

    def result(self) -> DataFrame:
        return self.lots.read()

    def _split(self, orders: DataFrame, epoch_id: int) -> None:
        splitter = OrderSplitter(self.snapshot.replace(production=orders))
        new_lots = lots.split_lots(
            splitter.judged.where(lots.should_split()), ["production_id"]
        )
        lineage = new_lots.where("lot_no > 0").withColumns(
            {"parent_id": F.col("production_id"), "message": lineage_message()}
        )
        run_concurrently(
            self.snapshot.spark,
            lambda: self.lots.append(new_lots, epoch_id),
            lambda: self.lineage.append(lineage, epoch_id),
            lambda: self.rejects.append(splitter.refused(), epoch_id),
        )


class _InitialPlanningState(NamedTuple):
    """The data that every micro-batch needs from the stored work orders and bookings, which are mostly historical."""

    unbooked_steps: DataFrame
    coming_bookings: DataFrame
    highest_keys: DataFrame
    step_ids_repeat: bool


class PlanOrdersJob(FeedJob):
    """Schedule manufacturing orders around existing bookings as the orders are released.

    Bookings are never rescheduled. If orders arrive sorted by planned start and ID, the bookings match the
    batch plan regardless of micro-batch boundaries. Each order is planned only once, the first time it
    arrives in a released state.
    """

    feed = "production"
    arrival_order = ("planned_start", "production_id")

    def __init__(self, snapshot: Snapshot, output_dir: Folder, *, as_of: datetime):
        super().__init__(snapshot, output_dir)
        self._as_of = as_of
        schema = f"workorder_id long, production_id long, company_id long, minutes double, {SCHEMAS['booking']}"
        self.bookings = AppendTable(
            self.folder / "new_booking", schema, cluster_by="company_id"
        )
        self.rejects = AppendTable(self.folder / "rejects", REJECTS_SCHEMA)
        self._highest_keys = AppendTable(self.folder / "highest_key", "booking_id long")

    def sinks(self, stream_df: DataFrame) -> dict[str, Sink]:
        released = filter_by_state(
            stream_df, codes.RELEASED_ORDER_STATES
        ).dropDuplicates(["production_id"])
        return {"plan_orders": Sink(released, self._plan)}

    def result(self) -> DataFrame:
        return self.bookings.read().select(
            "workorder_id", "production_id", "workcenter_id", "date_from", "date_to"
        )

    @cached_property
    def _start(self) -> _InitialPlanningState:
        """Load the initial planning state on the first micro-batch and cache it, since the stored tables are static."""
        spark = self.snapshot.spark
        workorder = self.snapshot.workorder
        booking = self.snapshot.declared("booking")
        unbooked = plannable_workorders(
            workorder.select(*_PLANNED_STEP_COLUMNS, "booking_id"), booking
        ).drop("booking_id")
        upcoming = booking.where(F.col("date_to") > timestamp_lit(self._as_of))
        duplicate_check = F.count("workorder_id") > F.count_distinct("workorder_id")
        with lasting_scratch():
            (
                unbooked,
                upcoming,
                (max_referenced_id, has_duplicate_ids),
                (max_stored_id,),
            ) = run_concurrently(
                spark,
                lambda: materialize(unbooked),
                lambda: materialize(upcoming),
                workorder.agg(F.max("booking_id"), duplicate_check).first,
                booking.agg(F.max("booking_id")).first,
            )
        max_id_array = F.array(F.lit(max_referenced_id), F.lit(max_stored_id)).cast(
            "array<long>"
        )
        max_booking_ids = spark.sql("SELECT 1").select(
            F.explode(max_id_array).alias("booking_id")
        )
        return _InitialPlanningState(
            unbooked, upcoming, max_booking_ids, has_duplicate_ids
        )

    def _plan(self, orders: DataFrame, epoch_id: int) -> None:
        initial_state = self._start
        steps = materialize(
            semi_join(initial_state.unbooked_steps, orders, "production_id")
        )
        workorder = append(
            empty_table(self.snapshot.spark, SCHEMAS["workorder"]), steps
        )
        # Orders only use work centers in their own plant, so prune the booking history of other plants.
        prior_bookings = self.bookings.read(before=epoch_id, near=orders).select(
            initial_state.coming_bookings.columns
        )
        current_snapshot = self.snapshot.replace(
            workorder=workorder,
            booking=append(initial_state.coming_bookings, prior_bookings),
        )
        allocation = materialize(
            allocate_capacity(current_snapshot, orders, self._as_of)
        )
        # A slot is assigned to every work order with a matching ID. With duplicate IDs, some are not in `steps`.
        key_snapshot = self.snapshot.replace(
            workorder=(
                self.snapshot.workorder if initial_state.step_ids_repeat else workorder
            ),
            booking=append(
                initial_state.highest_keys, self._highest_keys.read(before=epoch_id)
            ),
        )
        new_bookings = create_bookings(allocation, key_snapshot, self._as_of)
        order_plants = orders.select("production_id", "company_id")
        run_concurrently(
            current_snapshot.spark,
            lambda: self.bookings.append(
                lookup(new_bookings, order_plants, "production_id"), epoch_id
            ),
            lambda: self.rejects.append(reject_unplanned_orders(allocation), epoch_id),
            lambda: self._highest_keys.append(
                new_bookings.selectExpr("max(booking_id) AS booking_id"), epoch_id
            ),
        )


class OrderProgressJob(FeedJob):
    """Update each manufacturing order's progress and next step as work order updates arrive.

    A work order may be updated any number of times. Only its latest record is used.
    """

    feed = "workorder"

    def __init__(self, snapshot: Snapshot, output_dir: Folder):
        super().__init__(snapshot, output_dir)
        schema = """
            production_id long, steps long, done_steps long, open_minutes double, next_workorder_id long,
            last_finished timestamp_ntz"""
        self.progress = UpsertTable(self.folder / "progress", schema, ["production_id"])
        self._steps = UpsertTable(self.folder / "step", SCHEMAS["workorder"], _STEP_KEY)

    def sinks(self, stream_df: DataFrame) -> dict[str, Sink]:
        arrival_key = F.struct("_metadata.file_modification_time", *FILE_ORDER_COLUMNS)
        return {
            "progress": Sink(
                stream_df.select(
                    F.struct("*").alias("step"), arrival_key.alias("arrival")
                ),
                self._track,
            )
        }

    def result(self) -> DataFrame:
        return self.progress.read().where("steps IS NOT NULL")

    def _track(self, updates: DataFrame, epoch_id: int) -> None:
        by_step = updates.groupBy(*[f"step.{name}" for name in _STEP_KEY])
        self._steps.upsert(
            by_step.agg(F.max_by("step", "arrival").alias("step")).select("step.*"),
            epoch_id,
        )
        affected_ids = updates.select("step.production_id").distinct()
        current_progress = production_progress(
            self._steps.read(before=epoch_id + 1, keys=affected_ids)
        )
        # An order whose steps are all cancelled gets a tombstone row of nulls, which replaces its previous row.
        self.progress.upsert(
            affected_ids.join(current_progress, "production_id", "left"), epoch_id
        )
