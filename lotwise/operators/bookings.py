"""Create, release and look up the bookings that hold work order dates."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions import codes
from lotwise.functions.time import timestamp_lit
from lotwise.operators.records import to_rejects, reserve_keys
from lotwise.primitives.tables import append, anti_join, lookup, semi_join, update
from lotwise.session import run_concurrently
from lotwise.sources.scratch import materialize, materialize_counted
from lotwise.sources.snapshot import Snapshot


def filter_by_state(df: DataFrame, states: tuple[str, ...]) -> DataFrame:
    """Return the rows whose `state` is in `states`."""
    return df.where(F.col("state").isin(*states))


def exclude_cancelled(df: DataFrame) -> DataFrame:
    """Filter out cancelled rows, keeping those with a null `state`."""
    return df.where(~F.col("state").eqNullSafe(codes.CANCELLED))


def with_booking_dates(workorder: DataFrame, booking: DataFrame) -> DataFrame:
    """Add `date_from`, `date_to` and `booked_center` from each work order's booking, or nulls if it has none."""
    return lookup(
        workorder,
        _select_booking_dates(booking),
        "booking_id",
        "left",
        spread_nulls_by="workorder_id",
    )


def booked_workorders(workorder: DataFrame, booking: DataFrame) -> DataFrame:
    """Return work orders that have a matching booking, with its `date_from`, `date_to` and `booked_center`."""
    return lookup(workorder, _select_booking_dates(booking), "booking_id")


def _select_booking_dates(booking: DataFrame) -> DataFrame:
    dates = booking.selectExpr(
        "booking_id", "workcenter_id AS booked_center", "date_from", "date_to"
    )
    return dates.dropDuplicates(["booking_id"])


def plannable_workorders(
    workorder: DataFrame, booking: DataFrame, *, replan: bool = False
) -> DataFrame:
    """Return work orders without a booking or, if `replan` is set, all unstarted work orders."""
    if replan:
        return filter_by_state(workorder, codes.UNSTARTED_STEP_STATES)
    booking_ids = booking.select("booking_id").distinct()
    return lookup(
        workorder,
        booking_ids,
        "booking_id",
        "left_anti",
        spread_nulls_by="workorder_id",
    )


def steps_to_plan(
    snapshot: Snapshot, orders: DataFrame, *, replan: bool = False
) -> DataFrame:
    """Return the `plannable_workorders` of `orders`, filtering to those orders before the join with bookings."""
    steps = semi_join(snapshot.declared("workorder"), orders, "production_id")
    return plannable_workorders(steps, snapshot.booking, replan=replan)


def production_span(dated_workorders: DataFrame) -> DataFrame:
    """Return the start of each order's first step and the finish of its last, by routing sequence rather than time."""
    return dated_workorders.groupBy("production_id").agg(
        F.expr("min(struct(seq, workorder_id, date_from)).date_from AS span_start"),
        F.expr("max(struct(seq, workorder_id, date_to)).date_to AS span_finish"),
        F.expr("int(count(*)) AS steps"),
        F.expr("int(count(date_from)) AS booked_steps"),
    )


def release_bookings(snapshot: Snapshot, orders: DataFrame) -> dict[str, DataFrame]:
    """Return the booking and work order tables after removing the bookings for unstarted steps of `orders`."""
    unstarted = semi_join(
        filter_by_state(snapshot.workorder, codes.UNSTARTED_STEP_STATES),
        orders,
        "production_id",
    )
    released_ids = (
        unstarted.where("booking_id IS NOT NULL")
        .selectExpr("booking_id", "true AS _released")
        .distinct()
    )
    flagged = lookup(
        snapshot.workorder,
        released_ids,
        "booking_id",
        "left",
        spread_nulls_by="workorder_id",
    )
    return {
        "booking": anti_join(snapshot.booking, released_ids, "booking_id").distinct(),
        "workorder": flagged.withColumn(
            "booking_id", F.expr("IF(_released, NULL, booking_id)")
        ).drop("_released"),
    }


def create_bookings(
    allocation: DataFrame, snapshot: Snapshot, as_of: datetime
) -> DataFrame:
    """Create a booking for each planned allocation row, with a new surrogate key and its work order's name.

    Only the key column of the snapshot's bookings is read.
    """
    steps = snapshot.workorder.selectExpr(
        "workorder_id", "name", "seq", "booking_id AS old_booking_id"
    )
    planned = (
        allocation.where("status = 'PLANNED'")
        .drop("status", "is_stuck")
        .join(steps, "workorder_id")
    )
    return (
        reserve_keys(planned, snapshot, ["workorder_id"], booking_id=1)
        .withColumnRenamed("new_booking_id", "booking_id")
        .withColumns(
            {"time_type": F.lit(codes.WORK), "created_at": timestamp_lit(as_of)}
        )
    )


def book_slots(
    allocation: DataFrame, snapshot: Snapshot, as_of: datetime
) -> dict[str, DataFrame]:
    """Apply an allocation and return the updated booking, work order and production tables.

    A planned work order's new booking replaces any existing one. Orders without a slot are left unchanged.
    """
    new_bookings = create_bookings(allocation, snapshot, as_of)
    old_ids = (
        new_bookings.selectExpr("old_booking_id AS booking_id").dropna().distinct()
    )
    replaced_ids, (partial_orders, partial_count) = run_concurrently(
        snapshot.spark,
        lambda: materialize(old_ids),
        lambda: materialize_counted(_partially_booked_orders(new_bookings, snapshot)),
    )
    retained_bookings = anti_join(snapshot.booking, replaced_ids, "booking_id")
    step_updates = new_bookings.selectExpr(
        "workorder_id", "workcenter_id", "minutes AS duration_expected", "booking_id"
    )
    dated_steps = new_bookings
    if partial_count:
        order_steps = semi_join(
            snapshot.declared("workorder"), partial_orders, "production_id"
        )
        unchanged_steps = anti_join(
            order_steps,
            semi_join(new_bookings, partial_orders, "production_id"),
            "workorder_id",
        )
        dated_steps = append(
            new_bookings, with_booking_dates(unchanged_steps, retained_bookings)
        )
    production_updates = production_span(dated_steps).selectExpr(
        "production_id", "span_start AS planned_start", "span_finish AS planned_finish"
    )
    return {
        "booking": append(
            retained_bookings, new_bookings.select(snapshot.declared("booking").columns)
        ),
        "workorder": update(snapshot.workorder, step_updates, "workorder_id"),
        "production": update(snapshot.production, production_updates, "production_id"),
    }


def _partially_booked_orders(new_bookings: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return orders only partly covered by `new_bookings`. Only their dates can depend on existing bookings."""
    step_counts = snapshot.workorder.groupBy("production_id").agg(
        F.count("*").alias("steps")
    )
    order_counts = (
        new_bookings.groupBy("production_id").count().join(step_counts, "production_id")
    )
    return order_counts.where("count <> steps").select("production_id")


def reject_unplanned_orders(allocation: DataFrame) -> DataFrame:
    """Return one reject record per unplanned order, identifying the work order that had no available slot."""
    unschedulable_steps = allocation.where("is_stuck")
    return to_rejects(
        unschedulable_steps,
        "plan",
        "production_id",
        "status",
        F.expr("'work order ' || workorder_id"),
    )
