"""Queries that find, quote, book and release work center time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.functions import codes, time
from lotwise.operators import (
    allocation,
    bookings,
    calendars,
    candidates,
    demand,
    pegging,
    route_search,
    sequencing,
    slots,
)
from lotwise.plans.flow import run_flow
from lotwise.plans.scheduling import run_quote, run_release, run_schedule
from lotwise.primitives.tables import anti_join
from lotwise.queries import EXTRACT_TIME
from lotwise.reports import schedule
from lotwise.sources.scratch import materialize, new_scratch_path
from lotwise.sources.snapshot import Snapshot, read_snapshot


def earliest_start(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the start time of each order's slot search: the later of its planned start and `as_of`."""
    start_col = time.earliest_start("planned_start", as_of).alias("earliest_start")
    return read_snapshot(spark, data_dir).production.select(
        "production_id", "planned_start", start_col
    )


def plannable_workorders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the work orders that have no booking."""
    snapshot = read_snapshot(spark, data_dir)
    unbooked_df = bookings.plannable_workorders(snapshot.workorder, snapshot.booking)
    return unbooked_df.select("workorder_id", "production_id", "state")


def default_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work order's assigned work center and its direct alternatives, ranked by preference."""
    snapshot = read_snapshot(spark, data_dir)
    candidates_df = candidates.default_candidates(
        snapshot.workorder, snapshot.workcenter
    )
    return candidates_df.selectExpr(
        "workorder_id", "posexplode(candidate_ids) AS (preference, workcenter_id)"
    )


def candidate_workcenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work order's usable work centers, ranked by preference, with the duration on each."""
    preference_window = Window.partitionBy("workorder_id").orderBy("preference")
    return candidates.with_candidate_durations(
        _get_usable_candidates(read_snapshot(spark, data_dir))
    ).select(
        "workorder_id",
        "workcenter_id",
        F.row_number().over(preference_window).alias("candidate_no"),
        "is_own",
        "minutes",
    )


def candidate_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each work order's minutes per candidate from current master data, ignoring stored durations."""
    durations_df = candidates.with_candidate_durations(
        _get_usable_candidates(read_snapshot(spark, data_dir)), trust_stored=False
    )
    return durations_df.select("workorder_id", "workcenter_id", "minutes")


def free_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work center's free intervals: its shifts minus its bookings."""
    snapshot = read_snapshot(spark, data_dir)
    return calendars.free_intervals(snapshot.workcenter, snapshot.booking)


def first_slot(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the earliest slot, if any, per candidate for each unbooked work order of a released order."""
    slots_df = _find_candidate_slots(read_snapshot(spark, data_dir), as_of).where(
        "date_from IS NOT NULL"
    )
    return slots_df.select("workorder_id", "workcenter_id", "date_from", "date_to")


def best_workcenter(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Select the earliest-finishing candidate independently for each unbooked work order of a released order."""
    return slots.best_workcenter(
        _find_candidate_slots(read_snapshot(spark, data_dir), as_of)
    )


def allocate_capacity(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Dry-run finite-capacity scheduling and flag the blocking step of each unscheduled order."""
    snapshot = read_snapshot(spark, data_dir)
    return allocation.allocate_capacity(snapshot, _released(snapshot), as_of)


def book_slots(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the booking table after applying the finite-capacity schedule."""
    snapshot = read_snapshot(spark, data_dir)
    allocation_df = materialize(
        allocation.allocate_capacity(snapshot, _released(snapshot), as_of)
    )
    return bookings.book_slots(allocation_df, snapshot, as_of)["booking"]


def plan_workorders(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Run finite-capacity scheduling for all plants and return the slot of each processed work order."""
    return run_schedule(spark, data_dir, new_scratch_path(spark), as_of=as_of)[
        "allocation"
    ]


def replan_workorders(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Replan all unstarted work and return the slot of each processed work order."""
    return run_schedule(
        spark, data_dir, new_scratch_path(spark), as_of=as_of, replan=True
    )["allocation"]


def replan_impact(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Preview a replan, returning each order's number of moved steps and change in finish time."""
    snapshot = read_snapshot(spark, data_dir)
    replanned_df = allocation.allocate_capacity(
        snapshot, _released(snapshot), as_of, replan=True
    )
    return schedule.replan_impact(snapshot, replanned_df)


def plan_routes(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Plan each unfinished order's route independently and return the steps used for quoting."""
    snapshot = read_snapshot(spark, data_dir)
    return route_search.plan_routes(
        snapshot,
        bookings.filter_by_state(snapshot.production, codes.UNFINISHED_ORDER_STATES),
        as_of,
    )


def promise_dates(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Run the quoting job and return the promised start and finish of each unfinished order."""
    return run_quote(spark, data_dir, new_scratch_path(spark), as_of=as_of)["quote"]


def release_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the bookings of all unstarted work and return the remaining bookings."""
    remaining_df = run_release(spark, data_dir, new_scratch_path(spark)).booking
    return remaining_df.select(
        "booking_id", "workcenter_id", "date_from", "date_to", "name", "time_type"
    )


def orders_to_schedule(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Run the end-to-end pipeline from sales orders to bookings and return each new order with its dates."""
    return run_flow(spark, data_dir, new_scratch_path(spark), as_of=as_of)[
        "scheduled_order"
    ].drop("production_id")


def sales_order_ready_dates(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Run the end-to-end pipeline and return the ready date of each sales order merged in this run."""
    flow_result = run_flow(spark, data_dir, new_scratch_path(spark), as_of=as_of)
    existing_plans_df = read_snapshot(spark, data_dir).plan
    merged_df = anti_join(
        flow_result.sale_order.where("batch_id IS NOT NULL"),
        existing_plans_df,
        "batch_id",
    )
    return pegging.ready_dates(
        merged_df,
        demand.order_needs(demand.get_batch_lines(flow_result, merged_df)),
        flow_result["scheduled_order"],
    )


def improve_plan_order(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Search for a scheduling sequence per plant that misses fewer deadlines than sorting by planned start."""
    snapshot = read_snapshot(spark, data_dir)
    return sequencing.improve_plan_order(snapshot, _released(snapshot), as_of)


def _released(snapshot: Snapshot) -> DataFrame:
    return bookings.filter_by_state(snapshot.production, codes.RELEASED_ORDER_STATES)


def _get_usable_candidates(snapshot: Snapshot) -> DataFrame:
    return candidates.candidate_workcenters(
        snapshot.workorder, snapshot.production, snapshot
    ).where("is_usable")


def _find_candidate_slots(snapshot: Snapshot, as_of: datetime) -> DataFrame:
    orders_df = _released(snapshot)
    requests_df = slots.build_slot_requests(
        bookings.steps_to_plan(snapshot, orders_df), orders_df, snapshot, as_of
    )
    return slots.first_slot(
        requests_df,
        calendars.Calendars(snapshot.workcenter, snapshot.booking, since=as_of),
    )
