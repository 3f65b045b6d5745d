"""Queries on shop floor status: production sheets, teams, capacity, schedule and progress."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import candidates
from lotwise.plans.extracts import run_sheets, run_validation
from lotwise.queries import EXTRACT_TIME
from lotwise.reports import capacity, progress, reconciliation, schedule, sewing, sheets
from lotwise.sources.scratch import new_scratch_path
from lotwise.sources.snapshot import read_snapshot


def validate_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run validation and list each referential integrity or value constraint violation with its reason."""
    return (
        run_validation(spark, data_dir, new_scratch_path(spark))["quarantine"]
        .drop("record")
        .distinct()
    )


def production_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cutting, sewing and packing notes of each manufacturing order."""
    snapshot = read_snapshot(spark, data_dir)
    return sheets.production_notes(snapshot.production, snapshot.bom).select(
        "production_id", *sheets.NOTE_COLUMNS
    )


def production_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the production sheet of each manufacturing order and read the sheets back."""
    return run_sheets(spark, data_dir, new_scratch_path(spark))["sheet"]


def sewing_workcenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the work centers eligible to be sewing teams."""
    teams_df = candidates.sewing_workcenters(read_snapshot(spark, data_dir).workcenter)
    return teams_df.select("workcenter_id", "company_id", "name")


def sewing_team_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each product's sewing teams against the eligibility rule."""
    return sewing.sewing_team_audit(read_snapshot(spark, data_dir))


def sewing_team_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sewing team with the product templates that depend on it and its open sewing workload."""
    return sewing.sewing_team_load(read_snapshot(spark, data_dir))


def workcenter_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shift, booked and downtime minutes per work center and day."""
    return capacity.workcenter_utilization(read_snapshot(spark, data_dir))


def plant_bottlenecks(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return each plant's three work centers with the least slack over the next four weeks."""
    return capacity.plant_bottlenecks(read_snapshot(spark, data_dir), as_of)


def outage_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per work center, the pending workload that would have no alternative during an outage."""
    return capacity.outage_exposure(read_snapshot(spark, data_dir))


def booking_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of overlapping bookings on the same work center."""
    return capacity.booking_conflicts(read_snapshot(spark, data_dir).booking)


def reconcile_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings that are orphaned, shared or cancelled, or have a work center or duration mismatch."""
    return reconciliation.reconcile_bookings(read_snapshot(spark, data_dir))


def workcenter_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group work centers into pools that can share work, directly or transitively."""
    return capacity.workcenter_pools(read_snapshot(spark, data_dir))


def plan_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the booked work orders of each plan in chronological order."""
    return schedule.plan_timeline(read_snapshot(spark, data_dir))


def production_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's booked start and finish, and whether it is scheduled past its deadline."""
    return schedule.order_spans(read_snapshot(spark, data_dir))


def route_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the steps that are booked to start before their predecessor ends."""
    return schedule.route_order_violations(read_snapshot(spark, data_dir))


def delay_propagation(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return booked work at risk from overdue steps, propagating delays along routes and work center queues."""
    return schedule.delay_propagation(read_snapshot(spark, data_dir), as_of)


def plan_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan's size, booked and completed step counts, and date range."""
    return progress.plan_progress(read_snapshot(spark, data_dir))


def work_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and peak concurrent number of in-progress orders per plant and day."""
    return progress.work_in_progress(read_snapshot(spark, data_dir))


def schedule_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare completed work with its schedule, per work center and week."""
    return progress.schedule_adherence(read_snapshot(spark, data_dir))


def approx_overrun_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of the actual-to-expected duration ratio per plant and step name."""
    return progress.overrun_quantiles(read_snapshot(spark, data_dir))
