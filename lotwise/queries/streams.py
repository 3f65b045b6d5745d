"""Queries that replay a stored table through a streaming job and return the final output table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lotwise.queries import EXTRACT_TIME
from lotwise.sources.scratch import new_scratch_path
from lotwise.sources.snapshot import read_snapshot
from lotwise.streaming.bookings import BookedLoadJob, BookingAlertsJob
from lotwise.streaming.demand import DailyDemandJob, MergeRequestsJob, OpenDemandJob
from lotwise.streaming.orders import OrderProgressJob, PlanOrdersJob, SplitOrdersJob


def stream_merge_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay merge requests and return the demand of those accepted on arrival."""
    return MergeRequestsJob(
        read_snapshot(spark, data_dir), new_scratch_path(spark)
    ).replay()


def stream_open_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay sales lines and return the confirmed, unmerged demand per product."""
    return OpenDemandJob(
        read_snapshot(spark, data_dir), new_scratch_path(spark)
    ).replay()


def stream_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay sales lines and return the ordered quantity per product and day, separating out late arrivals."""
    return DailyDemandJob(
        read_snapshot(spark, data_dir), new_scratch_path(spark)
    ).replay()


def stream_split_productions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay draft orders and return the lots they were split into on arrival."""
    return SplitOrdersJob(
        read_snapshot(spark, data_dir), new_scratch_path(spark)
    ).replay()


def stream_plan_productions(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Replay orders and return the bookings created as they were released."""
    return PlanOrdersJob(
        read_snapshot(spark, data_dir), new_scratch_path(spark), as_of=as_of
    ).replay()


def stream_production_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay work orders and return each manufacturing order's progress and next step."""
    return OrderProgressJob(
        read_snapshot(spark, data_dir), new_scratch_path(spark)
    ).replay()


def stream_booked_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay bookings and return the booked time per work center and day."""
    return BookedLoadJob(
        read_snapshot(spark, data_dir), new_scratch_path(spark)
    ).replay()


def stream_booking_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay bookings and return those that overlap older bookings."""
    return BookingAlertsJob(
        read_snapshot(spark, data_dir), new_scratch_path(spark)
    ).replay()
