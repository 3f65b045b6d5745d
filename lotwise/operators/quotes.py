"""Compute promised delivery dates for orders before they are booked."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.operators.bookings import production_span, with_booking_dates
from lotwise.primitives.tables import semi_join, update
from lotwise.sources.snapshot import Snapshot


def compute_promise_dates(
    snapshot: Snapshot, orders: DataFrame, routes: DataFrame
) -> DataFrame:
    """Aggregate the steps quoted by `plan_routes` and those already booked into one row per order."""
    steps = semi_join(snapshot.declared("workorder"), orders, "production_id")
    steps_with_dates = update(
        with_booking_dates(steps, snapshot.booking),
        routes.select("workorder_id", "date_from", "date_to"),
        "workorder_id",
    )
    quoted_counts = routes.groupBy("production_id").agg(
        F.count("*").alias("quoted_steps")
    )
    return (
        production_span(steps_with_dates)
        .join(quoted_counts, "production_id", "left")
        .join(orders.select("production_id", "deadline"), "production_id")
        .withColumn("complete", F.expr("booked_steps = steps"))
        .selectExpr(
            "production_id",
            "IF(complete, 'PLANNED', 'NO_SLOT') AS status",
            "int(coalesce(quoted_steps, 0)) AS steps_to_plan",
            "IF(complete, span_start, NULL) AS promised_start",
            "IF(complete, span_finish, NULL) AS promised_finish",
            "IF(complete, span_finish > deadline, NULL) AS late",
        )
    )
