"""Weekly demand forecast per product, using exponential smoothing.

Demand for most products is too intermittent and volatile to show a trend. In backtests, a flat smoothed level
outperformed extrapolating the trend across all products, so the forecast has no trend component.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions import codes
from lotwise.functions.columns import sum_where
from lotwise.functions.time import truncate_to_week
from lotwise.operators import demand
from lotwise.operators.bookings import filter_by_state
from lotwise.sources.scratch import materialize
from lotwise.sources.snapshot import Snapshot

# Weight of each week relative to the following week.
_WEEKLY_DECAY = 0.85


def weekly_demand(snapshot: Snapshot) -> DataFrame:
    """Sum the `qty` of won sales by manufacturable product and creation `week`, excluding returns."""
    orders_df = filter_by_state(snapshot.sale_order, codes.WON_SALE_STATES).select(
        "order_id"
    )
    weekly_df = (
        demand.get_order_lines(orders_df, snapshot.sale_order_line.where("qty > 0"))
        .groupBy("product_id", truncate_to_week("created_at").alias("week"))
        .agg(F.sum("qty").alias("qty"))
    )
    return demand.filter_manufacturable_lines(weekly_df, snapshot.product).drop(
        "product_units"
    )


def forecast_weekly_demand(
    snapshot: Snapshot, first_week: date, weeks: int = 4
) -> dict[str, DataFrame]:
    """Forecast `weeks` weeks, starting with the week containing `first_week`, for every product with prior sales.

    Returns the forecast and its sum of squared errors against actual demand, along with the errors of two
    baselines: forecasting zero and repeating the last week.
    """
    start_monday = F.lit(first_week - timedelta(days=first_week.weekday()))
    actuals_df = materialize(weekly_demand(snapshot))
    history_df = actuals_df.withColumn(
        "age", F.datediff(start_monday, "week") / 7
    ).where("age > 0")
    # Weeks without sales have no rows but count as 0, so sum the weights over all weeks since the first sale.
    total_weight = history_df.selectExpr(
        f"(1 - pow({_WEEKLY_DECAY}, max(age))) / (1 - {_WEEKLY_DECAY})"
    ).scalar()
    forecast_df = (
        history_df.groupBy("product_id")
        .agg(
            F.expr(f"sum(qty * pow({_WEEKLY_DECAY}, age - 1)) AS weighted_qty"),
            sum_where(F.expr("age = 1"), "qty").alias("last_qty"),
        )
        .withColumn("ahead", F.explode(F.lit(list(range(weeks)))))
        .select(
            "product_id",
            F.date_add(start_monday, F.col("ahead") * 7).alias("week"),
            (F.col("weighted_qty") / total_weight).alias("forecast_qty"),
            "last_qty",
        )
    )
    comparison_df = forecast_df.join(actuals_df, ["product_id", "week"], "left").fillna(
        0.0, ["qty"]
    )
    return {
        "demand_forecast": forecast_df.drop("last_qty"),
        "forecast_error": comparison_df.selectExpr(
            "sum(pow(forecast_qty - qty, 2)) AS model_error",
            "sum(pow(qty, 2)) AS zero_error",
            "sum(pow(last_qty - qty, 2)) AS last_week_error",
        ),
    }
