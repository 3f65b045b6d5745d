"""Queries that train models on historical data. The default cutoffs hold out the last weeks of the extract."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from lotwise.models import sewing_teams, step_times
from lotwise.plans.learning import run_forecast, run_late_learning, run_step_learning
from lotwise.queries import EXTRACT_TIME
from lotwise.sources.scratch import new_scratch_path
from lotwise.sources.snapshot import read_snapshot

TWO_WEEKS_BEFORE_EXTRACT = EXTRACT_TIME - timedelta(weeks=2)
FOUR_WEEKS_BEFORE_EXTRACT = EXTRACT_TIME - timedelta(weeks=4)
FIRST_FORECAST_WEEK = FOUR_WEEKS_BEFORE_EXTRACT.date()


def fit_workcenter_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each work center's setup time and efficiency from actual durations."""
    return step_times.fit_workcenter_times(read_snapshot(spark, data_dir))


def predict_step_minutes(
    spark: SparkSession, data_dir: str, cutoff: datetime = TWO_WEEKS_BEFORE_EXTRACT
) -> DataFrame:
    """Predict durations of recent and open work orders, training on work finished before `cutoff`."""
    return run_step_learning(spark, data_dir, new_scratch_path(spark), cutoff=cutoff)[
        "step_prediction"
    ]


def predict_late_productions(
    spark: SparkSession, data_dir: str, cutoff: datetime = FOUR_WEEKS_BEFORE_EXTRACT
) -> DataFrame:
    """Predict the risk that recent and open orders miss their deadline, training on orders before `cutoff`."""
    return run_late_learning(spark, data_dir, new_scratch_path(spark), cutoff=cutoff)[
        "late_risk"
    ]


def forecast_weekly_demand(
    spark: SparkSession, data_dir: str, first_week: date = FIRST_FORECAST_WEEK
) -> DataFrame:
    """Forecast four weeks of ordered quantity per product from sales entered before `first_week`."""
    return run_forecast(
        spark, data_dir, new_scratch_path(spark), first_week=first_week
    )["demand_forecast"]


def suggest_sewing_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top three sewing teams for each sewn product with no assigned team."""
    return sewing_teams.suggest_sewing_teams(read_snapshot(spark, data_dir))
