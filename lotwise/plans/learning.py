"""Jobs that train models, write them with their predictions and holdout error, and run batch scoring."""

from datetime import date, datetime

from pyspark.sql import SparkSession

from lotwise.models import late_risk, step_times
from lotwise.models.demand_forecast import forecast_weekly_demand
from lotwise.operators.bookings import exclude_cancelled
from lotwise.sources.outputs import Folder, Tables, run_job
from lotwise.sources.snapshot import Snapshot, read_snapshot


def run_step_learning(
    spark: SparkSession, input_dir: Folder, output_dir: Folder, *, cutoff: datetime
) -> Snapshot:
    """Train a model of actual step durations on work finished before the cutoff, and predict the remaining steps.

    Writes `step_model`, `step_prediction` and `step_error`.
    """
    return run_job(
        spark, step_times.predict_step_minutes, input_dir, output_dir, cutoff=cutoff
    )


def run_step_scoring(
    spark: SparkSession, input_dir: Folder, output_dir: Folder, *, model_dir: str
) -> Snapshot:
    """Predict the duration of unfinished work orders with a previously trained model.

    Writes `step_prediction`. `model_dir` is the output directory of `run_step_learning`.
    """

    def score_steps(snapshot: Snapshot, model_dir: str) -> Tables:
        steps = exclude_cancelled(step_times.compute_nominal_steps(snapshot)).where(
            "finished_at IS NULL"
        )
        predictions = step_times.score_steps(
            steps, read_snapshot(spark, model_dir)["step_model"]
        )
        return {
            "step_prediction": predictions.select("workorder_id", "predicted_minutes")
        }

    return run_job(spark, score_steps, input_dir, output_dir, model_dir=model_dir)


def run_late_learning(
    spark: SparkSession, input_dir: Folder, output_dir: Folder, *, cutoff: datetime
) -> Snapshot:
    """Train a missed-deadline classifier on orders due to start before the cutoff, and score the remaining orders.

    Writes `late_model`, `late_step_model`, `late_risk` and `late_quality`.
    """
    return run_job(
        spark, late_risk.predict_late_productions, input_dir, output_dir, cutoff=cutoff
    )


def run_late_scoring(
    spark: SparkSession, input_dir: Folder, output_dir: Folder, *, model_dir: str
) -> Snapshot:
    """Score orders whose outcome is not yet known with a previously trained model.

    Writes `late_risk`. `model_dir` is the output directory of `run_late_learning`.
    """

    def score_orders(snapshot: Snapshot, model_dir: str) -> Tables:
        models = read_snapshot(spark, model_dir)
        features = late_risk.build_order_features(
            snapshot,
            step_times.compute_nominal_steps(snapshot),
            models["late_step_model"],
        )
        predictions = late_risk.score_orders(
            exclude_cancelled(features).where("late IS NULL"), models["late_model"]
        )
        return {"late_risk": predictions.select("production_id", "late_risk")}

    return run_job(spark, score_orders, input_dir, output_dir, model_dir=model_dir)


def run_forecast(
    spark: SparkSession,
    input_dir: Folder,
    output_dir: Folder,
    *,
    first_week: date,
    weeks: int = 4
) -> Snapshot:
    """Forecast each product's weekly demand from sales recorded before `first_week`.

    Writes `demand_forecast` and `forecast_error`.
    """
    return run_job(
        spark,
        forecast_weekly_demand,
        input_dir,
        output_dir,
        first_week=first_week,
        weeks=weeks,
    )
