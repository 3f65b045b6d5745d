"""Predict step durations with per-work-center models fitted to actual durations."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions import codes
from lotwise.functions.quantities import cycle_count
from lotwise.functions.time import timestamp_lit
from lotwise.operators import routing
from lotwise.operators.bookings import exclude_cancelled
from lotwise.primitives.tables import append, lookup
from lotwise.sources.scratch import materialize
from lotwise.sources.snapshot import Snapshot

_HAS_ACTUAL_DURATION = f"state = '{codes.DONE}' AND duration_actual > 0"
# Steps that deviate from their work center's typical pace by more than this factor are treated as timer errors.
_OUTLIER_FACTOR = 2.5
# Prior strength, as a pseudo-count of steps, for shrinking each work center towards the global pace.
_PRIOR_STEPS = 1
# Ridge penalty on the extra minutes, for work centers whose step durations vary too little to estimate them.
_EXTRA_RIDGE = 1e-4


def fit_workcenter_times(snapshot: Snapshot, min_samples: int = 10) -> DataFrame:
    """Fit a least-squares regression of actual duration on nominal run time for each work center.

    The intercept is the actual setup time and the slope is the `pace`, the inverse of efficiency.
    """
    run_minutes = cycle_count(routing.in_product_units(), "capacity") * F.col(
        "time_cycle"
    )
    return (
        routing.get_order_steps(snapshot)
        .where(
            f"{_HAS_ACTUAL_DURATION} AND capacity > 0 AND time_cycle > 0 AND qty IS NOT NULL"
        )
        .select(
            "workcenter_id", run_minutes.alias("x"), F.col("duration_actual").alias("y")
        )
        .groupBy("workcenter_id")
        .agg(
            F.count("*").alias("samples"),
            F.regr_intercept("y", "x").alias("setup_minutes"),
            F.regr_slope("y", "x").alias("pace"),
            F.expr("min(x) < max(x) AS varies"),
        )
        .where(f"samples >= {min_samples} AND varies")
        .selectExpr(
            "workcenter_id",
            "samples",
            "setup_minutes",
            "pace",
            "IF(pace > 0, 100 / pace, NULL) AS efficiency",
        )
    )


def compute_nominal_steps(snapshot: Snapshot) -> DataFrame:
    """Compute each work order's `nominal` minutes from current master data, or use the stored duration or null."""
    steps = routing.get_order_steps(snapshot).withColumn(
        "computed", routing.minutes_for_order()
    )
    return steps.selectExpr(
        "workorder_id",
        "production_id",
        "workcenter_id",
        "state",
        "finished_at",
        "duration_expected",
        "duration_actual",
        "CASE WHEN computed > 0 THEN computed WHEN duration_expected > 0 THEN duration_expected END AS nominal",
    )


def fit_step_model(steps: DataFrame) -> DataFrame:
    """Fit `factor * nominal + extra_minutes` per work center on `compute_nominal_steps` rows with actual durations.

    The model is a DataFrame because it grows with the number of work centers. The row with a null work center
    holds the global factor and `typical_minutes`, the fallback for steps with no nominal duration. Errors
    scale with step duration, so the regression is fitted to the ratio of actual to nominal duration.
    """
    timed_steps = steps.where(_HAS_ACTUAL_DURATION).selectExpr(
        "workcenter_id",
        "duration_actual",
        "duration_actual / nominal AS ratio",
        "1 / nominal AS brevity",
    )
    global_params = materialize(
        timed_steps.selectExpr(
            "coalesce(percentile_approx(ratio, 0.5), 1) AS factor",
            "coalesce(percentile_approx(duration_actual, 0.5), 0) AS typical_minutes",
        )
    )
    geometric_means = timed_steps.groupBy("workcenter_id").agg(
        F.expr("exp(avg(ln(ratio))) AS usual")
    )
    prior = _PRIOR_STEPS * global_params.select("factor").scalar()
    factor = (F.expr("ratios - extra_minutes * brevities") + prior) / (
        F.col("samples") + _PRIOR_STEPS
    )
    workcenter_params = (
        lookup(timed_steps, geometric_means, "workcenter_id")
        .where(f"ratio BETWEEN usual / {_OUTLIER_FACTOR} AND usual * {_OUTLIER_FACTOR}")
        .groupBy("workcenter_id")
        .agg(
            F.count("*").alias("samples"),
            F.sum("ratio").alias("ratios"),
            F.sum("brevity").alias("brevities"),
            F.expr(
                f"regr_sxy(ratio, brevity) / (regr_sxx(ratio, brevity) + {_EXTRA_RIDGE}) AS extra_minutes"
            ),
        )
        .withColumn("factor", factor)
    )
    return append(
        workcenter_params.select("workcenter_id", "samples", "factor", "extra_minutes"),
        global_params,
    )


def score_steps(steps: DataFrame, model: DataFrame) -> DataFrame:
    """Add non-null, non-negative `predicted_minutes` to `compute_nominal_steps` rows using a fitted or saved model."""
    defaults = model.where("workcenter_id IS NULL").first()
    workcenter_params = model.select("workcenter_id", "factor", "extra_minutes")
    prediction = F.coalesce(
        F.expr("factor * nominal + extra_minutes"),
        F.col("nominal") * defaults.factor,
        F.lit(defaults.typical_minutes),
    )
    steps_with_params = lookup(steps, workcenter_params, "workcenter_id", "left")
    return steps_with_params.select(
        *steps.columns, F.greatest(prediction, F.lit(0.0)).alias("predicted_minutes")
    )


def predict_step_minutes(snapshot: Snapshot, cutoff: datetime) -> dict[str, DataFrame]:
    """Train on steps finished before `cutoff` and predict durations for all later and open steps.

    Returns the model, the predictions, and the mean absolute error of both the predictions and the
    stored durations on steps finished since the cutoff.
    """
    steps = materialize(compute_nominal_steps(snapshot))
    is_training = F.coalesce(F.col("finished_at") < timestamp_lit(cutoff), F.lit(False))
    model = materialize(fit_step_model(steps.where(is_training)))
    scored = score_steps(exclude_cancelled(steps).where(~is_training), model)
    return {
        "step_model": model,
        "step_prediction": scored.select("workorder_id", "predicted_minutes"),
        "step_error": scored.where(
            f"{_HAS_ACTUAL_DURATION} AND duration_expected > 0"
        ).selectExpr(
            "count(*) AS steps",
            "avg(abs(predicted_minutes - duration_actual)) AS model_error",
            "avg(abs(duration_expected - duration_actual)) AS stored_error",
        ),
    }
