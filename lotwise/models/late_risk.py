"""Predict the probability that a manufacturing order misses its deadline.

A logistic regression compares an order's available lead time with the time its routing requires, based on
each work center's historical pace and the fraction of the week it operates. Features use only data known
before work starts, so open and completed orders are scored the same way.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions import codes
from lotwise.functions.time import minutes_between, timestamp_lit
from lotwise.models import step_times
from lotwise.operators.bookings import exclude_cancelled
from lotwise.primitives.intervals import filter_valid_intervals
from lotwise.primitives.ordered import OrderedGroups, running_sum
from lotwise.primitives.tables import lookup, semi_join
from lotwise.sources.scratch import materialize
from lotwise.sources.snapshot import Snapshot

_FEATURES = {
    "allowance": "ln(60 + allowed)",
    "work": "ln(60 + work)",
    "elapsed": "ln(60 + elapsed)",
    "tightness": "elapsed / (60 + elapsed + allowed)",
    "steps": "ln(1 + steps)",
}
_REGULARIZATION = 1e-3
_MAX_ITERATIONS = 20


def build_order_features(
    snapshot: Snapshot, steps: DataFrame, step_model: DataFrame
) -> DataFrame:
    """Build features for every order with a deadline, plus the `late` label for completed orders."""
    shift_totals = (
        filter_valid_intervals(
            snapshot.workcenter.selectExpr("workcenter_id", "inline(shifts)")
        )
        .groupBy("workcenter_id")
        .agg(
            F.sum(minutes_between("date_from", "date_to")).alias("working"),
            minutes_between(F.min("date_from"), F.max("date_to")).alias("period"),
        )
    )
    route_totals = (
        step_times.score_steps(steps, step_model)
        .transform(lookup, shift_totals, "workcenter_id", "left")
        .groupBy("production_id")
        .agg(
            F.count("*").alias("steps"),
            F.sum("predicted_minutes").alias("work"),
            F.expr("sum(predicted_minutes * greatest(period / working, 1)) AS elapsed"),
            F.max("finished_at").alias("finished_at"),
        )
    )
    return (
        snapshot.declared("production")
        .where("deadline IS NOT NULL")
        .join(route_totals, "production_id", "left")
        .fillna(0, ["steps", "work", "elapsed"])
        .withColumn(
            "allowed",
            F.greatest(minutes_between("planned_start", "deadline"), F.lit(0.0)),
        )
        .selectExpr(
            "production_id",
            "planned_start",
            "state",
            f"IF(state = '{codes.DONE}', finished_at > deadline, NULL) AS late",
            *[f"{formula} AS {name}" for name, formula in _FEATURES.items()],
        )
    )


def fit_late_model(features: DataFrame) -> DataFrame:
    """Fit on the labelled orders and return a single row with the `intercept` and one weight per feature."""
    labelled = features.where("late IS NOT NULL")
    late_count, on_time_count = labelled.selectExpr(
        "count_if(late)", "count_if(NOT late)"
    ).first()
    weights = {
        "intercept": F.ln(F.lit((late_count + 1) / (on_time_count + 1)))
    } | dict.fromkeys(_FEATURES, 0.0)
    if late_count and on_time_count:
        training_data = labelled.select(
            array_to_vector(F.array(*_FEATURES)).alias("features"),
            F.expr("double(late) AS label"),
        )
        model = LogisticRegression(
            regParam=_REGULARIZATION, maxIter=_MAX_ITERATIONS
        ).fit(training_data)
        weights = dict(
            zip(weights, [model.intercept, *model.coefficients.toArray().tolist()])
        )
    return features.sparkSession.range(1, numPartitions=1).select(
        *[F.lit(weight).alias(name) for name, weight in weights.items()]
    )


def score_orders(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add the `late_risk` probability to the output of `build_order_features`, using a fitted or saved model."""
    weights = model.first()
    log_odds = sum(
        (F.col(name) * weights[name] for name in _FEATURES), F.lit(weights.intercept)
    )
    return features.withColumn("late_risk", 1 / (1 + F.exp(-log_odds)))


def evaluate_auc(scored: DataFrame) -> DataFrame:
    """Return the number of labelled `orders` and the area under the ROC curve (`auc`) of their scores."""
    label_counts = (
        scored.where("late IS NOT NULL")
        .groupBy("late_risk")
        .agg(F.expr("count_if(late) AS late"), F.expr("count_if(NOT late) AS punctual"))
    )
    ranked = OrderedGroups([], label_counts).preceding(
        label_counts, ["late_risk"], below=running_sum("punctual")
    )
    return ranked.selectExpr(
        "coalesce(sum(late + punctual), 0) AS orders",
        "try_divide(sum(late * (below + punctual / 2)), double(sum(late)) * sum(punctual)) AS auc",
    )


def predict_late_productions(
    snapshot: Snapshot, cutoff: datetime
) -> dict[str, DataFrame]:
    """Train on orders planned to start before `cutoff` and score the later ones.

    Returns the two model tables, the scores, and evaluation metrics for the scored orders that have since completed.
    """
    is_training = F.col("planned_start") < timestamp_lit(cutoff)
    steps = materialize(step_times.compute_nominal_steps(snapshot))
    training_steps = semi_join(
        steps, snapshot.production.where(is_training), "production_id"
    )
    step_model = materialize(step_times.fit_step_model(training_steps))
    features = materialize(build_order_features(snapshot, steps, step_model))
    model = fit_late_model(features.where(is_training))
    scored = score_orders(exclude_cancelled(features).where(~is_training), model)
    return {
        "late_step_model": step_model,
        "late_model": model,
        "late_risk": scored.select("production_id", "late_risk"),
        "late_quality": evaluate_auc(scored),
    }
