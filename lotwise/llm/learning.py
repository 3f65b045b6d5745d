"""Shared classifier utilities: size-bounded sampling of labelled texts and score calibration."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.documents import or_empty
from lotwise.primitives.tables import append
from lotwise.sources.scratch import materialize, scratch_scope

NUM_FOLDS = 4

_NEWTON_STEPS = 50
_MAX_STEP_HALVINGS = 30
_RIDGE_PENALTY = 1e-3


class Sample(NamedTuple):
    """Shuffled labelled texts, with weights that correct for the over- or undersampling of each class."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    def folds(self) -> np.ndarray:
        """Assign each text to a fold, stratified by label."""
        return (
            np.where(self.labels, np.cumsum(self.labels), np.cumsum(~self.labels))
            % NUM_FOLDS
        )

    def where(self, mask: np.ndarray) -> "Sample":
        """Filter the sample by a boolean mask."""
        return Sample(
            self.texts.filter(pa.array(mask, pa.bool_())),
            self.labels[mask],
            self.weights[mask],
        )

    def split(self, fold: int = 0) -> tuple["Sample", "Sample"]:
        """Split into training and validation samples, holding out the given fold."""
        return self.where(self.folds() != fold), self.where(self.folds() == fold)


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    max_bytes: int,
    preprocess: Callable[[Column], Column] = or_empty,
) -> Sample:
    """Sample untruncated texts up to `max_rows` and `max_bytes`, with half of each limit per class of `label_col`.

    Sampling is deterministic. Null labels and ids are ignored, an id with conflicting labels is treated as
    positive, and an id with several texts contributes only one. `preprocess` is applied to the sampled texts.
    """
    with scratch_scope(docs.sparkSession):
        labelled = materialize(
            labels.select("doc_id", F.col(label_col).cast("boolean").alias("label"))
            .dropna()
            .groupBy("doc_id")
            .agg(F.max("label").alias("label"))
            .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        )
        order = [F.xxhash64("doc_id"), "doc_id"]
        sampled = append(
            *[
                labelled.where(cond).orderBy(*order).limit(max_rows // 2)
                for cond in ("label", "NOT label")
            ]
        )
        # `sampled` has at most `max_rows` rows, which bounds the size of the broadcast and the window partitions.
        table = (
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled), "doc_id")
            .groupBy("doc_id", "label")
            .agg(preprocess(F.max("text")).alias("text"))
            .where(F.octet_length("text") <= max_bytes // 2)
            .withColumn(
                "bytes",
                F.sum(F.octet_length("text")).over(
                    Window.partitionBy("label").orderBy(*order)
                ),
            )
            .where(F.col("bytes") <= max_bytes // 2)
            .select("text", "label", F.xxhash64("label", "doc_id").alias("place"))
            .toArrow()
            .sort_by("place")
        )
        (positive_rate,) = labelled.agg(F.avg(F.col("label").cast("int"))).first()
    is_positive = np.asarray(table["label"], bool)
    class_priors = np.where(is_positive, positive_rate or 0, 1 - (positive_rate or 0))
    weights = (
        class_priors
        * len(is_positive)
        / np.where(is_positive, is_positive.sum(), (~is_positive).sum())
    )
    return Sample(table["text"].combine_chunks(), is_positive, weights)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


class Calibration(NamedTuple):
    """Platt scaling parameters that map raw scores to probabilities (Platt, 1999), and the final training loss."""

    slope: float
    intercept: float
    loss: float

    @classmethod
    def fit(cls, scores: np.ndarray, sample: Sample) -> "Calibration":
        """Fit the parameters by Newton's method. Label smoothing keeps them finite if the classes are separable."""
        n_positive = sample.labels.sum()
        n_negative = (~sample.labels).sum()
        targets = np.where(
            sample.labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        inputs = np.column_stack([scores, np.ones(len(scores))])
        weighted = inputs.T * sample.weights

        def loss(params: np.ndarray) -> float:
            logits = inputs @ params
            return (
                sample.weights @ (np.logaddexp(0, logits) - targets * logits)
                + _RIDGE_PENALTY * params @ params / 2
            )

        params = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(inputs @ params)
            gradient = weighted @ (probs - targets) + _RIDGE_PENALTY * params
            step = np.linalg.solve(
                (weighted * probs * (1 - probs)) @ inputs + _RIDGE_PENALTY * np.eye(2),
                gradient,
            )
            candidates, current_loss = (
                params - step / 2**i for i in range(_MAX_STEP_HALVINGS)
            ), loss(params)
            next_params = next(
                (
                    candidate
                    for candidate in candidates
                    if loss(candidate) < current_loss
                ),
                None,
            )
            if next_params is None:
                break
            params = next_params
        return cls(*map(float, params), float(loss(params)))

    def probability(self, scores: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class."""
        return sigmoid(self.slope * scores + self.intercept)
