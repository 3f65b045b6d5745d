"""Quality filtering: heuristic rules on length and repetition, followed by a trained classifier.

The classifier is a logistic regression on hashed word and character n-grams. Its margins are calibrated on
held-out labelled rows, so a fixed probability threshold is comparable across models.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.columns import let
from lotwise.llm.batches import (
    Words,
    chunks,
    map_texts,
    mix64,
    rolling_hashes,
    segment_sums,
    to_byte_buffer,
)
from lotwise.llm.documents import SYMBOLS, WORD_PATTERN, or_empty, with_struct_fields
from lotwise.llm.learning import Calibration, sample_labelled_docs, sigmoid

WORD_NGRAM_SIZES = (1, 2)
CHAR_NGRAM_SIZES = (2, 3)
REPEAT_WINDOW = 8

_FEATURE_BITS = 18
_EPOCHS = 8
_LEARNING_RATE = 0.5
_METRIC_TYPES = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_repeat_words": "bigint",
    "probability": "double",
}
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_probability: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Weights of the hashed n-gram features, and the calibration from margin to probability of high quality."""

    weights: np.ndarray
    calibration: Calibration


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = 4000, max_bytes: int = 16 << 20
) -> QualityModel:
    """Fit the classifier to `labels` (`doc_id`, `quality`), sampling at most `max_rows` texts and `max_bytes`.

    A quarter of the sample is held out for calibration. With no labels, every text gets a probability of 0.5.
    """
    sample = sample_labelled_docs(docs, labels, "quality", max_rows, max_bytes)
    training, held_out = sample.split()
    weights = _train_adagrad(list(_vectorize_texts(training.texts)), training.labels)
    margins = np.array(
        [
            weights[features] @ frequencies
            for features, frequencies in _vectorize_texts(held_out.texts)
        ]
    )
    return QualityModel(weights, Calibration.fit(margins, held_out))


def score_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and filter flags without a shuffle, overwriting columns of the same names.

    - `n_words`, `word_chars`, `n_symbols`: counts of words, code points in words, and markup symbols.
    - `n_dup_lines`: number of lines that contain a word and duplicate an earlier line.
    - `n_repeat_words`: number of words covered by eight-word windows that occur more than once in the text.
    - `probability`: predicted probability that the text is high quality.
    - `base_failed`: the text is too short or too repetitive.
    - `kept`: the text passes both rules and meets the probability threshold.

    Null text is treated as empty, so it has zero counts and fails. Rows are scored independently, regardless of id.
    """

    def compute_metrics(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        hashes = words.hashes()
        _, offsets = to_byte_buffer(texts)
        margins = np.zeros(len(texts))
        for rows, features in _extract_ngram_features(texts, words, hashes):
            ngram_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
            margins += segment_sums(
                model.weights[features], ngram_offsets
            ) / np.maximum(np.diff(ngram_offsets), 1)
        columns = [
            words.counts,
            segment_sums(words.in_word & (words.data & 0xC0 != 0x80), offsets),
            segment_sums(_IS_SYMBOL[words.data], offsets),
            segment_sums(_repeated_word_mask(words, hashes), words.offsets),
            model.calibration.probability(margins),
        ]
        return pa.StructArray.from_arrays(columns, list(_METRIC_TYPES))

    schema = ", ".join(f"{name} {dtype}" for name, dtype in _METRIC_TYPES.items())
    too_short = F.col("n_words") < rules.min_words
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return (
        with_struct_fields(
            docs, map_texts(compute_metrics, schema, "text"), _METRIC_TYPES
        )
        .withColumns(
            {
                "n_dup_lines": _count_repeated_lines(),
                "base_failed": too_short | too_repetitive,
            }
        )
        .withColumn(
            "kept",
            ~F.col("base_failed") & (F.col("probability") >= rules.min_probability),
        )
    )


def _count_repeated_lines() -> Column:
    lines = F.filter(
        F.split(or_empty("text"), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))).cast(
        "long"
    )


def _repeated_word_mask(words: Words, hashes: np.ndarray) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    window_hashes = rolling_hashes(hashes, REPEAT_WINDOW)[starts] ^ mix64(
        words.rows[starts].view(np.uint64)
    )
    _, inverse, counts = np.unique(
        window_hashes, return_inverse=True, return_counts=True
    )
    return words.covered(starts[counts[inverse] > 1], REPEAT_WINDOW)


def _extract_ngram_features(
    texts: pa.Array, words: Words, hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hashed feature indices of all n-grams, one pair of arrays per n-gram type."""
    code_points = np.frombuffer(
        words.data.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    char_rows = np.repeat(np.arange(len(texts), dtype=np.int32), pc.utf8_length(texts))
    for tokens, rows, ngram_sizes in (
        (hashes, words.rows, WORD_NGRAM_SIZES),
        (code_points, char_rows, CHAR_NGRAM_SIZES),
    ):
        for n in ngram_sizes:
            end_rows = rows[n - 1 :]
            within_row = end_rows == rows[: len(end_rows)]
            features = (
                rolling_hashes(tokens, n)[: len(within_row)] >> (64 - _FEATURE_BITS)
            ).view(np.int64)
            yield end_rows[within_row], features[within_row]


def _vectorize_texts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a sparse vector per text: feature indices and their frequencies, normalized per n-gram type."""
    for chunk in (texts[rows] for rows in chunks(texts)):
        words = Words(chunk)
        packed_keys, frequencies = [], []
        for rows, features in _extract_ngram_features(chunk, words, words.hashes()):
            unique_keys, counts = np.unique(
                rows.astype(np.int64) << _FEATURE_BITS | features, return_counts=True
            )
            packed_keys.append(unique_keys)
            frequencies.append(counts / np.bincount(rows)[unique_keys >> _FEATURE_BITS])
        unique_keys, inverse = np.unique(
            np.concatenate(packed_keys), return_inverse=True
        )
        totals = np.bincount(inverse, np.concatenate(frequencies)).astype(np.float32)
        rows, features = np.divmod(unique_keys, 1 << _FEATURE_BITS)
        split_indices = np.searchsorted(rows, np.arange(1, len(chunk)))
        yield from zip(
            np.split(features.astype(np.int32), split_indices),
            np.split(totals, split_indices),
        )


def _train_adagrad(
    examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray
) -> np.ndarray:
    """Minimize the logistic loss with AdaGrad, using balanced class weights."""
    weights = np.zeros(1 << _FEATURE_BITS)
    squared_grad_sums = np.full(len(weights), 1e-4)
    sample_weights = np.where(labels, (~labels).sum(), labels.sum()) / max(
        len(labels), 1
    )
    for _ in range(_EPOCHS):
        for (features, frequencies), label, sample_weight in zip(
            examples, labels, sample_weights
        ):
            gradient = (
                sample_weight
                * (sigmoid(weights[features] @ frequencies) - label)
                * frequencies
            )
            squared_grad_sums[features] += gradient**2
            weights[features] -= (
                _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[features])
            )
    return weights.astype(np.float32)
