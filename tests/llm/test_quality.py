"""Tests for quality metrics against reference SQL and hand-computed values, and for the classifier on held-out data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lotwise.llm import queries, sql
from lotwise.llm.documents import read_table
from lotwise.llm.learning import Calibration, Sample, sample_labelled_docs, sigmoid
from lotwise.llm.quality import fit_quality, score_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support.comparing import assert_same_rows, rows_of, collect_sorted_tuples

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_sample_corpus_metrics_match_reference_sql(spark, sample_dir, corpus):
    rows = rows_of(queries.quality_verdicts(spark, sample_dir))
    metrics = [
        {name: row[name] for name in ("doc_id", *METRIC_COLUMNS)} for row in rows
    ]
    assert_same_rows(metrics, corpus(sql.load_statement("quality_measures")))
    assert all(
        row["kept"] == (not row["base_failed"] and row["probability"] >= 0.5)
        for row in rows
    )


def test_held_out_probabilities_are_accurate_and_calibrated(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality(docs_df, labels_df.where("doc_id % 3 > 0"))
    held_out_df = score_quality(
        docs_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id"), model
    ).where("n_words >= 20")
    labels, probabilities = np.array(
        collect_sorted_tuples(held_out_df, "quality", "probability")
    ).T
    assert (probabilities[labels == 1] >= 0.5).mean() >= 0.98
    assert (probabilities[labels == 0] < 0.5).mean() >= 0.85
    assert ((probabilities - labels) ** 2).mean() < 0.03


def test_edge_case_rows_and_rule_boundaries(spark):
    base_words = random_words(random.Random(1), 200_000)
    cases = {
        "short": base_words[:19],
        "long enough": base_words[:20],
        "30% repeats": base_words[:51] + base_words[:9],
        "over 30%": base_words[:50] + base_words[:9],
        "very long": base_words + base_words[:8],
    }
    rows = [(None, " ".join(words), name) for name, words in cases.items()]
    rows += [(1, text, "odd") for text in EDGE_CASE_TEXTS] + [
        (1, "a|b\n \n \na|b\na|b \na|b", "lines")
    ] * 2
    docs_df = with_conflicting_columns(make_documents_df(spark, rows, "name"))
    untrained_model = fit_quality(
        docs_df,
        spark.createDataFrame([(None, 1), (1, None)], "doc_id long, quality int"),
    )
    scored_rows = rows_of(score_quality(docs_df, untrained_model))
    assert len(scored_rows) == len(rows) and {
        row["probability"] for row in scored_rows
    } == {0.5}
    for row in scored_rows:
        assert (row["n_words"], row["word_chars"]) == (
            len(words_of(row["text"])),
            len("".join(words_of(row["text"]))),
        )
    assert {
        (row["name"], row["n_dup_lines"], row["n_repeat_words"], row["kept"])
        for row in scored_rows
    } == {
        ("short", 0, 0, False),
        ("long enough", 0, 0, True),
        ("30% repeats", 0, 18, True),
        ("over 30%", 0, 18, False),
        ("very long", 0, 16, True),
        ("odd", 0, 0, False),
        ("lines", 2, 0, False),
    }
    assert (
        collect_sorted_tuples(
            score_quality(make_documents_df(spark, []), untrained_model)
        )
        == []
    )


def test_sample_respects_size_limits_and_weights_restore_class_proportions(spark):
    docs_df = spark.range(1000).selectExpr(
        "id AS doc_id", "repeat('x', IF(id % 10 = 0, 10, 20)) AS text"
    )
    labels_df = spark.range(5000).selectExpr("id AS doc_id", "id % 10 = 0 AS rare")
    sample = sample_labelled_docs(
        docs_df, labels_df, "rare", max_rows=100, max_bytes=1200
    )
    assert (sample.labels.sum(), (~sample.labels).sum()) == (50, 30)
    assert np.average(sample.labels, weights=sample.weights) == pytest.approx(0.1)


def test_calibration_recovers_a_logistic_curve():
    rng = np.random.default_rng(1)
    raw_scores = rng.normal(size=20_000)
    labels = rng.random(len(raw_scores)) < sigmoid(3 * raw_scores - 1)
    calibration = Calibration.fit(
        raw_scores, Sample(pa.nulls(len(labels)), labels, np.ones(len(labels)))
    )
    assert calibration[:2] == pytest.approx((3, -1), abs=0.1)
