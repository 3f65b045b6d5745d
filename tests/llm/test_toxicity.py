"""Tests for toxicity scoring on held-out documents and edge-case rows. The insults are made up for these tests."""

import random
import zlib

import numpy as np
import pytest

from lotwise.llm import queries
from lotwise.llm.toxicity import (
    REJECT_THRESHOLD,
    drop_toxic,
    fit_toxicity,
    toxicity_score,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    with_conflicting_columns,
)
from tests.support.comparing import rows_of, collect_sorted_tuples

INSULTS = ["grumblefoot", "snarkwit", "blötkopf"]
LABEL_SCHEMA = "doc_id long, toxic int"


def generate_text(rng: random.Random, length: int, insults: int = 0) -> str:
    return " ".join(
        [*random_words(rng, length, 3000), *rng.choices(INSULTS, k=insults)]
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, 60, insults=2 * (doc_id % 5 == 0)))
        for doc_id in range(400)
    ]
    edge_case_rows = [
        (None, "no id"),
        (1, "a second text for one id"),
        *enumerate(EDGE_CASE_TEXTS, 400),
    ]
    labels = [
        *[(doc_id, int(doc_id % 5 == 0)) for doc_id in range(420)],
        (None, 1),
        (3, None),
        (5, 0),
    ]
    return fit_toxicity(
        with_conflicting_columns(make_documents_df(spark, rows + edge_case_rows)),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )


def test_held_out_recall_and_false_positive_rate(spark, sample_dir, corpus):
    scored_by_id = {
        row["doc_id"]: row
        for row in rows_of(queries.toxicity_scores(spark, sample_dir))
    }
    assert len(scored_by_id) == len(corpus("SELECT doc_id FROM documents"))
    for doc_id, row in scored_by_id.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    held_out_labels = [
        label
        for label in corpus("FROM labels")
        if scored_by_id[label["doc_id"]]["held_out"]
    ]
    toxic, predicted = np.array(
        [
            (label["toxic"], scored_by_id[label["doc_id"]]["predicted"])
            for label in held_out_labels
        ],
        bool,
    ).T
    assert predicted[toxic].mean() >= 0.8
    assert predicted[~toxic].mean() <= 0.03


def test_detects_insults_case_insensitively_and_at_end_of_long_text(spark, model):
    rng = random.Random(2)
    texts = [
        generate_text(rng, 80),
        generate_text(rng, 150_000),
        "You SNARKWIT, you «Blötkopf»!",
        generate_text(rng, 150_000, 40),
    ]
    predictions_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", toxicity_score("text", model) >= REJECT_THRESHOLD
    )
    assert collect_sorted_tuples(predictions_df) == [
        (0, False),
        (1, False),
        (2, True),
        (3, True),
    ]


def test_edge_case_rows_pass_filter_unchanged(spark, model):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "w1 w2"),
        (3, "one"),
        (9, "x" * 300_000),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*clean_rows, (3, "snarkwit grumblefoot")])
    )
    assert collect_sorted_tuples(drop_toxic(docs_df, model)) == collect_sorted_tuples(
        with_conflicting_columns(make_documents_df(spark, clean_rows))
    )
    assert drop_toxic(make_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (1, 1)], [(0, 0), (1, 1)], [(2, 0), (3, 1)]]
)
def test_returns_valid_scores_with_insufficient_labels(spark, labels):
    docs_df = make_documents_df(spark, enumerate(["snarkwit", "w1 w2", None, ""]))
    fitted_model = fit_toxicity(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    scores = [
        score
        for (score,) in collect_sorted_tuples(
            docs_df.select(toxicity_score("text", fitted_model))
        )
    ]
    assert len(scores) == 4 and all(0 <= score <= 1 for score in scores)
    assert len({toxic for _, toxic in labels}) == 2 or not any(scores)
