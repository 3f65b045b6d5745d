"""Tests for source mixing: hand-computed source targets and properties of the resulting sample."""

from collections import Counter

from pyspark.sql import functions as F

from lotwise.llm import queries, sql
from lotwise.llm.mixing import (
    MixRecipe,
    assign_cyclic_weights,
    mix_documents,
    plan_mix,
    source_targets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support.brute_force import group_rows_by
from tests.support.comparing import assert_same_rows, rows_of, collect_sorted_tuples


def make_recipe(spark, weights: dict, **options) -> MixRecipe:
    return MixRecipe(
        spark.createDataFrame(list(weights.items()), "source string, weight double"),
        **options,
    )


def test_sample_corpus_meets_targets_without_python_udfs(
    spark, sample_dir, corpus, saved_plans
):
    mix_df = queries.source_mix(spark, sample_dir)
    actual_targets = rows_of(mix_df.select("doc_id", "size", "source_size", "target"))
    assert_same_rows(actual_targets, corpus(sql.load_statement("source_targets")))
    for rows in group_rows_by(rows_of(mix_df), "source").values():
        assert (
            abs(sum(row["taken"] for row in rows) - rows[0]["target"])
            <= max(row["size"] for row in rows) / 2
        )
        epochs = rows[0]["target"] // rows[0]["source_size"]
        assert all(
            row["taken"] in (epochs * row["size"], min(epochs + 1, 3) * row["size"])
            for row in rows
        )
    assert saved_plans and not any(
        keyword in plan
        for plan in saved_plans
        for keyword in ("Python", "Arrow", "RDD")
    )


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs_df = make_documents_df(
        spark,
        [(0, "", source) for source in ("b", None, "é", "B", "🙂", "￮", "b")],
        "source",
    )
    assert dict(
        collect_sorted_tuples(assign_cyclic_weights(docs_df, (5, 2, 1, 7)))
    ) == {"B": 5, "b": 2, "é": 1, "￮": 7, "🙂": 5, None: 2}


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    source_sizes = [
        ("tiny", 10),
        ("small", 100),
        (None, 890),
        ("blank", 0),
        ("unlisted", 0),
    ]
    recipe = make_recipe(
        spark, {"tiny": 5.0, "small": 2.0, None: 1.0, "blank": 9.0, "absent": 4.0}
    )
    targets_df = source_targets(
        spark.createDataFrame(source_sizes, "source string, source_size long"), recipe
    )
    assert dict(collect_sorted_tuples(targets_df, "source", "target")) == {
        "tiny": 30,
        "small": 300,
        None: 670,
        "blank": 0,
        "unlisted": 0,
    }


def test_sampling_is_quality_weighted_and_deterministic(spark):
    quality_expr = "array(1, 4, NULL)[id % 3] AS merit"
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", "'a b' AS text", "'hot' AS source", quality_expr
    )
    recipe = make_recipe(spark, {"hot": 1.0}, share=0.1, quality="merit")
    sampled_ids = collect_sorted_tuples(
        plan_mix(docs_df, recipe).where("copies > 0"), "doc_id"
    )
    counts_by_quality = Counter(doc_id % 3 for (doc_id,) in sampled_ids)
    assert len(sampled_ids) == 600 and counts_by_quality[2] == 0
    assert 2.8 < counts_by_quality[1] / counts_by_quality[0] < 4.6
    assert (
        collect_sorted_tuples(
            plan_mix(docs_df.repartition(5, F.hash("doc_id")), recipe).where(
                "copies > 0"
            ),
            "doc_id",
        )
        == sampled_ids
    )


def test_upsampling_handles_edge_cases_and_preserves_columns(spark):
    rows = [
        (None, "no id", None),
        (1, "twice", "a"),
        (1, "twice", "a"),
        *[(2, text, "a") for text in EDGE_CASE_TEXTS],
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [*rows, (3, "word " * 200_000, "a"), (4, "out", "b")], "source"
        )
    )
    mixed_df = mix_documents(
        docs_df,
        make_recipe(spark, {"a": 1.0, None: 1.0, "b": None}, share=9.0, max_epochs=2),
    )
    assert mixed_df.columns == docs_df.columns
    assert Counter(collect_sorted_tuples(mixed_df)) == Counter(
        2 * collect_sorted_tuples(docs_df.where("NOT source <=> 'b'"))
    )


def test_empty_input_returns_empty_mix(spark):
    docs_df = make_documents_df(spark, [], "source")
    assert (
        mix_documents(docs_df, MixRecipe(assign_cyclic_weights(docs_df, [1]))).count()
        == 0
    )
