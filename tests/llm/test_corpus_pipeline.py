"""Stage-by-stage tests of the corpus pipeline, run on the sample corpus with injected test documents."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lotwise.llm import presets
from lotwise.llm.documents import read_table
from lotwise.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support.comparing import rows_of

CLEAN, COPY, REFLOWED, QUOTING, INSULTING = range(10**6, 10**6 + 5)


@pytest.fixture(scope="module")
def tables(spark, sample_dir, tmp_path_factory) -> list[list[dict]]:
    """Return the input rows of each stage, followed by the final output."""
    rng = random.Random(1)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    lines = [" ".join(random_words(rng, 40)) for _ in range(4)]
    # All of these texts are synthetic, including the insults.
    injected_texts = {
        CLEAN: "\n".join(lines[:3]),
        COPY: "\n".join(lines[:3]),
        REFLOWED: " ".join(lines[:3]),
        QUOTING: "\n".join(lines[2:]),
        INSULTING: "what a pathetic idiot, a worthless loser and a clown",
    }
    injected_docs = make_documents_df(
        spark,
        [(*row, "en", "src0") for row in injected_texts.items()],
        "lang",
        "source",
    )
    docs = read_table(spark, sample_dir, "documents").unionByName(
        injected_docs.withColumn("n_chars", F.length("text"))
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    read_table(spark, sample_dir, "labels").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    stage_inputs = []

    def capture_input(stage):
        return lambda session, input_df, path: stage_inputs.append(
            rows_of(input_df)
        ) or stage(session, input_df, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
        )
        result = rows_of(corpus_pipeline.run(spark, str(corpus_dir)))
    return [*stage_inputs, result]


def test_each_filter_drops_its_injected_case_and_keeps_most_documents(tables):
    ids = [{row["doc_id"] for row in rows} for rows in tables[:4]]
    assert [
        {doc_id for doc_id in before - after if doc_id >= CLEAN}
        for before, after in zip(ids, ids[1:])
    ] == [
        {INSULTING},
        {COPY},
        {REFLOWED},
    ]
    assert all(
        after <= before and len(after) > 0.8 * len(before)
        for before, after in zip(ids, ids[1:])
    )
    word_counts = {row["doc_id"]: len(words_of(row["text"])) for row in tables[3]}
    assert (word_counts[CLEAN], word_counts[QUOTING]) == (120, 40)


def test_intermediate_stages_preserve_document_schema(tables):
    for rows in tables[1:-1]:
        assert list(rows[0]) == list(tables[0][0])
        assert all(row["n_chars"] == len(row["text"]) for row in rows)


def test_mixing_resamples_documents_and_preserves_word_count(tables):
    before, after = tables[3:5]
    assert len({row["doc_id"] for row in after}) < min(len(before), len(after))
    word_totals = [
        sum(len(words_of(row["text"])) for row in rows) for rows in (before, after)
    ]
    assert word_totals[1] == pytest.approx(word_totals[0], rel=0.02)


def test_tokens_decode_to_mixed_documents(tables):
    pieces = presets.load_bpe_vocabulary().pieces
    decoded = [
        (row["doc_id"], b"".join(pieces[token] for token in row["token_ids"]).decode())
        for row in tables[5]
    ]
    assert sorted(decoded) == sorted((row["doc_id"], row["text"]) for row in tables[4])


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, " ".join(random_words(random.Random(2), 100_000))]]
)
def test_all_stages_handle_edge_cases_and_empty_input(spark, sample_dir, texts):
    rows = [
        (doc_id if doc_id % 3 else None, text, None, None)
        for doc_id, text in enumerate(texts)
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows + rows[3:], "lang", "source").withColumn(
            "n_chars", F.lit(0)
        )
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, materialize(stage(spark, docs, sample_dir))
        assert docs.columns == input_df.columns
    assert Counter(row["text"] for row in rows_of(docs)) == Counter(texts)
    encoded = rows_of(corpus_pipeline.encode_tokens(spark, docs, sample_dir))
    assert sorted(row["n_tokens"] > 0 for row in encoded) == sorted(map(bool, texts))
