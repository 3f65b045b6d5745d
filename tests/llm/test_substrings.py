"""Tests for repeated passage removal against a brute-force sliding-window reference."""

import random

import pytest

from lotwise.llm import queries, repeats, sql
from lotwise.llm.substrings import level_lengths, remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support.comparing import assert_same_rows, rows_of, collect_sorted_tuples


def reference_removed_words(texts: list[str | None], window: int) -> list[set[int]]:
    seen, removed = set(), []
    for words in map(words_of, texts):
        removed.append(set())
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed[-1].update(range(start, start + window))
            seen.add(passage)
    return removed


def test_sample_corpus_matches_reference_sql(spark, sample_dir, corpus):
    assert_same_rows(
        rows_of(queries.repeated_passages(spark, sample_dir)),
        corpus(sql.load_statement("repeated_passages")),
    )


def test_each_level_length_is_at_most_double_the_previous():
    assert [level_lengths(window) for window in (1, 6, 20, 50)] == [
        [1],
        [6],
        [5, 10, 20],
        [4, 7, 13, 25, 50],
    ]


@pytest.mark.parametrize("window", [1, 13, 20])
def test_removes_all_but_first_occurrence_of_each_window(spark, monkeypatch, window):
    monkeypatch.setattr(repeats, "_WINDOWS_PER_BATCH", 50)
    rng = random.Random(window)
    passages = [
        random_words(rng, length)
        for length in (window - 1, window, window + 1, 3 * window)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "echo " * 100,
        " ".join(random_words(rng, 100_000) + passages[3]),
    ]
    for _ in range(120):
        parts = [
            rng.choice(passages),
            random_words(rng, rng.randrange(60), 2),
            rng.choice(passages)[:9],
        ]
        texts.append(rng.choice([" ", "\n", " \t"]).join(sum(rng.sample(parts, 3), [])))
    actual = rows_of(
        remove_repeated_passages(
            make_documents_df(spark, enumerate(texts, -5)), window
        ).orderBy("doc_id")
    )
    assert len(actual) == len(texts)
    for row, words, removed in zip(
        actual, map(words_of, texts), reference_removed_words(texts, window)
    ):
        assert row["text"] == " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert [
            pos
            for span in row["removed_spans"]
            for pos in range(span["start"], span["end"])
        ] == sorted(removed)


def test_null_and_duplicate_ids_are_treated_as_separate_documents(spark):
    docs_df = make_documents_df(
        spark, [(None, "a b c d"), (2, "a b c"), (2, "a b c"), (2, "x y"), (None, None)]
    )
    actual = collect_sorted_tuples(
        remove_repeated_passages(with_conflicting_columns(docs_df), 3),
        "doc_id",
        "text",
        "n_words",
        "places",
    )
    expected = [
        (None, "", 0),
        (None, "d", 4),
        (2, "", 3),
        (2, "a b c", 3),
        (2, "x y", 2),
    ]
    assert actual == [(*row, "theirs") for row in expected]


@pytest.mark.parametrize(
    "texts", [[], ["too short"], [" ".join(random_words(random.Random(1), 50))]]
)
def test_text_without_repeats_is_unchanged(spark, texts):
    assert collect_sorted_tuples(
        remove_repeated_passages(make_documents_df(spark, enumerate(texts))),
        "text",
        "n_removed",
    ) == [(t, 0) for t in texts]
