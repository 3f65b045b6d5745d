"""Tests for line deduplication against a brute-force all-pairs reference."""

import random
import re
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from lotwise.llm import lines as line_dedup
from lotwise.llm import linking
from lotwise.llm.lines import (
    LineMatchConfig,
    dedup_lines,
    drop_repeated_lines,
    within_edit_distance,
    normalise_line,
    compute_simhashes,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_connected_components,
    make_documents_df,
    get_query_plan,
    random_words,
    with_conflicting_columns,
)
from tests.support.comparing import collect_sorted_tuples


def edit_distance(left: str, right: str) -> int:
    right_words = np.array(right.split(), str)
    row = np.arange(len(right.split()) + 1)
    for i, word in enumerate(left.split(), 1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (right_words != word)))
        row = np.minimum.accumulate(row - np.arange(len(row))) + np.arange(len(row))
    return row[-1]


def is_similar(left: str, right: str, percent: int) -> bool:
    min_length, max_length = sorted((len(left.split()), len(right.split())))
    max_edits = (100 - percent) * max_length // 100
    return (
        max_length - min_length <= max_edits and edit_distance(left, right) <= max_edits
    )


def compute_simhash_parts(spark, lines: list[str]) -> list[list[str]]:
    """Return the 64-bit parts of each line's SimHash as binary strings."""
    simhashes_df = compute_simhashes(
        make_documents_df(spark, enumerate(lines)).withColumn(
            "words", normalise_line("text")
        ),
        ["doc_id"],
    )
    return [
        [f"{part % 2**64:064b}" for part in parts]
        for _, *parts in collect_sorted_tuples(simhashes_df)
    ]


def test_simhash_is_bitwise_majority_of_distinct_word_hashes(spark):
    lines = [
        " ".join(random_words(random.Random(count), count, 126))
        for count in (1, 2, 3, 7, 8, 60, 3000)
    ]
    hashes_col = F.transform(
        F.array_distinct(F.split("text", " ")), lambda word: F.xxhash64(F.lit(1), word)
    )
    hash_rows = collect_sorted_tuples(
        make_documents_df(spark, enumerate(lines)).select("doc_id", hashes_col)
    )
    for (_, second_part, *_), (_, hashes) in zip(
        compute_simhash_parts(spark, lines), hash_rows, strict=True
    ):
        assert list(map(int, second_part[::-1])) == [
            2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)
        ]


def test_simhash_has_256_bits_for_any_line_length(spark):
    lines = [" ".join(f"w{i}" for i in range(count)) for count in (5, 127, 300, 17_000)]
    hashes_col = F.expr(
        "transform(sequence(0, 3), part -> transform(split(text, ' '), word -> xxhash64(part, word)))"
    )

    def bitwise_majority(hashes: list[int]) -> str:
        return "".join(
            str(int(2 * sum(h >> bit & 1 for h in hashes) > len(hashes)))
            for bit in reversed(range(64))
        )

    hash_rows = collect_sorted_tuples(
        make_documents_df(spark, enumerate(lines)).select(
            "doc_id", hashes_col.alias("parts")
        )
    )
    assert compute_simhash_parts(spark, lines) == [
        list(map(bitwise_majority, parts)) for _, parts in hash_rows
    ]


def test_trimming_common_prefix_and_suffix_preserves_edit_distance(spark):
    rng = random.Random(1)
    pairs = [
        [" ".join(rng.choices("aé🙂", [8, 1, 1], k=rng.randrange(14))) for _ in "ab"]
        for _ in range(400)
    ]
    pairs_df = make_documents_df(
        spark, [(edit_distance(*pair), *pair) for pair in pairs], "other"
    )
    limits = (pairs_df.doc_id, F.greatest(pairs_df.doc_id - 1, F.lit(0)))
    within_cols = [
        within_edit_distance(normalise_line("text"), normalise_line("other"), limit)
        for limit in limits
    ]
    assert all(
        within_exact and within_lower == (distance == 0)
        for distance, within_exact, within_lower in pairs_df.select(
            "doc_id", *within_cols
        ).collect()
    )


def test_normalise_line_lowercases_and_strips_punctuation(spark):
    texts = ["  Hello,  «Wörld» – 42!\r", "a\tb\xa0c", "...", None]
    normalised = collect_sorted_tuples(
        make_documents_df(spark, enumerate(texts)).select(
            "doc_id", normalise_line("text").alias("words")
        )
    )
    assert normalised == list(
        enumerate([["hello", "wörld", "42"], ["a", "b", "c"], [], None])
    )


@pytest.mark.parametrize(
    "match", [LineMatchConfig(), LineMatchConfig(percent=90, block_bits=8, max_bits=45)]
)
def test_groups_match_brute_force_without_python_udfs(spark, saved_plans, match):
    rng, lines = random.Random(2), []
    for length, num_variants in [
        (40, 60),
        *[(rng.randint(1, 40), 6) for _ in range(20)],
    ]:
        variants = [random_words(rng, length, 900)]
        for _ in range(num_variants):
            variants.append(rng.choice(variants).copy())
            variants[-1][rng.randrange(length)] = f"x{rng.randrange(900)}"
        # Reordering the words gives a different line with the same SimHash.
        lines += map(" ".join, [*variants, variants[0][::-1], variants[1][::-1]])
    raw_lines = [
        rng.choice([line, line.upper(), f"{line}!"])
        for line in rng.choices(lines, k=600)
    ]
    documents = [raw_lines[start : start + 6] for start in range(0, 600, 6)]

    lines = sorted({line.lower().rstrip("!") for line in raw_lines})
    edges = (
        pair for pair in combinations(lines, 2) if is_similar(*pair, match.percent)
    )
    component_ids = reference_connected_components(lines, edges)
    first_seen = {}
    expected = []
    for doc_id, doc_lines in enumerate(documents):
        groups = [component_ids[line.lower().rstrip("!")] for line in doc_lines]
        removed = [
            pos
            for pos, group in enumerate(groups)
            if first_seen.setdefault(group, (doc_id, pos)) != (doc_id, pos)
        ]
        expected.append(
            (
                doc_id,
                "\n".join(
                    line for pos, line in enumerate(doc_lines) if pos not in removed
                ),
                6,
                removed,
            )
        )
    result_df = dedup_lines(
        make_documents_df(spark, enumerate(map("\n".join, documents))), match
    )
    assert collect_sorted_tuples(result_df) == expected
    assert 40 < len(first_seen) < 0.8 * len(lines)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        "".join([*saved_plans, get_query_plan(result_df)]),
    )


def test_detects_every_single_word_edit_in_short_lines(spark):
    cases = []
    for length in range(4, 41):
        for pos in range(length):
            for replacement in ([], ["other"]):
                words = [f"w{len(cases)}x{i}" for i in range(length)]
                edited = [*words[:pos], *replacement, *words[pos + 1 :]]
                lines = [words, edited] if pos % 2 else [edited, words]
                # One edit in a four-word line exceeds the allowed edit distance.
                cases.append(
                    ("\n".join(map(" ".join, lines)), [1] if length > 4 else [])
                )
    result_df = dedup_lines(
        make_documents_df(spark, enumerate(text for text, _ in cases))
    )
    assert collect_sorted_tuples(result_df, "doc_id", "removed_lines") == list(
        enumerate(removed for _, removed in cases)
    )


def test_detects_scattered_edits_up_to_threshold_at_every_length(spark):
    cases = []
    for length in [*range(5, 70), 127, 400]:
        for replacement in ([], ["other"]):
            for num_edits in (length // 5, length // 5 + 1):
                words = [f"w{len(cases)}x{i}" for i in range(length)]
                edit_positions = {
                    (2 * i + 1) * length // (2 * num_edits) for i in range(num_edits)
                }
                edited = [
                    new_word
                    for pos, word in enumerate(words)
                    for new_word in (replacement if pos in edit_positions else [word])
                ]
                lines = [words, edited] if length % 2 else [edited, words]
                cases.append(
                    (
                        "\n".join(map(" ".join, lines)),
                        [1] if num_edits == length // 5 else [],
                    )
                )
    result_df = dedup_lines(
        make_documents_df(spark, enumerate(text for text, _ in cases))
    )
    assert collect_sorted_tuples(result_df, "doc_id", "removed_lines") == list(
        enumerate(removed for _, removed in cases)
    )


@pytest.mark.parametrize(("percent", "different_words"), [(45, 20), (60, 7), (80, 3)])
def test_small_vocabulary_groups_match_brute_force(spark, percent, different_words):
    rng = random.Random(percent)
    vocabulary = "abcdefghijklmnopqrstuvwxyz"[:different_words]
    lines = sorted(
        {" ".join(rng.choices(vocabulary, k=rng.randint(1, 16))) for _ in range(150)}
    )
    component_ids = reference_connected_components(
        lines, (pair for pair in combinations(lines, 2) if is_similar(*pair, percent))
    )
    first_seen = {}
    expected = [
        (
            doc_id,
            [] if first_seen.setdefault(component_ids[line], doc_id) == doc_id else [0],
        )
        for doc_id, line in enumerate(lines)
    ]
    result_df = dedup_lines(
        make_documents_df(spark, enumerate(lines)), LineMatchConfig(percent)
    )
    assert collect_sorted_tuples(result_df, "doc_id", "removed_lines") == expected
    assert 10 < len(first_seen) < len(lines) - 5


def test_repetitive_lines_are_not_indexed_by_their_most_common_word(spark):
    # Synthetic spam: every line has one run of a shared word and four runs of words unique to that line.
    run_words = [("the", *[f"w{doc_id}x{i}" for i in range(4)]) for doc_id in range(50)]
    texts = [" ".join(word for word in words for _ in range(20)) for words in run_words]
    lines_df = make_documents_df(spark, enumerate(texts)).selectExpr(
        "doc_id node", "100 length", "text line"
    )
    assert line_dedup._rarest_ngram_postings(lines_df, LineMatchConfig()).count() == 0


def test_repetitive_lines_match_brute_force_when_likely_candidates_are_checked_first(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "_PAIRS_PER_POSTING", 0)
    rng = random.Random(5)
    runs_per_line = [
        [(word, rng.randint(2, 6)) for word in rng.choices("abcde", k=4)]
        for _ in range(150)
    ]
    lines = sorted(
        {
            " ".join(word for word, run_length in runs for _ in range(run_length))
            for runs in runs_per_line
        }
    )
    component_ids = reference_connected_components(
        lines, (pair for pair in combinations(lines, 2) if is_similar(*pair, 80))
    )
    first_seen = {}
    expected = [
        (
            doc_id,
            [] if first_seen.setdefault(component_ids[line], doc_id) == doc_id else [0],
        )
        for doc_id, line in enumerate(lines)
    ]
    assert (
        collect_sorted_tuples(
            dedup_lines(make_documents_df(spark, enumerate(lines))),
            "doc_id",
            "removed_lines",
        )
        == expected
    )
    assert 10 < len(first_seen) < len(lines) - 5


@pytest.mark.parametrize("lines_per_probe", [4, 10**9])
def test_shared_ngram_counts_are_exact_regardless_of_frequent_ngram_sampling(
    spark, monkeypatch, lines_per_probe
):
    monkeypatch.setattr(line_dedup, "_LINES_PER_PROBE", lines_per_probe)
    rng = random.Random(6)
    lines = {
        (i % 3 << 33) + i // 3: rng.choices("abcdefgh", k=9) + [f"w{i}"] * (i % 8)
        for i in range(200)
    }
    padded = {
        line_id: ["", "", "", *words, "", "", ""] for line_id, words in lines.items()
    }
    ngrams_by_line = {
        line_id: list(zip(words, words[1:], words[2:], words[3:]))
        for line_id, words in padded.items()
    }
    line_frequency = Counter(
        ngram for ngrams in ngrams_by_line.values() for ngram in set(ngrams)
    )
    expected = Counter(
        line_id
        for line_id, ngrams in ngrams_by_line.items()
        for ngram in ngrams
        if line_frequency[ngram] > 1
    )
    docs_df = make_documents_df(
        spark, [(line_id, " ".join(words)) for line_id, words in lines.items()]
    )
    lines_df = docs_df.selectExpr(
        "doc_id serial", "size(split(text, ' ')) length", "text line"
    )
    counts_df = (
        line_dedup._count_shared_ngrams(lines_df, 4)
        .groupBy("serial")
        .agg(F.sum("shared").alias("shared"))
    )
    assert dict(collect_sorted_tuples(counts_df)) == dict(expected)


def test_shared_ngrams_are_counted_without_window_function_at_any_repeat_count(
    spark, saved_plans
):
    lines, expected = [], {}
    for num_repeats in (1, 2, 15, 16, 17, 255, 256, 257, 4095, 4096, 4097):
        for word, repeat_counts in [
            ("first", (num_repeats, 1)),
            ("last", (1, num_repeats)),
            ("alone", (num_repeats,)),
        ]:
            for count in repeat_counts:
                expected |= {len(lines): count} if len(repeat_counts) > 1 else {}
                lines.append(
                    " ".join(
                        [
                            f"w{len(lines)}",
                            *[f"{word}{num_repeats}"] * (count + 3),
                            f"w{len(lines)}",
                        ]
                    )
                )
    lines_df = make_documents_df(spark, enumerate(lines)).selectExpr(
        "doc_id serial", "size(split(text, ' ')) length", "text line"
    )
    counts_df = (
        line_dedup._count_shared_ngrams(lines_df, 4)
        .groupBy("serial")
        .agg(F.sum("shared").alias("shared"))
    )
    assert dict(collect_sorted_tuples(counts_df)) == expected
    assert "Window" not in "".join(saved_plans)


def test_only_rarest_ngrams_per_line_are_materialised(spark, monkeypatch):
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path):
        original_write(writer, path)
        row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    texts = [
        " ".join([*[f"w{doc_id // 2}x{i}" for i in range(99)], f"end{doc_id}"])
        for doc_id in range(10)
    ]
    lines_df = make_documents_df(spark, enumerate(texts)).selectExpr(
        "doc_id node", "100 length", "text line"
    )
    postings_df = line_dedup._rarest_ngram_postings(lines_df, LineMatchConfig())
    # A matching line can be missing up to 40 bigrams, so 41 are selected. Two of them are unique to the line.
    assert sum(row_counts) == 10 * 39
    assert collect_sorted_tuples(postings_df.groupBy("node", "leader").count()) == [
        (doc_id, doc_id // 2 * 2, 39) for doc_id in range(10)
    ]


def test_exact_duplicate_lines_are_counted_without_sorting(spark):
    texts_df = make_documents_df(
        spark, [(1, "One two\nthree"), (2, "one, TWO!")]
    ).selectExpr("doc_id key", "text")
    result_df = line_dedup._occurrences_and_nodes(texts_df)
    assert collect_sorted_tuples(
        result_df.where("line IS NOT NULL"), "line", "length", "times"
    ) == [("one two", 2, 2), ("three", 1, 1)]
    assert "Sort" not in get_query_plan(result_df)


def test_consecutive_separators_collapse_to_single_space(spark):
    # Synthetic noise: letters mixed with whitespace, Latin-1 symbols, Unicode punctuation and adjacent code points.
    rng = random.Random(7)
    separators = "   .-\t\x00\xa0«\u2000\u2019\u206f\u3000\u3003"
    texts = [
        "".join(rng.choices(f"aBÉ7🙂\u2070\u3004{separators}", k=rng.randrange(9)))
        for _ in range(2000)
    ]
    expected = [
        " ".join(re.findall(f"[^{re.escape(separators)}]+", text.lower()))
        for text in texts
    ]
    normalised_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", line_dedup._normalise_to_string(F.col("text")).alias("plain")
    )
    assert collect_sorted_tuples(normalised_df) == list(enumerate(expected))


def test_unmatched_lines_are_written_once_and_deleted_before_similarity_search(
    spark, monkeypatch
):
    written_paths = []
    exists_at_search = []
    original_write = DataFrameWriter.parquet
    original_search = line_dedup._similar_lines

    def write_spy(writer, path):
        original_write(writer, path)
        if (
            "line" in writer._df.columns
            and spark.read.parquet(path).where("line IS NOT NULL").count()
        ):
            written_paths.append(Path(path.removeprefix("file:")))

    def search_spy(lines, match):
        exists_at_search.extend(written_path.exists() for written_path in written_paths)
        return original_search(lines, match)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    monkeypatch.setattr(line_dedup, "_similar_lines", search_spy)
    dedup_lines(
        make_documents_df(
            spark,
            [
                (doc_id, " ".join(f"w{doc_id}x{i}" for i in range(12)))
                for doc_id in range(20)
            ],
        )
    )
    assert exists_at_search == [False]


def test_drop_repeated_lines_handles_edge_cases_and_preserves_columns(spark):
    long_words = random_words(random.Random(3), 40_000)
    unique_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "---\nsame\n---"),
        (30, " ".join(long_words)),
    ]
    duplicate_rows = [
        (20, "---\nsame\n---"),
        (None, "ONE\n\nmine\nmine."),
        (31, " ".join([*long_words[:-5], "end"])),
        (40, "one\n "),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, unique_rows + duplicate_rows)
    )
    expected_df = make_documents_df(
        spark, [*unique_rows, (20, "---\n---"), (None, "\nmine")]
    )
    assert collect_sorted_tuples(drop_repeated_lines(docs_df)) == collect_sorted_tuples(
        with_conflicting_columns(expected_df)
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(dedup_lines(make_documents_df(spark, []))) == []
