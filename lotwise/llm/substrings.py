"""Substring deduplication: remove repeated passages, found by iteratively doubling the window length.

A window can repeat only if both its halves do. Short windows are therefore matched first, and each level extends
only the previous level's matches to up to twice their length, until the full length is reached or no matches
remain. Only the first level scans every word, and it can use short hashes because later levels verify its matches.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.batches import (
    Words,
    map_texts,
    lengths_to_offsets,
    rolling_hashes,
    to_list_array,
)
from lotwise.llm.documents import join_by_key, to_keyed_rows, or_empty, from_keyed_rows
from lotwise.llm.repeats import (
    HashedWindows,
    estimate_bucket_count,
    find_repeated_positions,
)
from lotwise.sources.scratch import materialize, materialize_and_clean_up

# Shorter windows repeat almost everywhere by chance, so a level for them would prune nothing.
_MIN_LEVEL_LENGTH = 4
_RESULT_TYPES = {
    "text": "string",
    "n_words": "bigint",
    "n_removed": "bigint",
    "removed_spans": "array<struct<start: bigint, end: bigint>>",
}


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also starts earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by position, and are matched against the original input. `text` is
    replaced by the remaining words joined with single spaces. Adds `n_words`, `n_removed` and `removed_spans`
    (word indices from `start` to `end`, exclusive), overwriting columns of the same names.

    Null text has no words and becomes an empty string. Rows with a null or duplicate id are treated as separate
    documents, in the order assigned by `to_keyed_rows`, so one of two identical rows has its windows removed.
    Empty input returns an empty DataFrame.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    keyed_df = to_keyed_rows(docs)
    duplicates_df = materialize_and_clean_up(
        docs.sparkSession, lambda: _find_duplicate_windows(keyed_df, window)
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _RESULT_TYPES.items())
    result_col = map_texts(
        partial(_remove_spans, window=window), schema, "text", "places"
    )
    joined_df = join_by_key(keyed_df, duplicates_df, "left").select(
        "row", result_col.alias("outcome")
    )
    return from_keyed_rows(
        joined_df, docs, **{name: F.col("outcome")[name] for name in _RESULT_TYPES}
    )


def level_lengths(window: int) -> list[int]:
    """Return the window length of each level, each at most twice the previous one, e.g. [5, 10, 20] for 20."""
    half = (window + 1) // 2
    return [*level_lengths(half), window] if half >= _MIN_LEVEL_LENGTH else [window]


def _find_duplicate_windows(keyed_df: DataFrame, window: int) -> DataFrame:
    texts_df = keyed_df.select("key", or_empty("text").alias("text"))
    num_buckets = estimate_bucket_count(texts_df)
    lengths = level_lengths(window)
    matches_df = None
    for half, length in zip([None, *lengths], lengths):
        # A duplicate window contains a duplicate half-length window at every offset from 0 to `length - half`.
        candidates_df = (
            join_by_key(texts_df, matches_df.where(F.size("places") > length - half))
            if half
            else texts_df
        )
        is_last_level = length == window
        hash_windows = partial(
            _hash_windows, length=length, half=half, checked=is_last_level
        )
        matches_df = materialize(
            find_repeated_positions(
                candidates_df, hash_windows, num_buckets, spare_first=is_last_level
            )
        )
        if matches_df.count() == 0:
            break
    return matches_df


def _to_word_indices(words: Words, places: pa.Array) -> np.ndarray:
    return np.asarray(places.flatten()) + np.repeat(
        words.offsets[:-1], places.value_lengths().fill_null(0)
    )


def _hash_windows(
    batch: pa.RecordBatch, length: int, half: int | None, checked: bool
) -> HashedWindows:
    words = Words(batch["text"])
    starts = words.window_starts(length)
    if half:
        is_duplicate = np.zeros(len(words.rows), bool)
        is_duplicate[_to_word_indices(words, batch["places"])] = True
        starts = starts[is_duplicate[starts] & is_duplicate[starts + length - half]]
    hashes = [
        rolling_hashes(words.hashes(seed), length)[starts]
        for seed in range(1 + checked)
    ]
    rows = words.rows[starts]
    return HashedWindows(
        np.asarray(batch["key"])[rows],
        (starts - words.offsets[rows]).astype(np.int32),
        *hashes,
    )


def _remove_spans(texts: pa.Array, places: pa.Array, window: int) -> pa.Array:
    words = Words(texts)
    is_removed = words.covered(_to_word_indices(words, places), window)
    deduped_offsets = lengths_to_offsets(~is_removed)[words.offsets]
    deduped_texts = pc.binary_join(
        to_list_array(words.strings().filter(pa.array(~is_removed)), deduped_offsets),
        " ",
    )

    continues_span = np.zeros(len(is_removed) + 1, bool)
    continues_span[1:-1] = is_removed[1:] & is_removed[:-1]
    continues_span[words.offsets] = False
    span_starts = np.flatnonzero(is_removed & ~continues_span[:-1])
    span_ends = np.flatnonzero(is_removed & ~continues_span[1:])
    doc_offsets = words.offsets[words.rows[span_starts]]
    spans = pa.StructArray.from_arrays(
        [span_starts - doc_offsets, span_ends + 1 - doc_offsets], ["start", "end"]
    )
    spans_by_text = to_list_array(spans, np.searchsorted(span_starts, words.offsets))
    columns = [
        deduped_texts,
        words.counts,
        words.counts - np.diff(deduped_offsets),
        spans_by_text,
    ]
    return pa.StructArray.from_arrays(columns, list(_RESULT_TYPES))
