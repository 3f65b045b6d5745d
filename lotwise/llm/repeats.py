"""Detection of duplicate windows across a corpus.

There is about one window per word, far too many to shuffle as rows. Each task first deduplicates within its own
batch, so a very frequent window is emitted once per batch and causes no skew. The remaining windows are shuffled
as packed arrays, one row per batch and hash bucket, and each bucket is sorted to find its duplicates.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lotwise.llm.batches import (
    chunks,
    batch_by_size,
    mix64,
    to_byte_buffer,
    to_list_array,
)
from lotwise.llm.documents import total_text_bytes
from lotwise.session import get_shuffle_partitions

# These limits bound per-task memory regardless of corpus size.
_WINDOWS_PER_BATCH = 1 << 20
_TEXT_BYTES_PER_BUCKET = 6 << 20

_PACKED_SCHEMA = "bucket int, docs array<bigint>, counts array<int>, places array<int>"


class HashedWindows(NamedTuple):
    """Document keys, positions and 64-bit `hashes` of windows, with optional independent hashes in `checks`."""

    docs: np.ndarray
    places: np.ndarray
    hashes: np.ndarray
    checks: np.ndarray | None = None


def estimate_bucket_count(rows: DataFrame) -> int:
    """Estimate how many buckets are needed for each bucket's windows of `text` to fit in memory."""
    return max(
        get_shuffle_partitions(rows.sparkSession),
        total_text_bytes(rows) // _TEXT_BYTES_PER_BUCKET,
    )


def find_repeated_positions(
    rows: DataFrame,
    hash_windows: Callable[[pa.RecordBatch], HashedWindows],
    num_buckets: int,
    spare_first: bool = False,
) -> DataFrame:
    """Return each `key` that has duplicate windows, with their positions sorted ascending in `places`.

    `hash_windows` extracts the hashed windows of a record batch. Windows without `checks` are compared on their
    bucket and 32 more hash bits. That gives no false negatives and a false positive rate of about 1 in 4,000,
    which is acceptable for a prefilter. With `checks`, they are compared on their bucket and 96 more bits.
    `spare_first` excludes the first occurrence of each window, ordered by key and position.
    """

    def dedup_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for windows in _batch_windows(batches, hash_windows):
            tags = np.column_stack(
                [windows.hashes.astype(np.uint32), *_split_to_uint32(windows.checks)]
            )
            is_first, is_duplicate = _mark_duplicates(windows, spare_first)
            bucket_ids = (windows.hashes[is_first] >> 32) % num_buckets
            yield _pack_buckets(
                bucket_ids,
                windows.docs[is_first],
                windows.places[is_first],
                tags[is_first],
            )
            # Known duplicates need no hash tags, so they are bucketed directly by document key.
            yield _bucket_by_document(
                windows.docs[is_duplicate], windows.places[is_duplicate], num_buckets
            )

    def find_bucket_duplicates(table: pa.Table) -> pa.Table:
        has_tags = table["tags"].is_valid()
        candidates = table.filter(has_tags)
        docs, places = _unpack_buckets(candidates)
        if len(docs):
            tags = (
                to_byte_buffer(candidates["tags"].combine_chunks())[0]
                .view(np.uint32)
                .reshape(len(docs), -1)
            )
            checks = (
                tags[:, 1:].copy().view(np.uint64).ravel()
                if tags.shape[1] > 1
                else None
            )
            _, is_duplicate = _mark_duplicates(
                HashedWindows(docs, places, tags[:, 0].copy(), checks), spare_first
            )
            docs = docs[is_duplicate]
            places = places[is_duplicate]
        known_duplicates = table.filter(table["tags"].is_null()).to_batches()
        return pa.Table.from_batches(
            [
                _bucket_by_document(docs, places, num_buckets).cast(table.schema),
                *known_duplicates,
            ]
        )

    schema = f"{_PACKED_SCHEMA}, tags binary"
    # Sort for deterministic batches. Otherwise a retried task's output would be inconsistent with its first attempt.
    return (
        rows.sortWithinPartitions("key")
        .mapInArrow(dedup_within_batches, schema)
        .groupBy("bucket")
        .applyInArrow(find_bucket_duplicates, schema)
        .groupBy("bucket")
        .applyInArrow(_collect_positions_by_document, "key bigint, places array<int>")
    )


def _batch_windows(
    batches: Iterator[pa.RecordBatch],
    hash_windows: Callable[[pa.RecordBatch], HashedWindows],
) -> Iterator[HashedWindows]:
    hashed_chunks = (
        hash_windows(batch[rows]) for batch in batches for rows in chunks(batch["text"])
    )
    for batch in batch_by_size(
        (chunk for chunk in hashed_chunks if len(chunk.docs)),
        lambda chunk: len(chunk.docs),
        _WINDOWS_PER_BATCH,
    ):
        yield HashedWindows(
            *[np.concatenate(parts) for parts in zip(*batch) if parts[0] is not None]
        )


def _split_to_uint32(values: np.ndarray | None) -> list[np.ndarray]:
    return [] if values is None else [values.view(np.uint32).reshape(-1, 2)]


def _run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that start a run of equal values."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.any([values[1:] != values[:-1] for values in columns], axis=0)
    return starts


def _mark_duplicates(
    windows: HashedWindows, spare_first: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of each window's first occurrence and of the occurrences to report as duplicates."""
    hash_columns = [
        values for values in (windows.checks, windows.hashes) if values is not None
    ]
    order = np.argsort(hash_columns[0])
    is_run_start = _run_start_mask(hash_columns[0][order])
    collisions = order[~(is_run_start & np.roll(is_run_start, -1))]
    collisions = collisions[
        np.lexsort(
            [
                values[collisions]
                for values in (windows.places, windows.docs, *hash_columns)
            ]
        )
    ]
    is_run_start = _run_start_mask(*[values[collisions] for values in hash_columns])
    is_first = np.ones(len(order), bool)
    is_duplicate = np.zeros(len(order), bool)
    is_first[collisions] = is_run_start
    is_duplicate[collisions] = (
        ~is_run_start if spare_first else ~(is_run_start & np.roll(is_run_start, -1))
    )
    return is_first, is_duplicate


def _pack_buckets(
    bucket_ids: np.ndarray,
    docs: np.ndarray,
    places: np.ndarray,
    tags: np.ndarray | None,
) -> pa.RecordBatch:
    """Pack windows into one row per bucket, run-length encoding the document keys."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    bucket_ids, docs = bucket_ids[order], docs[order]
    run_bounds = np.append(np.flatnonzero(_run_start_mask(bucket_ids, docs)), len(docs))
    bucket_bounds = np.append(np.flatnonzero(_run_start_mask(bucket_ids)), len(docs))
    run_offsets = np.searchsorted(run_bounds, bucket_bounds)
    packed_tags = pa.nulls(len(bucket_bounds) - 1, pa.binary())
    if tags is not None:
        buffers = [
            None,
            pa.py_buffer((bucket_bounds * tags.strides[0]).astype(np.int32)),
            pa.py_buffer(tags[order]),
        ]
        packed_tags = pa.Array.from_buffers(
            pa.binary(), len(bucket_bounds) - 1, buffers
        )
    columns = {
        "bucket": bucket_ids[bucket_bounds[:-1]].astype(np.int32),
        "docs": to_list_array(docs[run_bounds[:-1]], run_offsets),
        "counts": to_list_array(np.diff(run_bounds).astype(np.int32), run_offsets),
        "places": to_list_array(places[order].astype(np.int32), bucket_bounds),
        "tags": packed_tags,
    }
    return pa.record_batch(columns)


def _unpack_buckets(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    docs, counts, places = (
        np.asarray(table[name].combine_chunks().flatten())
        for name in ("docs", "counts", "places")
    )
    return np.repeat(docs, counts), places


def _bucket_by_document(
    docs: np.ndarray, places: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    return _pack_buckets(mix64(docs.view(np.uint64)) % num_buckets, docs, places, None)


def _collect_positions_by_document(table: pa.Table) -> pa.Table:
    docs, places = _unpack_buckets(table)
    keys, doc_indices = np.unique(docs, return_inverse=True)
    # Deduplicate: a window's first occurrence in a batch is reported twice if it repeats both there and elsewhere.
    packed_positions = np.sort(doc_indices << 32 | places)
    packed_positions = packed_positions[_run_start_mask(packed_positions)]
    offsets = np.searchsorted(packed_positions, np.arange(len(keys) + 1) << 32)
    return pa.table(
        {
            "key": keys,
            "places": to_list_array(packed_positions.astype(np.int32), offsets),
        }
    )
