"""Executor-side text utilities: NumPy byte views of Arrow batches, word splitting and 64-bit hashing."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.functions.columns import ColumnOrName
from lotwise.llm.documents import or_empty

Item = TypeVar("Item")

CHUNK_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_A, _MIX_B = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    text: ColumnOrName,
    *extra_cols: ColumnOrName,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to row chunks of `text` and `extra_cols`. Null texts become empty strings."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = [
            func(*[values[rows] for values in columns])
            for rows in chunks(columns[0], chunk_bytes)
        ]
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_in_chunks, return_type)(or_empty(text), *extra_cols)


def chunks(texts: pa.Array, target_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices with about `target_bytes` of text each to bound memory usage. Texts are never split."""
    _, offsets = to_byte_buffer(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + target_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def batch_by_size(
    items: Iterable[Item], size_func: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Group consecutive items into batches, flushing each as soon as it reaches `target_size`."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        if (batch_size := batch_size + size_func(item)) >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the offsets that delimit each text."""
    _, offsets, data = texts.buffers()
    offset_dtype = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offsets, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets. Inverse of `to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).cast(
        pa.string()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat `values` and `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. The last offset must equal `len(values)`."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values.dtype, np.int64))
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_A
    values = (values ^ (values >> 27)) * _MIX_B
    return values ^ (values >> 31)


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Hash each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    block_counts = (ends - starts + 7) >> 3
    offsets = lengths_to_offsets(block_counts)
    positions = np.repeat(starts - 8 * offsets[:-1], block_counts) + 8 * np.arange(
        offsets[-1]
    )
    remaining_bytes = np.repeat(ends, block_counts) - positions
    salts = mix64((remaining_bytes + (seed << 40)).view(np.uint64) * _GOLDEN)
    prefix_sums = np.zeros(len(positions) + 1, np.uint64)
    np.cumsum(
        mix64(
            (uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)])
            + salts
        ),
        out=prefix_sums[1:],
    )
    return np.diff(prefix_sums[offsets])


def rolling_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash the window of `length` values starting at each position. Windows past the end are truncated."""
    hashes = np.full(len(values), length, np.uint64)
    for shift in range(length):
        hashes *= _GOLDEN
        hashes[: max(len(values) - shift, 0)] += values[shift:]
    return mix64(hashes)


class Words:
    """The whitespace-delimited words of a batch of texts, indexed across the whole batch.

    Word `i` is `data[starts[i]:ends[i]]` and belongs to text `rows[i]`. The words of text `t` have indices from
    `offsets[t]` up to, but excluding, `offsets[t + 1]`.
    """

    def __init__(self, texts: pa.Array):
        self.data, text_offsets = to_byte_buffer(texts)
        self.in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self.in_word[1:] & self.in_word[:-1]
        continues_word[text_offsets] = False
        self.starts = np.flatnonzero(self.in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.offsets)
        self.rows = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return the hash of each word."""
        return hash_spans(self.data, self.starts, self.ends, seed)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of `length` words that fits within a single text."""
        return np.flatnonzero(
            np.arange(len(self.rows)) + length
            <= np.repeat(self.offsets[1:], self.counts)
        )

    def covered(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the words covered by the windows of `length` words that begin at `starts`."""
        window_ends = np.zeros(len(self.rows), np.int64)
        window_ends[starts] = starts + length
        return np.maximum.accumulate(window_ends) > np.arange(len(window_ends))

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        return to_string_array(
            self.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
        )
