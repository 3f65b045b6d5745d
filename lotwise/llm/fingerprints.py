"""Document fingerprints from statistically improbable features (based on Roussev, 2010).

Each byte window is ranked by the rarity of its entropy. Each sliding range of windows votes for its rarest one,
and windows with enough votes become the text's features. These are inserted, in text order, into a sequence of
small Bloom filters. Selection is local, so a shared passage yields the same features regardless of its position.
"""

from base64 import b64decode, b64encode

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from lotwise.functions.columns import ColumnOrName
from lotwise.llm.batches import (
    map_texts,
    lengths_to_offsets,
    hash_spans,
    to_byte_buffer,
)
from lotwise.llm.documents import or_empty

# These constants define the format: fingerprints are only comparable if computed with the same values.
WINDOW = 32
POPULARITY_WINDOW = 16
MIN_VOTES = 8
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5
# Entropy is fixed-point, in units of 1/65536 bit per byte. Prose windows cluster around TYPICAL_ENTROPY.
ENTROPY_UNIT = 1 << 16
TYPICAL_ENTROPY = int(3.7 * ENTROPY_UNIT)

_FILTER_BYTES = FILTER_BITS // 8
_BLOCK_SIZE = 1 << 16
_PROBABILITIES = np.arange(1, WINDOW + 1) / WINDOW
# Entry `i` is the change in a window's entropy when a byte's count goes from `i` to `i + 1`.
_ENTROPY_DELTAS = np.diff(
    np.rint(-_PROBABILITIES * np.log2(_PROBABILITIES) * ENTROPY_UNIT), prepend=0
).astype(np.int32)


def fingerprint(text: ColumnOrName) -> Column:
    """Compute a Base64-encoded fingerprint of the full text: 256 bytes per roughly 3,000 bytes of input.

    It depends only on the text, so it can be stored and compared across corpora. Null is treated as empty.
    """
    return map_texts(_compute_fingerprints, "string", text)


def fingerprint_similarity(one: ColumnOrName, other: ColumnOrName) -> Column:
    """Estimate the fraction of features shared by two fingerprints, from 0 to 1.

    The score is symmetric, 1 for identical fingerprints, and 0 if either is null. Each Bloom filter is matched
    with the filter in the other fingerprint that has the highest chance-corrected overlap.
    """

    def compare_batch(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(_pair_similarity, left.to_pylist(), right.to_pylist()), pa.float64()
        )

    return map_texts(compare_batch, "double", one, or_empty(other))


def window_entropies(data: np.ndarray) -> np.ndarray:
    """Compute the entropy of every full window incrementally, from the bytes entering and leaving it."""
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW):
        matches = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_before[distance:] += matches
        matches_after[:-distance] += matches
    deltas = _ENTROPY_DELTAS.take(matches_before)
    deltas[WINDOW:] -= _ENTROPY_DELTAS.take(matches_after[:-WINDOW])
    return np.cumsum(deltas)[WINDOW - 1 :]


def _select_popular_windows(data: np.ndarray, eligible: np.ndarray) -> np.ndarray:
    entropies = window_entropies(data)
    rarity = (np.abs(entropies - TYPICAL_ENTROPY) + 1) * eligible[: len(entropies)]
    # Pack the index into the low bits to identify the selected window and break ties in favor of the first.
    best = (-rarity << 32) + np.arange(len(rarity))
    for level in range(POPULARITY_WINDOW.bit_length() - 1):
        best = np.minimum(best[: -(1 << level)], best[1 << level :])
    popular = np.flatnonzero(np.bincount(best & 0xFFFFFFFF) >= MIN_VOTES)
    return popular[eligible[popular]]


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of feature hashes and the offsets that delimit each text's features."""
    data, offsets = to_byte_buffer(texts)
    # Zero-pad each text by half a window on both sides, so short texts get a window and no window spans two texts.
    padded = np.insert(data, np.repeat(offsets, WINDOW)[WINDOW // 2 :], 0)
    padded_offsets = offsets + WINDOW * np.arange(len(offsets))
    eligible = np.ones(len(padded), bool)
    eligible[padded_offsets[1:, None] - np.arange(1, WINDOW)] = False
    eligible[padded_offsets[-1] :] = False
    padded = np.pad(padded, POPULARITY_WINDOW)
    eligible = np.pad(eligible, POPULARITY_WINDOW)

    selected = []
    for start in range(0, padded_offsets[-1], _BLOCK_SIZE):
        padded_block = slice(
            start, start + _BLOCK_SIZE + 2 * POPULARITY_WINDOW + WINDOW
        )
        popular = _select_popular_windows(padded[padded_block], eligible[padded_block])
        selected.append(
            start
            + popular[
                (popular >= POPULARITY_WINDOW)
                & (popular < POPULARITY_WINDOW + _BLOCK_SIZE)
            ]
        )
    starts = np.concatenate(selected)
    return hash_spans(padded, starts, starts + WINDOW), np.searchsorted(
        starts, padded_offsets + POPULARITY_WINDOW
    )


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    hashes, offsets = _extract_features(texts)
    counts = np.diff(offsets)
    filter_offsets = lengths_to_offsets(-(-counts // FEATURES_PER_FILTER))
    positions = np.arange(len(hashes)) - np.repeat(offsets[:-1], counts)
    filter_indices = (
        np.repeat(filter_offsets[:-1], counts) + positions // FEATURES_PER_FILTER
    )
    filters = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_indices = np.divmod(hashes, FILTER_BITS)
        filters[filter_indices, bit_indices] = True
    packed = np.packbits(filters, axis=1)
    return pa.array(
        [
            b64encode(packed[lo:hi])
            for lo, hi in zip(filter_offsets, filter_offsets[1:])
        ],
        pa.string(),
    )


def _decode_bloom_filters(encoded: str) -> list[tuple[int, int]]:
    data = b64decode(encoded)
    filters = (
        int.from_bytes(data[start : start + _FILTER_BYTES])
        for start in range(0, len(data), _FILTER_BYTES)
    )
    return [(bits, bits.bit_count()) for bits in filters]


def _estimate_shared_bits(
    left: list[tuple[int, int]], right: list[tuple[int, int]]
) -> float:
    # Unrelated filters overlap by the product of their fill ratios on average, so count only the excess.
    return sum(
        max(
            0,
            *(
                ((bits & other).bit_count() * FILTER_BITS - n * m) / (FILTER_BITS - m)
                for other, m in right
            )
        )
        for bits, n in left
    )


def _pair_similarity(one: str, other: str) -> float:
    if not one or not other:
        return 0.0
    left = _decode_bloom_filters(one)
    right = _decode_bloom_filters(other)
    return (
        _estimate_shared_bits(left, right) + _estimate_shared_bits(right, left)
    ) / sum(n for _, n in left + right)
