"""Exact Jaccard similarity join on word n-grams, implemented as a blocked sparse matrix product.

With one row per document and one column per n-gram, the pairwise overlaps are the incidence matrix times its
transpose. Bounds derived from the set sizes prune nearly all of that product:

1. Columns with a single entry contribute to no overlap, and rows whose remaining entries cannot reach the threshold
   have no match. Both are dropped. Identical rows are deduplicated.
2. The remaining rows are partitioned into blocks of bounded size, with similar rows colocated.
3. A row is multiplied only with blocks that share one of its rarest columns and have compatible set sizes
   (prefix and length filtering).

Each resulting tile is a small sparse product that accumulates exact overlaps and filters out pairs below the
threshold for their sizes. Columns that are dense within a block, as in a cluster of near-duplicates, are
multiplied as bitsets, 64 at a time. N-grams are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.batches import (
    Words,
    map_texts,
    mix64,
    lengths_to_offsets,
    ranges,
    rolling_hashes,
    to_list_array,
)
from lotwise.llm.documents import join_by_key, to_keyed_rows, or_empty, from_keyed_rows
from lotwise.llm.linking import resolve_components
from lotwise.llm.repeats import (
    HashedWindows,
    estimate_bucket_count,
    find_repeated_positions,
)
from lotwise.primitives.ordered import OrderedGroups, running_sum
from lotwise.primitives.tables import append, lookup
from lotwise.sources.scratch import materialize, materialize_and_clean_up

# Approximate number of entries per tile on the build side (the block) and on the probe side.
_BLOCK_ENTRIES = 1 << 19
_VISITOR_ENTRIES = 1 << 19
# Each probe has a small cost per block row, so also cap the row count for blocks of short rows.
_BLOCK_ROWS = 2048
# A column is stored as a bitset if it occurs in more than 1 / _DENSE_THRESHOLD of the block's rows.
_DENSE_THRESHOLD = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of `n`-word shingles have a Jaccard similarity of at least `percent` percent.

    ASCII letters are lowercased. A text with fewer than `n` words forms a single shingle. A text that is null or
    has no words has no shingles and never matches.
    """

    n: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.n < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs at least one word, and the percentage must be above 0 and at most 100"
            )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Rows with null or duplicate ids are treated as separate documents, and null ids sort last. Other columns
    are ignored. Empty input produces empty output.
    """
    return _compute_groups(to_keyed_rows(docs), similarity).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first row of each group from `near_duplicate_groups`, preserving all columns."""
    rows = to_keyed_rows(docs)
    return from_keyed_rows(
        join_by_key(
            rows,
            _compute_groups(rows, similarity).where("key <> component"),
            "left_anti",
        ),
        docs,
    )


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the matching pairs: `doc_id`, a later `other_id`, and their `overlap` and `union` sizes.

    Documents with identical sets are each paired with the first of them, which represents them in all other pairs.
    All matches between distinct sets are returned, so the output is quadratic in the size of a near-duplicate cluster.
    """
    rows = to_keyed_rows(docs)

    def compute() -> DataFrame:
        matrix = _IncidenceMatrix(rows, similarity)
        edges = matrix.multiply(
            matrix.fitting_blocks(matrix.postings, matrix.postings), spanning=False
        )
        duplicate_edges = matrix.copies.where("key <> node").selectExpr(
            "node AS src", "key AS dst", "size AS overlap", "size AS union"
        )
        ids = matrix.sets.select("key", "doc_id")
        return (
            append(edges.where("src < dst"), duplicate_edges)
            .transform(lookup, ids.toDF("src", "doc_id"), "src")
            .transform(lookup, ids.toDF("dst", "other_id"), "dst")
            .select("doc_id", "other_id", "overlap", "union")
        )

    return materialize_and_clean_up(docs.sparkSession, compute)


def _compute_groups(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute() -> DataFrame:
        matrix = _IncidenceMatrix(rows, similarity)
        groups = resolve_components(
            matrix.postings.drop("component"),
            matrix.multiply(matrix.first_blocks()),
            lambda probe_postings, build_postings: matrix.multiply(
                matrix.fitting_blocks(probe_postings, build_postings)
            ),
        )
        grouped = lookup(matrix.copies, groups, "node", "left").selectExpr(
            "key", "coalesce(component, node) component"
        )
        with_ids = lookup(
            grouped,
            matrix.sets.selectExpr("key AS component", "doc_id AS component_id"),
            "component",
        )
        return matrix.sets.join(with_ids, "key", "left").selectExpr(
            "key",
            "doc_id",
            "size AS n_shingles",
            "coalesce(component, key) AS component",
            "coalesce(component_id, doc_id) AS component_id",
        )

    return materialize_and_clean_up(rows.sparkSession, compute)


class _IncidenceMatrix:
    """The incidence matrix of a corpus, pruned to the rows and columns that can contribute to a match.

    - `sets`: each document's set `size`, plus its shared `grams` if it has enough of them to match.
    - `copies`: maps each such candidate document to the first `node` with an identical set.
    - `blocks`: each node's matrix row and its assigned `block`.
    - `postings`: each row's rarest columns (its prefix), as `bucket`s. Any two matching rows share one, and `reach`
      is the maximum size of a matching set for which it can be the rarest shared column.
    """

    def __init__(self, rows: DataFrame, similarity: SimilarityConfig):
        self._percent = similarity.percent
        self.sets = materialize(_build_reduced_sets(rows, similarity))
        candidates = self.sets.where("digest IS NOT NULL")
        dedup_keys = ["digest", "check", "size"]
        canonical = candidates.groupBy(*dedup_keys).agg(F.min("key").alias("node"))
        self.copies = materialize(
            lookup(candidates, canonical, dedup_keys).select(
                "key", "node", "size", "least"
            )
        )

        # Similar rows usually share their minimum n-gram hash, so sorting by it colocates them in the same blocks.
        weight = running_sum(F.greatest("size", F.lit(_BLOCK_ENTRIES // _BLOCK_ROWS)))
        with_offsets = OrderedGroups([]).preceding(
            self.copies.where("key = node"), ["least", "node"], entries=weight
        )
        block_ids = with_offsets.selectExpr(
            "node", f"entries DIV {_BLOCK_ENTRIES} AS block"
        )
        self.blocks = materialize(
            candidates.selectExpr("key AS node", "size", "grams").join(
                block_ids, "node"
            )
        )
        self.postings = materialize(self._rarest_columns())

    def first_blocks(self) -> DataFrame:
        """Pair each row with the first block of each of its prefix columns."""
        min_blocks = self.postings.groupBy("bucket").agg(F.min("block").alias("block"))
        return lookup(
            self.postings.select("bucket", "node", "size"), min_blocks, "bucket"
        )

    def fitting_blocks(
        self, probe_postings: DataFrame, build_postings: DataFrame
    ) -> DataFrame:
        """Pair each probe posting with every block that may contain a match from another component."""
        block_stats = build_postings.groupBy("bucket", "block").agg(
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            F.when(F.min("component") == F.max("component"), F.min("component")).alias(
                "only_component"
            ),
        )
        return lookup(probe_postings.drop("block"), block_stats, "bucket").where(
            "least_size <= reach AND size <= most_reach AND NOT only_component <=> component"
        )

    def multiply(self, probes: DataFrame, spanning: bool = True) -> DataFrame:
        """Return the edges from each probe `node` into its `block`; if `spanning`, only enough to keep connectivity."""
        probes = materialize(probes.select("block", "node", "size").distinct())
        tile_counts = probes.groupBy("block").agg(
            F.ceil(F.sum("size") / _VISITOR_ENTRIES).alias("tiles")
        )
        probe_rows = (
            lookup(probes, tile_counts, "block")
            .transform(lookup, self.blocks.select("node", "grams"), "node")
            .withColumns(
                {"tile": F.pmod(F.xxhash64("node"), "tiles"), "visiting": F.lit(True)}
            )
        )
        build_rows = lookup(self.blocks, tile_counts, "block").withColumns(
            {
                "tile": F.expr("explode(sequence(0, tiles - 1))"),
                "visiting": F.lit(False),
            }
        )
        percent = self._percent

        def multiply_tile(tile: pa.Table) -> pa.Table:
            edges = np.concatenate(
                [np.zeros((0, 4), np.int64), *_find_tile_edges(tile, percent, spanning)]
            )
            return pa.table(list(edges.T), ["src", "dst", "overlap", "union"])

        tiles = append(probe_rows, build_rows).drop("tiles").groupBy("block", "tile")
        return tiles.applyInArrow(
            multiply_tile, "src bigint, dst bigint, overlap bigint, union bigint"
        )

    def _rarest_columns(self) -> DataFrame:
        entries = self.blocks.select("node", F.explode("grams").alias("bucket"))
        shared_counts = materialize(
            entries.groupBy("bucket").count().where("count > 1")
        )
        by_frequency_desc = F.sort_array(
            F.collect_list(F.struct("count", "bucket")), asc=False
        )["bucket"]
        ordered = (
            lookup(entries, shared_counts, "bucket")
            .groupBy("node")
            .agg(by_frequency_desc.alias("columns"))
        )
        # Prefix filter: two rows can only overlap in their rarest shared column and the more frequent ones.
        return (
            ordered.join(self.blocks.select("node", "size", "block"), "node")
            .select(
                "node",
                "size",
                "block",
                F.posexplode("columns").alias("commoner", "bucket"),
            )
            .where(
                100 * (F.col("commoner").cast("long") + 1)
                >= self._percent * F.col("size")
            )
            .select(
                "bucket",
                "node",
                "size",
                "block",
                self._reach().alias("reach"),
                F.col("node").alias("component"),
            )
        )

    def _reach(self) -> Column:
        return F.expr(
            f"(commoner + 1L) * {100 + self._percent} DIV {self._percent} - size"
        )


def _build_reduced_sets(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = rows.select("key", "row.doc_id", or_empty("text").alias("text"))

    def hash_shingles(batch: pa.RecordBatch) -> HashedWindows:
        grams, offsets = shingle_sets(batch["text"], similarity.n)
        positions = np.arange(len(grams)) - np.repeat(offsets[:-1], np.diff(offsets))
        return HashedWindows(
            np.repeat(batch["key"], np.diff(offsets)), positions.astype(np.int32), grams
        )

    shared = materialize(
        find_repeated_positions(
            texts.drop("doc_id"), hash_shingles, estimate_bucket_count(texts)
        )
    )
    schema = (
        "size bigint, grams array<bigint>, least bigint, digest bigint, check bigint"
    )
    reduced = map_texts(
        partial(_reduce_shingle_sets, similarity=similarity), schema, "text", "places"
    )
    return (
        join_by_key(texts, shared, "left")
        .withColumn("set", reduced)
        .select("key", "doc_id", "set.*")
    )


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array, with the offsets that delimit them."""
    words = Words(pc.ascii_lower(texts))
    hashes = words.hashes()
    grams = rolling_hashes(hashes, n)
    sets = [
        (
            np.sort(grams[start : end - n + 1])
            if end - start >= n
            else rolling_hashes(hashes[start:end], end - start)[:1]
        )
        for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist())
    ]
    grams, offsets = np.concatenate(sets), lengths_to_offsets(
        [len(shingles) for shingles in sets]
    )
    is_first = np.ones(len(grams) + 1, bool)
    is_first[1:-1] = grams[1:] != grams[:-1]
    is_first[offsets] = True
    return grams[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def _reduce_shingle_sets(
    texts: pa.Array, places: pa.Array, similarity: SimilarityConfig
) -> pa.Array:
    grams, offsets = shingle_sets(texts, similarity.n)
    sizes = np.diff(offsets)
    n_shared = np.asarray(places.value_lengths().fill_null(0), np.int64)
    can_match = (sizes > 0) & (100 * n_shared >= similarity.percent * sizes)
    indices = (np.asarray(places.flatten()) + np.repeat(offsets[:-1], n_shared))[
        np.repeat(can_match, n_shared)
    ]
    shared = grams[indices].view(np.int64)
    shared_offsets = lengths_to_offsets(n_shared * can_match)
    # A sum of hashes is an order-independent digest of the set. Two such sums give 128 bits.
    digests = [
        np.diff(lengths_to_offsets(values.view(np.int64))[offsets])
        for values in (grams, mix64(grams))
    ]
    summaries = [
        pa.array(values, mask=~can_match)
        for values in (np.append(shared, 0)[shared_offsets[:-1]], *digests)
    ]
    columns = [sizes, to_list_array(shared, shared_offsets), *summaries]
    return pa.StructArray.from_arrays(
        columns, ["size", "grams", "least", "digest", "check"]
    )


def _to_sparse_rows(
    rows: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    grams = rows["grams"].combine_chunks()
    return tuple(
        map(
            np.asarray,
            (rows["node"], rows["size"], grams.flatten(), grams.value_lengths()),
        )
    )


class _TransposedBlock:
    """A block in column-major form: bitsets for dense columns and an inverted index for sparse ones."""

    def __init__(self, grams: np.ndarray, lengths: np.ndarray):
        self._rows = len(lengths)
        column_order = np.argsort(grams)
        self._owners = np.repeat(np.arange(self._rows, dtype=np.int32), lengths)[
            column_order
        ]
        self._columns, counts = np.unique(grams[column_order], return_counts=True)
        self._starts = lengths_to_offsets(counts)
        dense = counts > max(self._rows // _DENSE_THRESHOLD, 2)
        self._sparse_counts = np.where(dense, 0, counts)
        # All sparse columns map to bit 0, a sentinel that is never set for any row of the block.
        self._bit_of = np.cumsum(dense, dtype=np.int32) * dense
        self._bits = np.zeros((dense.sum() // 64 + 1, self._rows), np.uint64)
        bits = np.repeat(self._bit_of[dense], counts[dense])
        row_indices = self._owners[np.repeat(dense, counts)]
        np.bitwise_or.at(
            self._bits,
            (bits >> 6, row_indices),
            np.uint64(1) << (bits & 63).astype(np.uint64),
        )

    def overlaps(self, row: np.ndarray) -> np.ndarray:
        """Count the columns that each row of the block shares with `row`."""
        positions = np.minimum(self._columns.searchsorted(row), len(self._columns) - 1)
        shared = positions[self._columns[positions] == row]
        entries = ranges(self._starts[shared], self._sparse_counts[shared])
        flags = np.zeros(64 * len(self._bits), bool)
        flags[self._bit_of[shared]] = True
        bits = np.packbits(flags, bitorder="little").view("<u8")
        nonzero = np.flatnonzero(bits)
        dense_overlaps = np.bitwise_count(
            self._bits[nonzero] & bits[nonzero, None]
        ).sum(axis=0, dtype=np.int32)
        return dense_overlaps + np.bincount(self._owners[entries], minlength=self._rows)


def _find_tile_edges(
    tile: pa.Table, percent: int, spanning: bool
) -> Iterator[np.ndarray]:
    """Yield the edges of each probe row by multiplying it with the transposed block (Gustavson, 1978)."""
    build_nodes, build_sizes, build_grams, build_lengths = _to_sparse_rows(
        tile.filter(pc.invert(tile["visiting"]))
    )
    block = _TransposedBlock(build_grams, build_lengths)
    components = np.arange(len(build_nodes))

    nodes, sizes, grams, lengths = _to_sparse_rows(tile.filter(tile["visiting"]))
    for node, size, row in zip(
        nodes, sizes, np.split(grams, lengths_to_offsets(lengths)[1:-1])
    ):
        overlaps = block.overlaps(row)
        unions = size + build_sizes - overlaps
        matches = np.flatnonzero(100 * overlaps >= percent * unions)
        if spanning and len(matches):
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            if len(matched_components) > 1:
                components[np.isin(components, matched_components)] = (
                    matched_components[0]
                )
            matches = matches[first_indices]
        matches = matches[build_nodes[matches] != node]
        yield np.column_stack(
            [
                np.full(len(matches), node),
                build_nodes[matches],
                overlaps[matches],
                unions[matches],
            ]
        )
