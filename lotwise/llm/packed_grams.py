"""Group the word n-grams of many lines by hash without creating a row per n-gram.

Grouping and shuffling one row per n-gram would cost more than all the other work. Instead, each n-gram is packed
into one long (an `entry`), with its hash in the high bits and its line id (the `owner`) in the low bits. Entries
stay in arrays throughout: those of each batch of lines are sorted and sliced by hash range, and the slices for
one range are merged into a `bucket`.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.columns import with_pushdown_barrier, bisect_last_true
from lotwise.session import (
    AGG_FALLBACK_THRESHOLD_KEY,
    SHUFFLE_PARTITIONS_KEY,
    get_shuffle_partitions,
    limit_scan_partition_size,
    with_setting,
)

# Kept low to limit the size of the generated code, since the JVM does not JIT-compile very long methods.
_GRAMS_PER_ROW = 12
_GRAMS_PER_BUCKET = 1_000_000
# An n-gram counts as frequent if this many equally frequent ones would fill a bucket. Only affects load balancing.
_COMMON_PER_BUCKET = 16
_COMMON_GRAMS = 50_000
# Safe as a sentinel because no owner id has all its bits set.
_NO_ENTRY = -1


class PackedNgrams:
    """Packed n-grams of each `line` of `length` words, identified by a `serial` from `monotonically_increasing_id`.

    Both ends are padded with empty words, so each word is in `n` n-grams. The n-grams can be read in `num_shards`
    shards, with only one on disk at a time. One in `sample_interval` lines is sampled to detect frequent n-grams:
    those known to be shared between lines that would skew their bucket.
    """

    def __init__(
        self, lines: DataFrame, n: int, sample_interval: int, num_shards: int = 1
    ):
        # A serial stores its partition id above the low 33 bits, which hold the row number. Compacting it leaves
        # more bits for the hash.
        stat_exprs = [
            f"sum(length + {n - 1})",
            "max(shiftright(serial, 33)) + 1",
            f"max(serial % {2**33}) + 1",
        ]
        total_ngrams, num_partitions, rows_per_partition = lines.agg(
            *[F.coalesce(F.expr(expr), F.lit(1)) for expr in stat_exprs]
        ).first()
        owner_expr = (
            f"shiftright(serial, 33) * {rows_per_partition} + serial % {2**33} AS owner"
        )
        self._lines = lines.selectExpr(owner_expr, "length", "line")
        self._n = n
        self._shares = num_shards
        self._rows = rows_per_partition
        self._bits = (num_partitions * rows_per_partition).bit_length()
        self._buckets = max(
            get_shuffle_partitions(lines.sparkSession),
            total_ngrams // num_shards // _GRAMS_PER_BUCKET,
        )
        self._owners_per_batch = (
            num_partitions * rows_per_partition // self._buckets + 1
        )
        frequent_ngrams = (
            self._entries(
                self._lines.where(f"pmod(xxhash64(owner), {sample_interval}) = 0")
            )
            .selectExpr("owner", "explode_outer(entries) AS entry")
            .groupBy(F.expr(f"{self.gram('entry')} AS gram"))
            .agg(
                F.expr("min(owner) < max(owner) AS is_shared"),
                F.expr(f"count(*) * {sample_interval} AS estimate"),
            )
            .where(
                f"is_shared AND estimate >= {total_ngrams // num_shards // self._buckets // _COMMON_PER_BUCKET}"
            )
            .orderBy(F.desc("estimate"), "gram")
            .limit(_COMMON_GRAMS)
            .select("gram")
        )
        self._common_grams = {row.gram for row in frequent_ngrams.collect()}

    def gram(self, entry: str) -> str:
        """Build SQL that extracts the n-gram hash from an entry."""
        return f"shiftright({entry}, {self._bits})"

    def serial(self, entry: str) -> str:
        """Build SQL that recovers the serial of an entry's source line."""
        owner_expr = f"({entry} & {2**self._bits - 1})"
        return f"shiftleft({owner_expr} DIV {self._rows}, 33) + {owner_expr} % {self._rows}"

    @contextmanager
    def buckets(self, shard: int) -> Iterator[DataFrame]:
        """Yield a DataFrame of each `bucket` and its sorted `entries`, with shuffles sized for it until the block exits.

        All entries of an n-gram go to one bucket, except that frequent n-grams are spread by line across negative
        bucket ids.
        """
        spark = self._lines.sparkSession
        entries = self._entries(self._lines, shard).withColumn(
            "batch", F.expr(f"owner DIV {self._owners_per_batch}")
        )
        with (
            limit_scan_partition_size(spark),
            with_setting(spark, SHUFFLE_PARTITIONS_KEY, self._buckets),
            with_setting(spark, AGG_FALLBACK_THRESHOLD_KEY, 2 * self._buckets + 1),
        ):
            yield _collect_sorted_entries(
                self._cuts(_collect_sorted_entries(entries, "batch")), "bucket"
            )

    def _entries(self, lines: DataFrame, shard: int | None = None) -> DataFrame:
        """Return each `owner`'s `entries`, a few per row. A lambda over the whole line would not use codegen."""
        n, offsets = self._n, range(_GRAMS_PER_ROW)
        word_exprs = [
            f"xxhash64(get(words, at + {offset - n + 1})) AS word{offset}"
            for offset in range(len(offsets) + n - 1)
        ]
        gram_exprs = [
            " ^ ".join(f"shiftleft(word{offset + step}, {step})" for step in range(n))
            for offset in offsets
        ]

        def entry_sql(offset: int) -> str:
            in_shard = f"shiftrightunsigned(gram{offset}, {self._bits}) % {self._shares} = {shard}"
            is_included = (
                f"rest > {offset}"
                if shard is None
                else f"rest > {offset} AND {in_shard}"
            )
            return f"IF({is_included}, (gram{offset} & {-(2**self._bits)}L) | owner, {_NO_ENTRY})"

        return (
            # Spark sorts an array several times faster if its elements are non-nullable.
            lines.selectExpr("coalesce(owner, 0) AS owner", "length", "line")
            .withColumn("words", with_pushdown_barrier(F.split("line", " ")))
            .withColumn(
                "at", F.expr(f"explode(sequence(0, length + {n - 2}, {len(offsets)}))")
            )
            .selectExpr("owner", f"length + {n - 1} - at AS rest", *word_exprs)
            .selectExpr(
                "owner",
                "rest",
                *[
                    f"{gram_expr} AS gram{offset}"
                    for offset, gram_expr in enumerate(gram_exprs)
                ],
            )
            .selectExpr(
                "owner",
                f"array_remove(array({', '.join(map(entry_sql, offsets))}), {_NO_ENTRY}L) AS entries",
            )
        )

    def _cuts(self, batches: DataFrame) -> DataFrame:
        """Slice the sorted `entries` of each `batch` at `bucket` boundaries."""
        hash_bound = 2 ** (63 - self._bits)
        frequent_ngrams = self._common_grams
        bucket_width = 2 * hash_bound // self._buckets + 1
        boundaries = sorted(
            {
                *range(-hash_bound, hash_bound, bucket_width),
                hash_bound,
                *frequent_ngrams,
                *(gram + 1 for gram in frequent_ngrams),
            }
        )
        bucket_ids = _long_array_lit(
            [
                (
                    -1
                    if boundary in frequent_ngrams
                    else (boundary + hash_bound) // bucket_width
                )
                for boundary in boundaries
            ]
        )

        def count_entries_below(boundary: Column) -> Column:
            def is_below(count: Column) -> Column:
                return (
                    F.shiftright(F.get("entries", count.cast("int") - 1), self._bits)
                    < boundary
                )

            return bisect_last_true(F.lit(0), F.size("entries"), is_below).cast("int")

        return (
            batches.withColumn(
                "starts",
                with_pushdown_barrier(
                    F.transform(_long_array_lit(boundaries), count_entries_below)
                ),
            )
            .selectExpr("*", "posexplode(starts) AS (at, start)")
            .where("get(starts, at + 1) > start")
            .withColumn("bucket", bucket_ids[F.col("at")])
            .selectExpr(
                "IF(bucket < 0, -1 - batch, bucket) AS bucket",
                "slice(entries, start + 1, starts[at + 1] - start) AS entries",
            )
        )


def run_length_sql(array_col: str) -> str:
    """Build SQL for the length of the run of equal values in a sorted array, up to and including index `at`."""

    def lookback_case_sql(lookback: int) -> str:
        first_position = f"array_position(slice({array_col}, greatest(at - {lookback}, 0) + 1, {lookback + 1}), {array_col}[at])"
        return f"WHEN NOT get({array_col}, at - {lookback}) <=> {array_col}[at] THEN least(at, {lookback}) + 2 - {first_position}"

    # Search exponentially growing windows for the start of the run, so the cost is proportional to the run length.
    lookback_cases = " ".join(lookback_case_sql(16**power) for power in (1, 2, 3))
    full_scan = f"at + 2 - array_position({array_col}, {array_col}[at])"
    return f"int(CASE WHEN get({array_col}, at - 1) <> {array_col}[at] THEN 1 {lookback_cases} ELSE {full_scan} END)"


def _collect_sorted_entries(df: DataFrame, key: str) -> DataFrame:
    """Merge all `entries` for each key into one sorted array."""
    collected_df = df.groupBy(key).agg(F.collect_list("entries").alias("parts"))
    return collected_df.select(
        key, with_pushdown_barrier(F.sort_array(F.flatten("parts"))).alias("entries")
    )


def _long_array_lit(values: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")
