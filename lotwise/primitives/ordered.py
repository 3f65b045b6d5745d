"""Skew-tolerant running totals, row numbers and previous values within groups.

A window function sends each group to a single task. That is fastest for small groups, but becomes a
bottleneck when one group holds a large share of the rows. `OrderedGroups` detects skewed groups first.
It range-partitions their rows into even slices, applies the window within each slice, and carries one
partial aggregate per slice across the partition boundaries. Both strategies produce the same rows.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lotwise.functions.columns import ColumnOrName, to_column, coalesce_zero
from lotwise.primitives.tables import append, lookup
from lotwise.session import rows_per_task, get_shuffle_partitions
from lotwise.sources.scratch import materialize

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33


class RunningAggregate(NamedTuple):
    """A running aggregate that can be computed per partition and then merged."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Return an aggregate for the sum of `value`, which is 0 for an empty window frame."""
    return RunningAggregate(
        to_column(value),
        over=lambda col, window: coalesce_zero(F.sum(col).over(window)),
        summarize=lambda col, _: F.sum(col),
        combine=lambda earlier, later: coalesce_zero(earlier) + later,
    )


def running_min(value: ColumnOrName) -> RunningAggregate:
    """Return an aggregate for the minimum non-null `value`."""
    return RunningAggregate(
        to_column(value),
        over=lambda col, window: F.min(col).over(window),
        summarize=lambda col, _: F.min(col),
        combine=F.least,
    )


def running_last(value: ColumnOrName) -> RunningAggregate:
    """Return an aggregate for the last non-null `value`."""
    return RunningAggregate(
        to_column(value),
        over=lambda col, window: F.last(col, ignorenulls=True).over(window),
        summarize=lambda col, sort_key: F.max_by(
            col, F.when(col.isNotNull(), sort_key)
        ),
        combine=lambda earlier, later: F.coalesce(later, earlier),
    )


def find_skewed_groups(
    rows: DataFrame, keys: Sequence[str], fan_out: int = 1
) -> list[int]:
    """Return the key hashes of groups that exceed both the per-task row limit and the average shuffle partition size.

    The result has fewer entries than there are shuffle partitions. `fan_out` estimates how many rows each
    input row will have expanded to by the time it reaches the task.
    """
    spark = rows.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    group_sizes = (
        rows.groupBy(F.xxhash64(*keys))
        .count()
        .where(F.col("count") * fan_out > rows_per_task(spark))
    )
    largest_groups = group_sizes.orderBy(F.desc("count")).take(num_partitions)
    avg_partition_size = rows.count() / num_partitions if largest_groups else 0
    return [key_hash for key_hash, size in largest_groups if size > avg_partition_size]


class OrderedGroups:
    """Skew-aware window computations partitioned by `keys`. Without keys, the whole table is one skewed group.

    `like` is the DataFrame used to detect skew. It can be any cheap DataFrame with roughly the same group sizes
    as the data to process, such as the raw table before its joins. If omitted, every group is treated as skewed.
    """

    def __init__(self, keys: Sequence[str], like: DataFrame | None = None):
        self.keys = list(keys)
        self._all_hot = not keys or like is None
        self._hot_groups = [] if self._all_hot else find_skewed_groups(like, keys)
        self.hot = self._all_hot or bool(self._hot_groups)

    def colocate(self, rows: DataFrame, tasks: int | None = None) -> DataFrame:
        """Repartition by the keys unless they are skewed, so later steps on the same keys avoid a shuffle.

        If `tasks` is omitted, Spark chooses the partition count from the compressed shuffle size.
        """
        if self.hot:
            return rows
        return (
            rows.repartition(tasks, *self.keys)
            if tasks
            else rows.repartition(*self.keys)
        )

    def preceding(
        self,
        rows: DataFrame,
        order: Sequence[ColumnOrName],
        **aggregates: RunningAggregate,
    ) -> DataFrame:
        """Add aggregates over each row's preceding rows within its group, sorted ascending by `order`."""
        if self._all_hot:
            return self._preceding_in_slices(rows, order, aggregates)
        window = _preceding_rows_window(self.keys, order)
        agg_cols = {
            name: agg.over(agg.value, window) for name, agg in aggregates.items()
        }
        if not self.hot:
            return rows.withColumns(agg_cols)
        is_skewed = F.xxhash64(*self.keys).isin(self._hot_groups)
        skewed_result = self._preceding_in_slices(
            rows.where(is_skewed), order, aggregates
        )
        return append(rows.where(~is_skewed).withColumns(agg_cols), skewed_result)

    def numbered(
        self, rows: DataFrame, order: Sequence[ColumnOrName], name: str
    ) -> DataFrame:
        """Add a 1-based row number within each group."""
        return self.preceding(rows, order, **{name: running_sum(F.lit(1))}).withColumn(
            name, F.col(name) + 1
        )

    def near_median(
        self, rows: DataFrame, value: str, tiebreak: str, name: str
    ) -> DataFrame:
        """Add a column with the same per-group median as `value` and few enough non-null values to fit in one task."""
        if not self.hot:
            return rows.withColumn(name, F.col(value))
        group_sizes = rows.groupBy(*self.keys).agg(F.count("*").alias("_size"))
        ranked = lookup(
            self.numbered(rows, [value, tiebreak], "_rank"), group_sizes, self.keys
        )
        is_median_row = F.expr("abs(2 * _rank - _size - 1) <= 1")
        return ranked.withColumn(name, F.when(is_median_row, F.col(value))).drop(
            "_rank", "_size"
        )

    def _preceding_in_slices(
        self,
        rows: DataFrame,
        order: Sequence[ColumnOrName],
        aggregates: dict[str, RunningAggregate],
    ) -> DataFrame:
        # Range boundaries come from a random sample, so materialize to give both branches the same partitions.
        partitioned = materialize(
            rows.repartitionByRange(
                get_shuffle_partitions(rows.sparkSession), *self.keys, *order
            ).withColumns(
                {
                    "_slice": F.spark_partition_id(),
                    "_group": F.struct(*self.keys or [F.lit(0)]),
                }
            )
        )
        partial_aggs = partitioned.groupBy("_group", "_slice").agg(
            *[
                agg.summarize(agg.value, F.struct(*order)).alias(name)
                for name, agg in aggregates.items()
            ]
        )
        carry_window = _preceding_rows_window(["_group"], ["_slice"])
        carry = F.struct(
            *[
                agg.over(F.col(name), carry_window).alias(name)
                for name, agg in aggregates.items()
            ]
        )
        carry_df = (
            partial_aggs.withColumns(
                {"_carry": carry, "_cuts": F.count("*").over(carry_window)}
            )
            .where("_cuts > 0")
            .select("_group", "_slice", "_carry")
        )
        window = _preceding_rows_window(["_group", "_slice"], order)
        agg_cols = {
            name: agg.combine(F.col("_carry")[name], agg.over(agg.value, window))
            for name, agg in aggregates.items()
        }
        # Only one group can span each partition boundary, so `carry_df` has at most one row per slice.
        joined = partitioned.join(F.broadcast(carry_df), ["_group", "_slice"], "left")
        return joined.withColumns(agg_cols).drop("_group", "_slice", "_carry")


def materialize_prefix_sums(
    rows: DataFrame, order: Sequence[ColumnOrName], **counts: ColumnOrName | int
) -> DataFrame:
    """Add global exclusive prefix sums of integer counts, returning a DataFrame that is cheap to read repeatedly.

    Rows are materialized once with partition-local sums, and a per-partition offset is added on read.
    The sum of a constant integer count is derived from the row index, which avoids a window's shuffle.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    window = _preceding_rows_window(["_slice"], order)
    row_index = F.monotonically_increasing_id() % _IDS_PER_PARTITION
    index_sums = {
        name: row_index * count
        for name, count in counts.items()
        if isinstance(count, int)
    }
    window_sums = {
        name: coalesce_zero(F.sum(count).over(window))
        for name, count in counts.items()
        if name not in index_sums
    }
    partitioned = rows.repartitionByRange(num_partitions, *order)
    if index_sums:
        partitioned = partitioned.sortWithinPartitions(*order).withColumns(index_sums)
    materialized = materialize(
        partitioned.withColumn("_slice", F.spark_partition_id()).withColumns(
            window_sums
        )
    )
    sum_exprs = [
        F.sum(F.lit(count) if name in index_sums else count)
        for name, count in counts.items()
    ]
    sums = {
        pid: totals
        for pid, *totals in materialized.groupBy("_slice").agg(*sum_exprs).collect()
    }
    prefix_sums = {}
    for i, name in enumerate(counts):
        offsets = accumulate(
            (sums[pid][i] or 0 if pid in sums else 0 for pid in range(num_partitions)),
            initial=0,
        )
        prefix_sums[name] = F.col(name) + F.expr(
            f"array({', '.join(map(str, offsets))})[_slice]"
        )
    return materialized.withColumns(prefix_sums).drop("_slice")


def _preceding_rows_window(
    keys: Sequence[str], order: Sequence[ColumnOrName]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
