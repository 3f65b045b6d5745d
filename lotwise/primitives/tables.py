"""DataFrame helpers for joins, unions, updates, repartitioning and row replication."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.session import get_shuffle_partitions

JoinKey = str | Sequence[str]

_COPIES_PER_CHUNK = 4096
_BROADCAST_KEYS = 500_000
_BYPASS_MERGE_THRESHOLD_KEY = "spark.shuffle.sort.bypassMergeThreshold"


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: JoinKey,
    how: str = "inner",
    *,
    spread_nulls_by: str | None = None,
) -> DataFrame:
    """Join `table` to `rows` on a key that may be skewed in `rows`. The first key column must be an integer.

    Adaptive query execution (AQE) splits a skewed key across tasks, but only if both sides of the join come
    directly from a shuffle and no later step relies on its partitioning. A `table` that was just grouped by
    the key would prevent this. Joining on the keys' bitwise complements hides their partitioning from the
    planner, so the join always qualifies for skew handling. Spark still broadcasts `table` if it is small.

    If most keys are expected to be null, set `spread_nulls_by` to an integer column to shuffle those rows
    by instead.
    """
    first_key, *other_keys = [key] if isinstance(key, str) else key
    right_keys = {name: f"_their_{name}" for name in (first_key, *other_keys)}
    left_key = (
        f"coalesce({first_key}, {spread_nulls_by})" if spread_nulls_by else first_key
    )
    conditions = [
        f"~{left_key} = ~{right_keys[first_key]}",
        f"{first_key} IS NOT NULL",
        *[f"{name} = {right_keys[name]}" for name in other_keys],
    ]
    return rows.join(
        table.withColumnsRenamed(right_keys), F.expr(" AND ".join(conditions)), how
    ).drop(*right_keys.values())


def semi_join(table: DataFrame, selection: DataFrame, key: JoinKey) -> DataFrame:
    """Return the rows of `table` whose key is in `selection`. Deduplicate `selection` first if its keys are skewed."""
    return lookup(table, selection.select(key), key, "left_semi")


def semi_join_large_table(
    table: DataFrame, selection: DataFrame, key: str
) -> DataFrame:
    """Apply `semi_join` to a table that is expensive to shuffle, given a `selection` that is cheap to count.

    Up to 500,000 integer keys are broadcast. Above that, both sides are shuffled.
    """
    keys = selection.select(key)
    return semi_join(
        table,
        F.broadcast(keys) if keys.count() <= _BROADCAST_KEYS else keys.distinct(),
        key,
    )


def anti_join(table: DataFrame, selection: DataFrame, key: JoinKey) -> DataFrame:
    """Return the rows of `table` whose key is not in `selection`."""
    return lookup(table, selection.select(key), key, "left_anti")


def append(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def update(
    table: DataFrame, changes: DataFrame, key: str, *, key_repeats: bool = False
) -> DataFrame:
    """Update `table` with the non-null values in `changes`, matching on `key` and adding any new columns.

    Set `key_repeats` if the key is not unique in `table`, to use a skew-tolerant join. A unique key cannot be
    skewed, so the default is a plain join, which reuses any existing partitioning or bucketing.
    """
    update_cols = [name for name in changes.columns if name != key]
    packed_changes = changes.select(key, F.struct(*update_cols).alias("_new"))
    joined = (
        lookup(table, packed_changes, key, "left")
        if key_repeats
        else table.join(packed_changes, key, "left")
    )
    output_cols = {name: F.col(f"`{name}`") for name in table.columns}
    for name in update_cols:
        new_value = F.col("_new")[name]
        output_cols[name] = (
            F.coalesce(new_value, output_cols[name])
            if name in output_cols
            else new_value
        ).alias(name)
    return joined.select(*output_cols.values())


def repartition_for_shuffle(rows: DataFrame, tasks: int, *key: str) -> DataFrame:
    """Repartition by a high-cardinality `key` if the next shuffle's `tasks` exceeds the bypass merge threshold.

    Up to that threshold (200 partitions by default), Spark writes shuffle output without sorting. Above it, each
    map task sorts its whole output in memory, which can be gigabytes for one highly compressed input file.
    Running a bypass shuffle first leaves each map task with a small share of the data.
    """
    bypass_threshold = int(
        rows.sparkSession.conf.get(_BYPASS_MERGE_THRESHOLD_KEY, "200")
    )
    return (
        rows.repartition(bypass_threshold, *key)
        if 1 < bypass_threshold < tasks
        else rows
    )


def repeat_rows(
    rows: DataFrame, key: Sequence[str], times: str, index: str
) -> DataFrame:
    """Replicate each row by the count in column `times`, adding a 0-based copy number in column `index`.

    Copies are generated in chunks that are repartitioned across the cluster, so a very large count neither
    builds a huge array nor overloads a single task.
    """
    chunks = rows.where(f"{times} > 0").withColumn(
        "_first", F.expr(f"explode(sequence(0, {times} - 1, {_COPIES_PER_CHUNK}))")
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(rows.sparkSession), *key, "_first"
    )
    copy_index = F.expr(
        f"explode(sequence(_first, least(_first + {_COPIES_PER_CHUNK}, {times}) - 1))"
    )
    return repartitioned.withColumn(index, copy_index).drop("_first")
