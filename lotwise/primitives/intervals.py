"""Operations on half-open time intervals (`date_from`, `date_to`), using sorting instead of pairwise comparison."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.columns import is_true
from lotwise.primitives.ordered import OrderedGroups, running_last, running_sum
from lotwise.primitives.tables import append, lookup, repeat_rows, semi_join
from lotwise.sources.scratch import materialize

_UNPIVOT_ENDPOINTS_EXPR = "stack(2, date_from, true, date_to, false) AS (at, begins)"


def filter_valid_intervals(intervals: DataFrame) -> DataFrame:
    """Drop intervals that are empty, reversed or have a null endpoint."""
    return intervals.where("date_from < date_to")


def split_at_midnight(intervals: DataFrame) -> DataFrame:
    """Split each interval into one row per calendar `day` it covers, clipped to that day."""
    days = (
        intervals.withColumn(
            "_nights", F.expr("datediff(date(date_to), date(date_from))")
        )
        .withColumn("_night", F.expr("explode(sequence(0, _nights))"))
        .withColumn("day", F.expr("date(date_from) + _night"))
    )
    clipped_bounds = {
        "date_from": F.expr("IF(_night = 0, date_from, CAST(day AS timestamp_ntz))"),
        "date_to": F.expr(
            "IF(_night = _nights, date_to, CAST(day + 1 AS timestamp_ntz))"
        ),
    }
    return filter_valid_intervals(days.withColumns(clipped_bounds)).drop(
        "_nights", "_night"
    )


def sweep(
    intervals: DataFrame,
    groups: OrderedGroups,
    tasks: int | None = None,
    /,
    **layers: Column,
) -> DataFrame:
    """Run a sweep line over each group, splitting its timeline at every endpoint and counting intervals per segment.

    Each layer is a predicate that selects the intervals to count. A segment has `date_from` (null before
    the first endpoint), `date_to`, and four structs with one count per layer: `open` (active during the
    segment), `open_next` (active just after it), `begun` (started at or before its start) and `beginning`
    (starting at its end). `tasks` is passed to `OrderedGroups.colocate`.
    """
    endpoints = filter_valid_intervals(intervals).select(
        *groups.keys,
        F.expr(_UNPIVOT_ENDPOINTS_EXPR),
        *[is_true(cond).alias(name) for name, cond in layers.items()],
    )
    agg_exprs = {f"{name}_begins": f"count_if({name} AND begins)" for name in layers}
    agg_exprs |= {
        f"{name}_change": f"sum(IF({name}, IF(begins, 1, -1), 0))" for name in layers
    }
    events = (
        groups.colocate(endpoints, tasks)
        .groupBy(*groups.keys, "at")
        .agg(*[F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()])
    )
    running_totals = groups.preceding(
        events,
        ["at"],
        date_from=running_last("at"),
        **{f"{name}_before": running_sum(name) for name in agg_exprs},
    )

    def build_layer_struct(template: str) -> Column:
        return F.struct(
            *[F.expr(f"{template.format(name)} AS {name}") for name in layers]
        )

    return running_totals.select(
        *groups.keys,
        "date_from",
        F.col("at").alias("date_to"),
        build_layer_struct("{0}_change_before").alias("open"),
        build_layer_struct("{0}_change_before + {0}_change").alias("open_next"),
        build_layer_struct("{0}_begins_before").alias("begun"),
        build_layer_struct("{0}_begins").alias("beginning"),
    )


def find_maximal_intervals(
    segments: DataFrame, groups: OrderedGroups, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Merge `sweep` segments into the maximal intervals whose open counts satisfy `predicate`.

    `predicate` must be false when no interval is open.
    """
    is_met = predicate(F.col("open"))
    is_met_next = predicate(F.col("open_next"))
    transitions = segments.where(is_met != is_met_next).select(
        *groups.keys, "date_to", is_met.alias("held")
    )
    intervals = groups.preceding(
        transitions, ["date_to"], date_from=running_last("date_to")
    )
    return intervals.where("held").select(*groups.keys, "date_from", "date_to")


def find_overlapping_pairs(
    intervals: DataFrame, groups: OrderedGroups, key: str
) -> DataFrame:
    """Return each pair of overlapping intervals within a group once, as structs `earlier` and `later`.

    The cost is proportional to the output size, because non-overlapping pairs are never generated.
    """
    ranked = _rank_by_start(intervals, groups, key)
    exploded = repeat_rows(ranked, [*groups.keys, "rank"], "followers", "offset")
    return exploded.selectExpr(
        *groups.keys, "rank + 1 + offset AS rank", "item AS earlier"
    ).join(
        ranked.selectExpr(*groups.keys, "rank", "item AS later"), [*groups.keys, "rank"]
    )


def build_overlap_cells(
    intervals: DataFrame, groups: OrderedGroups, key: str
) -> DataFrame:
    """Build a compact representation of all overlaps, so they can be counted without enumerating pairs.

    Each interval is assigned to a few cells, on one of two sides. Two intervals overlap if and only if
    they are on opposite sides of a cell, and each such pair meets in exactly one cell. The cells are the
    nodes of a segment tree over the start ranks, so n mutually overlapping intervals need O(n log n) rows
    instead of O(n^2). Returns the columns of `intervals` plus `level`, `cell` and `side`.
    """
    ranked = _rank_by_start(intervals, groups, key)
    levels_expr = "explode(sequence(0, CAST(ceil(log2(followers)) AS int))) AS level"
    # Decompose each rank range into the boundary cells whose parent cell would extend beyond the range.
    range_cells = (
        ranked.where("followers > 0")
        .selectExpr("*", levels_expr)
        .selectExpr(
            "*",
            "shiftright(rank, level) + 1 AS low",
            "shiftright(rank + 1 + followers, level) AS high",
        )
        .where("low < high")
        .selectExpr(
            *groups.keys,
            "item",
            "level",
            "explode(array(IF(low % 2 = 1, low, NULL), IF(high % 2 = 1, high - 1, NULL))) AS cell",
        )
        .where("cell IS NOT NULL")
    )
    max_followers = (
        ranked.where("followers > 0")
        .groupBy(*groups.keys)
        .agg(F.max("followers").alias("followers"))
    )
    start_cells = (
        ranked.drop("followers")
        .transform(lookup, max_followers, groups.keys)
        .selectExpr("*", levels_expr)
        .selectExpr(*groups.keys, "item", "level", "shiftright(rank, level) AS cell")
    )
    covered_starts = semi_join(
        start_cells,
        range_cells.drop("item").distinct(),
        [*groups.keys, "level", "cell"],
    )
    return append(
        range_cells.selectExpr("item.*", "level", "cell", "true AS side"),
        covered_starts.selectExpr("item.*", "level", "cell", "false AS side"),
    )


def _rank_by_start(intervals: DataFrame, groups: OrderedGroups, key: str) -> DataFrame:
    """Return each interval as `item`, with its `rank` by start and how many `followers` start before it ends."""
    endpoints = filter_valid_intervals(intervals).selectExpr(
        *groups.keys, key, "struct(*) AS item", _UNPIVOT_ENDPOINTS_EXPR
    )
    # Ends sort before starts at the same timestamp, so adjacent intervals do not count as overlapping.
    start_counts = groups.preceding(
        endpoints,
        ["at", "begins", key],
        starts=running_sum(F.col("begins").cast("long")),
    )
    return materialize(
        start_counts.groupBy(*groups.keys, "item").agg(
            F.min("starts").alias("rank"),
            F.expr("max(starts) - min(starts) - 1 AS followers"),
        )
    )
