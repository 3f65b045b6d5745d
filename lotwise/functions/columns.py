"""Small helpers for writing column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def is_true(flag: ColumnOrName) -> Column:
    """Return the boolean flag, treating null as false."""
    return F.coalesce(flag, F.lit(False))


def sum_where(condition: ColumnOrName, value: ColumnOrName) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    return coalesce_zero(F.sum(F.when(to_column(condition), to_column(value))))


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap `value` for `withColumn` so the optimizer cannot inline it into downstream filters.

    Predicate pushdown inlines a derived column's full expression at every reference, which multiplies
    the cost of a search expression. Predicates on a generator's output are not pushed down.
    """
    return F.explode(F.array(value))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return F.transform(F.array(value), func)[0]


def bisect_last_true(
    low: Column, high: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Binary search for the largest of `low`, `low + 1`, ... `high` that satisfies `predicate`.

    `predicate` must be monotonic: once false, it stays false. It is assumed true at `low` without being
    evaluated, and it is never evaluated above `high`.
    """
    top_bit = F.least(F.ceil(F.log2(F.greatest(high - low, F.lit(1)))), F.lit(62)).cast(
        "int"
    )

    def advance(acc: Column, bit: Column) -> Column:
        candidate = acc + F.call_function("shiftleft", F.lit(1).cast("long"), bit)
        return (
            F.when(candidate > high, acc)
            .when(predicate(candidate), candidate)
            .otherwise(acc)
        )

    return F.aggregate(
        F.sequence(top_bit, F.lit(0), F.lit(-1)), low + F.lit(0).cast("long"), advance
    )
