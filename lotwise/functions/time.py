"""Arithmetic on timezone-naive (`timestamp_ntz`) timestamps.

`timestampdiff` and `date_trunc` convert through the session time zone, which shifts times that fall in
a daylight-saving gap. These helpers are independent of the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.functions.columns import ColumnOrName, to_column

MICROS_PER_MINUTE = 60_000_000

_EPOCH = datetime(1970, 1, 1)
# Exceeds any calendar horizon, but is small enough to add to a timestamp without overflow.
_MAX_DURATION_MICROS = 1e18


def timestamp_lit(value: datetime) -> Column:
    """Create a `timestamp_ntz` literal."""
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole microseconds from `start` to `end`."""
    return F.call_function(
        "div", to_column(end) - to_column(start), F.expr("INTERVAL 1 MICROSECOND")
    )


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional minutes from `start` to `end`."""
    return micros_between(start, end) / MICROS_PER_MINUTE


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(timestamp_lit(_EPOCH), timestamp)


def from_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return add_micros(timestamp_lit(_EPOCH), to_column(micros))


def add_micros(timestamp: ColumnOrName, micros: Column) -> Column:
    """Add whole microseconds to a timestamp."""
    return F.timestamp_add("MICROSECOND", micros, timestamp)


def duration_to_micros(minutes: ColumnOrName) -> Column:
    """Convert minutes to whole microseconds, clamped to [0, `_MAX_DURATION_MICROS`]. Nulls are preserved."""
    micros = F.least(
        F.greatest(to_column(minutes) * MICROS_PER_MINUTE, F.lit(0.0)),
        F.lit(_MAX_DURATION_MICROS),
    )
    return F.when(F.isnotnull(minutes), F.floor(micros + 0.5))


def earliest_start(planned_start: ColumnOrName, as_of: datetime) -> Column:
    """Return the later of `planned_start` and `as_of`, so work is never scheduled in the past."""
    return F.greatest(planned_start, timestamp_lit(as_of))


def truncate_to_week(timestamp: ColumnOrName) -> Column:
    """Return the date of the Monday on or before a timestamp."""
    return F.trunc(to_column(timestamp).cast("date"), "week")
