"""Column expressions for unit conversion, machine cycles, step durations and lot quantities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.functions.columns import ColumnOrName, to_column, coalesce_zero

# Half a unit in the ninth decimal place. Smaller differences are treated as floating-point division error.
_ROUNDING_TOLERANCE = 5e-10


def round_up(value: Column) -> Column:
    """Return the ceiling of `value` rounded to nine decimals, so that 2.1 / 0.3 gives 7 rather than 8."""
    nearest = F.rint(value)
    return nearest + (value - nearest >= _ROUNDING_TOLERANCE).cast("double")


def convert_qty(
    qty: ColumnOrName, from_factor: ColumnOrName, to_factor: ColumnOrName
) -> Column:
    """Convert `qty` between units, given each unit's size in base units. Return `qty` if either is null."""
    return F.coalesce(
        to_column(qty) * to_column(from_factor) / to_column(to_factor), qty
    )


def remaining_qty(qty: ColumnOrName, produced_qty: ColumnOrName) -> Column:
    """Return the quantity left to produce, clamped to 0 on overproduction."""
    return F.greatest(to_column(qty) - coalesce_zero(produced_qty), F.lit(0.0))


def cycle_count(qty: ColumnOrName, capacity: ColumnOrName) -> Column:
    """Return the number of whole machine cycles needed for `qty`, or null if `capacity` is not positive."""
    return F.when(
        to_column(capacity) > 0, round_up(to_column(qty) / to_column(capacity))
    )


def step_minutes(
    cycles: ColumnOrName,
    time_cycle: ColumnOrName = "time_cycle",
    time_start: ColumnOrName = "time_start",
    time_stop: ColumnOrName = "time_stop",
    efficiency: ColumnOrName = "time_efficiency",
) -> Column:
    """Return a step's total setup, cleanup and run time. Efficiency, in percent, scales only the run time.

    Null times are treated as 0. The result is null if the efficiency is not positive or the cycle time is
    negative, because such a step has no meaningful duration.
    """
    cycle_minutes = coalesce_zero(time_cycle)
    efficiency = to_column(efficiency)
    run_minutes = to_column(cycles) * cycle_minutes * 100 / efficiency
    return F.when(
        (efficiency > 0) & (cycle_minutes >= 0),
        coalesce_zero(time_start) + coalesce_zero(time_stop) + run_minutes,
    )


def initial_lot_size(
    budget_minutes: ColumnOrName,
    unit_minutes: ColumnOrName,
    min_capacity: ColumnOrName,
    qty: ColumnOrName,
) -> Column:
    """Estimate the initial lot size as the number of whole units whose nominal time fits the time budget.

    If the order is smaller than a fractional machine capacity, the estimate is rounded up to whole machine
    loads. The result is null if the nominal time is not positive.
    """
    capacity = to_column(min_capacity)
    exact_units = F.when(
        to_column(unit_minutes) > 0, to_column(budget_minutes) / to_column(unit_minutes)
    )
    whole_units = exact_units - exact_units % 1
    is_partial_load = (capacity > 0) & (capacity < 1) & (capacity > to_column(qty))
    return F.when(is_partial_load, capacity * F.ceil(whole_units / capacity)).otherwise(
        whole_units
    )


def lot_count(qty: ColumnOrName, lot_size: ColumnOrName) -> Column:
    """Return the number of lots needed to produce `qty`, or null if `lot_size` is not positive."""
    return cycle_count(qty, lot_size).cast("long")


def lot_qty(qty: ColumnOrName, lot_size: ColumnOrName, lot_no: ColumnOrName) -> Column:
    """The quantity of lot number `lot_no`, counted from 0: full lots first and the remainder last."""
    return F.least(lot_size, to_column(qty) - to_column(lot_no) * to_column(lot_size))
