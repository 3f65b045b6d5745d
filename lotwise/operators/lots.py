"""Split manufacturing orders into the largest lots that fit their plant's time budget."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions import codes
from lotwise.functions.columns import (
    ColumnOrName,
    with_pushdown_barrier,
    is_true,
    bisect_last_true,
)
from lotwise.functions.quantities import lot_count, lot_qty, initial_lot_size
from lotwise.operators import routing
from lotwise.primitives.tables import lookup, repeat_rows
from lotwise.sources.snapshot import Snapshot


def with_split_policy(orders: DataFrame, company: DataFrame) -> DataFrame:
    """Add the plant's `split_enabled` flag and `budget_minutes` per lot, defaulting to false and 0."""
    policy = company.selectExpr(
        "company_id", "split_enabled", "split_hours * 60 AS budget_minutes"
    )
    return lookup(orders, policy, "company_id", "left").fillna(
        {"split_enabled": False, "budget_minutes": 0.0}
    )


def is_unsplit_draft() -> Column:
    """Return whether an order is still a draft and has not been split before."""
    return F.col("state").eqNullSafe(codes.DRAFT) & ~is_true("split_done")


def is_split_eligible() -> Column:
    """Return whether an order may be split. Requires `split_enabled` from `with_split_policy`."""
    return is_unsplit_draft() & F.col("split_enabled")


def filter_split_eligible(production: DataFrame, company: DataFrame) -> DataFrame:
    """Return the unsplit draft orders of plants that have splitting enabled."""
    return (
        with_split_policy(production, company)
        .where(is_split_eligible())
        .drop("split_enabled", "budget_minutes")
    )


def build_sizing_inputs(snapshot: Snapshot) -> DataFrame:
    """Join each manufacturing order to its lot sizing inputs: split policy, BOM, route and `stored_minutes`."""
    orders = routing.with_product_units(
        snapshot.declared("production"), snapshot.product
    )
    return (
        with_split_policy(orders, snapshot.company)
        .transform(
            lookup,
            routing.compute_unit_duration(snapshot.bom, snapshot.bom_operation),
            "bom_id",
            "left",
        )
        .join(
            routing.build_route_profiles(
                routing.get_workorder_steps(snapshot), "production_id"
            ),
            "production_id",
            "left",
        )
        .fillna(0.0, ["stored_minutes"])
    )


def lot_minutes(qty: ColumnOrName) -> Column:
    """Return the duration of a lot of `qty`, given in the order's unit, based on the order's route profile."""
    return F.round(
        routing.route_minutes(routing.in_product_units(qty)), routing.ROUTE_DECIMALS
    )


def with_initial_lot_size(orders: DataFrame) -> DataFrame:
    """Add `seed`, the initial lot size estimate."""
    return orders.withColumn(
        "seed",
        initial_lot_size("budget_minutes", "unit_minutes", "min_capacity", "qty"),
    )


def with_max_lot_size(orders: DataFrame, only: str = "true") -> DataFrame:
    """Add `seed` and, for rows matching `only`, the largest `lot` within budget in increments of 1 from `seed`."""
    return _with_largest_fitting_lot(
        with_initial_lot_size(orders), F.col("seed"), "lot", only
    )


def with_smaller_lot_size(orders: DataFrame, only: str = "true") -> DataFrame:
    """Add `smaller_lot` for rows matching `only`: the largest integer lot within the budget and order quantity."""
    capped_lot_sql = "IF(smaller_lot IS NOT NULL AND qty >= 1, least(smaller_lot, qty - qty % 1), NULL)"
    return _with_largest_fitting_lot(
        orders, F.lit(1.0), "smaller_lot", only
    ).withColumn("smaller_lot", F.expr(capped_lot_sql))


def _with_largest_fitting_lot(
    orders: DataFrame, start: Column, output_col: str, only: str
) -> DataFrame:
    """Add the largest of `start`, `start + 1`, ... that fits the budget, or null if none or all of them fit.

    Route duration is a step function with two parallel linear bounds: the duration with fractional
    cycles, and that plus one cycle of every operation. Solving both for the budget narrows the range
    to about one machine load, so the binary search needs only a few iterations.
    """

    def sum_over_machines(term: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            "machines", F.lit(0.0), lambda acc, machine: acc + term(machine)
        )

    def fits_budget(offset: Column) -> Column:
        return lot_minutes(start + offset) <= F.col("budget_minutes")

    def offset_at_budget(margin: Column) -> Column:
        return F.rint(
            (F.expr("budget_minutes - setup_minutes") + margin) / F.col("_slope")
            - start
        )

    tolerance = F.lit(10.0**-routing.ROUTE_DECIMALS) * (1 + F.col("_one_cycle"))
    low = F.greatest(offset_at_budget(-F.col("_one_cycle") - tolerance) - 1, F.lit(0.0))
    high = offset_at_budget(tolerance) + 1
    max_lot = F.when(
        F.expr(only) & (F.col("_slope") > 0) & fits_budget(F.lit(0)),
        start + bisect_last_true(low, high, fits_budget),
    )
    bound_cols = {
        "_slope": routing.in_product_units(F.lit(1.0))
        * sum_over_machines(lambda m: m.cycle_minutes / m.capacity),
        "_one_cycle": sum_over_machines(lambda m: m.cycle_minutes),
    }
    return (
        orders.withColumns(bound_cols)
        .withColumn(output_col, with_pushdown_barrier(max_lot))
        .drop(*bound_cols)
    )


def split_verdict(orders: DataFrame, *, search_down: bool = False) -> DataFrame:
    """Add each order's split decision (`verdict`), lot size (`lot`) and lot count (`lots`).

    `verdict` is either SPLIT or the reason the order is not split:

    - NO_BOM: there is no BOM to size lots from. This is not an error.
    - FITS: the stored duration is already within the budget.
    - SEED_TOO_LONG: the initial estimate exceeds the budget. With `search_down`, a smaller lot is tried first.
    - ZERO_LOT: not even one unit fits the budget.
    - LOT_EXCEEDS_QTY: the stored duration is stale, and the order is smaller than one lot.
    - BAD_ROUTING: the BOM or route gives no duration that increases with the quantity.
    """
    decision = (
        F.when(F.isnull("bom_qty"), "NO_BOM")
        .when(F.expr("bom_qty <= 0"), "BAD_ROUTING")
        .when(F.expr("stored_minutes <= budget_minutes"), "FITS")
        .when(F.expr("unit_minutes <= 0 OR setup_minutes IS NULL"), "BAD_ROUTING")
        .when(lot_minutes("seed") > F.col("budget_minutes"), "SEED_TOO_LONG")
        .when(F.isnull("lot"), "BAD_ROUTING")
        .when(F.expr("lot <= 0"), "ZERO_LOT")
        .when(F.expr("lot > qty"), "LOT_EXCEEDS_QTY")
        .otherwise("SPLIT")
    )
    sized_orders = with_max_lot_size(
        orders, only="(stored_minutes <= budget_minutes) IS NOT TRUE"
    )
    decisions = sized_orders.withColumn("verdict", with_pushdown_barrier(decision))
    if search_down:
        use_smaller_lot = "verdict = 'SEED_TOO_LONG' AND smaller_lot IS NOT NULL"
        decisions = with_smaller_lot_size(
            decisions, only="verdict = 'SEED_TOO_LONG'"
        ).withColumns(
            {
                "verdict": F.expr(f"IF({use_smaller_lot}, 'SPLIT', verdict)"),
                "lot": F.expr(f"IF({use_smaller_lot}, smaller_lot, lot)"),
            }
        )
    return decisions.withColumn(
        "lots", F.when(should_split(), lot_count("qty", "lot")).otherwise(1)
    )


def should_split() -> Column:
    """Return whether `verdict` is SPLIT."""
    return F.col("verdict").eqNullSafe("SPLIT")


def split_error() -> Column:
    """Return `verdict` if it rejects a requested split, otherwise null."""
    return F.when(~F.col("verdict").isin("SPLIT", "NO_BOM"), F.col("verdict"))


def split_lots(decisions: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Explode orders into one row per lot, with its `lot_no` and `qty`. An unsplit order yields only lot 0.

    Only lot 0 of a split order, which is the resized original, is marked `split_done`.
    """
    return repeat_rows(decisions, key_cols, "lots", "lot_no").withColumns(
        {
            "lot_no": F.col("lot_no").cast("int"),
            "qty": F.when(should_split(), lot_qty("qty", "lot", "lot_no")).otherwise(
                F.col("qty")
            ),
            "split_done": should_split() & (F.col("lot_no") == 0),
        }
    )
