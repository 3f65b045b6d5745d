"""Generate the keys, orders, work orders, plans and lineage records for new lots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions import codes
from lotwise.functions.columns import ColumnOrName, to_column
from lotwise.operators.lots import split_lots
from lotwise.operators.materials import component_demand, finished_output
from lotwise.operators.routing import generate_workorders
from lotwise.primitives.ordered import materialize_prefix_sums
from lotwise.primitives.tables import append, lookup, update
from lotwise.session import run_concurrently
from lotwise.sources.snapshot import Snapshot

REJECTS_SCHEMA = "stage string, key bigint, reason string, detail string"

# The (table, column) pairs that hold each key. Dangling foreign keys count as used, so they never match a new record.
_KEY_LOCATIONS = {
    "production_id": (
        ("production", "production_id"),
        ("production", "parent_id"),
        ("workorder", "production_id"),
    ),
    "workorder_id": (("workorder", "workorder_id"),),
    "plan_id": (("plan", "plan_id"), ("workorder", "plan_id")),
    "booking_id": (("booking", "booking_id"), ("workorder", "booking_id")),
}


def reserve_keys(
    df: DataFrame,
    snapshot: Snapshot,
    order_by: Sequence[str],
    **key_counts: Column | int,
) -> DataFrame:
    """Reserve a range of unused keys per row for each entry in `key_counts`, and add its start as `new_<key_name>`.

    Keys continue from the highest in use and are assigned in `order_by` order, so the result is deterministic.
    """

    def next_available_key(key_name: str) -> Column:
        used_keys = append(
            *[
                snapshot[table].selectExpr(f"{name} AS key")
                for table, name in _KEY_LOCATIONS[key_name]
            ]
        )
        return (
            used_keys.selectExpr("coalesce(max(key), 0) + 1")
            .scalar()
            .alias(f"new_{key_name}")
        )

    spark = df.sparkSession
    offsets, start_keys = run_concurrently(
        spark,
        lambda: materialize_prefix_sums(
            df,
            order_by,
            **{f"new_{key_name}": count for key_name, count in key_counts.items()},
        ),
        lambda: spark.sql("SELECT 1")
        .select(*map(next_available_key, key_counts))
        .first()
        .asDict(),
    )
    return offsets.withColumns(
        {name: F.col(name) + start_key for name, start_key in start_keys.items()}
    )


def to_rejects(
    df: DataFrame, stage: str, key_col: str, reason: ColumnOrName, detail: ColumnOrName
) -> DataFrame:
    """Project rows to the rejects schema shared by all jobs."""
    return df.select(
        F.lit(stage).alias("stage"),
        F.col(key_col).alias("key"),
        to_column(reason).alias("reason"),
        to_column(detail).alias("detail"),
    )


def create_plans(batches: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Create one plan per merge batch to group the batch's work orders."""
    batches_with_keys = reserve_keys(
        batches.select("batch_id"), snapshot, ["batch_id"], plan_id=F.lit(1)
    )
    return batches_with_keys.selectExpr("new_plan_id AS plan_id", "batch_id")


def assign_plan(workorder: DataFrame, plans: DataFrame) -> DataFrame:
    """Set `plan_id` on the work orders of each `production_id` in `plans`, overwriting any previous value."""
    return update(
        workorder,
        plans.select("production_id", "plan_id"),
        "production_id",
        key_repeats=True,
    )


def create_productions(lines: DataFrame) -> DataFrame:
    """Create one draft manufacturing order per keyed demand line, in the product's unit."""
    return lines.selectExpr(
        "production_id",
        "name",
        "product_id",
        "company_id",
        "bom_id",
        "qty",
        "0D AS qty_produced",
        "uom",
        "uom_units",
        f"'{codes.DRAFT}' AS state",
        "false AS split_done",
        "reference",
        "planned_start",
        "bigint(NULL) AS parent_id",
    )


def explode_keyed_lots(orders: DataFrame) -> DataFrame:
    """Explode orders into lots and assign their reserved keys.

    Lot 0 keeps the order's `production_id`, which every lot stores as `source_id`. The other lots get
    keys starting at `new_production_id`, and each lot's work order keys start at its `new_workorder_id`.
    """
    return split_lots(orders, ["production_id"]).withColumns(
        {
            "source_id": F.col("production_id"),
            "production_id": F.expr(
                "IF(lot_no = 0, production_id, new_production_id + lot_no - 1)"
            ),
            "new_workorder_id": F.expr(
                "new_workorder_id + bigint(lot_no) * operations"
            ),
        }
    )


def apply_split(production: DataFrame, lots: DataFrame) -> DataFrame:
    """Resize and flag the source orders of the keyed `lots`, and append a copy for each additional lot.

    Each additional lot looks up its own source order, so the lots of a very large order stay spread across tasks.
    """
    resized = update(
        production,
        lots.where("lot_no = 0").select("production_id", "qty", "split_done"),
        "production_id",
    )
    child_lots = lots.where("lot_no > 0").selectExpr(
        "source_id AS production_id", "struct(production_id, lot_no, qty) _lot"
    )
    overrides = {
        "production_id": "_lot.production_id",
        "qty": "_lot.qty",
        "split_done": "false",
        "name": "concat(name, '-', _lot.lot_no)",
        "qty_produced": "0D",
        "parent_id": "production_id",
    }
    child_orders = lookup(child_lots, production, "production_id").withColumns(
        {name: F.expr(expr) for name, expr in overrides.items()}
    )
    return append(resized, child_orders.drop("_lot"))


def lineage_message() -> Column:
    """Return a human-readable message naming the order a lot was split from."""
    return F.expr("concat('Lot ', lot_no, ' split from ', name)")


def build_split_lineage(lots: DataFrame) -> DataFrame:
    """Return the parent order's key and a lineage message for each new lot in the keyed `lots`."""
    return lots.where("lot_no > 0").select(
        "production_id",
        F.col("source_id").alias("parent_id"),
        lineage_message().alias("message"),
    )


def build_lot_records(snapshot: Snapshot, lots: DataFrame) -> dict[str, DataFrame]:
    """Build the work order, component demand, expected output and lineage rows for the keyed `lots`."""
    orders = lots.select(
        "production_id", "product_id", "bom_id", "qty", "uom", "uom_units"
    )
    demand = component_demand(orders, snapshot.product, snapshot.bom)
    output = finished_output(orders, snapshot.product)
    return {
        "workorder": generate_workorders(lots, snapshot).selectExpr(
            "new_workorder_id + step_no - 1 AS workorder_id",
            "production_id",
            "step_no AS seq",
            "step_name AS name",
            "operation_id",
            "workcenter_id",
            "has_next",
            f"IF(step_no = 1, '{codes.READY}', '{codes.PENDING}') AS state",
            "minutes AS duration_expected",
            "plan_id",
        ),
        "component_need": demand.selectExpr(
            "production_id", "component_id", "need AS qty"
        ),
        "expected_output": output.select(
            "production_id", "product_id", "uom", "expected_qty"
        ),
        "lineage": build_split_lineage(lots),
    }
