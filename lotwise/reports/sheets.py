"""Data for the production sheet (shop floor traveler) of each manufacturing order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.operators.materials import component_ids
from lotwise.primitives.tables import lookup
from lotwise.sources.snapshot import Snapshot

NOTE_COLUMNS = ("cutting_notes", "sewing_notes", "packing_notes")


def production_notes(production: DataFrame, bom: DataFrame) -> DataFrame:
    """Add `component_ids` and the three note columns from each order's BOM. Notes are copied verbatim."""
    return lookup(
        production,
        bom.select("bom_id", component_ids().alias("component_ids"), *NOTE_COLUMNS),
        "bom_id",
        "left",
    )


def production_sheets(snapshot: Snapshot) -> DataFrame:
    """Return one row per order with its product, quantity, work order names in route order, components and notes."""
    routes = snapshot.workorder.groupBy("production_id").agg(
        F.expr(
            "sort_array(collect_list(struct(seq, workorder_id, name))).name AS route"
        )
    )
    return (
        snapshot.declared("production")
        .transform(
            lookup,
            snapshot.product.selectExpr("product_id", "name AS product_name"),
            "product_id",
            "left",
        )
        .join(routes, "production_id", "left")
        # Notes can be long, so join them last to keep them out of further shuffles.
        .transform(production_notes, snapshot.bom)
        .selectExpr(
            "production_id",
            "name",
            "product_name",
            "qty",
            "uom",
            "coalesce(route, array()) AS route",
            "coalesce(component_ids, array()) AS component_ids",
            *NOTE_COLUMNS,
        )
    )
