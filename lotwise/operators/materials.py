"""Compute the component demand and expected output of manufacturing orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.columns import coalesce_zero
from lotwise.functions.quantities import remaining_qty
from lotwise.operators.routing import in_product_units, with_product_units
from lotwise.primitives.tables import lookup


def component_ids() -> Column:
    """Return a BOM's distinct component IDs in ascending order. The array is empty, never null, if it has none."""
    return F.expr(
        "sort_array(array_distinct(array_compact(coalesce(components.component_id, array()))))"
    )


def bom_components(bom: DataFrame, key_col: str = "bom_id") -> DataFrame:
    """Return the quantity `used` to produce `bom_qty`, per valid BOM and component. Duplicate entries are summed."""
    return (
        bom.where("qty > 0")
        .selectExpr(key_col, "qty AS bom_qty", "explode(components) AS entry")
        .where("entry.component_id IS NOT NULL")
        .groupBy(key_col, "bom_qty", "entry.component_id")
        .agg(coalesce_zero(F.sum("entry.qty")).alias("used"))
    )


def component_demand(
    production: DataFrame, product: DataFrame, bom: DataFrame
) -> DataFrame:
    """Return one row per order and direct component, with the quantity the full order requires as `need`."""
    return (
        with_product_units(production, product)
        .transform(lookup, bom_components(bom), "bom_id")
        .withColumn("need", F.col("used") * in_product_units() / F.col("bom_qty"))
    )


def remaining_component_demand(
    production: DataFrame, product: DataFrame, bom: DataFrame
) -> DataFrame:
    """Return the positive rows of `component_demand`, with `need` prorated to each order's remaining quantity."""
    open_orders = production.withColumn(
        "open_qty", remaining_qty("qty", "qty_produced")
    ).where("qty > 0 AND open_qty > 0")
    return (
        component_demand(open_orders, product, bom)
        .where("need > 0")
        .withColumn("need", F.expr("need * open_qty / qty"))
    )


def finished_output(production: DataFrame, product: DataFrame) -> DataFrame:
    """Add the `expected_qty` of finished goods in the product's unit, and set `uom` to that unit."""
    units = product.selectExpr(
        "product_id", "uom AS product_uom", "uom_units AS product_units"
    )
    return lookup(production, units, "product_id", "left").withColumns(
        {"uom": F.coalesce("product_uom", "uom"), "expected_qty": in_product_units()}
    )
