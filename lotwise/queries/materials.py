"""Queries on components, finished goods and the bill of materials (BOM) hierarchy."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lotwise.functions import quantities
from lotwise.operators import materials, netting, routing
from lotwise.operators.structure import ProductStructure
from lotwise.queries import EXTRACT_TIME
from lotwise.reports import materials as reports
from lotwise.sources.snapshot import read_snapshot


def component_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single-level component demand of each manufacturing order."""
    snapshot = read_snapshot(spark, data_dir)
    demand_df = materials.component_demand(
        snapshot.production, snapshot.product, snapshot.bom
    )
    return demand_df.selectExpr("production_id", "component_id", "need AS qty")


def remaining_qty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's remaining quantity in product units. For a closed order, this is the shortfall."""
    snapshot = read_snapshot(spark, data_dir)
    remaining_col = routing.in_product_units(
        quantities.remaining_qty("qty", "qty_produced")
    )
    orders_df = routing.with_product_units(snapshot.production, snapshot.product)
    return orders_df.select(
        "production_id", "state", remaining_col.alias("remaining_qty")
    )


def finished_output(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the expected output, remaining output and earliest start time of each open order."""
    return reports.get_open_order_output(read_snapshot(spark, data_dir), as_of)


def material_requirements(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return each plant's weekly and cumulative component requirements for remaining production."""
    return reports.material_requirements(read_snapshot(spark, data_dir), as_of)


def bom_explosion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the multi-level BOM explosion of each product, which also serves as a where-used list."""
    return ProductStructure(read_snapshot(spark, data_dir).bom).explosion()


def bom_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that are part of a BOM cycle or cannot be exploded because they depend on one."""
    return ProductStructure(read_snapshot(spark, data_dir).bom).cycles()


def multilevel_material_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant's purchased material requirements for unstarted orders, across all BOM levels."""
    return reports.multilevel_material_needs(read_snapshot(spark, data_dir))


def subassembly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sub-assemblies to order after netting demand against open orders at each BOM level."""
    return netting.subassembly_orders(read_snapshot(spark, data_dir))


def cumulative_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's critical path through its sub-assemblies and its low-level code."""
    return reports.cumulative_lead_time(read_snapshot(spark, data_dir))


def similar_boms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products with near-duplicate component sets."""
    return reports.similar_boms(read_snapshot(spark, data_dir).bom)
