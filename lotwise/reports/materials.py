"""Reports on material requirements, lead times and near-duplicate BOMs."""

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions import codes
from lotwise.functions.quantities import remaining_qty
from lotwise.functions.time import earliest_start, truncate_to_week
from lotwise.operators import routing
from lotwise.operators.bookings import filter_by_state
from lotwise.operators.materials import (
    bom_components,
    component_ids,
    finished_output,
    remaining_component_demand,
)
from lotwise.operators.structure import ProductStructure
from lotwise.primitives.similarity import find_similar_sets
from lotwise.primitives.tables import append, lookup, semi_join
from lotwise.sources.scratch import materialize
from lotwise.sources.snapshot import Snapshot


def get_open_order_output(snapshot: Snapshot, as_of: datetime) -> DataFrame:
    """Return each open order's expected and remaining output in product units, and its earliest start."""
    orders_df = filter_by_state(
        snapshot.declared("production"), codes.OPEN_ORDER_STATES
    )
    return finished_output(orders_df, snapshot.product).select(
        "production_id",
        "product_id",
        "uom",
        "expected_qty",
        routing.in_product_units(remaining_qty("qty", "qty_produced")).alias(
            "remaining_qty"
        ),
        earliest_start("planned_start", as_of).alias("earliest_start"),
    )


def material_requirements(snapshot: Snapshot, as_of: datetime) -> DataFrame:
    """Return each plant's weekly and cumulative direct component requirements for remaining production.

    Overdue requirements are assigned to the week of `as_of`.
    """
    orders_df = filter_by_state(
        snapshot.declared("production"), codes.UNFINISHED_ORDER_STATES
    )
    cumulative_window = Window.partitionBy("company_id", "component_id").orderBy("week")
    return (
        remaining_component_demand(orders_df, snapshot.product, snapshot.bom)
        .groupBy(
            "company_id",
            "component_id",
            truncate_to_week(earliest_start("planned_start", as_of)).alias("week"),
        )
        .agg(F.sum("need").alias("qty"), F.count("*").alias("productions"))
        .withColumn("cumulative_qty", F.sum("qty").over(cumulative_window))
    )


def multilevel_material_needs(snapshot: Snapshot) -> DataFrame:
    """Return each plant's purchased material requirements for unstarted orders, across all BOM levels.

    Components that cannot be exploded are kept as is and flagged `unresolved`. Orders are pre-aggregated
    by plant and BOM before the join with the BOM explosion. The quantity's sign is part of the grouping
    and join keys, because only positive requirements count.
    """
    structure = ProductStructure(snapshot.bom)
    unstarted_df = filter_by_state(
        snapshot.declared("production"), codes.UNSTARTED_ORDER_STATES
    )
    components_df = materialize(
        bom_components(
            semi_join(snapshot.bom, unstarted_df.select("bom_id").distinct(), "bom_id")
        )
    )
    component_materials_df = append(
        structure.explosion(components_df.selectExpr("component_id AS node").distinct())
        .where("is_leaf")
        .selectExpr(
            "product_id AS component_id", "component_id AS material_id", "qty_per_unit"
        ),
        structure.endless().selectExpr("src AS component_id", "true AS unresolved"),
    )
    flattened_boms_df = (
        components_df.where("used <> 0")
        .transform(lookup, component_materials_df, "component_id", "left")
        .selectExpr(
            "bom_id",
            "sign(used) AS sign",
            "coalesce(material_id, component_id) AS component_id",
            "coalesce(unresolved, false) AS unresolved",
            "used / bom_qty * coalesce(qty_per_unit, 1) AS per_unit",
        )
        .groupBy("bom_id", "sign", "component_id", "unresolved")
        .agg(F.sum("per_unit").alias("per_unit"))
    )
    order_totals_df = (
        routing.with_product_units(unstarted_df, snapshot.product)
        .groupBy("company_id", "bom_id", F.signum("qty").alias("sign"))
        .agg(
            F.sum(routing.in_product_units()).alias("units"),
            F.count("*").alias("productions"),
        )
    )
    return (
        lookup(order_totals_df, flattened_boms_df, ["bom_id", "sign"])
        .groupBy("company_id", "component_id", "unresolved")
        .agg(
            F.expr("sum(units * per_unit) AS qty"),
            F.sum("productions").alias("productions"),
        )
        .select("company_id", "component_id", "qty", "productions", "unresolved")
    )


def cumulative_lead_time(snapshot: Snapshot) -> DataFrame:
    """Return each product's critical path length in nominal minutes, BOM depth and low-level code.

    Planning in ascending `low_level` order processes every parent before its components. Products that
    cannot be exploded are excluded.
    """
    unit_minutes_df = routing.resolve_bom(
        snapshot.product.select("product_id"), snapshot.bom, snapshot.bom_operation
    ).selectExpr("product_id", "coalesce(unit_minutes, 0) AS own_minutes")
    structure = ProductStructure(snapshot.bom, unit_minutes_df)
    component_paths_df = structure.paths_down.selectExpr(
        "node AS product_id", "links", "length", "links IS NULL AS endless"
    )
    return (
        unit_minutes_df.join(component_paths_df, "product_id", "left")
        .where("endless IS NOT TRUE")
        .join(
            structure.paths_up().toDF("product_id", "low_level"), "product_id", "left"
        )
        .selectExpr(
            "product_id",
            "own_minutes",
            "own_minutes + coalesce(length, 0) AS path_minutes",
            "coalesce(links, 0) AS levels_below",
            "coalesce(low_level, 0) AS low_level",
        )
    )


def similar_boms(
    bom_df: DataFrame, threshold: Fraction = Fraction(3, 5), min_components: int = 3
) -> DataFrame:
    """Return product pairs whose preferred BOMs' component sets have a Jaccard similarity of at least `threshold`."""
    component_sets_df = routing.preferred_boms(
        bom_df.withColumn("items", component_ids()), "items"
    )
    eligible_df = component_sets_df.where(F.size("items") >= min_components).selectExpr(
        "product_id AS id", "items"
    )
    return find_similar_sets(eligible_df, threshold).withColumnsRenamed(
        {"id_a": "product_a", "id_b": "product_b"}
    )
