"""Compute net sub-assembly requirements by netting open orders against demand at every BOM level."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions import codes
from lotwise.functions.quantities import remaining_qty
from lotwise.operators import routing
from lotwise.operators.bookings import filter_by_state
from lotwise.operators.materials import remaining_component_demand
from lotwise.operators.structure import ProductStructure
from lotwise.primitives.tables import append, lookup
from lotwise.sources.scratch import materialize
from lotwise.sources.snapshot import Snapshot

# Quantities below this threshold are treated as rounding error and generate no order.
MIN_QTY = 1e-6


def subassembly_orders(snapshot: Snapshot) -> DataFrame:
    """Return the required `gross_qty`, on-order `supply_qty` and net `make_qty` of each assembly with a shortage.

    Only net requirements propagate to components. Assemblies are netted in low-level code order, after all their
    parents, so each supply is consumed once. Each iteration reads only the demand that has not been netted yet.
    """
    structure = ProductStructure(snapshot.bom)
    open_orders = filter_by_state(
        snapshot.declared("production"), codes.UNFINISHED_ORDER_STATES
    )
    supplies = (
        routing.with_product_units(open_orders, snapshot.product)
        .groupBy("product_id")
        .agg(
            F.sum(routing.in_product_units(remaining_qty("qty", "qty_produced"))).alias(
                "supply_qty"
            )
        )
    )
    assemblies = materialize(
        structure.paths_down.where("links IS NOT NULL")
        .selectExpr("node AS product_id")
        .join(routing.preferred_boms(snapshot.bom).drop("boms"), "product_id")
        .join(structure.paths_up().toDF("product_id", "level"), "product_id", "left")
        .join(supplies, "product_id", "left")
        .fillna(0, ["level", "supply_qty"])
    )
    edges = structure.links.selectExpr("src AS product_id", "dst", "qty")
    demand = remaining_component_demand(
        open_orders, snapshot.product, snapshot.bom
    ).selectExpr("component_id AS dst", "need AS gross_qty")
    netted_levels = []
    while True:
        total_demand = demand.groupBy(F.col("dst").alias("product_id")).agg(
            F.sum("gross_qty").alias("gross_qty")
        )
        pending = materialize(total_demand.join(assemblies, "product_id"))
        (level,) = pending.agg(F.min("level")).first()
        netted_levels.append(
            pending.where(F.col("level") == F.lit(level))
            .selectExpr(
                "product_id",
                "bom_id",
                "gross_qty",
                "supply_qty",
                "gross_qty - supply_qty AS make_qty",
            )
            .where(F.col("make_qty") >= MIN_QTY)
        )
        if level is None:
            return append(*netted_levels)
        demand = append(
            pending.where(F.col("level") > level).selectExpr(
                "product_id AS dst", "gross_qty"
            ),
            lookup(edges, netted_levels[-1], "product_id").selectExpr(
                "dst", "make_qty * qty AS gross_qty"
            ),
        )
