"""Multi-level BOM graph: longest paths, cycle detection and BOM explosion."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.operators.materials import bom_components
from lotwise.operators.routing import preferred_boms
from lotwise.primitives.graphs import cycles, reverse_edges
from lotwise.primitives.paths import find_longest_paths, find_nearest_sources
from lotwise.primitives.tables import append, anti_join, lookup, semi_join
from lotwise.sources.scratch import materialize


class ProductStructure:
    """A directed graph from each product (`src`) to the components (`dst`) of its preferred BOM.

    An edge's `qty` is the component quantity per unit of product. BOMs and BOM lines without a positive quantity
    produce no edge. `own_minutes`, with columns `product_id` and `own_minutes`, supplies edge weights for lead times.
    """

    def __init__(self, bom: DataFrame, own_minutes: DataFrame | None = None):
        boms = preferred_boms(bom, "qty", "components")
        filtered_boms = boms.withColumn(
            "components", F.expr("filter(components, entry -> entry.qty > 0)")
        )
        edges = bom_components(filtered_boms, "product_id").selectExpr(
            "product_id AS src", "component_id AS dst", "used / bom_qty AS qty"
        )
        if own_minutes is None:
            weighted_edges = edges.withColumn("weight", F.lit(0.0))
        else:
            weights = own_minutes.selectExpr(
                "product_id AS dst", "own_minutes AS weight"
            )
            weighted_edges = lookup(edges, weights, "dst", "left").fillna(
                0.0, ["weight"]
            )
        self.links = materialize(weighted_edges)

    @cached_property
    def paths_down(self) -> DataFrame:
        """The longest paths from each product (`node`) with components, by edge count (`links`) and weight (`length`).

        Both are null if the product reaches a cycle.
        """
        return find_longest_paths(self.links)

    def endless(self) -> DataFrame:
        """Return the products (`src`) that cannot be exploded because they are on a cycle or reach one."""
        return self.paths_down.where("links IS NULL").selectExpr("node AS src")

    def paths_up(self) -> DataFrame:
        """Return each component's (`node`) maximum depth (`links`) below any product that does not reach a cycle."""
        return find_longest_paths(
            reverse_edges(anti_join(self.links, self.endless(), "src"))
        ).select("node", "links")

    def cycles(self) -> DataFrame:
        """Return products that reach a cycle, with the `distance` to the nearest and, if `on_cycle`, the `cycle_id`."""
        edges = materialize(
            semi_join(self.links, self.endless().toDF("dst"), "dst").select(
                "src", "dst"
            )
        )
        cycle_nodes = cycles(edges)
        return (
            find_nearest_sources(reverse_edges(edges), cycle_nodes)
            .join(cycle_nodes, "node", "left")
            .selectExpr(
                "node AS product_id",
                "hops = 0 AS on_cycle",
                "cycle AS cycle_id",
                "hops AS distance",
            )
        )

    def explosion(self, root_products: DataFrame | None = None) -> DataFrame:
        """Explode each product that does not reach a cycle into its direct and indirect components and total quantities.

        Computes the transitive closure by path doubling, aggregating per (product, component) pair instead of
        enumerating paths. Each iteration extends paths of exactly the depth covered so far with every known path.
        If `root_products` is given, only the products in its `node` column and their sub-assemblies are exploded.
        """
        edges = anti_join(self.links, self.endless(), "src")
        if root_products is not None:
            edges = semi_join(
                edges,
                find_nearest_sources(edges, root_products).selectExpr("node AS src"),
                "src",
            )
        max_depth = self.paths_down.agg(F.max("links")).first()[0] or 0
        closure = edges.selectExpr(
            "src",
            "dst",
            "qty",
            "1 AS min_depth",
            "1 AS max_depth",
            "qty AS full_depth_qty",
        )
        depth = 1
        while depth < max_depth:
            prefixes = closure.where(f"max_depth = {depth}").selectExpr(
                "src", "dst AS via", "full_depth_qty AS head"
            )
            extended_paths = lookup(
                prefixes, closure.withColumnRenamed("src", "via"), "via"
            ).selectExpr(
                "src",
                "dst",
                "head * qty AS qty",
                f"min_depth + {depth} AS min_depth",
                f"max_depth + {depth} AS max_depth",
                "head * full_depth_qty AS full_depth_qty",
            )
            closure = materialize(
                append(closure.drop("full_depth_qty"), extended_paths)
                .groupBy("src", "dst")
                .agg(
                    F.sum("qty").alias("qty"),
                    F.min("min_depth").alias("min_depth"),
                    F.max("max_depth").alias("max_depth"),
                    F.sum("full_depth_qty").alias("full_depth_qty"),
                )
            )
            depth *= 2
        assemblies = self.paths_down.selectExpr("node AS dst", "true AS has_links")
        return lookup(closure, assemblies, "dst", "left").selectExpr(
            "src AS product_id",
            "dst AS component_id",
            "qty AS qty_per_unit",
            "min_depth",
            "max_depth",
            "has_links IS NULL AS is_leaf",
        )
