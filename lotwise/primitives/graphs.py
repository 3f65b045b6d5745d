"""Graph algorithms on edge lists (`src`, `dst`): connected components, cycle detection and root finding."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.primitives.paths import find_longest_paths, find_nearest_sources
from lotwise.primitives.tables import append, lookup, semi_join
from lotwise.session import run_concurrently
from lotwise.sources.scratch import materialize, materialize_counted

_SOLE_NEIGHBOR_EXPR = "IF(min(nullif(other, node)) = max(nullif(other, node)), min(nullif(other, node)), node)"


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap `src` and `dst` on every edge."""
    return edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` on an edge with the lowest node ID in its weakly connected `component`.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): every node merges into the neighbor with
    the lowest hash, which shrinks the graph by a constant factor regardless of its diameter. This would only
    halve a star graph, so every third iteration merges leaves into their neighbors instead. High-degree nodes
    add no extra cost, because neighbors are only ever reduced with a min aggregation.
    """
    active_edges, _ = materialize_counted(edges.select("src", "dst"))
    merge_mappings = []
    for iteration in count():
        neighbors = active_edges.selectExpr(
            "stack(4, src, dst, dst, src, src, src, dst, dst) AS (node, other)"
        )
        merge_target_expr = (
            f"min_by(other, xxhash64({iteration}, other))"
            if iteration % 3
            else _SOLE_NEIGHBOR_EXPR
        )
        merge_mappings.append(
            materialize(
                neighbors.groupBy("node").agg(F.expr(merge_target_expr).alias("merged"))
            )
        )
        active_edges, edge_count = materialize_counted(
            lookup(active_edges, merge_mappings[-1].toDF("src", "a"), "src")
            .transform(lookup, merge_mappings[-1].toDF("dst", "b"), "dst")
            .where("a <> b")
            .selectExpr("least(a, b) AS src", "greatest(a, b) AS dst")
            .distinct()
        )
        if not edge_count:
            break
    labels = merge_mappings.pop()
    for mapping in reversed(merge_mappings):
        labels = lookup(
            mapping, labels.toDF("merged", "final"), "merged", "left"
        ).selectExpr("node", "coalesce(final, merged) AS merged")
    labels, _ = materialize_counted(labels)
    component_ids = labels.groupBy("merged").agg(F.min("node").alias("component"))
    return lookup(labels, component_ids, "merged").select("node", "component")


def cycles(edges: DataFrame) -> DataFrame:
    """Label every `node` on a cycle with the lowest node ID in its strongly connected component (`cycle`).

    All nodes on a cycle share the same lowest upstream node and the same lowest downstream node, so edges
    between nodes with different labels are dropped. Nodes whose upstream and downstream labels are equal form
    a strongly connected component; the remaining edges are processed in the next iteration.
    """
    incoming_paths = find_longest_paths(
        reverse_edges(edges).withColumn("weight", F.lit(0.0))
    )
    reachable_from_cycle = incoming_paths.where("links IS NULL").selectExpr(
        "node AS src"
    )
    pending_edges = materialize(
        semi_join(edges.select("src", "dst"), reachable_from_cycle, "src")
    )
    cycle_dfs = [pending_edges.selectExpr("src AS node", "src AS cycle").limit(0)]
    while not pending_edges.isEmpty():
        intra_region_edges = _filter_intra_region_edges(pending_edges)
        cycle_dfs.append(
            intra_region_edges.where("upstream = downstream").selectExpr(
                "src AS node", "upstream AS cycle"
            )
        )
        pending_edges = intra_region_edges.where("upstream <> downstream").select(
            "src", "dst"
        )
    return append(*cycle_dfs).distinct()


def _filter_intra_region_edges(edges: DataFrame) -> DataFrame:
    nodes = edges.selectExpr("explode(array(src, dst)) AS node").distinct()
    upstream, downstream = run_concurrently(
        edges.sparkSession,
        lambda: find_nearest_sources(edges, nodes, hop=0).selectExpr(
            "node", "source AS upstream"
        ),
        lambda: find_nearest_sources(reverse_edges(edges), nodes, hop=0).selectExpr(
            "node", "source AS downstream"
        ),
    )
    regions = upstream.join(downstream, "node")
    labeled_edges = lookup(edges, regions.withColumnRenamed("node", "src"), "src")
    join_keys = ["dst", "upstream", "downstream"]
    return materialize(
        semi_join(labeled_edges, regions.withColumnRenamed("node", "dst"), join_keys)
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `root` and the number of edges to it (`links`), given at most one edge per `src`.

    Both are null if the node's path leads into a cycle. Pointer jumping doubles the distance covered per iteration.
    """
    pointers = materialize(
        edges.selectExpr(
            "src AS node", "dst AS root", "1L AS links", "false AS arrived"
        )
    )
    prev_unresolved_count = None
    # Depths are contiguous, so if an iteration resolves no node, all remaining nodes lead into a cycle.
    while (unresolved_count := pointers.where("NOT arrived").count()) not in (
        0,
        prev_unresolved_count,
    ):
        prev_unresolved_count = unresolved_count
        next_pointers = pointers.toDF("root", "next_root", "next_links", "next_arrived")
        updated_pointers = (
            pointers.where("NOT arrived")
            .transform(lookup, next_pointers, "root", "left")
            .selectExpr(
                "node",
                "coalesce(next_root, root) AS root",
                "links + coalesce(next_links, 0) AS links",
                "coalesce(next_arrived, true) AS arrived",
            )
        )
        pointers = materialize(append(pointers.where("arrived"), updated_pointers))
    return pointers.selectExpr(
        "node", "IF(arrived, root, NULL) AS root", "IF(arrived, links, NULL) AS links"
    )
