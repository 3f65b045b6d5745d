"""Join-based shortest and longest paths over a DataFrame of directed edges (`src`, `dst`).

One join per hop would need as many iterations as the longest chain has edges. Both algorithms therefore use
pointer jumping to double their stride along chains, and each iteration carries forward only unresolved rows.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.primitives.tables import append, lookup
from lotwise.session import run_concurrently
from lotwise.sources.scratch import materialize, materialize_counted


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, *, hop: int = 1, chain_first: str = "dst"
) -> DataFrame:
    """Return each reachable `node` with its minimum `hops` and nearest `source`, breaking ties by lowest source.

    `sources` has a `node` column. With `hop=0` distance is ignored and `source` is the lowest one that reaches the
    node. Each iteration relaxes the edges of the nodes that just improved, along with shortcut edges that double
    in length each time. Shortcuts follow each node's first outgoing edge ordered by `chain_first`, which affects
    only the number of iterations.
    """
    weighted_edges = edges.selectExpr(
        "src", "dst", f"double({hop}) AS span", f"{chain_first} AS choice"
    )
    shortcuts = weighted_edges.groupBy("src").agg(
        F.expr("min_by(dst, struct(choice, dst)) AS dst"), F.min("span").alias("span")
    )
    frontiers = [
        sources.selectExpr("node", "struct(0D AS hops, node AS source) AS label")
    ]
    edge_sets = [weighted_edges.drop("choice")]
    while True:
        relax_job = partial(
            materialize_counted,
            _relax_edges(frontiers[-1], append(*edge_sets), append(*frontiers)),
        )
        double_job = partial(materialize_counted, _double_stride(shortcuts))
        (frontier, num_improved), (shortcuts, num_shortcuts) = run_concurrently(
            edges.sparkSession, relax_job, double_job
        )
        if not num_improved:
            best_labels = (
                append(*frontiers).groupBy("node").agg(F.min("label").alias("label"))
            )
            return best_labels.selectExpr(
                "node", "int(label.hops) AS hops", "label.source"
            )
        frontiers.append(frontier)
        if num_shortcuts:
            edge_sets.append(shortcuts)


def _relax_edges(
    frontier: DataFrame, edges: DataFrame, known_labels: DataFrame
) -> DataFrame:
    candidates = (
        lookup(edges, frontier.withColumnRenamed("node", "src"), "src")
        .groupBy(F.col("dst").alias("node"))
        .agg(F.expr("min(struct(label.hops + span AS hops, label.source)) AS label"))
    )
    return candidates.join(
        known_labels.toDF("reached", "held"),
        F.expr("node = reached AND held <= label"),
        "left_anti",
    )


def _double_stride(shortcuts: DataFrame) -> DataFrame:
    two_hop_paths = lookup(shortcuts, shortcuts.toDF("dst", "beyond", "further"), "dst")
    return two_hop_paths.where("src <> beyond").selectExpr(
        "src", "beyond AS dst", "span + further AS span"
    )


def find_longest_paths(edges: DataFrame) -> DataFrame:
    """Return the maximum edge count (`links`) and `length` of any path from each `node` with outgoing edges.

    Edges must have a `weight` column. Both results are null for nodes that can reach a cycle.

    Uses rake-and-compress contraction (Miller and Reif, 1985). Each row represents the longest paths from `src`
    to `dst`, or to a sink if `dst` is null. Each iteration extends the rows whose `dst` has at most one unresolved
    outgoing edge, so the row count never grows and chains halve in length.
    """
    paths = edges.selectExpr("src", "dst", "1D AS links", "weight AS length")
    resolved, prev_num_pending = [], None
    while True:
        nodes, num_pending = materialize_counted(
            paths.groupBy("src").agg(
                F.count("dst").alias("ways"),
                F.expr(
                    "max(IF(dst IS NULL, struct(dst, links, length), NULL)) AS ended"
                ),
                F.expr(
                    "max(IF(dst IS NULL, NULL, struct(dst, links, length))) AS onward"
                ),
            ),
            "ways > 0",
        )
        resolved.append(
            nodes.where("ways = 0").selectExpr(
                "src AS node", "int(ended.links) AS links", "ended.length"
            )
        )
        # Every iteration resolves at least one node, unless all pending nodes reach a cycle.
        if num_pending in (0, prev_num_pending):
            return materialize(
                append(
                    *resolved, nodes.where("ways > 0").selectExpr("src AS node")
                ).distinct()
            )
        prev_num_pending = num_pending
        paths, _ = materialize_counted(_extend_paths(paths, nodes))


def _extend_paths(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    def concat_path(tail: str) -> str:
        return f"struct(src, {tail}.dst, links + {tail}.links AS links, length + {tail}.length AS length)"

    # A resolved node is retained only while a path still points to it.
    next_paths_expr = f"""CASE
        WHEN ways IS NULL THEN array(struct(src, bigint(NULL) AS dst, links, length))
        WHEN ways = 0 THEN array({concat_path("ended")}, struct(dst AS src, ended.dst, ended.links, ended.length))
        WHEN ways = 1 THEN array({concat_path("ended")}, {concat_path("onward")})
        ELSE array(struct(src, dst, links, length)) END"""
    joined = lookup(
        paths.where("dst IS NOT NULL"),
        nodes.withColumnRenamed("src", "dst"),
        "dst",
        "left",
    )
    return (
        append(
            joined.selectExpr(f"inline({next_paths_expr})"),
            nodes.where("ways > 0").select("src", "ended.*"),
        )
        .where("links IS NOT NULL")
        .groupBy("src", "dst")
        .agg(F.max("links").alias("links"), F.max("length").alias("length"))
    )
