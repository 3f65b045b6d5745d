"""Find connected components of similar items without comparing every pair in a bucket.

Similar items always share a bucket, but a large cluster of duplicates would produce a quadratic number of pairs.
Each item is therefore first compared with one candidate per bucket, which connects most of each cluster. After
that, only pairs that could still merge components are compared: those in the same bucket but in different
components. The result matches an all-pairs comparison.
"""

from collections.abc import Callable
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.primitives.graphs import connected_components
from lotwise.primitives.tables import append, lookup
from lotwise.session import release_memory, get_shuffle_partitions
from lotwise.sources.scratch import materialize, materialize_counted

CompareFn = Callable[[DataFrame, DataFrame], DataFrame]

# Up to this many pairs per unresolved posting, comparing them all is cheaper than another pass.
_PAIRS_PER_POSTING = 20


def resolve_components(
    postings: DataFrame,
    initial_edges: DataFrame,
    compare_all: CompareFn,
    compare_subset: CompareFn | None = None,
) -> DataFrame:
    """Label each linked `node` with its `component`, identified by the smallest node in it.

    `postings` maps each `node` to its `bucket`s, and `initial_edges` (`src`, `dst`) is any set of verified matches.
    `compare_all(minority_postings, bucket_postings)` receives postings labelled with their current `component`,
    and returns the edges between nodes in the same bucket but different components. Minority postings are those
    outside their bucket's largest component.

    `compare_subset` returns any small subset of those edges. It runs first, for as long as the pair count is high
    and each pass at least halves it.
    """
    components = materialize(connected_components(initial_edges))
    previous_pair_count = inf
    while True:
        release_memory(postings.sparkSession)
        bucket_postings, unresolved_count = materialize_counted(
            _multi_component_postings(postings, components)
        )
        if not unresolved_count:
            return components
        minority_postings = bucket_postings.where("component <> largest")
        pair_count = (
            minority_postings.agg(F.sum("postings")).first()[0] if compare_subset else 0
        )
        is_last_pass = (
            not _PAIRS_PER_POSTING * unresolved_count
            < pair_count
            <= previous_pair_count / 2
        )
        # Even a few minority postings can produce many pairs, so repartition to spread the work.
        minority_postings = minority_postings.repartition(
            get_shuffle_partitions(postings.sparkSession), "node"
        )
        edges, edge_count = materialize_counted(
            (compare_all if is_last_pass else compare_subset)(
                minority_postings, bucket_postings
            )
        )
        if edge_count:
            components = connected_components(
                append(components.where("node <> component").toDF("src", "dst"), edges)
            )
        if is_last_pass:
            return components
        components = materialize(components)
        postings = bucket_postings.select(postings.columns)
        previous_pair_count = pair_count


def _multi_component_postings(postings: DataFrame, components: DataFrame) -> DataFrame:
    """Return the postings of multi-component buckets, with each bucket's `largest` component and size (`postings`)."""
    labelled = lookup(postings, components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    unresolved_buckets = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("max_by(component, struct(count, component)) AS largest"),
            F.count("*").alias("components"),
            F.sum("count").alias("postings"),
        )
        .where("components > 1")
        .drop("components")
    )
    return lookup(labelled, unresolved_buckets, "bucket")
