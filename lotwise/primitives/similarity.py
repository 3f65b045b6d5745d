"""Exact set similarity join."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.primitives.ordered import OrderedGroups
from lotwise.primitives.tables import append, lookup, repeat_rows
from lotwise.session import get_shuffle_partitions
from lotwise.sources.scratch import materialize

_SETS_PER_SALT = 1000


def find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs `id_a < id_b` with a Jaccard `similarity` of at least `threshold`, and their `shared` count.

    `sets` has an `id` and `items`, a sorted array of distinct values. Identical sets are deduplicated before
    the search and expanded afterwards, so a large group of duplicates only adds the cost of its output rows.
    """
    sets = materialize(sets.withColumn("digest", F.xxhash64("items")))
    unique_sets = materialize(
        sets.groupBy("digest", "items").agg(
            F.min("id").alias("shape"), F.count("*").alias("copies")
        )
    )
    members = lookup(sets, unique_sets, ["digest", "items"]).select("shape", "id")
    members = OrderedGroups(["shape"], members).numbered(members, ["id"], "copy")
    matches = (
        append(
            _generate_candidate_pairs(unique_sets, threshold),
            unique_sets.where("copies > 1").selectExpr("shape", "shape AS other"),
        )
        .transform(lookup, unique_sets.select("shape", "items"), "shape")
        .transform(
            lookup,
            unique_sets.selectExpr("shape AS other", "items AS other_items", "copies"),
            "other",
        )
        .withColumn("shared", F.size(F.array_intersect("items", "other_items")))
        .selectExpr(
            "shape",
            "other",
            "copies",
            "shared",
            "size(items) + size(other_items) - shared AS joint",
        )
        .where(f"shared * {threshold.denominator} >= joint * {threshold.numerator}")
    )
    left_members = matches.join(members, "shape").withColumn(
        "partners", F.expr("IF(shape = other, copy - 1, copies)")
    )
    return (
        repeat_rows(left_members, ["id", "other"], "partners", "partner")
        .join(
            members.selectExpr(
                "shape AS other", "copy - 1 AS partner", "id AS other_id"
            ),
            ["other", "partner"],
        )
        .selectExpr(
            "least(id, other_id) AS id_a",
            "greatest(id, other_id) AS id_b",
            "shared",
            "shared / joint AS similarity",
        )
    )


def _generate_candidate_pairs(unique_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate pairs of distinct sets using the prefix and positional filters of Xiao et al. (2008).

    With items sorted by ascending frequency, two similar sets must share an item in their prefixes. Frequent
    items sort last, so they generate very few candidates.
    """
    # The intersection of two similar sets is at least this fraction of the sum of their sizes.
    min_overlap_ratio = threshold / (1 + threshold)

    def ratio_at_least(count: str, ratio: Fraction, total: str) -> str:
        return f"{count} * {ratio.denominator} >= ({total}) * {ratio.numerator}"

    items = unique_sets.selectExpr(
        "shape", "size(items) AS size", "explode(items) AS item"
    )
    frequency_window = Window.partitionBy("shape").orderBy(F.desc("count"), "item")
    with_frequency = lookup(items, items.groupBy("item").count(), "item")
    ranked = with_frequency.withColumn("rest", F.row_number().over(frequency_window))
    prefixes = materialize(
        ranked.where("count > 1").where(ratio_at_least("rest", threshold, "size"))
    )
    # Salt the join key to spread the comparisons across tasks when even the rarest items are frequent.
    num_salts_expr = f"ceil(count / {_SETS_PER_SALT})"
    larger_sets = prefixes.selectExpr(
        "item",
        f"pmod(xxhash64(shape), {num_salts_expr}) AS salt",
        "shape AS other",
        "size AS other_size",
        "rest AS other_rest",
    )
    return (
        prefixes.where(ratio_at_least("rest", min_overlap_ratio, "2 * size"))
        .withColumn("salt", F.expr(f"explode(sequence(0, {num_salts_expr} - 1))"))
        .repartition(get_shuffle_partitions(unique_sets.sparkSession), "item", "salt")
        .join(larger_sets, ["item", "salt"])
        .where("size < other_size OR (size = other_size AND shape < other)")
        .where(
            ratio_at_least(
                "least(rest, other_rest)", min_overlap_ratio, "size + other_size"
            )
        )
        .select("shape", "other")
        .distinct()
    )
