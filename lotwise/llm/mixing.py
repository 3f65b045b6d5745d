"""Mix sources to target weights using only DataFrame functions.

Each source gets a word budget. The source is repeated for as many full epochs as fit, and the remainder is filled
by weighted sampling without replacement (Efraimidis and Spirakis, 2006): each document gets an exponentially
distributed key divided by its quality, and the lowest keys are selected until the budget is reached.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.documents import (
    SYMBOLS,
    WORD_PATTERN,
    join_by_key,
    to_keyed_rows,
    match_count,
    from_keyed_rows,
)
from lotwise.primitives.ordered import OrderedGroups, running_sum
from lotwise.sources.scratch import materialize, materialize_and_clean_up

_DRAW_BITS = 52
_SYMBOL_PENALTY = 4


@dataclass(frozen=True)
class MixRecipe:
    """Configuration for a data mix.

    `weights` has `source` and `weight` columns. A source is excluded if it is missing from `weights` or its weight
    is null or non-positive. The mix targets `share` times the corpus word count, and repeats each source at most
    `max_epochs` times. `quality` names the documents' quality score column. If it is unset, quality decreases
    with the number of markup symbols per word.
    """

    weights: DataFrame
    share: float = 1.0
    max_epochs: int = 3
    quality: str | None = None
    seed: int = 0


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources, sorted in code point order with nulls last."""
    sources = OrderedGroups([]).numbered(
        docs.select("source").distinct(), [F.isnull("source"), "source"], "place"
    )
    weight_array = F.array(*[F.lit(float(weight)) for weight in weights])
    return sources.select(
        "source", weight_array[(F.col("place") - 1) % len(weights)].alias("weight")
    )


def plan_mix(docs: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Return the sampling plan, with one row per document.

    The columns are `doc_id`, `source`, `size` (in words), `source_size`, the source's `target`, `copies` and `taken`.

    Documents are never split, so a source misses its target by at most half a document. A null source is treated
    like any other. Null or empty text has size 0. Documents with null or non-positive quality are sampled last.
    Rows with a duplicate or null id are treated as separate documents, and other columns are ignored. The result
    is deterministic for a given seed regardless of partitioning, and empty input gives empty output.
    """
    return _plan(to_keyed_rows(docs), recipe).drop("key")


def mix_documents(docs: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Return the rows of `docs` with all columns, each repeated according to its `copies` in `plan_mix`."""
    keyed_df = to_keyed_rows(docs)
    selected_df = join_by_key(
        keyed_df, _plan(keyed_df, recipe).where("copies > 0").select("key", "copies")
    )
    return from_keyed_rows(
        selected_df.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))), docs
    )


def source_targets(source_sizes: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Return each `source` with its `source_size` and `target`, redistributing any shortfall by weight.

    This is water-filling: every source either reaches its cap or gets the same number of words per unit of weight.
    Sources reach their caps in order of cap per weight, so one running total finds the fill level without iterating.
    """
    weights = (
        recipe.weights.where("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        _join_source(source_sizes, weights, "left").withColumn(
            "ceiling", F.col("source_size") * float(recipe.max_epochs)
        )
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    running_totals = OrderedGroups([]).preceding(
        sources.where("weight IS NOT NULL"),
        [F.col("ceiling") / F.col("weight"), "source"],
        spent=running_sum("ceiling"),
        served=running_sum("weight"),
    )
    candidate_levels = F.try_divide(
        (total_words or 0) * recipe.share - F.col("spent"),
        (total_weight or 0) - F.col("served"),
    )
    (fill_level,) = running_totals.agg(F.max(candidate_levels)).first()
    target = F.least("ceiling", F.coalesce("weight", F.lit(0.0)) * (fill_level or 0.0))
    return sources.select("source", "source_size", target.alias("target"))


def _plan(keyed_df: DataFrame, recipe: MixRecipe) -> DataFrame:
    def build_plan() -> DataFrame:
        sized_df = keyed_df.withColumn("size", match_count("text", WORD_PATTERN))
        sampling_keys = materialize(
            sized_df.select(
                "key",
                "row.doc_id",
                "row.source",
                "size",
                _weighted_sampling_key(recipe).alias("draw"),
            )
        )
        targets = source_targets(
            sampling_keys.groupBy("source").agg(F.sum("size").alias("source_size")),
            recipe,
        )
        running_totals = OrderedGroups(["source"]).preceding(
            sampling_keys, ["draw", "key"], ahead=running_sum("size")
        )
        full_epochs = F.coalesce(
            F.floor(F.try_divide("target", "source_size")), F.lit(0)
        )
        is_sampled = F.col("ahead") + F.col("size") / 2 < F.col(
            "target"
        ) - full_epochs * F.col("source_size")
        return (
            _join_source(running_totals, targets, "inner")
            .withColumn("copies", full_epochs + is_sampled.cast("long"))
            .selectExpr(
                "key",
                "doc_id",
                "source",
                "size",
                "source_size",
                "target",
                "copies",
                "copies * size AS taken",
            )
        )

    return materialize_and_clean_up(keyed_df.sparkSession, build_plan)


def _weighted_sampling_key(recipe: MixRecipe) -> Column:
    if recipe.quality:
        quality = F.nanvl(F.col("row")[recipe.quality].cast("double"), F.lit(0.0))
    else:
        quality = 1 / (
            1
            + _SYMBOL_PENALTY
            * match_count("text", f"[{SYMBOLS}]")
            / F.greatest("size", F.lit(1))
        )
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(recipe.seed), "row.doc_id"), 64 - _DRAW_BITS
    )
    return F.when(
        quality > 0, -F.log((hash_bits + 0.5) / 2**_DRAW_BITS) / quality
    ).otherwise(float("inf"))


def _join_source(df: DataFrame, sources: DataFrame, how: str) -> DataFrame:
    return df.join(
        sources.withColumnRenamed("source", "named"), F.expr("source <=> named"), how
    ).drop("named")
