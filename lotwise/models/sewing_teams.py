"""Recommend sewing teams for products that have none, based on similar products.

Each product votes for its assigned teams and for the teams that have sewn it. Votes are aggregated by plant
and trait (template, component, sewing step or the step's work center), and a product is scored from the
votes for its traits. This avoids pairwise product comparisons.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions import codes
from lotwise.operators import routing
from lotwise.operators.candidates import sewing_workcenters
from lotwise.operators.materials import component_ids
from lotwise.primitives.tables import append, lookup, semi_join
from lotwise.session import run_concurrently
from lotwise.sources.scratch import materialize
from lotwise.sources.snapshot import Snapshot

_TRAIT_KEY = ["company_id", "trait"]
_TEAM_KEY = ["company_id", "workcenter_id"]


def suggest_sewing_teams(snapshot: Snapshot, top: int = 3) -> DataFrame:
    """Return the `top` teams by `rank` for each sewn product with no assigned team, from the product's plant.

    `affinity` is the team's weighted share of the votes from similar products. `pace` is the team's
    median ratio of actual to expected duration. `score` is affinity divided by pace.
    """
    teams = sewing_workcenters(snapshot.workcenter)
    history = routing.get_order_steps(snapshot).where(
        f"is_sewing AND state = '{codes.DONE}' AND duration_actual > 0"
    )
    history, traits = run_concurrently(
        snapshot.spark,
        lambda: materialize(
            semi_join(history, teams, _TEAM_KEY).select(
                "product_id", *_TEAM_KEY, "duration_actual", "duration_expected"
            )
        ),
        lambda: materialize(_extract_product_traits(snapshot)),
    )
    assigned_teams = snapshot.product.selectExpr(
        "product_id",
        "company_id",
        "explode(array_distinct(sewing_team_ids)) AS workcenter_id",
    )
    votes = append(
        _normalize_votes(semi_join(assigned_teams, teams, _TEAM_KEY)),
        _normalize_votes(history),
    )
    trait_votes = materialize(
        traits.join(votes, ["product_id", "company_id"])
        .groupBy(*_TRAIT_KEY, "workcenter_id")
        .agg(F.sum("vote").alias("votes"))
    )
    # Weight each trait by how concentrated its votes are, and down-weight traits with few votes.
    trait_totals = trait_votes.groupBy(*_TRAIT_KEY).agg(
        F.sum("votes").alias("all_votes"),
        F.expr("sum(votes * votes) / sum(votes) / (sum(votes) + 1) AS weight"),
    )
    vote_shares = lookup(trait_votes, trait_totals, _TRAIT_KEY).withColumn(
        "share", F.expr("votes / all_votes")
    )
    team_paces = history.groupBy("workcenter_id").agg(
        F.expr(
            "percentile_approx(IF(duration_expected > 0, duration_actual / duration_expected, NULL), 0.5) AS pace"
        )
    )
    # Products with the same voted traits get the same suggestions, so score one representative per trait set.
    profiles = materialize(
        semi_join(traits.where("needs_team"), trait_totals, _TRAIT_KEY)
        .groupBy("product_id", "company_id")
        .agg(F.sort_array(F.collect_list("trait")).alias("traits"))
    )
    representatives = profiles.groupBy("company_id", "traits").agg(
        F.min("product_id").alias("model_id")
    )
    profile_window = Window.partitionBy("model_id")
    ranked = (
        representatives.withColumn("trait", F.explode("traits"))
        .transform(lookup, vote_shares, _TRAIT_KEY)
        .groupBy("model_id", "workcenter_id")
        .agg(F.expr("sum(weight * share) AS support"))
        .transform(lookup, team_paces, "workcenter_id", "left")
        .withColumn(
            "affinity",
            F.round(F.col("support") / F.sum("support").over(profile_window), 6),
        )
        .withColumn("score", F.expr("affinity / coalesce(pace, 1)"))
        .withColumn(
            "rank",
            F.row_number().over(
                profile_window.orderBy(F.desc("score"), "workcenter_id")
            ),
        )
        .where(F.col("rank") <= top)
    )
    return (
        lookup(profiles, representatives, ["company_id", "traits"])
        .transform(lookup, ranked, "model_id")
        .select("product_id", "rank", "workcenter_id", "score", "affinity", "pace")
    )


def _extract_product_traits(snapshot: Snapshot) -> DataFrame:
    """Return one row per sewn product and trait. Every product gets a plant-level trait as a fallback."""
    boms = routing.preferred_boms(
        snapshot.bom.withColumn("items", component_ids()), "items"
    )
    sewing_operations = snapshot.bom_operation.where("is_sewing").select(
        "bom_id", "name", "workcenter_id"
    )
    products = snapshot.product.selectExpr(
        "product_id",
        "company_id",
        "template_id",
        "(size(sewing_team_ids) > 0) IS NOT TRUE AS needs_team",
    ).join(semi_join(boms, sewing_operations, "bom_id"), "product_id")
    columns = ("product_id", "company_id", "needs_team")
    product_traits = "concat(array('plant', 'template ' || template_id), transform(items, item -> 'component ' || item))"
    routing_traits = "array('step ' || name, 'routed to ' || workcenter_id)"
    return append(
        products.selectExpr(*columns, f"explode({product_traits}) AS trait"),
        products.join(sewing_operations, "bom_id")
        .selectExpr(*columns, f"explode({routing_traits}) AS trait")
        .distinct(),
    )


def _normalize_votes(product_teams: DataFrame) -> DataFrame:
    """Split one vote per product across its teams, in proportion to their row counts."""
    counts = product_teams.groupBy("product_id", *_TEAM_KEY).count()
    return counts.withColumn(
        "vote", F.col("count") / F.sum("count").over(Window.partitionBy("product_id"))
    )
