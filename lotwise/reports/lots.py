"""What-if analysis of lot split settings, and lot lineage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.columns import sum_where
from lotwise.functions.quantities import lot_count, lot_qty
from lotwise.operators import lots
from lotwise.operators.routing import ROUTE_DECIMALS, restrict_to_orders
from lotwise.primitives.graphs import find_roots
from lotwise.primitives.tables import lookup, semi_join
from lotwise.sources.snapshot import Snapshot


def find_reduced_lot_sizes(snapshot: Snapshot) -> DataFrame:
    """Return a smaller `lot` that fits, plus `lots` and `last_qty`, for orders whose initial lot exceeds the time budget."""
    over_budget_df = lots.split_verdict(lots.build_sizing_inputs(snapshot)).where(
        "verdict = 'SEED_TOO_LONG'"
    )
    return (
        lots.with_smaller_lot_size(over_budget_df)
        .withColumn("lots", lot_count("qty", "smaller_lot"))
        .selectExpr(
            "production_id",
            "smaller_lot AS lot",
            "lots",
            "qty - (lots - 1) * smaller_lot AS last_qty",
        )
    )


def split_budget_comparison(
    snapshot: Snapshot, budget_hours: Sequence[int] = (2, 4, 8, 12, 24)
) -> DataFrame:
    """Summarize split decisions, lot counts and extra minutes for draft orders, per plant and time budget."""
    budget_col = F.explode(F.lit(list(budget_hours)))
    drafts_df = lots.build_sizing_inputs(
        restrict_to_orders(snapshot, snapshot.production.where(lots.is_unsplit_draft()))
    )
    decisions_df = lots.split_verdict(
        drafts_df.withColumn("hours", budget_col).withColumn(
            "budget_minutes", F.expr("hours * 60D")
        )
    )
    full_lot_count = F.col("lots") - 1
    split_minutes = full_lot_count * lots.lot_minutes("lot") + lots.lot_minutes(
        lot_qty("qty", "lot", full_lot_count)
    )
    extra_minutes = F.when(
        lots.should_split(),
        F.round(split_minutes - lots.lot_minutes("qty"), ROUTE_DECIMALS),
    )
    totals_df = (
        decisions_df.withColumn("extra", extra_minutes)
        .groupBy("company_id", "hours")
        .agg(
            F.expr("count_if(verdict = 'FITS') AS fitting"),
            F.count_if(lots.should_split()).alias("splitting"),
            F.expr("count_if(verdict NOT IN ('FITS', 'SPLIT', 'NO_BOM')) AS refused"),
            sum_where(lots.should_split(), "lots").alias("lots"),
            F.sum("extra").alias("extra_minutes"),
        )
    )
    plant_budgets_df = snapshot.company.select("company_id", budget_col.alias("hours"))
    return plant_budgets_df.join(totals_df, ["company_id", "hours"], "left").fillna(0)


def lot_families(production_df: DataFrame) -> DataFrame:
    """Return each order's root ancestor, `generation`, family size and family quantity in base units.

    All four are null if the order's parent chain contains a cycle.
    """
    parent_edges_df = production_df.where("parent_id IS NOT NULL").selectExpr(
        "production_id AS src", "parent_id AS dst"
    )
    roots_df = find_roots(
        semi_join(
            parent_edges_df, production_df.selectExpr("production_id AS dst"), "dst"
        )
    )
    members_df = (
        production_df.selectExpr("production_id", "qty * uom_units AS base_qty")
        .join(roots_df, F.expr("production_id = node"), "left")
        .selectExpr(
            "production_id",
            "base_qty",
            "IF(node IS NULL, production_id, root) AS root_id",
            "int(IF(node IS NULL, 0, links)) AS generation",
        )
    )
    family_totals_df = members_df.groupBy("root_id").agg(
        F.count("*").alias("family_size"), F.sum("base_qty").alias("family_qty")
    )
    return lookup(members_df, family_totals_df, "root_id", "left").select(
        "production_id", "root_id", "generation", "family_size", "family_qty"
    )
