"""Resolve conflicts between batches that claim the same sales orders: the earliest valid request wins.

A batch's outcome depends on the outcomes of earlier conflicting batches, so dependency chains can be of any length.
Only claims on orders selected by multiple valid batches are involved. They are sorted by request time and resolved
in bounded blocks; claims that depend on an unresolved batch in an earlier block are deferred to the next iteration.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.operators.demand import merged_orders, unconfirmed_orders
from lotwise.primitives.tables import append, anti_join, lookup, semi_join
from lotwise.primitives.tasks import map_sorted_blocks
from lotwise.sources.scratch import materialize


def merge_in_request_order(merge_batch: DataFrame, selections: DataFrame) -> DataFrame:
    """Return each batch's `outcome` under sequential execution, and the earlier winner it is `blocked_by`, if any.

    `selections` is the output of `selected_orders` and is read multiple times.
    """
    requests = merge_batch.select("batch_id", "requested_at")
    claims = lookup(
        selections.where("batches > 1").select("batch_id", "order_id"),
        requests,
        "batch_id",
    )
    invalid_batches = (
        append(
            unconfirmed_orders(selections).selectExpr(
                "batch_id", "true AS unconfirmed"
            ),
            merged_orders(selections).selectExpr("batch_id", "false AS unconfirmed"),
        )
        .groupBy("batch_id")
        .agg(F.expr("IF(any(unconfirmed), 'UNCONFIRMED', 'ALREADY_MERGED') AS fault"))
    )
    winners = _resolve_winners(anti_join(claims, invalid_batches, "batch_id"))
    order_owners = semi_join(claims, winners, "batch_id").selectExpr(
        "order_id", "struct(requested_at, batch_id) AS owner"
    )
    blocked_batches = (
        lookup(claims, order_owners, "order_id")
        .where("owner < struct(requested_at, batch_id)")
        .groupBy("batch_id")
        .agg(F.min("owner.batch_id").alias("blocked_by"))
    )
    outcome_expr = "coalesce(fault, IF(blocked_by IS NULL, 'ACCEPTED', 'ALREADY_MERGED')) AS outcome"
    return (
        requests.join(invalid_batches, "batch_id", "left")
        .join(blocked_batches, "batch_id", "left")
        .selectExpr("batch_id", outcome_expr, "blocked_by")
    )


def _resolve_winners(claims: DataFrame) -> DataFrame:
    pending = materialize(claims.select("requested_at", "batch_id", "order_id"))
    winners = [pending.select("batch_id").limit(0)]
    while not pending.isEmpty():
        first_claims = pending.groupBy("order_id").agg(
            F.expr("min(struct(requested_at, batch_id)).batch_id AS first_batch")
        )
        claim_counts = pending.groupBy("batch_id").agg(F.count("*").alias("claims"))
        uncontested_counts = map_sorted_blocks(
            lookup(lookup(pending, first_claims, "order_id"), claim_counts, "batch_id"),
            ["requested_at", "batch_id", "order_id"],
            _count_uncontested_claims,
            "batch_id long, claims long, cleared long",
        )
        batch_results = uncontested_counts.groupBy("batch_id").agg(
            F.expr("sum(cleared) = max(claims) AS wins")
        )
        winners.append(materialize(batch_results.where("wins").select("batch_id")))
        winning_claims = semi_join(pending, winners[-1], "batch_id")
        resolved_batches = (
            semi_join(pending, winning_claims, "order_id").select("batch_id").distinct()
        )
        pending = materialize(anti_join(pending, resolved_batches, "batch_id"))
    return append(*winners)


def _count_uncontested_claims(claims: Sequence) -> Iterator[tuple]:
    """Yield each batch's claim count within this block, provided no earlier batch can win any of those orders."""
    available_orders, assigned_orders = set(), set()
    for (batch_id, total_claims), group in groupby(
        claims, attrgetter("batch_id", "claims")
    ):
        requested_orders = {claim.order_id: claim.first_batch for claim in group}
        available_orders.update(
            order_id
            for order_id, first_batch in requested_orders.items()
            if first_batch == batch_id
        )
        if not assigned_orders.isdisjoint(requested_orders):
            continue
        if available_orders.issuperset(requested_orders):
            yield batch_id, total_claims, len(requested_orders)
            if len(requested_orders) == total_claims:
                assigned_orders.update(requested_orders)
        available_orders.difference_update(requested_orders)
