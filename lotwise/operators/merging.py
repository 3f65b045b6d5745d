"""Validate batches of sales orders, merge them into manufacturing orders and build the updated tables."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.columns import is_true
from lotwise.operators import demand, lots, records, routing
from lotwise.primitives.tables import append, anti_join, lookup, update
from lotwise.session import run_concurrently
from lotwise.sources.scratch import materialize
from lotwise.sources.snapshot import Snapshot

_LINE_KEY = ["batch_id", "line_no"]
_ORDER_COLUMNS = (
    "product_id",
    "company_id",
    "bom_id",
    "qty",
    "planned_start",
    "reference",
)


def mark_merged(sale_order: DataFrame, accepted_orders: DataFrame) -> DataFrame:
    """Flag `accepted_orders` as merged and record their `batch_id`. Idempotent."""
    updated_orders = update(
        sale_order,
        accepted_orders.selectExpr("order_id", "true AS merged", "batch_id"),
        "order_id",
    )
    return updated_orders.withColumn("merged", is_true("merged"))


class BatchMerge:
    """Merge every batch that has no plan yet. Stages shared by several outputs are computed once.

    Each batch is atomic: all violations are collected first, and manufacturing orders are created
    only for batches that have none.

    - `convert_units` converts sales lines to the product's unit before summing them.
    - `keep_unsplit` keeps a line unsplit if its split fails. Otherwise the failure rejects the batch.
    - `search_down` tries smaller lots when the initial lot size estimate exceeds the time budget.
    """

    def __init__(
        self,
        snapshot: Snapshot,
        *,
        convert_units: bool = False,
        keep_unsplit: bool = False,
        search_down: bool = False,
    ):
        self._snapshot = snapshot.replace(
            merge_batch=anti_join(snapshot.merge_batch, snapshot.plan, "batch_id")
        )
        self._convert_units = convert_units
        self._keep_unsplit = keep_unsplit
        self._search_down = search_down

    @cached_property
    def selected(self) -> DataFrame:
        """The distinct sales orders of each batch, with any validation error in `objection`."""
        return materialize(demand.selected_orders(self._snapshot))

    def sales_lines(self) -> DataFrame:
        """Return the sales lines of batches whose sales orders all pass validation."""
        return demand.get_batch_lines(self._snapshot, self._unopposed(self.selected))

    def proposed_lines(self) -> DataFrame:
        """Return the consolidated demand lines before the planner's edits."""
        return demand.consolidate_demand(
            self.sales_lines(), convert_units=self._convert_units
        )

    def edited_lines(self) -> DataFrame:
        """Return the demand lines after the planner's edits, with any validation error in `problem`."""
        batches = self._unopposed(self._snapshot.merge_batch)
        return demand.apply_demand_edits(
            self.proposed_lines(), batches, self._snapshot.product
        )

    @cached_property
    def judged_lines(self) -> DataFrame:
        """The edited lines as candidate manufacturing orders, with a `verdict` where a split was requested."""
        snapshot = self._snapshot
        products = snapshot.product.selectExpr(
            "product_id", "company_id", "uom", "uom_units", "uom_units AS product_units"
        )
        products = routing.resolve_bom(
            lots.with_split_policy(products, snapshot.company),
            snapshot.bom,
            snapshot.bom_operation,
        )
        # Join routes only to lines flagged for splitting, so other lines skip the lot size search.
        routes = routing.build_bom_profiles(snapshot).withColumn("split", F.lit(True))
        orders = (
            self.edited_lines()
            .transform(lookup, products, "product_id", "left")
            .transform(lookup, routes, ["bom_id", "split"], "left")
            .withColumn(
                "stored_minutes",
                F.when(F.isnull("min_capacity"), 0.0).otherwise(
                    lots.lot_minutes("qty")
                ),
            )
        )
        decisions = lots.split_verdict(orders, search_down=self._search_down)
        output_cols = (
            *_LINE_KEY,
            *_ORDER_COLUMNS,
            "uom",
            "uom_units",
            "product_units",
            "operations",
            "problem",
            "lot",
        )
        split_exprs = (
            "IF(split, verdict, NULL) AS verdict",
            "IF(split, lots, 1) AS lots",
        )
        return materialize(decisions.selectExpr(*output_cols, *split_exprs))

    @cached_property
    def offences(self) -> DataFrame:
        """All batch violations: one row per failing sales order or demand line, with its `reason`."""
        lines = self.judged_lines
        violations = [
            self.selected.selectExpr(
                "batch_id", "objection AS reason", "name AS detail"
            ).where("reason IS NOT NULL"),
            demand.filter_invalid_demand(lines).selectExpr(
                "batch_id", "problem AS reason", "'line ' || line_no AS detail"
            ),
        ]
        if not self._keep_unsplit:
            violations.append(
                lines.where(lots.split_error().isNotNull()).selectExpr(
                    "batch_id",
                    "'SPLIT_FAILED' AS reason",
                    "'line ' || line_no || ': ' || verdict AS detail",
                )
            )
        return materialize(append(*violations))

    def outcomes(self) -> DataFrame:
        """Return each batch's `outcome` (ACCEPTED or its top-ranked rejection reason) and `orders` count."""
        reasons = self.offences.groupBy("batch_id").agg(
            F.min_by("reason", demand.reason_rank("reason"))
        )
        return (
            self._snapshot.merge_batch.select("batch_id")
            .join(reasons.toDF("batch_id", "outcome"), "batch_id", "left")
            .join(
                self.selected.groupBy("batch_id").agg(F.count("*").alias("orders")),
                "batch_id",
                "left",
            )
            .fillna({"outcome": "ACCEPTED", "orders": 0})
        )

    def rejects(self) -> DataFrame:
        """Return one row per sales order or demand line that caused a batch to be rejected."""
        return records.to_rejects(
            demand.keep_first_violations(self.offences),
            "merge",
            "batch_id",
            "reason",
            "detail",
        )

    def lots(self) -> DataFrame:
        """Return the manufacturing orders to create, by `batch_id`, `line_no` and `lot_no`, before key assignment."""
        return lots.split_lots(self._accepted(self.judged_lines), _LINE_KEY)

    def flagged_orders(self) -> DataFrame:
        """Return the full sales order table with the accepted orders flagged as merged."""
        return mark_merged(self._snapshot.sale_order, self._accepted(self.selected))

    def plans(self) -> DataFrame:
        """Return one new plan per accepted batch, even if the batch has no lines."""
        return records.create_plans(
            self._accepted(self._snapshot.merge_batch), self._snapshot
        )

    def keyed_lines(self) -> DataFrame:
        """Return the accepted lines with their order's key and name, plus keys reserved for lots and work orders."""
        lines_with_keys = records.reserve_keys(
            self._accepted(self.judged_lines),
            self._snapshot,
            _LINE_KEY,
            production_id=F.col("lots"),
            workorder_id=F.expr("lots * operations"),
        )
        return lines_with_keys.withColumns(
            {
                "production_id": F.col("new_production_id"),
                "name": F.expr("concat('MO/', new_production_id)"),
                "new_production_id": F.expr("new_production_id + 1"),
            }
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the full contents of every table that the merge updates or creates."""
        snapshot = self._snapshot
        rejects = self.rejects()
        lines, plans = run_concurrently(snapshot.spark, self.keyed_lines, self.plans)
        new_lots = materialize(
            records.explode_keyed_lots(lookup(lines, plans, "batch_id"))
        )
        new_orders = records.apply_split(
            records.create_productions(lines), new_lots.where(lots.should_split())
        )
        new_records = records.build_lot_records(snapshot, new_lots) | {
            "production": new_orders,
            "plan": plans,
        }
        return {
            name: append(snapshot[name], df) for name, df in new_records.items()
        } | {
            "sale_order": self.flagged_orders(),
            "raised_order": new_lots.select(
                *_LINE_KEY,
                "lot_no",
                *_ORDER_COLUMNS,
                "split_done",
                F.col("operations").alias("workorders"),
                lots.split_error().alias("split_error"),
                "production_id",
            ),
            "rejects": rejects,
        }

    def _unopposed(self, df: DataFrame) -> DataFrame:
        """Filter to batches whose selected sales orders all pass validation."""
        invalid_batches = (
            self.selected.where("objection IS NOT NULL").select("batch_id").distinct()
        )
        return anti_join(df, invalid_batches, "batch_id")

    def _accepted(self, df: DataFrame) -> DataFrame:
        """Filter to batches with no violations."""
        return anti_join(df, self.offences.select("batch_id").distinct(), "batch_id")
