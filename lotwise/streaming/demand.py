"""Streaming demand jobs over the sales order line and merge request feeds.

A duplicate line may arrive weeks after the original, and late lines must not be dropped. The jobs therefore
use no watermark: the keys of all processed lines stay in Spark's state store.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.columns import sum_where
from lotwise.operators import demand
from lotwise.operators.contention import merge_in_request_order
from lotwise.operators.merging import mark_merged
from lotwise.primitives.tables import append, lookup, semi_join
from lotwise.session import run_concurrently
from lotwise.sources.outputs import Folder
from lotwise.sources.schemas import SCHEMAS
from lotwise.sources.scratch import materialize
from lotwise.sources.snapshot import Snapshot
from lotwise.streaming.feeds import FeedJob, Sink
from lotwise.streaming.tables import AppendTable, UpsertTable

_IS_LATE = "synced_at > created_at + INTERVAL 24 HOURS"


class OpenDemandJob(FeedJob):
    """Incrementally aggregate confirmed, unmerged demand per product as sales order lines arrive."""

    feed = "sale_order_line"

    def __init__(self, snapshot: Snapshot, output_dir: Folder):
        super().__init__(snapshot, output_dir)
        schema = "product_id long, qty double, lines long, last_created timestamp_ntz"
        self.totals = UpsertTable(self.folder / "open_demand", schema, ["product_id"])

    def sinks(self, stream_df: DataFrame) -> dict[str, Sink]:
        lines = stream_df.select(
            "line_id", "order_id", "product_id", "qty", "created_at"
        )
        return {
            "open_demand": Sink(
                lines.where("product_id IS NOT NULL").dropDuplicates(["line_id"]),
                self._add_lines,
            )
        }

    def result(self) -> DataFrame:
        return self.totals.read()

    def _add_lines(self, lines: DataFrame, epoch_id: int) -> None:
        # Join in the batch handler rather than the stream: only here can Spark split a skewed order's partition.
        open_orders_dir = self.folder / "open_order"
        open_orders_dir.write_once(
            demand.mergeable_orders(self.snapshot.sale_order).select("order_id")
        )
        order_ids = self.snapshot.spark.read.schema("order_id long").parquet(
            open_orders_dir.path
        )
        open_lines = semi_join(lines, order_ids, "order_id").selectExpr(
            "*", "1L lines", "created_at last_created"
        )
        # Aggregate before the product lookup so that best-selling products do not skew the join.
        delta = demand.filter_manufacturable_lines(
            _aggregate_by_product(open_lines), self.snapshot.product
        )
        self.totals.upsert(
            _aggregate_by_product(
                append(delta, self.totals.read(before=epoch_id, keys=delta))
            ),
            epoch_id,
        )


def _aggregate_by_product(lines: DataFrame) -> DataFrame:
    return lines.groupBy("product_id").agg(
        F.sum("qty").alias("qty"),
        F.sum("lines").alias("lines"),
        F.max("last_created").alias("last_created"),
    )


class DailyDemandJob(FeedJob):
    """Aggregate ordered quantity per product and creation date, totaling lines over 24 hours late separately."""

    feed = "sale_order_line"

    def __init__(self, snapshot: Snapshot, output_dir: Folder):
        super().__init__(snapshot, output_dir)
        schema = "product_id long, day date, lines long, qty double, late_lines long, late_qty double"
        self.totals = UpsertTable(
            self.folder / "daily_demand", schema, ["product_id", "day"]
        )
        self.late_lines = AppendTable(
            self.folder / "late_line", SCHEMAS["sale_order_line"]
        )

    def sinks(self, stream_df: DataFrame) -> dict[str, Sink]:
        def aggregate_where(condition: str) -> Column:
            # Lines without a unit of measure default to the product's unit, which is looked up after aggregation.
            return F.struct(
                F.count_if(F.expr(condition)).alias("lines"),
                sum_where(F.expr(condition), F.expr("qty * uom_units")).alias(
                    "base_qty"
                ),
                sum_where(F.expr(f"{condition} AND uom_units IS NULL"), "qty").alias(
                    "product_qty"
                ),
            )

        totals = (
            stream_df.selectExpr(
                "line_id",
                "product_id",
                "qty",
                "uom_units",
                "created_at",
                f"{_IS_LATE} AS is_late",
            )
            .dropDuplicates(["line_id"])
            .groupBy("product_id", F.expr("date(created_at) AS day"))
            .agg(
                aggregate_where("NOT is_late").alias("punctual"),
                aggregate_where("is_late").alias("late"),
            )
        )
        return {
            "daily_demand": Sink(totals, self._save_totals),
            "late_line": Sink(
                stream_df.where(_IS_LATE).dropDuplicates(["line_id"]),
                self._save_late_lines,
            ),
        }

    def result(self) -> DataFrame:
        return self.totals.read()

    def _save_totals(self, totals: DataFrame, epoch_id: int) -> None:
        base_unit_totals = demand.filter_manufacturable_lines(
            totals, self.snapshot.product
        ).selectExpr(
            "product_id",
            "day",
            "punctual.lines",
            "punctual.base_qty + punctual.product_qty * product_units AS qty",
            "late.lines AS late_lines",
            "late.base_qty + late.product_qty * product_units AS late_qty",
        )
        self.totals.upsert(base_unit_totals, epoch_id)

    def _save_late_lines(self, lines: DataFrame, epoch_id: int) -> None:
        self.late_lines.append(
            demand.filter_manufacturable_lines(lines, self.snapshot.product), epoch_id
        )


class MergeRequestsJob(FeedJob):
    """Accept or reject incoming merge requests, marking merged orders so that later requests cannot claim them.

    Requests must arrive in the order in which they were made.
    """

    feed = "merge_batch"
    arrival_order = ("requested_at", "batch_id")

    def __init__(self, snapshot: Snapshot, output_dir: Folder):
        super().__init__(snapshot, output_dir)
        # An empty selection marks no orders but yields the target schema, including the `batch_id` column.
        orders = mark_merged(snapshot.sale_order, snapshot.merge_selection.limit(0))
        self.sale_order = UpsertTable(
            self.folder / "sale_order", orders.schema.toDDL(), ["order_id"], orders
        )
        self.demand = AppendTable(
            self.folder / "accepted_demand",
            "batch_id long, product_id long, qty double",
        )
        self.rejected = AppendTable(
            self.folder / "rejected_request",
            "batch_id long, outcome string, blocked_by long",
        )

    def sinks(self, stream_df: DataFrame) -> dict[str, Sink]:
        return {
            "merge_requests": Sink(
                stream_df.select("batch_id", "requested_at"), self._judge
            )
        }

    def result(self) -> DataFrame:
        return self.demand.read()

    def _judge(self, requests: DataFrame, epoch_id: int) -> None:
        selections = semi_join(self.snapshot.merge_selection, requests, "batch_id")
        orders = materialize(
            self.sale_order.read(
                before=epoch_id, keys=selections.select("order_id").distinct()
            )
        )
        current_snapshot = self.snapshot.replace(
            merge_batch=requests, sale_order=orders
        )
        selected = materialize(demand.selected_orders(current_snapshot))
        outcomes = materialize(merge_in_request_order(requests, selected))
        accepted = semi_join(
            selected, outcomes.where("outcome = 'ACCEPTED'"), "batch_id"
        )
        merged_orders = mark_merged(semi_join(orders, accepted, "order_id"), accepted)
        blocking_batches = (
            lookup(
                selected, orders.selectExpr("order_id", "batch_id AS owner"), "order_id"
            )
            .groupBy("batch_id")
            .agg(F.min("owner").alias("owner"))
        )
        rejected = (
            outcomes.where("outcome <> 'ACCEPTED'")
            .join(blocking_batches, "batch_id", "left")
            .withColumn("blocked_by", F.least("blocked_by", "owner"))
        )
        run_concurrently(
            current_snapshot.spark,
            lambda: self.sale_order.upsert(merged_orders, epoch_id),
            lambda: self.demand.append(
                demand.aggregate_demand(
                    demand.get_batch_lines(current_snapshot, accepted)
                ),
                epoch_id,
            ),
            lambda: self.rejected.append(rejected, epoch_id),
        )
