"""Queries for sales orders and merging them into manufacturing orders."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lotwise.functions import quantities
from lotwise.operators import contention, demand, pegging, records, routing
from lotwise.operators.merging import BatchMerge
from lotwise.plans.orders import run_merge
from lotwise.primitives import tables
from lotwise.queries import EXTRACT_TIME
from lotwise.reports import sales
from lotwise.sources.outputs import Tables, run_job
from lotwise.sources.scratch import new_scratch_path
from lotwise.sources.snapshot import Snapshot, read_snapshot


def select_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales orders selected for merging."""
    snapshot = read_snapshot(spark, data_dir)
    selected_ids = snapshot.merge_selection.select("order_id").distinct()
    return tables.semi_join(snapshot.sale_order, selected_ids, "order_id")


def unconfirmed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's selected orders that are missing or unconfirmed."""
    selected = demand.selected_orders(read_snapshot(spark, data_dir))
    return demand.unconfirmed_orders(selected).select(
        "batch_id", "order_id", "name", "state"
    )


def merged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's selected orders that have already been merged."""
    selected = demand.selected_orders(read_snapshot(spark, data_dir))
    return demand.merged_orders(selected).select("batch_id", "order_id", "name")


def merge_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected batches with the rejection reason and the orders that caused it."""
    return demand.merge_rejections(BatchMerge(read_snapshot(spark, data_dir)).selected)


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated lines of all sales orders selected for merging."""
    snapshot = read_snapshot(spark, data_dir)
    lines = demand.get_order_lines(
        snapshot.merge_selection.select("order_id").distinct(), snapshot.sale_order_line
    )
    return lines.select("line_id", "order_id", "product_id", "qty")


def manufacturable_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated sales lines for manufacturable products."""
    snapshot = read_snapshot(spark, data_dir)
    lines = demand.filter_manufacturable_lines(
        snapshot.sale_order_line, snapshot.product
    )
    return lines.select("line_id", "order_id", "product_id", "qty").distinct()


def convert_qty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales line's quantity as entered and converted to the product's unit of measure."""
    snapshot = read_snapshot(spark, data_dir)
    converted_qty = quantities.convert_qty("qty", "uom_units", "product_units")
    lines = routing.with_product_units(
        snapshot.sale_order_line.where("product_id IS NOT NULL"), snapshot.product
    )
    return lines.select(
        "line_id", "product_id", "qty", converted_qty.alias("product_qty")
    ).distinct()


def consolidate_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity to manufacture per product for each batch that passes order validation."""
    return BatchMerge(read_snapshot(spark, data_dir)).proposed_lines()


def consolidate_demand_converted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batch demand in each product's unit alongside the unconverted sum, to expose mixed-unit discrepancies."""
    totals = demand.aggregate_demand(
        BatchMerge(read_snapshot(spark, data_dir)).sales_lines()
    )
    return totals.selectExpr(
        "batch_id", "product_id", "qty AS plain_qty", "converted_qty", "converted_lines"
    )


def apply_demand_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand lines with planner edits applied, and each line's validation error, if any."""
    return BatchMerge(read_snapshot(spark, data_dir)).edited_lines()


def invalid_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand lines that a planner must correct before their batch can be merged."""
    return demand.filter_invalid_demand(apply_demand_edits(spark, data_dir))


def merge_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge and return whether each batch would succeed and, if not, the first failure reason."""
    return BatchMerge(read_snapshot(spark, data_dir)).outcomes()


def create_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan that would be created for each accepted batch."""
    return BatchMerge(read_snapshot(spark, data_dir)).plans()


def create_productions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the draft manufacturing order that would be created for each accepted demand line, before splitting."""
    return records.create_productions(
        BatchMerge(read_snapshot(spark, data_dir)).keyed_lines()
    )


def merge_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the merge and return the manufacturing orders it created, one per batch, line and lot."""
    return run_merge(spark, data_dir, new_scratch_path(spark))["raised_order"].drop(
        "split_error", "production_id"
    )


def merge_orders_keep_unsplit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the merge, keeping each line that cannot be split as a single order, and return the created orders."""
    created_orders = run_merge(
        spark, data_dir, new_scratch_path(spark), keep_unsplit=True
    )["raised_order"]
    return created_orders.select(
        "batch_id", "line_no", "lot_no", "product_id", "qty", "split_error"
    )


def mark_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the post-merge sales order table and read back its merge flags."""

    def flag_orders(snapshot: Snapshot) -> Tables:
        return {"sale_order": BatchMerge(snapshot).flagged_orders()}

    output = run_job(spark, flag_orders, data_dir, new_scratch_path(spark))
    return output.sale_order.select("order_id", "name", "state", "merged", "batch_id")


def merge_in_request_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's outcome when conflicting batches run sequentially and the first valid request wins."""
    snapshot = read_snapshot(spark, data_dir)
    return contention.merge_in_request_order(
        snapshot.merge_batch, BatchMerge(snapshot).selected
    )


def peg_orders_to_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity allocated from each lot of the merge to each sales order."""
    merge = BatchMerge(read_snapshot(spark, data_dir))
    return pegging.peg_orders_to_lots(
        demand.order_needs(merge.sales_lines()), merge.lots()
    )


def merge_setup_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the machine time saved per batch by merging, compared with producing each sales order separately."""
    snapshot = read_snapshot(spark, data_dir)
    return sales.merge_setup_savings(snapshot, BatchMerge(snapshot).sales_lines())


def unmerged_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confirmed demand that is not yet in production, per product and promised week."""
    return sales.unmerged_backlog(read_snapshot(spark, data_dir))


def supply_demand_balance(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return each product's weekly balance of open production against confirmed, undelivered sales."""
    return sales.supply_demand_balance(read_snapshot(spark, data_dir), as_of)


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct order and customer counts for each product, per month and overall."""
    return sales.product_reach(read_snapshot(spark, data_dir))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent products (heavy hitters) in the sales lines."""
    return sales.heavy_products(read_snapshot(spark, data_dir).sale_order_line)
