"""Sales reports: order volume, production backlog and savings from merging orders."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions import codes
from lotwise.functions.columns import sum_where
from lotwise.functions.quantities import remaining_qty
from lotwise.functions.time import earliest_start, timestamp_lit, truncate_to_week
from lotwise.operators import demand, routing
from lotwise.operators.bookings import filter_by_state
from lotwise.primitives.tables import append, lookup
from lotwise.sources.snapshot import Snapshot

# 2^13 HyperLogLog registers give distinct counts a standard error of about 1.2%, and keep small counts exact.
_SKETCH_BITS = 13


def unmerged_backlog(snapshot: Snapshot) -> DataFrame:
    """Aggregate confirmed demand that is not yet in production by product and due week."""
    orders = demand.mergeable_orders(snapshot.sale_order).select(
        "order_id",
        "date_order",
        truncate_to_week(F.coalesce("commitment_date", "date_order")).alias("due_week"),
    )
    backlog = (
        demand.get_order_lines(orders, snapshot.declared("sale_order_line"))
        .groupBy("product_id", "due_week")
        .agg(
            F.sum("qty").alias("qty"),
            F.count_distinct("order_id").alias("orders"),
            F.min("date_order").alias("oldest_order"),
        )
    )
    return demand.filter_manufacturable_lines(backlog, snapshot.product).drop(
        "product_units"
    )


def supply_demand_balance(snapshot: Snapshot, as_of: datetime) -> DataFrame:
    """Return weekly `demand`, `supply` and running `balance` per product in base units, assuming zero opening stock.

    Demand is confirmed sales due on or after `as_of`. Supply is the remaining quantity of open manufacturing orders.
    """
    due_orders = snapshot.sale_order.where(
        demand.is_confirmed() & (F.col("commitment_date") >= timestamp_lit(as_of))
    )
    sales = demand.get_order_lines(
        due_orders.select(
            "order_id", truncate_to_week("commitment_date").alias("week")
        ),
        snapshot.declared("sale_order_line"),
    ).selectExpr("product_id", "week", "uom_units", "qty", "true AS is_sale")
    supply = filter_by_state(snapshot.production, codes.UNFINISHED_ORDER_STATES).select(
        "product_id",
        truncate_to_week(earliest_start("planned_start", as_of)).alias("week"),
        "uom_units",
        remaining_qty("qty", "qty_produced").alias("qty"),
        F.lit(False).alias("is_sale"),
    )
    movements = (
        append(sales, supply)
        .groupBy("product_id", "week", "uom_units", "is_sale")
        .agg(F.sum("qty").alias("qty"))
    )
    base_qty = F.expr("qty * coalesce(uom_units, product_units)")
    running_window = Window.partitionBy("product_id").orderBy("week")
    return (
        demand.filter_manufacturable_lines(movements, snapshot.product)
        .groupBy("product_id", "week")
        .agg(
            sum_where("is_sale", base_qty).alias("demand"),
            sum_where(~F.col("is_sale"), base_qty).alias("supply"),
        )
        .withColumn("balance", F.sum(F.expr("supply - demand")).over(running_window))
    )


def merge_setup_savings(snapshot: Snapshot, sales_lines: DataFrame) -> DataFrame:
    """Compare each batch's order count and machine minutes when merged by product versus separate per sales order."""
    bom_profiles = routing.build_bom_profiles(snapshot).where(
        "setup_minutes IS NOT NULL"
    )
    routes = routing.preferred_boms(snapshot.bom).join(bom_profiles, "bom_id")
    per_product = (
        demand.order_needs(sales_lines)
        .transform(lookup, routes, "product_id")
        .withColumn("minutes", routing.route_minutes(F.col("qty")))
        .groupBy("batch_id", "product_id", "setup_minutes", "machines")
        .agg(
            F.count("*").alias("orders"),
            F.sum("minutes").alias("minutes"),
            F.sum("qty").alias("qty"),
        )
    )
    return per_product.groupBy("batch_id").agg(
        F.sum("orders").alias("separate_orders"),
        F.count("*").alias("merged_orders"),
        F.sum("minutes").alias("separate_minutes"),
        F.sum(routing.route_minutes(F.col("qty"))).alias("merged_minutes"),
    )


def product_reach(snapshot: Snapshot) -> DataFrame:
    """Count `lines` (exact), `orders` and `customers` (approximate) per product, by month and for the period `all`.

    The distinct counts use HyperLogLog sketches, which take a few kilobytes regardless of a product's
    sales volume. The `all` row is computed from the union of the monthly sketches.
    """
    orders = filter_by_state(snapshot.sale_order, codes.WON_SALE_STATES).selectExpr(
        "order_id", "customer_id", "trunc(date(date_order), 'month') AS month"
    )
    monthly = (
        demand.get_order_lines(orders, snapshot.declared("sale_order_line"))
        .groupBy("product_id", "month")
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("order_id", _SKETCH_BITS).alias("orders"),
            F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("customers"),
        )
    )
    return (
        demand.filter_manufacturable_lines(monthly, snapshot.product)
        .withColumn(
            "period", F.expr("explode(array(date_format(month, 'yyyy-MM'), 'all'))")
        )
        .groupBy("product_id", "period")
        .agg(
            F.sum("lines").alias("lines"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("orders"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"),
        )
    )


def heavy_products(sale_order_line: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return products that appear on at least `min_share` of all sales lines, with `lines` and `total_lines`.

    The counts are exact. Deduplicating the lines requires a shuffle anyway, and after that, partial
    aggregation within each task makes exact counting as cheap as a sketch.
    """
    lines = (
        sale_order_line.where("product_id IS NOT NULL")
        .select("line_id", "product_id")
        .distinct()
    )
    counts = lines.groupBy("product_id").agg(F.count("*").alias("lines"))
    with_total = counts.withColumn("total_lines", counts.agg(F.sum("lines")).scalar())
    return with_total.where(F.col("lines") / F.col("total_lines") >= min_share)
