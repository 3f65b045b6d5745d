"""Validate selected sales orders, aggregate them into demand lines and apply the planner's edits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions import codes
from lotwise.functions.columns import is_true, coalesce_zero
from lotwise.primitives.ordered import OrderedGroups
from lotwise.primitives.tables import lookup, semi_join
from lotwise.sources.scratch import materialize
from lotwise.sources.snapshot import Snapshot

# Batch rejection reasons, in validation order.
REJECTION_REASONS = (
    "UNCONFIRMED",
    "ALREADY_MERGED",
    "OVERLAPPING_BATCH",
    "MISSING_PRODUCT",
    "MISSING_DATE",
    "BAD_REFERENCE",
    "SPLIT_FAILED",
)
_EDITABLE_FIELDS = (
    "product_id",
    "qty",
    "planned_start",
    "split",
    "reference",
    "removed",
)


def is_confirmed() -> Column:
    """Return whether a sales order is confirmed. A missing order (null `state`) counts as unconfirmed."""
    return F.col("state").eqNullSafe(codes.CONFIRMED_SALE)


def unconfirmed_orders(orders: DataFrame) -> DataFrame:
    """Return the sales orders that are unconfirmed and so cannot be merged yet."""
    return orders.where(~is_confirmed())


def merged_orders(orders: DataFrame) -> DataFrame:
    """Return the sales orders that have already been merged into manufacturing orders."""
    return orders.where("merged")


def mergeable_orders(orders: DataFrame) -> DataFrame:
    """Return the sales orders that are confirmed and not yet merged."""
    return orders.where(is_confirmed() & ~is_true("merged"))


def selected_orders(snapshot: Snapshot) -> DataFrame:
    """Return one row per existing batch and selected order, with any rejection reason in `objection`.

    Batches in the same run are treated as concurrent, so an order selected by multiple `batches` causes
    all of them to be rejected.
    """
    selections = (
        semi_join(snapshot.merge_selection, snapshot.merge_batch, "batch_id")
        .groupBy("batch_id", "order_id")
        .agg(F.min("pos").alias("pos"))
    )
    batch_counts = selections.groupBy("order_id").agg(F.count("*").alias("batches"))
    orders = snapshot.sale_order.select(
        "order_id", "name", "state", "merged", "commitment_date"
    )
    rejection_reason = (
        F.when(~is_confirmed(), "UNCONFIRMED")
        .when(F.col("merged"), "ALREADY_MERGED")
        .when(F.col("batches") > 1, "OVERLAPPING_BATCH")
    )
    return (
        lookup(selections, batch_counts, "order_id")
        .transform(lookup, orders, "order_id", "left")
        .withColumns(
            {
                "name": F.expr("coalesce(name, string(order_id))"),
                "objection": rejection_reason,
            }
        )
    )


def reason_rank(reason_col: str) -> Column:
    """Return a rejection reason's position in the validation order. The first failed check is the one reported."""
    return F.find_in_set(reason_col, F.lit(",".join(REJECTION_REASONS)))


def keep_first_violations(violations: DataFrame) -> DataFrame:
    """Keep the rows whose `reason` is the earliest failed check for their `batch_id`."""
    ranked = violations.withColumn("check", reason_rank("reason"))
    first_failed_checks = ranked.groupBy("batch_id").agg(F.min("check").alias("check"))
    return semi_join(ranked, first_failed_checks, ["batch_id", "check"]).drop("check")


def merge_rejections(selections: DataFrame) -> DataFrame:
    """Return the rejected batches, with the reason and the offending orders in selection order."""
    violations = selections.where("objection IS NOT NULL").withColumnRenamed(
        "objection", "reason"
    )
    sorted_orders = F.sort_array(F.collect_list(F.struct("pos", "order_id", "name")))
    return (
        keep_first_violations(violations)
        .groupBy("batch_id", "reason")
        .agg(
            F.count("*").alias("offenders"),
            F.array_join(sorted_orders["name"], ", ").alias("order_names"),
        )
    )


def get_order_lines(orders: DataFrame, sale_order_line: DataFrame) -> DataFrame:
    """Join sales lines to `orders`, which must be distinct, and deduplicate by `line_id`."""
    return lookup(sale_order_line, orders, "order_id").dropDuplicates(["line_id"])


def filter_manufacturable_lines(lines: DataFrame, product: DataFrame) -> DataFrame:
    """Keep the lines for manufacturable products and add the product's unit size as `product_units`."""
    goods = product.where(F.col("type").isin(*codes.GOODS_TYPES))
    return lookup(
        lines,
        goods.selectExpr("product_id", "uom_units AS product_units"),
        "product_id",
    )


def get_batch_lines(snapshot: Snapshot, orders: DataFrame) -> DataFrame:
    """Return the sales lines that contribute to the demand of the batches that select `orders`."""
    lines = snapshot.sale_order_line.select(
        "line_id", "order_id", "product_id", "qty", "uom_units"
    )
    selected_lines = get_order_lines(
        orders.select("batch_id", "order_id", "commitment_date"), lines
    )
    return filter_manufacturable_lines(selected_lines, snapshot.product)


def aggregate_demand(lines: DataFrame) -> DataFrame:
    """Sum sales lines per batch and product, both unconverted (`qty`) and in the product's unit of measure."""
    return lines.groupBy("batch_id", "product_id").agg(
        F.sum("qty").alias("qty"),
        F.count("*").alias("lines"),
        F.expr(
            "sum(qty * coalesce(uom_units, product_units)) / max(product_units) AS converted_qty"
        ),
        F.expr("count_if(uom_units <> product_units) AS converted_lines"),
    )


def consolidate_demand(lines: DataFrame, *, convert_units: bool = False) -> DataFrame:
    """Return one demand line per batch and product, with `line_no` assigned in product order.

    Quantities are summed without unit conversion, so 2 dozen plus 3 units is 5. With `convert_units` it is 27.
    """
    qty_expr = "converted_qty AS qty" if convert_units else "qty"
    totals = materialize(
        aggregate_demand(lines).selectExpr("batch_id", "product_id", qty_expr, "lines")
    )
    numbered = OrderedGroups(["batch_id"], totals).numbered(
        totals, ["product_id"], "line_no"
    )
    return numbered.selectExpr(
        "batch_id", "product_id", "int(line_no) AS line_no", "qty", "lines"
    )


def order_needs(lines: DataFrame) -> DataFrame:
    """Sum `qty` per batch, product and sales order, dropping non-positive totals such as net returns."""
    totals = lines.groupBy("batch_id", "product_id", "order_id", "commitment_date").agg(
        F.sum("qty").alias("qty")
    )
    return totals.where("qty > 0")


def apply_demand_edits(
    demand: DataFrame, merge_batch: DataFrame, product: DataFrame
) -> DataFrame:
    """Apply the planner's edits to the demand lines and record any validation error in `problem`.

    Edits are upserts: each field takes its last non-null edit, and editing a nonexistent line inserts it.
    Lines without a date default to their batch's date.
    """
    last_values = [
        F.expr(f"max_by(edit.{field}, IF(edit.{field} IS NULL, NULL, pos)) AS {field}")
        for field in _EDITABLE_FIELDS
    ]
    edits = (
        merge_batch.selectExpr("batch_id", "posexplode(edits) AS (pos, edit)")
        .where("edit.line_no IS NOT NULL")
        .groupBy("batch_id", "edit.line_no")
        .agg(F.struct(*last_values).alias("edit"))
    )
    lines = (
        demand.join(edits, ["batch_id", "line_no"], "full")
        .where(~is_true("edit.removed"))
        .transform(lookup, merge_batch.select("batch_id", "planned_start"), "batch_id")
        .select(
            "batch_id",
            "line_no",
            F.coalesce("edit.product_id", "product_id").alias("product_id"),
            coalesce_zero(F.coalesce("edit.qty", "qty")).alias("qty"),
            F.coalesce("edit.planned_start", "planned_start").alias("planned_start"),
            is_true("edit.split").alias("split"),
            "edit.reference",
        )
    )
    validation_error = (
        F.when(F.isnull("is_known"), "MISSING_PRODUCT")
        .when(F.isnull("planned_start"), "MISSING_DATE")
        .when(~F.col("reference").isin(*codes.REFERENCES), "BAD_REFERENCE")
    )
    known_products = product.selectExpr("product_id", "true AS is_known")
    return lookup(lines, known_products, "product_id", "left").select(
        *lines.columns, validation_error.alias("problem")
    )


def filter_invalid_demand(lines: DataFrame) -> DataFrame:
    """Return the edited demand lines that failed validation. A single invalid line rejects its whole batch."""
    return lines.where("problem IS NOT NULL").select("batch_id", "line_no", "problem")
