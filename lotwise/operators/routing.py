"""BOM selection, routing steps and duration estimates for manufacturing orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.columns import ColumnOrName, coalesce_zero
from lotwise.functions.quantities import convert_qty, cycle_count, step_minutes
from lotwise.primitives.ordered import OrderedGroups
from lotwise.primitives.tables import lookup, semi_join
from lotwise.sources.snapshot import Snapshot

# Work center columns needed to compute a step's duration.
MACHINE_COLUMNS = (
    "workcenter_id",
    "capacity",
    "time_start",
    "time_stop",
    "time_efficiency",
)
# Round route totals so that floating-point summation order cannot affect comparisons with a time budget.
ROUTE_DECIMALS = 6


def restrict_to_orders(snapshot: Snapshot, production: DataFrame) -> Snapshot:
    """Filter the snapshot to the given manufacturing orders and their work orders."""
    workorder = semi_join(snapshot.workorder, production, "production_id")
    return snapshot.replace(production=production, workorder=workorder)


def with_product_units(orders: DataFrame, product: DataFrame) -> DataFrame:
    """Add the size of the product's unit of measure as `product_units`, or null if the product is missing."""
    return lookup(
        orders,
        product.selectExpr("product_id", "uom_units AS product_units"),
        "product_id",
        "left",
    )


def in_product_units(qty: ColumnOrName = "qty") -> Column:
    """Convert a quantity from the order's unit of measure to the product's."""
    return convert_qty(qty, "uom_units", "product_units")


def minutes_for_order() -> Column:
    """Return a step's duration for the full order quantity. Requires order, operation and work center columns."""
    return step_minutes(cycle_count(in_product_units(), "capacity"))


def preferred_boms(bom: DataFrame, *columns: str) -> DataFrame:
    """Return each product's BOM count (`boms`) and the `bom_id` and `columns` of its top-ranked BOM."""
    sort_key = F.struct(F.isnull("seq"), "seq", "bom_id")
    return (
        bom.where("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("boms"),
            F.min_by(F.struct("bom_id", *columns), sort_key).alias("first"),
        )
        .select("product_id", "boms", "first.*")
    )


def compute_unit_duration(bom: DataFrame, bom_operation: DataFrame) -> DataFrame:
    """Return each BOM's yield (`bom_qty`), number of `operations` and nominal `unit_minutes`.

    Nominal duration uses cycle times only and ignores setup, capacity and efficiency.
    """
    routes = bom_operation.groupBy("bom_id").agg(
        F.count("*").alias("steps"), F.sum("time_cycle").alias("cycle")
    )
    return (
        bom.select("bom_id", "qty")
        .join(routes, "bom_id", "left")
        .selectExpr(
            "bom_id",
            "qty AS bom_qty",
            "int(coalesce(steps, 0)) AS operations",
            "IF(qty > 0, coalesce(cycle, 0) / qty, NULL) AS unit_minutes",
        )
    )


def resolve_bom(df: DataFrame, bom: DataFrame, bom_operation: DataFrame) -> DataFrame:
    """Add the BOM used for new orders of each row's product, with the columns from `compute_unit_duration`."""
    product_boms = preferred_boms(bom).join(
        compute_unit_duration(bom, bom_operation), "bom_id"
    )
    return lookup(df, product_boms, "product_id", "left").fillna(
        0, ["boms", "operations"]
    )


def get_workorder_steps(snapshot: Snapshot) -> DataFrame:
    """Return work orders with their cycle time and, where `has_center` is true, their work center attributes."""
    operations = snapshot.bom_operation.select(
        "operation_id", "time_cycle", "is_sewing"
    )
    return _join_workcenters(
        lookup(snapshot.declared("workorder"), operations, "operation_id", "left"),
        snapshot,
    )


def get_order_steps(snapshot: Snapshot) -> DataFrame:
    """Left join `get_workorder_steps` to the product, plant and quantity of each manufacturing order."""
    orders = snapshot.production.select(
        "production_id", "product_id", "company_id", "qty", "uom_units"
    )
    return lookup(
        get_workorder_steps(snapshot),
        with_product_units(orders, snapshot.product),
        "production_id",
        "left",
    )


def get_bom_steps(snapshot: Snapshot) -> DataFrame:
    """Return BOM operations with their work center attributes where `has_center` is true."""
    return _join_workcenters(snapshot.declared("bom_operation"), snapshot)


def _join_workcenters(steps: DataFrame, snapshot: Snapshot) -> DataFrame:
    workcenters = snapshot.workcenter.selectExpr(*MACHINE_COLUMNS, "true AS has_center")
    return lookup(steps, workcenters, "workcenter_id", "left")


def total_duration(minutes: ColumnOrName = "duration_expected") -> Column:
    """Aggregate a route's steps into total minutes, or 0 if there are no steps."""
    return F.round(coalesce_zero(F.sum(minutes)), ROUTE_DECIMALS)


def min_capacity() -> Column:
    """Aggregate a route's steps into their minimum capacity, or null if no step has a work center."""
    return F.min(F.when(F.col("has_center"), coalesce_zero("capacity")))


def estimate_duration(snapshot: Snapshot) -> DataFrame:
    """Return each order's stored route minutes and an estimate from current cycle times and work centers.

    Steps without a work center are skipped. The estimate is null if any other step has no valid duration.
    To estimate quantities other than the stored one, use `estimate_duration_for_quantities`.
    """
    all_durations_valid = F.count("minutes") == F.count("has_center")
    routes = (
        get_order_steps(snapshot)
        .withColumn("minutes", minutes_for_order())
        .groupBy("production_id")
        .agg(
            F.when(all_durations_valid, total_duration("minutes")).alias(
                "estimated_minutes"
            ),
            total_duration().alias("stored_minutes"),
            min_capacity().alias("min_capacity"),
        )
    )
    return (
        snapshot.production.select("production_id")
        .join(routes, "production_id", "left")
        .selectExpr(
            "production_id",
            "IF(stored_minutes IS NULL, 0, estimated_minutes) AS estimated_minutes",
            "coalesce(stored_minutes, 0) AS stored_minutes",
            "min_capacity",
        )
    )


def estimate_duration_for_quantities(
    quantities: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Add the route `minutes` for each `production_id` and `qty`, given in the order's unit of measure.

    Rows are estimated independently, using the same rules as `estimate_duration`. Unknown orders get null.
    """
    orders = with_product_units(
        snapshot.declared("production").drop("qty"), snapshot.product
    )
    order_profiles = orders.join(
        build_route_profiles(get_workorder_steps(snapshot), "production_id"),
        "production_id",
        "left",
    )
    requests = quantities.selectExpr("production_id", "qty", "struct(*) AS asked")
    minutes = (
        F.when(
            F.isnotnull("min_capacity"),
            F.round(route_minutes(in_product_units()), ROUTE_DECIMALS),
        )
        .when(F.isnotnull("product_id"), 0.0)
        .alias("minutes")
    )
    passthrough_columns = [
        F.col("asked")[name].alias(name)
        for name in quantities.columns
        if name != "minutes"
    ]
    return lookup(requests, order_profiles, "production_id", "left").select(
        *passthrough_columns, minutes
    )


def build_route_profiles(steps: DataFrame, key: str) -> DataFrame:
    """Aggregate each route into one row that `route_minutes` can evaluate for any quantity.

    Steps on machines of equal capacity run the same number of cycles, so they are merged into one element of
    `machines`. The array size is bounded by the number of distinct capacities, regardless of route length.
    The row also includes the route's `min_capacity` and `stored_minutes`.
    """
    cycle_minutes = step_minutes(F.lit(1), time_start=F.lit(0), time_stop=F.lit(0))
    by_capacity = (
        steps.withColumn("cycle_minutes", F.when(F.col("capacity") > 0, cycle_minutes))
        .groupBy(key, "has_center", "capacity")
        .agg(
            F.expr(
                "sum(coalesce(time_start, 0) + coalesce(time_stop, 0)) AS setup_minutes"
            ),
            F.expr("sum(cycle_minutes) AS cycle_minutes"),
            F.expr("sum(duration_expected) AS duration_expected"),
            F.expr("every(cycle_minutes IS NOT NULL) AS timed"),
        )
    )
    return by_capacity.groupBy(key).agg(
        min_capacity().alias("min_capacity"),
        total_duration().alias("stored_minutes"),
        F.expr(
            "IF(every(timed) FILTER (WHERE has_center), sum(setup_minutes), NULL) AS setup_minutes"
        ),
        F.expr(
            "sort_array(collect_list(struct(capacity, cycle_minutes)) FILTER (WHERE timed)) AS machines"
        ),
    )


def build_bom_profiles(snapshot: Snapshot) -> DataFrame:
    """Build a route profile per BOM, omitting `stored_minutes` because BOMs have no stored duration."""
    steps = get_bom_steps(snapshot).withColumn("duration_expected", F.lit(0.0))
    return build_route_profiles(steps, "bom_id").drop("stored_minutes")


def route_minutes(units: Column) -> Column:
    """Return the unrounded minutes to produce `units` from a route profile, or null if they cannot be computed."""
    return F.aggregate(
        "machines",
        "setup_minutes",
        lambda acc, machine: acc
        + cycle_count(units, machine.capacity) * machine.cycle_minutes,
    )


def generate_workorders(orders: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Generate one row per order and BOM operation, with `step_no`, `has_next` and the step's `minutes`.

    `orders` must contain `bom_id`, `operations`, `qty`, `uom_units` and `product_units`.
    """
    routes = OrderedGroups(["bom_id"], snapshot.bom_operation)
    steps = routes.numbered(
        get_bom_steps(snapshot), [F.isnull("seq"), "seq", "operation_id"], "step_no"
    )
    return lookup(
        orders, steps.withColumnRenamed("name", "step_name"), "bom_id"
    ).select(
        *orders.columns,
        "operation_id",
        "step_name",
        F.col("step_no").cast("int"),
        "workcenter_id",
        F.expr("step_no < operations AS has_next"),
        minutes_for_order().alias("minutes"),
    )
