"""Reports on sewing team assignments and open sewing workload."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions import codes
from lotwise.operators.bookings import filter_by_state
from lotwise.operators.candidates import is_sewing_team, sewing_workcenters
from lotwise.primitives.tables import lookup, semi_join
from lotwise.sources.snapshot import Snapshot


def sewing_team_audit(snapshot: Snapshot) -> DataFrame:
    """Validate each product's sewing teams, returning each team's first `position` and OK or the failure reason."""
    teams = (
        snapshot.product.selectExpr(
            "product_id",
            "company_id",
            "sewing_team_ids",
            "explode(array_distinct(sewing_team_ids)) AS workcenter_id",
        )
        .where("workcenter_id IS NOT NULL")
        .withColumn(
            "position", F.expr("int(array_position(sewing_team_ids, workcenter_id))")
        )
    )
    workcenters = snapshot.workcenter.selectExpr(
        "workcenter_id", "name", "company_id AS center_company_id"
    )
    status = (
        F.when(F.isnull("name"), "UNKNOWN")
        .when(~is_sewing_team(), "NOT_SEWING")
        .when(F.expr("company_id <> center_company_id"), "OTHER_COMPANY")
        .otherwise("OK")
    )
    return lookup(teams, workcenters, "workcenter_id", "left").select(
        "product_id", "workcenter_id", "position", status.alias("status")
    )


def sewing_team_load(snapshot: Snapshot) -> DataFrame:
    """Return each sewing team with the number of product templates that reference it and its open sewing workload."""
    template_counts = (
        snapshot.product.selectExpr(
            "template_id", "explode(sewing_team_ids) AS workcenter_id"
        )
        .groupBy("workcenter_id")
        .agg(F.count_distinct("template_id").alias("templates"))
    )
    open_workorders = filter_by_state(snapshot.workorder, codes.OPEN_STEP_STATES)
    workload = (
        semi_join(
            open_workorders, snapshot.bom_operation.where("is_sewing"), "operation_id"
        )
        .groupBy("workcenter_id")
        .agg(
            F.count("*").alias("open_steps"),
            F.sum("duration_expected").alias("open_minutes"),
        )
    )
    return (
        sewing_workcenters(
            snapshot.workcenter.select("workcenter_id", "company_id", "name")
        )
        .join(template_counts, "workcenter_id", "left")
        .join(workload, "workcenter_id", "left")
        .fillna(0, ["templates", "open_steps", "open_minutes"])
    )
