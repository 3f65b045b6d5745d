"""Split existing manufacturing orders into lots and build the updated tables."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.operators import lots, records
from lotwise.operators.routing import (
    minutes_for_order,
    restrict_to_orders,
    get_order_steps,
)
from lotwise.primitives.tables import append, anti_join, lookup, semi_join
from lotwise.sources.scratch import materialize
from lotwise.sources.snapshot import Snapshot, empty_table


class OrderSplitter:
    """Split the orders whose `production_id` is in `selection` (all by default). Each stage is computed once.

    An order is either split completely or rejected and left unchanged. If `selection` has a `plan_id`, the lots
    are assigned to that plan, using the lowest ID if an order has several. Orders without one get a new plan.
    """

    def __init__(
        self,
        snapshot: Snapshot,
        selection: DataFrame | None = None,
        *,
        search_down: bool = False,
    ):
        self._snapshot = snapshot
        self._search_down = search_down
        self._asked = snapshot.production
        self._named = empty_table(
            snapshot.spark, "production_id bigint, given_plan_id bigint"
        )
        if selection is not None:
            plan_id = (
                F.col("plan_id") if "plan_id" in selection.columns else F.lit(None)
            )
            self._named = selection.groupBy("production_id").agg(
                F.min(plan_id.cast("long")).alias("given_plan_id")
            )
            self._asked = semi_join(self._asked, self._named, "production_id")

    @cached_property
    def judged(self) -> DataFrame:
        """The eligible orders with their split decision (`verdict`) and lot size."""
        eligible = restrict_to_orders(
            self._snapshot,
            lots.filter_split_eligible(self._asked, self._snapshot.company),
        )
        decisions = lots.split_verdict(
            lots.build_sizing_inputs(eligible), search_down=self._search_down
        )
        return materialize(decisions.drop("machines"))

    @cached_property
    def lots(self) -> DataFrame:
        """The lots of all split orders, with their assigned keys and one shared `plan_id` per order."""
        keyed_orders = records.reserve_keys(
            self.judged.where(lots.should_split()).join(
                self._named, "production_id", "left"
            ),
            self._snapshot,
            ["production_id"],
            production_id=F.expr("lots - 1"),
            workorder_id=F.expr("lots * operations"),
            plan_id=F.expr("int(given_plan_id IS NULL)"),
        )
        return materialize(
            records.explode_keyed_lots(
                keyed_orders.withColumn(
                    "plan_id", F.coalesce("given_plan_id", "new_plan_id")
                )
            )
        )

    def plans(self) -> DataFrame:
        """Return one new plan for each split order that has no `plan_id` in the selection."""
        return self.lots.where("lot_no = 0 AND given_plan_id IS NULL").select(
            "plan_id", "production_id"
        )

    def refused(self) -> DataFrame:
        """Return rejects for eligible orders that cannot be split. Orders without a BOM are silently skipped."""
        failed = self.judged.where(lots.split_error().isNotNull())
        return records.to_rejects(failed, "split", "production_id", "verdict", "name")

    def not_eligible(self) -> DataFrame:
        """Return rejects for selected orders that are not eligible for splitting."""
        ineligible = lots.with_split_policy(self._asked, self._snapshot.company).where(
            ~lots.is_split_eligible()
        )
        return records.to_rejects(
            ineligible, "split", "production_id", F.lit("NOT_ELIGIBLE"), "name"
        )

    def lot_list(self) -> DataFrame:
        """Return one row per lot, with the original order's `production_id` and the lot's own key as `lot_id`."""
        return self.lots.selectExpr(
            "source_id AS production_id",
            "lot_no",
            "qty",
            "product_id",
            "company_id",
            "bom_id",
            "planned_start",
            "reference",
            "split_done",
            "IF(lot_no > 0, name, NULL) AS parent_name",
            "production_id AS lot_id",
            "given_plan_id",
            "plan_id",
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the full contents of every table that the split updates or creates.

        For each resized original order, one booking per operation is transferred to the new work order, which keeps
        the old work center so that replanning can release the booking. Bookings orphaned by the split are deleted.
        """
        snapshot = self._snapshot
        originals = self.lots.where("lot_no = 0")
        stale_tables = ("workorder", "component_need", "expected_output")
        retained = snapshot.replace(
            **{
                name: anti_join(snapshot[name], originals, "production_id")
                for name in stale_tables
            }
        )
        booked_workorders = snapshot.declared("workorder").where(
            "booking_id IS NOT NULL"
        )
        replaced_workorders = semi_join(booked_workorders, originals, "production_id")
        transferred = materialize(self._passed_on(replaced_workorders, originals))
        referenced_ids = (
            append(
                *[df.select("booking_id") for df in (transferred, retained.workorder)]
            )
            .dropna()
            .distinct()
        )
        orphaned_ids = anti_join(
            replaced_workorders.select("booking_id").distinct(),
            referenced_ids,
            "booking_id",
        )

        new_records = records.build_lot_records(snapshot, self.lots) | {
            "plan": self.plans()
        }
        steps = new_records["workorder"].join(
            transferred, ["production_id", "operation_id"], "left"
        )
        new_records["workorder"] = steps.withColumns(
            {
                name: F.expr(f"IF(held IS NULL, {name}, held.{name})")
                for name in ("workcenter_id", "duration_expected")
            }
        ).drop("held")
        return {
            name: append(retained[name], df) for name, df in new_records.items()
        } | {
            "production": records.apply_split(snapshot.production, self.lots),
            "booking": anti_join(snapshot.booking, orphaned_ids, "booking_id"),
            "lot": self.lot_list(),
            "rejects": append(self.not_eligible(), self.refused()),
        }

    def _passed_on(
        self, booked_workorders: DataFrame, originals: DataFrame
    ) -> DataFrame:
        """Select one booking per original order and BOM operation, with its work center and the lot's duration there."""
        snapshot = self._snapshot
        steps = get_order_steps(
            snapshot.replace(workorder=booked_workorders, production=originals)
        )
        steps_with_bom = lookup(
            steps, originals.select("production_id", "bom_id"), "production_id"
        )
        booking_details = F.struct(
            "booking_id",
            "workcenter_id",
            minutes_for_order().alias("duration_expected"),
        )
        return (
            semi_join(
                steps_with_bom, snapshot.bom_operation, ["operation_id", "bom_id"]
            )
            .groupBy("production_id", "operation_id")
            .agg(
                F.min("booking_id").alias("booking_id"),
                F.min(booking_details).alias("held"),
            )
        )
