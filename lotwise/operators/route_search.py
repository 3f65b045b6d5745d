"""Schedule each order's full route against the stored bookings, independently of other orders.

A step starts when the previous one ends, so an order's steps are folded in route order using column expressions.
The fold reads only the next few weeks of each candidate's calendar. A slot that finishes within this horizon is
final, because any other candidate would finish later. Only orders that must wait longer go through another pass,
with a lookahead several times as long. Timestamps are microseconds since the Unix epoch.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.columns import with_pushdown_barrier, let
from lotwise.functions.time import MICROS_PER_MINUTE, from_micros, to_micros
from lotwise.operators.bookings import steps_to_plan
from lotwise.operators.calendars import Calendars
from lotwise.operators.slots import build_slot_requests, build_weekly_summaries
from lotwise.primitives.tables import append, lookup
from lotwise.session import run_concurrently, get_shuffle_partitions
from lotwise.sources.scratch import materialize, materialize_counted
from lotwise.sources.snapshot import Snapshot

# These limit the size of each order's row during a pass. They do not affect the results.
_STEPS_PER_PASS = 64
_FIRST_REACH = 8 * 24 * 60 * MICROS_PER_MINUTE
_REACH_GROWTH = 8

_INITIAL_ROUTE_SQL = f"""named_struct(
    'cursor', min(not_before), 'reach', {_FIRST_REACH}L, 'done', 0, 'stuck_id', bigint(NULL), 'halted', false,
    'held', CAST(array() AS array<struct<opens: bigint, closes: bigint, workcenter_id: bigint, finish: bigint>>),
    'slots', CAST(array() AS array<struct<
        workorder_id: bigint, workcenter_id: bigint, minutes: double, start: bigint, finish: bigint>>))"""


def plan_routes(snapshot: Snapshot, orders: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows `allocate_capacity` would if each order considered only stored bookings and its own new slots.

    The slots of different orders may overlap, so they are quotes and must not be booked.
    """
    requests, pages, fold_expr = run_concurrently(
        snapshot.spark,
        lambda: materialize(_build_numbered_requests(snapshot, orders, as_of)),
        lambda: materialize(
            Calendars(
                snapshot.workcenter, snapshot.booking, since=as_of
            ).free_time_pages()
        ),
        lambda: F.aggregate("next_steps", "route", _advance_route),
    )
    pending = requests.groupBy("production_id").agg(
        F.max("step").alias("steps"), F.expr(_INITIAL_ROUTE_SQL).alias("route")
    )
    is_unfinished = "route.done < steps AND route.stuck_id IS NULL"
    pass_results = []
    while True:
        pending = pending.withColumn("horizon", F.expr("route.cursor + route.reach"))
        pass_input = _with_next_steps(pending, requests, pages).join(
            pending, "production_id"
        )
        pass_result, unfinished_count = materialize_counted(
            pass_input.select("production_id", "steps", fold_expr.alias("route")),
            is_unfinished,
        )
        pass_results.append(pass_result)
        if not unfinished_count:
            return _to_allocation(requests, append(*pass_results))
        pending = pass_result.where(is_unfinished).withColumn(
            "route", _resume_route(F.col("route"))
        )


def _build_numbered_requests(
    snapshot: Snapshot, orders: DataFrame, as_of: datetime
) -> DataFrame:
    route_window = Window.partitionBy("production_id").orderBy("seq", "workorder_id")
    return build_slot_requests(
        steps_to_plan(snapshot, orders), orders, snapshot, as_of
    ).select(
        *(
            "production_id",
            "workorder_id",
            "has_next",
            "preference",
            "workcenter_id",
            "minutes",
            "need",
        ),
        to_micros("not_before").alias("not_before"),
        F.dense_rank().over(route_window).alias("step"),
    )


def _with_next_steps(
    pending: DataFrame, requests: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return each pending order's `next_steps`, with each option's candidate free intervals up to the horizon.

    A step's `unseen` counts its options with pages beyond the horizon. A calendar with no interval long enough
    for the work contributes no pages.
    """
    partition_args = (get_shuffle_partitions(pending.sparkSession), "production_id")
    progress = pending.select("production_id", "route.done", "route.cursor", "horizon")

    def week_to_micros(week: Column) -> Column:
        week_start = to_micros(week.page.cast("timestamp_ntz"))
        return _update_struct_fields(
            week, begins=week_start, until=to_micros(week.until)
        )

    def interval_to_micros(interval: Column) -> Column:
        return interval.withField("start", to_micros(interval.date_from)).dropFields(
            "date_from", "date_to"
        )

    summaries = build_weekly_summaries(pages).withColumn(
        "weeks", F.transform("weeks", week_to_micros)
    )
    free_intervals = pages.withColumn(
        "stretches", F.transform("stretches", interval_to_micros)
    )
    first_fitting_week_sql = "get(filter(weeks, week -> week.until > cursor AND week.room >= room), 0).begins"
    candidate_pages_sql = "filter(weeks, week -> week.begins >= first_roomy AND week.begins < horizon).page"
    request_pages = (
        lookup(requests, progress, "production_id")
        .where(f"step - done BETWEEN 1 AND {_STEPS_PER_PASS}")
        .repartition(*partition_args)
        # Zero-duration work still requires one free microsecond.
        .withColumn("room", F.when(F.isnotnull("need"), F.greatest("need", F.lit(1))))
        .transform(lookup, summaries, "workcenter_id", "left")
        .withColumn(
            "first_roomy", with_pushdown_barrier(F.expr(first_fitting_week_sql))
        )
        .withColumn(
            "unseen",
            F.expr(
                "first_roomy IS NOT NULL AND try_element_at(weeks, -1).begins >= horizon"
            ),
        )
        .withColumn("page", F.explode_outer(F.expr(candidate_pages_sql)))
        .transform(lookup, free_intervals, ["workcenter_id", "page"], "left")
    )
    step_cols = ["step", "workorder_id", "has_next"]
    option_cols = ["preference", "workcenter_id", "minutes", "need", "room"]
    return (
        request_pages.repartition(*partition_args)
        .groupBy("production_id", *step_cols, *option_cols, "unseen")
        .agg(F.flatten(F.collect_list("stretches")).alias("stretches"))
        .groupBy("production_id", *step_cols)
        .agg(
            F.collect_list(F.struct(*option_cols, "stretches")).alias("options"),
            F.count_if("unseen").alias("unseen"),
        )
        .groupBy("production_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(*step_cols, "options", "unseen"))
            ).alias("next_steps")
        )
    )


def _advance_route(route: Column, step: Column) -> Column:
    """Advance the route by one step, or set `halted` if the step has no slot or later pages may hold a better one."""

    def assign_slot(best_slot: Column) -> Column:
        cursor = F.when(step.has_next, best_slot.finish).otherwise(route.cursor)
        new_span = F.struct(
            *[
                best_slot[name].alias(name)
                for name in ("opens", "closes", "workcenter_id", "finish")
            ]
        )
        slot_fields = [
            best_slot[name].alias(name)
            for name in ("workcenter_id", "minutes", "start", "finish")
        ]
        # An order can conflict with its own slot only until the cursor moves past that slot.
        held_spans = F.filter(
            F.array_append(route.held, new_span),
            lambda span: (span.opens < span.closes) & (span.finish > cursor),
        )
        slots = F.array_append(
            route.slots, F.struct(step.workorder_id.alias("workorder_id"), *slot_fields)
        )
        return _update_struct_fields(
            route,
            cursor=cursor,
            done=route.done + 1,
            held=F.sort_array(held_spans),
            slots=slots,
        )

    def next_state(best_slot: Column) -> Column:
        all_pages_searched = step.unseen == 0
        halted = F.lit(True)
        return (
            F.when(
                (best_slot.finish < F.col("horizon"))
                | (all_pages_searched & best_slot.isNotNull()),
                assign_slot(best_slot),
            )
            .when(
                all_pages_searched,
                _update_struct_fields(route, halted=halted, stuck_id=step.workorder_id),
            )
            .otherwise(
                _update_struct_fields(
                    route, halted=halted, reach=route.reach * _REACH_GROWTH
                )
            )
        )

    candidate_slots = F.transform(
        step.options, lambda option: _earliest_candidate_slot(option, route)
    )
    return F.when(route.halted, route).otherwise(
        let(F.array_min(candidate_slots), next_state)
    )


def _earliest_candidate_slot(option: Column, route: Column) -> Column:
    """Return a candidate's earliest slot as a struct that sorts by `finish` and preference, or null if none fits."""

    def skip_overlap(clock: Column, span: Column) -> Column:
        overlaps = (
            (span.workcenter_id == option.workcenter_id)
            & (clock < span.closes)
            & (span.opens < clock + option.room)
        )
        return F.when(overlaps, span.closes).otherwise(clock)

    def find_earliest_start(interval: Column) -> Column:
        latest = interval.closes - option.room
        earliest = F.aggregate(
            route.held,
            interval.clock + F.greatest(route.cursor - interval.start, F.lit(0)),
            skip_overlap,
        )
        may_fit = (interval.clock <= latest) & (
            interval.start + interval.length > route.cursor
        )
        return F.when(
            may_fit, let(earliest, lambda clock: F.when(clock <= latest, clock))
        )

    def to_epoch_micros(clock: Column) -> Column:
        def resolve_in_interval(interval: Column) -> Column:
            offset = clock - interval.clock
            return F.when(
                (offset >= 0) & (offset < interval.length), interval.start + offset
            )

        return F.array_max(F.transform(option.stretches, resolve_in_interval))

    def build_slot(start_clock: Column) -> Column:
        def to_struct(finish: Column) -> Column:
            fields = {
                "finish": finish,
                "preference": option.preference,
                "start": to_epoch_micros(start_clock),
                "opens": start_clock,
            }
            fields |= {
                "closes": start_clock + option.need,
                "workcenter_id": option.workcenter_id,
                "minutes": option.minutes,
            }
            return F.when(
                finish.isNotNull(),
                F.struct(*[value.alias(name) for name, value in fields.items()]),
            )

        # Derive the finish time from the last microsecond worked, otherwise it could roll over to the next shift.
        return let(
            to_epoch_micros(start_clock + option.room - 1)
            + option.need
            - option.room
            + 1,
            to_struct,
        )

    return let(
        F.array_min(F.transform(option.stretches, find_earliest_start)), build_slot
    )


def _update_struct_fields(struct: Column, **fields: Column) -> Column:
    for name, value in fields.items():
        struct = struct.withField(name, value)
    return struct


def _resume_route(route: Column) -> Column:
    """Clear `halted` and the saved slots for the next pass. The lookahead keeps growing only without progress."""
    lookahead = F.when(
        F.size(route.slots) > 0,
        F.least(route.reach, F.lit(_FIRST_REACH * _REACH_GROWTH)),
    )
    return _update_struct_fields(
        route,
        halted=F.lit(False),
        reach=lookahead.otherwise(route.reach),
        slots=F.slice(route.slots, 1, 0),
    )


def _to_allocation(requests: DataFrame, pass_results: DataFrame) -> DataFrame:
    blocked_orders = pass_results.select("production_id", "route.stuck_id").where(
        "stuck_id IS NOT NULL"
    )
    planned_steps = pass_results.join(
        blocked_orders, "production_id", "left_anti"
    ).selectExpr("production_id", "inline(route.slots)")
    failed_steps = (
        lookup(requests, blocked_orders, "production_id")
        .select("workorder_id", "production_id", "stuck_id")
        .distinct()
    )
    return append(
        planned_steps.select(
            *(
                "workorder_id",
                "production_id",
                F.lit("PLANNED").alias("status"),
                "workcenter_id",
                "minutes",
            ),
            from_micros("start").alias("date_from"),
            from_micros("finish").alias("date_to"),
            F.lit(False).alias("is_stuck"),
        ),
        failed_steps.selectExpr(
            "workorder_id",
            "production_id",
            "'NO_SLOT' status",
            "workorder_id = stuck_id AS is_stuck",
        ),
    )
