"""Search for an order sequence that misses fewer deadlines than scheduling by requested start.

Each candidate sequence is a scenario. All scenarios of all pools are scheduled in parallel, using the same
rules as a real plan. The first pass evaluates dispatching rules. Later passes take each pool's best sequence and
move orders that still miss their deadline forward by varying amounts (squeaky-wheel optimization, Joslin and
Clements, 1999). The incumbent is always a candidate, so the result is never worse than the baseline.

A pool is a connected component of work centers linked by orders, so pools are independent of each other.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.time import minutes_between, timestamp_lit
from lotwise.operators.allocation import (
    calendar_rows,
    connected_pools,
    option_rows,
    run_turns,
)
from lotwise.operators.bookings import steps_to_plan, with_booking_dates
from lotwise.operators.route_search import plan_routes
from lotwise.operators.slots import build_slot_requests
from lotwise.primitives.ordered import OrderedGroups
from lotwise.primitives.tables import append, lookup, semi_join
from lotwise.session import run_concurrently
from lotwise.sources.scratch import materialize
from lotwise.sources.snapshot import Snapshot

_MINUTES_PER_DAY = 1440
# The `turn` sort key is measured in days from `as_of`. This offset sorts an order after all others.
_LOW_PRIORITY_OFFSET = 1e7

_REQUESTED_START_RULE = "start_day"
# With one shift five days a week, 24 hours of work take about four calendar days.
_LATEST_START = "due_day - 4 * work_days"
# Sort `savable` orders by requested start, deadline or slack. The rest go last or are deferred by two weeks.
_DISPATCHING_RULES = (
    f"start_day + IF(savable, 0, {_LOW_PRIORITY_OFFSET})",
    f"IF(savable, due_day, start_day + {_LOW_PRIORITY_OFFSET})",
    f"IF(savable, {_LATEST_START}, start_day + {_LOW_PRIORITY_OFFSET})",
    f"IF(savable, {_LATEST_START}, start_day + 14)",
)
_REPAIR_RULES = tuple(
    f"turn - IF(missed AND savable, {days}, 0)" for days in (2, 7, 30)
)


def improve_plan_order(
    snapshot: Snapshot, orders: DataFrame, as_of: datetime, *, repairs: int = 1
) -> DataFrame:
    """Rank orders with work to plan within each plant (`turn`), and return their baseline and optimized outcomes.

    An order with a deadline is `missed` if its last step ends after the deadline or no slot is available, and
    `savable` if it would be on time when scheduled in isolation. A scenario replaces the incumbent only if it has
    fewer misses and does not increase the number of unplanned orders. `repairs` is the number of repair passes.
    """
    pools = connected_pools(
        materialize(
            build_slot_requests(
                steps_to_plan(snapshot, orders), orders, snapshot, as_of
            )
        )
    )
    calendars, options, isolated_plans = run_concurrently(
        snapshot.spark,
        lambda: materialize(calendar_rows(snapshot, pools.centers, as_of)),
        lambda: materialize(option_rows(pools.requests).drop("turn")),
        lambda: plan_routes(snapshot, orders, as_of),
    )

    def evaluate_rules(incumbent: DataFrame, rules: Sequence[str]) -> DataFrame:
        trials = incumbent.selectExpr(
            "*", f"posexplode(array({', '.join(rules)})) AS (scenario, trial_turn)"
        )
        trials = trials.withColumn("turn", F.col("trial_turn")).drop("trial_turn")
        scheduler_input = append(
            calendars.withColumn(
                "scenario", F.expr(f"explode(sequence(0, {len(rules) - 1}))")
            ),
            lookup(
                options,
                trials.select("production_id", "scenario", "turn"),
                "production_id",
            ),
        )
        return _add_trial_outcomes(trials, run_turns(scheduler_input))

    order_attrs = materialize(_get_order_attributes(snapshot, orders, options, as_of))
    # Flag orders that miss their deadline even in isolation, so they can be deprioritized instead of delaying others.
    feasibility = _add_trial_outcomes(
        *[df.withColumn("scenario", F.lit(0)) for df in (order_attrs, isolated_plans)]
    ).selectExpr("production_id", "deadline IS NOT NULL AND NOT missed AS savable")
    baseline = (
        evaluate_rules(order_attrs, [_REQUESTED_START_RULE])
        .drop("scenario")
        .join(feasibility, "production_id")
    )
    best = materialize(
        baseline.withColumns(
            {"baseline_finish": F.col("finish"), "baseline_missed": F.col("missed")}
        )
    )
    for rules in (_DISPATCHING_RULES, *[_REPAIR_RULES] * repairs):
        best = _select_best_scenarios(
            materialize(
                append(
                    best.withColumn("scenario", F.lit(-1)), evaluate_rules(best, rules)
                )
            )
        )
    return (
        OrderedGroups(["company_id"], order_attrs)
        .numbered(best, ["turn", "production_id"], "place")
        .selectExpr(
            "company_id",
            "production_id",
            "place AS turn",
            "deadline",
            "savable",
            "baseline_finish",
            "finish",
            "baseline_missed",
            "missed",
        )
    )


def _get_order_attributes(
    snapshot: Snapshot, orders: DataFrame, options: DataFrame, as_of: datetime
) -> DataFrame:
    min_durations = options.groupBy("pool", "production_id", "record_id").agg(
        F.min("minutes").alias("minutes")
    )
    workload = min_durations.groupBy("pool", "production_id").agg(
        F.expr(f"coalesce(sum(minutes), 0) / {_MINUTES_PER_DAY} AS work_days")
    )
    last_steps = (
        with_booking_dates(
            semi_join(snapshot.declared("workorder"), orders, "production_id"),
            snapshot.booking,
        )
        .groupBy("production_id")
        .agg(F.expr("max(struct(seq, workorder_id, date_to)) AS last_step"))
    )
    dates = orders.select(
        "production_id",
        "company_id",
        "deadline",
        (
            minutes_between(timestamp_lit(as_of), "planned_start") / _MINUTES_PER_DAY
        ).alias("start_day"),
        (minutes_between(timestamp_lit(as_of), "deadline") / _MINUTES_PER_DAY).alias(
            "due_day"
        ),
    )
    return workload.join(dates, "production_id").join(last_steps, "production_id")


def _add_trial_outcomes(trials: DataFrame, planned_steps: DataFrame) -> DataFrame:
    last_step_ids = trials.selectExpr(
        "production_id", "scenario", "last_step.workorder_id AS last_id"
    )
    outcomes = (
        lookup(planned_steps, last_step_ids, ["production_id", "scenario"])
        .groupBy("production_id", "scenario")
        .agg(
            F.expr("any(is_stuck) AS stuck"),
            F.expr("max(IF(workorder_id = last_id, date_to, NULL)) AS booked_to"),
        )
    )
    return (
        trials.join(outcomes, ["production_id", "scenario"])
        .withColumn(
            "finish", F.expr("IF(stuck, NULL, coalesce(booked_to, last_step.date_to))")
        )
        .withColumn(
            "missed", F.expr("deadline IS NOT NULL AND (stuck OR finish > deadline)")
        )
        .drop("stuck", "booked_to")
    )


def _select_best_scenarios(trials: DataFrame) -> DataFrame:
    """Return the rows of each pool's best scenario. Scenario -1 is the incumbent."""
    scores = trials.groupBy("pool", "scenario").agg(
        F.expr("count_if(missed) AS misses"),
        F.expr("count_if(finish IS NULL) AS unplanned"),
    )
    max_unplanned = F.max(F.expr("IF(scenario = -1, unplanned, NULL)")).over(
        Window.partitionBy("pool")
    )
    best_scenarios = (
        scores.withColumn("allowed", max_unplanned)
        .where("unplanned <= allowed")
        .groupBy("pool")
        .agg(F.expr("min(struct(misses, scenario)).scenario AS scenario"))
    )
    return semi_join(trials, best_scenarios, ["pool", "scenario"]).drop("scenario")
