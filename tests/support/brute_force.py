"""Brute-force reference implementations of the queries that cannot be expressed in SQL."""

import math
from collections import defaultdict
from datetime import datetime, timedelta
from functools import cache
from itertools import pairwise
from operator import itemgetter

from tests.support.comparing import Database

AS_OF = datetime(2024, 7, 1)
UNSTARTED = ("pending", "waiting", "ready")
RELEASED = ("confirmed", "progress")
_NO_SLOT = dict.fromkeys(("workcenter_id", "minutes", "date_from", "date_to"))


def group_rows_by(rows: list[dict], key: str) -> dict[object, list[dict]]:
    """Group rows by the `key` column, preserving their order."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def find_slot(shifts: list[tuple], bookings: list[tuple], start, duration):
    """Find the earliest slot with `duration` of shift time from `start`, retrying after each conflicting booking."""
    while True:
        slot_start, cursor, remaining = None, start, duration
        for shift_from, shift_to in shifts:
            if shift_to > cursor:
                cursor = max(cursor, shift_from)
                slot_start = cursor if slot_start is None else slot_start
                if shift_to - cursor >= remaining:
                    break
                remaining = remaining - (shift_to - cursor)
                cursor = shift_to
        else:
            return None
        slot_end = cursor + remaining
        conflict_ends = [
            end
            for begin, end in bookings
            if begin < end
            and end > slot_start
            and (begin < slot_end or begin <= slot_start)
        ]
        if not conflict_ends:
            return slot_start, slot_end
        start = min(conflict_ends)


class ReferenceScheduler:
    """In-memory scheduler that holds every plant's calendars and plans one order at a time."""

    def __init__(self, database: Database):
        self.shifts = {
            workcenter["workcenter_id"]: sorted(
                (shift["date_from"], shift["date_to"])
                for shift in workcenter["shifts"] or ()
                if shift
                and shift["date_from"]
                and shift["date_to"]
                and shift["date_from"] < shift["date_to"]
            )
            for workcenter in database.rows("FROM workcenter")
        }
        self.stored = {row["booking_id"]: row for row in database.rows("FROM booking")}
        self.bookings = defaultdict(dict)
        for booking_id, row in self.stored.items():
            self.bookings[row["workcenter_id"]][booking_id] = (
                row["date_from"],
                row["date_to"],
            )

    def plan(
        self, start: datetime, steps: list[dict], *, release=(), keep=True
    ) -> tuple[list[dict], int | None]:
        """Book each step on one of its `options`. Return the slots and the index of the failed step, if any."""
        staged_bookings = {}

        def get_calendar(workcenter_id):
            return staged_bookings.setdefault(
                workcenter_id, dict(self.bookings[workcenter_id])
            )

        for booking_id in release:
            if booking_id in self.stored:
                get_calendar(self.stored[booking_id]["workcenter_id"]).pop(
                    booking_id, None
                )
        cursor, slots = max(start, AS_OF), []
        for index, step in enumerate(steps):
            candidates = []
            for workcenter_id, minutes in step["options"]:
                if minutes is not None:
                    duration = timedelta(
                        microseconds=min(
                            max(math.floor(minutes * 60e6 + 0.5), 0), 10**17
                        )
                    )
                    if slot := find_slot(
                        self.shifts[workcenter_id],
                        list(get_calendar(workcenter_id).values()),
                        cursor,
                        duration,
                    ):
                        candidates.append(
                            dict(zip(_NO_SLOT, (workcenter_id, minutes, *slot)))
                        )
            if not candidates:
                return [_NO_SLOT] * len(steps), index
            slots.append(
                best := min(candidates, key=lambda candidate: candidate["date_to"])
            )
            get_calendar(best["workcenter_id"])[object()] = (
                best["date_from"],
                best["date_to"],
            )
            cursor = best["date_to"] if step["has_next"] else cursor
        if keep:
            self.bookings.update(staged_bookings)
        return slots, None


def allocate_capacity(
    database: Database, *, states=RELEASED, replan=False, alone=False, turn=None
) -> list[dict]:
    """Schedule all orders in `states`. `turn` is the sort key for orders and defaults to their planned start."""
    scheduler = ReferenceScheduler(database)
    candidates = sorted(
        database.stated("candidate_workcenters"), key=lambda row: row["candidate_no"]
    )
    options = group_rows_by(candidates, "workorder_id")
    routes = group_rows_by(
        database.rows("FROM workorder ORDER BY seq, workorder_id"), "production_id"
    )
    orders = [
        order for order in database.rows("FROM production") if order["state"] in states
    ]
    rows = []
    for order in sorted(
        orders,
        key=turn or (lambda order: (order["planned_start"], order["production_id"])),
    ):
        steps = [
            step
            | {
                "options": [
                    (row["workcenter_id"], row["minutes"])
                    for row in options[step["workorder_id"]]
                ]
            }
            for step in routes[order["production_id"]]
            if (
                step["state"] in UNSTARTED
                if replan
                else step["booking_id"] not in scheduler.stored
            )
        ]
        booking_ids = [step["booking_id"] for step in steps]
        slots, failed_index = scheduler.plan(
            order["planned_start"], steps, release=booking_ids, keep=not alone
        )
        status = "PLANNED" if failed_index is None else "NO_SLOT"
        for index, (step, slot) in enumerate(zip(steps, slots)):
            keys = {
                "workorder_id": step["workorder_id"],
                "production_id": order["production_id"],
            }
            rows.append(
                {**keys, "status": status, **slot, "is_stuck": index == failed_index}
            )
    return rows


def _drop_columns(rows: list[dict], *columns: str) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def plan_workorders(database: Database) -> list[dict]:
    return _drop_columns(allocate_capacity(database), "is_stuck")


def replan_workorders(database: Database) -> list[dict]:
    return _drop_columns(allocate_capacity(database, replan=True), "is_stuck")


def stream_plan_productions(database: Database) -> list[dict]:
    return _drop_columns(
        [row for row in plan_workorders(database) if row["status"] == "PLANNED"],
        "status",
        "minutes",
    )


def plan_routes(database: Database) -> list[dict]:
    return allocate_capacity(database, states=("draft", *RELEASED), alone=True)


def book_slots(database: Database) -> list[dict]:
    existing_bookings = database.rows("FROM booking")
    steps = database.rows("FROM workorder")
    max_booking_id = max(
        (
            row["booking_id"]
            for row in existing_bookings + steps
            if row["booking_id"] is not None
        ),
        default=0,
    )
    step_names = {step["workorder_id"]: step["name"] for step in steps}
    planned_steps = sorted(
        stream_plan_productions(database), key=lambda row: row["workorder_id"]
    )
    return existing_bookings + [
        {"booking_id": booking_id}
        | {name: row[name] for name in ("workcenter_id", "date_from", "date_to")}
        | {
            "name": step_names[row["workorder_id"]],
            "time_type": "other",
            "created_at": AS_OF,
        }
        for booking_id, row in enumerate(planned_steps, max_booking_id + 1)
    ]


def get_scheduled_routes(database: Database) -> dict[int, list[dict]]:
    steps = sorted(
        database.stated("dated_steps"),
        key=lambda step: (step["seq"], step["workorder_id"]),
    )
    return group_rows_by(steps, "production_id")


def promise_dates(database: Database) -> list[dict]:
    quoted_steps = {row["workorder_id"]: row for row in plan_routes(database)}
    routes, rows = get_scheduled_routes(database), []
    for order in database.rows(
        "FROM production WHERE state IN ('draft', 'confirmed', 'progress')"
    ):
        if steps := [
            quoted_steps.get(step["workorder_id"], step)
            for step in routes[order["production_id"]]
        ]:
            is_planned = all(step.get("status") != "NO_SLOT" for step in steps)
            finish = steps[-1]["date_to"] if is_planned else None
            rows.append(
                {
                    "production_id": order["production_id"],
                    "status": "PLANNED" if is_planned else "NO_SLOT",
                    "steps_to_plan": sum("status" in step for step in steps),
                    "promised_start": steps[0]["date_from"] if is_planned else None,
                    "promised_finish": finish,
                    "late": (
                        finish > order["deadline"]
                        if finish and order["deadline"]
                        else None
                    ),
                }
            )
    return rows


def replan_impact(database: Database) -> list[dict]:
    replanned = {
        row["workorder_id"]: row
        for row in replan_workorders(database)
        if row["status"] == "PLANNED"
    }
    rows = []
    for production_id, steps in get_scheduled_routes(database).items():
        if pairs := [
            (step, replanned[step["workorder_id"]])
            for step in steps
            if step["workorder_id"] in replanned
        ]:
            old_finish = steps[-1]["date_to"]
            new_finish = replanned.get(steps[-1]["workorder_id"], steps[-1])["date_to"]
            rows.append(
                {
                    "production_id": production_id,
                    "steps": len(pairs),
                    "moved_steps": sum(
                        before["workcenter_id"] != after["workcenter_id"]
                        for before, after in pairs
                    ),
                    "old_finish": old_finish,
                    "new_finish": new_finish,
                    "shift_minutes": (
                        (new_finish - old_finish) / timedelta(minutes=1)
                        if old_finish and new_finish
                        else None
                    ),
                }
            )
    return rows


def orders_to_schedule(database: Database) -> list[dict]:
    scheduler = ReferenceScheduler(database)
    workcenters = {
        row["workcenter_id"]: row
        for row in database.rows("SELECT * EXCLUDE (shifts) FROM workcenter")
    }
    teams_by_product = {
        row["product_id"]: row["sewing_team_ids"]
        for row in database.rows("FROM product")
    }
    routes = group_rows_by(
        database.rows("FROM bom_operation ORDER BY seq NULLS LAST, operation_id"),
        "bom_id",
    )

    def compute_minutes(qty, operation, workcenter):
        capacity = workcenter["capacity"] or 0
        efficiency = workcenter["time_efficiency"] or 0
        cycle_time = operation["time_cycle"] or 0
        if capacity <= 0 or efficiency <= 0 or cycle_time < 0:
            return None
        setup_time = (workcenter["time_start"] or 0) + (workcenter["time_stop"] or 0)
        return (
            setup_time
            + math.ceil(round(qty / capacity, 9)) * cycle_time * 100 / efficiency
        )

    def get_options(order, operation):
        default_id = operation["workcenter_id"]
        sewing_teams = (
            teams_by_product[order["product_id"]] if operation["is_sewing"] else None
        )
        candidate_ids = sewing_teams or [
            default_id,
            *(workcenters.get(default_id, {}).get("alt_ids") or ()),
        ]
        return [
            (key, compute_minutes(order["qty"], operation, workcenters[key]))
            for key in candidate_ids
            if key in workcenters
            and order["company_id"] is not None
            and workcenters[key]["company_id"] == order["company_id"]
        ]

    rows = []
    key_columns = ("batch_id", "line_no", "lot_no")
    for order in sorted(
        database.stated("merge_orders"), key=itemgetter("planned_start", *key_columns)
    ):
        steps = [
            {"options": get_options(order, operation), "has_next": True}
            for operation in routes[order["bom_id"]]
        ]
        slots, failed_index = scheduler.plan(order["planned_start"], steps)
        rows.append(
            {name: order[name] for name in (*key_columns, "product_id", "qty")}
            | {
                "status": (
                    "NO_STEPS"
                    if not steps
                    else "PLANNED" if failed_index is None else "NO_SLOT"
                ),
                "date_from": slots[0]["date_from"] if slots else None,
                "date_to": slots[-1]["date_to"] if slots else None,
            }
        )
    return rows


def sales_order_ready_dates(database: Database) -> list[dict]:
    lot_key = itemgetter("batch_id", "line_no", "lot_no")
    lots = {lot_key(lot): lot for lot in orders_to_schedule(database)}
    demands, pegs = (
        group_rows_by(database.stated(name), "order_id")
        for name in ("order_needs", "peg_orders_to_lots")
    )
    commitment_dates = {
        order["order_id"]: order["commitment_date"]
        for order in database.rows("FROM sale_order")
    }
    rows = []
    for order in database.stated("mark_merged"):
        if order["batch_id"] is None:
            continue
        order_id = order["order_id"]
        pegged_lots, pegs_by_product = [
            lots[lot_key(peg)] for peg in pegs[order_id]
        ], group_rows_by(pegs[order_id], "product_id")
        shortages = [
            demand["qty"]
            - sum(peg["qty"] for peg in pegs_by_product[demand["product_id"]])
            for demand in demands[order_id]
        ]
        status_flags = {
            "NO_DEMAND": not shortages,
            "SHORT": max(shortages, default=0) > 0.001,
            **{
                status: any(lot["status"] == status for lot in pegged_lots)
                for status in ("NO_SLOT", "NO_STEPS")
            },
        }
        status = next(filter(status_flags.get, status_flags), "PLANNED")
        scheduled_lots = pegged_lots if status == "PLANNED" else []
        last_lot = max(
            scheduled_lots,
            key=lambda lot: (lot["date_to"], -lot["product_id"]),
            default={},
        )
        rows.append(
            {
                "order_id": order_id,
                "batch_id": order["batch_id"],
                "status": status,
                "lots": len(pegged_lots),
            }
            | {
                "ready_at": last_lot.get("date_to"),
                "last_product_id": last_lot.get("product_id"),
            }
            | {
                "late": (
                    last_lot["date_to"] > commitment_dates[order_id]
                    if last_lot and commitment_dates[order_id]
                    else None
                )
            }
        )
    return rows


def subassembly_orders(database: Database) -> list[dict]:
    cyclic_product_ids = {row["product_id"] for row in database.stated("bom_cycles")}
    links = [
        link
        for link in database.stated("bom_links")
        if link["product_id"] not in cyclic_product_ids
    ]
    parent_links = group_rows_by(links, "component_id")
    direct_demand = group_rows_by(
        database.stated("material_requirements"), "component_id"
    )
    to_close_ids = {
        order["production_id"]
        for order in database.rows("FROM production WHERE state = 'to_close'")
    }
    expected_output = [
        row
        for row in database.stated("finished_output")
        if row["production_id"] not in to_close_ids
    ]
    supply_by_product = group_rows_by(expected_output, "product_id")
    bom_ids = {
        bom["product_id"]: bom["bom_id"] for bom in database.stated("preferred_boms")
    }

    @cache
    def compute_net_requirement(product_id: int) -> dict:
        dependent_demand = sum(
            compute_net_requirement(link["product_id"])["make_qty"] * link["weight"]
            for link in parent_links[product_id]
        )
        gross_qty = dependent_demand + sum(
            row["qty"] for row in direct_demand[product_id]
        )
        supply_qty = float(
            sum(row["remaining_qty"] for row in supply_by_product[product_id])
        )
        make_qty = gross_qty - supply_qty if gross_qty - supply_qty >= 1e-6 else 0
        return {
            "product_id": product_id,
            "bom_id": bom_ids[product_id],
            "gross_qty": gross_qty,
            "supply_qty": supply_qty,
            "make_qty": make_qty,
        }

    return [
        row
        for row in map(compute_net_requirement, group_rows_by(links, "product_id"))
        if row["make_qty"]
    ]


def merge_in_request_order(database: Database) -> list[dict]:
    orders_by_batch, batch_by_order, rows = (
        group_rows_by(database.stated("picked_orders"), "batch_id"),
        {},
        [],
    )
    for batch in database.rows(
        "SELECT batch_id FROM merge_batch ORDER BY requested_at, batch_id"
    ):
        orders = orders_by_batch[batch["batch_id"]]
        blocking_batch_ids = [
            batch_by_order[order["order_id"]]
            for order in orders
            if order["order_id"] in batch_by_order
        ]
        if any(order["state"] != "sale" for order in orders):
            outcome = "UNCONFIRMED"
        elif blocking_batch_ids or any(order["merged"] for order in orders):
            outcome = "ALREADY_MERGED"
        else:
            outcome = "ACCEPTED"
            batch_by_order |= {order["order_id"]: batch["batch_id"] for order in orders}
        rows.append(
            batch
            | {"outcome": outcome, "blocked_by": min(blocking_batch_ids, default=None)}
        )
    return rows


def stream_merge_requests(database: Database) -> list[dict]:
    accepted_batch_ids = {
        row["batch_id"]
        for row in merge_in_request_order(database)
        if row["outcome"] == "ACCEPTED"
    }
    selections = database.stated("picked_orders")
    batch_by_order = {
        row["order_id"]: row["batch_id"]
        for row in selections
        if row["batch_id"] in accepted_batch_ids
    }
    totals = defaultdict(float)
    for line in database.stated("goods_lines"):
        if line["order_id"] in batch_by_order:
            totals[batch_by_order[line["order_id"]], line["product_id"]] += line["qty"]
    return [
        {"batch_id": batch_id, "product_id": product_id, "qty": qty}
        for (batch_id, product_id), qty in totals.items()
    ]


def delay_propagation(database: Database) -> list[dict]:
    booked_steps = [
        step for step in database.stated("dated_steps") if step["date_from"]
    ]
    steps = [step for step in booked_steps if step["state"] in (*UNSTARTED, "progress")]
    routes = group_rows_by(
        sorted(steps, key=lambda step: (step["seq"], step["workorder_id"])),
        "production_id",
    )
    queues = group_rows_by(
        sorted(steps, key=lambda step: (step["date_from"], step["workorder_id"])),
        "booked_center",
    )
    edges = [
        pair
        for route in routes.values()
        for pair in pairwise(route)
        if pair[0]["has_next"]
    ]
    edges += [
        pair
        for workcenter_id, queue in queues.items()
        if workcenter_id is not None
        for pair in pairwise(queue)
    ]
    at_risk_successors = defaultdict(list)
    for predecessor, successor in edges:
        if successor["date_from"] - predecessor["date_to"] < timedelta(minutes=60):
            at_risk_successors[predecessor["workorder_id"]].append(
                successor["workorder_id"]
            )
    frontier = {
        step["workorder_id"]: step["workorder_id"]
        for step in steps
        if step["date_to"] < AS_OF
        or (step["date_from"] < AS_OF and step["state"] != "progress")
    }
    visited, hops = {}, 0
    while frontier:
        visited |= {
            key: {"workorder_id": key, "hops": hops, "source_id": source}
            for key, source in frontier.items()
        }
        candidates = [
            (target, source)
            for key, source in frontier.items()
            for target in at_risk_successors[key]
        ]
        frontier = {
            target: source
            for target, source in sorted(candidates, reverse=True)
            if target not in visited
        }
        hops += 1
    return list(visited.values())
