"""Tests for slot search and planning against hand-computed results. Times are hours since Monday 00:00."""

import random

import pytest
from hypothesis import strategies as st

from lotwise.operators import calendars, sequencing
from lotwise.operators.calendars import Calendars
from lotwise.queries import planning, shop_floor
from lotwise.session import ROWS_PER_TASK_KEY, SHUFFLE_PARTITIONS_KEY
from lotwise.sources.snapshot import read_snapshot
from tests.support.comparing import collect_sorted_tuples
from tests.support.extracts import at_hour, make_interval

TWO_DAY_SHIFTS = [make_interval(8, 16), make_interval(32, 40)]
SLOT_COLUMNS = ("workorder_id", "workcenter_id", "date_from", "date_to")


def make_workcenter(workcenter_id: int, **fields) -> dict:
    return {"workcenter_id": workcenter_id, "shifts": TWO_DAY_SHIFTS} | fields


def make_workorder(
    workorder_id: int, production_id: int, workcenter_id: int, minutes: float, **fields
) -> dict:
    return {
        "workorder_id": workorder_id,
        "production_id": production_id,
        "workcenter_id": workcenter_id,
        "duration_expected": minutes,
    } | fields


def booking(booking_id: int, workcenter_id: int, start: float, end: float) -> dict:
    return {"booking_id": booking_id, "workcenter_id": workcenter_id} | make_interval(
        start, end
    )


def test_slots_can_span_shifts_but_never_overlap_bookings(spark, extract):
    requests = [
        (8, 120),
        (8, 150),
        (15, 120),
        (17, 30),
        (8, 780),
        (10, 0),
        (-99, 60),
        (8, 781),
    ]
    expected = [(8, 10), (11, 13.5), (15, 33), (32, 32.5), (11, 40), (11, 11), (8, 9)]
    folder = extract(
        workcenter=[make_workcenter(1)],
        booking=[booking(1, 1, 10, 11)],
        production=[
            {"production_id": key, "planned_start": at_hour(start)}
            for key, (start, _) in enumerate(requests)
        ],
        workorder=[
            make_workorder(key, key, 1, minutes)
            for key, (_, minutes) in enumerate(requests)
        ],
    )
    expected_slots = [
        (key, 1, at_hour(start), at_hour(end))
        for key, (start, end) in enumerate(expected)
    ]
    assert (
        collect_sorted_tuples(planning.first_slot(spark, folder), *SLOT_COLUMNS)
        == expected_slots
    )
    assert (
        collect_sorted_tuples(
            planning.plan_routes(spark, folder).where("status = 'PLANNED'"),
            *SLOT_COLUMNS,
        )
        == expected_slots
    )


def test_selects_eligible_workcenter_with_earliest_finish(spark, extract):
    folder = extract(
        workcenter=[
            make_workcenter(1, alt_ids=[2]),
            make_workcenter(2, alt_ids=[3], shifts=[make_interval(9, 16)]),
            make_workcenter(3, time_efficiency=1000.0),
            make_workcenter(4, time_efficiency=25.0),
        ],
        product=[{"product_id": 1}, {"product_id": 2, "sewing_team_ids": [4]}],
        bom_operation=[
            {
                "operation_id": key,
                "bom_id": 1,
                "workcenter_id": 1,
                "time_cycle": 120.0,
                "is_sewing": bool(key),
            }
            for key in (0, 1)
        ],
        production=[{"production_id": 1}, {"production_id": 2, "product_id": 2}],
        workorder=[
            make_workorder(1, 1, 1, 240, operation_id=1),
            make_workorder(2, 1, 1, 180, operation_id=1),
            make_workorder(3, 2, 1, 10, operation_id=1),
            make_workorder(4, 2, 1, 240, operation_id=0),
        ],
    )
    later_start_finishes_first = (1, 2)
    tie_keeps_current = (2, 1)
    sewing_uses_slower_team = (3, 4)
    non_sewing_ignores_team = (4, 2)
    assert collect_sorted_tuples(
        planning.best_workcenter(spark, folder), "workorder_id", "workcenter_id"
    ) == [
        later_start_finishes_first,
        tie_keeps_current,
        sewing_uses_slower_team,
        non_sewing_ignores_team,
    ]


@pytest.fixture(scope="module")
def queue(extract):
    """Order 1 cannot finish, order 2 is unbooked, and order 3 is in progress with its second step booked."""
    return extract(
        workcenter=[make_workcenter(1), make_workcenter(2)],
        booking=[
            booking(1, 1, 8, 9),
            booking(2, 2, 8, 15),
            booking(3, 1, 9, 10),
            booking(3, 1, 9, 10),
        ],
        production=[{"production_id": key} for key in (1, 2, 3)],
        workorder=[
            make_workorder(10, 1, 1, 60, booking_id=1),
            make_workorder(11, 1, 1, 60),
            make_workorder(12, 1, 1, 9999),
            make_workorder(20, 2, 1, 120, name="Hem"),
            make_workorder(30, 3, 2, 420, booking_id=2, state="progress"),
            make_workorder(31, 3, 1, 30, booking_id=3),
        ],
    )


def test_cross_plant_booking_is_released_only_if_its_order_is_replanned(spark, extract):
    """Orders 1, 2 and 4 each fully book the next plant. Order 1 fails to replan, which blocks orders 2 and 3."""
    folder = extract(
        workcenter=[make_workcenter(key, company_id=key) for key in range(1, 6)],
        booking=[booking(key, key + 1, 0, 48) for key in (1, 2, 4)],
        production=[{"production_id": key, "company_id": key} for key in range(1, 6)],
        workorder=[
            make_workorder(key, key, key, 9999 if key == 1 else 60, booking_id=key)
            for key in range(1, 6)
        ],
    )
    assert collect_sorted_tuples(
        planning.replan_impact(spark, folder), "production_id", "new_finish"
    ) == [(4, at_hour(9)), (5, at_hour(9))]


def test_product_teams_share_pool_only_within_same_plant(spark, extract):
    plant_by_workcenter = {1: 1, 2: 2, 3: 1, 4: None, 5: None}
    folder = extract(
        workcenter=[
            make_workcenter(key, company_id=plant)
            for key, plant in plant_by_workcenter.items()
        ],
        product=[{"product_id": 1, "sewing_team_ids": list(plant_by_workcenter)}],
    )
    assert collect_sorted_tuples(shop_floor.workcenter_pools(spark, folder)) == [
        (1, 1, 2),
        (2, 2, 1),
        (3, 1, 2),
        (4, 4, 1),
        (5, 5, 1),
    ]


@pytest.mark.parametrize("other_orders", [0, 60])
def test_improved_sequence_is_independent_of_config_and_other_plants(
    spark, extract, configure, other_orders
):
    """Only the orders on workcenter 1 benefit from a swap, so those on workcenter 2 keep their sequence positions."""
    configure(
        {ROWS_PER_TASK_KEY: 12, SHUFFLE_PARTITIONS_KEY: 3} if other_orders else {}
    )
    orders = [(1, 100), (1, 9), (2, 90), (2, 50), *[(3, 100)] * other_orders]
    folder = extract(
        workcenter=[
            make_workcenter(1),
            make_workcenter(2),
            make_workcenter(3, company_id=2),
        ],
        production=[
            {
                "production_id": key,
                "deadline": at_hour(due),
                "company_id": 1 + (workcenter_id == 3),
            }
            for key, (workcenter_id, due) in enumerate(orders, 1)
        ],
        workorder=[
            make_workorder(key, key, workcenter_id, 60)
            for key, (workcenter_id, _) in enumerate(orders, 1)
        ],
    )
    improved_df = planning.improve_plan_order(spark, folder).where("company_id = 1")
    expected = [
        (1, 4, at_hour(10)),
        (2, 3, at_hour(9)),
        (3, 1, at_hour(9)),
        (4, 2, at_hour(10)),
    ]
    assert (
        collect_sorted_tuples(improved_df, "production_id", "turn", "finish")
        == expected
    )


def test_savable_orders_are_found_without_extra_sequential_pass(
    spark, extract, monkeypatch
):
    calls = []
    original_run_turns = sequencing.run_turns

    def run_turns_spy(df, **kwargs):
        calls.append(df)
        return original_run_turns(df, **kwargs)

    monkeypatch.setattr(sequencing, "run_turns", run_turns_spy)
    orders = [
        (60, at_hour(9)),
        (60, at_hour(9)),
        (120, at_hour(9)),
        (60, None),
        (10**7, at_hour(100)),
    ]
    folder = extract(
        workcenter=[make_workcenter(1)],
        production=[
            {"production_id": key, "deadline": due}
            for key, (_, due) in enumerate(orders, 1)
        ],
        workorder=[
            make_workorder(key, key, 1, minutes)
            for key, (minutes, _) in enumerate(orders, 1)
        ],
    )
    savable = collect_sorted_tuples(
        planning.improve_plan_order(spark, folder), "production_id", "savable"
    )
    assert savable == [(1, True), (2, True), (3, False), (4, False), (5, False)]
    # Only the baseline, dispatching-rule and repair passes need to schedule orders sequentially.
    assert len(calls) == 3


def test_plan_routes_avoids_own_steps_when_search_start_does_not_advance(
    spark, extract
):
    steps = [
        make_workorder(key, 1, 1, 60, seq=key, has_next=key % 3 == 2)
        for key in range(16)
    ]
    folder = extract(
        workcenter=[make_workcenter(1)],
        production=[{"production_id": 1}],
        workorder=steps,
    )
    expected_starts = [(at_hour(hour),) for hour in (*range(8, 16), *range(32, 40))]
    assert (
        collect_sorted_tuples(planning.plan_routes(spark, folder), "date_from")
        == expected_starts
    )


def test_plan_routes_handles_long_routes_and_calendar_gaps(spark, extract):
    hours_per_year = 365 * 24
    folder = extract(
        workcenter=[
            make_workcenter(
                1,
                shifts=[
                    make_interval(0, 100),
                    make_interval(hours_per_year, hours_per_year + 100),
                ],
            )
        ],
        production=[{"production_id": 1}],
        workorder=[
            make_workorder(key, 1, 1, 60, seq=key, has_next=key % 5 == 0)
            for key in range(150)
        ],
    )
    expected_starts = [
        (at_hour(hour),)
        for hour in (*range(100), *range(hours_per_year, hours_per_year + 50))
    ]
    assert (
        collect_sorted_tuples(planning.plan_routes(spark, folder), "date_from")
        == expected_starts
    )


def test_plan_routes_prefers_earlier_finish_over_earlier_start(spark, extract):
    folder = extract(
        workcenter=[
            make_workcenter(1, alt_ids=[2], shifts=[make_interval(0, 2000)]),
            make_workcenter(2, shifts=[make_interval(900, 908)]),
        ],
        bom_operation=[
            {"operation_id": 1, "bom_id": 1, "workcenter_id": 1, "time_cycle": 60.0}
        ],
        production=[{"production_id": 1}],
        workorder=[make_workorder(1, 1, 1, 1000 * 60, operation_id=1)],
    )
    assert collect_sorted_tuples(
        planning.plan_routes(spark, folder), "workcenter_id", "date_from"
    ) == [(2, at_hour(900))]


interval_lists = st.lists(
    st.builds(
        lambda start, length: (start, start + length),
        st.integers(0, 50),
        st.integers(1, 12),
    )
)


@pytest.fixture
def sweep_sizes(spark, extract, configure):
    """Return a function that counts a query's output partitions for a small plant and one four times as large."""
    configure({ROWS_PER_TASK_KEY: 10})

    def write_plant_extract(num_workcenters: int) -> str:
        keys = range(num_workcenters)
        return extract(
            workcenter=[make_workcenter(key) for key in keys],
            booking=[booking(key, key, 9, 10) for key in keys],
        )

    return lambda query: [
        query(spark, write_plant_extract(num_workcenters)).rdd.getNumPartitions()
        for num_workcenters in (30, 120)
    ]


def test_utilization_partition_count_scales_with_calendar_size(sweep_sizes):
    assert sweep_sizes(shop_floor.workcenter_utilization) == [10, 37]


def test_free_intervals_partition_count_scales_with_calendar_size(sweep_sizes):
    assert sweep_sizes(planning.free_intervals) == [10, 37]


def test_single_file_input_is_repartitioned_before_large_sweep(
    spark, extract, configure, monkeypatch
):
    keys = range(120)
    partition_sizes = []
    original_sweep = calendars.sweep
    folder = extract(
        workcenter=[make_workcenter(key) for key in keys],
        booking=[booking(key, key, 9, 10) for key in keys],
    )
    expected = collect_sorted_tuples(planning.free_intervals(spark, folder))

    def sweep_spy(intervals, *args, **kwargs):
        partition_counts_df = (
            intervals.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        partition_sizes.extend(size for _, size in partition_counts_df.collect())
        return original_sweep(intervals, *args, **kwargs)

    monkeypatch.setattr(calendars, "sweep", sweep_spy)
    configure({ROWS_PER_TASK_KEY: 1})
    assert collect_sorted_tuples(planning.free_intervals(spark, folder)) == expected
    assert sum(partition_sizes) == 360
    assert max(partition_sizes) <= 12


def test_working_clock_is_evaluated_only_at_booking_boundaries(spark, extract):
    adjacent_bookings = [booking(1, 1, 9, 10), booking(2, 1, 10, 33)]
    snapshot = read_snapshot(
        spark,
        extract(
            workcenter=[make_workcenter(1), make_workcenter(2)],
            booking=adjacent_bookings,
        ),
    )
    clock_df = Calendars(snapshot.workcenter, snapshot.booking).working_clock()
    assert collect_sorted_tuples(clock_df) == [
        (1, at_hour(hour), hours_worked * 3_600_000_000)
        for hour, hours_worked in ((9, 1), (10, 2), (33, 9))
    ]
