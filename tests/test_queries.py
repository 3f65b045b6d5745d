"""Tests that compare every exact query with its SQL or brute-force reference implementation."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from lotwise.queries.catalog import QUERIES
from lotwise.session import ROWS_PER_TASK_KEY
from tests.support.comparing import assert_same_rows, rows_of
from tests.support.expected import EXACT_QUERIES, expected_rows

# These queries return no rows on a dataset as small as the messy extract.
LARGE_DATASET_QUERIES = ["fit_workcenter_times", "similar_boms"]
MAIN_JOBS = [
    "orders_to_schedule",
    "split_productions",
    "replan_workorders",
    "first_slot",
    "subassembly_orders",
]
SKEW_TEST_QUERIES = [
    "allocate_capacity",
    "booking_conflicts",
    "consolidate_demand",
    "delay_propagation",
    "first_slot",
    "free_intervals",
    "peg_orders_to_lots",
    "plan_routes",
    "plan_timeline",
    "reconcile_bookings",
    "replan_impact",
    "schedule_adherence",
    "stream_booking_alerts",
    "work_in_progress",
]
EMPTY_INPUT_QUERIES = [
    "orders_to_schedule",
    "bom_cycles",
    "predict_late_productions",
    "stream_booked_load",
]
SPARK_TYPES = {
    int: "bigint",
    float: "double",
    str: "string",
    bool: "boolean",
    date: "date",
    datetime: "timestamp_ntz",
}
# 32-bit integer columns. A bare name applies to all queries; a (query, column) pair applies only to that query.
SMALL_INT_COLUMNS = {
    *(
        "boms",
        "candidate_no",
        "case_no",
        "distance",
        "hops",
        "levels_below",
        "line_no",
        "lot_no",
        "low_level",
    ),
    *(
        "max_depth",
        "min_depth",
        "moved_steps",
        "operations",
        "options",
        "position",
        "preference",
        "step_no",
    ),
    *("generation", "hours", "rank", "shared", "steps_to_plan", "workorders"),
    *[
        ("production_span", "steps"),
        ("production_span", "booked_steps"),
        ("replan_impact", "steps"),
    ],
}
CASES = [
    *[(name, "messy") for name in EXACT_QUERIES if name not in LARGE_DATASET_QUERIES],
    *[(name, "sample") for name in MAIN_JOBS + LARGE_DATASET_QUERIES],
    *[(name, "hot") for name in SKEW_TEST_QUERIES],
]


@pytest.fixture(scope="module")
def folders(messy_dir, sample_dir, extract):
    return {
        "messy": messy_dir,
        "hot": messy_dir,
        "sample": sample_dir,
        "empty": extract(),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since one query uses only a core or two on tables this small."""
    tiny_task_session = spark.newSession()
    tiny_task_session.conf.set(ROWS_PER_TASK_KEY, 12)

    def run_query(name: str, tables: str) -> tuple[list[dict], list[tuple[str, str]]]:
        result_df = QUERIES[name](
            tiny_task_session if tables == "hot" else spark, folders[tables]
        )
        return rows_of(result_df), result_df.dtypes

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if "results" in test.fixturenames
    ]
    executor = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): executor.submit(run_query, **case)
        for case in selected_cases
    }
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_returns_expected_rows_and_types(results, folders, name, tables):
    expected = expected_rows(name, folders[tables])
    assert expected, "the tables give this query nothing to do"
    rows, dtypes = results[name, tables].result()
    assert_same_rows(rows, expected)
    for column, dtype in dtypes:
        sample_value = next(
            (row[column] for row in expected if row[column] is not None), None
        )
        if isinstance(sample_value, list):
            sample_value = next(item for row in expected for item in row[column])
            dtype = dtype.removeprefix("array<")[:-1]
        is_int32 = column in SMALL_INT_COLUMNS or (name, column) in SMALL_INT_COLUMNS
        assert sample_value is None or dtype == (
            "int" if is_int32 else SPARK_TYPES[type(sample_value)]
        ), column


@pytest.mark.parametrize(
    ("name", "tables"), [(name, "empty") for name in EMPTY_INPUT_QUERIES]
)
def test_empty_input_returns_empty_result(results, name, tables):
    assert results[name, tables].result()[0] == []


def test_only_approximate_and_heuristic_queries_lack_exact_reference():
    assert set(QUERIES) - set(EXACT_QUERIES) == {
        "approx_overrun_quantiles",
        "approx_product_reach",
        "forecast_weekly_demand",
        "improve_plan_order",
        "predict_late_productions",
        "predict_step_minutes",
        "suggest_sewing_teams",
    }
