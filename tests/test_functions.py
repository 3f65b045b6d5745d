"""Edge-case tests for column expressions."""

from datetime import date, datetime

from pyspark.sql import functions as F

from lotwise.functions import quantities, time
from lotwise.functions.columns import bisect_last_true
from tests.support.comparing import collect_sorted_tuples


def values(spark, *columns) -> tuple:
    return tuple(spark.range(1).select(*columns).first())


def test_cycle_count_ignores_floating_point_error(spark):
    cases = [(2.1, 0.3), (2.100001, 0.3), (0.0, 4.0), (-5.0, 2.0), (5.0, 0.0)]
    cycles = [
        quantities.cycle_count(F.lit(qty), F.lit(capacity)) for qty, capacity in cases
    ]
    assert values(spark, *cycles) == (7, 8, 0, -2, None)


def test_efficiency_scales_running_time_but_not_setup(spark):
    cases = [
        (3, 10, 4, 1, 200),
        (3, None, None, 1, 100),
        (3, 10, 4, 1, 0),
        (3, -1, 4, 1, 100),
    ]
    assert values(
        spark, *[quantities.step_minutes(*map(F.lit, case)) for case in cases]
    ) == (20, 1, None, None)


def test_wall_clock_arithmetic_ignores_daylight_saving(spark):
    before_dst = time.timestamp_lit(datetime(2024, 3, 10, 1))
    in_dst_gap = time.timestamp_lit(datetime(2024, 3, 10, 2, 30))
    assert values(
        spark,
        time.minutes_between(before_dst, in_dst_gap),
        time.add_micros(before_dst, time.duration_to_micros(F.lit(90.0))) == in_dst_gap,
        time.truncate_to_week(in_dst_gap),
    ) == (90, True, date(2024, 3, 4))


def test_bisection_finds_every_boundary_and_stays_in_range(spark):
    last_true = bisect_last_true(
        F.lit(3), F.lit(19), lambda candidate: candidate <= F.col("id")
    )
    assert collect_sorted_tuples(spark.range(25).select("id", last_true)) == [
        (limit, min(max(limit, 3), 19)) for limit in range(25)
    ]
