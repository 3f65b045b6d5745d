"""Tests for streaming jobs, including recovery from a failure partway through a micro-batch."""

from concurrent.futures import ThreadPoolExecutor, wait
from functools import partial
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lotwise import read_snapshot
from lotwise.sources.locations import Location
from lotwise.streaming.bookings import BookedLoadJob, BookingAlertsJob
from lotwise.streaming.demand import DailyDemandJob, MergeRequestsJob, OpenDemandJob
from lotwise.streaming.feeds import FILE_ORDER_COLUMNS, FeedJob
from lotwise.streaming.orders import OrderProgressJob, PlanOrdersJob, SplitOrdersJob
from lotwise.streaming.tables import AppendTable, UpsertTable
from tests.support.comparing import (
    Database,
    assert_same_rows,
    rows_of,
    collect_sorted_tuples,
)
from tests.support.expected import expected_rows
from tests.support.extracts import MONDAY, at_hour, make_interval, write_table


@pytest.fixture
def interrupted(spark, messy_dir, tmp_path, monkeypatch):
    """Run a job over two micro-batches, fail it right after a table write in the second, and restart it."""

    def run_with_restart(
        job_class: type[FeedJob], query_name: str, **options
    ) -> FeedJob:
        rows = pq.read_table(Path(messy_dir, f"{job_class.feed}.parquet")).to_pylist()
        if job_class.arrival_order != FILE_ORDER_COLUMNS:
            rows.sort(key=itemgetter(*job_class.arrival_order))
        make_job = partial(
            job_class, read_snapshot(spark, messy_dir), tmp_path / "output", **options
        )
        feed_dir = tmp_path / "feed"
        original_append = AppendTable.append

        def append_and_fail(*args):
            original_append(*args)
            raise ConnectionError("stopped by the test")

        write_table(feed_dir / "first.parquet", job_class.feed, rows[: len(rows) // 2])
        make_job().catch_up(feed_dir)
        write_table(feed_dir / "second.parquet", job_class.feed, rows[len(rows) // 2 :])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(AppendTable, "append", append_and_fail)
            make_job().catch_up(feed_dir)
        job = make_job()
        job.catch_up(feed_dir)
        assert_same_rows(rows_of(job.result()), expected_rows(query_name, messy_dir))
        return job

    return run_with_restart


def test_late_lines_are_counted_and_recorded_once(interrupted, messy_dir):
    job = interrupted(DailyDemandJob, "stream_daily_demand")
    lines = Database(messy_dir).stated("goods_lines")
    late_line_ids = [
        (line["line_id"],)
        for line in lines
        if (line["synced_at"] - line["created_at"]).total_seconds() > 86400
    ]
    assert collect_sorted_tuples(job.late_lines.read(), "line_id") == sorted(
        late_line_ids
    )


def test_merge_requests_flag_merged_orders_and_record_rejections(
    interrupted, messy_dir
):
    job = interrupted(MergeRequestsJob, "stream_merge_requests")
    database = Database(messy_dir)
    outcomes = expected_rows("merge_in_request_order", messy_dir)
    assert_same_rows(
        rows_of(job.rejected.read()),
        [row for row in outcomes if row["outcome"] != "ACCEPTED"],
    )
    accepted_batch_ids = {
        row["batch_id"] for row in outcomes if row["outcome"] == "ACCEPTED"
    }
    merged_order_ids = {
        row["order_id"]
        for row in database.stated("picked_orders")
        if row["batch_id"] in accepted_batch_ids
    }
    assert collect_sorted_tuples(job.sale_order.read(), "order_id", "merged") == sorted(
        (order["order_id"], order["merged"] or order["order_id"] in merged_order_ids)
        for order in database.rows("FROM sale_order")
    )


def test_split_orders_job_writes_lineage_and_rejects(interrupted, messy_dir):
    job = interrupted(SplitOrdersJob, "stream_split_productions")
    new_lots_df = job.result().where("lot_no > 0")
    assert collect_sorted_tuples(
        job.lineage.read(), "parent_id", "lot_no"
    ) == collect_sorted_tuples(new_lots_df, "production_id", "lot_no")
    split_decisions = [
        row for row in expected_rows("split_verdict", messy_dir) if row["eligible"]
    ]
    assert collect_sorted_tuples(job.rejects.read(), "key", "reason") == sorted(
        (row["production_id"], row["verdict"])
        for row in split_decisions
        if row["verdict"] not in ("SPLIT", "NO_BOM")
    )


def test_planned_orders_get_unique_booking_ids_or_one_reject(interrupted, messy_dir):
    job = interrupted(PlanOrdersJob, "stream_plan_productions", as_of=MONDAY)
    booking_ids = collect_sorted_tuples(job.bookings.read(), "booking_id")
    assert len(set(booking_ids)) == len(booking_ids)
    unschedulable_ids = [
        (row["production_id"],)
        for row in expected_rows("allocate_capacity", messy_dir)
        if row["is_stuck"]
    ]
    assert collect_sorted_tuples(job.rejects.read(), "key") == sorted(unschedulable_ids)


def test_invalid_bookings_are_quarantined_once(interrupted, messy_dir):
    job = interrupted(BookedLoadJob, "stream_booked_load")
    invalid_bookings_sql = "SELECT DISTINCT * FROM booking WHERE workcenter_id IS NULL OR date_to <= date_from"
    assert_same_rows(
        rows_of(job.quarantine.read().drop("problem")),
        Database(messy_dir).rows(invalid_bookings_sql),
    )


def test_booking_conflicts_across_micro_batches_are_counted_once(interrupted):
    interrupted(BookingAlertsJob, "stream_booking_alerts")


def test_open_demand_counts_each_line_once(interrupted):
    interrupted(OpenDemandJob, "stream_open_demand")


def test_progress_counts_each_workorder_once(interrupted):
    interrupted(OrderProgressJob, "stream_production_progress")


def process_micro_batches(job: FeedJob, feed_dir: Path, *batches: list[dict]) -> None:
    for batch_id, rows in enumerate(batches):
        write_table(feed_dir / f"{batch_id}.parquet", job.feed, rows)
        job.catch_up(feed_dir)


@pytest.mark.parametrize(
    ("kind", "states", "rows"),
    [
        (partial(PlanOrdersJob, as_of=MONDAY), ["confirmed", "progress"], 1),
        (SplitOrdersJob, ["draft", "draft"], 2),
    ],
)
def test_order_redelivery_is_idempotent(spark, extract, tmp_path, kind, states, rows):
    keys = dict.fromkeys(
        (
            "company_id",
            "workcenter_id",
            "bom_id",
            "operation_id",
            "production_id",
            "workorder_id",
        ),
        1,
    )
    extract_dir = extract(
        company=[keys],
        workcenter=[keys | {"shifts": [make_interval(8, 16)]}],
        bom=[keys],
        bom_operation=[keys | {"time_cycle": 10.0}],
        workorder=[keys | {"duration_expected": 120.0}],
    )
    job = kind(read_snapshot(spark, extract_dir), tmp_path / "output")
    process_micro_batches(
        job,
        tmp_path / "feed",
        *[[keys | {"qty": 12.0, "state": state}] * 2 for state in states],
    )
    assert (job.result().count(), job.rejects.read().count()) == (rows, 0)


def write_extract_with_history(extract, *extra_workorders: dict) -> str:
    """Write an extract with existing bookings.

    Work order 10 has a past booking, work order 20 references a missing booking,
    and the work center is booked from 08:00 to 09:00.
    """
    workorders = [
        (10, 1, 5),
        (11, 1, None),
        (20, 2, 70),
        (30, 3, None),
        (None, 3, None),
        (40, None, None),
    ]
    columns = ("workorder_id", "production_id", "booking_id")
    return extract(
        workcenter=[{"workcenter_id": 1, "shifts": [make_interval(8, 16)]}],
        booking=[
            {"booking_id": booking_id, "workcenter_id": 1}
            | make_interval(hour, hour + 1)
            for booking_id, hour in ((5, -9), (None, 8))
        ],
        workorder=[
            {"workcenter_id": 1, "duration_expected": 60.0} | workorder
            for workorder in (
                *[dict(zip(columns, values)) for values in workorders],
                *extra_workorders,
            )
        ],
    )


def test_later_micro_batches_do_not_reread_snapshot_workorders_and_bookings(
    spark, extract, tmp_path
):
    extract_dir = write_extract_with_history(extract)
    job = PlanOrdersJob(
        read_snapshot(spark, extract_dir), tmp_path / "output", as_of=MONDAY
    )
    for production_id in (1, 2, 3):
        write_table(
            tmp_path / f"feed/{production_id}.parquet",
            "production",
            [{"production_id": production_id}, {"production_id": None}],
        )
        job.catch_up(tmp_path / "feed")
        for table_name in ("workorder", "booking"):
            Path(extract_dir, f"{table_name}.parquet").write_bytes(
                b"made up for the test: no longer readable"
            )
    bookings = collect_sorted_tuples(
        job.bookings.read(), "workorder_id", "booking_id", "date_from"
    )
    assert bookings == [
        (11, 71, at_hour(9)),
        (20, 72, at_hour(10)),
        (30, 73, at_hour(12)),
    ]


def test_workorders_with_duplicate_ids_get_the_same_slot(spark, extract, tmp_path):
    extract_dir = write_extract_with_history(
        extract,
        {"workorder_id": 11, "production_id": 9, "booking_id": 5, "name": "twin"},
    )
    job = PlanOrdersJob(
        read_snapshot(spark, extract_dir), tmp_path / "output", as_of=MONDAY
    )
    process_micro_batches(job, tmp_path / "feed", [{"production_id": 1}])
    assert (
        collect_sorted_tuples(job.bookings.read(), "workorder_id", "date_from")
        == [(11, at_hour(9))] * 2
    )
    assert collect_sorted_tuples(job.bookings.read(), "booking_id") == [(71,), (72,)]


def test_progress_uses_latest_update_per_workorder(spark, messy_dir, tmp_path):
    def make_updates(*updates: tuple[int, int, str]) -> list[dict]:
        return [
            dict(zip(("production_id", "workorder_id", "state"), update))
            for update in updates
        ]

    job = OrderProgressJob(read_snapshot(spark, messy_dir), tmp_path / "output")
    first_batch = make_updates((1, 10, "ready"), (1, 11, "pending"), (2, 20, "ready"))
    process_micro_batches(
        job,
        tmp_path / "feed",
        first_batch,
        make_updates((1, 10, "progress"), (1, 10, "done"), (2, 20, "cancel")),
    )
    assert collect_sorted_tuples(
        job.result(), "production_id", "steps", "done_steps", "next_workorder_id"
    ) == [(1, 2, 1, 11)]


def test_append_table_reads_compacted_files_and_prunes_buckets(spark, tmp_path):
    table = AppendTable(
        Location(spark, tmp_path), "id long", cluster_by="id", merge_every=2
    )
    for batch_id in range(7):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(spark.range(7))
    assert {Path(path).parent.name for path in table.read().inputFiles()} == {
        "0-3",
        "4-5",
        "delivery=6",
    }
    assert collect_sorted_tuples(table.read(before=3, near=spark.range(2, 5))) == [(2,)]


def test_follow_processes_feed_until_query_is_stopped(spark, messy_dir, tmp_path):
    job = OrderProgressJob(read_snapshot(spark, messy_dir), tmp_path / "output")
    feed_dir = tmp_path / "feed"
    write_table(
        feed_dir / "first.parquet",
        "workorder",
        [{"workorder_id": 7, "production_id": 1}],
    )
    with ThreadPoolExecutor() as executor:
        future = executor.submit(job.follow, feed_dir, "1 second")
        while (
            not future.done() and not (tmp_path / "output/progress/delivery=0").exists()
        ):
            wait([future], timeout=0.2)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        future.result()
    assert collect_sorted_tuples(
        job.result(), "production_id", "next_workorder_id"
    ) == [(1, 7)]
    with pytest.raises(FileExistsError):
        job.replay()


def test_upsert_table_skips_files_before_latest_compaction(spark, tmp_path):
    def make_df(first_id: int, last_id: int, value: int):
        return spark.range(first_id, last_id + 1).selectExpr("id", f"{value} AS value")

    table = UpsertTable(
        Location(spark, tmp_path),
        "id long, value int",
        ["id"],
        make_df(0, 1, -1),
        compact_every=2,
    )
    for batch_id in range(4):
        table.upsert(make_df(batch_id + 1, batch_id + 2, batch_id), batch_id)
    assert collect_sorted_tuples(table.read()) == [
        (0, -1),
        (1, 0),
        (2, 1),
        (3, 2),
        (4, 3),
        (5, 3),
    ]
    assert collect_sorted_tuples(table.read(before=1)) == [(0, -1), (1, 0), (2, 0)]
    assert {Path(path).parent.name for path in table.read().inputFiles()} == {
        "delivery=2",
        "delivery=3",
    }
