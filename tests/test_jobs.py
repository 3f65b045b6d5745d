"""Tests for guarantees shared by all batch jobs: input validation, extra column passthrough and safe restarts."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from lotwise import Snapshot, cli, read_snapshot, session
from lotwise.plans.extracts import run_sheets, run_validation
from lotwise.reports.sheets import production_sheets
from lotwise.sources.locations import Location
from lotwise.sources.outputs import run_job
from lotwise.sources.schemas import EXTRACT_SCHEMAS
from lotwise.sources.scratch import materialize, new_scratch_path, scratch_scope
from tests.support.comparing import rows_of, collect_sorted_tuples
from tests.support.extracts import MessyExtractGenerator


def rewrite_table(folder: str, table: str, transform) -> None:
    path = Path(folder, f"{table}.parquet")
    pq.write_table(transform(pq.read_table(path)), path)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


@pytest.fixture(scope="module")
def wide_dir(extract):
    """Return a messy extract in which every table has an extra column that is not in its schema."""
    folder = extract(**MessyExtractGenerator(seed=2).tables())
    for table in EXTRACT_SCHEMAS:
        rewrite_table(
            folder,
            table,
            lambda rows: rows.append_column("status", pa.array(["kept"] * len(rows))),
        )
    return folder


def test_failed_write_publishes_no_tables_and_retry_starts_clean(
    spark, messy_dir, tmp_path
):
    attempt_exprs = iter(["raise_error('stopped by the test') IS NULL", "true"])

    def build(snapshot):
        return {
            "company": snapshot.company,
            "flaky": snapshot.company.selectExpr(f"{next(attempt_exprs)} AS fine"),
        }

    with pytest.raises(PySparkException, match="stopped by the test"):
        run_job(spark, build, messy_dir, tmp_path)
    assert not list(tmp_path.glob("*.parquet"))
    result = run_job(spark, build, messy_dir, tmp_path)
    assert (
        result.company.count()
        == result["flaky"].count()
        == MessyExtractGenerator.PLANTS
    )


def test_validation_keeps_or_quarantines_each_distinct_row_and_is_idempotent(
    spark, wide_dir, tmp_path
):
    result = run_validation(spark, wide_dir, tmp_path)
    raw = read_snapshot(spark, wide_dir, check=True)
    quarantine_counts = dict(
        collect_sorted_tuples(
            result["quarantine"]
            .drop("problem")
            .distinct()
            .groupBy("table_name")
            .count()
        )
    )
    for table in EXTRACT_SCHEMAS:
        assert result[table].columns == raw[table].columns
        assert (
            result[table].count() + quarantine_counts.get(table, 0)
            == raw[table].distinct().count()
        )
    mtimes_before = get_file_mtimes(tmp_path)
    run_validation(spark, wide_dir, tmp_path)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = Location(spark, materialize(spark.range(3)).inputFiles()[0])
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None), conf={}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session)


def test_snapshot_from_dataframes_defaults_missing_tables_to_empty(spark, messy_dir):
    snapshot = Snapshot.of(spark, production=read_snapshot(spark, messy_dir).production)
    assert (
        production_sheets(snapshot).where("size(route) = 0").count()
        == MessyExtractGenerator.ORDERS
    )


def test_cli_runs_jobs_and_queries_with_options(spark, messy_dir, tmp_path):
    cli.main(["release", messy_dir, str(tmp_path / "released")])
    output_path = str(tmp_path / "starts")
    cli.main(
        [
            "query",
            "earliest_start",
            str(tmp_path / "released"),
            "--as-of",
            "2030-01-01",
            "--save-to",
            output_path,
        ]
    )
    assert collect_sorted_tuples(
        spark.read.parquet(output_path).selectExpr("year(earliest_start)").distinct()
    ) == [(2030,)]
    with pytest.raises(SystemExit, match="has no table"):
        cli.main(["sheets", str(tmp_path / "nowhere"), str(tmp_path / "sheets")])


def test_job_sizes_partitions_from_input_and_restores_config(
    spark, messy_dir, tmp_path, monkeypatch
):
    def get_partition_conf() -> list[str]:
        return [
            spark.conf.get(name)
            for name in (
                session.SHUFFLE_PARTITIONS_KEY,
                session.ADVISORY_PARTITION_SIZE_KEY,
            )
        ]

    def copy_company(snapshot):
        conf_during.extend(map(int, get_partition_conf()))
        return {"company": snapshot.company}

    monkeypatch.setattr(session, "_SMALL_PARTITION_BYTES", 1000)
    conf_before = get_partition_conf()
    conf_during = []
    run_job(spark, copy_company, messy_dir, tmp_path / "copy")
    assert conf_during == [
        sum(table.stat().st_size for table in Path(messy_dir).glob("*.parquet"))
        // 1000,
        1000,
    ]
    assert get_partition_conf() == conf_before
