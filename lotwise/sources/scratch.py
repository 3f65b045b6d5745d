"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lotwise.session import is_local, release_memory, rows_per_task, with_setting
from lotwise.sources.locations import Location

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LARGE_TABLE_WRITE_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.enable.dictionary": False,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}

_scope_root: ContextVar[str | None] = ContextVar("scope_root", default=None)


def new_scratch_path(spark: SparkSession) -> str:
    """The path for a new folder below `spark.checkpoint.dir`.

    What is written there goes at the end of the surrounding `scratch_scope`, or else with the application.
    """
    return f"{_scope_root.get() or _get_application_root(spark, _get_shared_folder(spark))}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch directories created inside the block."""
    root = _create_scratch_root(spark, _get_shared_folder(spark))
    token = _scope_root.set(root.path)
    try:
        yield
    finally:
        _scope_root.reset(token)
        root.file_system.delete(root.hadoop_path, True)


@contextmanager
def lasting_scratch() -> Iterator[None]:
    """Keep scratch directories created inside the block until application exit, ignoring any enclosing scope."""
    token = _scope_root.set(None)
    try:
        yield
    finally:
        _scope_root.reset(token)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to scratch storage and read them back in `spark` (default: their own session) to truncate lineage.

    Parquet is used instead of `checkpoint()` so that downstream steps benefit from column pruning and
    Spark chooses join strategies based on the actual size.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_counted(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize `rows` and count those matching `condition`, for convergence checks in iterative algorithms.

    The result is coalesced based on its row count, so late iterations with few rows avoid a shuffle.
    """
    observation = Observation()
    df = materialize(
        rows.observe(
            observation,
            F.count("*").alias("all"),
            F.count_if(F.expr(condition)).alias("met"),
        )
    )
    return (
        df.coalesce(observation.get["all"] // rows_per_task(rows.sparkSession) + 1),
        observation.get["met"],
    )


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame], *, bulky: bool = False
) -> DataFrame:
    """Materialize the result of a multi-step computation and delete its intermediate data.

    Each step's shuffle files are deleted as soon as the step is written, so they do not accumulate on disk.
    Scratch tables are deleted at the end, and the driver memory used by the steps is released.
    Set `bulky` to write a large result with zstd compression and small row groups.
    """
    path = new_scratch_path(spark)
    with scratch_scope(spark), with_setting(spark, _SHUFFLE_CLEANUP_KEY, True):
        df = build_df()
        df.write.options(**_LARGE_TABLE_WRITE_OPTIONS if bulky else {}).parquet(path)
    df = spark.read.schema(df.schema).parquet(path)
    release_memory(spark)
    return df


@cache
def _get_application_root(spark: SparkSession, shared_folder: str) -> str:
    root = _create_scratch_root(spark, shared_folder)
    root.file_system.deleteOnExit(root.hadoop_path)
    return root.path


def _create_scratch_root(spark: SparkSession, shared_folder: str) -> Location:
    root = Location(spark, f"{shared_folder}/lotwise-{uuid4().hex}")
    root.make_folder()
    return root


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    # In local mode all tasks run on one machine, so they share its temp directory.
    return tempfile.gettempdir()
