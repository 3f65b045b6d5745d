"""SparkSession setup, configuration helpers and concurrent execution of actions."""

import gc
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext, suppress
from contextvars import copy_context
from typing import TypeVar

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
ROWS_PER_TASK_KEY = "spark.lotwise.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 100_000
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
AGG_FALLBACK_THRESHOLD_KEY = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
HASH_JOIN_THRESHOLD_KEY = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"

# Narrow rows of keys and dates take about 30x their on-disk size in memory when sorted or held in a hash table.
_SMALL_PARTITION_BYTES = 8 << 20
_SMALL_BROADCAST_BYTES = 1 << 20

RECOMMENDED_SETTINGS = {
    # Optimize skewed joins even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column more than doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

# Streaming queries keep every key they have seen in state, which outgrows the executor heap at cluster scale.
CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If `master` is omitted, it comes from spark-submit."""
    builder = SparkSession.builder.appName("lotwise").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    local_defaults = {
        SHUFFLE_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism)
    }
    for name, value in (
        local_defaults if is_local(spark) else CLUSTER_DEFAULTS
    ).items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group or graph to process in a single task before distributing them."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for fixed-size shuffles, capped at four per core in local mode to limit overhead."""
    configured = int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
    return (
        min(configured, 4 * spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else configured
    )


@contextmanager
def with_setting(
    spark: SparkSession, name: str, value: str | int | bool
) -> Iterator[None]:
    """Temporarily override a Spark setting, restoring the previous value on exit."""
    previous = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous)


def limit_shuffle_partition_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the AQE advisory partition size so that coalesced partitions of narrow rows fit in memory."""
    return _cap_setting(spark, ADVISORY_PARTITION_SIZE_KEY, _SMALL_PARTITION_BYTES)


def limit_scan_partition_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap scan partitions at a few megabytes, for steps that use many times their input size in memory."""
    return _cap_setting(spark, MAX_PARTITION_BYTES_KEY, _SMALL_PARTITION_BYTES)


def limit_broadcast_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the broadcast threshold, since Spark compares it to file size rather than hash table size."""
    return _cap_setting(spark, BROADCAST_THRESHOLD_KEY, _SMALL_BROADCAST_BYTES)


def prefer_small_hash_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily prefer shuffled hash joins over sort-merge joins when one side's partitions are small.

    Use together with `limit_shuffle_partition_size`.
    """
    return with_setting(spark, HASH_JOIN_THRESHOLD_KEY, _SMALL_PARTITION_BYTES)


def _cap_setting(
    spark: SparkSession, name: str, limit: int
) -> AbstractContextManager[None]:
    configured = spark.conf.get(name)
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    if configured.startswith("-") or java_utils.byteStringAsBytes(configured) <= limit:
        return nullcontext()
    return with_setting(spark, name, limit)


@contextmanager
def sized_for_input(spark: SparkSession, stored_bytes: int) -> Iterator[None]:
    """Apply `limit_shuffle_partition_size` and scale up the shuffle partition count for an input of `stored_bytes`."""
    num_partitions = max(
        int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)),
        stored_bytes // _SMALL_PARTITION_BYTES,
    )
    with limit_shuffle_partition_size(spark), with_setting(
        spark, SHUFFLE_PARTITIONS_KEY, num_partitions
    ):
        yield


def configure_state_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Use `get_shuffle_partitions` state store partitions for streaming queries started inside the block.

    A query's state partition count cannot change after its first start.
    """
    return with_setting(spark, SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions(spark))


def release_memory(spark: SparkSession) -> None:
    """Release driver JVM memory left over from completed steps back to the OS.

    Spark cleans up a step's broadcasts and shuffles only after both Python and the JVM have garbage-collected its
    plan. The native memory used to JIT-compile the planner's code also stays allocated until it is trimmed.
    """
    gc.collect()
    spark._jvm.System.gc()
    # Not every JVM supports this diagnostic command.
    with suppress(Py4JError):
        _trim_native_heap(spark)


def _trim_native_heap(spark: SparkSession) -> str:
    """Run `System.trim_native_heap` and return its output. Java only allows the call through the public interface."""
    jvm = spark._jvm
    new_array = spark.sparkContext._gateway.new_array
    methods = jvm.Class.forName("javax.management.MBeanServerConnection").getMethods()
    arguments = new_array(jvm.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    return invoke_method.invoke(
        jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
