"""Base class for jobs that stream Parquet files from a feed directory or replay a stored table as a stream."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import cycle
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotwise.session import get_shuffle_partitions, configure_state_partitions
from lotwise.sources.locations import Location
from lotwise.sources.outputs import Folder
from lotwise.sources.schemas import SCHEMAS
from lotwise.sources.scratch import materialize, new_scratch_path, scratch_scope
from lotwise.sources.snapshot import Snapshot

FILE_ORDER_COLUMNS = ("_metadata.file_path", "_metadata.row_index")


class Sink(NamedTuple):
    """A streaming DataFrame and the handler called with each micro-batch's new or updated rows and epoch ID."""

    rows: DataFrame
    handle: Callable[[DataFrame, int], None]


class FeedJob(ABC):
    """A job that streams one table and treats the other tables of `snapshot` as static.

    Output tables and Spark checkpoints are stored in `output_dir`. Restarting with the same directory resumes the job.
    """

    # The streamed table, and the columns that determine its row order during a replay.
    feed: ClassVar[str]
    arrival_order: ClassVar[tuple[str, ...]] = FILE_ORDER_COLUMNS

    def __init__(self, snapshot: Snapshot, output_dir: Folder):
        self.snapshot = snapshot
        self.folder = Location(snapshot.spark, output_dir)

    @abstractmethod
    def sinks(self, stream_df: DataFrame) -> dict[str, Sink]:
        """Return the job's sinks, one per streaming query, keyed by name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def follow(self, feed_dir: Folder, trigger_interval: str = "1 minute") -> None:
        """Process Parquet files as they arrive anywhere under `feed_dir`, until a query stops or fails."""
        with self._running(feed_dir, processingTime=trigger_interval) as queries:
            for query in cycle(queries):
                if query.awaitTermination(timeout=1):
                    break

    def catch_up(self, feed_dir: Folder) -> None:
        """Process the files added anywhere under `feed_dir` since the last run, then stop."""
        with self._running(feed_dir, availableNow=True) as queries:
            for query in queries:
                query.awaitTermination()

    def replay(self, num_batches: int = 3) -> DataFrame:
        """Backfill an empty output directory by streaming the snapshot's feed table in `num_batches` micro-batches."""
        spark = self.snapshot.spark
        if self.folder.listing():
            raise FileExistsError(
                f"{self.folder} is not empty; a replay would deliver its rows a second time"
            )
        with scratch_scope(spark):
            staging_dir = Location(spark, new_scratch_path(spark))
            feed_dir = Location(spark, new_scratch_path(spark))
            feed_dir.make_folder()
            files_per_batch = max(get_shuffle_partitions(spark) // num_batches, 1)
            partitioned_df = self.snapshot[self.feed].repartitionByRange(
                files_per_batch * num_batches, *self.arrival_order
            )
            batched_df = partitioned_df.withColumn(
                "part", F.floor(F.spark_partition_id() / files_per_batch)
            )
            batched_df.write.partitionBy("part").parquet(staging_dir.path)
            for batch_index in range(num_batches):
                batch_dir = staging_dir / f"part={batch_index}"
                if batch_dir.exists():
                    batch_dir.move_to(feed_dir / f"part-{batch_index}")
                    self.catch_up(feed_dir)
        return self.result()

    @contextmanager
    def _running(
        self, feed_dir: Folder, **trigger_options: object
    ) -> Iterator[list[StreamingQuery]]:
        reader = self.snapshot.spark.readStream.schema(SCHEMAS[self.feed]).option(
            "recursiveFileLookup", "true"
        )
        queries = []
        try:
            for name, sink in self.sinks(reader.parquet(str(feed_dir))).items():
                writer = sink.rows.writeStream.outputMode("update").foreachBatch(
                    partial(self._deliver, sink)
                )
                checkpoint_dir = f"{self.folder}/checkpoints/{name}"
                with configure_state_partitions(self.snapshot.spark):
                    queries.append(
                        writer.trigger(**trigger_options).start(
                            checkpointLocation=checkpoint_dir
                        )
                    )
            yield queries
        finally:
            for query in queries:
                query.stop()

    def _deliver(self, sink: Sink, batch_df: DataFrame, epoch_id: int) -> None:
        # Spark only commits state for a fully consumed micro-batch, so materialize it even if its output exists.
        # Reading it back in the main session also enables adaptive query execution for the handler's joins.
        with scratch_scope(self.snapshot.spark):
            sink.handle(materialize(batch_df, self.snapshot.spark), epoch_id)
