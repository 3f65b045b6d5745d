"""Parquet output tables for streaming jobs, with one `delivery` partition per micro-batch.

Each partition is written atomically and only once. When Spark retries a micro-batch after a restart,
reading `before` its epoch ID returns the same input as the first attempt, and the write is a no-op.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.primitives.tables import append, anti_join, semi_join
from lotwise.sources.locations import Location
from lotwise.sources.schemas import column_names
from lotwise.sources.snapshot import empty_table

_PARTITION_PREFIX = "delivery="
_NUM_BUCKETS = 1024


class AppendTable:
    """An append-only table with tiered compaction.

    Every `merge_every` micro-batches are also compacted into one run, every `merge_every` runs into a longer one,
    and so on. Reads use the longest runs, so they open a logarithmic number of directories. With `cluster_by`, runs
    are sorted by a hash bucket of that column, so reads for specific values skip the Parquet pages of other buckets.
    """

    def __init__(
        self,
        folder: Location,
        schema: str,
        cluster_by: str | None = None,
        merge_every: int | None = 8,
    ):
        self.columns = list(column_names(schema))
        self._folder = folder
        self._schema = f"{schema}, _bucket int" if cluster_by else schema
        self._bucket = (
            F.pmod(F.hash(cluster_by), F.lit(_NUM_BUCKETS)).alias("_bucket")
            if cluster_by
            else None
        )
        self._merge_every = merge_every

    def append(self, df: DataFrame, epoch_id: int) -> None:
        """Write one micro-batch and, if it completes a run, compact that run."""
        bucket_cols = [] if self._bucket is None else [self._bucket]
        self._run(epoch_id, 1).write_once(df.select(*self.columns, *bucket_cols))
        start_epoch, length = self._runs(epoch_id + 1)[-1]
        if length > 1:
            compacted = self._read_runs(
                [
                    *(run for run in self._runs(epoch_id) if run[0] >= start_epoch),
                    (epoch_id, 1),
                ]
            )
            if bucket_cols:
                compacted = compacted.repartitionByRange(
                    "_bucket", self.columns[0]
                ).sortWithinPartitions("_bucket")
            self._run(start_epoch, length).write_once(compacted)

    def deliveries(self, before: int | None = None) -> range:
        """Return the epoch IDs of the written micro-batches, listing the directory only if `before` is omitted."""
        if before is None:
            before = sum(
                name.startswith(_PARTITION_PREFIX) for name in self._folder.listing()
            )
        return range(before)

    def rows_of(self, epoch_ids: Sequence[int]) -> DataFrame:
        """Read the given micro-batches, with each row's epoch ID in the `delivery` column."""
        reader = self._folder.spark.read.schema(
            f"{self._schema}, delivery long"
        ).option("basePath", self._folder.path)
        return reader.parquet(*[self._run(epoch_id, 1).path for epoch_id in epoch_ids])

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state `before` an epoch ID. `near` prunes to the buckets of its rows."""
        df = self._read_runs(self._runs(len(self.deliveries(before))))
        if near is not None:
            bucket_ids = [
                bucket for (bucket,) in near.select(self._bucket).distinct().collect()
            ]
            df = df.where(f"_bucket IN ({', '.join(map(str, bucket_ids)) or 'NULL'})")
        return df.select(self.columns)

    def _runs(self, num_batches: int) -> list[tuple[int, int]]:
        """Return (start epoch, length) for the longest runs that cover the first `num_batches` micro-batches."""
        runs = []
        while num_batches:
            length = 1
            while self._merge_every and num_batches % (length * self._merge_every) == 0:
                length *= self._merge_every
            num_batches -= length
            runs.insert(0, (num_batches, length))
        return runs

    def _run(self, start_epoch: int, length: int) -> Location:
        return self._folder / (
            f"{_PARTITION_PREFIX}{start_epoch}"
            if length == 1
            else f"_runs/{start_epoch}-{start_epoch + length - 1}"
        )

    def _read_runs(self, runs: Sequence[tuple[int, int]]) -> DataFrame:
        spark = self._folder.spark
        paths = [self._run(*run).path for run in runs]
        return (
            spark.read.schema(self._schema).parquet(*paths)
            if paths
            else empty_table(spark, self._schema)
        )


class UpsertTable:
    """A merge-on-read table with one row per `key`.

    Each micro-batch writes only its changed rows, and reads return the latest row per key. The first
    micro-batch, and one in every `compact_every` after it, writes the full table, so reads never go
    back past the last compaction. The table is initialized from `initial`.
    """

    def __init__(
        self,
        folder: Location,
        schema: str,
        key: Sequence[str],
        initial: DataFrame | None = None,
        compact_every: int = 20,
    ):
        self._changes = AppendTable(folder, schema, merge_every=None)
        self._key = list(key)
        self._initial = (
            empty_table(folder.spark, schema) if initial is None else initial
        )
        self._compact_every = compact_every

    def upsert(self, df: DataFrame, epoch_id: int) -> None:
        """Write the new and updated rows of one micro-batch."""
        if epoch_id % self._compact_every == 0:
            df = append(anti_join(self.read(before=epoch_id), df, self._key), df)
        self._changes.append(df, epoch_id)

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state `before` an epoch ID.

        `keys` filters to matching rows. It must be distinct and contain all key columns or a prefix of them.
        """
        num_batches = len(self._changes.deliveries(before))
        epoch_ids = range(
            max(num_batches - 1, 0) // self._compact_every * self._compact_every,
            num_batches,
        )
        versions = self._changes.rows_of(epoch_ids) if epoch_ids else self._initial
        if keys is not None:
            versions = semi_join(
                versions, keys, [name for name in self._key if name in keys.columns]
            )
        if len(epoch_ids) <= 1:
            return versions.select(self._changes.columns)
        latest_row = F.max_by(F.struct(*self._changes.columns), "delivery")
        return (
            versions.groupBy(*self._key)
            .agg(latest_row.alias("newest"))
            .select("newest.*")
        )
