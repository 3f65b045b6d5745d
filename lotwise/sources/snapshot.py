"""Consistent snapshots of tables: a source extract, optionally overlaid with the outputs of one or more jobs."""

import json
import os
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from lotwise.sources.locations import Location
from lotwise.sources.schemas import LEDGER_SCHEMAS, SCHEMAS, check_schema, column_names

# Stored in a job's output directory. Identifies the run and the base snapshot that holds the unchanged tables.
MANIFEST_FILE = "_job.json"
# Marker file written once all of the job's tables are in place.
SUCCESS_FILE = "_SUCCESS"


class UnfinishedJobError(RuntimeError):
    """Raised when a directory contains the partial output of an unfinished job."""


class Snapshot:
    """Lazily loaded tables, accessed by name as `snapshot.product` or `snapshot["rejects"]`."""

    def __init__(self, spark: SparkSession, loader: Callable[[str], DataFrame]):
        self.spark = spark
        self._load = cache(loader)

    @classmethod
    def of(cls, spark: SparkSession, **tables: DataFrame) -> "Snapshot":
        """Create a snapshot from existing DataFrames. Omitted tables are empty."""
        return cls(spark, lambda name: empty_table(spark, SCHEMAS[name])).replace(
            **tables
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._load(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"{name} is not a declared table")
        return self[name]

    def declared(self, name: str) -> DataFrame:
        """Select only a table's declared columns, since extra ones could collide with columns added by an operator."""
        return self[name].selectExpr(*column_names(SCHEMAS[name]))

    def replace(self, **tables: DataFrame) -> "Snapshot":
        """Return a new snapshot with the given tables replaced."""
        return Snapshot(
            self.spark, lambda name: tables[name] if name in tables else self[name]
        )


def read_snapshot(
    spark: SparkSession, folder: str | os.PathLike, *, check: bool = False
) -> Snapshot:
    """Read a snapshot from a directory of `<table>.parquet` files or from a job's output directory.

    By default, tables are read with their declared schemas. With `check`, the stored schemas are validated
    against the declared ones and extra columns are preserved, as required by jobs that rewrite tables.
    """
    layers = _resolve_layers(Location(spark, folder))

    def load_table(name: str) -> DataFrame:
        candidates = (layer / f"{name}.parquet" for layer in layers)
        path = next(
            (candidate.path for candidate in candidates if candidate.exists()), None
        )
        if path is None and name in LEDGER_SCHEMAS:
            return empty_table(spark, SCHEMAS[name])
        if path is None:
            raise FileNotFoundError(f"{folder} has no table {name}")
        if name not in SCHEMAS:
            return spark.read.parquet(path)
        if not check:
            return spark.read.schema(SCHEMAS[name]).parquet(path)
        df = spark.read.parquet(path)
        check_schema(name, df.schema)
        return df

    return Snapshot(spark, load_table)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can recognize as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def _resolve_layers(folder: Location) -> list[Location]:
    manifest = folder / MANIFEST_FILE
    if not manifest.exists():
        return [folder]
    if not (folder / SUCCESS_FILE).exists():
        raise UnfinishedJobError(
            f"the job that writes {folder} has not finished; run it again to complete it"
        )
    return [
        folder,
        *_resolve_layers(
            Location(folder.spark, json.loads(manifest.read_text())["based_on"])
        ),
    ]
