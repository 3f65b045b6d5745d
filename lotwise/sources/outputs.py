"""Atomic commits of a job's output tables, so that the job can be safely restarted at any point."""

import json
import os
from collections.abc import Callable, Mapping
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lotwise.session import run_concurrently, sized_for_input
from lotwise.sources.locations import Location
from lotwise.sources.schemas import SCHEMAS
from lotwise.sources.scratch import scratch_scope
from lotwise.sources.snapshot import (
    SUCCESS_FILE,
    MANIFEST_FILE,
    Snapshot,
    read_snapshot,
)

Folder = str | os.PathLike
Tables = dict[str, DataFrame]


class JobOutput:
    """The output directory of a job run. Raises `FileExistsError` if it contains tables from another run.

    Tables are first written to hidden staging paths. Writing a manifest that lists them commits the run, and
    they are then renamed into place. A restart before the commit recomputes everything; a restart after it
    finishes the renames. In both cases all tables come from the same attempt, and the input is never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: str,
        input_dir: Folder,
        output_dir: Folder,
        options: Mapping[str, object],
    ):
        source = Location(spark, input_dir)
        self.folder = Location(spark, output_dir)
        self._manifest = self.folder / MANIFEST_FILE
        self._run = {
            "job": job,
            "options": {name: str(value) for name, value in options.items()},
            "input": source.uri(),
            "input_modified": _list_table_mtimes(source),
        }
        has_conflict = (
            self._read_manifest()["run"] != self._run
            if self._manifest.exists()
            else _list_table_mtimes(self.folder)
        )
        if has_conflict:
            raise FileExistsError(
                f"{self.folder} holds the tables of another run; choose a new output folder"
            )

    def complete(
        self, build_tables: Callable[[], Tables], base_dir: Folder
    ) -> Snapshot:
        """Idempotently commit the result of `build_tables` as a new layer over `base_dir` and return the snapshot."""
        spark = self.folder.spark
        success_marker = self.folder / SUCCESS_FILE
        if not self._manifest.exists():
            with scratch_scope(spark):
                self._commit(build_tables(), Location(spark, base_dir))
        if not success_marker.exists():
            for name, staging_name in self._read_manifest()["tables"].items():
                if (self.folder / staging_name).exists():
                    (self.folder / staging_name).move_to(
                        self.folder / f"{name}.parquet"
                    )
            success_marker.write_text("")
        return read_snapshot(spark, self.folder, check=True)

    def _commit(self, tables: Tables, base_dir: Location) -> None:
        staging_names = {name: f"_pending-{name}-{uuid4().hex}" for name in tables}
        writes = [
            partial(df.write.parquet, f"{self.folder}/{staging_names[name]}")
            for name, df in tables.items()
        ]
        run_concurrently(self.folder.spark, *writes)
        manifest = {
            "run": self._run,
            "based_on": base_dir.uri(),
            "tables": staging_names,
        }
        self._manifest.write_text(json.dumps(manifest, indent=2))

    def _read_manifest(self) -> dict:
        return json.loads(self._manifest.read_text())


def run_job(
    spark: SparkSession,
    build_tables: Callable[..., Tables],
    input_dir: Folder,
    output_dir: Folder,
    **options: object,
) -> Snapshot:
    """Idempotently write `build_tables(snapshot, **options)` to `output_dir` and return the resulting snapshot."""
    output = JobOutput(spark, build_tables.__name__, input_dir, output_dir, options)
    source = Location(spark, input_dir)
    table_paths = [
        source / name
        for name in _list_table_mtimes(source)
        if name.removesuffix(".parquet") in SCHEMAS
    ]
    with sized_for_input(spark, sum(path.size() for path in table_paths)):
        return output.complete(
            lambda: build_tables(
                read_snapshot(spark, input_dir, check=True), **options
            ),
            input_dir,
        )


def _list_table_mtimes(folder: Location) -> dict[str, int]:
    return {
        name: mtime
        for name, mtime in folder.listing().items()
        if name.endswith(".parquet")
    }
