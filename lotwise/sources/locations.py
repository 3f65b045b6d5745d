"""Path utilities for any Hadoop-compatible file system."""

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A local, HDFS or cloud storage path, accessed through the Hadoop FileSystem API.

    Writes are atomic: data is written to a hidden staging path and then renamed. Existing paths
    are never overwritten.
    """

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")
        self.hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __fspath__(self) -> str:
        return self.path

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self.file_system.exists(self.hadoop_path)

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self.file_system.mkdirs(self.hadoop_path)

    def listing(self) -> dict[str, int]:
        """Return the modification time of each directory entry by name, or an empty dict if the path is missing."""
        entries = self.file_system.listStatus(self.hadoop_path) if self.exists() else []
        return {
            entry.getPath().getName(): entry.getModificationTime() for entry in entries
        }

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def move_to(self, target: "Location") -> None:
        """Rename this path to `target`, which must not exist."""
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise OSError(f"cannot move {self} to {target}")

    def read_text(self) -> str:
        """Read the whole file as text. Intended for small files."""
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create a small text file at this path."""
        staging = self._pending()
        stream = self.file_system.create(staging.hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging.move_to(self)

    def write_once(self, df: DataFrame) -> None:
        """Write `df` as Parquet unless the path already exists, so that retries are idempotent."""
        if not self.exists():
            staging = self._pending()
            df.write.parquet(staging.path)
            staging.move_to(self)

    def _pending(self) -> "Location":
        return Location(
            self.spark,
            f"{self.hadoop_path.getParent().toString()}/_pending-{uuid4().hex}",
        )
