"""Versioned outputs. Each run writes a new numbered snapshot and retains earlier ones."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tapeline import files

_COMPLETE_MARKER = "_COMPLETE"


class SnapshotStore:
    """Versioned snapshots of a report, work list or index. Readers see only committed snapshots."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @contextmanager
    def next_edition(self) -> Iterator[str]:
        """Yield the path for a new snapshot and commit it if the block succeeds."""
        snapshot_dir = self._folder(max(self._numbers(), default=0) + 1)
        yield snapshot_dir
        files.create_text_file(self.spark, f"{snapshot_dir}/{_COMPLETE_MARKER}", "")

    def latest(self) -> str:
        """Return the directory of the latest committed snapshot."""
        if snapshot_dir := self.find_latest():
            return snapshot_dir
        raise FileNotFoundError(f"nothing has been published in {self.path}")

    def find_latest(self) -> str | None:
        """Like ``latest``, but return None if no snapshot has been committed."""
        for snapshot_dir in map(self._folder, reversed(self._numbers())):
            if files.exists(self.spark, f"{snapshot_dir}/{_COMPLETE_MARKER}"):
                return snapshot_dir
        return None

    def write(self, df: DataFrame) -> DataFrame:
        """Write a new Parquet snapshot and return a DataFrame that reads it back."""
        with self.next_edition() as snapshot_dir:
            df.write.parquet(snapshot_dir)
        return self.spark.read.schema(df.schema).parquet(snapshot_dir)

    def write_lines(self, lines: DataFrame, *partition_by: str) -> str:
        """Write a string column as a new text snapshot and return its directory."""
        with self.next_edition() as snapshot_dir:
            lines.write.partitionBy(*partition_by).text(snapshot_dir)
        return snapshot_dir

    def read(self) -> DataFrame:
        """Read the latest committed Parquet snapshot."""
        return self.spark.read.parquet(self.latest())

    def _numbers(self) -> list[int]:
        names = files.list_directory(self.spark, self.path)
        return sorted(int(name) for name in names if name.isdecimal())

    def _folder(self, version: int) -> str:
        return f"{self.path}/{version:08d}"
