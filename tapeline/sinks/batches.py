"""Streaming output and state tables, written one micro-batch at a time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline import files
from tapeline.operators.joins import semi_join
from tapeline.operators.ordering import last_per_key
from tapeline.sinks.tables import read_folder
from tapeline.sources.tables import Schema, to_struct_type, empty_table, read_folders

FOLDERS_PER_MERGE = 8


class BatchTable:
    """A streaming sink with one partition per micro-batch, overwritten if the batch is retried."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self.spark = spark
        self.path = path
        self.schema = to_struct_type(schema)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite the micro-batch's partition with ``rows``."""
        rows.select(*self.schema.names).write.mode("overwrite").parquet(
            self._folder(batch_id)
        )

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return read_folder(self.spark, self.path, self.schema)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows of a single batch."""
        return read_folder(self.spark, self._folder(batch_id), self.schema)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"


class ChangeLog:
    """A merge-on-read table of micro-batch changes; reads return the latest row per key.

    Each batch writes only its changed rows. Every eight batches are compacted into one directory,
    every eight of those are compacted again, and so on. Readers open few directories even for a
    long-running stream, and each row is rewritten at most once per compaction level.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, keys: Sequence[str]
    ):
        self.spark = spark
        self.path = path
        self.schema = to_struct_type(schema)
        self.keys = list(keys)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite a micro-batch's changes and compact if due. ``rows`` must have unique keys."""
        end, span = batch_id + 1, FOLDERS_PER_MERGE
        batch_df = rows.select(
            *self.schema.names, F.lit(batch_id).cast("bigint").alias("batch")
        )
        batch_df.write.mode("overwrite").parquet(self._folder(batch_id, end))
        while end % span == 0:
            if not self._is_complete(end - span, end):
                compacted_df = self._latest(self._changes(end - span, end))
                compacted_df.write.mode("overwrite").parquet(
                    self._folder(end - span, end)
                )
            span *= FOLDERS_PER_MERGE

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self._changes(0, self._end())).select(*self.schema.names)

    def look_up(self, keys: DataFrame, before_batch: int) -> DataFrame:
        """Return the latest row prior to ``before_batch`` for each of the distinct ``keys``."""
        prior_changes = semi_join(self._changes(0, before_batch), keys)
        return self._latest(prior_changes).select(*self.schema.names)

    def superseded(self) -> list[str]:
        """List the directories replaced by compaction and not needed to retry the last batch."""
        end = self._end()
        all_paths = {
            f"{self.path}/{name}"
            for name in files.list_directory(self.spark, self.path)
        }
        return sorted(all_paths - {*self._cover(0, end), *self._cover(0, end - 1)})

    def _end(self) -> int:
        dir_names = files.list_directory(self.spark, self.path)
        return max((int(name.rpartition("-")[2]) + 1 for name in dir_names), default=0)

    def _cover(self, start: int, end: int) -> list[str]:
        """Return the fewest directories that cover the batch range ``[start, end)``."""
        paths = []
        while end > start:
            span, candidate_span = 1, FOLDERS_PER_MERGE
            while end % candidate_span == 0 and end - candidate_span >= start:
                span = (
                    candidate_span
                    if self._is_complete(end - candidate_span, end)
                    else span
                )
                candidate_span *= FOLDERS_PER_MERGE
            if files.exists(self.spark, self._folder(end - span, end)):
                paths.append(self._folder(end - span, end))
            end -= span
        return paths

    def _changes(self, start: int, end: int) -> DataFrame:
        schema = f"{self.schema.toNullable().toDDL()}, batch BIGINT"
        return read_folders(self.spark, self._cover(start, end), schema)

    def _latest(self, changes: DataFrame) -> DataFrame:
        return last_per_key(changes, self.keys, ["batch"])

    def _is_complete(self, start: int, end: int) -> bool:
        return files.exists(self.spark, f"{self._folder(start, end)}/_SUCCESS")

    def _folder(self, start: int, end: int) -> str:
        return f"{self.path}/batches-{start}-{end - 1}"


class MicroBatchState:
    """A small state table persisted between micro-batches.

    Batches alternate between two directories, so a retried batch can still read its input state
    and older versions do not accumulate.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self._turns = BatchTable(spark, path, schema)

    def before(self, batch_id: int) -> DataFrame:
        """Read the previous batch's state, or an empty DataFrame for the first batch."""
        if batch_id == 0:
            return empty_table(self._turns.spark, self._turns.schema)
        return self._turns.read_batch((batch_id - 1) % 2)

    def leave(self, rows: DataFrame, batch_id: int) -> None:
        """Save ``rows`` as the next batch's state. Every batch must call this, even if empty."""
        self._turns.write(rows, batch_id % 2)
