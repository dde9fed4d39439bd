"""Base class for streaming jobs, handling query startup and replay of historical data."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapeline import files
from tapeline.session import (
    SHUFFLE_PARTITIONS,
    changed_settings,
    default_settings,
    get_parallelism,
)
from tapeline.sinks.lake import Lake
from tapeline.workspace import run_concurrently, scratch_scope

REPLAY_BATCHES = 2

Feed = tuple[DataFrame, str]

# Late events are never dropped, so state is unbounded. RocksDB keeps it on disk, off the heap.
_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming transformation whose micro-batches are written to a lake.

    Spark retries the last micro-batch after a failure, so ``write_batch`` must be idempotent. Jobs
    that depend on arrival order sort the rows within each micro-batch and assume that rows in
    earlier micro-batches arrived earlier.
    """

    # The job's checkpoint directory name, and the input tables passed to ``transform``.
    name: str
    reads: tuple[str, ...]
    # The partition count is fixed once a checkpoint exists, so size it for expected state growth.
    # Defaults to the session's shuffle partitions setting, or one partition per core.
    state_partitions: int | None = None

    def __init__(self, lake: Lake):
        self.lake = lake

    @property
    def checkpoint(self) -> str:
        """The checkpoint location for the job's offsets and state."""
        return self.lake.path(f"checkpoints/{self.name}")

    @abstractmethod
    def transform(self, *sources: DataFrame) -> DataFrame:
        """Apply the job's streaming transformation to the sources."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream to the outputs."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the main output."""

    def start(self, *sources: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``'15 minutes'``.

        If ``every`` is omitted, process all available data and stop.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(*sources)
            .writeStream.outputMode("update")
            .foreachBatch(self._write_and_tidy)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
        )
        spark = self.lake.spark
        overrides = (
            {SHUFFLE_PARTITIONS: str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        defaults = _STATE_SETTINGS | {SHUFFLE_PARTITIONS: str(get_parallelism(spark))}
        with changed_settings(spark, overrides), default_settings(spark, defaults):
            return writer.start()

    def _write_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.write_batch(batch_df, batch_id)

    def finish(self) -> None:
        """Run any deferred work once the job has caught up."""

    def catch_up(self, *sources: DataFrame) -> DataFrame:
        """Process all available source data and return the result."""
        self.start(*sources).awaitTermination()
        self.finish()
        return self.result()

    def replay(self, *feeds: Feed, batches: int = REPLAY_BATCHES) -> DataFrame:
        """Replay stored rows through the job in arrival order and return the result.

        A feed is a DataFrame and its arrival time column. All feeds are split at the same time
        boundaries into ``batches`` slices of roughly equal size; rows with the same arrival time
        share a slice. Slices are staged in the lake and published one at a time, and the job
        resumes from its checkpoint for each, as it would under a scheduler. An interrupted replay
        resumes where it stopped. Resuming with different input is rejected to avoid double counting.
        """
        if batches < 1:
            raise ValueError("a replay needs at least one batch")
        spark = self.lake.spark
        journal = self.lake.journal(f"replays/{self.name}")
        snapshots = self.lake.snapshots(f"replays/{self.name}")
        arrival_stats, boundaries = _compute_arrival_stats(feeds, batches)
        is_resumed = files.exists(spark, self.checkpoint)
        if not is_resumed:
            with snapshots.next_edition() as root:
                staging_tasks = (
                    partial(source.fill, boundaries)
                    for source in _create_replay_sources(root, feeds)
                )
                run_concurrently(spark, *staging_tasks)
            journal.append({"history": arrival_stats, "slices": len(boundaries) + 1})
        entry = journal.latest()
        if entry is None or entry["history"] != arrival_stats:
            raise FileExistsError(f"{self.name} has run on other rows in this lake")

        sources = _create_replay_sources(snapshots.latest(), feeds)
        streams = [source.stream() for source in sources]
        if is_resumed:
            self.start(*streams).awaitTermination()
        for slice_id in range(entry["slices"]):
            if _publish_slice(spark, snapshots.latest(), slice_id):
                self.start(*streams).awaitTermination()
        self.finish()
        return self.result()


def _compute_arrival_stats(
    feeds: Sequence[Feed], batches: int
) -> tuple[list[int | None], list[int]]:
    """Return the count, minimum and maximum of the arrival times, and the slice boundaries."""
    arrivals = reduce(
        DataFrame.union,
        (df.select(F.unix_micros(time_col).alias("at")) for df, time_col in feeds),
    )
    probabilities = [i / batches for i in range(1, batches + 1)]
    quantiles = F.percentile_approx("at", probabilities, 100 * batches)
    *stats, boundaries = arrivals.agg(
        F.count("*"), F.min("at"), F.max("at"), quantiles
    ).first()
    return stats, sorted(set(boundaries[:-1])) if boundaries else []


class _ReplaySource(NamedTuple):
    """A replay feed, staged in slices by arrival time and streamed as each slice is published."""

    root: str
    number: int
    rows: DataFrame
    time: str

    def fill(self, boundaries: Sequence[int]) -> None:
        spark = self.rows.sparkSession
        temp_dir = f"{self.root}/drafts/{self.number}"
        boundary_exprs = [
            f"int(unix_micros({self.time}) > {boundary})" for boundary in boundaries
        ]
        sliced_df = self.rows.withColumn(
            "slice", F.expr(" + ".join(["0", *boundary_exprs]))
        )
        sliced_df.write.partitionBy("slice").parquet(temp_dir)
        for slice_id in range(len(boundaries) + 1):
            if files.exists(spark, f"{temp_dir}/slice={slice_id}"):
                staging_dir = f"{self.root}/held/{slice_id}"
                files.make_directory(spark, staging_dir)
                files.move(
                    spark,
                    f"{temp_dir}/slice={slice_id}",
                    f"{staging_dir}/{self.number}",
                )

    def stream(self) -> DataFrame:
        spark = self.rows.sparkSession
        files.make_directory(spark, f"{self.root}/released")
        reader = spark.readStream.schema(self.rows.schema)
        return reader.parquet(f"{self.root}/released/*/{self.number}")


def _create_replay_sources(root: str, feeds: Sequence[Feed]) -> list[_ReplaySource]:
    return [_ReplaySource(root, index, *feed) for index, feed in enumerate(feeds)]


def _publish_slice(spark: SparkSession, root: str, slice_id: int) -> bool:
    """Atomically publish a slice for all feeds. Return False if the slice is not staged."""
    if not files.exists(spark, f"{root}/held/{slice_id}"):
        return False
    files.move(spark, f"{root}/held/{slice_id}", f"{root}/released/{slice_id}")
    return True
