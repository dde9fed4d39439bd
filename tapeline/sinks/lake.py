"""The data lake: a root directory containing every table the jobs maintain."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import SparkSession

from tapeline.journal import Journal
from tapeline.sinks.batches import BatchTable, MicroBatchState, ChangeLog
from tapeline.sinks.events import EventTable
from tapeline.sinks.tables import Partitioning, Table, VersionedTable, by_day
from tapeline.sinks.versions import SnapshotStore
from tapeline.sources import schemas
from tapeline.sources.tables import Schema
from tapeline.workspace import create_scratch_folder


class Lake:
    """A catalog of the tables under ``root``, which defaults to a scratch directory.

    The trade, minute aggregate, consumer metric and receipt tables have the names and columns that
    the queries expect, so a lake can be queried like any other data directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            root.rstrip("/") if root else create_scratch_folder(spark, "lake").path
        )

    @cached_property
    def events(self) -> EventTable:
        """The stored trades (bronze)."""
        return EventTable(self.path("market_events"), self.journal("event_loads"))

    @cached_property
    def minute_aggregates(self) -> VersionedTable:
        """The stored rollup (silver)."""
        keys = ["symbol", "window_start"]
        schema = schemas.MINUTE_AGGREGATES
        return self.versioned("minute_aggregates", schema, keys, by_day("window_start"))

    @cached_property
    def quarantine(self) -> Table:
        """Invalid records from both ingest paths, stored in raw form."""
        return self.table(
            "quarantine", schemas.QUARANTINE, ["origin"], by_day("arrived_at")
        )

    @cached_property
    def publish_receipts(self) -> Table:
        """One receipt per load test message published from this lake."""
        return self.table("publish_receipts", schemas.PUBLISH_RECEIPTS, ["message_id"])

    @cached_property
    def embeddings(self) -> Table:
        """The embedding store, which is large enough to justify zstd compression."""
        path = self.path("embeddings")
        return Table(
            self.spark, path, schemas.EMBEDDINGS, ["embedding_id"], compression="zstd"
        )

    @cached_property
    def search_index(self) -> SnapshotStore:
        """Snapshots of the approximate vector search index."""
        return self.snapshots("search_index")

    def path(self, name: str) -> str:
        """Return the path of the named table or directory."""
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        schema: Schema,
        keys: Sequence[str],
        partitioning: Partitioning | None = None,
    ) -> Table:
        """Return a keyed table."""
        return Table(self.spark, self.path(name), schema, keys, partitioning)

    def versioned(
        self, name: str, schema: Schema, keys: Sequence[str], partitioning: Partitioning
    ) -> VersionedTable:
        """Return a keyed table that supports atomic upserts."""
        return VersionedTable(self.spark, self.path(name), schema, keys, partitioning)

    def batches(self, name: str, schema: Schema) -> BatchTable:
        """Return an append-only streaming sink."""
        return BatchTable(self.spark, self.path(name), schema)

    def change_log(self, name: str, schema: Schema, *keys: str) -> ChangeLog:
        """Return a keyed streaming sink stored as a change log."""
        return ChangeLog(self.spark, self.path(name), schema, keys)

    def carried_state(self, name: str, schema: Schema) -> MicroBatchState:
        """Return a state table persisted between micro-batches."""
        return MicroBatchState(self.spark, self.path(f"state/{name}"), schema)

    def snapshots(self, name: str) -> SnapshotStore:
        """Return a store to which each run publishes a new snapshot."""
        return SnapshotStore(self.spark, self.path(name))

    def journal(self, name: str) -> Journal:
        """Return a journal that records a job's progress."""
        return Journal(self.spark, self.path(f"journals/{name}"))
