"""Topic consumer: validates, deduplicates and stores trades, then updates metrics and the rollup."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline import files
from tapeline.jobs.increments import MAX_TIMESTAMP
from tapeline.jobs.ingest import quarantine
from tapeline.jobs.refresh import iter_refresh_increments
from tapeline.journal import Journal
from tapeline.operators import consumer, deliveries
from tapeline.operators.joins import broadcast_size, prefilter_stored_keys
from tapeline.sinks.batches import BatchTable
from tapeline.sinks.lake import Lake
from tapeline.sources import schemas
from tapeline.streaming.runner import StreamJob
from tapeline.workspace import (
    run_concurrently,
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

log = logging.getLogger(__name__)

_OUTPUT_SCHEMAS = {
    "consumer_metrics": schemas.CONSUMER_METRICS,
    "consumer_progress": """
        consumer STRING, partition_id BIGINT,
        records_read BIGINT, processed BIGINT, rejected BIGINT, inserted BIGINT""",
}


@dataclass(frozen=True)
class _ConsumerCounters:
    """Counter values at the start of a micro-batch, journaled under that batch's ID."""

    processed: int
    last_metric_id: int


class _ValidatedBatch(NamedTuple):
    """A micro-batch's validated records and the first delivery of each new trade."""

    number: int
    delivered: DataFrame
    new_events: DataFrame
    read: int
    rejected: int


class TopicConsumer(StreamJob):
    """Ingests topic records into a lake, logging each record and each refresh as a JSON line.

    The rollup is refreshed after each micro-batch in which the processed message count crosses a
    multiple of ``refresh_interval``, and once the consumer has caught up. A lake's first refresh
    covers all trades; later ones cover only the windows changed since. Set ``refreshes`` to False
    to leave refreshing to a scheduled job. A consumer with a new ``name`` has no checkpoint and
    reads its source from the beginning.
    """

    name = "topic_consumer"
    reads = ("topic_records",)

    def __init__(
        self,
        lake: Lake,
        name: str = name,
        refresh_interval: str | int | None = None,
        refreshes: bool = True,
    ):
        super().__init__(lake)
        self.name = name
        self.refresh_interval = consumer.refresh_interval(refresh_interval)
        self.refreshes = refreshes

    def transform(self, records: DataFrame) -> DataFrame:
        return deliveries.from_topic(records)

    def result(self) -> DataFrame:
        return self.lake.events.read()

    def progress(self) -> DataFrame:
        """Return this consumer's read, processed, rejected and inserted counts per partition."""
        count_cols = ("records_read", "processed", "rejected", "inserted")
        batches = self.lake.batches(
            "consumer_progress", _OUTPUT_SCHEMAS["consumer_progress"]
        ).read()
        return (
            batches.filter(F.col("consumer") == self.name)
            .groupBy("partition_id")
            .agg(*(F.sum(name).alias(name) for name in count_cols))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        query_id = self._run()
        journal = self._positions(query_id)
        if journal.get(0) is None:
            journal.put(0, asdict(self._starting_position()))
        start_counters = _parse_counters(journal.get(batch_id))
        batch = self._open(batch_df, batch_id)
        # Commit the counts before appending the trades; afterwards a retry would see none as new.
        if journal.get(batch_id + 1) is None:
            journal.put(
                batch_id + 1, asdict(self._account(query_id, batch, start_counters))
            )
        self.lake.events.append(batch.new_events)
        processed_count = _parse_counters(journal.get(batch_id + 1)).processed
        if (
            processed_count // self.refresh_interval
            > start_counters.processed // self.refresh_interval
        ):
            self._refresh(processed_count)

    def finish(self) -> None:
        """Refresh the windows affected by messages processed since the last full interval."""
        has_checkpoint = files.exists(self.lake.spark, self.checkpoint)
        latest_entry = self._positions(self._run()).latest() if has_checkpoint else None
        with scratch_scope():
            self._refresh(
                _parse_counters(latest_entry).processed if latest_entry else 0
            )

    def _run(self) -> str:
        """Return the query ID, which changes when the checkpoint is lost and batch IDs reset."""
        return json.loads(
            files.read_text(self.lake.spark, f"{self.checkpoint}/metadata")
        )["id"]

    def _positions(self, query_id: str) -> Journal:
        return self.lake.journal(f"consumer/{query_id}")

    def _starting_position(self) -> _ConsumerCounters:
        """Return initial counters: zero messages processed and the last metric ID of prior runs."""
        metrics_table = self.lake.batches("consumer_metrics", schemas.CONSUMER_METRICS)
        if not files.exists(self.lake.spark, metrics_table.path):
            return _ConsumerCounters(0, 0)
        return _ConsumerCounters(
            0, metrics_table.read().agg(F.max("metric_id")).first()[0] or 0
        )

    def _open(self, batch_df: DataFrame, batch_id: int) -> _ValidatedBatch:
        """Parse a micro-batch once, collecting counts and event ID size, and find new trades."""
        id_bytes = broadcast_size(batch_df.select("event_id"))
        records, metrics = materialize_with_metrics(
            batch_df, read=F.count("*"), rejected=F.count("fault"), id_bytes=id_bytes
        )
        incoming_events = deliveries.first_deliveries(records)
        stored_events = self.lake.events.read()
        event_ids = deliveries.filter_valid(records).select("event_id")
        existing_ids = prefilter_stored_keys(
            stored_events, event_ids, metrics["id_bytes"]
        )
        new_events = materialize(
            incoming_events.join(existing_ids, "event_id", "left_anti")
        )
        return _ValidatedBatch(
            batch_id, records, new_events, metrics["read"], metrics["rejected"]
        )

    def _records(self, table: str, query_id: str) -> BatchTable:
        return self.lake.batches(f"{table}/run={query_id}", _OUTPUT_SCHEMAS[table])

    def _account(
        self, query_id: str, batch: _ValidatedBatch, start_counters: _ConsumerCounters
    ) -> _ConsumerCounters:
        """Write a micro-batch's rejects, metrics, progress and logs; return updated counters."""

        def quarantine_rejects() -> None:
            if batch.rejected:
                quarantine(self.lake, deliveries.select_rejects(batch.delivered))

        def write_metrics() -> None:
            samples = consumer.metric_samples(
                batch.delivered,
                start_counters.processed,
                start_counters.last_metric_id,
                batch.read,
            )
            self._records("consumer_metrics", query_id).write(samples, batch.number)

        def write_progress() -> None:
            progress = consumer.batch_progress(batch.delivered, batch.new_events)
            consumer_progress = progress.withColumn("consumer", F.lit(self.name))
            self._records("consumer_progress", query_id).write(
                consumer_progress, batch.number
            )

        def log_messages() -> None:
            lines = consumer.log_records(batch.delivered).select("line_text")
            log_dir = self.lake.path(
                f"consumer_log/messages/run={query_id}/batch={batch.number}"
            )
            lines.write.mode("overwrite").text(log_dir)

        run_concurrently(
            self.lake.spark,
            quarantine_rejects,
            write_metrics,
            write_progress,
            log_messages,
        )
        log.info(
            "batch %d has %d records, %d of them faulty",
            batch.number,
            batch.read,
            batch.rejected,
        )
        processed_count = batch.read - batch.rejected
        return _ConsumerCounters(
            start_counters.processed + processed_count,
            start_counters.last_metric_id
            + consumer.sample_count(processed_count, batch.rejected),
        )

    def _refresh(self, processed_count: int) -> None:
        """Refresh the rollup, logging each increment that changes it exactly once."""
        if not self.refreshes:
            return
        for increment_id, changes in iter_refresh_increments(self.lake, MAX_TIMESTAMP):
            path = self.lake.path(
                f"consumer_log/refreshes/part-{increment_id:08d}.json"
            )
            log_entry = {
                "affected_rows": changes.count,
                "processed": processed_count,
                "status": "silver_refreshed",
            }
            if changes.count and not files.exists(self.lake.spark, path):
                files.create_text_file(
                    self.lake.spark, path, json.dumps(log_entry) + "\n"
                )


def _parse_counters(entry: dict) -> _ConsumerCounters:
    return _ConsumerCounters(entry["processed"], entry["last_metric_id"])
