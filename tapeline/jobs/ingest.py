"""Batch ingestion of deliveries into the event table, along with their rejects, logs and metrics.

Writes are idempotent: they insert only keys missing from the target table, so a job can be rerun
after a failure at any point, or on input that overlaps a previous run's.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame

from tapeline import files
from tapeline.functions.clock import TimestampLike
from tapeline.jobs.refresh import refresh_all
from tapeline.operators import consumer, deliveries, push, redelivery
from tapeline.operators.joins import prefilter_by_keys, anti_join_stored
from tapeline.sinks.lake import Lake
from tapeline.sinks.tables import Table, configure_append_writer, partition_by_hash
from tapeline.workspace import cached, run_concurrently, materialize, scratch_scope

log = logging.getLogger(__name__)

_DEAD_LETTER_BUCKETS = 4


def quarantine(lake: Lake, rejects: DataFrame) -> None:
    """Quarantine each rejected delivery once, with its source, payload and rejection reason."""
    lake.quarantine.insert_absent(rejects, same_partition=True)


def store_deliveries(lake: Lake, parsed: DataFrame) -> int:
    """Quarantine invalid deliveries and store the first valid delivery of each new event.

    Returns the total number of deliveries.
    """
    with cached(parsed):
        # Counting populates the cache, so the two writes do not each parse the messages.
        total_count, rejected_count = deliveries.count_total_and_rejected(parsed)
        run_concurrently(
            lake.spark,
            lambda: quarantine(lake, deliveries.select_rejects(parsed)),
            lambda: lake.events.insert_absent(deliveries.first_deliveries(parsed)),
        )
    log.info("took %d deliveries, of which %d were faulty", total_count, rejected_count)
    return total_count


def ingest_push(lake: Lake, requests: DataFrame) -> None:
    """Run the push worker, storing the trades before writing each request's log and outcome."""
    start_time = time.monotonic()
    with cached(deliveries.from_push(requests)) as parsed:
        count = store_deliveries(lake, parsed)
        mean_ms = round(1000 * (time.monotonic() - start_time) / max(count, 1), 3)
        outcomes = push.outcomes(parsed)
        outcomes_table = lake.table("push_outcomes", outcomes.schema, ["request_id"])
        run_concurrently(
            lake.spark,
            lambda: append_worker_log(lake, push.log_records(parsed, mean_ms)),
            lambda: outcomes_table.insert_absent(outcomes),
        )


def append_worker_log(lake: Lake, records: DataFrame) -> None:
    """Append log records as JSON lines partitioned by day, skipping requests already logged."""
    path = lake.path("worker_log")
    lines = push.log_lines(records)
    if files.exists(lake.spark, path):
        existing = lake.spark.read.schema("request_id BIGINT, day DATE").json(path)
        lines = anti_join_stored(lines, existing, ["day", "request_id"])
    configure_append_writer(lines.drop("request_id").write.partitionBy("day")).text(
        path
    )


def ingest_and_refresh(
    lake: Lake,
    records: DataFrame,
    requests: DataFrame,
    run_time: TimestampLike | None = None,
) -> int:
    """Ingest topic and push deliveries, refresh the rollup, and return the refreshed row count."""
    for table in (lake.events, lake.quarantine, lake.minute_aggregates):
        table.create_if_absent()
    store_deliveries(lake, deliveries.from_topic_and_push(records, requests))
    return refresh_all(lake, run_time)


def summarize_rejects(lake: Lake, records: DataFrame, requests: DataFrame) -> DataFrame:
    """Quarantine invalid topic and push deliveries, and count them by day and rejection reason."""
    rejected = materialize(
        deliveries.select_rejects(deliveries.from_topic_and_push(records, requests))
    )
    quarantine(lake, rejected)
    return deliveries.summarize_rejects(rejected, records, requests)


def record_metric_samples(lake: Lake, records: DataFrame) -> Table:
    """Append the metric samples that a single consumer emits while reading all of ``records``."""
    required_columns = (*deliveries.TOPIC_ORDER, "fault", "event_timestamp")
    with cached(deliveries.from_topic(records).select(*required_columns)) as parsed:
        samples = consumer.metric_samples(parsed)
        keys = ["partition_id", "record_offset", "metric_name"]
        table = lake.table("metric_samples", samples.schema, keys)
        table.insert_absent(samples)
    return table


def route_dead_letters(
    lake: Lake,
    requests: DataFrame,
    policy: redelivery.RetryPolicy = redelivery.DEFAULT_POLICY,
) -> DataFrame:
    """Upsert permanently failed messages into the dead-letter table and return that table.

    Attempts are stored by request id and a message's state is resolved from its full history, so
    requests may be batched arbitrarily, arrive late or be replayed. Also writes the retry set.
    """
    partitioning = partition_by_hash("message_id", _DEAD_LETTER_BUCKETS)
    table = lake.versioned(
        "dead_letters", redelivery.DEAD_LETTER_SCHEMA, ["message_id"], partitioning
    )
    retry_set = lake.snapshots("retry_set")
    attempts = redelivery.select_attempts(deliveries.from_push(requests))
    history = lake.table("push_attempts", attempts.schema, ["request_id"])
    with scratch_scope():
        if history.is_blank():
            history.append(attempts)
            relevant_attempts = history.read()
        else:
            staged = history.stage(attempts)
            history.insert_absent(staged)
            pending_ids = staged.rows.select("message_id")
            if retry_set.find_latest():
                pending_ids = pending_ids.union(retry_set.read().select("message_id"))
            relevant_attempts = prefilter_by_keys(history.read(), pending_ids)
        states = redelivery.resolve_message_states(relevant_attempts, policy=policy)
        unacknowledged = materialize(states.filter("state != 'acknowledged'"))
        table.upsert(redelivery.dead_letters(unacknowledged))
        retry_set.write(redelivery.retry_set(unacknowledged))
    return table.read()
