"""Ingestion plans: message validation, ingest jobs, and delivery and retry audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapeline.jobs import ingest
from tapeline.operators import consumer, deliveries, messages, push, redelivery
from tapeline.plans.inputs import create_lake_with_events, create_lake_with_rollup
from tapeline.sinks.lake import Lake
from tapeline.sources.tables import read_repartitioned, read_table
from tapeline.workspace import materialize


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "topic_records")


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "push_requests")


def _topic_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.from_topic(_records(spark, data_dir))


def _push_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.from_push(_read_requests(spark, data_dir))


def _read_both_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _records(spark, data_dir), _read_requests(spark, data_dir)


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic record's typed values or its rejection reason."""
    return messages.validation_results(_records(spark, data_dir))


def unwrap_push_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each push request's message bytes and delivery metadata, or its envelope error."""
    return push.envelope_report(_read_requests(spark, data_dir))


def push_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HTTP response for each push request."""
    return push.outcomes(_push_deliveries(spark, data_dir))


def worker_log_records(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Return the push worker's log record for each message, and write the records as JSON lines.

    Requests with a malformed envelope are never processed by the worker and are not logged.
    No events are stored here, so processing time is 0; the ingest job logs the measured time.
    """
    records = materialize(push.log_records(_push_deliveries(spark, data_dir)))
    ingest.append_worker_log(Lake(spark, out), records)
    return records


def consumer_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic consumer's JSON log line for each record."""
    return consumer.log_records(_topic_deliveries(spark, data_dir))


def push_ingest_job(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Run the push worker over all pending requests and return the event table.

    Existing trades are never updated, and a new event ID is inserted from its first valid request.
    Invalid requests are quarantined. Every request then gets an outcome code, and every unwrapped
    message gets a log line. The job is idempotent.
    """
    lake = create_lake_with_events(spark, data_dir, out)
    ingest.ingest_push(lake, _read_requests(spark, data_dir))
    return lake.events.read()


def ingest_to_silver_job(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Ingest topic and push messages, then refresh the rollup from the event table and return it.

    Runs the end-to-end pipeline in one batch. Deduplication keeps the earliest valid delivery per
    ID, preferring the topic on ties. Stages are idempotent, so the job can be stopped between them.
    """
    lake = create_lake_with_rollup(spark, data_dir, out)
    ingest.ingest_and_refresh(lake, *_read_both_sources(spark, data_dir))
    return lake.minute_aggregates.read().drop("updated_at")


def reject_summary(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Quarantine invalid deliveries and count them by ingest path, day, error and field.

    A message that violates several rules is counted once per field, so a day's shares can sum to
    more than its overall rejection rate.
    """
    return ingest.summarize_rejects(
        Lake(spark, out), *_read_both_sources(spark, data_dir)
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicated events and the number of distinct versions of each.

    Only the first copy is ever stored, so multiple versions mean that conflicting values were sent
    under the same ID and silently dropped.
    """
    all_deliveries = deliveries.from_topic_and_push(
        *_read_both_sources(spark, data_dir)
    )
    return deliveries.find_duplicates(
        all_deliveries, read_table(spark, data_dir, "market_events")
    )


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in stored payloads to detect producer schema drift."""
    return messages.profile_payload_fields(
        read_repartitioned(spark, data_dir, "market_events")
    )


def dead_letter_job(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Return the push messages whose first five attempts all failed, and write the retry set.

    Attempts are grouped by message ID. A message stays dead-lettered even if it later succeeds.
    The fifth attempt's body and error are kept so that the message can be fixed and replayed.
    """
    return ingest.route_dead_letters(Lake(spark, out), _read_requests(spark, data_dir))


def redelivery_backoff_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every push redelivery against the retry policy."""
    attempts = redelivery.select_attempts(_push_deliveries(spark, data_dir)).drop(
        "body"
    )
    return redelivery.audit_backoff(materialize(attempts))


def consumer_metric_series(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write and return the metric samples a consumer emits while reading the whole topic.

    A valid message, even a duplicate, emits the running total, its offset and its lag. An invalid
    one emits an error count of 1. Samples are keyed by record, so retries create no duplicates.
    """
    records = _records(spark, data_dir)
    return (
        ingest.record_metric_samples(Lake(spark, out), records).read().drop("metric_id")
    )


def partition_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offsets, reject counts and the latest lag per topic partition."""
    return consumer.partition_progress(_topic_deliveries(spark, data_dir))


def refresh_every_n_events(
    spark: SparkSession, data_dir: str, *, interval: str | None = None
) -> DataFrame:
    """Return the refreshes a consumer triggers by message count, and the rows each one writes."""
    events = read_table(spark, data_dir, "market_events")
    refresh_interval = consumer.refresh_interval(interval)
    return consumer.triggered_refreshes(
        _topic_deliveries(spark, data_dir), events, refresh_interval
    )
