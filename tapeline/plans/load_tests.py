"""Load test plans: generate, validate and publish batch files, and verify each run's results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapeline.functions.contract import PUSH_TOPIC
from tapeline.jobs import load_tests
from tapeline.operators import (
    load_batches,
    load_evidence,
    load_reports,
    load_runs,
    load_safety,
)
from tapeline.sinks.lake import Lake
from tapeline.sinks.topics import FileTopic
from tapeline.sources.tables import read_repartitioned, read_table, read_tables


def _read_receipts_and_logs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    receipts = read_table(spark, data_dir, "publish_receipts")
    return receipts, read_repartitioned(spark, data_dir, "service_logs")


def generate_load_batches(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write a batch file for every planned run and return the events.

    Generation is deterministic, so runs are comparable. A run with an unknown size or a malformed
    timestamp gets no file and is reported with the reason.
    """
    runs = read_table(spark, data_dir, "load_runs")
    load_tests.write_batch_files(Lake(spark, out), runs)
    return load_batches.generate_events(runs)


def validate_load_batches(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Validate every run's batch file, write the JSON reports, and return one result per run.

    A file must contain exactly the planned IDs, in order, as messages the worker would accept.
    Otherwise a load test failure would be indistinguishable from a corrupt input file.
    """
    runs, lines = read_tables(spark, data_dir, "load_runs", "batch_lines")
    return load_tests.validate_batches(Lake(spark, out), runs, lines)


def load_report_errors(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write the validation reports and return each error with its expected and actual values.

    Each run's errors are numbered in report order: file-level errors, malformed lines, failed
    checks on the remaining lines, then duplicate IDs.
    """
    lake = Lake(spark, out)
    load_tests.validate_batches(
        lake, *read_tables(spark, data_dir, "load_runs", "batch_lines")
    )
    return load_reports.number_errors(lake.snapshots("batch_errors").read())


def publish_load_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = PUSH_TOPIC,
    out: str | None = None,
) -> DataFrame:
    """Publish the files that pass validation and return each receipt with its sent message.

    Receipts are stored in a lake table modeled on ``publish_receipts``, so a run can be evaluated
    from its own output. Publishing is idempotent.
    """
    lake = Lake(spark, out)
    output_topic = FileTopic(lake, topic)
    runs, lines = read_tables(spark, data_dir, "load_runs", "batch_lines")
    load_tests.publish_batches(lake, runs, lines, output_topic)
    sent_messages = load_batches.sent_messages(output_topic.read()).drop("run_id")
    published = lake.publish_receipts.read().join(sent_messages, "message_id")
    receipt_columns = ("receipt_id", "message_id", "published_at")
    return published.select(
        "run_id", "position", "event_id", "topic", "message", *receipt_columns
    )


def prepare_load_batches(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write every planned run's batch file, then read the files back and validate them."""
    lake = Lake(spark, out)
    runs = read_table(spark, data_dir, "load_runs")
    lines = load_tests.read_batch_files(spark, load_tests.write_batch_files(lake, runs))
    return load_tests.validate_batches(lake, runs, lines)


def batch_line_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every failed check for each line of the batch files."""
    runs, lines = read_tables(spark, data_dir, "load_runs", "batch_lines")
    return load_batches.violations(load_batches.check_lines(runs, lines))


def batch_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, unexpected, duplicate and out-of-order event IDs in each run's batch file."""
    return load_batches.audit_ids(
        *read_tables(spark, data_dir, "load_runs", "batch_lines")
    )


def load_test_round_trip(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Validate, publish and ingest the batch files, then refresh and return the minute aggregates.

    A file with any error is skipped entirely. Valid files go through a topic table and the same
    ingest path as live messages.
    """
    lake = Lake(spark, out)
    load_tests.run_load_tests(
        lake, *read_tables(spark, data_dir, "load_runs", "batch_lines")
    )
    return lake.minute_aggregates.read().drop("updated_at")


def publish_throughput(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write and return each run's publish summary: calls, errors, duration and rate."""
    receipts = read_table(spark, data_dir, "publish_receipts")
    return load_tests.write_publish_summaries(Lake(spark, out), receipts)


def event_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every pushed event across publish receipts, the worker log and the event table."""
    events = read_table(spark, data_dir, "market_events")
    return load_runs.reconcile(*_read_receipts_and_logs(spark, data_dir), events)


def backlog_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's per-minute backlog of published but unprocessed events."""
    return load_runs.backlog_by_minute(*_read_receipts_and_logs(spark, data_dir))


def load_run_drain_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run's backlog started draining in time and returned to zero."""
    return load_runs.drain_verdicts(*_read_receipts_and_logs(spark, data_dir))


def load_run_acceptance(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write and return the acceptance criteria results for each published run.

    Every event must be acknowledged and logged as processed, with none logged as failed. The
    processed counter must reach the run's size, the run's trades must be readable, and a refresh
    must have run afterwards.
    """
    runs, events = read_tables(spark, data_dir, "load_runs", "market_events")
    criteria = load_evidence.evaluate_acceptance(
        runs, *_read_receipts_and_logs(spark, data_dir), events
    )
    return Lake(spark, out).snapshots("run_acceptance").write(criteria)


def load_run_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's stored trades per symbol and check whether the rollup includes them."""
    tables = read_tables(
        spark, data_dir, "load_runs", "market_events", "minute_aggregates"
    )
    return load_evidence.verify_read_back(*tables)


def load_run_safety_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run ran in isolation, stopped on a failed publish and had no errors.

    A run is active from its first publish call until its last call or its last processed event.
    """
    return load_safety.audit_runs(*_read_receipts_and_logs(spark, data_dir))
