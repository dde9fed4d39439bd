"""Load test jobs: generate batch files, validate them, and run them through ingest and refresh."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline import files
from tapeline.functions.clock import timestamp_literal
from tapeline.functions.contract import STREAM_TOPIC
from tapeline.functions.documents import to_sorted_json
from tapeline.jobs.ingest import store_deliveries
from tapeline.jobs.refresh import refresh_all
from tapeline.operators import deliveries, load_batches, load_reports, load_runs
from tapeline.operators.ordering import OrderedScan
from tapeline.sinks.lake import Lake
from tapeline.sinks.topics import FileTopic
from tapeline.sources import schemas
from tapeline.sources.json_lines import read_numbered_lines
from tapeline.sources.tables import empty_table
from tapeline.workspace import run_concurrently, materialize, scratch_scope


def write_batch_files(lake: Lake, runs: DataFrame) -> str:
    """Write a JSON Lines file per valid run, report invalid runs, and return the output folder."""
    lines = load_batches.file_lines(load_batches.generate_events(runs))
    folder, _ = run_concurrently(
        lake.spark,
        lambda: lake.snapshots("load_batches").write_lines(lines, "run_id"),
        lambda: lake.snapshots("refused_runs").write(load_batches.refused_runs(runs)),
    )
    return folder


def read_batch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines written by ``write_batch_files``, with their run id and line number."""
    run_id = F.regexp_extract("file_path", r"/run_id=(-?\d+)/[^/]+$", 1).cast("bigint")
    return read_numbered_lines(spark, folder).select(
        run_id.alias("run_id"), "line_no", "line_text"
    )


def read_single_run(
    spark: SparkSession, path: str, expected_size: int, prefix_timestamp: str
) -> tuple[DataFrame, DataFrame]:
    """Read one file as a run and its lines for ``validate_batches``; a missing file has none."""
    run = spark.createDataFrame(
        [(1, path, expected_size, prefix_timestamp)], schemas.LOAD_RUNS
    )
    if not files.exists(spark, path):
        return run, empty_table(spark, schemas.BATCH_LINES)
    return run, read_numbered_lines(spark, path).selectExpr(
        "1L AS run_id", "line_no", "line_text"
    )


def validate_batches(lake: Lake, runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Validate each run's file and return the results.

    Results are written to the ``batch_verdicts`` and ``batch_errors`` tables, and to
    ``batch_reports`` as one JSON file per run.
    """
    with scratch_scope():
        checked_lines = materialize(load_batches.check_lines(runs, lines))
        results = lake.snapshots("batch_verdicts").write(
            load_reports.validate_runs(runs, checked_lines)
        )
        errors = lake.snapshots("batch_errors").write(
            load_reports.errors(results, checked_lines)
        )
    reports = load_reports.report_lines(results, errors)
    lake.snapshots("batch_reports").write_lines(reports, "run_id")
    return results.drop("file_errors")


def publish_batches(
    lake: Lake, runs: DataFrame, lines: DataFrame, topic: FileTopic
) -> None:
    """Publish each line of the valid files, writing a receipt per message and a summary per run.

    Message ids are derived from the run and position, so republishing a file is idempotent.
    Receipts are built only from messages read back from the topic: a failed send aborts the job,
    and a message missing from the topic is never acknowledged.
    """
    valid_run_ids = (
        validate_batches(lake, runs, lines).filter("status = 'ok'").select("run_id")
    )
    topic.send(
        load_batches.outgoing_messages(runs.join(valid_run_ids, "run_id"), lines)
    )
    with scratch_scope():
        receipts = lake.publish_receipts
        sent = load_batches.sent_messages(topic.read())
        unacknowledged = sent.join(
            receipts.read().select("message_id"), "message_id", "left_anti"
        )
        staged = receipts.stage(
            load_batches.with_event_id(unacknowledged).drop("message")
        )
        max_id = (
            0
            if receipts.is_blank()
            else receipts.read().agg(F.max("receipt_id")).first()[0]
        )
        ordered_scan = OrderedScan.of(
            staged.rows, ["run_id", "position"], row_count=staged.count
        )
        receipt_columns = {
            "receipt_id": F.col("place") + (max_id or 0),
            "published_at": timestamp_literal(datetime.now(UTC)),
            "error_text": F.lit(None).cast("string"),
        }
        receipts.append(
            ordered_scan.number(staged.rows, "place").withColumns(receipt_columns)
        )
    write_publish_summaries(lake, receipts.read())


def run_load_tests(lake: Lake, runs: DataFrame, lines: DataFrame) -> int:
    """Publish and ingest the valid files, refresh the rollup, and return the refreshed row count.

    Each run maps to a topic partition and each position to an offset. If runs published together
    share an event id, deduplication therefore keeps the event from the lowest run id.
    """
    topic = FileTopic(lake, STREAM_TOPIC)
    publish_batches(lake, runs, lines, topic)
    publish_times = lake.publish_receipts.read().select("message_id", "published_at")
    records = (
        load_batches.sent_messages(topic.read())
        .join(publish_times, "message_id")
        .selectExpr(
            "run_id AS partition_id",
            "position AS record_offset",
            "binary(message) AS payload",
            "published_at AS arrived_at",
        )
    )
    store_deliveries(lake, deliveries.from_topic(records))
    return refresh_all(lake)


def write_publish_summaries(lake: Lake, receipts: DataFrame) -> DataFrame:
    """Write each run's summary as a table row and as a JSON line, and return the rows."""
    summaries = lake.snapshots("publish_totals").write(
        load_runs.publish_summary(receipts)
    )
    summary_json = to_sorted_json(**{name: F.col(name) for name in summaries.columns})
    lake.snapshots("publish_summaries").write_lines(
        summaries.select(summary_json.alias("summary"))
    )
    return summaries
