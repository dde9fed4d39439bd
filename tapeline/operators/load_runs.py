"""Track published events through publish receipts, worker logs and the event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.clock import MINUTE, floor_time, seconds_between, add_seconds
from tapeline.functions.contract import PUSH_TOPIC
from tapeline.functions.documents import evaluate_once
from tapeline.operators import counters, logs
from tapeline.operators.joins import asof_join
from tapeline.operators.ordering import OrderedScan, greatest, total
from tapeline.operators.series import time_grid
from tapeline.workspace import materialize, materialize_all

# Load test time limits: how soon the backlog must start draining, and how long an unprocessed
# message is retained.
DRAIN_START_SECONDS = 5 * MINUTE
RETENTION_SECONDS = 10 * MINUTE


def filter_acknowledged(receipts: DataFrame) -> DataFrame:
    """Return the receipts of successful publish calls."""
    return receipts.filter("message_id IS NOT NULL")


def processed_events(entries: DataFrame) -> DataFrame:
    """Return ``event_id`` and ``processed_at`` for each worker success, including duplicates."""
    counter = counters.WORKER_PROCESSED
    lines = logs.with_fields(entries.filter(counter.may_count()))
    return (
        evaluate_once(lines, processed_id=F.when(counter.counts(), F.col("event_id")))
        .filter("processed_id IS NOT NULL")
        .selectExpr("processed_id AS event_id", "logged_at AS processed_at")
    )


def _with_first_processing(published: DataFrame, processed: DataFrame) -> DataFrame:
    return asof_join(
        published, processed, "event_id", "published_at", "processed_at", forward=True
    )


def match_receipts(
    receipts: DataFrame,
    processed: DataFrame,
    retention_seconds: int = RETENTION_SECONDS,
) -> DataFrame:
    """Mark each receipt's event as ``processed`` within the retention period or ``expired``."""
    in_retention = seconds_between("published_at", "processed_at") <= retention_seconds
    return _with_first_processing(receipts, processed).withColumns(
        {
            "processed_at": F.when(in_retention, F.col("processed_at")),
            "wait_seconds": F.when(
                in_retention, seconds_between("published_at", "processed_at")
            ),
            "outcome": F.when(in_retention, "processed").otherwise("expired"),
        }
    )


def publish_summary(receipts: DataFrame) -> DataFrame:
    """Summarize each run's calls, acks, errors, first and last message, duration and throughput."""
    calls = (
        receipts.filter("run_id IS NOT NULL").drop("event_id", "error_text").distinct()
    )
    sort_key = F.expr("IF(message_id IS NULL, NULL, struct(published_at, receipt_id))")
    elapsed = seconds_between(F.min("published_at"), F.max("published_at"))
    return calls.groupBy("run_id").agg(
        F.count("*").alias("call_count"),
        F.count("message_id").alias("published_count"),
        F.count_distinct("message_id").alias("message_id_count"),
        F.count_if(F.isnull("message_id")).alias("error_count"),
        F.min_by("message_id", sort_key).alias("first_message_id"),
        F.max_by("message_id", sort_key).alias("last_message_id"),
        elapsed.alias("elapsed_seconds"),
        F.try_divide(F.count("message_id"), elapsed).alias("messages_per_second"),
    )


def reconcile(receipts: DataFrame, entries: DataFrame, events: DataFrame) -> DataFrame:
    """Reconcile every event that any of the three sources links to the push path.

    The sources are unioned and aggregated, which takes one shuffle where joins would take two.
    """
    published = (
        filter_acknowledged(receipts)
        .select("receipt_id", "event_id", "published_at")
        .distinct()
    )
    logged = logs.outcome_lines(entries, [logs.WORKER], "event_id")
    stored = events.select(
        "event_id",
        "ingested_at",
        (F.col("source_topic") == PUSH_TOPIC).alias("by_push"),
    )
    combined = published.unionByName(logged, True).unionByName(stored, True)
    return (
        combined.filter("event_id IS NOT NULL")
        .groupBy("event_id")
        .agg(
            F.count("published_at").alias("publish_count"),
            F.expr("count_if(status = 'ok') AS ok_count"),
            F.expr("count_if(status = 'error') AS error_count"),
            F.expr("max(ingested_at) IS NOT NULL AS stored"),
            F.bool_or("by_push").alias("by_push"),
            seconds_between(F.min("published_at"), F.max("ingested_at")).alias(
                "seconds_to_store"
            ),
        )
        .filter("by_push OR publish_count + ok_count + error_count > 0")
        .selectExpr(
            "* EXCEPT (by_push, seconds_to_store)",
            """CASE WHEN publish_count = 0 THEN 'unpublished'
                    WHEN NOT stored THEN 'lost'
                    WHEN ok_count = 0 THEN 'unlogged'
                    ELSE 'complete' END AS verdict""",
            "seconds_to_store",
        )
    )


def backlog_changes(receipts: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row when each event in a run is published and another when it is processed."""
    published = (
        filter_acknowledged(receipts)
        .filter("run_id IS NOT NULL")
        .groupBy("run_id", "event_id")
        .agg(F.min("published_at").alias("published_at"))
    )
    # Deduplicate first: identical rows tie on every column, so the ordered scan cannot split them.
    processed = processed_events(entries).distinct()
    return (
        _with_first_processing(*materialize_all(published, processed))
        .selectExpr(
            "run_id",
            "stack(2, published_at, 1, 0, processed_at, 0, 1) AS (at, published, processed)",
        )
        .filter("at IS NOT NULL")
    )


def _sum_backlog_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy("run_id", "at").agg(
        F.sum("published").alias("published"), F.sum("processed").alias("processed")
    )


def backlog_by_minute(receipts: DataFrame, entries: DataFrame) -> DataFrame:
    """Count published, processed and pending events for every minute of each run."""
    changes = backlog_changes(receipts, entries).withColumn(
        "at", floor_time("at", MINUTE)
    )
    # After aggregation, a window partition has at most one row per minute, regardless of volume.
    run_window = Window.partitionBy("run_id").orderBy("at")
    active_minutes = _sum_backlog_changes(changes).withColumns(
        {
            "backlog": F.expr("sum(published - processed)").over(run_window),
            "lasts_through": F.coalesce(
                add_seconds(F.lead("at").over(run_window), -MINUTE), "at"
            ),
        }
    )
    return time_grid(
        active_minutes, "at", "lasts_through", MINUTE, "bucket_start"
    ).selectExpr(
        "run_id",
        "bucket_start",
        "IF(bucket_start = at, published, 0) AS published",
        "IF(bucket_start = at, processed, 0) AS processed",
        "backlog",
    )


def drain_verdicts(receipts: DataFrame, entries: DataFrame) -> DataFrame:
    """Classify each run's backlog as ``drained``, ``undrained`` or ``stalled``."""
    changes = materialize(_sum_backlog_changes(backlog_changes(receipts, entries)))
    running_backlog = OrderedScan.of(changes, ["at"], by=["run_id"]).annotate(
        changes.withColumn("change", F.col("published") - F.col("processed")),
        before={"waiting": total("change")},
        overall={"publish_done_at": greatest(F.expr("IF(published > 0, at, NULL)"))},
    )
    elapsed = seconds_between("publish_done_at", "at")
    return (
        running_backlog.groupBy("run_id", "publish_done_at")
        .agg(
            F.expr("max(waiting + change) AS peak_backlog"),
            F.sum("change").alias("final_backlog"),
            F.max("at").alias("last_change_at"),
            F.sum(F.when(elapsed <= 0, F.col("change"))).alias("backlog_when_done"),
            F.bool_or((elapsed > 0) & (elapsed <= DRAIN_START_SECONDS)).alias(
                "fell_in_time"
            ),
        )
        .selectExpr(
            "run_id",
            "publish_done_at",
            "peak_backlog",
            "final_backlog",
            "IF(final_backlog = 0, last_change_at, NULL) AS drained_at",
            """CASE WHEN backlog_when_done > 0 AND NOT fell_in_time THEN 'stalled'
                    WHEN final_backlog > 0 THEN 'undrained'
                    ELSE 'drained' END AS verdict""",
        )
    )
