"""Reporting for the topic consumer: metric samples, progress and triggered refreshes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.clock import seconds_between
from tapeline.functions.documents import to_sorted_json
from tapeline.operators import messages, rollup
from tapeline.operators.deliveries import TOPIC_ORDER, filter_valid
from tapeline.operators.joins import anti_join_stored
from tapeline.operators.ordering import OrderedScan, first_per_key, count_aggregate
from tapeline.workspace import cached, materialize, materialize_all

# The names of the consumer's four metric series.
PROCESSED_TOTAL = "events_processed_total"
LATEST_OFFSET = "latest_processed_offset"
PROCESSING_LAG = "processing_lag_seconds"
ERRORS_TOTAL = "consumer_errors_total"

DEFAULT_REFRESH_INTERVAL = 25


def refresh_interval(setting: str | int | None) -> int:
    """Parse the number of messages between refreshes, defaulting if not a positive integer."""
    text = str(setting).strip().removeprefix("+")
    return int(text) if text.isdecimal() and int(text) > 0 else DEFAULT_REFRESH_INTERVAL


def _lag() -> Column:
    return seconds_between("event_timestamp", "arrived_at")


def metric_samples(
    deliveries: DataFrame,
    prior_processed: int = 0,
    last_metric_id: int = 0,
    count: int | None = None,
) -> DataFrame:
    """Build the metric samples for a batch: three per valid message, one per invalid message.

    ``prior_processed`` and ``last_metric_id`` are the running total and the last sample id before
    this batch. ``count`` is the batch size, if known. ``deliveries`` is read several times.
    """
    records = deliveries.select(
        *TOPIC_ORDER, F.isnull("fault").alias("ok"), _lag().alias("lag")
    )
    running_counts = OrderedScan.of(records, TOPIC_ORDER, row_count=count).annotate(
        records,
        {"read_before": count_aggregate(), "ok_before": count_aggregate(F.col("ok"))},
    )
    samples_sql = f"""
        IF(ok,
           map('{PROCESSED_TOTAL}', double({prior_processed} + ok_before + 1),
               '{LATEST_OFFSET}', double(record_offset),
               '{PROCESSING_LAG}', lag),
           map('{ERRORS_TOTAL}', 1D))"""
    exploded = running_counts.selectExpr(
        "*", f"posexplode({samples_sql}) AS (nth, metric_name, metric_value)"
    )
    return exploded.selectExpr(
        f"{last_metric_id} + read_before + 2 * ok_before + nth + 1 AS metric_id",
        "partition_id",
        "record_offset",
        "metric_name",
        "metric_value",
        "arrived_at AS measured_at",
    )


def sample_count(processed_count: int, rejected_count: int) -> int:
    """Return the number of samples ``metric_samples`` emits for the given message counts."""
    return 3 * processed_count + rejected_count


def log_records(deliveries: DataFrame) -> DataFrame:
    """Build the consumer's JSON log line for each record, with lag rounded to the millisecond."""
    success_line = to_sorted_json(
        status=F.lit("processed"),
        event_id=F.col("event_id"),
        offset=F.col("record_offset"),
        processing_lag_seconds=F.round(_lag(), 3),
    )
    error_line = to_sorted_json(
        status=F.lit("error"), error=messages.fault_explanation()
    )
    return deliveries.select(
        "partition_id",
        "record_offset",
        F.col("arrived_at").alias("logged_at"),
        F.when(F.isnull("fault"), success_line)
        .otherwise(error_line)
        .alias("line_text"),
    )


def partition_progress(deliveries: DataFrame) -> DataFrame:
    """Summarize record counts, missing offsets and the latest success per topic partition."""
    valid_arrival_order = F.expr(
        "IF(fault IS NULL, struct(arrived_at, record_offset), NULL)"
    )
    progress = deliveries.groupBy("partition_id").agg(
        F.count("*").alias("record_count"),
        F.count("fault").alias("rejected"),
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
        F.max_by(
            F.struct("record_offset", _lag().alias("lag")), valid_arrival_order
        ).alias("latest"),
    )
    return progress.selectExpr(
        "partition_id",
        "record_count",
        "record_count - rejected AS processed",
        "rejected",
        "first_offset",
        "last_offset",
        "last_offset - first_offset - (record_count - 1) AS missing_offsets",
        "latest.record_offset AS latest_processed_offset",
        "latest.lag AS latest_lag_seconds",
    )


def batch_progress(deliveries: DataFrame, new_events: DataFrame) -> DataFrame:
    """Count records read, processed and rejected, and trades inserted, per topic partition."""
    outcomes = deliveries.selectExpr(
        "partition_id", "IF(fault IS NULL, 'ok', 'faulty') AS kind"
    )
    combined = outcomes.union(new_events.selectExpr("partition_id", "'new'"))
    return combined.groupBy("partition_id").agg(
        F.expr("count_if(kind != 'new') AS records_read"),
        F.expr("count_if(kind = 'ok') AS processed"),
        F.expr("count_if(kind = 'faulty') AS rejected"),
        F.expr("count_if(kind = 'new') AS inserted"),
    )


def triggered_refreshes(
    deliveries: DataFrame, events: DataFrame, interval: int
) -> DataFrame:
    """Return one refresh per ``interval`` valid messages, with the row count it would write.

    A full refresh writes one row per window with a trade. That count grows by one for each
    message that inserts the first trade of a window, so a single running count of those messages
    covers all refreshes.
    """
    processed, stored_windows = materialize_all(
        filter_valid(deliveries).select(
            *TOPIC_ORDER, "event_id", "symbol", rollup.window_start()
        ),
        rollup.distinct_windows(events),
    )
    with cached(first_per_key(processed, ["event_id"], TOPIC_ORDER)) as deduplicated:
        inserted = anti_join_stored(deduplicated, events, ["event_id"]).drop("event_id")
        new_window_markers = materialize(
            first_per_key(inserted, rollup.KEYS, TOPIC_ORDER)
            .join(stored_windows, rollup.KEYS, "left_anti")
            .select(*TOPIC_ORDER)
        )
    # Each new-window marker sorts immediately before the message that creates the window.
    timeline = new_window_markers.withColumn("is_message", F.lit(False)).unionByName(
        processed.select(*TOPIC_ORDER, F.lit(True).alias("is_message"))
    )
    running_counts = OrderedScan.of(timeline, [*TOPIC_ORDER, "is_message"]).annotate(
        timeline,
        {
            "earlier": count_aggregate(F.col("is_message")),
            "opened": count_aggregate(~F.col("is_message")),
        },
    )
    return running_counts.filter(
        f"is_message AND (earlier + 1) % {interval} = 0"
    ).select(
        (F.col("earlier") + 1).alias("processed"),
        "partition_id",
        "record_offset",
        "arrived_at",
        (stored_windows.agg(F.count("*")).scalar() + F.col("opened")).alias(
            "affected_rows"
        ),
    )
