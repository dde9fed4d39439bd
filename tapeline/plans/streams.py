"""Streaming jobs that replay historical data in arrival order.

The data is split into ``batches`` micro-batches; results do not depend on the batch count. When
``out`` points to a lake, a stopped query resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.clock import timestamp_literal
from tapeline.operators import counters, logs
from tapeline.plans.inputs import create_lake_with_events, create_lake_with_rollup
from tapeline.sinks.lake import Lake
from tapeline.sources.tables import read_repartitioned, read_table, stream_table
from tapeline.streaming.aggregates import (
    LiveMinuteAggregates,
    SlidingVolume,
    SymbolBoard,
)
from tapeline.streaming.consumer import TopicConsumer
from tapeline.streaming.runner import REPLAY_BATCHES, Feed
from tapeline.streaming.tracking import DeliveryTracker, ErrorAlerts, PublishMatcher
from tapeline.streaming.trades import (
    LateSplit,
    IngestPathMerger,
    RepeatFilter,
    TradeEnrichment,
)


def _read_topic_feed(spark: SparkSession, data_dir: str) -> Feed:
    return read_repartitioned(spark, data_dir, "topic_records"), "arrived_at"


def _read_push_feed(spark: SparkSession, data_dir: str) -> Feed:
    return read_repartitioned(spark, data_dir, "push_requests"), "received_at"


def _read_trade_feed(spark: SparkSession, data_dir: str, *extra_columns: str) -> Feed:
    columns = (
        "symbol",
        "price",
        "quantity",
        "event_timestamp",
        "ingested_at",
        *extra_columns,
    )
    return read_table(spark, data_dir, "market_events").select(*columns), "ingested_at"


def _read_log_feed(
    spark: SparkSession, data_dir: str, *watched: counters.LogCounter
) -> Feed:
    counter_filter = logs.any_of([counter.may_count() for counter in watched])
    return (
        read_repartitioned(spark, data_dir, "service_logs").filter(counter_filter),
        "received_at",
    )


def topic_ingest_job(
    spark: SparkSession,
    data_dir: str,
    *,
    refresh_interval: str | None = None,
    batches: int = REPLAY_BATCHES,
    out: str | None = None,
) -> DataFrame:
    """Run the topic consumer over all pending records, and return the event table.

    Each micro-batch quarantines invalid records, appends metric samples and log lines, and stores
    the first valid message of each new event. The minute aggregates are refreshed every
    ``refresh_interval`` messages (25 by default) and at the end of the run.
    """
    job = TopicConsumer(
        create_lake_with_rollup(spark, data_dir, out), refresh_interval=refresh_interval
    )
    return job.replay(_read_topic_feed(spark, data_dir), batches=batches)


def replay_after_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    stopped_at: str = "2026-03-12T00:00:00Z",
    out: str | None = None,
) -> DataFrame:
    """Consume until ``stopped_at``, restart from the earliest offset, and report on both runs.

    The second consumer has no checkpoint. It reprocesses every record but inserts only the trades
    that the first run did not reach, so losing the consumer offsets is safe.
    """
    lake = create_lake_with_events(spark, data_dir, out)
    topic_stream = stream_table(spark, data_dir, "topic_records")

    def run_consumer(run_no: int, records: DataFrame) -> DataFrame:
        job = TopicConsumer(lake, f"consumer_{run_no}", refreshes=False)
        job.catch_up(records)
        return job.progress().select(F.lit(run_no).alias("run_no"), "*")

    first_run_progress = run_consumer(
        1, topic_stream.filter(F.col("arrived_at") < timestamp_literal(stopped_at))
    )
    return first_run_progress.union(run_consumer(2, topic_stream))


def stream_minute_aggregates(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = REPLAY_BATCHES,
    out: str | None = None,
) -> DataFrame:
    """Maintain minute aggregates, including late count and lag, from the trade stream.

    Totals are kept in the state store without a watermark, and after each micro-batch the changed
    windows are upserted into a table.
    """
    job = LiveMinuteAggregates(Lake(spark, out))
    return job.replay(_read_trade_feed(spark, data_dir), batches=batches)


def stream_sliding_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = REPLAY_BATCHES,
    out: str | None = None,
) -> DataFrame:
    """Compute volume and average price per symbol over five-minute windows sliding every minute."""
    job = SlidingVolume(Lake(spark, out))
    return job.replay(_read_trade_feed(spark, data_dir), batches=batches)


def stream_symbol_state(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = REPLAY_BATCHES,
    out: str | None = None,
) -> DataFrame:
    """Track the latest trade and running totals for each symbol."""
    job = SymbolBoard(Lake(spark, out))
    return job.replay(_read_trade_feed(spark, data_dir, "event_id"), batches=batches)


def stream_late_event_split(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = REPLAY_BATCHES,
    out: str | None = None,
) -> DataFrame:
    """Return the trades that arrive more than ten minutes behind their symbol's high-water mark.

    The high-water mark is the maximum event time among the symbol's earlier arrivals. On-time
    trades are routed to a separate output, so no trade is dropped.
    """
    job = LateSplit(Lake(spark, out))
    late_trades = job.replay(
        _read_trade_feed(spark, data_dir, "event_id"), batches=batches
    )
    return late_trades.drop("price", "quantity")


def stream_enrich_trades(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = REPLAY_BATCHES,
    out: str | None = None,
) -> DataFrame:
    """Enrich each trade with its value and its ratio to the latest stored minute average.

    Only windows that closed by the trade's event time are used, with no lookback limit, so a trade
    is never compared with an average that includes it.
    """
    aggregates = read_table(spark, data_dir, "minute_aggregates")
    job = TradeEnrichment(Lake(spark, out), lambda: aggregates)
    return job.replay(_read_trade_feed(spark, data_dir, "event_id"), batches=batches)


def stream_merge_paths(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = REPLAY_BATCHES,
    out: str | None = None,
) -> DataFrame:
    """Merge the topic and push streams, keeping the first valid delivery of each event."""
    job = IngestPathMerger(Lake(spark, out))
    return job.replay(
        _read_topic_feed(spark, data_dir),
        _read_push_feed(spark, data_dir),
        batches=batches,
    )


def stream_deduplicate(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = REPLAY_BATCHES,
    out: str | None = None,
) -> DataFrame:
    """Deduplicate valid topic messages within ten minutes of the last emitted copy.

    Expired IDs are evicted, so state stays small on an unbounded topic. A dropped duplicate does
    not extend the ten-minute window.
    """
    job = RepeatFilter(Lake(spark, out))
    return job.replay(_read_topic_feed(spark, data_dir), batches=batches)


def stream_delivery_state(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = REPLAY_BATCHES,
    out: str | None = None,
) -> DataFrame:
    """Track whether each push message is acknowledged, retrying or dead-lettered.

    A message reaches a terminal state on a success within five attempts, or on the fifth failure.
    It is written to the dead-letter output once, in the micro-batch that exhausts its retries.
    """
    job = DeliveryTracker(Lake(spark, out))
    return job.replay(_read_push_feed(spark, data_dir), batches=batches).drop(
        "first_received_at"
    )


def stream_error_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = REPLAY_BATCHES,
    out: str | None = None,
) -> DataFrame:
    """Generate error alerts from the log stream, handling duplicate and late entries."""
    job = ErrorAlerts(Lake(spark, out))
    return job.replay(
        _read_log_feed(spark, data_dir, *counters.ERROR_COUNTERS), batches=batches
    )


def stream_publish_match(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = REPLAY_BATCHES,
    out: str | None = None,
) -> DataFrame:
    """Check whether each published message was processed within its ten-minute retention period."""
    receipt_feed = read_table(spark, data_dir, "publish_receipts"), "published_at"
    log_feed = _read_log_feed(spark, data_dir, counters.WORKER_PROCESSED)
    job = PublishMatcher(Lake(spark, out))
    return job.replay(receipt_feed, log_feed, batches=batches)
