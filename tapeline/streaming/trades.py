"""Streaming jobs that merge, deduplicate and enrich trades, or route them by lateness."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.functions.clock import MINUTE
from tapeline.operators import deliveries, enrichment, lag, repeats
from tapeline.sinks.lake import Lake
from tapeline.streaming.runner import StreamJob
from tapeline.workspace import cached, run_concurrently

_TRADE_SCHEMA = """
    event_id STRING, symbol STRING, price DECIMAL(18,8), quantity DECIMAL(18,8),
    event_timestamp TIMESTAMP"""


class IngestPathMerger(StreamJob):
    """Merge the topic and push ingest paths into one trade stream, deduplicated by event ID.

    The state store holds each event's first delivery. It is selected with an aggregation because
    ``dropDuplicates`` would keep an arbitrary duplicate within a micro-batch, and would shuffle all
    duplicates of a hot key to one task.
    """

    name = "merged_trades"
    reads = ("topic_records", "push_requests")

    def __init__(self, lake: Lake):
        super().__init__(lake)
        schema = f"{_TRADE_SCHEMA}, arrived_at TIMESTAMP, source_topic STRING"
        self.output = lake.batches(self.name, schema)

    def transform(self, records: DataFrame, requests: DataFrame) -> DataFrame:
        delivery = F.struct(
            *deliveries.ARRIVAL_ORDER, *deliveries.TRADE_VALUES, "source_topic"
        )
        # In a streaming query this is the micro-batch timestamp, which is stable across retries.
        batch_time = F.current_timestamp()
        is_new = F.expr("min(batch_time) = max(batch_time) AS is_new")
        return (
            deliveries.filter_valid(deliveries.from_topic_and_push(records, requests))
            .withColumn("batch_time", batch_time)
            .groupBy("event_id")
            .agg(F.min(delivery).alias("first"), is_new)
            .filter("is_new")
            .select("event_id", "first.*")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.output.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.output.read()


class RepeatFilter(StreamJob):
    """Emit a topic's valid messages, dropping duplicates of events emitted within the TTL."""

    name = "deduplicated_records"
    reads = ("topic_records",)

    def __init__(self, lake: Lake, memory_seconds: int = repeats.DEDUP_TTL_SECONDS):
        super().__init__(lake)
        self.memory_seconds = memory_seconds
        self.output = lake.batches(
            self.name,
            f"partition_id BIGINT, record_offset BIGINT, arrived_at TIMESTAMP, {_TRADE_SCHEMA}",
        )
        self.memory = lake.carried_state(self.name, repeats.DEDUP_STATE_SCHEMA)

    def transform(self, records: DataFrame) -> DataFrame:
        return deliveries.filter_valid(deliveries.from_topic(records)).select(
            *self.output.schema.names
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        state = self.memory.before(batch_id)
        ttl_seconds = self.memory_seconds
        with cached(batch_df) as records:
            self.output.write(
                repeats.deduplicate_within_ttl(records, state, ttl_seconds), batch_id
            )
            emitted = self.output.read_batch(batch_id)
            self.memory.leave(
                repeats.update_dedup_state(state, emitted, records, ttl_seconds),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.output.read()


class LateSplit(StreamJob):
    """Route trades to ``late`` or ``on_time`` by their lag behind the symbol's high watermark.

    Spark's built-in watermark is unsuitable: it is global across symbols, advances only between
    micro-batches, and drops late rows.
    """

    name = "late_split"
    reads = ("market_events",)

    def __init__(self, lake: Lake, tolerance_seconds: float = 10 * MINUTE):
        super().__init__(lake)
        self.tolerance_seconds = tolerance_seconds
        base_schema = f"{_TRADE_SCHEMA}, ingested_at TIMESTAMP"
        self.on_time = lake.batches("on_time_trades", base_schema)
        late_schema = f"{base_schema}, high_mark TIMESTAMP, behind_seconds DOUBLE"
        self.late = lake.batches("late_trades", late_schema)
        self.marks = lake.carried_state(self.name, "symbol STRING, high_mark TIMESTAMP")

    def transform(self, events: DataFrame) -> DataFrame:
        return events.select(*self.on_time.schema.names)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        watermarks = self.marks.before(batch_id)
        is_late = (F.col("behind_seconds") > self.tolerance_seconds).eqNullSafe(True)
        with (
            cached(batch_df) as events,
            cached(lag.with_high_watermarks(events, watermarks)) as lag_df,
        ):
            run_concurrently(
                self.lake.spark,
                lambda: self.late.write(lag_df.filter(is_late), batch_id),
                lambda: self.on_time.write(lag_df.filter(~is_late), batch_id),
                lambda: self.marks.leave(
                    lag.advance_high_watermarks(events, watermarks), batch_id
                ),
            )

    def result(self) -> DataFrame:
        return self.late.read()


class TradeEnrichment(StreamJob):
    """Enrich each trade with its symbol's latest stored minute average.

    ``aggregates`` is called for every micro-batch, so it can pick up table refreshes.
    """

    name = "enriched_trades"
    reads = ("market_events",)

    def __init__(self, lake: Lake, aggregates: Callable[[], DataFrame] | None = None):
        super().__init__(lake)
        self.aggregates = aggregates or lake.minute_aggregates.read
        self.output = lake.batches(self.name, enrichment.ENRICHED_TRADES_SCHEMA)

    def transform(self, events: DataFrame) -> DataFrame:
        return events.select(*enrichment.TRADE_COLUMNS)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with (
            cached(batch_df) as trades,
            cached(
                enrichment.prune_minute_aggregates(trades, self.aggregates())
            ) as minute_aggs,
        ):
            self.output.write(enrichment.enrich(trades, minute_aggs), batch_id)

    def result(self) -> DataFrame:
        return self.output.read()
