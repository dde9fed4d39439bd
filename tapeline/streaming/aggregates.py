"""Streaming trade aggregations, upserted into output tables.

None of them uses a watermark: late trades are always included, and the latest windows are written
before they close. Spark performs partial aggregation before the shuffle, so a hot symbol reaches
the state store as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.operators import lag, rollup, summaries
from tapeline.sinks.lake import Lake
from tapeline.sources import schemas
from tapeline.sources.tables import empty_table
from tapeline.streaming.runner import StreamJob


class _UpsertedAggregate(StreamJob):
    """Upserts only the rows a micro-batch changed. Rows hold totals, so retries are idempotent."""

    reads = ("market_events",)

    def __init__(self, lake: Lake, *keys: str):
        super().__init__(lake)
        schema = self.transform(empty_table(lake.spark, schemas.MARKET_EVENTS)).schema
        self.table = lake.change_log(self.name, schema, *keys)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class LiveMinuteAggregates(_UpsertedAggregate):
    """The minute rollup, with the late trade count and maximum ingest lag per window."""

    name = "live_minute_aggregates"

    def __init__(self, lake: Lake, late_after_seconds: float = lag.LATE_AFTER_SECONDS):
        self.late_after_seconds = late_after_seconds
        super().__init__(lake, *rollup.KEYS)

    def transform(self, events: DataFrame) -> DataFrame:
        lag_seconds = lag.ingest_lag()
        late_count = F.count_if(lag_seconds > self.late_after_seconds)
        return rollup.minute_rollup(
            events, late_count=late_count, max_lag_seconds=F.max(lag_seconds)
        )


class SlidingVolume(_UpsertedAggregate):
    """Volume and average price per symbol over sliding windows."""

    name = "sliding_volume"

    def __init__(self, lake: Lake, minutes: int = 5, slide_minutes: int = 1):
        self.minutes = minutes
        self.slide_minutes = slide_minutes
        super().__init__(lake, "symbol", "window_start")

    def transform(self, events: DataFrame) -> DataFrame:
        return summaries.sliding_volume(events, self.minutes, self.slide_minutes)


class SymbolBoard(_UpsertedAggregate):
    """Latest trade and running totals per symbol. A late trade never overwrites a newer one."""

    name = "symbol_board"

    def __init__(self, lake: Lake):
        super().__init__(lake, "symbol")

    def transform(self, events: DataFrame) -> DataFrame:
        return summaries.symbol_snapshot(events)
