"""Streaming monitors for push ingestion: delivery states, error alerts and unprocessed messages."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.functions.clock import DAY, utc_date
from tapeline.operators import alerts, counters, deliveries, load_runs, redelivery
from tapeline.operators.joins import prefilter_by_keys
from tapeline.sinks.lake import Lake
from tapeline.sinks.tables import by_day
from tapeline.streaming.runner import StreamJob
from tapeline.workspace import cached, run_concurrently


class DeliveryTracker(StreamJob):
    """Tracks push messages across attempts and writes permanent failures to ``dead_letters``."""

    name = "delivery_states"
    reads = ("push_requests",)

    def __init__(
        self, lake: Lake, policy: redelivery.RetryPolicy = redelivery.DEFAULT_POLICY
    ):
        super().__init__(lake)
        self.policy = policy
        self.states = lake.change_log(
            self.name, redelivery.MESSAGE_STATE_SCHEMA, "message_id"
        )
        self.dead_letters = lake.batches(
            "live_dead_letters", redelivery.DEAD_LETTER_SCHEMA
        )

    def transform(self, requests: DataFrame) -> DataFrame:
        return redelivery.select_attempts(deliveries.from_push(requests))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as attempts:
            prior_states = self.states.look_up(
                attempts.select("message_id").distinct(), batch_id
            )
            with cached(
                redelivery.resolve_message_states(attempts, prior_states, self.policy)
            ) as states:
                run_concurrently(
                    self.lake.spark,
                    lambda: self.states.write(states, batch_id),
                    lambda: self.dead_letters.write(
                        redelivery.dead_letters(states), batch_id
                    ),
                )

    def result(self) -> DataFrame:
        return self.states.read()


class ErrorAlerts(StreamJob):
    """Raises an alert on a window's first error and updates it as more arrive, however late.

    Errors are deduplicated by log ID in a table partitioned by date. Duplicates of an entry share
    a date, so each micro-batch only needs to read the partitions it affects.
    """

    name = "error_alerts"
    reads = ("service_logs",)

    _ERRORS = "log_id BIGINT, metric STRING, logged_at TIMESTAMP, received_at TIMESTAMP"
    _ALERTS = """
        metric STRING, window_start TIMESTAMP, error_count BIGINT,
        first_error_at TIMESTAMP, raised_at TIMESTAMP"""

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.errors = lake.table(
            "alerted_errors", self._ERRORS, ["log_id"], by_day("logged_at")
        )
        keys = ["metric", "window_start"]
        self.alerts = lake.table(self.name, self._ALERTS, keys, by_day("window_start"))

    def transform(self, entries: DataFrame) -> DataFrame:
        return counters.matching_entries(
            entries, counters.ERROR_COUNTERS, "received_at"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        staged = self.errors.stage(batch_df.distinct())
        if not staged.count:
            return
        self.errors.insert_absent(staged, same_partition=True)
        partition_errors = self.errors.read(staged.partitions)
        agg_exprs = F.min("logged_at").alias("first_error_at"), F.min(
            "received_at"
        ).alias("raised_at")
        self.alerts.replace_partitions(
            alerts.error_windows(partition_errors, *agg_exprs)
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class PublishMatcher(StreamJob):
    """Matches publish receipts to the worker's success logs, regardless of which arrives first.

    A stream-stream outer join would require a watermark, delay the latest receipts, and join every
    receipt for a hot event ID to every log entry. Instead, both streams are stored in the
    date-partitioned ``sightings`` table, and each micro-batch recomputes the outcomes it can affect
    from nearby partitions. A receipt is marked ``expired`` until a matching log entry within its
    retention period arrives.
    """

    name = "publish_outcomes"
    reads = ("publish_receipts", "service_logs")

    _SIGHTINGS = "receipt_id BIGINT, event_id STRING, at TIMESTAMP"
    _OUTCOMES = """
        receipt_id BIGINT, event_id STRING, published_at TIMESTAMP,
        processed_at TIMESTAMP, wait_seconds DOUBLE, outcome STRING"""

    def __init__(
        self, lake: Lake, retention_seconds: int = load_runs.RETENTION_SECONDS
    ):
        super().__init__(lake)
        self.retention_seconds = retention_seconds
        self.sightings = lake.table(
            "publish_sightings", self._SIGHTINGS, ["event_id"], by_day("at")
        )
        self.outcomes = lake.change_log(self.name, self._OUTCOMES, "receipt_id")

    def transform(self, receipts: DataFrame, entries: DataFrame) -> DataFrame:
        published = load_runs.filter_acknowledged(receipts).selectExpr(
            "receipt_id", "event_id", "published_at AS at"
        )
        processed = load_runs.processed_events(entries).withColumnRenamed(
            "processed_at", "at"
        )
        return published.unionByName(processed, allowMissingColumns=True)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # A retry appends the same rows again, which is safe because they are deduplicated on read.
        staged = self.sightings.stage(batch_df)
        self.sightings.append(staged.rows)
        retention_days = math.ceil(self.retention_seconds / DAY)
        candidates = self.sightings.read(
            _expand_dates(staged.partitions, retention_days, retention_days)
        )
        recompute_dates = _expand_dates(staged.partitions, retention_days, 0)
        with cached(
            prefilter_by_keys(candidates, staged.rows.select("event_id")).distinct()
        ) as affected_df:
            needs_recompute = utc_date("at").cast("string").isin(recompute_dates)
            receipts = affected_df.filter(F.isnotnull("receipt_id") & needs_recompute)
            success_logs = affected_df.filter("receipt_id IS NULL").drop("receipt_id")
            outcomes = load_runs.match_receipts(
                receipts.withColumnRenamed("at", "published_at"),
                success_logs.withColumnRenamed("at", "processed_at"),
                self.retention_seconds,
            )
            self.outcomes.write(outcomes, batch_id)

    def result(self) -> DataFrame:
        return self.outcomes.read()


def _expand_dates(days: Iterable[str], days_before: int, days_after: int) -> list[str]:
    ordinals = [date.fromisoformat(day).toordinal() for day in days]
    expanded = {
        ordinal + offset
        for ordinal in ordinals
        for offset in range(-days_before, days_after + 1)
    }
    return [
        str(date.fromordinal(day))
        for day in sorted(expanded)
        if 0 < day <= date.max.toordinal()
    ]
