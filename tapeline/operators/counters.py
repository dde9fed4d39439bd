"""The four log-based counter metrics used by dashboards and alerts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.clock import (
    MINUTE,
    TimestampLike,
    floor_time,
    timestamp_literal,
    add_seconds,
)
from tapeline.functions.documents import evaluate_once
from tapeline.operators import logs
from tapeline.operators.series import time_grid, fill_missing_labels

LABELS = ("symbol", "source_topic", "error_type")


@dataclass(frozen=True)
class LogCounter:
    """A metric that counts a service's log lines with a given status."""

    name: str
    service: logs.Service
    status: str
    labels: tuple[str, ...] = ()
    any_deployment: bool = False

    def may_count(self) -> Column:
        """Return a cheap prefilter on the raw entry, with no false negatives."""
        return self.service.hosts(self.any_deployment) & logs.may_contain(self.status)

    def counts(self) -> Column:
        """Return the exact predicate on the parsed log line."""
        return self.service.wrote(self.any_deployment) & (
            F.col("status") == self.status
        )


WORKER_PROCESSED = LogCounter(
    "worker_message_processed_count", logs.WORKER, "ok", ("symbol", "source_topic")
)
WORKER_ERRORS = LogCounter(
    "worker_message_error_count", logs.WORKER, "error", ("source_topic", "error_type")
)
REFRESH_SUCCESSES = LogCounter("silver_refresh_success_count", logs.REFRESH, "ok")
# Count refresh failures regardless of the job name they ran under.
REFRESH_ERRORS = LogCounter(
    "silver_refresh_error_count",
    logs.REFRESH,
    "error",
    ("error_type",),
    any_deployment=True,
)

ALL_COUNTERS = (WORKER_PROCESSED, WORKER_ERRORS, REFRESH_SUCCESSES, REFRESH_ERRORS)
ERROR_COUNTERS = (WORKER_ERRORS, REFRESH_ERRORS)


def matching_entries(
    entries: DataFrame, counters: Sequence[LogCounter], *fields: Column | str
) -> DataFrame:
    """Return entries that match a counter, including duplicates, with its name in ``metric``."""
    candidates = entries.filter(
        logs.any_of([counter.may_count() for counter in counters])
    )
    metric = F.coalesce(
        *(F.when(counter.counts(), counter.name) for counter in counters)
    )
    return (
        evaluate_once(logs.with_fields(candidates), metric=metric)
        .filter("metric IS NOT NULL")
        .select("log_id", "metric", "logged_at", *fields)
    )


def deduplicated_entries(
    entries: DataFrame, counters: Sequence[LogCounter], *fields: Column | str
) -> DataFrame:
    """Deduplicate the matching entries, dropping the log text before the shuffle."""
    return matching_entries(entries, counters, *fields).distinct()


def minute_points(entries: DataFrame, labelled: bool = False) -> DataFrame:
    """Compute each counter's per-minute ``delta``, omitting minutes with no matches.

    If ``labelled`` is set, the series are also grouped by ``LABELS``. Labels that are null or not
    defined for a counter become the empty string.
    """
    labels = LABELS if labelled else ()
    return aggregate_points(
        deduplicated_entries(entries, ALL_COUNTERS, *map(_label, labels)), *labels
    )


def aggregate_points(entries: DataFrame, *labels: str) -> DataFrame:
    """Count the output of ``deduplicated_entries`` by metric, minute and the given labels."""
    minute = floor_time("logged_at", MINUTE).alias("bucket_start")
    return entries.groupBy("metric", minute, *labels).agg(F.count("*").alias("delta"))


def _label(name: str) -> Column:
    metrics_with_label = [
        counter.name for counter in ALL_COUNTERS if name in counter.labels
    ]
    return F.coalesce(
        F.when(F.col("metric").isin(metrics_with_label), F.col(name)), F.lit("")
    ).alias(name)


def zero_fill_points(points: DataFrame) -> DataFrame:
    """Zero-fill all four series on a shared minute grid, from the first point to the last.

    ``points`` is read twice.
    """
    bounds = points.agg(
        F.min("bucket_start").alias("first"), F.max("bucket_start").alias("last")
    )
    metric_names = F.array(*(F.lit(counter.name) for counter in ALL_COUNTERS))
    grid = time_grid(bounds, "first", "last", MINUTE, "bucket_start").select(
        F.explode(metric_names).alias("metric"), "bucket_start"
    )
    return grid.join(points, ["metric", "bucket_start"], "left").fillna(0)


def range_totals(
    entries: DataFrame, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Compute each counter's total and peak over the points in ``[start, end)``."""
    logged_at = F.col("logged_at")
    minute = F.col("bucket_start")
    in_padded_range = (logged_at >= timestamp_literal(start)) & (
        logged_at < add_seconds(timestamp_literal(end), MINUTE)
    )
    totals = (
        minute_points(entries.filter(in_padded_range))
        .filter(
            (minute >= timestamp_literal(start)) & (minute < timestamp_literal(end))
        )
        .groupBy("metric")
        .agg(
            F.sum("delta").alias("total"),
            F.count("*").alias("point_count"),
            F.max("delta").alias("peak_delta"),
            F.expr("min_by(bucket_start, struct(-delta, bucket_start)) AS peak_at"),
        )
    )
    metric_names = [counter.name for counter in ALL_COUNTERS]
    return fill_missing_labels(totals, "metric", metric_names).fillna(
        0, ["total", "point_count"]
    )
