"""Alert policies, evaluated over the whole log history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.clock import (
    HOUR,
    MINUTE,
    floor_time,
    seconds_between,
    add_seconds,
)
from tapeline.operators import counters, latency, logs
from tapeline.operators.ordering import OrderedScan, greatest
from tapeline.operators.series import exact_percentiles
from tapeline.workspace import materialize


@dataclass(frozen=True)
class LatencyPolicy:
    """Fires in a window whose 95th percentile of processing time is above the limit."""

    name: str
    service: logs.Service
    window_seconds: int
    limit_ms: float


# The alerting policies in force: their windows, look-backs and limits.
ERROR_WINDOW = 5 * MINUTE
SILENCE_WINDOW = 30 * MINUTE
MAX_REFRESH_GAP = HOUR
LOOK_BACK_MINUTES = {"worker_errors": 5, "refresh_errors": 15, "push_5xx": 5}
LATENCY_POLICIES = (
    LatencyPolicy(
        "worker_latency", logs.WORKER, window_seconds=10 * MINUTE, limit_ms=2000
    ),
    LatencyPolicy(
        "refresh_latency", logs.REFRESH, window_seconds=30 * MINUTE, limit_ms=5000
    ),
)


def _map_lookup(key: str, values: Mapping) -> Column:
    return F.create_map(*(F.lit(item) for pair in values.items() for item in pair))[
        F.col(key)
    ]


def error_windows(errors: DataFrame, *aggregates: Column) -> DataFrame:
    """Counted error entries summed per metric and alert window; every such window fires."""
    start = floor_time("logged_at", ERROR_WINDOW).alias("window_start")
    return errors.groupBy("metric", start).agg(
        F.count("*").alias("error_count"), *aggregates
    )


def error_incidents(entries: DataFrame) -> DataFrame:
    """The unbroken runs of alert windows in which an error counter is above 0."""
    firing = error_windows(
        counters.deduplicated_entries(entries, counters.ERROR_COUNTERS)
    )
    # Sessions that touch are merged, and a session of one window touches the next window.
    return (
        firing.groupBy(
            "metric", F.session_window("window_start", f"{ERROR_WINDOW} seconds")
        )
        .agg(
            F.sum("error_count").alias("error_count"),
            F.max("error_count").alias("peak_count"),
        )
        .selectExpr(
            "metric",
            "session_window.start AS opened_at",
            "session_window.end AS closed_at",
            "error_count",
            "peak_count",
        )
    )


def rolling_errors(entries: DataFrame) -> DataFrame:
    """Each error policy's count at every whole minute at which its look-back holds an error."""
    policy_of = {
        counters.WORKER_ERRORS.name: "worker_errors",
        counters.REFRESH_ERRORS.name: "refresh_errors",
    }
    failed_lines = counters.deduplicated_entries(
        entries, counters.ERROR_COUNTERS
    ).select(_map_lookup("metric", policy_of).alias("policy"), "logged_at")
    failed_pushes = (
        logs.push_entries(entries)
        .filter("status >= 500")
        .selectExpr("'push_5xx'", "logged_at")
    )
    minutes_later = F.explode(
        F.sequence(F.lit(1), _map_lookup("policy", LOOK_BACK_MINUTES))
    )
    return (
        failed_lines.union(failed_pushes)
        .groupBy("policy", floor_time("logged_at", MINUTE).alias("minute"))
        .agg(F.count("*").alias("errors"))
        .withColumn("minutes_later", minutes_later)
        .groupBy(
            "policy",
            add_seconds("minute", F.col("minutes_later") * MINUTE).alias(
                "evaluated_at"
            ),
        )
        .agg(F.sum("errors").alias("error_count"))
    )


def latency_alert_windows(
    entries: DataFrame, policies: Sequence[LatencyPolicy] = LATENCY_POLICIES
) -> DataFrame:
    """The windows in which a latency policy fires."""
    watching = [F.when(F.col("source") == p.service.source, p.name) for p in policies]
    seconds = _map_lookup("policy", {p.name: p.window_seconds for p in policies})
    start = floor_time("logged_at", seconds).alias("window_start")
    samples = (
        latency.latency_lines(entries, [policy.service for policy in policies])
        .withColumn("policy", F.explode(F.array(*watching)))
        .filter("policy IS NOT NULL")
        .select("policy", start, "processing_time_ms")
    )
    group = ["policy", "window_start"]
    return (
        exact_percentiles(
            materialize(samples), group, "processing_time_ms", {"p95_ms": 0.95}
        )
        .filter(
            F.col("p95_ms")
            > _map_lookup("policy", {p.name: p.limit_ms for p in policies})
        )
        .select(*group, "sample_count", "p95_ms")
    )


def _outcomes_by_time(
    entries: DataFrame, service: logs.Service, time: Column
) -> DataFrame:
    """Per value of ``time``, whether the service succeeded and how often it failed.

    The two ends of the whole log always have a row, so stretches that reach them are seen.
    """
    lines = logs.outcome_lines(entries, [service])
    return materialize(
        lines.select("logged_at", "status")
        .unionByName(logs.log_time_range(entries), allowMissingColumns=True)
        .groupBy(time.alias("at"))
        .agg(
            F.expr("bool_or(status <=> 'ok') AS succeeded"),
            F.expr("count_if(status = 'error') AS errors"),
        )
    )


def _intervals_between_successes(outcomes: DataFrame, scan: OrderedScan) -> DataFrame:
    """One row for each stretch from just after a success through the next one."""
    success_at = F.expr("IF(succeeded, at, NULL)")
    return (
        scan.annotate(outcomes, {"last_ok_at": greatest(success_at)})
        .groupBy("last_ok_at")
        .agg(
            F.min(success_at).alias("next_ok_at"),
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
            F.sum("errors").alias("errors"),
            F.expr("sum(IF(succeeded, 0, errors)) AS errors_before_success"),
        )
    )


def find_worker_silences(
    entries: DataFrame, seconds: int = SILENCE_WINDOW
) -> DataFrame:
    """The runs of whole windows in which the worker processed nothing, with their errors."""
    outcomes = _outcomes_by_time(entries, logs.WORKER, floor_time("logged_at", seconds))
    start = F.coalesce(add_seconds("last_ok_at", seconds), "first_at")
    end = F.coalesce("next_ok_at", add_seconds("last_at", seconds))
    return (
        _intervals_between_successes(outcomes, OrderedScan.by_day("at"))
        .select(
            start.alias("silent_from"),
            end.alias("silent_until"),
            F.round(seconds_between(start, end) / seconds)
            .cast("bigint")
            .alias("silent_windows"),
            F.col("errors_before_success").alias("error_count"),
        )
        .filter("silent_windows > 0")
    )


def find_refresh_gaps(
    entries: DataFrame, longest_seconds: float = MAX_REFRESH_GAP
) -> DataFrame:
    """The overlong waits for a successful refresh; the last may run to the end of the log."""
    outcomes = _outcomes_by_time(entries, logs.REFRESH, F.col("logged_at"))
    return (
        _intervals_between_successes(outcomes, OrderedScan.of(outcomes, ["at"]))
        .select(
            "last_ok_at",
            "next_ok_at",
            seconds_between("last_ok_at", "last_at").alias("gap_seconds"),
            F.col("errors").alias("failed_runs"),
        )
        .filter(F.col("gap_seconds") > longest_seconds)
    )
