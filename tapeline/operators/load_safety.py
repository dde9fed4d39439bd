"""Audit load tests against the safety limits that protect the system under test."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.operators import counters, logs
from tapeline.operators.joins import salt_column, salted_join
from tapeline.operators.load_runs import backlog_changes
from tapeline.operators.ordering import OrderedScan, total
from tapeline.workspace import materialize

_ACTIVITY_COLUMNS = ("run_starts", "run_ends", "worker_errors", "server_errors")
_RUN_COLUMNS = (
    "run_id",
    "started_at",
    "ended_at",
    "failed_calls",
    "calls_after_failure",
)
_VIOLATION_COLUMNS = (
    "overlapping_runs",
    "failed_calls",
    "calls_after_failure",
    "worker_errors",
    "server_errors",
)


def audit_runs(receipts: DataFrame, entries: DataFrame) -> DataFrame:
    """Count each published run's failed calls, overlapping runs and errors while it was active.

    Any number of runs can overlap, so this avoids a range join. All activity is unioned into one
    timeline, and each count is the difference between the running totals at a run's start and end.
    """
    runs = materialize(_active_spans(receipts, entries))
    bounds = runs.selectExpr("*", "stack(2, started_at, -1, ended_at, 1) AS (at, side)")
    activity_counts = _count_activity_by_time(runs, entries).withColumn(
        "side", F.lit(0)
    )
    timeline = materialize(
        bounds.unionByName(activity_counts, allowMissingColumns=True)
    )
    running_totals = OrderedScan.of(timeline, ["at", "side", "run_id"]).annotate(
        timeline, {f"{name}_so_far": total(name) for name in _ACTIVITY_COLUMNS}
    )
    counts = (
        running_totals.filter("side != 0")
        .groupBy(*_RUN_COLUMNS)
        .agg(
            F.expr(
                "sum(IF(side = 1, run_starts_so_far, -run_ends_so_far)) - 1 AS overlapping_runs"
            ),
            F.expr("sum(side * worker_errors_so_far) AS worker_errors"),
            F.expr("sum(side * server_errors_so_far) AS server_errors"),
        )
    )
    is_safe = (F.greatest(*_VIOLATION_COLUMNS) == 0).alias("safe")
    return counts.select(
        "run_id", "started_at", "ended_at", *_VIOLATION_COLUMNS, is_safe
    )


def _active_spans(receipts: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute each run's active interval and publish failure counts.

    A run is active from its first call until its last call or processed event, whichever is later.
    """
    calls = (
        receipts.filter("run_id IS NOT NULL")
        .selectExpr(
            "run_id", "published_at", "receipt_id", "message_id IS NULL AS failed"
        )
        .distinct()
    )
    sort_key = F.struct("published_at", "receipt_id")
    failures = (
        calls.filter("failed")
        .groupBy("run_id")
        .agg(F.min(sort_key).alias("first_failure"))
    )
    publish_stats = (
        salted_join(calls, failures, "run_id", salt_column("receipt_id"), "left")
        .groupBy("run_id")
        .agg(
            F.min("published_at").alias("started_at"),
            F.max("published_at").alias("last_call_at"),
            F.count_if("failed").alias("failed_calls"),
            F.count_if(sort_key > F.col("first_failure")).alias("calls_after_failure"),
        )
    )
    changes = backlog_changes(receipts, entries)
    last_changes = changes.groupBy("run_id").agg(F.max("at").alias("last_change_at"))
    ended_at = F.greatest("last_call_at", "last_change_at")
    return (
        publish_stats.join(last_changes, "run_id", "left")
        .withColumn("ended_at", ended_at)
        .select(*_RUN_COLUMNS)
    )


def _count_activity_by_time(runs: DataFrame, entries: DataFrame) -> DataFrame:
    """Count each type in ``_ACTIVITY_COLUMNS`` for every timestamp (``at``) with activity."""
    run_bounds = runs.selectExpr(
        "stack(2, started_at, 'run_starts', ended_at, 'run_ends') AS (at, kind)"
    )
    worker_errors = counters.deduplicated_entries(entries, [counters.WORKER_ERRORS])
    server_errors = logs.push_entries(entries).filter("status >= 500")
    return (
        run_bounds.union(worker_errors.selectExpr("logged_at", "'worker_errors'"))
        .union(server_errors.selectExpr("logged_at", "'server_errors'"))
        .groupBy("at")
        .agg(
            *(
                F.count_if(F.col("kind") == name).alias(name)
                for name in _ACTIVITY_COLUMNS
            )
        )
    )
