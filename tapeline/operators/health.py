"""Health metrics for the worker and the refresh job, derived from their logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.functions.clock import MINUTE, floor_time, seconds_between, utc_date
from tapeline.operators import logs
from tapeline.operators.rollup import REFRESH_PERIOD
from tapeline.operators.series import fill_missing_labels

# These identify a completed job execution in the platform's audit log.
RUN_JOB_METHOD = "/Jobs.RunJob"
COMPLETION_PHRASE = "completed successfully"

# 2^16 HyperLogLog registers give distinct counts a standard error of 0.4%.
_SKETCH_BITS = 16


def error_fraction(entries: DataFrame, window_seconds: int = 5 * MINUTE) -> DataFrame:
    """Compute the worker's error rate per window: errors / (successes + errors)."""
    return (
        logs.service_lines(entries, [logs.WORKER], "status")
        .groupBy(floor_time("logged_at", window_seconds).alias("window_start"))
        .agg(
            F.expr("count_if(status = 'ok') AS ok_count"),
            F.expr("count_if(status = 'error') AS error_count"),
        )
        .withColumn(
            "error_fraction", F.expr("try_divide(error_count, ok_count + error_count)")
        )
    )


def service_summary(entries: DataFrame) -> DataFrame:
    """Summarize each service's outcome counts, latest outcomes and time since its last success."""
    lines = logs.outcome_lines(entries, logs.SERVICES)
    summary = lines.groupBy("source").agg(
        F.expr("count_if(status = 'ok') AS ok_count"),
        F.expr("count_if(status = 'error') AS error_count"),
        F.expr("max(IF(status = 'ok', logged_at, NULL)) AS last_ok_at"),
        F.expr("max(IF(status = 'error', logged_at, NULL)) AS last_error_at"),
        F.expr("max_by(status, struct(logged_at, log_id)) AS last_status"),
    )
    max_logged_at = entries.agg(F.max("logged_at")).scalar()
    return (
        fill_missing_labels(
            summary, "source", [service.source for service in logs.SERVICES]
        )
        .fillna(0, ["ok_count", "error_count"])
        .withColumn("seconds_since_ok", seconds_between("last_ok_at", max_logged_at))
    )


def refresh_executions(
    entries: DataFrame, period_seconds: int = REFRESH_PERIOD
) -> DataFrame:
    """Reconcile audit log completions with the refresh job's own logs, per schedule slot."""
    is_completed = (F.col("job_audit.method_name") == RUN_JOB_METHOD) & F.col(
        "job_audit.status_message"
    ).contains(COMPLETION_PHRASE)
    completions = (
        entries.filter(logs.REFRESH.hosts() & is_completed)
        .selectExpr("log_id", "logged_at", "'completed' AS status")
        .distinct()
    )
    job_outcomes = logs.outcome_lines(entries, [logs.REFRESH])
    return (
        completions.unionByName(job_outcomes.drop("source"))
        .groupBy(floor_time("logged_at", period_seconds).alias("slot_start"))
        .agg(
            F.expr("count_if(status = 'completed') AS completed_count"),
            F.expr("count_if(status = 'ok') AS success_count"),
            F.expr("count_if(status = 'error') AS error_count"),
        )
        .withColumn("corroborated", F.expr("completed_count = success_count"))
    )


def label_cardinality(entries: DataFrame) -> DataFrame:
    """Estimate distinct symbols, series and events in the worker's successes, by day and overall.

    HyperLogLog sketches ignore duplicates. The daily sketches are merged for the ``all`` period.
    """
    worker_entries = entries.filter(logs.WORKER.hosts())
    success_lines = logs.with_fields(worker_entries).filter(
        logs.WORKER.wrote() & (F.col("status") == "ok")
    )
    # Values are hashed first because the sketch would skip an empty string.
    hash_exprs = {
        "symbol_count": "IF(symbol IS NULL, NULL, xxhash64(symbol))",
        "series_count": "xxhash64(coalesce(symbol, ''), coalesce(source_topic, ''))",
        "event_count": "IF(event_id IS NULL, NULL, xxhash64(event_id))",
    }
    sketches = [
        F.hll_sketch_agg(F.expr(hash_exprs[name]), _SKETCH_BITS).alias(name)
        for name in hash_exprs
    ]
    daily_sketches = success_lines.groupBy(utc_date("logged_at").alias("day")).agg(
        *sketches
    )
    return (
        daily_sketches.withColumn(
            "period", F.expr("explode(array(string(day), 'all'))")
        )
        .groupBy("period")
        .agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in hash_exprs
            )
        )
    )
