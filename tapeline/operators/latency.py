"""Distributions of processing time and request latency, from the service logs."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.clock import HOUR, MINUTE, floor_time, utc_date
from tapeline.operators import logs
from tapeline.operators.series import exact_percentiles
from tapeline.workspace import materialize

PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# Approximate percentiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000


def latency_lines(
    entries: DataFrame,
    services: Sequence[logs.Service] = logs.SERVICES,
    *fields: Column,
) -> DataFrame:
    """Return the services' log lines that report ``processing_time_ms``, regardless of status."""
    lines = logs.service_lines(entries, services, "processing_time_ms", *fields)
    return lines.filter("processing_time_ms IS NOT NULL")


def worker_percentiles(entries: DataFrame, window_seconds: int = HOUR) -> DataFrame:
    """Compute exact percentiles of worker processing time per window, symbol and source topic."""
    labels = ["symbol", "source_topic"]
    filled_labels = [F.coalesce(name, F.lit("")).alias(name) for name in labels]
    samples = latency_lines(entries, [logs.WORKER], *filled_labels).select(
        floor_time("logged_at", window_seconds).alias("window_start"),
        *labels,
        "processing_time_ms",
    )
    group_cols = ["window_start", *labels]
    return exact_percentiles(
        materialize(samples), group_cols, "processing_time_ms", PERCENTILES
    ).select(
        *group_cols, "sample_count", *PERCENTILES, F.col("greatest").alias("max_ms")
    )


def approx_percentiles(entries: DataFrame) -> DataFrame:
    """Estimate processing time percentiles per service, by day and overall, in bounded memory."""
    samples = latency_lines(entries).withColumn("day", utc_date("logged_at"))
    estimates = F.percentile_approx(
        "processing_time_ms", list(PERCENTILES.values()), RANK_ACCURACY
    )
    return (
        samples.groupingSets([["source", "day"], ["source"]], "source", "day")
        .agg(F.count("*").alias("sample_count"), estimates.alias("estimates"))
        .selectExpr(
            "source",
            "coalesce(string(day), 'all') AS period",
            "sample_count",
            *(f"estimates[{i}] AS {name}" for i, name in enumerate(PERCENTILES)),
        )
    )


def heatmap(entries: DataFrame, window_seconds: int = HOUR) -> DataFrame:
    """Count lines per service, window and log2 processing time bucket, with cumulative shares."""
    bucket_counts = (
        latency_lines(entries)
        .groupBy(
            "source",
            floor_time("logged_at", window_seconds).alias("window_start"),
            _log2_bucket(F.col("processing_time_ms")).alias("bucket_no"),
        )
        .agg(F.count("*").alias("sample_count"))
    )
    # The exponent range of a double limits each window partition to about a thousand buckets.
    window_spec = Window.partitionBy("source", "window_start")
    sample_total = F.sum("sample_count")
    return bucket_counts.withColumn(
        "cumulative_share",
        sample_total.over(window_spec.orderBy("bucket_no"))
        / sample_total.over(window_spec),
    )


def _log2_bucket(value: Column) -> Column:
    """Return 0 for values below 1, otherwise k such that 2^(k-1) <= value < 2^k."""
    value = F.least(value, F.lit(sys.float_info.max))
    # Rounding can make floor(log2) off by one near a power of two, so check against exact powers.
    approx_exponent = F.floor(F.log2(value))
    correction = sum(
        (F.pow(2.0, approx_exponent + offset) <= value).cast("int") for offset in (0, 1)
    )
    return F.when(value < 1, 0).otherwise(approx_exponent + correction).cast("int")


def push_endpoint_health(
    entries: DataFrame, window_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Compute status counts and exact latency percentiles for the push endpoint, per window."""
    latency_text = F.regexp_extract("http_request.latency", r"^(\d++(?:\.\d++)?)s\z", 1)
    latency_ms = (latency_text.try_cast("double") * 1000).alias("latency_ms")
    requests = materialize(
        logs.push_entries(entries, latency_ms).select(
            floor_time("logged_at", window_seconds).alias("window_start"),
            "status",
            "latency_ms",
        )
    )
    status_counts = requests.groupBy("window_start").agg(
        F.count("*").alias("request_count"),
        F.expr("count_if(status = 200) AS ok_count"),
        F.expr("count_if(status BETWEEN 400 AND 499) AS client_error_count"),
        F.expr("count_if(status >= 500) AS server_error_count"),
    )
    percentiles = {"p50_ms": 0.5, "p95_ms": 0.95}
    latencies = exact_percentiles(requests, ["window_start"], "latency_ms", percentiles)
    return status_counts.join(
        latencies.select("window_start", *percentiles), "window_start", "left"
    )
