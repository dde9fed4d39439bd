"""Readings of the stored consumer metrics: runs, hourly health and the scrape document."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.clock import HOUR, floor_time
from tapeline.operators.consumer import (
    ERRORS_TOTAL,
    LATEST_OFFSET,
    PROCESSED_TOTAL,
    PROCESSING_LAG,
)
from tapeline.operators.ordering import OrderedScan, greatest, last_per_key

SAMPLE_ORDER = ("measured_at", "metric_id")
DEFAULT_FAMILY = "latest_metric_value"


def _filter_finite_samples(metrics: DataFrame, *names: str) -> DataFrame:
    # NaN sorts above infinity, so the one comparison leaves out both.
    finite = metrics.filter("abs(metric_value) < double('Infinity')")
    return finite.filter(F.col("metric_name").isin(*names))


def _is_metric(name: str) -> Column:
    return F.col("metric_name") == name


def sessions(metrics: DataFrame) -> DataFrame:
    """One row per consumer run. A run starts wherever the processed total fails to rise."""
    samples = _filter_finite_samples(metrics, PROCESSED_TOTAL, ERRORS_TOTAL).select(
        "metric_id",
        "measured_at",
        F.when(_is_metric(PROCESSED_TOTAL), F.col("metric_value")).alias("total"),
    )
    scan = OrderedScan.of(samples, ["metric_id"])
    is_total = F.isnotnull("total")
    compared = scan.annotate(
        samples,
        {"previous": greatest(F.when(is_total, F.struct("metric_id", "total")))},
    )
    restarts = is_total & F.expr("previous IS NULL OR total <= previous.total")
    marked = compared.withColumn("start_id", F.when(restarts, F.col("metric_id"))).drop(
        "previous"
    )
    assigned = scan.annotate(marked, {"earlier_start_id": greatest("start_id")})
    sampled_at = F.when(is_total, F.col("measured_at"))
    return (
        assigned.groupBy(
            F.coalesce("start_id", "earlier_start_id").alias("first_metric_id")
        )
        .agg(
            F.count("total").alias("sample_count"),
            F.min(sampled_at).alias("started_at"),
            F.max(sampled_at).alias("ended_at"),
            F.max("total").alias("processed"),
            F.count_if(~is_total).alias("error_count"),
        )
        .filter("sample_count > 0")
    )


def health_by_window(metrics: DataFrame, seconds: int = HOUR) -> DataFrame:
    """The four narrow series side by side, one row per window.

    Samples are counted rather than subtracted, so a restart does not disturb the throughput.
    """
    lag = F.when(_is_metric(PROCESSING_LAG), F.col("metric_value"))
    offset_order = F.when(_is_metric(LATEST_OFFSET), F.struct(*SAMPLE_ORDER))
    return (
        _filter_finite_samples(
            metrics, PROCESSED_TOTAL, ERRORS_TOTAL, LATEST_OFFSET, PROCESSING_LAG
        )
        .groupBy(floor_time("measured_at", seconds).alias("window_start"))
        .agg(
            F.count_if(_is_metric(PROCESSED_TOTAL)).alias("processed"),
            F.count_if(_is_metric(ERRORS_TOTAL)).alias("error_count"),
            F.max_by("metric_value", offset_order).alias("last_offset"),
            F.avg(lag).alias("avg_lag_seconds"),
            F.max(lag).alias("max_lag_seconds"),
        )
    )


def gauges(metrics: DataFrame, family: str = DEFAULT_FAMILY) -> DataFrame:
    """The latest sample of each metric, with its line in the Prometheus text format."""
    if not re.fullmatch(r"[A-Za-z_:][A-Za-z0-9_:]*", family):
        raise ValueError(f"{family!r} is not a valid metric family name")
    label = F.regexp_replace("metric_name", r'[\\"]', r"\\$0")
    series = F.concat(F.lit(f'{family}{{metric_name="'), label, F.lit('"}'))
    return last_per_key(metrics, ["metric_name"], SAMPLE_ORDER).select(
        "metric_name",
        "metric_value",
        "measured_at",
        series.alias("series"),
        F.concat_ws(" ", series, F.col("metric_value").cast("string")).alias("line"),
    )


def exposition_document(
    gauge_lines: DataFrame, family: str = DEFAULT_FAMILY
) -> DataFrame:
    """The lines of the scrape document in order: its header, then one line per metric name."""
    header = [
        f"# HELP {family} Latest value of each consumer metric.",
        f"# TYPE {family} gauge",
    ]
    head = gauge_lines.sparkSession.tvf.posexplode(F.lit(header)).toDF("part", "line")
    body = gauge_lines.select(F.lit(len(header)).alias("part"), "line", "metric_name")
    # A scraper reads one file. The samples are already reduced to one line per name.
    document = head.unionByName(body, allowMissingColumns=True).repartition(1)
    return document.sortWithinPartitions("part", "metric_name").select("line")
