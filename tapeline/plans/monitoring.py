"""Monitoring plans: log counters, dashboards, alerts, latency and consumer metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapeline.jobs import monitoring
from tapeline.operators import alerts, counters, health, latency, metric_history
from tapeline.sinks.lake import Lake
from tapeline.sources.tables import read_repartitioned, read_table
from tapeline.workspace import materialize


def _read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "service_logs")


def _read_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "consumer_metrics")


def parse_service_logs(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Parse all service logs, write them to one typed table, and return its typed columns.

    A field with the wrong JSON type becomes null without invalidating its line. The table also
    keeps the raw text of lines that are not JSON objects, so no log data is lost.
    """
    parsed_logs = monitoring.write_typed_logs(
        Lake(spark, out), _read_logs(spark, data_dir)
    )
    return parsed_logs.drop("unparsed_text")


def log_counters_job(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write and return the per-minute data points of the four log counters.

    Each entry is counted once, in the minute it was logged, regardless of duplicate or late
    delivery to the log store. Rerunning the job overwrites the data points.
    """
    return monitoring.write_counters(Lake(spark, out), _read_logs(spark, data_dir))


def counters_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counter data points grouped by symbol, source topic and error type."""
    return counters.minute_points(_read_logs(spark, data_dir), labelled=True)


def counter_range_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = "2026-03-01T00:00:00Z",
    end: str = "2026-03-08T00:00:00Z",
) -> DataFrame:
    """Return each counter's total and peak minute over a time range."""
    return counters.range_totals(_read_logs(spark, data_dir), start, end)


def dashboard_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four counters on a shared per-minute grid, zero-filling idle minutes."""
    return counters.zero_fill_points(
        materialize(counters.minute_points(_read_logs(spark, data_dir)))
    )


def error_alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which the worker and refresh job error alerts fire."""
    return alerts.error_incidents(_read_logs(spark, data_dir))


def rolling_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three error alert policies every minute over their lookback windows."""
    return alerts.rolling_errors(_read_logs(spark, data_dir))


def latency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows in which p95 processing time exceeds its threshold."""
    return alerts.latency_alert_windows(_read_logs(spark, data_dir))


def worker_absence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive full half hours in which the worker processed nothing."""
    return alerts.find_worker_silences(_read_logs(spark, data_dir))


def missing_refresh_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than an hour without a successful refresh."""
    return alerts.find_refresh_gaps(_read_logs(spark, data_dir))


def error_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the worker's error rate per five-minute window."""
    return health.error_fraction(_read_logs(spark, data_dir))


def refresh_execution_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile completed refresh executions in the audit log with the job's own logs."""
    return health.refresh_executions(_read_logs(spark, data_dir))


def service_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest success and failure times of the worker and the refresh job."""
    return health.service_summary(_read_logs(spark, data_dir))


def approx_label_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbol, series and event counts in the worker log, by day and overall."""
    return health.label_cardinality(_read_logs(spark, data_dir))


def worker_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of worker processing time per hour, symbol and source topic."""
    return latency.worker_percentiles(_read_logs(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of processing time per service, by day and overall."""
    return latency.approx_percentiles(_read_logs(spark, data_dir))


def latency_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly histograms of processing time with base-2 exponential buckets."""
    return latency.heatmap(_read_logs(spark, data_dir))


def push_http_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the push endpoint's HTTP status counts and latency per five-minute window."""
    return latency.push_endpoint_health(_read_logs(spark, data_dir))


def consumer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize consumer metrics, starting a new session when the processed counter resets."""
    return metric_history.sessions(_read_metrics(spark, data_dir))


def consumer_health_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consumer's hourly throughput, errors, offset and lag."""
    return metric_history.health_by_window(_read_metrics(spark, data_dir))


def metrics_exposition(
    spark: SparkSession,
    data_dir: str,
    *,
    family: str = metric_history.DEFAULT_FAMILY,
    out: str | None = None,
) -> DataFrame:
    """Write each consumer metric's latest value in exposition format and return the gauges."""
    return monitoring.write_exposition(
        Lake(spark, out), _read_metrics(spark, data_dir), family
    )
