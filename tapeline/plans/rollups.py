"""Trade aggregations: minute rollups, rollup refreshes, summaries and ingest lag analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapeline.jobs import refresh
from tapeline.operators import lag, rollup, summaries
from tapeline.plans.inputs import create_lake_with_events, create_lake_with_rollup
from tapeline.sinks.lake import Lake
from tapeline.sources.tables import read_table


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_events")


def minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trade count, average price, volume and first/last trade time by symbol and minute."""
    return rollup.minute_rollup(_read_events(spark, data_dir))


def silver_refresh_job(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: str = "2026-03-14T00:00:00Z",
    out: str | None = None,
) -> DataFrame:
    """Run a full refresh of the stored rollup, log the run, and return the rollup.

    Each window is fully recomputed, so late trades are included and the job is idempotent. Stored
    windows with no remaining source trades are unchanged. ``updated_at`` is set to ``run_time``.
    """
    lake = create_lake_with_rollup(spark, data_dir, out)
    with refresh.refresh_log(lake.journal("refresh_log").append) as log_record:
        log_record["affected_rows"] = refresh.refresh_all(lake, run_time)
    return lake.minute_aggregates.read()


def incremental_silver_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    last_refresh: str = "2026-03-10T13:24:30Z",
    out: str | None = None,
) -> DataFrame:
    """Refresh the rollup up to ``last_refresh``, then return the rows the next refresh writes.

    The second refresh fully recomputes only the windows with new trades, and produces the same
    table as a full refresh. Its progress is recorded in the lake.
    """
    lake = create_lake_with_events(spark, data_dir, out)
    refresh.refresh_incrementally(lake, until=last_refresh, run_time=last_refresh)
    return refresh.refresh_incrementally(lake)


def scheduled_refresh_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the new data, inserts and updates for each run of the 15-minute refresh."""
    return rollup.refresh_history(_read_events(spark, data_dir))


def silver_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows where the stored rollup does not match the stored trades."""
    return rollup.detect_drift(
        _read_events(spark, data_dir), read_table(spark, data_dir, "minute_aggregates")
    )


def gold_daily_summary(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write and return the daily summary per symbol, without refreshing the stored rollup.

    Each minute's average price is weighted by its trade count. A rerun overwrites the same days.
    """
    aggregates = read_table(spark, data_dir, "minute_aggregates")
    return refresh.write_daily_summary(Lake(spark, out), aggregates)


def gold_weekly_summary(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Refresh the rollup, then write and return its weekly summary per symbol.

    Weeks start on Monday and include stored minutes with no remaining source trades. A rerun
    overwrites the same weeks.
    """
    lake = create_lake_with_rollup(spark, data_dir, out)
    refresh.refresh_all(lake)
    return refresh.write_weekly_summary(lake, lake.minute_aggregates.read())


def volume_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols by trade count, with traded quantity and value."""
    return summaries.volume_by_symbol(_read_events(spark, data_dir))


def windowed_trade_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute, hourly and daily price bars with volume and average prices."""
    return summaries.trade_windows(_read_events(spark, data_dir))


def ingest_lag_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingest lag per ingest path and hour, with exact percentiles."""
    return lag.lag_by_window(_read_events(spark, data_dir))


def approx_lag_percentiles(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write daily lag histograms per symbol, and estimate weekly percentiles from them alone."""
    histograms = refresh.write_lag_histograms(
        Lake(spark, out), _read_events(spark, data_dir)
    )
    return lag.weekly_lag_percentiles(histograms)


def daily_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ingested trades per day and ingest path, with each day's peak minute."""
    return lag.daily_throughput(_read_events(spark, data_dir))


def late_event_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    late_after_seconds: int = lag.LATE_AFTER_SECONDS,
) -> DataFrame:
    """Count late and early trades per symbol and event-time hour."""
    return lag.late_counts(_read_events(spark, data_dir), late_after_seconds)
