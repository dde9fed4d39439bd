"""Trade ingestion metrics: lag, late arrivals and throughput."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    week_start,
    seconds_between,
    utc_date,
)
from tapeline.operators.ordering import OrderedScan, greatest
from tapeline.operators.series import exact_percentiles

LATE_AFTER_SECONDS = 60
LAG_PERCENTILES = {"p50_lag": 0.5, "p95_lag": 0.95, "p99_lag": 0.99}

# Width ratio between consecutive histogram buckets. A bucket's midpoint is within 1% of any lag
# in it, and fewer than 4,500 buckets cover every possible lag.
BUCKET_GROWTH = 1.02


def ingest_lag() -> Column:
    """Return the seconds from event time to ingest time; negative for early arrivals."""
    return seconds_between("event_timestamp", "ingested_at")


def lag_by_window(events: DataFrame, window_seconds: int = HOUR) -> DataFrame:
    """Compute min, mean, max and exact percentiles of lag per ingest path and ingest window."""
    lags = events.select(
        "source_topic",
        floor_time("ingested_at", window_seconds).alias("window_start"),
        ingest_lag().alias("lag"),
    )
    group_cols = ["source_topic", "window_start"]
    return exact_percentiles(lags, group_cols, "lag", LAG_PERCENTILES).selectExpr(
        *group_cols,
        "sample_count AS event_count",
        "least AS min_lag",
        "mean AS avg_lag",
        "greatest AS max_lag",
        *LAG_PERCENTILES,
    )


def late_counts(
    events: DataFrame, late_after_seconds: float = LATE_AFTER_SECONDS
) -> DataFrame:
    """Count late and early trades per symbol and event-time hour."""
    lag = ingest_lag()
    late_count = F.count_if(lag > late_after_seconds)
    return events.groupBy(
        "symbol", floor_time("event_timestamp", HOUR).alias("window_start")
    ).agg(
        F.count("*").alias("event_count"),
        late_count.alias("late_count"),
        F.count_if(lag < 0).alias("early_count"),
        (late_count / F.count("*")).alias("late_share"),
        F.max(lag).alias("max_lag_seconds"),
    )


def daily_throughput(events: DataFrame) -> DataFrame:
    """Compute throughput per day and ingest path, including the day's peak minute."""
    minute_counts = events.groupBy(
        "source_topic", floor_time("ingested_at", MINUTE).alias("minute")
    ).agg(F.count("*").alias("events"))
    return minute_counts.groupBy(
        utc_date("minute").alias("ingest_date"), "source_topic"
    ).agg(
        F.sum("events").alias("event_count"),
        (F.sum("events") / DAY).alias("events_per_second"),
        F.count("*").alias("active_minutes"),
        F.expr("min_by(minute, struct(-events, minute)) AS peak_minute"),
        F.max("events").alias("peak_minute_events"),
    )


def daily_lag_histograms(events: DataFrame) -> DataFrame:
    """Build a map from logarithmic lag bucket to trade count, per symbol and ingest day.

    Bucket 0 holds zero lag; every other bucket index has the same sign as its lags. Histograms
    can be merged by adding their counts, with no further loss of accuracy.
    """
    lag_micros = F.unix_micros("ingested_at") - F.unix_micros("event_timestamp")
    magnitude = F.floor(F.log(F.abs(lag_micros)) / math.log(BUCKET_GROWTH)) + 1
    bucket = F.zeroifnull((F.signum(lag_micros) * magnitude).cast("int")).alias(
        "bucket"
    )
    return (
        events.groupBy("symbol", utc_date("ingested_at").alias("ingest_date"), bucket)
        .agg(F.count("*").alias("events"))
        .groupBy("symbol", "ingest_date")
        .agg(
            F.expr(
                "map_from_entries(sort_array(collect_list((bucket, events)))) AS histogram"
            )
        )
    )


def weekly_lag_percentiles(histograms: DataFrame) -> DataFrame:
    """Estimate lag percentiles per symbol and week from daily histograms, accurate to within 1%."""
    group_cols = ["symbol", "week_start"]
    buckets = histograms.select(
        "symbol",
        week_start("ingest_date").alias("week_start"),
        F.explode("histogram").alias("bucket", "events"),
    )
    # Each partition holds at most seven bounded histograms, so a window function is safe here.
    cumulative_counts = buckets.withColumns(
        {
            "up_to": F.sum("events").over(
                Window.partitionBy(*group_cols).orderBy("bucket")
            ),
            "in_week": F.sum("events").over(Window.partitionBy(*group_cols)),
        }
    )

    def estimate_percentile(quantile: float) -> Column:
        bucket = F.expr(f"min(IF(up_to >= {quantile}D * in_week, bucket, NULL))")
        return (
            F.signum(bucket)
            * F.pow(BUCKET_GROWTH, F.abs(bucket) - 0.5)
            / MICROS_PER_SECOND
        )

    return cumulative_counts.groupBy(*group_cols).agg(
        F.sum("events").alias("event_count"),
        *(
            estimate_percentile(quantile).alias(name)
            for name, quantile in LAG_PERCENTILES.items()
        ),
    )


def with_high_watermarks(events: DataFrame, prior_watermarks: DataFrame) -> DataFrame:
    """Add the symbol's event-time high watermark before each trade, and the trade's lag behind it.

    ``prior_watermarks`` holds each symbol's ``high_mark`` from before these trades. Its rows seed
    the scan: they have a null ingest time, so they sort first. ``events`` is read several times.
    """
    seed_rows = prior_watermarks.selectExpr("symbol", "high_mark AS event_timestamp")
    timeline = events.unionByName(seed_rows, allowMissingColumns=True)
    scan = OrderedScan.of(events, ["ingested_at", "event_id"], by=["symbol"])
    return (
        scan.annotate(timeline, {"high_mark": greatest("event_timestamp")})
        .filter("event_id IS NOT NULL")
        .withColumn("behind_seconds", seconds_between("event_timestamp", "high_mark"))
    )


def advance_high_watermarks(
    events: DataFrame, prior_watermarks: DataFrame
) -> DataFrame:
    """Return each symbol's updated ``high_mark`` after these trades."""
    timestamps = prior_watermarks.unionByName(
        events.selectExpr("symbol", "event_timestamp AS high_mark")
    )
    return timestamps.groupBy("symbol").agg(F.max("high_mark").alias("high_mark"))
