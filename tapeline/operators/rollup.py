"""Trade rollup by symbol and minute, with drift detection and refresh history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.clock import MINUTE, floor_time, add_seconds
from tapeline.functions.decimals import exact_mean, exact_sum, downcast_or_fail
from tapeline.operators.ordering import OrderedScan, total
from tapeline.operators.series import time_grid
from tapeline.workspace import materialize

KEYS = ["symbol", "window_start"]
MEASURES = (
    "event_count",
    "avg_price",
    "total_quantity",
    "first_event_timestamp",
    "last_event_timestamp",
)
REFRESH_PERIOD = 15 * MINUTE


def window_start() -> Column:
    """Truncate the event timestamp to the UTC minute."""
    return floor_time("event_timestamp", MINUTE).alias("window_start")


def distinct_windows(events: DataFrame) -> DataFrame:
    """Return the distinct rollup keys in ``events``."""
    return events.select("symbol", window_start()).distinct()


def minute_rollup(
    events: DataFrame, windows: DataFrame | None = None, **extra: Column
) -> DataFrame:
    """Compute trade count, mean price, volume and first and last timestamps per symbol and minute.

    Supports batch and streaming input. ``windows`` restricts the result to the given keys, and
    ``extra`` adds aggregates. A volume overflow fails the job with an error naming the window.
    """
    aggregated = _aggregate_measures(events, **extra)
    if windows is not None:
        # Catalyst pushes a broadcast semi join below the aggregation. Otherwise the join runs
        # after it, when a hot window is already reduced to one row.
        aggregated = aggregated.join(windows, KEYS, "left_semi")
    error_message = F.expr(
        "format_string('total_quantity of %s in the minute at epoch second %d is too large',"
        " symbol, unix_seconds(window_start))"
    )
    return aggregated.withColumn(
        "total_quantity", downcast_or_fail(F.col("total_quantity"), error_message)
    )


def _aggregate_measures(events: DataFrame, **extra: Column) -> DataFrame:
    return (
        events.groupBy("symbol", window_start())
        .agg(
            F.count("*").alias("event_count"),
            exact_sum("price").alias("price_sum"),
            exact_sum("quantity").alias("total_quantity"),
            F.min("event_timestamp").alias("first_event_timestamp"),
            F.max("event_timestamp").alias("last_event_timestamp"),
            *(aggregate.alias(name) for name, aggregate in extra.items()),
        )
        .withColumn("avg_price", exact_mean("price_sum", "event_count"))
        .select(*KEYS, *MEASURES, *extra)
    )


def detect_drift(events: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Return windows whose stored aggregates differ, as ``missing``, ``stale`` or ``orphan``."""
    actual = _aggregate_measures(events).select(
        *KEYS, F.struct(*MEASURES).alias("actual")
    )
    stored = aggregates.select(*KEYS, F.struct(*MEASURES).alias("stored"))
    return (
        stored.join(actual, KEYS, "full")
        .filter(
            " OR ".join(
                f"stored.{name} IS DISTINCT FROM actual.{name}" for name in MEASURES
            )
        )
        .selectExpr(
            *KEYS,
            """CASE WHEN stored IS NULL THEN 'missing'
                    WHEN actual IS NULL THEN 'orphan'
                    ELSE 'stale' END AS drift""",
            "stored.event_count AS stored_count",
            "actual.event_count AS actual_count",
            "stored.avg_price AS stored_avg_price",
            "actual.avg_price AS actual_avg_price",
        )
    )


def refresh_history(events: DataFrame, period: int = REFRESH_PERIOD) -> DataFrame:
    """Count new events, inserted and updated groups, and rows written per periodic full refresh."""
    refresh_at = add_seconds(floor_time("ingested_at", period), period).alias(
        "refresh_at"
    )
    event_counts = events.groupBy("symbol", window_start(), refresh_at).agg(
        F.count("*").alias("events")
    )
    is_first = F.col("refresh_at") == F.min("refresh_at").over(
        Window.partitionBy(*KEYS)
    )
    refresh_stats = materialize(
        event_counts.withColumn("is_first", is_first)
        .groupBy("refresh_at")
        .agg(
            F.sum("events").alias("new_events"),
            F.count_if("is_first").alias("inserted_groups"),
            F.count_if(~F.col("is_first")).alias("revised_groups"),
        )
    )
    time_range = refresh_stats.agg(
        F.min("refresh_at").alias("first"), F.max("refresh_at").alias("last")
    )
    schedule = time_grid(time_range, "first", "last", period, "refresh_at").select(
        "refresh_at"
    )
    runs = schedule.join(refresh_stats, "refresh_at", "left").fillna(0)
    return (
        OrderedScan.by_day("refresh_at")
        .annotate(runs, {"known_groups": total("inserted_groups")})
        .withColumn("affected_rows", F.col("known_groups") + F.col("inserted_groups"))
        .drop("known_groups")
    )
