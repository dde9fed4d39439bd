"""Daily, weekly, windowed and all-time business summaries per symbol."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.clock import MINUTE, floor_time, week_start, utc_date
from tapeline.functions.decimals import exact_mean, exact_sum, notional
from tapeline.workspace import materialize

DEFAULT_WINDOW_MINUTES = (5, 60, 1440)


def _day_totals(aggregates: DataFrame) -> DataFrame:
    return aggregates.groupBy(
        "symbol", utc_date("window_start").alias("trade_date")
    ).agg(
        F.count("*").alias("active_minutes"),
        F.sum("event_count").alias("event_count"),
        # Cast the count to 19 digits so the product fits precision 38 and keeps a scale of 8.
        F.expr("sum(avg_price * CAST(event_count AS DECIMAL(19,0))) AS price_sum"),
        exact_sum("total_quantity").alias("total_quantity"),
        F.min("first_event_timestamp").alias("first_event_timestamp"),
        F.max("last_event_timestamp").alias("last_event_timestamp"),
    )


def _with_mean_price(totals: DataFrame) -> DataFrame:
    avg_price = exact_mean("price_sum", "event_count").alias("avg_price")
    return totals.select(
        *(avg_price if name == "price_sum" else name for name in totals.columns)
    )


def daily_summary(aggregates: DataFrame) -> DataFrame:
    """Roll up minute aggregates to UTC days, weighting the average price by event count."""
    return _with_mean_price(_day_totals(aggregates))


def weekly_summary(aggregates: DataFrame) -> DataFrame:
    """Roll up minute aggregates to UTC weeks starting on Monday."""
    sum_columns = ("active_minutes", "event_count", "price_sum", "total_quantity")
    weekly_totals = (
        _day_totals(aggregates)
        .groupBy("symbol", week_start("trade_date").alias("week_start"))
        .agg(
            F.count("*").alias("active_days"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
    )
    return _with_mean_price(weekly_totals)


def volume_by_symbol(events: DataFrame) -> DataFrame:
    """Compute trade count, quantity and notional per symbol, plus share and rank by trade count."""
    symbol_totals = materialize(
        events.groupBy("symbol").agg(
            F.count("*").alias("event_count"),
            exact_sum("quantity").alias("total_quantity"),
            F.sum(notional()).alias("notional"),
        )
    )
    # N trades yield fewer than sqrt(2N) distinct counts, so the unpartitioned window is cheap.
    count_histogram = symbol_totals.groupBy("event_count").agg(
        F.count("*").alias("symbols")
    )
    count_window = Window.orderBy(F.desc("event_count"))
    preceding_window = count_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = count_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_events = F.expr("sum(event_count * symbols)").over(full_window)
    ranks = count_histogram.select(
        "event_count",
        (F.col("event_count") / total_events).alias("event_share"),
        (F.zeroifnull(F.sum("symbols").over(preceding_window)) + 1).alias(
            "volume_rank"
        ),
    )
    return symbol_totals.join(ranks, "event_count").select(
        *symbol_totals.columns, "event_share", "volume_rank"
    )


def trade_windows(
    events: DataFrame, window_minutes: Sequence[int] = DEFAULT_WINDOW_MINUTES
) -> DataFrame:
    """Compute OHLC, volume, average price and VWAP per symbol for several tumbling window sizes.

    Trades are aggregated once into panes whose length is the greatest common divisor of the window
    sizes. Each window is then built by merging panes.
    """
    if not window_minutes or min(window_minutes) < 1:
        raise ValueError("window lengths must be whole minutes, at least 1")
    trade = F.struct("event_timestamp", "event_id", "price")
    pane_start = floor_time("event_timestamp", math.gcd(*window_minutes) * MINUTE)
    panes = events.groupBy("symbol", pane_start.alias("pane_start")).agg(
        F.min(trade).alias("opening"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(trade).alias("closing"),
        F.count("*").alias("trades"),
        exact_sum("quantity").alias("quantity"),
        F.sum(F.col("price").cast("double")).alias("price_sum"),
        F.sum(notional()).alias("notional"),
    )
    window_sizes = F.explode(F.array(*map(F.lit, sorted(set(window_minutes)))))
    window_start = floor_time("pane_start", F.col("window_minutes") * MINUTE)
    return (
        panes.withColumn("window_minutes", window_sizes)
        .groupBy("window_minutes", "symbol", window_start.alias("window_start"))
        .agg(
            F.expr("min(opening).price AS open_price"),
            F.max("high").alias("high_price"),
            F.min("low").alias("low_price"),
            F.expr("max(closing).price AS close_price"),
            F.sum("trades").alias("event_count"),
            F.sum("quantity").alias("total_quantity"),
            F.expr("sum(price_sum) / sum(trades) AS avg_price"),
            F.expr("try_divide(sum(notional), double(sum(quantity))) AS vwap"),
        )
    )


def sliding_volume(
    events: DataFrame, window_minutes: int = 5, slide_minutes: int = 1
) -> DataFrame:
    """Compute volume and average price per symbol over sliding windows. Supports streaming."""
    window = F.window(
        "event_timestamp", f"{window_minutes} minutes", f"{slide_minutes} minutes"
    )
    return (
        events.groupBy("symbol", window)
        .agg(
            F.count("*").alias("event_count"),
            exact_sum("quantity").alias("total_quantity"),
            F.sum(notional()).alias("notional"),
            F.avg(F.col("price").cast("double")).alias("avg_price"),
        )
        .selectExpr(
            "symbol",
            "window.start AS window_start",
            "window.end AS window_end",
            "* EXCEPT (symbol, window)",
        )
    )


def symbol_snapshot(events: DataFrame) -> DataFrame:
    """Return each symbol's totals and latest trade by event time. Supports streaming."""
    return (
        events.groupBy("symbol")
        .agg(
            F.max(F.struct("event_timestamp", "event_id", "price")).alias("latest"),
            F.count("*").alias("event_count"),
            exact_sum("quantity").alias("total_quantity"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
        )
        .selectExpr(
            "symbol",
            "latest.event_id AS last_event_id",
            "latest.price AS last_price",
            "latest.event_timestamp AS last_event_timestamp",
            "* EXCEPT (symbol, latest)",
        )
    )
