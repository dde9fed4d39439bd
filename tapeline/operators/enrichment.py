"""Enrich trades with the latest stored one-minute average price for their symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.functions.clock import MINUTE, add_seconds
from tapeline.functions.decimals import notional
from tapeline.operators.joins import asof_join
from tapeline.operators.ordering import last_per_key

TRADE_COLUMNS = ("event_id", "symbol", "price", "quantity", "event_timestamp")

ENRICHED_TRADES_SCHEMA = """
    event_id STRING, symbol STRING, price DECIMAL(18,8), event_timestamp TIMESTAMP,
    notional DOUBLE, reference_window TIMESTAMP, reference_price DECIMAL(18,8), price_ratio DOUBLE
"""


def prune_minute_aggregates(trades: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Prune aggregates to the trades' lookup range, plus the latest earlier row per symbol."""
    cutoff_micros = F.unix_micros(add_seconds("event_timestamp", -MINUTE))
    bounds = trades.agg(F.min(cutoff_micros), F.max(cutoff_micros)).first()
    lower_bound, upper_bound = (
        F.timestamp_micros(F.lit(micros).cast("bigint")) for micros in bounds
    )
    minute_aggregates = aggregates.select("symbol", "window_start", "avg_price")
    window_start = F.col("window_start")
    latest_prior = last_per_key(
        minute_aggregates.filter(window_start < lower_bound),
        ["symbol"],
        ["window_start"],
    )
    return minute_aggregates.filter(
        window_start.between(lower_bound, upper_bound)
    ).unionByName(latest_prior)


def enrich(trades: DataFrame, minute_aggregates: DataFrame) -> DataFrame:
    """Add each trade's notional and its price ratio to the latest minute closed at trade time."""
    reference_prices = minute_aggregates.select(
        "symbol",
        add_seconds("window_start", MINUTE).alias("closed_at"),
        F.col("avg_price").alias("reference_price"),
    )
    trades = trades.select(*TRADE_COLUMNS)
    return asof_join(
        trades, reference_prices, "symbol", "event_timestamp", "closed_at"
    ).select(
        "event_id",
        "symbol",
        "price",
        "event_timestamp",
        notional().alias("notional"),
        add_seconds("closed_at", -MINUTE).alias("reference_window"),
        "reference_price",
        F.expr("try_divide(double(price), double(reference_price)) AS price_ratio"),
    )
