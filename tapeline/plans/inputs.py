"""Create lakes seeded from the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tapeline.sinks.lake import Lake
from tapeline.sources.tables import resolve_table_path


def create_lake_with_events(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> Lake:
    """Create a lake whose event table is seeded from ``market_events`` without copying the data."""
    lake = Lake(spark, out)
    lake.events.adopt(resolve_table_path(spark, data_dir, "market_events"))
    return lake


def create_lake_with_rollup(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> Lake:
    """Like ``create_lake_with_events``, but also seed the rollup from ``minute_aggregates``."""
    lake = create_lake_with_events(spark, data_dir, out)
    if lake.minute_aggregates.is_blank():
        lake.minute_aggregates.adopt(
            resolve_table_path(spark, data_dir, "minute_aggregates")
        )
    return lake
