"""Serving layer: API pagination, the warehouse export and topic publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapeline.functions.contract import PUSH_TOPIC
from tapeline.jobs import export
from tapeline.operators import serving
from tapeline.plans.inputs import create_lake_with_events
from tapeline.sinks.topics import FileTopic
from tapeline.sources.tables import read_table


def events_page(
    spark: SparkSession, data_dir: str, *, limit: int = 100, offset: int = 100
) -> DataFrame:
    """Return one page of the latest trades using limit/offset pagination."""
    return serving.events_page(
        read_table(spark, data_dir, "market_events"), limit, offset
    )


def events_cursor_page(
    spark: SparkSession,
    data_dir: str,
    *,
    ingested_at: str = "2026-03-05T12:00:00Z",
    event_id: str = "8",
    limit: int = 100,
) -> DataFrame:
    """Return the page of trades after a cursor. The page is stable as new trades arrive."""
    events = read_table(spark, data_dir, "market_events")
    return serving.events_after_cursor(events, ingested_at, event_id, limit)


def events_paged_export(
    spark: SparkSession, data_dir: str, *, limit: int = 100
) -> DataFrame:
    """Return the full event table as numbered pages in serving order."""
    return serving.all_event_pages(read_table(spark, data_dir, "market_events"), limit)


def recent_metrics(
    spark: SparkSession, data_dir: str, *, limit: int = serving.METRIC_PAGE.default
) -> DataFrame:
    """Return the latest consumer metric samples."""
    return serving.recent_metrics(
        read_table(spark, data_dir, "consumer_metrics"), limit
    )


def recent_minute_aggregates(
    spark: SparkSession, data_dir: str, *, limit: int = serving.AGGREGATE_PAGE.default
) -> DataFrame:
    """Return the latest stored minute aggregates."""
    return serving.recent_aggregates(
        read_table(spark, data_dir, "minute_aggregates"), limit
    )


def warehouse_export(
    spark: SparkSession,
    data_dir: str,
    *,
    first_until: str = "2026-03-08T00:00:00Z",
    out: str | None = None,
) -> DataFrame:
    """Export the trades in two increments, and return control totals read from the export.

    The first increment ends at ingest time ``first_until``. The second adds late trades to trade
    dates that were already exported, and the totals verify that none were lost or duplicated.
    """
    lake = create_lake_with_events(spark, data_dir, out)
    export.export_events(lake, until=first_until)
    export.export_events(lake)
    return export.control_totals(export.read_warehouse(lake))


def publish_events_job(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = PUSH_TOPIC,
    out: str | None = None,
) -> DataFrame:
    """Publish the stored trades that meet the event contract, and return the messages sent.

    Messages are serialized from the typed columns, so each decodes back to its trade. Trades that
    violate the contract, such as those whose quantity was rounded to 0, are quarantined instead.
    """
    lake = create_lake_with_events(spark, data_dir, out)
    output_topic = FileTopic(lake, topic)
    export.publish_events(lake, output_topic)
    return output_topic.read().selectExpr(
        "string(key) AS event_id", "topic", "string(value) AS message"
    )
