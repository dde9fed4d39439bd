"""Export stored trades to the analytical warehouse table or republish them to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.functions.clock import TimestampLike, utc_date
from tapeline.functions.decimals import exact_sum
from tapeline.jobs.increments import iter_increments
from tapeline.operators import messages
from tapeline.sinks.lake import Lake
from tapeline.sinks.tables import read_folder
from tapeline.sinks.topics import FileTopic, KafkaTopic
from tapeline.sources import schemas
from tapeline.workspace import run_concurrently

WAREHOUSE_TABLE = "warehouse_events"


def export_events(lake: Lake, until: TimestampLike | None = None) -> None:
    """Incrementally export trades ingested before ``until`` to the warehouse.

    Output is partitioned by trade date and increment, so late-arriving trades are added without
    rewriting their date, and retrying an interrupted increment overwrites only its own partitions.
    """
    for increment in iter_increments(lake.journal(WAREHOUSE_TABLE), lake.events, until):
        (
            lake.events.read_with_loads()
            .filter(increment.holds())
            .drop("load_no")
            .withColumn("event_date", utc_date("event_timestamp"))
            .hint("rebalance", "event_date")
            .withColumn("increment", F.lit(increment.number))
            .write.partitionBy("event_date", "increment")
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(lake.path(WAREHOUSE_TABLE))
        )


def read_warehouse(lake: Lake) -> DataFrame:
    """Read the exported trades, including the ``event_date`` partition column."""
    schema = f"{schemas.MARKET_EVENTS}, event_date DATE"
    return read_folder(lake.spark, lake.path(WAREHOUSE_TABLE), schema)


def control_totals(exported: DataFrame) -> DataFrame:
    """Compute totals per trade date and source topic to reconcile an export with its source."""
    return exported.groupBy("event_date", "source_topic").agg(
        F.count("*").alias("event_count"),
        F.count_distinct("symbol").alias("symbol_count"),
        exact_sum("quantity").alias("total_quantity"),
        F.sum(F.octet_length("raw_payload")).alias("payload_bytes"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def publish_events(lake: Lake, topic: FileTopic | KafkaTopic) -> None:
    """Publish stored trades that satisfy the event contract, keyed by event id.

    The remaining trades are written to the ``withheld_events`` snapshot.
    """
    events = lake.events.read()
    outgoing = messages.serialize(events).selectExpr(
        "event_id AS key", "message AS value"
    )
    run_concurrently(
        lake.spark,
        lambda: lake.snapshots("withheld_events").write(
            messages.unpublishable_events(events)
        ),
        lambda: topic.send(outgoing),
    )
