"""Deliveries: topic records and push requests, validated and normalized to a common schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.functions.clock import utc_date
from tapeline.functions.contract import PUSH_TOPIC, STREAM_TOPIC
from tapeline.operators import messages, push
from tapeline.operators.joins import prefilter_by_keys
from tapeline.operators.ordering import first_per_key
from tapeline.workspace import materialize

TOPIC_ORDER = ("arrived_at", "partition_id", "record_offset")
# Topic records have no request id and nulls sort first, so they precede push requests on ties.
ARRIVAL_ORDER = ("arrived_at", "request_id", "partition_id", "record_offset")
TRADE_VALUES = ("symbol", "price", "quantity", "event_timestamp")

_VALIDATION_COLUMNS = (
    "fault",
    "broken_fields",
    "event_id",
    "event_type",
    *TRADE_VALUES,
    "raw_payload",
)


def from_topic(records: DataFrame) -> DataFrame:
    """Convert topic records to deliveries, keeping invalid payloads in ``content``."""
    return messages.validate(records).selectExpr(
        "'topic' AS path",
        f"'{STREAM_TOPIC}' AS source_topic",
        "arrived_at",
        "CAST(NULL AS BIGINT) AS request_id",
        "partition_id",
        "record_offset",
        "CAST(NULL AS STRING) AS message_id",
        "CAST(NULL AS STRING) AS envelope_fault",
        "IF(fault IS NULL, NULL, payload) AS content",
        *_VALIDATION_COLUMNS,
    )


def from_push(requests: DataFrame) -> DataFrame:
    """Convert push requests to deliveries, keeping invalid request bodies in ``content``."""
    return push.validate(requests).selectExpr(
        "'push' AS path",
        f"'{PUSH_TOPIC}' AS source_topic",
        "received_at AS arrived_at",
        "request_id",
        "CAST(NULL AS BIGINT) AS partition_id",
        "CAST(NULL AS BIGINT) AS record_offset",
        "message_id",
        "envelope_fault",
        "IF(fault IS NULL, NULL, CAST(body AS BINARY)) AS content",
        *_VALIDATION_COLUMNS,
    )


def from_topic_and_push(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Union the deliveries from both ingest paths."""
    return from_topic(records).unionByName(from_push(requests))


def filter_valid(deliveries: DataFrame) -> DataFrame:
    """Return the deliveries that passed validation, including duplicates."""
    return deliveries.filter("fault IS NULL")


def count_total_and_rejected(deliveries: DataFrame) -> tuple[int, int]:
    """Return the total and rejected delivery counts."""
    return tuple(deliveries.agg(F.count("*"), F.count("fault")).first())


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return each event's first valid delivery as an event table row with source metadata."""
    valid = filter_valid(deliveries).select(
        "event_id",
        "event_type",
        *TRADE_VALUES,
        "source_topic",
        "raw_payload",
        *ARRIVAL_ORDER,
    )
    deduplicated = first_per_key(valid, ["event_id"], ARRIVAL_ORDER)
    return deduplicated.withColumnRenamed("arrived_at", "ingested_at")


def select_rejects(deliveries: DataFrame) -> DataFrame:
    """Return the invalid deliveries as rows for the quarantine table."""
    return deliveries.filter("fault IS NOT NULL").selectExpr(
        "concat_ws(':', path, partition_id, record_offset, request_id) AS origin",
        "path",
        "partition_id",
        "record_offset",
        "request_id",
        "arrived_at",
        "content",
        "fault",
        "broken_fields",
    )


def summarize_rejects(
    rejected: DataFrame, records: DataFrame, requests: DataFrame
) -> DataFrame:
    """Count rejects per path, day, fault and invalid field, with their share of daily traffic."""
    arrival_date = utc_date("arrived_at").alias("arrival_date")
    arrivals = records.selectExpr("'topic' AS path", "arrived_at").union(
        requests.selectExpr("'push'", "received_at")
    )
    daily_traffic = arrivals.groupBy("path", arrival_date).agg(
        F.count("*").alias("delivered")
    )
    return (
        rejected.withColumn(
            "field_name", F.expr("explode(coalesce(broken_fields, array('')))")
        )
        .groupBy("path", arrival_date, "fault", "field_name")
        .agg(
            F.count("*").alias("reject_count"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        .join(daily_traffic, ["path", "arrival_date"])
        .withColumn("reject_share", F.col("reject_count") / F.col("delivered"))
        .drop("delivered")
    )


def find_duplicates(deliveries: DataFrame, events: DataFrame) -> DataFrame:
    """Find events duplicated across deliveries and storage, and count their distinct versions.

    More than one version means that first-write-wins has discarded conflicting values.
    """
    columns = ("event_id", *TRADE_VALUES)
    delivered = materialize(
        filter_valid(deliveries).select(*columns, "path", "arrived_at")
    )
    stored = prefilter_by_keys(events.select(*columns), delivered.select("event_id"))
    combined = delivered.unionByName(stored, allowMissingColumns=True)
    versions = combined.groupBy(*columns).agg(
        F.expr("count_if(path = 'topic') AS by_topic"),
        F.expr("count_if(path = 'push') AS by_push"),
        F.expr("bool_or(path IS NULL) AS stored"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
    return (
        versions.groupBy("event_id")
        .agg(
            F.sum("by_topic").alias("topic_deliveries"),
            F.sum("by_push").alias("push_deliveries"),
            F.bool_or("stored").alias("already_stored"),
            F.count("*").alias("versions"),
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
        )
        .filter("topic_deliveries + push_deliveries + int(already_stored) > 1")
    )
