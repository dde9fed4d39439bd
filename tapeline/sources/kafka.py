"""Streaming source for Kafka topic records. Requires Spark's Kafka connector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def stream_kafka(
    spark: SparkSession, servers: str, topic: str, max_records: int | None = None
) -> DataFrame:
    """Subscribe from the earliest offset, or resume from the query's checkpoint if it has one."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    if max_records:
        options["maxOffsetsPerTrigger"] = str(max_records)
    return as_topic_records(spark.readStream.format("kafka").options(**options).load())


def as_topic_records(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the ``topic_records`` schema.

    ``arrived_at`` is the broker timestamp, which is stable across replays.
    """
    return kafka_df.selectExpr(
        "bigint(`partition`) AS partition_id",
        "`offset` AS record_offset",
        "topic",
        "key AS record_key",
        "value AS payload",
        "`timestamp` AS arrived_at",
    )
