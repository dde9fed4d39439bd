"""Topic sinks. Both implementations accept messages with ``key`` and ``value`` columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.sinks.lake import Lake

_MESSAGE_SCHEMA = "topic STRING, key BINARY, value BINARY"


def _to_kafka_records(messages: DataFrame, topic: str) -> DataFrame:
    binary_cols = (F.col(name).cast("binary").alias(name) for name in ("key", "value"))
    return messages.select(F.lit(topic).alias("topic"), *binary_cols)


class FileTopic:
    """A topic backed by the lake's outbox table, using the schema of Spark's Kafka sink."""

    def __init__(self, lake: Lake, name: str):
        self.name = name
        self._outbox = lake.table("outbox", _MESSAGE_SCHEMA, ["topic", "key"])

    def send(self, messages: DataFrame) -> None:
        """Insert messages whose keys are not already in the topic. Input keys must be unique."""
        self._outbox.insert_absent(_to_kafka_records(messages, self.name))

    def read(self) -> DataFrame:
        """Return all messages in the topic."""
        return self._outbox.read().filter(F.col("topic") == self.name)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector."""

    servers: str
    name: str

    def send(self, messages: DataFrame) -> None:
        """Publish the messages with Snappy compression."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.compression.type": "snappy",
        }
        _to_kafka_records(messages, self.name).write.format("kafka").options(
            **options
        ).save()
