"""Populate the embedding store from an embedding feed or by encoding stored trades."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.functions.clock import utc_date
from tapeline.operators import embeddings, text_vectors
from tapeline.operators.ordering import OrderedScan
from tapeline.session import get_parallelism
from tapeline.sinks.lake import Lake
from tapeline.workspace import cached, run_concurrently, materialize

# An embedding is dozens of times larger than its trade, which Spark's size estimates miss.
_VECTORS_PER_TASK = 250_000


def load_feed(lake: Lake, feed: DataFrame) -> DataFrame:
    """Store the feed's valid rows, quarantine the rest, and return each row's outcome."""
    with cached(
        embeddings.with_admission_outcome(feed, lake.events.read())
    ) as validated:
        rejected = validated.filter("outcome != 'stored'").drop("searchable")
        quarantine = lake.table(
            "embedding_quarantine", rejected.schema, ["embedding_id"]
        )
        outcomes = materialize(
            validated.select("embedding_id", "event_id", "outcome", "searchable")
        )
        run_concurrently(
            lake.spark,
            lambda: lake.embeddings.insert_absent(
                validated.filter("outcome = 'stored'")
            ),
            lambda: quarantine.insert_absent(rejected),
        )
    return outcomes


def write_pending_ids(lake: Lake, feed: DataFrame) -> DataFrame:
    """Write the ids of trades without a searchable embedding and return the coverage summary."""
    trades = lake.events.read().select(
        "event_id", "symbol", "event_timestamp", "ingested_at"
    )
    with cached(embeddings.with_embedded_flag(trades, feed)) as flagged:
        pending = flagged.filter("NOT is_embedded").select("event_id")
        lake.snapshots("embedding_work_list").write(pending)
        return lake.snapshots("embedding_coverage").write(
            embeddings.summarize_coverage(flagged)
        )


def embed_pending(
    lake: Lake, encode: Callable[[DataFrame], DataFrame] = text_vectors.encode
) -> None:
    """Embed trades that have no searchable embedding, assigning ids after the highest stored id.

    ``encode`` derives the ``embedding`` column from ``content``; pass a function that calls a
    language model to replace the built-in encoder. ``created_at`` is the trade's ingest
    time, so rebuilding the store is deterministic.

    Similar trades are clustered together because their vectors share most elements and compress
    well. Trades are sorted before encoding to avoid shuffling the vectors.
    """
    events = lake.events.read()
    existing = lake.embeddings.read()
    max_id = existing.agg(F.max("embedding_id")).first()[0] or 0
    flagged = embeddings.with_embedded_flag(
        events.drop("raw_payload", "source_topic"), existing
    )
    with cached(flagged.filter("NOT is_embedded")) as pending:
        num_partitions = max(
            get_parallelism(lake.spark), pending.count() // _VECTORS_PER_TASK
        )
        numbered = OrderedScan.of(pending, ["ingested_at", "event_id"]).number(
            pending, "place"
        )
        sort_keys = (
            "symbol",
            "event_type",
            utc_date("event_timestamp"),
            "price",
            "place",
        )
        ordered = numbered.repartitionByRange(
            num_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        encoder_input = ordered.select(
            (F.col("place") + max_id).alias("embedding_id"),
            "event_id",
            text_vectors.trade_description().alias("content"),
            F.col("ingested_at").alias("created_at"),
        )
        lake.embeddings.append(encode(encoder_input))
