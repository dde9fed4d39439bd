"""Vector validation, search eligibility and trade coverage for the embedding store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.clock import utc_date
from tapeline.operators.joins import (
    broadcast_size,
    broadcast_if_small,
    salt_column,
    salted_join,
)
from tapeline.workspace import materialize_with_metrics

DIMENSIONS = 384
VECTOR_COLUMNS = ("embedding_id", "event_id", "embedding")


def _all_finite() -> Column:
    # NaN sorts above infinity, and array_contains returns null on a miss if any element is null.
    return F.expr(
        "array_max(embedding) < float('Infinity')"
        " AND array_contains(embedding, float('-Infinity')) <=> false"
    )


def is_usable(dimensions: int = DIMENSIONS) -> Column:
    """Check that ``embedding`` has the expected length and no null, NaN or infinite elements."""
    return (F.size("embedding") == dimensions) & _all_finite()


def with_admission_outcome(
    embeddings: DataFrame, events: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Validate each row for storage, adding its ``outcome`` and a ``searchable`` flag."""
    outcome = (
        F.when(F.isnull("event_id") | F.isnull("content"), "missing_field")
        .when(F.isnull("is_known"), "unknown_event")
        .when(F.isnull("embedding") | is_usable(dimensions), "stored")
        .when(F.size("embedding") != dimensions, "bad_length")
        .otherwise("bad_element")
    )
    known_events = events.selectExpr("event_id", "true AS is_known")
    return (
        salted_join(
            embeddings, known_events, "event_id", salt_column("embedding_id"), "left"
        )
        .select(*embeddings.columns, outcome.alias("outcome"))
        .withColumn(
            "searchable", F.expr("outcome = 'stored' AND embedding IS NOT NULL")
        )
    )


def filter_usable_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return rows with content and a usable vector.

    These are searchable if their trade is stored, which always holds for rows the store accepted.
    """
    return embeddings.filter(F.isnotnull("content") & is_usable())


def filter_searchable(embeddings: DataFrame, events: DataFrame) -> DataFrame:
    """Return rows with content, a usable vector and a stored trade.

    Orphaned event ids are found from the id column alone. They are usually few enough to
    broadcast, which avoids shuffling the vectors.
    """
    with_event_id = embeddings.filter("event_id IS NOT NULL")
    unmatched_ids = (
        with_event_id.select("event_id")
        .distinct()
        .join(events, "event_id", "left_anti")
    )
    orphan_ids, metrics = materialize_with_metrics(
        unmatched_ids, size=broadcast_size(unmatched_ids)
    )
    matched = with_event_id.join(
        broadcast_if_small(orphan_ids, metrics["size"]), "event_id", "left_anti"
    )
    return filter_usable_embeddings(matched).select(*VECTOR_COLUMNS)


def with_embedded_flag(events: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Add ``is_embedded``: whether the trade has a searchable vector."""
    embedded_ids = filter_usable_embeddings(embeddings).select("event_id").distinct()
    flagged_events = events.join(
        embedded_ids.withColumn("is_embedded", F.lit(True)), "event_id", "left"
    )
    return flagged_events.fillna(False, ["is_embedded"])


def summarize_coverage(flagged_events: DataFrame) -> DataFrame:
    """Count embedded and pending trades per symbol and trade date."""
    return flagged_events.groupBy(
        "symbol", utc_date("event_timestamp").alias("trade_date")
    ).agg(
        F.count("*").alias("event_count"),
        F.expr("count_if(is_embedded) AS embedded_count"),
        F.expr("count_if(NOT is_embedded) AS pending_count"),
        F.expr("min(IF(is_embedded, NULL, ingested_at)) AS oldest_pending_at"),
    )
