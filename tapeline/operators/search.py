"""Exact nearest-neighbor searches for saved probes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tapeline.functions.vectors import SearchConfig
from tapeline.operators import text_vectors
from tapeline.operators.embeddings import (
    is_usable,
    filter_searchable,
    filter_usable_embeddings,
)
from tapeline.operators.joins import semi_join, look_up, broadcast_if_small, salt_column
from tapeline.operators.neighbors import exact_neighbors
from tapeline.workspace import materialize


def usable_probes(probes: DataFrame, *columns: str) -> DataFrame:
    """Select the ID, embedding and extra ``columns`` of probes with a usable embedding."""
    return probes.filter(is_usable()).select("probe_id", "embedding", *columns)


def nearest_embeddings(
    probes: DataFrame, embeddings: DataFrame, events: DataFrame, k: int = 10
) -> DataFrame:
    """Return each probe's ``k`` nearest searchable embeddings across all symbols."""
    config = SearchConfig(k, query="probe_id", candidate="embedding_id")
    matches = exact_neighbors(
        usable_probes(probes), filter_searchable(embeddings, events), config
    )
    return matches.select(
        "probe_id", "match_rank", "embedding_id", "event_id", "distance"
    )


def similar_trades(
    probes: DataFrame, embeddings: DataFrame, events: DataFrame, k: int = 5
) -> DataFrame:
    """Return each probe's ``k`` nearest trades, filtered by the probe's symbol if it has one.

    The filter is applied before ranking, and a trade with multiple embeddings counts once.
    """
    queries = usable_probes(probes, "symbol")
    embedded_events = events.join(embeddings.select("event_id").distinct(), "event_id")
    event_symbols = materialize(
        semi_join(
            embedded_events.select("event_id", "symbol"), queries.select("symbol")
        )
    )
    candidates = look_up(
        filter_searchable(embeddings, events),
        event_symbols,
        "event_id",
        salt_column("embedding_id"),
        "left",
    )
    config = SearchConfig(k, query="probe_id", candidate="event_id", same="symbol")
    return _with_details(exact_neighbors(queries, candidates, config), events)


def trades_by_text(
    probes: DataFrame, vector_store: DataFrame, events: DataFrame, k: int = 10
) -> DataFrame:
    """Embed each probe's query text and return its ``k`` nearest trades in the vector store."""
    queries = text_vectors.encode(text_vectors.search_texts(probes, events)).drop(
        "content"
    )
    candidates = filter_usable_embeddings(vector_store).select("event_id", "embedding")
    config = SearchConfig(k, query="probe_id", candidate="event_id")
    return _with_details(
        exact_neighbors(materialize(queries), candidates, config), events
    )


def _with_details(matches: DataFrame, events: DataFrame) -> DataFrame:
    ranked = materialize(
        matches.select("probe_id", "match_rank", "event_id", "distance")
    )
    detail_columns = ("symbol", "price", "event_timestamp")
    return events.join(broadcast_if_small(ranked), "event_id").select(
        *ranked.columns, *detail_columns
    )
