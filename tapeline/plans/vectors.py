"""Trade embeddings: loading, generation, indexing and vector search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapeline.jobs import embedding_store, vector_lists
from tapeline.jobs.vector_index import VectorIndex
from tapeline.operators import embeddings, search
from tapeline.plans.inputs import create_lake_with_events
from tapeline.sinks.lake import Lake
from tapeline.sources.tables import read_table, read_tables

_SEARCH_TABLES = ("search_probes", "embedding_feed", "market_events")


def _read_searchable_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return embeddings.filter_searchable(
        *read_tables(spark, data_dir, "embedding_feed", "market_events")
    )


def _get_or_build_search_index(
    spark: SparkSession, data_dir: str, out: str | None
) -> VectorIndex:
    return VectorIndex.of(
        Lake(spark, out).search_index, _read_searchable_embeddings(spark, data_dir)
    )


def embedding_store_load(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Load the embedding feed into the store, and return the load status of each row.

    A valid row has content and references a stored trade. Its vector is either null or has 384
    finite elements. Invalid rows are quarantined with a rejection reason.
    """
    feed = read_table(spark, data_dir, "embedding_feed")
    return embedding_store.load_feed(
        create_lake_with_events(spark, data_dir, out), feed
    )


def embedding_backlog(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write the IDs of trades with no embedding, and return the coverage per symbol and day."""
    feed = read_table(spark, data_dir, "embedding_feed")
    return embedding_store.write_pending_ids(
        create_lake_with_events(spark, data_dir, out), feed
    )


def embed_events(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Store a 384-dimensional embedding of each trade's text description, and return the store.

    No model is required. Trades with the same symbol and day and similar prices, sizes and times
    get similar vectors. Trades that already have an embedding are skipped.
    """
    lake = create_lake_with_events(spark, data_dir, out)
    embedding_store.embed_pending(lake)
    return lake.embeddings.read()


def search_trades_by_text(
    spark: SparkSession, data_dir: str, *, k: int = 10, out: str | None = None
) -> DataFrame:
    """Backfill missing embeddings, and find the nearest trades for each text query.

    A query may contain symbols, prices and dates in any order and case. Matches are selected and
    ranked by vector distance only, so a query with no true match still returns the nearest trades.
    """
    lake = create_lake_with_events(spark, data_dir, out)
    embedding_store.embed_pending(lake)
    queries = read_table(spark, data_dir, "text_probes")
    return search.trades_by_text(queries, lake.embeddings.read(), lake.events.read(), k)


def vector_search(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Find the exact ``k`` nearest neighbors of each query vector."""
    return search.nearest_embeddings(*read_tables(spark, data_dir, *_SEARCH_TABLES), k)


def vector_search_filtered(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Return the most similar trades and their details, filtered to each query's symbol."""
    return search.similar_trades(*read_tables(spark, data_dir, *_SEARCH_TABLES), k)


def vector_search_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    recall: float = 0.95,
    out: str | None = None,
) -> DataFrame:
    """Find each query's approximate nearest neighbors using a stored inverted-list index.

    The index is built unless the lake has one for the same vectors. More lists are probed until the
    nearer ones contain the target fraction ``recall`` of the matches. Returned distances are exact.
    """
    queries = search.usable_probes(read_table(spark, data_dir, "search_probes"))
    return _get_or_build_search_index(spark, data_dir, out).nearest(queries, k, recall)


def related_events(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    recall: float = 0.9,
    out: str | None = None,
) -> DataFrame:
    """Use the index to find each stored vector's nearest neighbors among other trades."""
    return _get_or_build_search_index(spark, data_dir, out).related(k, recall)


def vector_index_build(
    spark: SparkSession, data_dir: str, *, lists: int = 16, out: str | None = None
) -> DataFrame:
    """Cluster vectors into stable lists, write them with centroids, and return the assignments."""
    snapshot_store = Lake(spark, out).snapshots("coarse_index")
    return vector_lists.write_stable_lists(
        snapshot_store, _read_searchable_embeddings(spark, data_dir), lists
    )
