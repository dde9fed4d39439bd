"""Nearest-neighbour joins. Each task emits only its top matches, never every pair it compares."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tapeline.functions.vectors import SearchConfig, match_batch, match_tiles
from tapeline.operators.joins import broadcast_size, semi_join, broadcast_if_small
from tapeline.operators.ordering import first_per_key, top_per_key
from tapeline.session import get_parallelism
from tapeline.workspace import materialize, materialize_with_metrics

# At 384 dimensions, this limits the broadcast to 12 MB.
MAX_BROADCAST_QUERIES = 8192
TILE_ROWS = 8192
# Query shards are larger because tasks stream queries and each extra shard replicates the items.
_QUERIES_PER_ITEM = 4
# Tiles are hash-partitioned; extra partitions make it less likely that two share a task.
_TASKS_PER_TILE = 3


def exact_neighbors(
    queries: DataFrame,
    items: DataFrame,
    config: SearchConfig,
    most_broadcast: int = MAX_BROADCAST_QUERIES,
) -> DataFrame:
    """Find each query's nearest items by Euclidean distance between their ``embedding`` columns.

    With at most ``most_broadcast`` queries, broadcasts them and scans the items once without
    shuffling them. Larger query sets are matched tile by tile. The result has the item columns
    other than ``embedding``, the query id, ``distance`` and ``match_rank``.
    """
    query_count = queries.count()
    if query_count > most_broadcast:
        single_list_inputs = (
            df.withColumn("list_no", F.lit(0)) for df in (queries, items)
        )
        return neighbors_within_lists(*single_list_inputs, config)
    broadcast_queries = items.sparkSession.sparkContext.broadcast(queries.toArrow())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if query_count and batch.num_rows:
                yield from match_batch(
                    broadcast_queries.value, pa.table(batch), config
                ).to_batches()

    return _rank_matches(
        items.mapInArrow(search_partition, _match_schema(queries, items, config)),
        config,
    )


def neighbors_within_lists(
    queries: DataFrame,
    items: DataFrame,
    config: SearchConfig,
    tile_rows: int = TILE_ROWS,
    get_bundle_id: Callable[[Column], Column] = lambda list_no: list_no,
) -> DataFrame:
    """Like ``exact_neighbors``, but compare each query only to items with the same ``list_no``.

    A query's ``list_no`` may be an array of lists to probe. ``get_bundle_id`` groups lists into
    bundles that are processed together, so a query vector is sent to a task once for all of them.

    Each bundle's items are split into shards of about ``tile_rows`` rows, and its queries into
    larger shards. A task processes one pair of shards (a tile) at a time, so lists can be any
    size. Both inputs are scanned multiple times.
    """
    schema = _match_schema(queries, items.drop("list_no"), config)
    if not isinstance(queries.schema["list_no"].dataType, ArrayType):
        queries = queries.withColumn("list_no", F.array("list_no"))
    probes = queries.withColumn(
        "bundle", F.explode(F.array_distinct(F.transform("list_no", get_bundle_id)))
    ).withColumn(
        "list_no", F.filter("list_no", lambda x: get_bundle_id(x) == F.col("bundle"))
    )
    probed_lists = materialize(
        queries.select(F.explode("list_no").alias("list_no")).distinct()
    )
    candidates = semi_join(items, probed_lists).withColumn(
        "bundle", get_bundle_id(F.col("list_no"))
    )

    def count_shards(df: DataFrame, side: str, shard_rows: int) -> DataFrame:
        num_shards = (
            F.ceil(F.count("*") / shard_rows).cast("int").alias(f"{side}_shards")
        )
        return df.groupBy("bundle").agg(num_shards)

    counts = count_shards(probes, "query", _QUERIES_PER_ITEM * tile_rows).join(
        count_shards(candidates, "item", tile_rows), "bundle"
    )
    tile_count = F.expr("coalesce(sum(bigint(query_shards) * item_shards), 0)")
    counts, metrics = materialize_with_metrics(
        counts, size=broadcast_size(counts), tiles=tile_count
    )
    shard_layout = broadcast_if_small(counts, metrics["size"])

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        data_cols = [name for name in df.columns if name != "bundle"]
        row_hash = F.hash(*(name for name in data_cols if name != "embedding"))
        own_shard = F.pmod(row_hash, F.col(f"{side}_shards")).alias(f"{side}_shard")
        other_shard = F.expr(
            f"explode(sequence(0, {other_side}_shards - 1)) AS {other_side}_shard"
        )
        sharded = df.join(shard_layout, "bundle").select("*", own_shard, other_shard)
        tile = F.expr("(bundle, query_shard, item_shard) AS tile")
        return sharded.select(tile, F.struct(*data_cols).alias(side))

    num_partitions = max(
        get_parallelism(items.sparkSession), _TASKS_PER_TILE * metrics["tiles"]
    )
    tiles = (
        assign_tiles(candidates, "item", "query")
        .unionByName(assign_tiles(probes, "query", "item"), allowMissingColumns=True)
        .repartition(num_partitions, "tile")
        .sortWithinPartitions("tile", F.isnull("item"))
    )
    return _rank_matches(
        tiles.mapInArrow(lambda batches: match_tiles(batches, config), schema), config
    )


def find_excess_duplicates(vectors: DataFrame, k: int) -> DataFrame:
    """Return the ids of duplicate vectors that tie-breaking always excludes from the top ``k``.

    Dropping them avoids pairwise comparison of many identical vectors. Keeping the ``2k`` lowest
    ids, at most ``k`` per trade, leaves ``k`` candidates whichever trade a query excludes.
    """
    hashed = vectors.select(
        "embedding_id", "event_id", F.xxhash64("embedding").alias("vector")
    )
    top_per_trade = top_per_key(
        hashed, ["vector", "event_id"], ["embedding_id"], k, "place"
    )
    top_per_vector = top_per_key(
        top_per_trade, ["vector"], ["embedding_id"], 2 * k, "place"
    )
    return vectors.select("embedding_id").join(
        top_per_vector, "embedding_id", "left_anti"
    )


def _match_schema(
    queries: DataFrame, items: DataFrame, config: SearchConfig
) -> StructType:
    item_fields = [field for field in items.schema if field.name != "embedding"]
    distance_field = StructField("distance", DoubleType())
    return StructType(
        [*item_fields, queries.schema[config.query], distance_field]
    ).toNullable()


def _rank_matches(matches: DataFrame, config: SearchConfig) -> DataFrame:
    """Deduplicate candidates across tasks and return the ranked top ``k`` for each query."""
    deduplicated = first_per_key(
        matches, [config.query, config.candidate], ["distance"]
    )
    order_by = ["distance", config.candidate]
    return top_per_key(deduplicated, [config.query], order_by, config.k, "match_rank")
