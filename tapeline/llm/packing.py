"""Pack documents into fixed-length training sequences without unnecessary splits.

Pieces are stratified by length into *pools* of bounded size, so every pool matches the corpus's
length distribution. Each pool is packed by several *islands* of a grouping genetic algorithm. An
epoch is one Spark stage: the islands evolve independently, then a shuffle migrates each island's
best packing to the next island in a ring topology. The best packing of each pool is selected, and
it never uses more sequences than best-fit decreasing would on that pool.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.llm import ragged
from tapeline.llm.corpus import select_texts
from tapeline.llm.genetic import Island
from tapeline.llm.staging import stage
from tapeline.llm.tokens import make_document_encoder
from tapeline.llm.workers import Columns, map_slices
from tapeline.operators.ordering import OrderedScan
from tapeline.session import get_parallelism

_PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
_ISLAND_SCHEMA = "pool BIGINT, island INT, sizes ARRAY<INT>, population ARRAY<ARRAY<INT>>, cost ARRAY<BIGINT>"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. Packing is deterministic for the same settings and pieces."""

    pieces_per_pool: int = 8192
    islands: int = 3
    epochs: int = 3
    births_per_epoch: int = 12
    population: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.pieces_per_pool, self.islands, self.epochs, self.population) < 1:
            raise ValueError("pools, islands, epochs and populations must not be empty")


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, the zero-based ``piece`` index, the ``start`` offset in the document,
    ``length``, and ``ids`` as little-endian uint32. Only a document's first piece can be shorter
    than ``capacity``. A null or empty text yields one piece containing just ``end_id``. Rows are
    processed independently, even if their ids are null or duplicated. Other columns are ignored.
    """
    encode = make_document_encoder(documents.sparkSession, tokenizer_path, end_id)

    def split_batch(batch: pa.RecordBatch) -> Columns:
        token_ids, doc_bounds = encode(batch["text"])
        piece_counts = -(-np.diff(doc_bounds) // capacity)
        doc_idx = ragged.parent_indices(ragged.bounds_of(piece_counts))
        piece_idx = ragged.concat_ranges(np.zeros_like(piece_counts), piece_counts)
        piece_bounds = np.append(
            0,
            doc_bounds[doc_idx + 1]
            - (piece_counts[doc_idx] - 1 - piece_idx) * capacity,
        )
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx,
            "start": piece_bounds[:-1] - doc_bounds[doc_idx],
            "length": np.diff(piece_bounds),
            "ids": ragged.to_blobs(token_ids, piece_bounds),
        }

    return map_slices(select_texts(documents), split_batch, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame, capacity: int, evolution: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    ``pieces`` requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises ``ValueError``. All columns are passed through, but existing ``sequence_id`` and
    ``offset`` columns are overwritten. Ties and duplicate rows are placed individually, and empty
    input yields empty output. Full-length pieces are not shuffled.
    """
    passthrough = pieces.drop("sequence_id", "offset")
    # Materialize the generated ids so they stay stable across task retries.
    numbered = stage(
        passthrough.select(
            F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")
        )
    )
    length = F.col("row.length")
    short_count, invalid_count = numbered.agg(
        F.count_if(length < capacity),
        F.count_if(length.isNull() | ~length.between(1, capacity)),
    ).first()
    if invalid_count:
        raise ValueError(f"{invalid_count} pieces have no length from 1 to {capacity}")

    short_pieces = numbered.filter(length < capacity)
    pools = _assign_pools(
        short_pieces, math.ceil(short_count / evolution.pieces_per_pool) or 1
    )
    assignments = _assign_sequence_offsets(
        pools.join(_find_best_packings(pools, capacity, evolution), "pool")
    )
    full_pieces = numbered.filter(length == capacity).select(
        "row.*",
        F.col("number").alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    return (
        short_pieces.join(assignments, "number")
        .select("row.*", "sequence_id", "offset")
        .union(full_pieces)
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _assign_pools(short_pieces: DataFrame, count: int) -> DataFrame:
    """Sort pieces by length and distribute them over ``count`` equal-sized pools in snake order."""
    sort_keys = short_pieces.select("row.length", "row.doc_id", "row.piece", "number")
    ranked = OrderedScan.of(sort_keys, sort_keys.columns).number(sort_keys, "rank")
    cycle_pos = (F.col("rank") - 1) % (2 * count)
    member = F.struct("rank", "number", F.col("length").cast("int").alias("size"))
    return stage(
        ranked.groupBy(F.least(cycle_pos, 2 * count - 1 - cycle_pos).alias("pool"))
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
        .selectExpr("pool", "members.number AS numbers", "members.size AS sizes")
    )


def _find_best_packings(
    pools: DataFrame, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Run all epochs and return the lowest-cost ``packing`` for each pool."""
    num_partitions = get_parallelism(pools.sparkSession)
    islands = pools.select(
        "pool",
        F.explode(F.sequence(F.lit(0), F.lit(evolution.islands - 1))).alias("island"),
        "sizes",
        F.array().cast("array<array<int>>").alias("population"),
    ).repartition(num_partitions, "pool", "island")
    for epoch in range(evolution.epochs):
        if epoch:
            islands = migrate(islands, evolution.islands)
        evolve = partial(_evolve, capacity=capacity, evolution=evolution, epoch=epoch)
        islands = map_slices(islands, evolve, _ISLAND_SCHEMA, max_bytes=0)
    best_packing = F.min_by(F.col("population")[0], F.struct("cost", "island"))
    return islands.groupBy("pool").agg(best_packing.alias("packing"))


def migrate(islands: DataFrame, ring_size: int) -> DataFrame:
    """Copy each island's elite (first) packing into the next island's population."""
    residents = F.struct("island", F.lit(False).alias("migrant"), "population")
    migrants = F.struct(
        ((F.col("island") + 1) % ring_size).alias("island"),
        F.lit(True).alias("migrant"),
        F.slice("population", 1, 1).alias("population"),
    )
    subpopulations = F.sort_array(F.collect_list(F.struct("migrant", "population")))
    return (
        islands.select("pool", "sizes", F.inline(F.array(residents, migrants)))
        .repartition(get_parallelism(islands.sparkSession), "pool", "island")
        .groupBy("pool", "island")
        .agg(
            F.first("sizes").alias("sizes"),
            F.flatten(subpopulations["population"]).alias("population"),
        )
    )


def _evolve(
    row: pa.RecordBatch, capacity: int, evolution: EvolutionConfig, epoch: int
) -> Columns:
    sizes = row["sizes"].flatten().to_numpy()
    seed = (evolution.seed, row["pool"][0].as_py(), row["island"][0].as_py(), epoch)
    island = Island(sizes, capacity, seed)
    parents = list(
        row["population"].flatten().flatten().to_numpy().reshape(-1, len(sizes))
    )
    population = island.evolve(
        parents or island.founders(evolution.population),
        evolution.population,
        evolution.births_per_epoch,
    )
    passthrough = {name: row[name] for name in ("pool", "island", "sizes")}
    return {
        **passthrough,
        "population": [[packing.astype(np.int32) for packing in population]],
        "cost": [island.cost(population[0])],
    }


def _assign_sequence_offsets(pools: DataFrame) -> DataFrame:
    """Assign each piece an ``offset`` and a ``sequence_id``, the first ``number`` in its sequence."""
    pieces = pools.select(
        "pool", F.posexplode(F.arrays_zip("numbers", "sizes", "packing"))
    )
    sequence_window = Window.partitionBy("pool", "col.packing").orderBy(F.desc("pos"))
    return pieces.select(
        F.col("col.numbers").alias("number"),
        F.first("col.numbers").over(sequence_window).alias("sequence_id"),
        (F.sum("col.sizes").over(sequence_window) - F.col("col.sizes")).alias("offset"),
    )
