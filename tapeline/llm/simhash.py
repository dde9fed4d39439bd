"""Near-duplicate detection with SimHash (Charikar, 2002; Manku et al., 2007).

Fingerprints that differ in at most ``k`` bits match on at least one of ``k + 1`` blocks of bits.
Distinct fingerprints are therefore bucketed by block, and Hamming distance is verified only within
each bucket. The same property holds inside a bucket, so oversized buckets are not truncated: their
varying bits are split into blocks again. This also lengthens the bucket keys as the corpus grows.
Each bucket emits a spanning forest of its edges rather than every matching pair.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.llm import components, ragged
from tapeline.llm.corpus import (
    ROW_KEY,
    wrap_rows_in_struct,
    null_safe_join,
    text_digest,
    sanitize_text,
)
from tapeline.llm.staging import RollingCheckpoint, stage
from tapeline.llm.workers import Columns, make_column_udf, map_slices
from tapeline.operators.joins import broadcast_if_small, salt_column, salted_join
from tapeline.operators.ordering import first_per_key

_BITS = 64
_SHINGLES_PER_BATCH = 1 << 16
_VERIFIED_BYTES = 256 * 1024


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Documents match when their Hamming distance is at most ``max_distance``.

    ``bucket_size`` affects only the execution plan, not the result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    bucket_size: int = 512

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 1 <= 2**self.max_distance <= self.bucket_size:
            raise ValueError(
                "shingles need a word, and buckets room for 2^max_distance members"
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the bitwise strict majority of the shingles' XXH64 hashes as a signed 64-bit int.

        The text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
        ``shingle_words`` words forms a single shingle, and one with no words returns 0.
        """
        words = text.lower().split()
        shifts = range(min(self.shingle_words, len(words)))
        shingles = map(
            b" ".join, zip(*(islice(words, shift, None) for shift in shifts))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(self.seed)), "<u8"
        )
        bit_counts = np.zeros(_BITS, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.int32)
        return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_near_duplicates(
    documents: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return each row's ``ROW_KEY``, ``fingerprint`` and connected component of near-duplicates.

    ``cluster`` is the component's minimum fingerprint and ``component_id`` its minimum ``doc_id``,
    or null if all its ids are null. Null, empty and blank texts have fingerprint 0 and are matched
    like any other. Every row gets a result regardless of id or length, and rows are matched by
    text, not by id. Other columns are ignored. Empty input produces empty output.
    """

    def compute_fingerprints(texts: pa.Array) -> list[int]:
        return [
            simhash.fingerprint(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]

    fingerprint = make_column_udf(
        documents.sparkSession, compute_fingerprints, "BIGINT"
    )(sanitize_text())
    row_key = (F.col("doc_id").cast("long"), text_digest())
    fingerprinted = stage(documents.select(*row_key, fingerprint.alias("fingerprint")))
    distinct = stage(
        fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = components.connected_components(
        find_near_duplicate_edges(distinct.select("fingerprint"), simhash)
    )
    clustered = distinct.join(
        roots, F.col("fingerprint") == F.col("node"), "left"
    ).select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("cluster")
    )
    component_ids = clustered.groupBy("cluster").agg(
        F.min("first_id").alias("component_id")
    )
    clusters = salted_join(
        clustered, component_ids, "cluster", salt_column("fingerprint")
    )
    return salted_join(
        fingerprinted, clusters, "fingerprint", salt_column("doc_id")
    ).select(*ROW_KEY, "fingerprint", "cluster", "component_id")


def deduplicate_documents(
    documents: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` cluster, with all its columns unchanged.

    The row with the smallest id is kept, nulls last. Ties are broken by text digest, and then by
    the remaining columns.
    """
    key_counts = stage(
        find_near_duplicates(documents, simhash).groupBy("cluster", *ROW_KEY).count()
    )
    candidates = key_counts.withColumn("lacks_id", F.col("doc_id").isNull())
    canonical = stage(first_per_key(candidates, ["cluster"], ["lacks_id", *ROW_KEY]))
    unique_keys = canonical.filter("count = 1")
    excluded_keys = stage(
        null_safe_join(key_counts, unique_keys, ROW_KEY, "left_anti").select(*ROW_KEY)
    )
    rows = wrap_rows_in_struct(documents)
    unique_rows = null_safe_join(
        rows, broadcast_if_small(excluded_keys), ROW_KEY, "left_anti"
    ).select("row.*")

    duplicate_keys = canonical.filter("count > 1").select(*ROW_KEY)
    if duplicate_keys.isEmpty():
        return unique_rows
    duplicates = null_safe_join(
        rows, broadcast_if_small(duplicate_keys), ROW_KEY, "left_semi"
    )
    deduplicated = duplicates.groupBy(*ROW_KEY).agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return unique_rows.union(deduplicated.select("row.*"))


def find_near_duplicate_edges(fingerprints: DataFrame, simhash: SimHash) -> DataFrame:
    """Return edges over distinct fingerprints with the same components as all matching pairs."""
    num_blocks = simhash.max_distance + 1
    initial_blocks = (
        fingerprints.sparkSession.range(1)
        .select(_split_mask(F.lit(-1), num_blocks))
        .first()[0]
    )
    blocks = F.array(*(F.lit(block).cast("long") for block in initial_blocks))
    pending = fingerprints.select(
        "fingerprint", F.lit(0).alias("bucket"), blocks.alias("blocks")
    )
    verify = partial(_verify_candidate_pairs, max_distance=simhash.max_distance)
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    sub_blocks = F.when(
        F.col("size") > simhash.bucket_size, _split_mask(F.col("varying"), num_blocks)
    )
    checkpoint, edge_dfs = RollingCheckpoint(), []
    while not edge_dfs or not pending.isEmpty():
        members = pending.select(
            "*", F.posexplode("blocks").alias("place", "block")
        ).selectExpr(
            "fingerprint", "xxhash64(bucket, place, fingerprint & block) AS bucket"
        )
        buckets = (
            members.groupBy("bucket")
            .agg(F.count("*").alias("size"), varying_bits.alias("varying"))
            .filter("size > 1")
            .select("bucket", sub_blocks.alias("blocks"))
        )
        candidates = checkpoint.advance(
            salted_join(members, buckets, "bucket", salt_column("fingerprint"))
        )
        leaf_buckets = (
            candidates.filter("blocks IS NULL")
            .groupBy("bucket")
            .agg(F.collect_list("fingerprint").alias("members"))
        )
        edge_dfs.append(
            stage(
                map_slices(
                    leaf_buckets, verify, components.EDGE_SCHEMA, _VERIFIED_BYTES
                )
            )
        )
        pending = candidates.filter("blocks IS NOT NULL")
    return reduce(DataFrame.union, edge_dfs)


def _split_mask(mask: Column, count: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across ``count`` masks."""
    all_bits = F.expr(
        f"transform(sequence(0, {_BITS - 1}), place -> shiftleft(1L, place))"
    )
    set_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(mask) != 0)

    def build_block_mask(block_index: int) -> Column:
        block_bits = F.filter(set_bits, lambda _, index: index % count == block_index)
        return F.aggregate(
            block_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.array(*map(build_block_mask, range(count)))


def _verify_candidate_pairs(buckets: pa.RecordBatch, max_distance: int) -> Columns:
    members, bounds = ragged.from_lists(buckets["members"])
    unsigned = members.view(np.uint64)
    bucket_ends = np.repeat(bounds[1:], np.diff(bounds))
    indices = np.arange(len(members))
    edges = [np.zeros((2, 0), np.int64)]
    for offset in range(1, int(np.diff(bounds).max())):
        indices = indices[indices + offset < bucket_ends[indices]]
        matches = indices[
            np.bitwise_count(unsigned[indices] ^ unsigned[indices + offset])
            <= max_distance
        ]
        edges.append(np.stack([members[matches], members[matches + offset]]))
    return components.contract_edges(*np.concatenate(edges, axis=1))
