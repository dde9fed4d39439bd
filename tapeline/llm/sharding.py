"""Co-locate linked documents in evenly sized shards using balanced label propagation.

The method follows Ugander and Backstrom (2013). Linked documents start evenly distributed. Each
iteration uses a join to count every document's neighbours per shard and proposes moves that reduce
the edge cut; each shard accepts the best requests that fit its free capacity. Two similarly sized
documents that target each other's shards are swapped. A swap needs capacity only for the size
difference, so full shards can still improve. Unlinked documents do not affect the edge cut, so they
are assigned last to balance the shards. Everything runs in Spark SQL, and at most 100 values per
shard are collected to the driver.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.llm.staging import RollingCheckpoint, stage
from tapeline.operators.joins import salt_column, salted_join
from tapeline.operators.ordering import (
    OrderedScan,
    search_sorted,
    count_aggregate,
    total,
)
from tapeline.workspace import scratch_scope

# Documents above this fraction of a shard are assigned individually; there are at most 100 per shard.
_LARGE_ROW_FRACTION = 0.01
_BYTES_PER_ID = 8
# Swaps are limited to documents in the same size class, whose sizes differ by less than 10%.
_CLASSES_PER_DOUBLING = 8
_MOVE_PRIORITY_COLUMNS = ("cut_change", "leader", "doc_id")


@dataclass(frozen=True)
class BalanceConfig:
    """Balancing settings: at most ``steps`` iterations, with capacity ``1 + slack`` times the mean."""

    shards: int
    slack: float = 0.01
    steps: int = 8

    def __post_init__(self) -> None:
        if self.shards < 1:
            raise ValueError("there must be at least one shard")


def stored_size() -> Column:
    """Return a document's size in bytes: its UTF-8 ``text`` (0 if null) plus its id."""
    return F.zeroifnull(F.octet_length("text")).cast("long") + _BYTES_PER_ID


def build_group_edges(df: DataFrame, group: Column | str) -> DataFrame:
    """Link each ``doc_id`` to its group's minimum id, as ``other_id``. Null groups are ignored."""
    members = df.select(F.col("doc_id").cast("long"), group).toDF("doc_id", "group")
    hubs = members.groupBy("group").agg(
        F.min("doc_id").alias("other_id"), F.count("*").alias("n")
    )
    edges = salted_join(members, hubs.filter("n > 1"), "group", salt_column("doc_id"))
    return edges.filter("doc_id != other_id").select("doc_id", "other_id")


def assign_shards(
    df: DataFrame, links: DataFrame, size: Column, config: BalanceConfig
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive zero-based ``slot`` in it, by id.

    ``links`` holds undirected ``doc_id``, ``other_id`` pairs. Links are deduplicated, and self-loops
    and links to null or unknown ids are ignored. Rows with a null id are treated as unlinked, and
    rows that share a linked id go to the same shard. A null or negative size counts as 0. A row
    larger than the target shard size is never split, so its shard is oversized. All input columns
    are preserved, except that existing ``shard`` and ``slot`` columns are overwritten. Empty input
    produces empty output.
    """
    sized = df.select(
        F.col("doc_id").cast("long"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.struct("*").dropFields("shard", "slot").alias("row"),
    )
    target_size = (sized.agg(F.sum("size")).first()[0] or 0) / config.shards
    labels = _propagate_labels(sized.drop("row"), links, target_size, config)
    shards = labels.select("doc_id", "shard")
    joined = stage(salted_join(sized, shards, "doc_id", salt_column("size"), "left"))
    unlinked = _balance_shards(
        joined.filter("shard IS NULL"), _loads(labels, config.shards), target_size
    )
    assigned = stage(joined.filter("shard IS NOT NULL").unionByName(unlinked))
    slot_scan = OrderedScan.of(assigned, ["doc_id", "size"], by=["shard"])
    return slot_scan.annotate(assigned, {"slot": count_aggregate()}).select(
        "row.*", "shard", "slot"
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard, with a contiguous slot range per file."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _propagate_labels(
    sized: DataFrame, links: DataFrame, target_size: float, config: BalanceConfig
) -> DataFrame:
    """Run label propagation and return the ``size``, ``standing`` and ``shard`` of each linked id."""
    sizes = sized.groupBy("doc_id").agg(F.sum("size").alias("size"))
    edges = _bidirectional_edges(links, sizes.select("doc_id"))
    # Rank documents by degree, breaking ties by hash. This is a total order barring hash collisions.
    degree_rank = F.expr(
        "shiftleft(least(count, 2147483647), 32) + pmod(xxhash64(doc_id), 4294967296)"
    )
    degrees = edges.groupBy("doc_id").count()
    nodes = stage(
        sizes.join(degrees, "doc_id").select(
            "doc_id", "size", degree_rank.alias("standing")
        )
    )

    checkpoint, idle_steps = RollingCheckpoint(), 0
    labels = checkpoint.advance(
        _balance_shards(nodes, [0] * config.shards, target_size)
    )
    capacity = int(target_size * (1 + config.slack))
    for step in range(config.steps):
        free_capacity = _bigint_array_literal(
            [max(capacity - load, 0) for load in _loads(labels, config.shards)]
        )
        with scratch_scope():
            candidates = stage(
                _candidate_moves(edges, labels, free_capacity, upwards=step % 2 == 0)
            )
            requests = stage(_build_move_requests(candidates, free_capacity))
            idle_steps = idle_steps + 1 if requests.isEmpty() else 0
            if idle_steps == 2:
                break
            if not idle_steps:
                with_targets = labels.join(
                    _select_moves_within_quota(requests), "doc_id", "left"
                )
                labels = checkpoint.advance(
                    with_targets.withColumn(
                        "shard", F.coalesce("target", "shard")
                    ).drop("target")
                )
    return labels


def _bidirectional_edges(links: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the distinct links in both directions, excluding self-loops and unknown ids."""
    endpoints = links.select(
        F.col("doc_id").cast("long"), F.col("other_id").cast("long")
    )
    pairs = endpoints.filter("doc_id != other_id").selectExpr(
        "least(doc_id, other_id) AS doc_id", "greatest(doc_id, other_id) AS other_id"
    )
    pairs = stage(pairs.distinct())
    linked_ids = pairs.select(
        F.explode(F.array("doc_id", "other_id")).alias("doc_id")
    ).distinct()
    unknown_ids = stage(linked_ids.join(ids, "doc_id", "left_anti"))
    if not unknown_ids.isEmpty():
        pairs = pairs.join(unknown_ids, "doc_id", "left_anti")
        pairs = stage(pairs.join(unknown_ids.toDF("other_id"), "other_id", "left_anti"))
    return pairs.selectExpr(
        "stack(2, doc_id, other_id, other_id, doc_id) AS (doc_id, other_id)"
    )


def _candidate_moves(
    edges: DataFrame, labels: DataFrame, free_capacity: Column, upwards: bool
) -> DataFrame:
    """Return candidate moves for each document that could reduce the edge cut.

    ``best`` is the best move overall and ``fitting`` the best one within the target's free capacity.
    Two neighbours would oscillate forever if each could move to the other's shard, so iterations
    alternate between following only higher-ranked neighbours (``upwards``) and only lower-ranked.
    """
    neighbours = labels.selectExpr(
        "doc_id AS other_id", "shard AS target", "standing AS theirs"
    )
    votes = (
        salted_join(edges, neighbours, "other_id", salt_column("doc_id"))
        .groupBy("doc_id", "target")
        .agg(
            F.count("*").alias("votes"),
            (F.max if upwards else F.min)("theirs").alias("leader"),
        )
    )
    is_current_shard = F.col("target") == F.col("shard")
    is_allowed = ~is_current_shard & F.expr(
        "leader > standing" if upwards else "leader < standing"
    )
    has_capacity = F.col("size") <= F.get(free_capacity, F.col("target"))
    move = F.struct("votes", "leader", "target")
    return (
        votes.join(labels, "doc_id")
        .groupBy("doc_id", "size", "shard")
        .agg(
            F.zeroifnull(F.max(F.when(is_current_shard, F.col("votes")))).alias(
                "at_home"
            ),
            F.max(F.when(is_allowed, move)).alias("best"),
            F.max(F.when(is_allowed & has_capacity, move)).alias("fitting"),
        )
        .filter("best.votes > at_home")
    )


def _build_move_requests(candidates: DataFrame, free_capacity: Column) -> DataFrame:
    """Build requests of ``moves`` to apply atomically, with the net ``size`` added to ``target``.

    Candidates between two shards are ranked per direction and size class, and those of equal rank
    are paired into swaps. An unpaired document requests its best move within the free capacity.
    """
    keyed = candidates.selectExpr(
        "*",
        "best.target",
        "best.leader",
        "at_home - best.votes AS cut_change",
        f"floor(log2(size + 1) * {_CLASSES_PER_DOUBLING}) AS size_class",
    )
    rank_scan = OrderedScan.of(
        keyed, _MOVE_PRIORITY_COLUMNS, by=["shard", "target", "size_class"]
    )
    candidate = F.struct(
        "size", "doc_id", "target", "leader", "cut_change", "at_home", "fitting"
    )
    paired = (
        rank_scan.number(keyed, "rank")
        .groupBy(
            F.least("shard", "target"),
            F.greatest("shard", "target"),
            "size_class",
            "rank",
        )
        .agg(F.max(candidate).alias("larger"), F.min(candidate).alias("smaller"))
    )
    swap_sql = """struct(
        larger.target,
        larger.leader,
        larger.size - smaller.size AS size,
        larger.cut_change + smaller.cut_change AS cut_change,
        array((larger.doc_id, larger.target), (smaller.doc_id, smaller.target)) AS moves
    )"""
    single_move_sql = """struct(
        larger.fitting.target,
        larger.fitting.leader,
        larger.size,
        larger.at_home - larger.fitting.votes AS cut_change,
        array((larger.doc_id, larger.fitting.target)) AS moves
    )"""
    request = F.when(F.expr("larger.doc_id = smaller.doc_id"), F.expr(single_move_sql))
    return (
        paired.select(
            "larger.doc_id", request.otherwise(F.expr(swap_sql)).alias("request")
        )
        .select(
            "doc_id",
            "request.*",
            F.get(free_capacity, F.col("request.target")).alias("room"),
        )
        .filter("cut_change < 0 AND size <= room")
    )


def _select_moves_within_quota(requests: DataFrame) -> DataFrame:
    """Select moves up to each shard's quota: swaps first, then by gain, keeping small groups whole."""
    keyed = requests.withColumn("is_alone", F.size("moves") == 1)
    priority_scan = OrderedScan.of(
        keyed, ["is_alone", *_MOVE_PRIORITY_COLUMNS], by=["target"]
    )
    with_running_total = priority_scan.annotate(keyed, {"ahead": total("size")})
    return with_running_total.filter("ahead + size <= room").select(F.inline("moves"))


def _loads(labels: DataFrame, num_shards: int) -> list[int]:
    load_by_shard = dict(labels.groupBy("shard").agg(F.sum("size")).collect())
    return [load_by_shard.get(shard, 0) for shard in range(num_shards)]


def _balance_shards(
    df: DataFrame, loads: Sequence[int], target_size: float
) -> DataFrame:
    """Assign each row a ``shard`` so as to balance the existing ``loads``.

    Rows are ordered with large ones first and the rest by hash, and their cumulative size is split
    into ranges. Each row goes to the shard whose range contains the row's midpoint.
    """
    size = F.col("size")
    is_large = size > target_size * _LARGE_ROW_FRACTION
    large_sizes, small_row_bytes = df.agg(
        F.collect_list(F.when(is_large, size)),
        F.zeroifnull(F.sum(F.when(~is_large, size))),
    ).first()
    lengths, shards = zip(*_allocate_shard_ranges(loads, large_sizes, small_row_bytes))
    boundaries = [*accumulate(lengths)][:-1]

    keyed = df.withColumns(
        {
            "turn": F.when(is_large, -size).otherwise(0),
            "lot": F.xxhash64("doc_id", "size"),
        }
    )
    with_offsets = OrderedScan.of(keyed, ["turn", "lot"]).annotate(
        keyed, {"before": total("size")}
    )
    range_index = search_sorted(
        _bigint_array_literal(boundaries), len(lengths), F.col("before") + size / 2
    )
    shard = F.get(_bigint_array_literal(shards), range_index).cast("int")
    return with_offsets.withColumn("shard", shard).drop("turn", "lot", "before")


def _allocate_shard_ranges(
    loads: Sequence[int], large_sizes: Sequence[int], small_row_bytes: int
) -> list[tuple[int, int]]:
    """Return ``(length, shard)`` ranges that balance ``loads``.

    Each large row goes to the least loaded shard, then the remaining bytes equalize the loads.
    """
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    ranges = []
    for size in sorted(large_sizes, reverse=True):
        load, shard = load_heap[0]
        heapq.heapreplace(load_heap, (load + size, shard))
        ranges.append((size, shard))
    load_heap.sort()
    prefix_sums = accumulate(load for load, _ in load_heap)
    target_load = min(
        (load_sum + small_row_bytes) / count
        for count, load_sum in enumerate(prefix_sums, start=1)
    )
    return ranges + [
        (round(target_load - load), shard)
        for load, shard in load_heap
        if load <= target_load
    ]


def _bigint_array_literal(values: Sequence[int]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")
