"""Test that shards are balanced, have contiguous slots and cut far fewer edges than random ones."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tapeline.llm import queries, sharding
from tapeline.llm.corpus import read_corpus
from tapeline.llm.sharding import BalanceConfig
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

LINKS_SCHEMA = "doc_id BIGINT, other_id BIGINT"


def check_shard_sizes(assignments, size_fn) -> list[int]:
    """Assert that each shard's slots are contiguous from zero and return the shard sizes."""
    rows_by_shard = defaultdict(list)
    for row in assignments:
        rows_by_shard[row.shard].append(row)
    for rows in rows_by_shard.values():
        assert sorted(row.slot for row in rows) == [*range(len(rows))]
    return [
        sum(map(size_fn, rows_by_shard[shard])) for shard in range(len(rows_by_shard))
    ]


def test_label_propagation_finds_communities_within_shard_capacity(spark):
    rng = random.Random(4)
    edges = [
        (node, node // 10 * 10 + rng.randrange(10))
        for node in range(400)
        for _ in range(4)
    ]
    edges += [(rng.randrange(400), rng.randrange(400)) for _ in range(20)]
    nodes_df = spark.range(400).toDF("doc_id")
    config = BalanceConfig(shards=4, slack=0.3, steps=5)
    assignments = sharding.assign_shards(
        nodes_df, spark.createDataFrame(edges, LINKS_SCHEMA), F.lit(1), config
    ).collect()
    assert (
        len(assignments) == 400
        and max(check_shard_sizes(assignments, lambda _: 1)) <= 130
    )
    shard_by_id = {row.doc_id: row.shard for row in assignments}
    assert sum(shard_by_id[src] != shard_by_id[dst] for src, dst in edges) < 0.25 * len(
        edges
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("size", "slack"), [("100", 0.0), ("100 + pmod(hash(id), 200)", 0.01)]
)
def test_swaps_documents_between_full_shards_when_all_have_edges(spark, size, slack):
    rng = random.Random(5)
    edges = [(n, n // 8 * 8 + rng.randrange(8)) for n in range(4000) for _ in range(4)]
    nodes_df = spark.range(4000).selectExpr("id AS doc_id", f"{size} AS size")
    assignments = sharding.assign_shards(
        nodes_df,
        spark.createDataFrame(edges, LINKS_SCHEMA),
        F.col("size"),
        BalanceConfig(4, slack, steps=6),
    ).collect()
    sizes = check_shard_sizes(assignments, lambda row: row.size)
    assert len(assignments) == 4000 and max(sizes) <= (1 + slack) * sum(sizes) / 4
    shard_by_id = {row.doc_id: row.shard for row in assignments}
    assert (
        sum(shard_by_id[src] != shard_by_id[dst] for src, dst in edges) / len(edges)
        < 0.25
    )


def test_splits_oversized_group_and_colocates_small_groups(spark):
    texts = (
        ["copy"] * 200
        + [f"p{n % 40:03}" for n in range(120)]
        + [f"u{n:03}" for n in range(280)]
    )
    docs_df = documents(spark, enumerate(texts))
    edges_df = sharding.build_group_edges(docs_df, "text")
    assignments = sharding.assign_shards(
        docs_df, edges_df, sharding.stored_size(), BalanceConfig(6)
    ).collect()
    assert all(
        98 <= size <= 101 for size in check_shard_sizes(assignments, lambda _: 1)
    )
    shard_counts = Counter(
        text for text, _ in {(row.text, row.shard) for row in assignments}
    )
    assert [text for text, num_shards in shard_counts.items() if num_shards > 1] == [
        "copy"
    ]


def test_edge_case_rows_and_invalid_edges(spark, tmp_path):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    edges = [(5, 6), (6, 5), (5, 6), (7, 8), (2, 2), (3, None), (4, 404), (405, 4)]
    sharded_df = sharding.assign_shards(
        docs_df,
        spark.createDataFrame(edges, LINKS_SCHEMA),
        sharding.stored_size(),
        BalanceConfig(3),
    )
    assert set(sharded_df.columns) == set(docs_df.columns)
    assert to_multiset(sharded_df, "doc_id", "text", "size") == to_multiset(
        docs_df, "doc_id", "text", "size"
    )

    sharding.write_shards(
        sharded_df.select("doc_id", "shard", "slot"), str(tmp_path / "shards")
    )
    stored_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sum(check_shard_sizes(stored_rows, lambda _: 1)) == len(
        make_edge_case_rows()
    )
    for linked_ids in ((5, 6), (7, 8)):
        assert len({row.shard for row in stored_rows if row.doc_id in linked_ids}) == 1


def test_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        sharding.assign_shards(
            docs_df,
            sharding.build_group_edges(docs_df, "text"),
            F.lit(1),
            BalanceConfig(1),
        ).count()
        == 0
    )


def test_sample_data(spark, sample_dir):
    texts = {
        row.doc_id: row.text.encode()
        for row in read_corpus(spark, sample_dir, "documents").collect()
    }
    assignments = queries.shard_assignment(spark, sample_dir).collect()
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert to_multiset([row[:4] for row in assignments]) == to_multiset(expected)
    sizes = check_shard_sizes(assignments, lambda row: row.size)
    assert len(sizes) == 24 and max(sizes) <= 1.025 * min(sizes)
    assert len({(texts[row.doc_id], row.shard) for row in assignments}) == len(
        set(texts.values())
    )
