"""Test the embedding store, vector index and searches against brute-force pairwise distances."""

from __future__ import annotations

import math
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapeline.functions.vectors import (
    SearchConfig,
    TwoLevelCentroids,
    bundle_groups,
    match_tiles,
    nearest,
)
from tapeline.jobs import embedding_store, vector_index
from tapeline.jobs.vector_index import VectorIndex
from tapeline.operators import embeddings, neighbors, search
from tapeline.operators.embeddings import DIMENSIONS
from tapeline.plans import vectors
from tapeline.plans.inputs import create_lake_with_events
from tapeline.sources.tables import read_table, read_tables
from tests import builders as make
from tests.builders import make_df, collect_sorted_rows, get_shuffled_columns
from tests.comparison import assert_matches_sql


@pytest.fixture(scope="module")
def tables(odd_rows) -> dict[str, list[dict]]:
    """Extend the edge-case rows with skewed clusters, duplicates of one vector and held-out probes."""
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, DIMENSIONS))
    points = centroids[rng.geometric(0.08, 1330) % 40] + rng.normal(
        size=(1330, DIMENSIONS)
    )
    probes, stored_vectors = np.split(points.astype(np.float32), [30])
    feed_vectors = [*stored_vectors.tolist(), *[stored_vectors[0].tolist()] * 600]
    feed = [
        make.vector_row(1000 + n, f"e{n % 100}", vector)
        for n, vector in enumerate(feed_vectors)
    ]
    probe_rows = [
        {"probe_id": 100 + n, "embedding": vector}
        for n, vector in enumerate(probes.tolist())
    ]
    return {
        "market_events": odd_rows["market_events"],
        "embedding_feed": odd_rows["embedding_feed"] + feed,
        "search_probes": odd_rows["search_probes"] + probe_rows,
    }


@pytest.fixture(scope="module")
def data_dir(data_folder, tables) -> str:
    return data_folder(**tables)


def _has_valid_embedding(row: dict) -> bool:
    vector = row["embedding"] or []
    return len(vector) == DIMENSIONS and all(
        x is not None and math.isfinite(x) for x in vector
    )


class InMemoryVectorStore:
    """In-memory copy of the searchable rows, used as the brute-force reference."""

    def __init__(self, tables: dict[str, list[dict]]):
        event_ids = {trade["event_id"] for trade in tables["market_events"]}
        self.rows = [
            row
            for row in tables["embedding_feed"]
            if _has_valid_embedding(row)
            and row["content"] is not None
            and row["event_id"] in event_ids
        ]
        self.matrix = np.array([row["embedding"] for row in self.rows])

    def distances(self, query: dict) -> dict[int, float]:
        """Return the Euclidean distance to each row, excluding any with the query's event ID."""
        differences = self.matrix - query["embedding"]
        distances = np.sqrt(np.einsum("ij,ij->i", differences, differences))
        return {
            row["embedding_id"]: distance
            for row, distance in zip(self.rows, distances.tolist())
            if row["event_id"] != query.get("event_id")
        }

    def recall(self, matches: list[tuple], queries: dict[int, dict], k: int) -> float:
        """Validate ranks and distances, and return recall@k."""
        results_by_query, hits = defaultdict(list), 0
        for query_id, rank, match_id, distance in matches:
            results_by_query[query_id].append((distance, match_id))
            assert rank == len(results_by_query[query_id])
        assert results_by_query.keys() == queries.keys()
        for query_id, results in results_by_query.items():
            exact_distances = self.distances(queries[query_id])
            assert (
                results == sorted(results)
                and len({match_id for _, match_id in results}) == k
            )
            assert all(
                math.isclose(distance, exact_distances[match_id])
                for distance, match_id in results
            )
            kth_distance = sorted(exact_distances.values())[k - 1]
            hits += sum(
                exact_distances[match_id] <= kth_distance for _, match_id in results
            )
        return hits / len(matches)


@pytest.fixture(scope="module")
def store(tables) -> InMemoryVectorStore:
    return InMemoryVectorStore(tables)


def test_nearest_is_numerically_stable_far_from_origin():
    candidates = 1e6 + np.array([[0.0, 3e-4], [0.0, 1e-4], [0.0, 2e-4], [0.0, 1e-4]])
    _, indices, _ = nearest(np.full((1, 2), 1e6), candidates, k=3)
    assert indices.tolist() == [1, 3, 2]


@pytest.mark.side_by_side
@pytest.mark.parametrize("tile_rows", [None, 5])
def test_tiled_search_is_exact(spark, odd_dir, tile_rows):
    probes_df, *source_dfs = read_tables(
        spark, odd_dir, "search_probes", "embedding_feed", "market_events"
    )
    input_dfs = search.usable_probes(probes_df), embeddings.filter_searchable(
        *source_dfs
    )
    config = SearchConfig(10, "probe_id", "embedding_id")
    if tile_rows:
        single_list_dfs = (df.withColumn("list_no", F.lit(0)) for df in input_dfs)
        matches_df = neighbors.neighbors_within_lists(
            *single_list_dfs, config, tile_rows
        )
    else:
        matches_df = neighbors.exact_neighbors(*input_dfs, config, most_broadcast=0)
    ranked_df = matches_df.select(
        "probe_id", "match_rank", "embedding_id", "event_id", "distance"
    )
    assert_matches_sql(ranked_df, "vector_search", odd_dir)


def test_index_finds_neighbors_of_held_out_probes(spark, tables, data_dir, store, lake):
    probes = {
        row["probe_id"]: row
        for row in tables["search_probes"]
        if _has_valid_embedding(row)
    }
    matches_df = vectors.vector_search_approx(spark, data_dir, out=lake.root)
    assert store.recall(collect_sorted_rows(matches_df), probes, k=10) >= 0.9

    index = VectorIndex.open(lake.search_index)
    assert collect_sorted_rows(
        vectors.vector_search_approx(spark, data_dir, out=lake.root)
    ) == collect_sorted_rows(matches_df)
    assert lake.search_index.latest() == index.folder
    exhaustive_matches_df = index.nearest(
        make_df(spark, "search_probes", probes.values()), 10, recall=1
    )
    assert store.recall(collect_sorted_rows(exhaustive_matches_df), probes, k=10) == 1


def test_two_level_index_maintains_recall(spark, tables, data_dir, store, lake):
    embeddings_df = embeddings.filter_searchable(
        *read_tables(spark, data_dir, "embedding_feed", "market_events")
    )
    stale_index = VectorIndex.of(
        lake.search_index, embeddings_df.filter("embedding_id < 9"), shape=(12, 4)
    )
    index = VectorIndex.of(lake.search_index, embeddings_df, shape=(12, 4))
    assert index.folder != stale_index.folder and index.centres.list_count == 48
    probes = {
        row["probe_id"]: row
        for row in tables["search_probes"]
        if _has_valid_embedding(row)
    }
    matches_df = index.nearest(
        make_df(spark, "search_probes", probes.values()), 10, recall=0.95
    )
    assert store.recall(collect_sorted_rows(matches_df), probes, k=10) >= 0.9


def test_increasing_nprobe_visits_each_list_exactly_once():
    rng = np.random.default_rng(2)
    centroids = TwoLevelCentroids(rng.normal(size=(9, 5)), rng.normal(size=(4, 5)))
    points = rng.normal(size=(20, 5))
    nprobes = [2, 6, 18, 54]
    lists_by_round = [
        centroids.nearest_lists(points, nprobe, nprobes[:n])
        for n, nprobe in enumerate(nprobes)
    ]
    assert all(
        sorted(np.concatenate(visited_lists)) == list(range(36))
        for visited_lists in zip(*lists_by_round)
    )
    all_centroids = (centroids.groups[:, None] + centroids.offsets).reshape(36, 5)
    expected_order = np.linalg.norm(points[:, None] - all_centroids, axis=2).argsort(
        axis=1
    )
    assert np.array_equal(centroids.nearest_lists(points, 36), expected_order)


def test_exact_search_does_not_shuffle_embeddings(spark, odd_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffled_columns = get_shuffled_columns(vectors.vector_search(spark, odd_dir))
    assert "probe_id" in shuffled_columns and "embedding" not in shuffled_columns


def test_approximate_search_maintains_recall_with_near_duplicates(spark, data_folder):
    rng = np.random.default_rng(1)
    probes, originals = np.split(
        rng.normal(size=(150, DIMENSIONS)).astype(np.float32), [30]
    )
    near_duplicates = np.repeat(originals, 12, axis=0)
    near_duplicates += rng.normal(scale=0.01, size=near_duplicates.shape).astype(
        np.float32
    )
    probe_rows = [
        {"probe_id": n, "embedding": vector} for n, vector in enumerate(probes.tolist())
    ]
    tables = {
        "market_events": [make.trade(f"e{n}") for n in range(len(near_duplicates))],
        "embedding_feed": [
            make.vector_row(n, f"e{n}", v)
            for n, v in enumerate(near_duplicates.tolist())
        ],
        "search_probes": probe_rows,
    }
    matches = collect_sorted_rows(
        vectors.vector_search_approx(spark, data_folder(**tables))
    )
    assert (
        InMemoryVectorStore(tables).recall(matches, dict(enumerate(probe_rows)), k=10)
        >= 0.9
    )


def test_related_search_starts_with_few_lists_and_maintains_recall(
    spark, data_dir, store, monkeypatch
):
    original_search_lists = VectorIndex._search_lists
    scanned_fractions = []

    def search_lists_spy(
        index, queries_df, candidates_df, config, nprobe, previous_nprobes
    ):
        scanned_fractions.append(nprobe / index.centres.list_count)
        return original_search_lists(
            index, queries_df, candidates_df, config, nprobe, previous_nprobes
        )

    monkeypatch.setattr(VectorIndex, "_search_lists", search_lists_spy)
    rows_by_id = {row["embedding_id"]: row for row in store.rows}
    assert (
        store.recall(
            collect_sorted_rows(vectors.related_events(spark, data_dir)),
            rows_by_id,
            k=5,
        )
        >= 0.85
    )
    assert scanned_fractions[0] < 0.5


def test_query_vector_is_shuffled_once_per_bundle(spark, store, lake, monkeypatch):
    shuffled_query_count = spark.sparkContext.accumulator(0)

    def match_tiles_spy(batches, config):
        batches = list(batches)
        shuffled_query_count.add(
            sum(len(batch["query"].drop_null()) for batch in batches)
        )
        return match_tiles(batches, config)

    monkeypatch.setattr(neighbors, "match_tiles", match_tiles_spy)
    embeddings_df = make_df(spark, "embedding_feed", store.rows).select(
        *embeddings.VECTOR_COLUMNS
    )
    matches = collect_sorted_rows(
        VectorIndex.of(lake.search_index, embeddings_df, shape=(3, 8)).related(
            5, recall=1
        )
    )
    assert (
        store.recall(matches, {row["embedding_id"]: row for row in store.rows}, k=5)
        == 1
    )
    assert len(store.rows) <= shuffled_query_count.value <= 3 * len(store.rows)

    monkeypatch.setattr(vector_index, "_BUNDLE_ROWS", 100)
    assert (
        collect_sorted_rows(VectorIndex.open(lake.search_index).related(5, recall=1))
        == matches
    )


def test_nearest_groups_are_bundled_up_to_row_limit():
    centroids = np.array([[0.0], [10.0], [1.0], [11.0], [12.5], [0.5]])
    bundles = bundle_groups(centroids, np.array([4, 4, 4, 4, 4, 50]), most_rows=10)
    assert (
        bundles[0] == bundles[2] and bundles[1] == bundles[3] and len(set(bundles)) == 4
    )


def test_search_expands_until_k_matches_or_candidates_exhausted(
    spark, data_folder, store
):
    feed = [row | {"event_id": "crowd"} for row in store.rows[-1000:-600]]
    feed += [make.vector_row(n, "lone", [50.0 * n] * DIMENSIONS) for n in (1, 2)]
    trades = [make.trade("crowd"), make.trade("lone")]
    related_df = vectors.related_events(
        spark, data_folder(embedding_feed=feed, market_events=trades)
    )
    counts = dict(collect_sorted_rows(related_df.groupBy("embedding_id").count()))
    assert counts == {
        row["embedding_id"]: 5 if row["event_id"] == "lone" else 2 for row in feed
    }


def test_coarse_clustering_converges(spark, data_dir, store):
    assignments = collect_sorted_rows(vectors.vector_index_build(spark, data_dir))
    ids, list_ids, sizes, distances = map(np.array, zip(*assignments))
    assert ids.tolist() == [row["embedding_id"] for row in store.rows]
    assert (
        set(list_ids) == set(range(16))
        and (sizes == np.bincount(list_ids)[list_ids]).all()
    )
    assert len(set(list_ids[-600:])) == 1
    centroids = [
        store.matrix[list_ids == list_id].mean(axis=0) for list_id in range(16)
    ]
    centroid_distances = np.column_stack(
        [np.linalg.norm(store.matrix - centroid, axis=1) for centroid in centroids]
    )
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(ids)), list_ids], abs=1e-9
    )
    assert (
        np.square(centroid_distances.min(axis=1)).sum()
        >= 0.99 * np.square(distances).sum()
    )


def test_list_count_does_not_exceed_distinct_vector_count(spark, data_folder):
    values = (0.0, -0.0, 1.0, 1.0, 2.0)
    feed = [
        make.vector_row(n, "e1", [value] * DIMENSIONS) for n, value in enumerate(values)
    ]
    data_dir = data_folder(embedding_feed=feed, market_events=[make.trade("e1")])
    assignments_df = vectors.vector_index_build(spark, data_dir)
    assert collect_sorted_rows(assignments_df, "list_size", "distance") == [
        (1, 0),
        *[(2, 0)] * 4,
    ]
    assert set(collect_sorted_rows(assignments_df, "list_no")) == {(0,), (1,), (2,)}


def test_each_incoming_vector_is_stored_or_quarantined(spark, odd_dir):
    feed_df = read_table(spark, odd_dir, "embedding_feed")
    lake = create_lake_with_events(spark, odd_dir)
    outcomes_df = embedding_store.load_feed(lake, feed_df)
    accepted_df = feed_df.join(
        outcomes_df.filter("outcome = 'stored'"), "embedding_id", "left_semi"
    )
    assert collect_sorted_rows(lake.embeddings.read()) == collect_sorted_rows(
        accepted_df
    )
    rejected_rows = collect_sorted_rows(
        outcomes_df.filter("outcome != 'stored'"), "embedding_id", "outcome"
    )
    quarantine_df = spark.read.parquet(lake.path("embedding_quarantine"))
    assert (
        collect_sorted_rows(quarantine_df, "embedding_id", "outcome") == rejected_rows
    )


def test_backlog_lists_trades_without_searchable_embedding(spark, data_folder, lake):
    feed = [
        make.vector_row(1, "done", [1.0] * DIMENSIONS),
        make.vector_row(2, "short", [1.0]),
    ]
    trades = [make.trade(event_id) for event_id in ("done", "short", "none")]
    vectors.embedding_backlog(
        spark, data_folder(embedding_feed=feed, market_events=trades), out=lake.root
    )
    assert collect_sorted_rows(lake.snapshots("embedding_work_list").read()) == [
        ("none",),
        ("short",),
    ]


def test_each_trade_has_one_unit_embedding_that_preserves_similarity(
    spark, odd_rows, odd_dir, lake
):
    initial_rows = collect_sorted_rows(
        vectors.embed_events(spark, odd_dir, out=lake.root)
    )
    event_ids = [trade["event_id"] for trade in odd_rows["market_events"]]
    assert sorted(row[1] for row in initial_rows) == sorted(event_ids)
    trades = [
        make.trade("probe", 0, "67500", "0.5"),
        make.trade("alike", 5, "67510", "0.5"),
        make.trade("same symbol", 40 * 86_400, "12", "300"),
        make.trade("unlike", 80 * 86_400, "0.003", "90000", "SOLUSDT"),
    ]
    lake.events.append(make_df(spark, "market_events", trades))
    embedding_store.embed_pending(lake)

    stored_rows = collect_sorted_rows(lake.embeddings.read())
    assert stored_rows[:-4] == initial_rows
    assert [row[0] for row in stored_rows] == list(range(1, len(stored_rows) + 1))
    assert (
        stored_rows[-4][2] == "BTCUSDT trade of 0.5 at 67500.0 on 2026-03-10T12:00:00Z"
    )
    matrix = np.array([row[3] for row in stored_rows])
    assert matrix.shape[1] == DIMENSIONS
    assert np.linalg.norm(matrix, axis=1) == pytest.approx(1, abs=1e-6)
    similar_distance, same_symbol_distance, dissimilar_distance = np.linalg.norm(
        matrix[-3:] - matrix[-4], axis=1
    )
    assert similar_distance < same_symbol_distance < dissimilar_distance


def test_store_compresses_to_under_half_of_raw_vector_size(spark, data_folder, lake):
    random_values = (
        np.random.default_rng(3)
        .integers(1, (3 * 86_400, 9999, 999, 60), (6000, 4))
        .tolist()
    )
    trades = [
        make.trade(f"e{n}", seconds, str(price), str(quantity), f"S{symbol}USDT")
        for n, (seconds, price, quantity, symbol) in enumerate(random_values)
    ]
    embeddings_df = vectors.embed_events(
        spark, data_folder(market_events=trades), out=lake.root
    )
    ingestion_order = sorted(
        (trade["ingested_at"], trade["event_id"]) for trade in trades
    )
    expected_ids = [(n, event_id) for n, (_, event_id) in enumerate(ingestion_order, 1)]
    assert (
        collect_sorted_rows(embeddings_df, "embedding_id", "event_id") == expected_ids
    )
    size_bytes = sum(
        file.stat().st_size for file in Path(lake.embeddings.path).glob("*.parquet")
    )
    assert size_bytes < len(trades) * 4 * DIMENSIONS / 2
