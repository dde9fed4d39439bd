"""A persisted inverted file (IVF) index: vectors are clustered into lists, probed a few at a time.

The same sizing rule applies at any scale: n vectors get 2 n^(1/3) groups of n^(1/3) / 16 lists
each, and both centroid levels are trained on all vectors. The cost per vector and the size of the
broadcast centroids therefore grow with the cube root of n; the latter is 30 MB at 100 billion.

The number of lists to probe depends on the data and the queries, so it is chosen adaptively.
Nearby lists are searched as one bundle, so a query vector is shuffled once per bundle rather than
once per list.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline import files
from tapeline.functions.vectors import SearchConfig, TwoLevelCentroids, bundle_groups
from tapeline.jobs.vector_lists import EMPTY_CENTROIDS, read_centroids, write_centroids
from tapeline.operators import clustering, neighbors
from tapeline.operators.embeddings import VECTOR_COLUMNS
from tapeline.operators.joins import broadcast_if_small
from tapeline.operators.ordering import top_per_key
from tapeline.sinks.versions import SnapshotStore
from tapeline.sources.tables import empty_table, read_parquet
from tapeline.workspace import run_concurrently, materialize, materialize_with_metrics

_MEMBERS_SCHEMA = """
    embedding_id BIGINT, event_id STRING, embedding ARRAY<FLOAT>, list_no BIGINT, group_no INT
"""
_MATCHES_SCHEMA = (
    "probe_id BIGINT, match_rank INT, embedding_id BIGINT, distance DOUBLE"
)

# Inverted lists only need to be compact, not fully converged, so training stops early.
_TOLERANCE = 0.03
_EXPANSION_FACTOR = 3
# At 384 dimensions, this is 50 MB of indexed vectors per task.
_BUNDLE_ROWS = 32_768


def _fingerprint_vectors(vectors: DataFrame) -> list[int]:
    """Return the row count and checksum used to detect an existing index of ``vectors``."""
    return list(
        vectors.agg(F.count("*"), F.bit_xor(F.xxhash64(*VECTOR_COLUMNS))).first()
    )


class VectorIndex:
    """An index snapshot: its centroids (``centres``) and its vectors by list (``members``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.members = read_parquet(spark, f"{folder}/members", _MEMBERS_SCHEMA)

    @classmethod
    def open(cls, snapshots: SnapshotStore) -> VectorIndex:
        """Open the latest committed snapshot."""
        return cls(snapshots.spark, snapshots.latest())

    @classmethod
    def of(
        cls,
        snapshots: SnapshotStore,
        vectors: DataFrame,
        shape: tuple[int, int] | None = None,
    ) -> VectorIndex:
        """Reuse the latest snapshot if its vectors and shape match; otherwise build a new one.

        ``shape`` is (number of groups, lists per group) and overrides the default sizing rule.
        """
        spark = snapshots.spark
        fingerprint = _fingerprint_vectors(vectors)
        cube_root = math.cbrt(fingerprint[0])
        shape = shape or (math.ceil(2 * cube_root), math.ceil(cube_root / 16))
        metadata = json.dumps({"contents": fingerprint, "shape": shape})
        if folder := snapshots.find_latest():
            metadata_path = f"{folder}/_label.json"
            if (
                files.exists(spark, metadata_path)
                and files.read_text(spark, metadata_path) == metadata
            ):
                return cls(spark, folder)

        centroids = TwoLevelCentroids(EMPTY_CENTROIDS, EMPTY_CENTROIDS)
        if fingerprint[0]:
            vectors = materialize(vectors)
            centroids = clustering.fit_two_level_centres(vectors, *shape, _TOLERANCE)
        members = (
            clustering.with_nearest_lists(vectors, centroids, 1)
            .selectExpr(*VECTOR_COLUMNS, "nearest_lists[0] AS list_no")
            .withColumn(
                "group_no", F.expr(f"int(list_no DIV {max(len(centroids.offsets), 1)})")
            )
            .hint("rebalance", "group_no")
            .sortWithinPartitions("group_no", "list_no")
        )
        with snapshots.next_edition() as folder:
            run_concurrently(
                spark,
                lambda: members.write.partitionBy("group_no").parquet(
                    f"{folder}/members"
                ),
                lambda: write_centroids(spark, centroids.groups, f"{folder}/groups"),
                lambda: write_centroids(spark, centroids.offsets, f"{folder}/offsets"),
            )
            files.create_text_file(spark, f"{folder}/_label.json", metadata)
        return cls(spark, folder)

    @cached_property
    def centres(self) -> TwoLevelCentroids:
        """The centroids of the inverted lists."""
        levels = (
            read_centroids(self.spark, f"{self.folder}/{name}")
            for name in ("groups", "offsets")
        )
        return TwoLevelCentroids(*levels)

    @cached_property
    def _bundle_of(self) -> Callable[[Column], Column]:
        """A function mapping a list to its group's bundle, or to its own if the group is too large.

        Small indexes use smaller bundles so that every core gets one.
        """
        groups = self.centres.groups
        per_group = len(self.centres.offsets)
        counts = dict(self.members.groupBy("group_no").count().collect())
        sizes = np.array([counts.get(group_no, 0) for group_no in range(len(groups))])
        rows_per_core = sizes.sum() // self.spark.sparkContext.defaultParallelism
        bundle_ids = bundle_groups(groups, sizes, min(rows_per_core, _BUNDLE_ROWS))
        bundle_lookup = F.lit(np.where(sizes > _BUNDLE_ROWS, None, bundle_ids).tolist())

        def get_bundle_id(list_no: Column) -> Column:
            group_bundle = F.get(
                bundle_lookup.cast("array<bigint>"), (list_no / per_group).cast("int")
            )
            return F.coalesce(group_bundle, len(groups) + list_no)

        return get_bundle_id

    def nearest(self, queries: DataFrame, k: int, recall: float) -> DataFrame:
        """Return each query's ``k`` nearest neighbours; a ``recall`` of 1 runs an exact search."""
        config = SearchConfig(k, query="probe_id", candidate="embedding_id")
        # External queries may be far from every centroid, so start with more lists than for
        # indexed vectors.
        width = 2 * math.isqrt(len(self.centres.groups))
        return self._search(
            queries, self.members.drop("event_id"), config, recall, width
        )

    def related(self, k: int, recall: float) -> DataFrame:
        """Return each indexed vector's ``k`` nearest neighbours, excluding its own trade."""
        queries = self.members.selectExpr(
            "embedding_id AS probe_id", "event_id", "embedding"
        )
        config = SearchConfig(k, "probe_id", "embedding_id", different="event_id")
        excess_duplicates = materialize(
            neighbors.find_excess_duplicates(self.members, k)
        )
        items = self.members.join(
            broadcast_if_small(excess_duplicates), "embedding_id", "left_anti"
        )
        return self._search(queries, items, config, recall, width=2).selectExpr(
            "probe_id AS embedding_id",
            "match_rank",
            "embedding_id AS neighbor_id",
            "distance",
        )

    def _search(
        self,
        queries: DataFrame,
        items: DataFrame,
        config: SearchConfig,
        recall: float,
        width: int,
    ) -> DataFrame:
        """Probe each query's nearest lists in widening rounds, never probing a list twice.

        All queries continue while the outermost lists of the latest round contribute more than
        ``1 - recall`` of the matches. After that, only those with fewer than ``k`` matches do.
        """
        if not 0 < recall <= 1:
            raise ValueError("recall must be above 0 and at most 1")
        list_count = self.centres.list_count
        previous_widths = []
        width = list_count if recall == 1 else width
        top_k = empty_table(self.spark, _MATCHES_SCHEMA)
        query_count = queries.count()
        while list_count:
            new_matches = self._search_lists(
                queries, items, config, width, previous_widths
            )
            merged = new_matches.unionByName(top_k, allowMissingColumns=True)
            sort_keys = ["distance", config.candidate]
            top_k, metrics = materialize_with_metrics(
                top_per_key(merged, [config.query], sort_keys, config.k, "match_rank"),
                matches=F.count("*"),
                farther=F.count_if("is_farther"),
                complete=F.count_if(F.col("match_rank") == config.k),
            )
            top_k = top_k.drop("is_farther")
            has_converged = metrics["farther"] <= (1 - recall) * metrics["matches"]
            if width >= list_count or (
                has_converged and metrics["complete"] == query_count
            ):
                break
            if has_converged:
                completed_queries = top_k.filter(F.col("match_rank") == config.k)
                queries = materialize(
                    queries.join(completed_queries, config.query, "left_anti")
                )
            previous_widths = [*previous_widths, width]
            width = width * _EXPANSION_FACTOR
        return top_k.select("probe_id", "match_rank", "embedding_id", "distance")

    def _search_lists(
        self,
        queries: DataFrame,
        items: DataFrame,
        config: SearchConfig,
        width: int,
        earlier: list[int],
    ) -> DataFrame:
        """Return matches from the lists selected at ``width`` but not at any ``earlier`` width.

        ``is_farther`` is true unless the match is from the nearer half of the first round's lists.
        """
        routed = materialize(
            clustering.with_nearest_lists(queries, self.centres, width, earlier)
        )
        exploded_lists = F.posexplode("nearest_lists").alias("place", "list_no")
        probed_lists = routed.select("probe_id", exploded_lists)
        group_no = F.expr(f"list_no DIV {len(self.centres.offsets)}")
        group_ids_sql = (
            ", ".join(map(str, probed_lists.agg(F.collect_set(group_no)).first()[0]))
            or "NULL"
        )
        candidates = items.filter(f"group_no IN ({group_ids_sql})").withColumn(
            "found_in", F.col("list_no")
        )
        queries_with_lists = routed.withColumnRenamed("nearest_lists", "list_no")
        matches = neighbors.neighbors_within_lists(
            queries_with_lists, candidates, config, _BUNDLE_ROWS, self._bundle_of
        )
        list_ranks = probed_lists.selectExpr("probe_id", "list_no AS found_in", "place")
        is_farther = (2 * F.col("place") >= (0 if earlier else width)).alias(
            "is_farther"
        )
        matches_with_list_rank = matches.join(list_ranks, ["probe_id", "found_in"])
        return matches_with_list_rank.select(
            "probe_id", "embedding_id", "distance", is_farther
        )
