"""Distributed k-means clustering. Each pass collects per-cluster sums rather than vectors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.functions.vectors import TwoLevelCentroids, as_matrix, nearest

DEFAULT_TOLERANCE = 0.005


@dataclass(frozen=True)
class Clustering:
    """A k-means result: ``centres`` used for assignment and per-cluster ``means`` and ``sizes``."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray

    def without_empty_lists(self) -> Clustering:
        non_empty = self.sizes > 0
        return Clustering(
            self.centres[non_empty], self.means[non_empty], self.sizes[non_empty]
        )


def fit_kmeans(
    vectors: DataFrame, n_clusters: int, tolerance: float = DEFAULT_TOLERANCE
) -> Clustering:
    """Run k-means on all vectors until convergence. The input must not be empty.

    The fit has converged when reassigning every vector to its nearest cluster mean would reduce the
    sum of squared distances by at most the relative ``tolerance``. No cluster is empty, so fewer
    than ``n_clusters`` are returned only if there are fewer distinct vectors. The centroids are
    broadcast.
    """
    if n_clusters < 1:
        raise ValueError("there must be at least one list")
    vectors = vectors.select("embedding")
    return _run_lloyd_iterations(
        vectors, _sample_initial_centres(vectors, n_clusters), n_clusters, tolerance
    )


def _sample_initial_centres(vectors: DataFrame, count: int) -> np.ndarray:
    """Sample distinct vectors by hash so that initialization is deterministic."""
    hashed = vectors.withColumn("fingerprint", F.xxhash64("embedding"))
    lowest_hashes = (
        hashed.select("fingerprint").distinct().orderBy("fingerprint").limit(count)
    )
    seeds = hashed.join(F.broadcast(lowest_hashes), "fingerprint").dropDuplicates(
        ["fingerprint"]
    )
    return as_matrix(seeds.toArrow().sort_by("fingerprint"))


def _run_lloyd_iterations(
    vectors: DataFrame, centroids: np.ndarray, n_clusters: int, tolerance: float
) -> Clustering:
    """Run Lloyd's algorithm. Each pass also measures the cost reduction since the previous pass."""
    clustering, previous_cost = None, 0.0
    while True:
        sizes, costs, residual_sums = _compute_cluster_totals(vectors, centroids)
        if clustering is not None and costs.sum() >= (1 - tolerance) * previous_cost:
            return clustering
        shifts = residual_sums / np.maximum(sizes, 1)[:, None]
        clustering = Clustering(
            centroids, centroids + shifts, sizes
        ).without_empty_lists()
        previous_cost = costs.sum() - (sizes * np.square(shifts).sum(axis=1)).sum()
        centroids = clustering.means
        if len(centroids) < n_clusters and costs.sum() > 0:
            centroids = np.vstack(
                [
                    centroids,
                    *_find_outlier_seeds(
                        vectors, centroids, n_clusters - len(centroids)
                    ),
                ]
            )
            clustering = None


def _compute_cluster_totals(
    vectors: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute each cluster's size, sum of squared distances and sum of residuals."""
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)
    shape = (len(centroids), 2 + centroids.shape[1])

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            matrix = as_matrix(batch)
            _, cluster_ids, distances = nearest(matrix, centroids_bc.value, 1)
            residuals = matrix - centroids_bc.value[cluster_ids]
            terms = np.column_stack(
                [np.ones(len(cluster_ids)), distances**2, residuals]
            )
            order = np.argsort(cluster_ids, kind="stable")
            unique_ids, starts = np.unique(cluster_ids[order], return_index=True)
            totals[unique_ids] += np.add.reduceat(terms[order], starts)
        flat_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": flat_indices, "amount": totals.ravel()[flat_indices]}
        )

    partial_sums = vectors.mapInArrow(aggregate_partition, "cell BIGINT, amount DOUBLE")
    global_sums = (
        partial_sums.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    )
    centroids_bc.destroy()
    totals = np.zeros(shape)
    totals.ravel()[global_sums["cell"].to_numpy()] = global_sums["amount"].to_numpy()
    return totals[:, 0].astype(np.int64), totals[:, 1], totals[:, 2:]


def _find_outlier_seeds(
    vectors: DataFrame, centroids: np.ndarray, count: int
) -> list[np.ndarray]:
    """Return the farthest member of each of the largest-radius clusters, to reseed empty ones."""
    farthest = (
        assign_clusters(vectors, centroids)
        .filter("distance > 0")
        .groupBy("list_no")
        .agg(F.max(F.struct("distance", "embedding")).alias("member"))
        .select("member.*")
        .orderBy(F.desc("distance"))
        .limit(count)
        .toArrow()
    )
    return list(as_matrix(farthest)) if farthest.num_rows else []


def assign_clusters(
    vectors: DataFrame, centroids: np.ndarray, means: np.ndarray | None = None
) -> DataFrame:
    """Assign each vector to its nearest centroid, adding ``list_no`` and ``distance`` columns.

    Distance is measured to the cluster mean if ``means`` is given, otherwise to the centroid.
    """
    clusters_bc = vectors.sparkSession.sparkContext.broadcast((centroids, means))

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_centroids, task_means = clusters_bc.value
        for batch in batches:
            matrix = as_matrix(batch)
            _, cluster_ids, distances = nearest(matrix, task_centroids, 1)
            if task_means is not None:
                distances = np.linalg.norm(matrix - task_means[cluster_ids], axis=1)
            assigned = batch.append_column("list_no", pa.array(cluster_ids, pa.int32()))
            yield assigned.append_column("distance", pa.array(distances))

    return vectors.mapInArrow(
        assign_partition, f"{vectors.schema.toDDL()}, list_no INT, distance DOUBLE"
    )


def fit_two_level_centres(
    vectors: DataFrame, n_groups: int, clusters_per_group: int, tolerance: float
) -> TwoLevelCentroids:
    """Fit a two-level residual quantizer: cluster the vectors, then cluster their residuals."""
    centroids = fit_kmeans(vectors, n_groups, tolerance).means
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)

    def compute_residuals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = as_matrix(batch)
            residuals = (
                matrix - centroids_bc.value[nearest(matrix, centroids_bc.value, 1)[1]]
            )
            offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
            yield pa.record_batch(
                {"embedding": pa.ListArray.from_arrays(offsets, residuals.ravel())}
            )

    # Residuals have zero mean, so with a single cluster their centroid is the origin.
    residual_centroids = np.zeros((1, centroids.shape[1]))
    if clusters_per_group > 1:
        residual_vectors = vectors.select("embedding").mapInArrow(
            compute_residuals, "embedding ARRAY<DOUBLE>"
        )
        residual_centroids = fit_kmeans(
            residual_vectors, clusters_per_group, tolerance
        ).means
    return TwoLevelCentroids(centroids, residual_centroids)


def with_nearest_lists(
    vectors: DataFrame,
    centroids: TwoLevelCentroids,
    n_probes: int,
    previous_n_probes: Sequence[int] = (),
) -> DataFrame:
    """Add a ``nearest_lists`` column with each vector's ``n_probes`` nearest clusters.

    Clusters already covered by the probe counts in ``previous_n_probes`` are excluded.
    """
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(
        (centroids.groups, centroids.offsets)
    )

    def add_nearest_lists(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        task_centroids = TwoLevelCentroids(*centroids_bc.value)
        for batch in batches:
            cluster_ids = task_centroids.nearest_lists(
                as_matrix(batch), n_probes, previous_n_probes
            )
            yield batch.append_column(
                "nearest_lists", pa.array(cluster_ids, pa.list_(pa.int64()))
            )

    return vectors.mapInArrow(
        add_nearest_lists, f"{vectors.schema.toDDL()}, nearest_lists ARRAY<BIGINT>"
    )
