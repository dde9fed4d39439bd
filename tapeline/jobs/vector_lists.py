"""Cluster stored vectors into a given number of stable inverted lists for use as a coarse index."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.vectors import as_matrix
from tapeline.operators import clustering
from tapeline.sinks.versions import SnapshotStore
from tapeline.sources.tables import read_parquet
from tapeline.workspace import materialize

EMPTY_CENTROIDS = np.empty((0, 0))


def write_centroids(spark: SparkSession, centroids: np.ndarray, path: str) -> None:
    """Write a centroid matrix as Parquet with columns ``list_no`` and ``centre``."""
    columns = {
        "list_no": pa.array(range(len(centroids)), pa.int32()),
        "centre": pa.array(list(centroids), pa.list_(pa.float64())),
    }
    spark.createDataFrame(pa.table(columns)).coalesce(1).write.parquet(path)


def read_centroids(spark: SparkSession, path: str) -> np.ndarray:
    """Read the centroid matrix written by ``write_centroids``."""
    table = read_parquet(spark, path, "list_no INT, centre ARRAY<DOUBLE>").toArrow()
    return (
        as_matrix(table.sort_by("list_no"), "centre")
        if table.num_rows
        else EMPTY_CENTROIDS
    )


def write_stable_lists(
    store: SnapshotStore, vectors: DataFrame, num_lists: int
) -> DataFrame:
    """Publish a snapshot of the vectors partitioned by list, using list means as centroids.

    Returns each vector's list number, list size and distance to the list's centroid.
    """
    vectors = materialize(vectors)
    centroids = means = EMPTY_CENTROIDS
    if not vectors.isEmpty():
        model = clustering.fit_kmeans(vectors, num_lists)
        centroids, means = model.centres, model.means
    assigned = clustering.assign_clusters(vectors, centroids, means)
    with store.next_edition() as snapshot_dir:
        assigned.hint("rebalance", "list_no").write.partitionBy("list_no").parquet(
            f"{snapshot_dir}/members"
        )
        write_centroids(store.spark, means, f"{snapshot_dir}/centres")
    members = read_parquet(store.spark, f"{snapshot_dir}/members", assigned.schema)
    list_sizes = members.groupBy("list_no").agg(F.count("*").alias("list_size"))
    with_sizes = members.join(F.broadcast(list_sizes), "list_no")
    return with_sizes.select("embedding_id", "list_no", "list_size", "distance")
