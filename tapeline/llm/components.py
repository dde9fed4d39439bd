"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

Edges point from a ``node`` to a smaller ``root``. Only the minimum is aggregated per node, and it
is joined back with a salted join, so a component of any size stays distributed across tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.llm.staging import RollingCheckpoint
from tapeline.operators.joins import salt_column, salted_join

EDGE_SCHEMA = "node BIGINT, root BIGINT"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots have no row."""
    checkpoint = RollingCheckpoint()
    oriented = edges.selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    stars = checkpoint.advance(oriented.filter("node > root").distinct())
    while not _is_star_forest(stars):
        stars = checkpoint.advance(_small_star(checkpoint.advance(_large_star(stars))))
    return stars


def contract_edges(src: np.ndarray, dst: np.ndarray) -> dict[str, np.ndarray]:
    """Contract edges locally within a task to at most one per node, preserving connectivity."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_leaf = roots != np.arange(len(nodes))
    return {"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]}


def _min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbor, if smaller."""
    min_neighbors = _min_roots(edges).withColumnRenamed("node", "root")
    joined = salted_join(edges, min_neighbors, "root", salt_column("node"), "left")
    return joined.selectExpr("node", "coalesce(least, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbors to their minimum."""
    joined = salted_join(edges, _min_roots(edges), "node", salt_column("root"))
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("links")
    )
    return degrees.filter("has_root = 1 AND links > 1").count() == 0
