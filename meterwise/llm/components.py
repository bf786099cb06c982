"""Distributed connected components over an edge list, without collecting it to the driver."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.corpus import materialize


def compute_spanning_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a ``(2, n)`` edge array to one edge per non-root node, to its component's minimum."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    node_indices = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while ((edge_roots := roots[node_indices])[0] != edge_roots[1]).any():
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    is_non_root = roots != np.arange(len(nodes))
    return np.stack([nodes[is_non_root], nodes[roots[is_non_root]]])


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum, given edges from ``node`` to a smaller ``root``.

    The minimum node itself has no output row. Large-star and small-star steps alternate, as in
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each uses a min with
    map-side partial aggregation and a join that Spark can split, so no task holds an entire star.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("node").agg(F.min("root").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its root to that root's minimum neighbour."""
    min_neighbours_df = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined_df = edges.join(min_neighbours_df, "root", "left")
    return joined_df.select(
        "node", F.coalesce("least", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum root, and connect its other roots to that minimum."""
    min_roots_df = edges.groupBy("node").agg(F.min("root").alias("least"))
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = edges.join(min_roots_df, "node")
    return joined_df.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple roots and no root points to another node."""
    occurrences_df = edges.select("node").union(edges.select("root").distinct())
    return (
        occurrences_df.groupBy("node").count().filter(F.col("count") > 1).count() == 0
    )
