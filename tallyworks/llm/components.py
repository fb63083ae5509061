"""Connected components, computed locally to reduce a task's edge count or distributed across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.sources.tables import checkpoint


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to one edge from each non-root node to the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate((src, dst)), return_inverse=True)
    src, dst = np.split(node_indices, 2)
    roots = np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_roots], nodes[roots[non_roots]]


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in the edge list to its ``root``, the smallest node in its connected component.

    Each edge has a ``node`` and a smaller ``parent``. In every iteration, a node's edge to its minimum parent is
    shortcut to the grandparent, and its other edges are rewired to connect the two ancestors (Liu and Tarjan, 2019).
    The edge count never grows, and path lengths halve. Adjacency lists are never collected: the minimum is aggregated
    before the shuffle, and both joins read checkpoints, so that adaptive query execution can split the skewed
    partition of a root that covers much of the graph.
    """
    edges = checkpoint(edges.select("node", "parent", F.lit(True).alias("moved")))
    while not edges.filter("moved").isEmpty():
        min_parents_df = checkpoint(
            edges.groupBy("node").agg(F.min("parent").alias("least"))
        )
        joined_df = edges.join(min_parents_df, "node").join(
            min_parents_df.toDF("parent", "grandparent"), "parent", "left"
        )
        is_min_parent = F.col("parent") == F.col("least")
        endpoints = F.when(is_min_parent, F.col("node")).otherwise(
            F.col("least")
        ), F.coalesce("grandparent", "parent")
        rewired_df = joined_df.select(
            F.greatest(*endpoints).alias("node"),
            F.least(*endpoints).alias("parent"),
            (~is_min_parent | F.col("grandparent").isNotNull()).alias("moved"),
        )
        edges = checkpoint(
            rewired_df.filter("node != parent")
            .groupBy("node", "parent")
            .agg(F.max("moved").alias("moved"))
        )
    return edges.select("node", F.col("parent").alias("root"))
