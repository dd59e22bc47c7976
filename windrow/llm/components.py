"""Connected components, computed locally within a task or distributed over an edge table."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.session import materialize


def local_component_ids(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each ID's minimum reachable ID, given edges between indices ``left`` and ``right``."""
    unique_ids, nodes = np.unique(ids, return_inverse=True)
    roots = np.arange(len(unique_ids))
    left = nodes[left]
    right = nodes[right]
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return unique_ids[roots[nodes]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``id`` a ``component_id``, given edges between ``id`` and ``other``.

    The component ID is the minimum reachable ID. The node with that ID is omitted from the output.

    In each iteration, a node takes its smallest neighbor as its parent, moves its other edges to
    that parent, and then points to its grandparent. This path halving keeps iterations few.
    """
    edges = materialize(_canonicalize_edges(edges, F.col("id"), F.col("other")))
    while True:
        # Materializing the aggregates forces a new shuffle, which lets AQE split skewed join keys.
        parents = materialize(edges.groupBy("id").agg(F.min("other").alias("parent")))
        neighbor_parents = parents.toDF("other", "onward")
        joined = materialize(
            edges.join(parents, "id").join(neighbor_parents, "other", "left")
        )
        is_parent_edge = F.col("other") == F.col("parent")
        if joined.where(~is_parent_edge | F.col("onward").isNotNull()).isEmpty():
            return parents.withColumnRenamed("parent", "component_id")
        new_src = F.when(is_parent_edge, F.col("id")).otherwise(F.col("parent"))
        edges = materialize(
            _canonicalize_edges(joined, new_src, F.coalesce("onward", "other"))
        )


def _canonicalize_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Orient edges from the larger ID to the smaller, dropping self-loops and duplicates."""
    endpoints = F.greatest(src, dst).alias("id"), F.least(src, dst).alias("other")
    return edges.where(src != dst).select(*endpoints).distinct()
