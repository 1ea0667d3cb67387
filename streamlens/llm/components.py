"""Connected components, computed locally within a task (union-find) or distributed across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, when

from streamlens.llm.tables import save


class UnionFind:
    """Union-find over the rows of a single task, used to reduce its output to fewer edges than it has rows."""

    def __init__(self, size: int) -> None:
        self._roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union each row in ``left`` with the corresponding row in ``right``."""
        while (disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[disjoint]]
            right = self._roots[right[disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def least(self, ids: np.ndarray) -> np.ndarray:
        """Return, for each row, the minimum of ``ids`` within its component."""
        min_ids = ids.copy()
        np.minimum.at(min_ids, self._roots, ids)
        return min_ids[self._roots]


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Compute connected components from an edge list of (``node``, ``other``).

    Returns ``node`` and ``component_id``, the minimum node in its component. The minimum nodes themselves are omitted.

    Alternates large-star and small-star steps (Kiveris et al., SoCC 2014) until the graph is a star forest; neither
    step increases the edge count. Neighbourhoods are reduced to their minimum with map-side aggregation and never
    collected, so high-degree nodes are not a bottleneck. Each iteration is materialised to shared storage.
    """
    oriented = input_edges.select(
        greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    )
    edges = save(oriented.filter("node > other").distinct())
    while not _is_star_forest(edges):
        edges = save(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "component_id")


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    symmetric_edges = edges.union(edges.select("other", "node"))
    return symmetric_edges.groupBy("node").agg(
        F.min("other").alias("least"), count("*").alias("degree")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    return (
        _aggregate_neighbours(edges).filter("least < node AND degree > 1").count() == 0
    )


def _min_neighbours(edges: DataFrame, key_column: str) -> DataFrame:
    # Materialise the result: AQE only splits a skewed join key if neither side of the join ends in an aggregation.
    return save(
        edges.groupBy(col("node").alias(key_column)).agg(F.min("other").alias("least"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges, "other"), "other", "left")
    return joined.select("node", coalesce("least", "other").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    joined = edges.join(_min_neighbours(edges, "node"), "node")
    return joined.select(
        source_node.alias("node"), col("least").alias("other")
    ).distinct()
