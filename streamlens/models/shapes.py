"""Cluster runs by the shape of their throughput curve after the first kill."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    forall,
    lit,
    struct,
    transform,
    when,
    zip_with,
)

from streamlens.functions.numbers import floor_div
from streamlens.operators.recovery import with_time_since_first_kill
from streamlens.storage import materialise

# Shapes that match to this many decimal places differ only by floating-point noise and are treated as equal.
_DECIMALS = 10


def recovery_shapes(
    rates: DataFrame, kills: DataFrame, n_bins: int, bin_ms: int
) -> DataFrame:
    """Compute each run's ``shape``: its mean rate per bin after the first kill, divided by its pre-kill mean."""
    bin_no = floor_div(col("since_ms") - 1, bin_ms)
    mean_rates = (
        with_time_since_first_kill(rates, kills)
        .groupBy("run_id")
        .agg(
            avg(when(bin_no < 0, col("rate"))).alias("before"),
            array(*(avg(when(bin_no == i, col("rate"))) for i in range(n_bins))).alias(
                "after"
            ),
        )
    )
    complete_runs = mean_rates.filter(
        (col("before") > 0) & forall("after", lambda mean: mean.isNotNull())
    )
    return complete_runs.select(
        "run_id", transform("after", lambda mean: mean / col("before")).alias("shape")
    )


def cluster_shapes(
    shapes: DataFrame,
    n_bins: int,
    n_clusters: int,
    tolerance: float = 0.002,
    max_iterations: int = 500,
) -> DataFrame:
    """Add ``cluster_no`` using k-means with ``n_clusters`` clusters, or fewer if there are fewer distinct shapes.

    On convergence, no shape is more than twice the ``tolerance`` closer to another cluster's mean than to its own.
    Initialisation is deterministic: each missing cluster is seeded with the shape farthest from its centroid.
    """
    points = materialise(
        shapes.withColumn(
            "point", transform("shape", lambda value: F.round(value, _DECIMALS))
        )
    )
    centroids = [[0.0] * n_bins]
    for _ in range(max_iterations):
        assignments = _assign_clusters(points, centroids)
        cluster_stats = sorted(_summarise_clusters(assignments, n_bins).collect())
        means = [cluster.mean for cluster in cluster_stats]
        farthest_points = [
            cluster.farthest for cluster in cluster_stats if cluster.is_mixed
        ]
        if len(means) < n_clusters and farthest_points:
            means.append(max(farthest_points).point)
        elif not means or (
            len(means) == len(centroids)
            and max(map(math.dist, means, centroids)) <= tolerance
        ):
            return assignments.select(*shapes.columns, "cluster_no")
        centroids = means
    raise RuntimeError(f"the clusters did not settle within {max_iterations} passes")


def mean_shapes(clustered_bins: DataFrame) -> DataFrame:
    """Return the number of ``runs`` and their mean ``relative_rate`` per cluster and bin."""
    return clustered_bins.groupBy("cluster_no", "bin_no").agg(
        count("*").alias("runs"), avg("relative_rate").alias("relative_rate")
    )


def _assign_clusters(
    points: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign each point to its nearest centroid and add the squared ``distance`` to it."""

    def squared_distance(centroid: Column) -> Column:
        squared_diffs = zip_with("point", centroid, lambda x, y: (x - y) * (x - y))
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    with_distances = points.withColumn(
        "distances", transform(array(*map(lit, centroids)), squared_distance)
    )
    min_distance = array_min("distances")
    nearest_index = array_position("distances", min_distance) - 1
    return with_distances.withColumns(
        {"distance": min_distance, "cluster_no": nearest_index.cast("int")}
    )


def _summarise_clusters(assignments: DataFrame, n_bins: int) -> DataFrame:
    """Return each cluster's ``mean``, its ``farthest`` point, and whether it has more than one distinct point."""
    return assignments.groupBy("cluster_no").agg(
        array(*(avg(col("point")[i]) for i in range(n_bins))).alias("mean"),
        F.max(struct("distance", "point")).alias("farthest"),
        (F.min("point") != F.max("point")).alias("is_mixed"),
    )
