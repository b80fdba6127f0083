"""Cluster windows into movement levels using k-means on their intensity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fixed initial centroids (in g) keep each level's meaning consistent across runs.
INITIAL_CENTROIDS = (0.0, 0.2, 0.6)
MAX_ITERATIONS = 20


def fit_centroids(
    windows: DataFrame,
    centroids: Sequence[float] = INITIAL_CENTROIDS,
    max_iterations: int = MAX_ITERATIONS,
) -> list[float]:
    """Update each centroid to its cluster's mean intensity until convergence or ``max_iterations``.

    Each iteration runs one aggregation over ``windows``, which should be materialised or cached.
    """
    centroids = [float(centroid) for centroid in centroids]
    for _ in range(max_iterations):
        means = dict(
            windows.groupBy(_nearest(centroids)).agg(F.avg("intensity")).collect()
        )
        new_centroids = [
            means.get(level, centroid) for level, centroid in enumerate(centroids)
        ]
        if new_centroids == centroids:
            break
        centroids = new_centroids
    return centroids


def with_level(windows: DataFrame, centroids: Sequence[float]) -> DataFrame:
    """Add the nearest centroid's ``level`` and value (``centre``). Ties go to the lower level."""
    assigned = windows.withColumn("level", _nearest(centroids))
    return assigned.withColumn("centre", F.get(F.lit(list(centroids)), "level"))


def _nearest(centroids: Sequence[float]) -> Column:
    distances = F.array(
        *(F.abs(F.col("intensity") - centroid) for centroid in centroids)
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
