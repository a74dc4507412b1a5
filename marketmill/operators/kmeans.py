"""Weighted 2D k-means with explicit initial centroids, which MLlib's KMeans does not accept."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr


class Cluster(NamedTuple):
    x: float
    y: float
    weight: int = 0


def kmeans(
    points: DataFrame, initial_clusters: Sequence[Cluster], max_iter: int
) -> list[Cluster]:
    """Run Lloyd's algorithm on materialized rows of `x`, `y` and `weight`.

    Each iteration is one aggregation that returns a row per cluster. Ties go to the lowest
    cluster index, and an empty cluster keeps its centroid.
    """
    clusters = list(initial_clusters)
    weight = col("weight")
    means = [F.sum(weight * col(axis)) / F.sum(weight) for axis in ("x", "y")]
    for _ in range(max_iter if clusters else 0):
        centroids = (
            points.groupBy(_nearest_cluster(clusters))
            .agg(*means, F.sum(weight))
            .collect()
        )
        updated_clusters = [cluster._replace(weight=0) for cluster in clusters]
        for index, *fields in centroids:
            updated_clusters[index] = Cluster(*fields)
        if updated_clusters == clusters:
            break
        clusters = updated_clusters
    return clusters


def _nearest_cluster(clusters: Sequence[Cluster]) -> Column:
    """Return the index of the nearest centroid.

    The centroids form one array literal, so all iterations reuse the same generated code.
    """
    centroids_sql = ", ".join(
        f"array({cluster.x!r}D, {cluster.y!r}D)" for cluster in clusters
    )
    candidate_sql = "struct(pow(x - centre[0], 2) + pow(y - centre[1], 2) AS distance, i AS cluster)"
    return expr(
        f"array_min(transform(array({centroids_sql}), (centre, i) -> {candidate_sql})).cluster"
    )
