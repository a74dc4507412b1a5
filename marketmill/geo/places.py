"""Geocode customers and sellers by zip prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from marketmill.datasets import GEOLOCATION
from marketmill.functions.numbers import is_finite
from marketmill.marketplace import Marketplace
from marketmill.operators.joins import lookup_join
from marketmill.star.build import ZIP_PREFIX, build_zip_centroids
from marketmill.workspace import materialize


class ZipCentroids:
    """A lookup of zip prefix centroids with finite coordinates, computed once."""

    def __init__(self, marketplace: Marketplace):
        centroids = build_zip_centroids(marketplace.cleaned(GEOLOCATION))
        has_coordinates = is_finite(col("geolocation_lat")) & is_finite(
            col("geolocation_lng")
        )
        self._centroids = materialize(centroids.filter(has_coordinates))

    def locate(self, df: DataFrame, prefix: str, how: str = "inner") -> DataFrame:
        """Add `<prefix>_lat` and `<prefix>_lng` by joining on `<prefix>_zip_code_prefix`."""
        zip_column = f"{prefix}_zip_code_prefix"
        centroids = self._centroids_as(zip_column, f"{prefix}_lat", f"{prefix}_lng")
        return lookup_join(df, centroids, zip_column, how)

    def count_by_zip(self, df: DataFrame, prefix: str) -> DataFrame:
        """Count rows per zip that has a centroid, returning `<prefix>_count`, `lat` and `lng`."""
        zip_column = f"{prefix}_zip_code_prefix"
        counts = df.groupBy(zip_column).agg(count("*").alias(f"{prefix}_count"))
        return counts.join(self._centroids_as(zip_column, "lat", "lng"), zip_column)

    def _centroids_as(self, *column_names: str) -> DataFrame:
        return self._centroids.select(
            ZIP_PREFIX, "geolocation_lat", "geolocation_lng"
        ).toDF(*column_names)
