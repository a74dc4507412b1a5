"""Derive a canonical city name and robust coordinates for each zip prefix from its points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, trim

from marketmill.datasets import GEOLOCATION
from marketmill.functions.text import normalize_spaces, title_case
from marketmill.marketplace import Marketplace
from marketmill.operators.geometric_median import compute_geometric_medians
from marketmill.star.build import ZIP_PREFIX


def zip_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent city spelling for each zip, after normalising case and spacing."""
    spellings = (
        _read_distinct_points(spark, data_dir)
        .filter(trim("geolocation_city") != "")
        .groupBy(ZIP_PREFIX, "geolocation_city")
        .count()
        .groupBy(
            ZIP_PREFIX, title_case(normalize_spaces("geolocation_city")).alias("city")
        )
        .agg(F.sum("count").alias("count"))
    )
    return spellings.groupBy(ZIP_PREFIX).agg(
        min_by("city", struct(-col("count"), "city")).alias("city"),
        F.max("count").alias("city_rows"),
        F.sum("count").alias("total_rows"),
        count("*").alias("spelling_count"),
    )


def zip_geometric_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the position minimising total distance to each zip's points, to within 0.1 percent.

    Unlike the mean, it is robust to a few outliers, such as points with a dropped sign or at (0, 0).
    """
    lat = col("geolocation_lat")
    lng = col("geolocation_lng")
    valid_points = _read_distinct_points(spark, data_dir).filter(
        lat.between(-90, 90) & lng.between(-180, 180)
    )
    medians = compute_geometric_medians(
        valid_points.select(ZIP_PREFIX, lat.alias("x"), lng.alias("y")), ZIP_PREFIX
    )
    return medians.withColumnsRenamed({"x": "median_lat", "y": "median_lng"})


def _read_distinct_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Marketplace(spark, data_dir)
        .raw(GEOLOCATION)
        .filter(col(ZIP_PREFIX).isNotNull())
        .distinct()
    )
