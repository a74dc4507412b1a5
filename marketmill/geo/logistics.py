"""Distances between customers, sellers and hubs, with addresses geocoded to zip centroids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, floor, try_divide

from marketmill.functions.geo import great_circle_km
from marketmill.geo.places import ZipCentroids
from marketmill.marketplace import Marketplace
from marketmill.operators.joins import lookup_join
from marketmill.operators.kmeans import Cluster, kmeans
from marketmill.operators.proximity import compute_site_coverage
from marketmill.workspace import materialize, create_local_dataframe

_CUSTOMER_ZIP = "customer_zip_code_prefix"


def freight_by_distance(
    spark: SparkSession, data_dir: str, band_km: int = 100
) -> DataFrame:
    """Compute average freight and freight-to-price ratio by seller-to-customer distance band."""
    marketplace = Marketplace(spark, data_dir)
    centroids = ZipCentroids(marketplace)
    destinations = lookup_join(
        marketplace.orders(),
        centroids.locate(marketplace.customers(), "customer"),
        "customer_id",
    )
    items = marketplace.items().dropna(subset=["price", "freight_value"])
    items = lookup_join(
        items, centroids.locate(marketplace.sellers(), "seller"), "seller_id"
    )
    distance_km = great_circle_km(
        "seller_lat", "seller_lng", "customer_lat", "customer_lng"
    )
    return (
        lookup_join(items, destinations, "order_id")
        .groupBy((floor(distance_km / band_km) * band_km).cast("int").alias("from_km"))
        .agg(
            count("*").alias("item_count"),
            avg("freight_value").alias("avg_freight"),
            try_divide(F.sum("freight_value"), F.sum("price")).alias("freight_ratio"),
        )
    )


def seller_coverage_by_zip(
    spark: SparkSession, data_dir: str, radius_km: float = 100
) -> DataFrame:
    """Count sellers within the radius of each customer zip and find the distance to the nearest."""
    marketplace = Marketplace(spark, data_dir)
    centroids = ZipCentroids(marketplace)
    customers = materialize(centroids.count_by_zip(marketplace.customers(), "customer"))
    sellers = centroids.count_by_zip(marketplace.sellers(), "seller")
    sellers = sellers.withColumnRenamed("seller_count", "weight")
    return compute_site_coverage(customers, sellers, _CUSTOMER_ZIP, radius_km).select(
        _CUSTOMER_ZIP,
        "customer_count",
        col("nearby").alias("sellers_nearby"),
        "nearest_km",
    )


def delivery_hub_sites(
    spark: SparkSession, data_dir: str, hubs: int = 12, iterations: int = 20
) -> DataFrame:
    """Place delivery hubs by k-means on customer coordinates, seeded with the top zips by count."""
    marketplace = Marketplace(spark, data_dir)
    customers = ZipCentroids(marketplace).count_by_zip(
        marketplace.customers(), "customer"
    )
    points = materialize(
        customers.withColumnsRenamed(
            {"lat": "x", "lng": "y", "customer_count": "weight"}
        )
    )
    seed_points = points.orderBy(desc("weight"), _CUSTOMER_ZIP).take(hubs)
    clusters = kmeans(
        points, [Cluster(row.x, row.y) for row in seed_points], iterations
    )
    return create_local_dataframe(
        spark,
        [(hub, *cluster) for hub, cluster in enumerate(clusters, start=1)],
        "hub int, hub_lat double, hub_lng double, customer_count bigint",
    )
