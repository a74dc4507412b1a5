"""Predict an order's delivery time and late delivery risk at purchase time.

The target is log delivery days: delays are multiplicative, and the log-scale mean is close to the
median, which is robust to a few months-long deliveries. A baseline regression is fitted on
distance, delivery estimate and freight. Its residuals are averaged per customer state and per
seller, and a second regression adds those target encodings as features.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    log1p,
    sqrt,
    to_date,
    trim,
    upper,
    when,
)

from marketmill.cleaning.enrichment import days_late
from marketmill.datasets import DELIVERED_AT, ESTIMATED_AT, PRODUCTS, PURCHASED_AT
from marketmill.functions.geo import great_circle_km
from marketmill.functions.numbers import clamp
from marketmill.functions.times import days_between
from marketmill.geo.places import ZipCentroids
from marketmill.marketplace import Marketplace
from marketmill.models.holdout import DEFAULT_CUTOFF, is_before
from marketmill.models.linear import (
    fit_least_squares,
    fit_logistic_regression,
    with_missing_flags,
)
from marketmill.operators.joins import lookup_join
from marketmill.workspace import materialize

# Smooth each target encoding toward the mean by adding this many zero-residual pseudo-orders.
PRIOR_ORDERS = 3
# Clip log residuals so an outlier counts in an encoding as at most e times too slow or too fast.
_RESIDUAL_LIMIT = 1.0
_SHORTEST_DAYS, _LONGEST_DAYS = 0.01, 1000.0
_TARGET_ENCODING_COLUMNS = ["state_record", "mean_seller_record", "worst_seller_record"]


def delivery_time_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return actual and predicted days for each delivered order purchased on or after the cutoff.

    Trains on orders delivered before the cutoff. Returns no rows if the training set is empty.
    """
    marketplace = Marketplace(spark, data_dir)
    orders = _with_expected_log_days(marketplace, marketplace.deliveries(), cutoff)
    return orders.filter(
        ~col("is_training") & col("expected_log_days").isNotNull()
    ).select(
        "order_id",
        col("delivery_time_days").alias("actual_days"),
        exp("expected_log_days").alias("predicted_days"),
    )


def late_delivery_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return whether each delivered order purchased on or after the cutoff missed its estimate,
    and the late probability predicted at purchase time.

    A logistic regression compares the expected delivery days with the days the estimate allows.
    """
    marketplace = Marketplace(spark, data_dir)
    deliveries_with_estimate = marketplace.deliveries().filter(
        col(ESTIMATED_AT).isNotNull()
    )
    orders = _with_expected_log_days(marketplace, deliveries_with_estimate, cutoff)
    features = ["expected_log_days", "log_allowed_days"]
    probability = fit_logistic_regression(
        orders.filter("is_training"), features, "is_late"
    )
    holdout = orders.filter(~col("is_training"))
    return holdout.select("order_id", "is_late", probability.alias("late_probability"))


def _with_expected_log_days(
    marketplace: Marketplace, deliveries: DataFrame, cutoff: date
) -> DataFrame:
    """Return training and holdout orders with their features and `expected_log_days`.

    The prediction is null if the training set is empty.
    """
    deliveries = deliveries.withColumn("is_training", is_before(DELIVERED_AT, cutoff))
    deliveries = deliveries.filter(
        col("is_training") | ~is_before(PURCHASED_AT, cutoff)
    )
    shipments = materialize(_build_shipments(marketplace))
    features = _build_features()
    orders = materialize(
        _enrich_orders(marketplace, deliveries, shipments).select(
            "order_id",
            "customer_state",
            "is_training",
            "delivery_time_days",
            log("delivery_time_days").alias("log_days"),
            (days_late() > 0).alias("is_late"),
            *(value.alias(name) for name, value in features.items()),
        )
    )
    if orders.filter("is_training").isEmpty():
        return orders.withColumn("expected_log_days", lit(None).cast("double"))

    baseline = fit_least_squares(
        orders.filter("is_training"), list(features), "log_days"
    )
    residual = clamp(col("log_days") - baseline, -_RESIDUAL_LIMIT, _RESIDUAL_LIMIT)
    orders = orders.withColumn("residual", when(col("is_training"), residual))
    orders = materialize(_with_target_encodings(orders, shipments))
    all_features = [*features, *_TARGET_ENCODING_COLUMNS]
    prediction = fit_least_squares(
        orders.filter("is_training"), all_features, "log_days"
    )
    clipped_prediction = clamp(
        prediction, math.log(_SHORTEST_DAYS), math.log(_LONGEST_DAYS)
    )
    return orders.withColumn("expected_log_days", clipped_prediction)


def _build_shipments(marketplace: Marketplace) -> DataFrame:
    """Aggregate items to one row per order and seller, with mean freight and weight."""
    return (
        lookup_join(
            marketplace.items(), marketplace.raw(PRODUCTS), "product_id", "left"
        )
        .groupBy("order_id", "seller_id")
        .agg(
            avg("freight_value").alias("freight"),
            avg("product_weight_g").alias("grams"),
        )
    )


def _enrich_orders(
    marketplace: Marketplace, deliveries: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Add each order's destination and its aggregated shipment distance, freight and weight."""
    centroids = ZipCentroids(marketplace)
    customers = centroids.locate(marketplace.customers(), "customer", "left")
    customers = customers.withColumn("customer_state", upper(trim("customer_state")))
    orders = lookup_join(deliveries, customers, "customer_id", "left")
    origins = lookup_join(
        shipments,
        centroids.locate(marketplace.sellers(), "seller"),
        "seller_id",
        "left",
    )
    distance_km = great_circle_km(
        "seller_lat", "seller_lng", "customer_lat", "customer_lng"
    )
    shipment_stats = (
        lookup_join(origins, orders, "order_id")
        .groupBy("order_id")
        .agg(
            avg(distance_km).alias("mean_km"),
            F.max(distance_km).alias("longest_km"),
            avg("freight").alias("freight"),
            avg("grams").alias("grams"),
        )
    )
    return orders.join(shipment_stats, "order_id", "left")


def _build_features() -> dict[str, Column]:
    """Build feature expressions using only data available at purchase time."""
    # A delivery is on time through the end of the estimated delivery date.
    allowed_days = (
        days_between(PURCHASED_AT, to_date(ESTIMATED_AT).cast("timestamp_ntz")) + 1
    )
    return with_missing_flags(
        {
            "log_allowed_days": log(clamp(allowed_days, _SHORTEST_DAYS, _LONGEST_DAYS)),
            "root_mean_km": sqrt("mean_km"),
            "root_longest_km": sqrt("longest_km"),
            "log_freight": log1p("freight"),
            "log_grams": log1p("grams"),
        }
    )


def _with_target_encodings(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    residuals = lookup_join(
        shipments, orders.select("order_id", "residual"), "order_id"
    )
    by_order = _with_leave_one_out_encoding(residuals, "seller_id", "record").groupBy(
        "order_id"
    )
    seller_encodings = by_order.agg(
        avg("record").alias("mean_seller_record"),
        F.max("record").alias("worst_seller_record"),
    )
    state_encoded = _with_leave_one_out_encoding(
        orders, "customer_state", "state_record"
    )
    return state_encoded.join(seller_encodings, "order_id", "left").fillna(
        0.0, _TARGET_ENCODING_COLUMNS
    )


def _with_leave_one_out_encoding(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add the smoothed mean residual of the *other* training rows with the same key.

    Excluding a row's own residual avoids target leakage, so it is encoded as a new order would be.
    """
    totals = (
        df.groupBy(key)
        .agg(F.sum("residual"), count("residual"))
        .toDF(key, "sum", "count")
    )
    others_sum = col("sum") - coalesce("residual", lit(0.0))
    others_count = col("count") - col("residual").isNotNull().cast("int")
    encoding = coalesce(others_sum / (others_count + PRIOR_ORDERS), lit(0.0))
    return (
        lookup_join(df, totals, key, "left")
        .withColumn(output_col, encoding)
        .drop("sum", "count")
    )
