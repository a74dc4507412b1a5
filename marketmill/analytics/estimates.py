"""Cheaper approximations of metrics that require a large shuffle to compute exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    xxhash64,
)

from marketmill.cleaning.cleaners import PRODUCT_LENGTH_COLUMNS, measured_products
from marketmill.datasets import PRODUCTS, PURCHASED_AT
from marketmill.functions.numbers import sums
from marketmill.functions.sketches import estimate_distinct_count, distinct_sketch
from marketmill.functions.times import month_start, reporting_periods
from marketmill.marketplace import CATEGORY, CUSTOMER_UNIQUE_ID, Marketplace
from marketmill.operators.joins import lookup_join
from marketmill.workspace import resolve_output_folder

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
DELIVERY_PERCENTILES = (50, 90, 99)


def report_orders_by_state_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the orders-by-state report with item counts, using id fingerprints as join keys.

    Ids dominate the exact report's shuffle, and a fingerprint is half the size. Hash collisions are
    the only source of error, with a probability of 1 in 10^14 across a trillion ids.
    """
    marketplace = Marketplace(spark, data_dir)
    order_keys = _fingerprint_columns("order_id")
    customer_keys = _fingerprint_columns("customer_id")
    items = marketplace.items().dropna(subset="order_id").withColumns(order_keys)
    orders = (
        marketplace.orders()
        .dropna(subset="customer_id")
        .withColumns(order_keys | customer_keys)
    )
    return (
        items.groupBy(*order_keys)
        .agg(count("*").alias("item_count"))
        .join(orders, list(order_keys))
        .groupBy(*customer_keys)
        .agg(*sums("item_count"), count("*").alias("order_count"))
        .join(marketplace.customers().withColumns(customer_keys), list(customer_keys))
        .groupBy("customer_state")
        .agg(*sums("item_count", "order_count"), count("*").alias("customer_count"))
    )


def product_length_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the two medians used to impute missing product text lengths in a single scan."""
    products = measured_products(Marketplace(spark, data_dir).raw(PRODUCTS))
    summaries = (
        struct(
            lit(name).alias("column_name"),
            count(name).alias("value_count"),
            count_if(col(name).isNull()).alias("missing_count"),
            percentile_approx(name, 0.5, PERCENTILE_ACCURACY).alias("median_estimate"),
        )
        for name in PRODUCT_LENGTH_COLUMNS
    )
    return products.agg(array(*summaries).alias("summaries")).select(
        inline("summaries")
    )


def delivery_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of delivery days per category."""
    marketplace = Marketplace(spark, data_dir)
    fractions = [percent / 100 for percent in DELIVERY_PERCENTILES]
    estimates = percentile_approx("delivery_time_days", fractions, PERCENTILE_ACCURACY)
    percentiles = (
        estimates[index].alias(f"p{percent}_days")
        for index, percent in enumerate(DELIVERY_PERCENTILES)
    )
    delivered_items = lookup_join(
        marketplace.categorised_items(), marketplace.deliveries(), "order_id"
    )
    return delivered_items.groupBy(CATEGORY).agg(
        count("*").alias("item_count"), *percentiles
    )


def shopper_reach_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct shoppers per category by month, quarter, year and overall.

    Overwrites the `shopper_sketches` Parquet output with one HLL sketch per category and month,
    then computes every period from those sketches alone.
    """
    marketplace = Marketplace(spark, data_dir)
    sketches = (
        lookup_join(
            marketplace.categorised_items(), marketplace.shopper_purchases(), "order_id"
        )
        .groupBy(CATEGORY, month_start(PURCHASED_AT).alias("month_start"))
        .agg(distinct_sketch(CUSTOMER_UNIQUE_ID).alias("shoppers"))
    )
    sketch_path = f"{resolve_output_folder(spark, output_dir)}/shopper_sketches"
    sketches.write.parquet(sketch_path, mode="overwrite")
    return estimate_reach_by_period(
        spark.read.schema(sketches.schema).parquet(sketch_path)
    )


def estimate_reach_by_period(monthly_sketches: DataFrame) -> DataFrame:
    """Merge stored monthly HLL sketches to estimate distinct shoppers per category and period."""
    return (
        monthly_sketches.withColumn("period", explode(reporting_periods("month_start")))
        .groupBy(CATEGORY, "period")
        .agg(
            estimate_distinct_count(hll_union_agg("shoppers")).alias("shopper_estimate")
        )
    )


def _fingerprint_columns(col_name: str) -> dict[str, Column]:
    """Return a 128-bit hash as two bigints, avoiding a binary's offset and length overhead."""
    return {f"{col_name}_{salt}": xxhash64(lit(salt), col_name) for salt in range(2)}
