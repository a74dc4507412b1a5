"""Coverage report that reconciles the standard reports with the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from marketmill.datasets import DELIVERED_AT, PRODUCT_MEASUREMENT_COLUMNS, PRODUCTS
from marketmill.functions.numbers import sum_or_zero
from marketmill.marketplace import Marketplace
from marketmill.operators.joins import lookup_join

INCLUDED = "included"


def report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item count and sales each report includes or excludes, by exclusion reason."""
    marketplace = Marketplace(spark, data_dir)
    items = marketplace.items().withColumns(
        {"item_count": lit(1), "total_sales": col("total_price")}
    )
    return _coverage_by_product(marketplace, items).unionByName(
        _coverage_by_order_and_seller(marketplace, items)
    )


def _coverage_by_product(marketplace: Marketplace, items: DataFrame) -> DataFrame:
    measurement_checks = (
        when(col(name).isNull(), "unmeasured_product")
        for name in PRODUCT_MEASUREMENT_COLUMNS
    )
    products = marketplace.raw(PRODUCTS).select(
        "product_id", coalesce(*measurement_checks, lit(INCLUDED)).alias("outcome")
    )
    outcomes = _aggregate_totals(items, "product_id").join(
        products, "product_id", "left"
    )
    outcomes = outcomes.fillna({"outcome": "unknown_product"})
    return _aggregate_totals(
        outcomes, lit("sales_by_category").alias("report"), "outcome"
    )


def _coverage_by_order_and_seller(
    marketplace: Marketplace, items: DataFrame
) -> DataFrame:
    customers = marketplace.customers().select(
        "customer_id", lit(INCLUDED).alias("orders_by_state")
    )
    is_delivered = col(DELIVERED_AT).isNotNull()
    orders = lookup_join(marketplace.orders(), customers, "customer_id", "left").select(
        "order_id",
        coalesce("orders_by_state", lit("unknown_customer")).alias("orders_by_state"),
        when(is_delivered, INCLUDED)
        .otherwise("undelivered")
        .alias("delivery_by_seller"),
    )
    sellers = marketplace.sellers().select("seller_id", lit(True).alias("has_seller"))

    report_names = ["delivery_by_seller", "orders_by_state"]
    order_totals = _aggregate_totals(
        lookup_join(items, sellers, "seller_id", "left"), "order_id", "has_seller"
    )
    seller_outcome = when(col("has_seller"), col("delivery_by_seller"))
    outcomes = (
        lookup_join(order_totals, orders, "order_id", "left")
        .fillna("unknown_order", report_names)
        .withColumn("delivery_by_seller", seller_outcome.otherwise("unknown_seller"))
        .unpivot(["item_count", "total_sales"], report_names, "report", "outcome")
    )
    return _aggregate_totals(outcomes, "report", "outcome")


def _aggregate_totals(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("item_count").alias("item_count"),
        sum_or_zero("total_sales").alias("total_sales"),
    )
