"""The three standard reports: sales by category, delivery by seller and orders by state.

The `*_of` functions take warehouse tables, persisted or not. The `report_*` functions start from
raw tables and build only the part of the fact table that the report needs. The fact table is
always pre-aggregated to one row per join key before it is joined to a dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, try_divide, when

from marketmill import datasets
from marketmill.cleaning.cleaners import clean
from marketmill.functions.numbers import sums, truncated_quotient
from marketmill.marketplace import CATEGORY, Marketplace
from marketmill.operators.joins import lookup_join
from marketmill.star.build import select_order_fact_columns, translate_categories
from marketmill.star.schema import UNDELIVERED_DATE_ID

CATEGORY_REPORT_COLUMNS = (
    "category",
    "order_count",
    "total_sales",
    "average_order_value",
)
_ADDITIVE_MEASURES = ("order_count", "total_sales", "priced_items")


def report_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item count, total sales and average item value per category, highest sales first."""
    marketplace = Marketplace(spark, data_dir)
    return sales_by_category_of(marketplace.items(), translated_categories(marketplace))


def report_delivery_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the truncated average of whole delivery days per seller, slowest first."""
    marketplace = Marketplace(spark, data_dir)
    return delivery_by_seller_of(
        _build_delivered_facts(marketplace), marketplace.sellers()
    )


def report_delivery_by_seller_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller report without truncation, to distinguish sellers with similar averages."""
    marketplace = Marketplace(spark, data_dir)
    return delivery_by_seller_of(
        _build_delivered_facts(marketplace), marketplace.sellers(), truncate=False
    )


def report_orders_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders and customer accounts per state, highest order count first."""
    marketplace = Marketplace(spark, data_dir)
    orders_with_items = marketplace.orders().join(
        marketplace.items().select("order_id").distinct(), "order_id"
    )
    return _count_orders_by_state(orders_with_items, marketplace.customers())


def translated_categories(marketplace: Marketplace) -> DataFrame:
    """Return the three product dimension columns that the category report needs."""
    return translate_categories(
        marketplace.categories(), marketplace.cleaned(datasets.CATEGORY_TRANSLATION)
    )


def sales_by_category_of(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    totals = aggregate_category_totals(aggregate_product_totals(fact, dim_products))
    return totals.select(*CATEGORY_REPORT_COLUMNS).orderBy(desc("total_sales"))


def aggregate_product_totals(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Aggregate additive measures per product sold, adding its original and English category."""
    totals = fact.groupBy("product_id").agg(
        count("order_id").alias("order_count"),
        F.sum("total_price").alias("total_sales"),
        count("total_price").alias("priced_items"),
    )
    english_category = col("product_category_name_english").alias("category")
    return totals.join(dim_products, "product_id").select(
        english_category, CATEGORY, *_ADDITIVE_MEASURES
    )


def aggregate_category_totals(partial_totals: DataFrame) -> DataFrame:
    """Sum totals by category. Categories that share or lack an English name are not merged."""
    return (
        partial_totals.groupBy("category", CATEGORY)
        .agg(*sums(*_ADDITIVE_MEASURES))
        .withColumn("average_order_value", try_divide("total_sales", "priced_items"))
    )


def delivery_by_seller_of(
    fact: DataFrame, dim_sellers: DataFrame, truncate: bool = True
) -> DataFrame:
    """Compute the average delivery days per seller, slowest first.

    The date dimension contains every delivery date, so there is no need to join it.
    """
    delivery_days = when(
        col("delivery_date_id") != UNDELIVERED_DATE_ID, col("delivery_time")
    )
    total_days = col("days")
    item_count = col("items")
    average = (
        truncated_quotient(total_days, item_count)
        if truncate
        else total_days / item_count
    )
    return (
        fact.groupBy("seller_id")
        .agg(F.sum(delivery_days).alias("days"), count(delivery_days).alias("items"))
        .filter(item_count > 0)
        .join(dim_sellers, "seller_id")
        .select(average.alias("avg_delivery"), "seller_id")
        .orderBy(desc("avg_delivery"), "seller_id")
    )


def orders_by_state_of(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    return _count_orders_by_state(
        fact.select("order_id", "customer_id").distinct(), dim_customers
    )


def _build_delivered_facts(marketplace: Marketplace) -> DataFrame:
    """Build fact rows for delivered orders.

    Orders with a null delivery timestamp are filtered out at the scan, before timestamp parsing.
    """
    delivered_orders = marketplace.raw(datasets.ORDERS).dropna(
        subset=datasets.DELIVERED_AT
    )
    orders = select_order_fact_columns(clean(datasets.ORDERS, delivered_orders)).fillna(
        {"delivery_time": 0}
    )
    return lookup_join(marketplace.items(), orders, "order_id")


def _count_orders_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count orders and customer accounts per state.

    Each order has one account and each account has one state, so no distinct count is needed.
    """
    return (
        orders.groupBy("customer_id")
        .count()
        .join(customers, "customer_id")
        .groupBy("customer_state")
        .agg(F.sum("count").alias("order_count"), count("*").alias("customer_count"))
        .orderBy(desc("order_count"))
    )
