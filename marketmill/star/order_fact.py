"""The fact table with one row per order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from marketmill.functions.numbers import sum_or_zero, sums
from marketmill.marketplace import Marketplace
from marketmill.sources.warehouse import DEFAULT_SCHEMA, CatalogWarehouse
from marketmill.star.build import fill_undelivered_defaults, select_order_fact_columns
from marketmill.star.schema import FACT_ORDERS
from marketmill.workspace import resolve_output_folder


def fact_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Write and return `fact_orders`: every order with its item, payment and review aggregates."""
    marketplace = Marketplace(spark, data_dir)
    fact_df = build_order_fact(
        marketplace.orders(),
        marketplace.items(),
        marketplace.payments(),
        marketplace.scored_reviews(),
    )
    warehouse = CatalogWarehouse(
        spark, resolve_output_folder(spark, output_dir), schema
    )
    warehouse.replace(FACT_ORDERS, fact_df)
    return warehouse.read(FACT_ORDERS)


def build_order_fact(
    orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Join orders to their child tables, pre-aggregated by order to avoid fan-out and skew.

    The aggregations and joins use the same key, so each table is shuffled once.
    """
    installments = sum_or_zero("payment_installments").alias("payment_installments")
    agg_specs = {
        "item_count": (items, sums("total_price")),
        "payment_count": (payments, [*sums("payment_value"), installments]),
        "review_count": (reviews, [avg("review_score").alias("avg_review_score")]),
    }
    fact_df = fill_undelivered_defaults(
        select_order_fact_columns(orders, "order_status")
    )
    for count_col, (child_df, measures) in agg_specs.items():
        totals = child_df.groupBy("order_id").agg(
            count("*").alias(count_col), *measures
        )
        fact_df = fact_df.join(totals, "order_id", "left")
    return FACT_ORDERS.conform(fact_df.fillna(0, list(agg_specs)))
