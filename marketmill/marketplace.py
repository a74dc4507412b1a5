"""Base views over a directory of raw tables, used by most reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from marketmill import datasets
from marketmill.cleaning.cleaners import clean, deduplicate_reviews, measured_products
from marketmill.cleaning.enrichment import delivery_days, monetary_measures
from marketmill.datasets import LINE_NO, PURCHASED_AT, Dataset
from marketmill.operators.joins import lookup_join
from marketmill.sources import filesystem
from marketmill.sources.tables import read_table, table_path

CATEGORY = "product_category_name"
# Identifies a person. Each checkout may create an account, so a person can have many customer ids.
CUSTOMER_UNIQUE_ID = "customer_unique_id"


@dataclass(frozen=True)
class Marketplace:
    """Lazy, cleaned but unvalidated views. Spark reads only the columns a report uses."""

    spark: SparkSession
    data_dir: str

    def has(self, dataset: Dataset) -> bool:
        return filesystem.exists(self.spark, table_path(self.data_dir, dataset))

    def raw(self, dataset: Dataset) -> DataFrame:
        return read_table(self.spark, self.data_dir, dataset)

    def cleaned(self, dataset: Dataset) -> DataFrame:
        return clean(dataset, self.raw(dataset))

    def items(self) -> DataFrame:
        """Return all order items, with total_price and profit_margin."""
        return self.cleaned(datasets.ORDER_ITEMS).withColumns(monetary_measures())

    def orders(self) -> DataFrame:
        return self.cleaned(datasets.ORDERS)

    def payments(self) -> DataFrame:
        return self.cleaned(datasets.ORDER_PAYMENTS)

    def customers(self) -> DataFrame:
        return self.cleaned(datasets.CUSTOMERS)

    def sellers(self) -> DataFrame:
        return self.cleaned(datasets.SELLERS)

    def categories(self) -> DataFrame:
        """Return the category of each product that passes cleaning."""
        return measured_products(self.raw(datasets.PRODUCTS)).select(
            "product_id", CATEGORY
        )

    def categorised_items(self) -> DataFrame:
        """Return order items with their category, for products that pass cleaning."""
        return lookup_join(self.items(), self.categories(), "product_id")

    def purchases(self) -> DataFrame:
        """Return orders with a non-null purchase timestamp."""
        return self.orders().filter(col(PURCHASED_AT).isNotNull())

    def shopper_purchases(self) -> DataFrame:
        """Return order_id, purchase timestamp and customer_unique_id for orders with all three."""
        identified_customers = self.customers().filter(
            col(CUSTOMER_UNIQUE_ID).isNotNull()
        )
        return lookup_join(
            self.purchases(), identified_customers, "customer_id"
        ).select("order_id", PURCHASED_AT, CUSTOMER_UNIQUE_ID)

    def deliveries(self) -> DataFrame:
        """Return orders delivered after their purchase, with delivery_time_days."""
        return get_delivered_orders(self.orders())

    def scored_reviews(self, *extra_columns: Column) -> DataFrame:
        """Return the first record of each review if its score is 1 to 5, with `extra_columns`."""
        reviews = self.raw(datasets.ORDER_REVIEWS)
        reviews = reviews.select(
            LINE_NO, "review_id", "order_id", "review_score", *extra_columns
        )
        return deduplicate_reviews(reviews).filter(col("review_score").between(1, 5))


def get_delivered_orders(orders: DataFrame) -> DataFrame:
    """Return cleaned orders delivered strictly after their purchase, with delivery_time_days."""
    with_delivery_days = orders.withColumn("delivery_time_days", delivery_days())
    return with_delivery_days.filter(col("delivery_time_days") > 0)
