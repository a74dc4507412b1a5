"""Clean, validate and publish one dataset.

Each job returns all cleaned rows with a `row_valid` flag. It overwrites the CSV output
`clean_<dataset>` in `output_dir` only if every row is valid, and otherwise logs the reason. A
missing, extra or mistyped column in any input file raises `DatasetRejected`. Without an
`output_dir`, output goes to a new folder in the shared workspace.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketmill import datasets
from marketmill.cleaning.cleaners import (
    clean_for_reuse,
    compute_length_medians,
    measured_products,
)
from marketmill.cleaning.enrichment import enrich_order_items, sum_installments_by_order
from marketmill.datasets import Dataset
from marketmill.marketplace import Marketplace
from marketmill.operators.rules import validate_dataset, with_broken_rules
from marketmill.sources.csv_files import write_csv
from marketmill.sources.tables import read_table_strictly
from marketmill.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)


def clean_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean customers, converting city names to title case."""
    return clean_and_publish(spark, data_dir, datasets.CUSTOMERS, output_dir)


def clean_sellers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean sellers, converting city names to title case."""
    return clean_and_publish(spark, data_dir, datasets.SELLERS, output_dir)


def clean_geolocation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop exact duplicate geolocation points and convert city names to title case."""
    return clean_and_publish(spark, data_dir, datasets.GEOLOCATION, output_dir)


def clean_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the five order timestamp columns; invalid timestamps become null."""
    return clean_and_publish(spark, data_dir, datasets.ORDERS, output_dir)


def clean_order_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean order items and add total price, margin, delivery days and order installments.

    Orders and payments are optional: if either table is missing, its derived column is omitted.
    """
    marketplace = Marketplace(spark, data_dir)
    orders = marketplace.orders() if marketplace.has(datasets.ORDERS) else None
    payments = (
        marketplace.payments() if marketplace.has(datasets.ORDER_PAYMENTS) else None
    )
    return clean_and_publish(
        spark,
        data_dir,
        datasets.ORDER_ITEMS,
        output_dir,
        enrich=lambda items: enrich_order_items(items, orders, payments),
    )


def clean_order_items_standalone(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean order items, adding only total price and margin, when orders and payments are late."""
    return clean_and_publish(
        spark, data_dir, datasets.ORDER_ITEMS, output_dir, enrich=enrich_order_items
    )


def clean_order_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean payments, replacing zero installments with one and missing types with not_defined."""
    return clean_and_publish(spark, data_dir, datasets.ORDER_PAYMENTS, output_dir)


def clean_order_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate reviews, keeping the first, and fill missing comments with empty strings."""
    return clean_and_publish(spark, data_dir, datasets.ORDER_REVIEWS, output_dir)


def clean_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep products with all four measurements and impute nulls with defaults and medians."""
    return clean_and_publish(spark, data_dir, datasets.PRODUCTS, output_dir)


def clean_category_translation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop exact duplicate category translations and convert the names to snake case."""
    return clean_and_publish(spark, data_dir, datasets.CATEGORY_TRANSLATION, output_dir)


def installments_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the installments of each order that has payments."""
    return sum_installments_by_order(Marketplace(spark, data_dir).payments())


def product_length_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact medians used to impute missing product name and description lengths."""
    return compute_length_medians(
        measured_products(Marketplace(spark, data_dir).raw(datasets.PRODUCTS))
    )


def clean_and_publish(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    output_dir: str | None = None,
    enrich: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Clean a dataset and publish it if valid. Validation runs before any joins in `enrich`."""
    cleaned_df = clean_for_reuse(dataset, read_table_strictly(spark, data_dir, dataset))
    validation = validate_dataset(cleaned_df, dataset.rules)
    output_df = materialize(enrich(cleaned_df)) if enrich else cleaned_df
    if validation.violations:
        log.warning("%s is rejected: %s", dataset.name, validation.reason)
    else:
        output_path = f"{resolve_output_folder(spark, output_dir)}/clean_{dataset.name}"
        write_csv(output_df, output_path)
        log.info("published %d rows to %s", validation.row_count, output_path)
    # Only violated rules can flag a row, so valid data is not checked a second time.
    flagged_df = with_broken_rules(output_df, list(validation.violations))
    return flagged_df.withColumn("row_valid", col("broken_rules") == "").drop(
        "broken_rules"
    )
