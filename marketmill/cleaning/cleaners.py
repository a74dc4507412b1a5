"""Cleaning transformations applied to each raw dataset before validation.

`within` lists optional grouping columns, such as the source export. Each group is cleaned
independently, as a separate dataset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from marketmill import datasets
from marketmill.datasets import (
    LINE_NO,
    ORDER_TIMESTAMP_COLUMNS,
    PRODUCT_MEASUREMENT_COLUMNS,
    PRODUCT_COLUMN_RENAMES,
    Dataset,
)
from marketmill.functions.text import snake_case, title_case
from marketmill.functions.times import parse_time
from marketmill.operators.dedup import keep_first
from marketmill.operators.joins import lookup_join
from marketmill.operators.quantiles import (
    compute_column_medians,
    group_distribution,
    quantile,
)
from marketmill.workspace import materialize

UNKNOWN_CATEGORY = "unknown"
UNDEFINED_PAYMENT_TYPE = "not_defined"
PRODUCT_LENGTH_COLUMNS = tuple(PRODUCT_COLUMN_RENAMES.values())

# Deduplicating these requires a shuffle, so jobs materialize the result before reusing it.
DEDUPLICATED_DATASETS = (datasets.GEOLOCATION, datasets.ORDER_REVIEWS)


def clean_for_reuse(dataset: Dataset, raw_df: DataFrame) -> DataFrame:
    """Clean a dataset for repeated reads, materializing it if it is in `DEDUPLICATED_DATASETS`."""
    cleaned_df = clean(dataset, raw_df)
    return materialize(cleaned_df) if dataset in DEDUPLICATED_DATASETS else cleaned_df


def clean(dataset: Dataset, raw_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Apply the dataset's cleaning transformations."""
    match dataset:
        case datasets.CUSTOMERS:
            return raw_df.withColumn("customer_city", title_case("customer_city"))
        case datasets.SELLERS:
            return raw_df.withColumn("seller_city", title_case("seller_city"))
        case datasets.GEOLOCATION:
            return raw_df.distinct().withColumn(
                "geolocation_city", title_case("geolocation_city")
            )
        case datasets.ORDERS | datasets.ORDER_UPDATES:
            return raw_df.withColumns(
                {name: parse_time(name) for name in ORDER_TIMESTAMP_COLUMNS}
            )
        case datasets.ORDER_ITEMS:
            return raw_df
        case datasets.ORDER_PAYMENTS:
            return _repair_payments(raw_df)
        case datasets.ORDER_REVIEWS:
            return fill_null_comments(deduplicate_reviews(raw_df, within)).drop(LINE_NO)
        case datasets.PRODUCTS:
            products = measured_products(raw_df).fillna({"product_photos_qty": 1})
            return _impute_lengths(products, within)
        case datasets.CATEGORY_TRANSLATION:
            return _normalise_translations(raw_df)
    raise ValueError(f"no cleaner for dataset {dataset.name}")


def deduplicate_reviews(
    raw_df: DataFrame, within: Sequence[str] = (), *aggs: Column
) -> DataFrame:
    """Keep the first record per `review_id` in file order. Null ids are treated as one review."""
    return keep_first(raw_df, [*within, "review_id"], LINE_NO, *aggs)


def fill_null_comments(reviews: DataFrame) -> DataFrame:
    return reviews.fillna("", ["review_comment_title", "review_comment_message"])


def measured_products(raw_df: DataFrame) -> DataFrame:
    """Drop products with missing measurements, correct column names and fill null categories."""
    return (
        raw_df.dropna(subset=list(PRODUCT_MEASUREMENT_COLUMNS))
        .withColumnsRenamed(PRODUCT_COLUMN_RENAMES)
        .fillna({"product_category_name": UNKNOWN_CATEGORY})
    )


def compute_length_medians(
    products: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact median of each text length column as `median_<column>`."""
    lengths = products.unpivot(
        list(within), list(PRODUCT_LENGTH_COLUMNS), "column_name", "length"
    )
    medians = group_distribution(lengths, [*within, "column_name"], "length").agg(
        quantile("length", 0.5).alias("median")
    )
    return medians.groupBy(*within).agg(
        *(
            F.max(when(col("column_name") == name, col("median"))).alias(
                f"median_{name}"
            )
            for name in PRODUCT_LENGTH_COLUMNS
        )
    )


def _impute_lengths(products: DataFrame, within: Sequence[str]) -> DataFrame:
    if not within:
        return products.fillna(compute_column_medians(products, PRODUCT_LENGTH_COLUMNS))
    with_medians = lookup_join(
        products, compute_length_medians(products, within), within, "left"
    )
    imputed_cols = {
        name: coalesce(name, f"median_{name}") for name in PRODUCT_LENGTH_COLUMNS
    }
    return with_medians.withColumns(imputed_cols).select(*products.columns)


def _repair_payments(raw_df: DataFrame) -> DataFrame:
    installments = col("payment_installments")
    return raw_df.withColumn(
        "payment_installments", when(installments == 0, 1).otherwise(installments)
    ).fillna({"payment_type": UNDEFINED_PAYMENT_TYPE})


def _normalise_translations(raw_df: DataFrame) -> DataFrame:
    translations = raw_df.distinct().fillna({"product_category_name": UNKNOWN_CATEGORY})
    return translations.withColumns(
        {name: snake_case(name) for name in datasets.CATEGORY_TRANSLATION.columns}
    )
