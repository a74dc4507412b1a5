"""Validation reports for the warehouse's primary key, foreign key and column constraints.

The `check_*` functions take warehouse tables, persisted or not; the `warehouse_*` functions build
them from raw tables first.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from marketmill import datasets
from marketmill.cleaning.cleaners import measured_products
from marketmill.functions.numbers import sum_or_zero
from marketmill.marketplace import Marketplace
from marketmill.operators.rules import count_violations
from marketmill.operators.unions import union_labelled
from marketmill.star.build import build_star
from marketmill.star.schema import (
    FACT_ORDER_ITEMS,
    FOREIGN_KEYS,
    UNDELIVERED_DATE_ID,
    Table,
)
from marketmill.workspace import create_local_dataframe

StarTables = Mapping[Table, DataFrame]


def warehouse_primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and duplicate primary keys in each of the five warehouse tables."""
    return check_primary_keys(_build_star_for_validation(spark, data_dir))


def warehouse_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that violate the warehouse's NOT NULL and string length constraints."""
    return check_columns(_build_star_for_validation(spark, data_dir))


def warehouse_foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows whose product, seller, customer or date key has no matching dimension row."""
    return check_foreign_keys(_build_star_for_validation(spark, data_dir))


def check_primary_keys(star: StarTables) -> DataFrame:
    checks = {table.name: _check_primary_key(table, df) for table, df in star.items()}
    passed = (col("null_key_rows") == 0) & (col("repeated_keys") == 0)
    return union_labelled("table_name", checks).withColumn("passed", passed)


def check_columns(star: StarTables) -> DataFrame:
    checks = {
        table.name: count_violations(df, table.constraints)
        for table, df in star.items()
    }
    return union_labelled("table_name", checks)


def check_foreign_keys(star: StarTables) -> DataFrame:
    """Check all five foreign keys in one fact table scan, joining only distinct key values."""
    fact = star[FACT_ORDER_ITEMS]
    fact_key_counts = (
        fact.select(*(col(name).cast("string") for name in FOREIGN_KEYS))
        .unpivot([], None, "column_name", "key")
        .groupBy("column_name", "key")
        .count()
    )
    dimension_keys = union_labelled(
        "column_name",
        {
            name: star[table].select(
                col(table.primary_key[0]).cast("string").alias("key")
            )
            for name, table in FOREIGN_KEYS.items()
        },
    )
    dimension_keys = dimension_keys.distinct().withColumn("is_known", lit(True))

    is_null = col("key").isNull()
    is_placeholder = (col("column_name") == "delivery_date_id") & (
        col("key") == str(UNDELIVERED_DATE_ID)
    )
    is_orphan = ~is_null & ~is_placeholder & col("is_known").isNull()
    counts = (
        fact_key_counts.join(dimension_keys, ["column_name", "key"], "left")
        .groupBy("column_name")
        .agg(
            _count_rows_where(col("is_known")).alias("matched_rows"),
            _count_rows_where(is_null).alias("null_rows"),
            _count_rows_where(is_placeholder).alias("placeholder_rows"),
            _count_rows_where(is_orphan).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )
    )
    key_columns_df = create_local_dataframe(
        fact.sparkSession, zip(FOREIGN_KEYS), "column_name string"
    )
    return key_columns_df.join(counts, "column_name", "left").fillna(0)


def _check_primary_key(table: Table, df: DataFrame) -> DataFrame:
    has_null = reduce(or_, (col(name).isNull() for name in table.primary_key))
    is_duplicate = ~has_null & (col("count") > 1)
    key_counts = df.groupBy(*table.primary_key).count()
    return key_counts.agg(
        sum_or_zero("count").alias("row_count"),
        _count_rows_where(has_null).alias("null_key_rows"),
        count_if(is_duplicate).alias("repeated_keys"),
        (_count_rows_where(is_duplicate) - count_if(is_duplicate)).alias(
            "surplus_rows"
        ),
    )


def _count_rows_where(condition: Column) -> Column:
    return sum_or_zero(when(condition, col("count")))


def _build_star_for_validation(spark: SparkSession, data_dir: str) -> StarTables:
    """Build the star schema without coordinates, installments or imputed product attributes.

    These are the expensive columns to compute, and no key or constraint covers them.
    """
    marketplace = Marketplace(spark, data_dir)
    inputs = (
        datasets.ORDER_ITEMS,
        datasets.ORDERS,
        datasets.CUSTOMERS,
        datasets.SELLERS,
        datasets.CATEGORY_TRANSLATION,
    )
    cleaned = {dataset: marketplace.cleaned(dataset) for dataset in inputs}
    cleaned[datasets.PRODUCTS] = measured_products(marketplace.raw(datasets.PRODUCTS))
    return build_star(cleaned)
