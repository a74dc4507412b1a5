"""Data quality reports and column profiling for the raw datasets, before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmill.datasets import DATASETS, ORDERS
from marketmill.marketplace import Marketplace
from marketmill.operators.profile import profile_columns
from marketmill.operators.rules import count_violations
from marketmill.operators.unions import union_labelled


def rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of every validation rule, scanning each raw dataset once.

    No cleaning is applied, except that unparseable order timestamps are treated as null.
    """
    marketplace = Marketplace(spark, data_dir)
    violation_counts = {
        dataset.name: count_violations(
            marketplace.orders() if dataset is ORDERS else marketplace.raw(dataset),
            dataset.raw_rules,
        )
        for dataset in DATASETS
    }
    return union_labelled("dataset", violation_counts)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column for missing values, cardinality, skew and maximum string length."""
    marketplace = Marketplace(spark, data_dir)
    tables = {
        dataset.name: marketplace.raw(dataset).select(*dataset.columns)
        for dataset in DATASETS
    }
    return (
        profile_columns(tables)
        .withColumnRenamed("table_name", "dataset")
        .drop("data_type")
    )
