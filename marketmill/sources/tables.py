"""Readers for the raw datasets, stored as `shop_<dataset>.parquet` tables in one directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmill.datasets import DOUBLE, Dataset
from marketmill.functions.numbers import nan_to_null
from marketmill.operators.rules import DatasetRejected
from marketmill.sources import filesystem
from marketmill.sources.footers import group_files_by_schema


def table_path(data_dir: str, dataset: Dataset) -> str:
    return f"{data_dir}/shop_{dataset.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    return read_parquet_files(spark, table_path(data_dir, dataset), dataset)


def read_parquet_files(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    """Scan Parquet files with the dataset's declared schema. NaN is read as null."""
    return _replace_nan_with_null(
        spark.read.schema(dataset.stored_schema).parquet(path), dataset
    )


def read_table_strictly(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    """Read a table, rejecting it if any file has a missing, extra or mistyped column."""
    for group in group_files_by_schema(spark, table_path(data_dir, dataset)):
        errors = [
            "{} {} (declared {}, found {})".format(*mismatch)
            for mismatch in group.faults(dataset.stored_columns)
        ]
        if errors:
            raise DatasetRejected(f"{group.files[0]}: {', '.join(errors)}")
    return read_table(spark, data_dir, dataset)


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    dataset: Dataset,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in `input_dir`, with the dataset's declared schema.

    The directory is created if it does not exist yet.
    """
    filesystem.make_directory(spark, input_dir)
    reader = spark.readStream.schema(dataset.stored_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _replace_nan_with_null(reader.parquet(input_dir), dataset)


def _replace_nan_with_null(df: DataFrame, dataset: Dataset) -> DataFrame:
    double_cols = [name for name, dtype in dataset.columns.items() if dtype == DOUBLE]
    return (
        df.withColumns({name: nan_to_null(name) for name in double_cols})
        if double_cols
        else df
    )
