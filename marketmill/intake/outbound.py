"""Export free text as CSV for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmill.datasets import ORDER_REVIEWS
from marketmill.sources.csv_files import read_csv, write_csv
from marketmill.sources.csv_format import LOSSLESS_DIALECT
from marketmill.sources.tables import read_table
from marketmill.workspace import resolve_output_folder


def csv_export_order_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, writes: int = 1
) -> DataFrame:
    """Export every review record to the CSV folder `order_reviews` and read the output back."""
    folder = f"{resolve_output_folder(spark, output_dir)}/{ORDER_REVIEWS.name}"
    reviews = read_table(spark, data_dir, ORDER_REVIEWS)
    for _ in range(writes):
        write_csv(reviews, folder)
    return read_csv(spark, folder, ORDER_REVIEWS, LOSSLESS_DIALECT)
