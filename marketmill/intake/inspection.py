"""Jobs that read delivered files or report data quality issues for their senders to fix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, isnull, lit, when

from marketmill.cleaning.cleaners import deduplicate_reviews
from marketmill.datasets import (
    CSV_RECORDS,
    DATASETS,
    LINE_NO,
    ORDER_ITEMS,
    ORDER_REVIEWS,
    ORDER_TIMESTAMP_COLUMNS,
    TIMESTAMP,
    Dataset,
)
from marketmill.intake.exports import (
    EXPORT_KEY,
    FILE_KEY,
    ParsedExports,
    parse_data_records,
    describe_files,
)
from marketmill.sources.csv_files import write_csv
from marketmill.sources.csv_format import list_parse_errors
from marketmill.sources.tables import read_table
from marketmill.workspace import materialize, resolve_output_folder


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift by counting the missing and extra columns in each file's header."""
    files = describe_files(read_table(spark, data_dir, CSV_RECORDS))
    header_ok = isnull("header_fault").alias("header_ok")
    return files.select(
        *FILE_KEY, "missing_count", "extra_count", header_ok, "data_records"
    )


def csv_bad_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List malformed records, cells of the wrong type and order timestamps that would become null.

    Order timestamps are read as strings, so an invalid one does not cause a rejection, but it is
    still worth reporting to the sender.
    """
    records = read_table(spark, data_dir, CSV_RECORDS)
    parsed = parse_data_records(records, materialize(describe_files(records)))
    parse_errors = list_parse_errors(
        parsed, DATASETS, dict.fromkeys(ORDER_TIMESTAMP_COLUMNS, TIMESTAMP)
    )
    column_name = get("names", "cell_index")
    cell_error = when(
        column_name.isin(*ORDER_TIMESTAMP_COLUMNS), "nulled_time"
    ).otherwise("wrong_type")
    return parse_errors.select(
        "record_id",
        *FILE_KEY,
        coalesce(column_name, lit("")).alias("column_name"),
        when(col("is_malformed"), "malformed").otherwise(cell_error).alias("problem"),
        "cell_text",
    )


def csv_read_order_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the typed rows of every readable order item file.

    Unreadable files are listed with their reason in the CSV output `unreadable_order_items`.
    """
    return _read_and_report(spark, data_dir, ORDER_ITEMS, output_dir)


def csv_read_order_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate reviews within each readable file, keeping the first record of each review.

    Unreadable files are listed with their reason in the CSV output `unreadable_order_reviews`.
    """
    reviews = _read_and_report(spark, data_dir, ORDER_REVIEWS, output_dir)
    deduplicated = deduplicate_reviews(
        reviews.withColumnRenamed("record_id", LINE_NO), EXPORT_KEY
    )
    return deduplicated.withColumnRenamed(LINE_NO, "record_id")


def _read_and_report(
    spark: SparkSession, data_dir: str, dataset: Dataset, output_dir: str | None
) -> DataFrame:
    exports = ParsedExports(read_table(spark, data_dir, CSV_RECORDS), [dataset])
    report_path = (
        f"{resolve_output_folder(spark, output_dir)}/unreadable_{dataset.name}"
    )
    write_csv(exports.unreadable_files(), report_path)
    return exports.readable_rows(dataset)
