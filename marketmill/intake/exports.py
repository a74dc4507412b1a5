"""Read and parse delivered CSV exports.

An export is one delivery of up to nine CSV files. A file consists of the records for one export
and dataset, starting with its header. File sizes are heavily skewed, so work is distributed by
record: each header is joined to its records, and no file is collected into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    format_string,
    isnull,
    min_by,
    struct,
)

from marketmill.cleaning.cleaners import clean
from marketmill.datasets import DATASETS, LINE_NO, Dataset
from marketmill.operators.dedup import keep_first
from marketmill.operators.joins import lookup_join
from marketmill.sources import csv_format
from marketmill.workspace import materialize

EXPORT_KEY = ["export_id"]
FILE_KEY = ["export_id", "dataset"]


def describe_files(
    records: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Return one row per file with its header validation results and `data_records` count."""
    files = (
        _filter_by_datasets(records, datasets)
        .groupBy(*FILE_KEY)
        .agg(
            F.min("record_id").alias("header_id"),
            min_by("record_text", "record_id").alias("header_text"),
            count_if(~csv_format.is_blank("record_text")).alias("filled_records"),
        )
    )
    has_header = ~csv_format.is_blank("header_text")
    files = files.withColumn(
        "data_records", col("filled_records") - has_header.cast("int")
    )
    return csv_format.check_headers(files, datasets).drop(
        "filled_records", "header_text"
    )


def parse_data_records(
    records: DataFrame, files: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Parse data records into cells, skipping files with an invalid header."""
    valid_headers = files.filter(isnull("header_fault")).select(
        *FILE_KEY, "header_id", "positions", "names"
    )
    split_records = csv_format.split_records(_filter_by_datasets(records, datasets))
    data_records = lookup_join(split_records, valid_headers, FILE_KEY).filter(
        col("record_id") != col("header_id")
    )
    return csv_format.bind_cells(data_records, datasets)


class ParsedExports:
    """Export files for the given datasets, parsed in one pass and partitioned by dataset.

    `files` has one row per file, with the `reason` it is unreadable or null if it is readable.
    """

    def __init__(self, records: DataFrame, datasets: Sequence[Dataset] = DATASETS):
        file_metadata = materialize(describe_files(records, datasets))
        parsed = parse_data_records(records, file_metadata, datasets).select(
            "record_id", *FILE_KEY, *csv_format.cell_names(datasets), "is_malformed"
        )
        self._parsed = materialize(parsed, partition_by=["dataset"])
        parse_errors = csv_format.list_parse_errors(self._parsed, datasets)
        parse_errors = parse_errors.select(
            *FILE_KEY, "record_id", "cell_index", "cell_text"
        )
        first_errors = keep_first(
            parse_errors, FILE_KEY, struct("record_id", "cell_index")
        )
        error_location = format_string(" (record %d)", "record_id")
        reason = coalesce(
            "header_fault", concat(csv_format.format_parse_error(), error_location)
        )
        files = file_metadata.join(first_errors, FILE_KEY, "left").select(
            *FILE_KEY, reason.alias("reason")
        )
        self.files = materialize(files)

    def unreadable_files(self) -> DataFrame:
        return self.files.filter(col("reason").isNotNull())

    def readable_rows(self, dataset: Dataset) -> DataFrame:
        """Return the typed rows of the dataset's readable files, with record_id and export_id."""
        unreadable = _filter_by_datasets(self.unreadable_files(), [dataset])
        return lookup_join(
            self._rows(dataset), unreadable, EXPORT_KEY, "left_anti"
        ).select("record_id", *EXPORT_KEY, *dataset.columns)

    def cleaned(self, dataset: Dataset) -> DataFrame:
        """Clean each of the dataset's files independently and return the rows with their export_id.

        Rows from unreadable files are included: it is cheaper to filter out a file's validation
        result than its rows.
        """
        raw = self._rows(dataset).withColumnRenamed("record_id", LINE_NO)
        return clean(
            dataset, raw.select(*EXPORT_KEY, *dataset.stored_columns), EXPORT_KEY
        )

    def _rows(self, dataset: Dataset) -> DataFrame:
        records = _filter_by_datasets(self._parsed, [dataset])
        return records.select(
            "record_id", *EXPORT_KEY, *csv_format.typed_columns(dataset)
        )


def _filter_by_datasets(df: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    return df.filter(col("dataset").isin([dataset.name for dataset in datasets]))
