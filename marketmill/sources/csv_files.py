"""Read and write folders of CSV files.

Quoted cells may contain line breaks, which forces Spark's CSV reader to use one task per file.
This module reads the files as splittable text instead. An initial scan finds each file's header
and detects multiline records. Usually there are none, and lines are parsed without a shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    isnotnull,
    last,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    replace,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import TimestampNTZType

from marketmill.datasets import LINE_NO, Dataset
from marketmill.operators.joins import lookup_join
from marketmill.operators.rules import DatasetRejected
from marketmill.sources import csv_format, filesystem
from marketmill.sources.csv_format import SOURCE_DIALECT, Dialect
from marketmill.workspace import SCRATCH_CODEC, materialize

_NUMBERED = "numbered"


class DatasetMissing(DatasetRejected):
    """Raised when a dataset's input file does not exist."""


def write_csv(df: DataFrame, folder: str, compression: str | None = None) -> int:
    """Overwrite `folder` with UTF-8 CSV files with headers, and return the row count.

    Nulls and empty strings are both written as empty cells; all other values are preserved.
    """
    timestamp_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, TimestampNTZType)
    ]
    # Casting to string emits fractional seconds only when they are nonzero.
    output_columns = (
        col(name).cast("string") if name in timestamp_columns else name
        for name in df.columns
    )
    observation = Observation()
    df.select(*output_columns).observe(
        observation, F.count("*").alias("rows")
    ).write.csv(
        folder,
        mode="overwrite",
        compression=compression,
        header=True,
        escape='"',
        emptyValue="",
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return observation.get["rows"]


def require_file(spark: SparkSession, path: str) -> None:
    if not filesystem.exists(spark, path):
        raise DatasetMissing(f"no file at {path}")


def read_csv(
    spark: SparkSession, path: str, dataset: Dataset, dialect: Dialect = SOURCE_DIALECT
) -> DataFrame:
    """Read a CSV file or folder into the dataset's schema, matching columns by header name.

    Raises `DatasetRejected` for an invalid header, a malformed record or a type mismatch.
    Datasets that need file order get a `line_no` column. It is read from the files if present,
    and is otherwise a sort key of file name and position within the file.
    """
    parsed_df, observation = _parse_csv(spark, path, dataset, dialect)
    materialized_df = materialize(parsed_df)
    _require_no_parse_errors(observation)
    return materialized_df


def convert_csv(
    spark: SparkSession,
    path: str,
    dataset: Dataset,
    folder: str,
    dialect: Dialect = SOURCE_DIALECT,
) -> int:
    """Like `read_csv`, but overwrite the Parquet table in `folder` and return its row count."""
    parsed_df, observation = _parse_csv(spark, path, dataset, dialect)
    parsed_df.write.parquet(folder, mode="overwrite", compression=SCRATCH_CODEC)
    _require_no_parse_errors(observation)
    return observation.get["rows"]


def count_csv_rows(spark: SparkSession, folder: str) -> int | None:
    """Count the rows `write_csv` wrote, or return None if the folder is missing or uncommitted."""
    if not filesystem.is_committed(spark, folder):
        return None
    reader = spark.read.schema("first_cell string")
    return reader.csv(
        folder, header=True, escape='"', multiLine=True, lineSep="\n"
    ).count()


def _parse_csv(
    spark: SparkSession, path: str, dataset: Dataset, dialect: Dialect
) -> tuple[DataFrame, Observation]:
    """Return the typed rows and an Observation that collects parse errors when they are written."""
    require_file(spark, path)
    lines = _read_lines(spark, path)
    file_info = _validate_files(lines, dataset)
    records = (
        lines.drop("file")
        if file_info.are_plain
        else _assemble_data_records(lines.drop("file"))
    )
    records = lookup_join(
        csv_format.split_records(records), file_info.headers, "file_id"
    )
    if file_info.are_plain:
        records = records.filter(col("record_text") != col("header_text"))

    columns = csv_format.typed_columns(file_info.dataset)
    if file_info.dataset.needs_file_order:
        columns.insert(0, struct("file", "offset", "line").alias(LINE_NO))
    observation = Observation()
    counts = F.count("*").alias("rows"), F.count("fault").alias("faults")
    bound_records = csv_format.bind_cells(records, [file_info.dataset], dialect)
    parsed_df = (
        csv_format.with_first_parse_error(bound_records, file_info.dataset, dialect)
        .select(
            *columns, _prefix_with_file(csv_format.format_parse_error()).alias("fault")
        )
        .observe(observation, *counts, F.min("fault").alias("fault"))
    )
    return parsed_df.drop("fault"), observation


def _require_no_parse_errors(observation: Observation) -> None:
    if observation.get["faults"]:
        raise DatasetRejected(
            "{fault} (unreadable records: {faults})".format(**observation.get)
        )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its input split's `offset` and a `line` ID increasing within the split.

    `toggles` flags lines with an odd number of quotes, which open or close a multiline record.
    """
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        _file_id("_metadata.file_path"),
        col("_metadata.file_block_start").alias("offset"),
        spark_partition_id().alias("task"),
        monotonically_increasing_id().alias("line"),
        col("value").alias("record_text"),
        _is_odd(quote_count).alias("toggles"),
    )


class _CsvFileInfo(NamedTuple):
    # One row per file, with its file_id and the header metadata from `check_headers`.
    headers: DataFrame
    # The schema variant found in the files, which may include an explicit `line_no` column.
    dataset: Dataset
    # True if there are no multiline records and no data lines that resemble a header.
    are_plain: bool


def _validate_files(lines: DataFrame, dataset: Dataset) -> _CsvFileInfo:
    """Return file metadata, raising `DatasetRejected` on invalid headers or unbalanced quotes."""
    variants = {dataset.name: dataset}
    variant = lit(dataset.name)
    if dataset.needs_file_order:
        variants[_NUMBERED] = Dataset(_NUMBERED, dataset.stored_columns)
        variant = when(col("header_text").contains(LINE_NO), _NUMBERED).otherwise(
            variant
        )
    file_summaries = _summarize_files(lines, dataset).withColumn("dataset", variant)

    toggle_count = col("toggles")
    has_unbalanced_quotes = _is_odd(toggle_count) | (
        least("openers", "closers") * 2 < toggle_count
    )
    error = coalesce(
        "header_fault", when(has_unbalanced_quotes, "malformed record: unpaired quote")
    )
    observation = Observation()
    headers = materialize(
        csv_format.check_headers(file_summaries, list(variants.values())).observe(
            observation,
            F.min(_prefix_with_file(error)).alias("fault"),
            collect_set("dataset").alias("variants"),
            bool_and((toggle_count == 0) & (col("header_like_lines") == 1)).alias(
                "are_plain"
            ),
        )
    )
    metrics = observation.get
    if metrics["fault"]:
        raise DatasetRejected(metrics["fault"])
    if not metrics["variants"]:
        raise DatasetRejected("no header")
    if len(metrics["variants"]) > 1:
        raise DatasetRejected(f"only some files have {LINE_NO}")
    return _CsvFileInfo(headers, variants[metrics["variants"][0]], metrics["are_plain"])


def _summarize_files(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Find each file's header and count the lines that open or close a multiline record.

    Only lines containing the first or last declared column name keep their text in the grouping
    key, so all other lines are combined by map-side aggregation.
    """
    first_column, *_, last_column = dataset.columns
    text = col("record_text")
    has_odd_quotes = col("toggles")
    header_candidate = when(
        text.contains(first_column) | text.contains(last_column), text
    ).alias("header_like")
    return (
        lines.groupBy("file", "offset", header_candidate)
        .agg(
            F.min("line").alias("line"),
            F.count("*").alias("lines"),
            count_if(has_odd_quotes).alias("toggles"),
            count_if(
                has_odd_quotes & csv_format.may_start_multiline_record("record_text")
            ).alias("openers"),
            count_if(
                has_odd_quotes & csv_format.may_end_multiline_record("record_text")
            ).alias("closers"),
        )
        .groupBy("file", _file_id("file"))
        .agg(
            min_by("header_like", struct("offset", "line")).alias("header_text"),
            F.sum(when(isnotnull("header_like"), col("lines"))).alias(
                "header_like_lines"
            ),
            *(F.sum(name).alias(name) for name in ("toggles", "openers", "closers")),
        )
    )


def _assemble_data_records(lines: DataFrame) -> DataFrame:
    """Reassemble multiline records and drop each file's header.

    A line continues a record if an odd number of preceding lines have `toggles` set. The lines are
    materialized first, because Spark may split the files differently on each scan.
    """
    observation = Observation()
    lines = materialize(lines.observe(observation, F.max("task").alias("last_task")))
    lines = _reassign_boundary_lines(lines).repartitionById(
        observation.get["last_task"] + 1, "task"
    )

    line_window = Window.partitionBy("task", "file_id").orderBy("offset", "line")
    preceding_lines = line_window.rowsBetween(Window.unboundedPreceding, -1)
    position = struct("offset", "line")
    last_toggle_position = last(when(col("toggles"), position), ignorenulls=True).over(
        preceding_lines
    )
    line_metadata = {
        "start": when(
            _is_odd(count_if("toggles").over(preceding_lines)), last_toggle_position
        ).otherwise(position),
        "is_header": (col("offset") == 0) & (row_number().over(line_window) == 1),
    }
    record_window = Window.partitionBy("task", "file_id", "start").orderBy(
        "offset", "line"
    )
    record_frame = record_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    text = array_join(collect_list("record_text").over(record_frame), "\n")
    return (
        lines.withColumns(line_metadata)
        .withColumn("record_text", text)
        .filter((col("start") == position) & ~col("is_header"))
        .select("file_id", "offset", "line", "record_text")
    )


def _reassign_boundary_lines(lines: DataFrame) -> DataFrame:
    """Reassign the lines of a record that spans input splits to the partition where it starts."""
    preceding_splits = (
        Window.partitionBy("file_id")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_toggle_task = last(when(col("toggles") > 0, col("task")), ignorenulls=True)
    opening_task = when(
        _is_odd(F.sum("toggles").over(preceding_splits)),
        last_toggle_task.over(preceding_splits),
    )
    mid_record_splits = (
        lines.groupBy("file_id", "offset", "task")
        .agg(
            count_if("toggles").alias("toggles"),
            F.min(when(col("toggles"), col("line"))).alias("closing_line"),
        )
        .select("file_id", "offset", "closing_line", opening_task.alias("opening_task"))
        .dropna(subset=["opening_task"])
    )
    keeps_partition = col("opening_task").isNull() | (col("line") > col("closing_line"))
    return (
        lookup_join(
            lines, materialize(mid_record_splits), ["file_id", "offset"], "left"
        )
        .withColumn(
            "task", when(keeps_partition, col("task")).otherwise(col("opening_task"))
        )
        .select(*lines.columns)
    )


def _file_id(path_column: str) -> Column:
    return xxhash64(path_column).alias("file_id")


def _prefix_with_file(error: Column) -> Column:
    return concat(col("file"), lit(": "), error)


def _is_odd(count: Column) -> Column:
    return count.bitwiseAND(1) == 1
