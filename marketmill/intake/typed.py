"""Schema validation and ingestion for datasets that arrive as folders of Parquet files.

Every file's column names and types are checked against the declared schema. One invalid file, even
an empty one, causes the whole dataset to be rejected. Values are not cleaned or validated here.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, count, isnotnull, lit

from marketmill.datasets import DATASETS, STRING, TIMESTAMP, Dataset
from marketmill.functions.times import parse_iso_date
from marketmill.operators.unions import union_all
from marketmill.sources import filesystem
from marketmill.sources.footers import (
    FAULT_KINDS,
    SchemaMismatch,
    SchemaGroup,
    group_files_by_schema,
)
from marketmill.workspace import run_concurrently, create_local_dataframe

ACCEPTED = "accepted"
REJECTIONS_OUTPUT = "rejections"

_STATUS_SCHEMA = "dataset string, status string, bad_columns string, row_count bigint, latest_time string"
_REJECTIONS_SCHEMA = (
    "dataset string, file string, fault string, column_name string, declared_type string, "
    "found_type string"
)


class _ValidationResult(NamedTuple):
    status: tuple
    rejections: list[tuple]


def ingest_typed_files(
    spark: SparkSession, inbox_dir: str, output_dir: str, bare_dates: bool = False
) -> DataFrame:
    """Validate and ingest each non-empty `<inbox_dir>/<dataset>`, returning a status row for each.

    An accepted dataset overwrites `<output_dir>/<dataset>` and reports its `row_count` and
    `latest_time`. A rejected dataset is not written; its `status` is its most severe schema
    mismatch, and `bad_columns` lists all mismatched columns. `<output_dir>/rejections` is
    overwritten with one row per invalid file and column. With `bare_dates`, a timestamp column may
    hold `yyyy-MM-dd` strings, which are read as midnight.
    """

    def ingest_dataset(dataset: Dataset) -> _ValidationResult | None:
        folder = f"{inbox_dir}/{dataset.name}"
        schema_groups = (
            group_files_by_schema(spark, folder)
            if filesystem.exists(spark, folder)
            else []
        )
        mismatches = [
            mismatch
            for group in schema_groups
            for mismatch in _find_schema_faults(spark, group, dataset, bare_dates)
        ]
        if mismatches:
            return _reject(dataset, mismatches)
        return (
            _accept(spark, dataset, schema_groups, output_dir)
            if schema_groups
            else None
        )

    results = list(filter(None, run_concurrently(spark, ingest_dataset, DATASETS)))
    rejections = (row for result in results for row in result.rejections)
    rejections_df = create_local_dataframe(spark, rejections, _REJECTIONS_SCHEMA)
    rejections_df.write.parquet(f"{output_dir}/{REJECTIONS_OUTPUT}", mode="overwrite")
    return create_local_dataframe(
        spark, (result.status for result in results), _STATUS_SCHEMA
    ).select(
        *(
            "dataset",
            lit(bare_dates).alias("bare_dates"),
            "status",
            "bad_columns",
            "row_count",
        ),
        col("latest_time").cast(TIMESTAMP),
    )


def _find_schema_faults(
    spark: SparkSession, schema_group: SchemaGroup, dataset: Dataset, bare_dates: bool
) -> list[tuple[str, SchemaMismatch]]:
    """Return a (file, mismatch) pair for each schema mismatch in each file.

    With `bare_dates`, string columns declared as timestamps are scanned to check that every
    non-null value is a date.
    """
    mismatches = []
    for mismatch in schema_group.faults(dataset.columns):
        files, name = schema_group.files, mismatch.column_name
        if bare_dates and (mismatch.declared_type, mismatch.found_type) == (
            TIMESTAMP,
            STRING,
        ):
            invalid_dates = schema_group.read(spark).filter(
                isnotnull(name) & parse_iso_date(name).isNull()
            )
            files = [
                file
                for (file,) in invalid_dates.select("_metadata.file_path")
                .distinct()
                .collect()
            ]
        mismatches += [(file, mismatch) for file in files]
    return mismatches


def _reject(
    dataset: Dataset, mismatches: list[tuple[str, SchemaMismatch]]
) -> _ValidationResult:
    most_severe_kind = min(
        (mismatch.kind for _, mismatch in mismatches), key=FAULT_KINDS.index
    )
    bad_columns = ",".join(sorted({mismatch.column_name for _, mismatch in mismatches}))
    rejections = [(dataset.name, file, *mismatch) for file, mismatch in mismatches]
    return _ValidationResult(
        (dataset.name, most_severe_kind, bad_columns, None, None), rejections
    )


def _accept(
    spark: SparkSession,
    dataset: Dataset,
    schema_groups: list[SchemaGroup],
    output_dir: str,
) -> _ValidationResult:
    typed_columns = [
        col(name).cast(data_type) for name, data_type in dataset.columns.items()
    ]
    df = union_all(group.read(spark).select(typed_columns) for group in schema_groups)
    timestamps = array(
        *(name for name, data_type in dataset.columns.items() if data_type == TIMESTAMP)
    )
    latest_time = F.max(array_max(timestamps.cast(f"array<{TIMESTAMP}>"))).cast(STRING)
    metrics = Observation()
    df = df.observe(metrics, count("*").alias("rows"), latest_time.alias("latest"))
    df.write.parquet(f"{output_dir}/{dataset.name}", mode="overwrite")
    return _ValidationResult(
        (dataset.name, ACCEPTED, None, metrics.get["rows"], metrics.get["latest"]), []
    )
