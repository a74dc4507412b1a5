"""Per-file schema inspection for Parquet tables. A plain scan infers the schema from one file."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from marketmill.sources import filesystem
from marketmill.workspace import run_concurrently, create_local_dataframe

# Kinds of schema mismatch, in descending order of severity.
MISSING_COLUMN, EXTRA_COLUMN, WRONG_TYPE = FAULT_KINDS = (
    "missing_column",
    "extra_column",
    "wrong_type",
)


class SchemaMismatch(NamedTuple):
    kind: str
    column_name: str
    declared_type: str | None
    found_type: str | None


class SchemaGroup(NamedTuple):
    """Files of the table at `path` that share a schema. `columns` maps names to Spark types."""

    path: str
    files: list[str]
    columns: dict[str, str]

    def faults(self, declared_columns: Mapping[str, str]) -> Iterator[SchemaMismatch]:
        """Yield schema mismatches. Column names must match exactly; their order is ignored."""
        for name in sorted({*declared_columns, *self.columns}):
            expected = declared_columns.get(name)
            actual = self.columns.get(name)
            if not actual:
                yield SchemaMismatch(MISSING_COLUMN, name, expected, actual)
            elif expected != actual:
                yield SchemaMismatch(
                    WRONG_TYPE if expected else EXTRA_COLUMN, name, expected, actual
                )

    def read(self, spark: SparkSession) -> DataFrame:
        return _read_with_base_path(spark, self.path, self.files)


def group_files_by_schema(spark: SparkSession, path: str) -> list[SchemaGroup]:
    """Group a table's files, including empty ones, by schema. Executors read only the footers."""

    @arrow_udf("string")
    def schema_key(uris: pa.Array) -> pa.Array:
        def fingerprint_footer(uri: str) -> str:
            try:
                fs, file_path = FileSystem.from_uri(uri)
                footer = pq.read_metadata(file_path, filesystem=fs)
            except (OSError, pa.ArrowException):
                # A file that PyArrow cannot open gets its own group; Spark may still read it.
                return uri
            schema_text = f"{list(footer.schema)} {footer.metadata}"
            return hashlib.sha256(schema_text.encode()).hexdigest()

        return pa.array(map(fingerprint_footer, uris.to_pylist()), pa.string())

    def build_group(uris: list[str]) -> SchemaGroup:
        files = sorted(map(unquote, uris))
        return SchemaGroup(
            path, files, dict(_read_with_base_path(spark, path, files[:1]).dtypes)
        )

    file_uris = spark.read.schema("unread string").parquet(path).inputFiles()
    if len(file_uris) < 2:
        return [build_group([uri]) for uri in file_uris]
    keys_df = create_local_dataframe(spark, zip(file_uris), "uri string").select(
        schema_key("uri"), "uri"
    )
    uris_by_schema = defaultdict(list)
    for key, uri in keys_df.collect():
        uris_by_schema[key].append(uri)
    return run_concurrently(spark, build_group, uris_by_schema.values())


def _read_with_base_path(spark: SparkSession, path: str, files: list[str]) -> DataFrame:
    """Read `files` with the table directory as `basePath` to preserve partition columns."""
    options = {"basePath": path} if filesystem.is_directory(spark, path) else {}
    return spark.read.options(**options).parquet(*files)
