"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from marketmill.sources.tables import table_path
from tests.helpers import ALL_TABLES

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}
# Rounded to two decimals. Floating-point summation order can make a tie round either way.
_TWO_DECIMAL_COLUMNS = {
    "percent_of_total",
    "rolling_avg_3d",
    "rolling_avg_7d",
    "rolling_avg_14d",
    "category_mean",
}
_MAX_ROUNDING_MISMATCH_RATE = 0.001


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view over each raw table."""
    connection = duckdb.connect()
    for dataset in ALL_TABLES:
        path = table_path(data_dir, dataset)
        connection.execute(f"CREATE VIEW shop_{dataset.name} AS SELECT * FROM '{path}'")
    return connection


def fetch_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB query, ignoring row order."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in relation.types
        ]
        assert result_df.dtypes == list(
            zip(relation.columns, expected_types, strict=True)
        )
        assert_same_rows(result_df, relation.fetchall())


def assert_same_rows(result_df: DataFrame, expected: Iterable[Sequence]) -> None:
    actual_rows = sorted(map(tuple, result_df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(expected_rows)
    rounding_mismatches = 0
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        for name, left, right in zip(
            result_df.columns, actual_row, expected_row, strict=True
        ):
            if _is_close(left, right):
                continue
            is_rounding_error = name in _TWO_DECIMAL_COLUMNS and _is_close(
                abs(left - right), 0.01
            )
            assert is_rounding_error, f"{name} differs:\n{actual_row}\n{expected_row}"
            rounding_mismatches += 1
    assert rounding_mismatches <= len(actual_rows) * _MAX_ROUNDING_MISMATCH_RATE


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(row: tuple) -> list:
    """Build a sort key with floats rounded, so floating-point noise does not reorder rows."""
    return [
        (value is None, float(f"{value:.10g}") if isinstance(value, float) else value)
        for value in row
    ]
