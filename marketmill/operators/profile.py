"""Exact column statistics for several tables at once."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, when

from marketmill.operators.unions import union_all
from marketmill.workspace import create_local_dataframe


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table_name and column_name with data_type, row_count, null_count,
    distinct_count, top_count (frequency of the most common value) and max_length (strings only).

    All statistics derive from per-column value counts, computed in a single scan of each table.
    """
    cells = union_all(
        _unpivot_cells(table_index, df)
        for table_index, df in enumerate(tables.values())
    )
    value, frequency = col("value"), col("count")
    profile = (
        cells.groupBy("column_id", value)
        .count()
        .groupBy("column_id")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(value.isNull(), frequency)).alias("null_count"),
            count(value).alias("distinct_count"),
            F.max(when(value.isNotNull(), frequency)).alias("top_count"),
            F.max(length(value)).alias("max_length"),
        )
    )
    column_metadata = create_local_dataframe(
        cells.sparkSession,
        [
            (_column_id(table_index, column_index), table_name, *column)
            for table_index, (table_name, df) in enumerate(tables.items())
            for column_index, column in enumerate(df.dtypes)
        ],
        "column_id string, table_name string, column_name string, data_type string",
    )
    return (
        column_metadata.join(profile, "column_id", "left")
        .drop("column_id")
        .fillna(0, ["row_count", "null_count", "distinct_count", "top_count"])
        .withColumn("max_length", when(col("data_type") == "string", col("max_length")))
    )


def _column_id(table_index: int, column_index: int) -> str:
    """Build a column id, kept short because it is shuffled with every cell."""
    return f"{table_index}_{column_index}"


def _unpivot_cells(table_index: int, df: DataFrame) -> DataFrame:
    # Adding zero normalises -0.0 to 0.0.
    values = (
        col(name) + 0.0 if dtype == "double" else col(name) for name, dtype in df.dtypes
    )
    string_cols = (
        value.cast("string").alias(_column_id(table_index, column_index))
        for column_index, value in enumerate(values)
    )
    return df.select(*string_cols).unpivot([], None, "column_id", "value")
