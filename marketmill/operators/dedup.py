"""Deduplication and top-k per key. Rows are reduced before the shuffle to avoid skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, min_by, row_number, struct


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, *aggregates: Column
) -> DataFrame:
    """Return the row with the lowest `order_by` per key, plus any `aggregates` over that key."""
    return _deduplicate(df, keys, min_by, order_by, aggregates)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Column | str) -> DataFrame:
    """Return the row with the highest `order_by` per key."""
    return _deduplicate(df, keys, max_by, order_by, ())


def keep_top(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first `k` rows per key, with their 1-based rank in `place`.

    For small `k`, Spark applies the rank limit within each task before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    select_row: Callable[[Column, Column | str], Column],
    order_by: Column | str,
    aggregates: Sequence[Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        select_row(struct(*value_cols), order_by).alias("_kept"), *aggregates
    )
    aggregate_cols = deduplicated.columns[len(keys) + 1 :]
    row_cols = [
        name if name in keys else col("_kept")[name].alias(name) for name in df.columns
    ]
    return deduplicated.select(*row_cols, *aggregate_cols)
