"""Skew-tolerant many-to-one join shared by all jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

_ROUTE_COLUMN = "_route"


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup_df` with few rows per key.

    No broadcast hint is used: Spark broadcasts a side under its size threshold and otherwise
    shuffles, with AQE splitting skewed partitions at run time. That optimisation requires the
    join to read two dedicated shuffles, and is lost whenever an adjacent aggregate or join on
    the same key lets Spark eliminate a shuffle. Adding a hash of the key to the join keys keeps
    the shuffles exclusive to this join, so a hot key is always split across many tasks.
    """
    keys = [on] if isinstance(on, str) else list(on)
    for key in keys:
        if df.schema[key].simpleString() != lookup_df.schema[key].simpleString():
            raise TypeError(f"join key {key} must have the same type on both sides")
    key_hash = xxhash64(*keys)
    joined = df.withColumn(_ROUTE_COLUMN, key_hash).join(
        lookup_df.withColumn(_ROUTE_COLUMN, key_hash), [_ROUTE_COLUMN, *keys], how
    )
    return joined.drop(_ROUTE_COLUMN)
