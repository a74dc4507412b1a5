"""Helpers for unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a `label_col` column with each one's name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
