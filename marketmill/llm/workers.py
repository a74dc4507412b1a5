"""Helpers for running NumPy and Arrow code in Spark tasks, on slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from marketmill.shipping import ship_package

# Limits on what a task processes at a time: size (text bytes or list elements) and row count.
MAX_SLICE_SIZE = 2 << 20
MAX_SLICE_ROWS = 2_000


def iter_bounded_slices(values: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of a text or list array, each within `MAX_SLICE_SIZE`.

    A row that exceeds the limit gets its own slice.
    """
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_func(values).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(values):
        limit = (end_offsets[start - 1] if start else 0) + MAX_SLICE_SIZE
        rows_within_limit = (
            int(np.searchsorted(end_offsets, limit, side="right")) - start
        )
        stop = start + min(max(rows_within_limit, 1), MAX_SLICE_ROWS)
        yield slice(start, stop)
        start = stop
        # Workers are reused across tasks, and Arrow's pool would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()


def make_sliced_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to bounded slices of a text or list column."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_bounded_slices(batch):
                yield func(batch[row_slice])

    ship_package(spark)
    return arrow_udf(apply, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Ship this package to the executors and apply `func` with `mapInArrow`."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def flatten_with_offsets(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened list values and each list's offsets into them."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten(), np.concatenate([[0], np.cumsum(lengths)])


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the words in order, with each one's text index."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(parts.flatten(), "")
    text_indices = pc.list_parent_indices(parts).filter(is_word)
    return parts.flatten().filter(is_word).dictionary_encode(), text_indices.to_numpy()
