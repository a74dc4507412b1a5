"""Mergeable HyperLogLog sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    xxhash64,
)

# HyperLogLog with 2**15 registers: at most 32 KB per sketch, and a standard error of 0.6 percent.
_LOG_REGISTERS = 15


def distinct_sketch(column: str) -> Column:
    """Aggregate a non-null column into a sketch, hashing first so empty strings are counted."""
    return hll_sketch_agg(xxhash64(column), _LOG_REGISTERS)


def estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the number of distinct values in a sketch.

    An unmerged sketch gives an estimate that depends on input order.
    Merging it with itself makes the estimate depend only on the set of values.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
