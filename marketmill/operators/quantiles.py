"""Exact quantiles that, unlike `percentile`, avoid collecting a group's values in one task."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, try_divide, when

from marketmill.operators.ordering import chunked_window

# Histograms with at most this many distinct values are collected and sorted on the driver.
LOW_CARDINALITY_THRESHOLD = 20_000


def group_distribution(
    df: DataFrame, group_cols: Sequence[str], value_col: str, *partial_sums: Column
) -> GroupedData:
    """Build a grouped cumulative histogram that supports `quantile` as an aggregate.

    Equal values are pre-aggregated into one row with their `frequency` and any `partial_sums`,
    which other aggregates can then sum::

        group_distribution(shipments, ["lane"], "days", F.count_if("is_late").alias("late")).agg(
            quantile("days", 0.5), F.sum("frequency"), F.sum("late")
        )
    """
    histogram = df.groupBy(*group_cols, value_col).agg(
        count("*").alias("frequency"), *partial_sums
    )
    window = chunked_window(histogram, group_cols, [value_col])
    counts = window.sums(when(col(value_col).isNull(), 0).otherwise(col("frequency")))
    ranked = window.select(
        *histogram.columns,
        counts.running.alias("_at_or_below"),
        counts.total.alias("_values"),
    )
    return ranked.groupBy(*group_cols)


def quantile(value_col: str, fraction: float) -> Column:
    """Return the linearly interpolated value at position fraction * (n - 1), ignoring nulls."""
    position = (col("_values") - 1) * fraction

    def value_at(index: Column) -> Column:
        return F.min(when(col("_at_or_below") > index, col(value_col)))

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    weight = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)


def mean(value_col: str) -> Column:
    """Return the frequency-weighted mean of a distribution, ignoring nulls."""
    non_null_count = when(col(value_col).isNotNull(), col("frequency"))
    return try_divide(F.sum(col(value_col) * col("frequency")), F.sum(non_null_count))


def compute_column_medians(
    df: DataFrame,
    columns: Sequence[str],
    collect_limit: int = LOW_CARDINALITY_THRESHOLD,
) -> dict[str, float]:
    """Return the exact median of each column, omitting columns with no values."""
    values = df.unpivot([], list(columns), "column_name", "value").dropna()
    histogram = values.groupBy("column_name", "value").count().take(collect_limit + 1)
    if len(histogram) > collect_limit:
        by_column = group_distribution(values, ["column_name"], "value")
        return dict(by_column.agg(quantile("value", 0.5)).collect())
    return {
        name: _histogram_median(
            sorted(row[1:] for row in histogram if row.column_name == name)
        )
        for name in {row.column_name for row in histogram}
    }


def _histogram_median(histogram: Sequence[tuple[float, int]]) -> float:
    values, counts = zip(*histogram, strict=True)
    cumulative_counts = list(accumulate(counts))
    middle_indices = ((cumulative_counts[-1] - 1) // 2, cumulative_counts[-1] // 2)
    return (
        sum(values[bisect_right(cumulative_counts, index)] for index in middle_indices)
        / 2
    )
