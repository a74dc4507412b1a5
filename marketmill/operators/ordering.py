"""Window functions over groups too large for one task.

A plain window sends each group to a single task. A chunked window range-partitions on both the
group *and* the order columns, so a large group is split into consecutive chunks. Each chunk is
evaluated independently, with a small amount of state shared across chunk boundaries.

With either kind, define the window columns first and then `select` them::

    window = balanced_window(items, ["shopper"], ["bought_at"])
    spend = window.sums(F.col("price"))
    window.select("shopper", (spend.running / spend.total).alias("share"))
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from marketmill.operators.joins import lookup_join
from marketmill.workspace import materialize, create_local_dataframe

# Up to this many rows, processing a group in one task is faster than chunking it.
HOT_GROUP_ROWS = 100_000

_CHUNK = "_chunk"
_INDEX = "_index"
_GROUP = "_group"
_OWN = "_own"
# monotonically_increasing_id stores the row's index within its partition in the low 33 bits.
_INDEX_MASK = (1 << 33) - 1

Order = Sequence[Column | str]


def has_skewed_group(rows: DataFrame, group: Sequence[str]) -> bool:
    """Return whether any group exceeds both `HOT_GROUP_ROWS` and the average partition size."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_size, total = (
        rows.groupBy(*group).count().agg(F.max("count"), F.sum("count")).first()
    )
    return bool(total) and max_size > max(HOT_GROUP_ROWS, total / num_partitions)


def balanced_window(rows: DataFrame, group: Sequence[str], order: Order) -> PlainWindow:
    """Return a chunked window if any group is skewed, otherwise a plain window.

    Either way, the result is sorted by group and order. The input is read more than once, so it
    should be materialized.
    """
    if has_skewed_group(rows, group):
        return chunked_window(rows, group, order)
    return PlainWindow(rows.repartitionByRange(*group), group, order)


def chunked_window(rows: DataFrame, group: Sequence[str], order: Order) -> PlainWindow:
    """Create a window for large groups, or a global window if `group` is empty.

    The rows are sorted and materialized here, which pins the sampled range boundaries and the
    order of ties.
    """
    metrics = Observation()
    # Exact duplicates tie on the whole key. The source partition id breaks the tie and,
    # unlike a random salt, is deterministic across task retries.
    chunked = materialize(
        rows.withColumn("_source", spark_partition_id())
        .repartitionByRange(*group, *order, "_source")
        .drop("_source")
        .sortWithinPartitions(*group, *order)
        .withColumn(_CHUNK, spark_partition_id())
        .withColumn(_INDEX, monotonically_increasing_id().bitwiseAND(_INDEX_MASK))
        .observe(metrics, F.max(_CHUNK).alias("last_chunk"), count("*").alias("rows"))
    )
    if not metrics.get["last_chunk"]:
        return PlainWindow(chunked.repartition(_CHUNK), [_CHUNK, *group], [_INDEX])
    if group and metrics.get["rows"] <= HOT_GROUP_ROWS:
        return PlainWindow(chunked.repartitionByRange(*group), group, [_CHUNK, _INDEX])
    return ChunkedWindow(chunked, group, metrics.get["last_chunk"] + 1)


class WindowSums(NamedTuple):
    """The running sum through the current row and the total for its group."""

    running: Column
    total: Column


class PlainWindow:
    """Window functions over `Window.partitionBy(*group).orderBy(*order)`."""

    def __init__(self, rows: DataFrame, group: Sequence[str], order: Order):
        self._rows = rows
        self._sort_key = [*group, *order]
        self._in_task = Window.partitionBy(*group)
        self._in_order = self._in_task.orderBy(*order)
        self._ranks: dict[str, Column] = {}

    def sums(self, amount: Column) -> WindowSums:
        """Return the running sum and group total of `amount`, which must not be null."""
        running_frame = self._in_order.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_frame = self._in_order.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return WindowSums(
            F.sum(amount).over(running_frame), F.sum(amount).over(full_frame)
        )

    def row_number(self) -> Column:
        """Return the 1-based row number within the group, as a bigint."""
        return self.sums(lit(1)).running

    def moving_average(self, column: str, rows: int) -> Column:
        """Return the trailing mean over at most `rows` rows, including the current row."""
        return avg(column).over(self._in_order.rowsBetween(1 - rows, Window.currentRow))

    def lag(self, column: str, offset: int = 1) -> Column:
        return F.lag(column, offset).over(self._in_order)

    def lead(self, column: str, offset: int = 1) -> Column:
        return F.lead(column, offset).over(self._in_order)

    def dense_rank_descending(self, column: str) -> Column:
        """Return the descending dense rank of `column` in its group, ignoring the window's order.

        The ranked column and the group keys must not be null.
        """
        self._ranks[f"_rank_{column}"] = dense_rank().over(
            self._in_task.orderBy(desc(column))
        )
        return col(f"_rank_{column}").cast("bigint")

    def select(self, *columns: Column | str) -> DataFrame:
        return _unpack(self._evaluate(self._rows, columns), columns)

    def _evaluate(self, rows: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
        """Evaluate `columns` into the `_selected` struct.

        Ranks need a separate sort. Computing them first makes the final sort a no-op.
        """
        ranked = rows.withColumns(self._ranks) if self._ranks else rows
        selected = ranked.withColumn("_selected", struct(*columns))
        return selected.sortWithinPartitions(*self._sort_key)


class ChunkedWindow(PlainWindow):
    """Window functions over materialized rows that are indexed within consecutive chunks.

    There are at most `spark.sql.shuffle.partitions` chunks. Only a few rows per chunk are
    collected or broadcast, regardless of the number of rows and groups.
    """

    def __init__(self, rows: DataFrame, group: Sequence[str], chunk_count: int):
        super().__init__(rows, [_CHUNK, *group], [_INDEX])
        self._group = list(group)
        self._chunk_count = chunk_count
        self._amounts: dict[str, Column] = {}
        self._ranked_values: list[str] = []
        self._rows_before = self._rows_after = 0

    def sums(self, amount: Column) -> WindowSums:
        name = f"_amount_{len(self._amounts)}"
        self._amounts[name] = amount
        chunk_sums = super().sums(when(col(_OWN), amount))
        return WindowSums(
            coalesce(f"{name}_before", lit(0)) + chunk_sums.running,
            coalesce(f"{name}_total", chunk_sums.total),
        )

    def moving_average(self, column: str, rows: int) -> Column:
        self._rows_before = max(self._rows_before, rows - 1)
        return super().moving_average(column, rows)

    def lag(self, column: str, offset: int = 1) -> Column:
        self._rows_before = max(self._rows_before, offset)
        return super().lag(column, offset)

    def lead(self, column: str, offset: int = 1) -> Column:
        self._rows_after = max(self._rows_after, offset)
        return super().lead(column, offset)

    def dense_rank_descending(self, column: str) -> Column:
        self._ranked_values.append(column)
        return coalesce(f"_rank_across_{column}", super().dense_rank_descending(column))

    def select(self, *columns: Column | str) -> DataFrame:
        rows = self._rows
        for column in self._ranked_values:
            rows = lookup_join(
                rows, self._ranks_across_cuts(column), [*self._group, column], "left"
            )
        rows = self._with_borrowed_rows(rows).repartitionById(self._chunk_count, _CHUNK)
        if self._amounts:
            rows = rows.withColumn(_GROUP, struct(*self._group))
            rows = rows.join(
                broadcast(self._sums_across_cuts()), [_CHUNK, _GROUP], "left"
            )
        return _unpack(self._evaluate(rows, columns).filter(_OWN), columns)

    def _rows_of_cut_groups(self) -> DataFrame:
        """Return the rows of groups that may span a chunk boundary.

        Only the first group after a boundary can span it, so there is one group per boundary.
        """
        rows = self._rows.withColumn(_GROUP, struct(*self._group))
        if not self._group:
            return rows
        boundary_groups = rows.filter((col(_INDEX) == 0) & (col(_CHUNK) > 0)).select(
            _GROUP
        )
        return rows.join(broadcast(boundary_groups), _GROUP, "left_semi")

    def _sums_across_cuts(self) -> DataFrame:
        """Return the sum of preceding chunks and the group total for each chunk of a split group."""
        partials = self._rows_of_cut_groups().groupBy(_GROUP, _CHUNK)
        partials = partials.agg(
            *(F.sum(amount).alias(name) for name, amount in self._amounts.items())
        )
        window = Window.partitionBy(_GROUP).orderBy(_CHUNK)
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return partials.select(
            _GROUP,
            _CHUNK,
            *(
                F.sum(name).over(preceding_frame).alias(f"{name}_before")
                for name in self._amounts
            ),
            *(
                F.sum(name).over(full_frame).alias(f"{name}_total")
                for name in self._amounts
            ),
        )

    def _ranks_across_cuts(self, column: str) -> DataFrame:
        """Rank the distinct values of split groups using a second, much smaller window."""
        values = self._rows_of_cut_groups().select(*self._group, column).distinct()
        window = chunked_window(values, self._group, [desc(column)])
        rank = window.row_number().alias(f"_rank_across_{column}")
        return materialize(window.select(*self._group, column, rank))

    def _with_borrowed_rows(self, rows: DataFrame) -> DataFrame:
        """Replicate rows near a chunk boundary into the chunks whose window frames need them."""
        if self._rows_before == self._rows_after == 0:
            return rows.withColumn(_OWN, lit(True))
        index = col(_INDEX) + col("_shift")
        return (
            rows.join(broadcast(self._loans()), _CHUNK)
            .filter(
                (index >= -self._rows_before)
                & (index < col("_size") + self._rows_after)
            )
            .withColumn(_OWN, col(_CHUNK) == col("_borrower"))
            .withColumns({_CHUNK: col("_borrower"), _INDEX: index})
        )

    def _loans(self) -> DataFrame:
        """Map each chunk to the chunks that need its rows (itself included), with index offsets."""
        counts = dict(self._rows.groupBy(_CHUNK).count().collect())
        sizes = [counts.get(chunk, 0) for chunk in range(self._chunk_count)]
        starts = [0, *accumulate(sizes[:-1])]
        overlaps = []
        for target, (start, size) in enumerate(zip(starts, sizes, strict=True)):
            first_source = max(bisect_right(starts, start - self._rows_before) - 1, 0)
            sources = range(
                first_source, bisect_left(starts, start + size + self._rows_after)
            )
            overlaps += [
                (source, target, starts[source] - start, size) for source in sources
            ]
        schema = f"{_CHUNK} int, _borrower int, _shift bigint, _size bigint"
        return create_local_dataframe(self._rows.sparkSession, overlaps, schema)


def _unpack(df: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    """Flatten `_selected`. Columns requested by name pass through to preserve partitioning info."""
    passthrough = {column for column in columns if isinstance(column, str)}
    names = df.schema["_selected"].dataType.names
    return df.select(
        *(name if name in passthrough else f"_selected.{name}" for name in names)
    )
