"""Mix sources according to target weights.

Each source is randomly ordered and split into fixed-size blocks. `pfair` assigns one block to each
slot of the mix, so every source always stays less than one block from its target. The module uses
only the DataFrame API, and the schedule is built from ids and sizes alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from marketmill.functions.numbers import is_finite, sums, truncated_quotient
from marketmill.llm import pfair
from marketmill.operators.joins import lookup_join
from marketmill.workspace import materialize

BLOCK_CHARS = 16_384


def compute_balanced_weights(
    docs: DataFrame, size: Column | None = None, block_size: int = BLOCK_CHARS
) -> DataFrame:
    """Compute a `weight` for each `source` that balances the mix without repeating documents.

    Sources up to the average size are used in full, and larger ones are capped at the average.
    """
    n_blocks = ceil(F.sum(_row_size(size)) / block_size)
    block_counts = materialize(docs.groupBy("source").agg(n_blocks.alias("blocks")))
    (avg_blocks,) = block_counts.agg(ceil(avg("blocks"))).first()
    return block_counts.select(
        "source", least("blocks", lit(avg_blocks)).alias("weight")
    )


def schedule_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    block_size: int = BLOCK_CHARS,
    seed: int = 0,
) -> DataFrame:
    """Assign each row of `docs` a position in the mix specified by `weights` (source, weight).

    `size` is the row size, which defaults to the length of `text` and is clamped to at least 1. A
    row belongs to the block in which it starts. These columns are added or replaced:

    - `block`, and the row's `block_offset` within it.
    - The block's `target_weight`, `release`, `deadline` and `slot`. The mix is ordered by slot
      and offset.
    - `selected`: whether the block was scheduled. The mix ends when the next source due is
      exhausted, since the weights can no longer be met without repeating documents.

    Null is a valid source. Rows from sources without a positive weight are not selected, and
    weights for sources without rows are ignored. Rows with the same id, source and size share one
    position and contribute their combined size.
    """
    # Wrap the join key in a struct to make the joins null-safe.
    key = struct("source").alias("key")
    unit = struct(key, "doc_id", _row_size(size).alias("size")).alias("unit")
    keyed_docs = docs.select(unit, struct("*").alias("row"))
    unit_blocks = materialize(
        _split_into_blocks(keyed_docs.groupBy("unit").count(), block_size, seed)
    )
    block_counts = unit_blocks.groupBy("key").agg(
        (F.max("last_block") + 1).alias("blocks")
    )
    target_weights = weights.select(key, col("weight").cast("double"))
    target_weights = target_weights.filter(
        is_finite(col("weight")) & (col("weight") > 0)
    )
    slots = pfair.build_schedule(
        block_counts.join(target_weights.groupBy("key").agg(*sums("weight")), "key")
    )
    assignments = unit_blocks.join(slots, ["key", "block"], "left").withColumn(
        "selected", isnotnull("slot")
    )
    added_columns = (
        "block",
        "block_offset",
        "target_weight",
        "release",
        "deadline",
        "slot",
        "selected",
    )
    input_columns = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_columns
    ]
    return lookup_join(keyed_docs, assignments, "unit").select(
        *input_columns, *added_columns
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, block_size: int = BLOCK_CHARS
) -> DataFrame:
    """Return the rows selected by `schedule_sources`, unchanged and in schedule order."""
    packed = docs.select("doc_id", "source", struct("*").alias("doc"))
    scheduled = schedule_sources(packed, weights, length("doc.text"), block_size)
    return scheduled.filter("selected").orderBy("slot", "block_offset").select("doc.*")


def _row_size(size: Column | None) -> Column:
    return greatest(length("text") if size is None else size, lit(1)).cast("bigint")


def _split_into_blocks(units: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Randomly order each source's units and assign blocks and offsets by cumulative size.

    Prefix sums are computed per hash range, so no task has to hold an entire source.
    """
    range_bits = (
        int(units.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length()
        + 1
    )
    sort_hash = xxhash64(lit(seed), "unit")
    units = materialize(
        units.select(
            "unit",
            "unit.key",
            (col("unit.size") * col("count")).alias("size"),
            shiftright(sort_hash, 64 - range_bits).alias("range"),
        )
    )
    ranges = units.groupBy("key", "range").agg(*sums("size"))
    range_start = _exclusive_prefix_sum(
        Window.partitionBy("key").orderBy("range")
    ).alias("range_start")
    range_window = Window.partitionBy("key", "range").orderBy(sort_hash, "unit")
    start = col("range_start") + _exclusive_prefix_sum(range_window)
    return units.join(
        ranges.select("key", "range", range_start), ["key", "range"]
    ).select(
        "unit",
        "key",
        truncated_quotient(start, lit(block_size)).alias("block"),
        (start % block_size).alias("block_offset"),
        truncated_quotient(start + col("size") - 1, lit(block_size)).alias(
            "last_block"
        ),
    )


def _exclusive_prefix_sum(window: WindowSpec) -> Column:
    return F.sum("size").over(window) - col("size")
