"""Exact frequent-pair mining that avoids a quadratic self-join on very large baskets.

Uses prefix filtering from set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006). Baskets are
ranked by size. If two items share at least `s` baskets, the smallest of those is among neither
item's `s - 1` largest. Candidate generation therefore skips each item's largest baskets, which
are checked afterwards. A bulk order with a million products generates no candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from marketmill.operators.dedup import keep_top
from marketmill.operators.joins import lookup_join
from marketmill.workspace import materialize

# A basket with more candidate items than this is self-joined in tiles across several tasks.
TILE_ITEMS = 256
_PAIR_KEY = ["item_a", "item_b"]
_TILE_KEY = ["basket", "tile_a", "tile_b"]


def find_frequent_pairs(
    members: DataFrame, min_baskets: int, tile_size: int = TILE_ITEMS
) -> DataFrame:
    """Return pairs item_a < item_b that share at least `min_baskets`, with their `baskets` count.

    `members` must hold distinct, non-null (`basket`, `item`) rows, and is read more than once.
    """
    members = _filter_pairable_members(members, min_baskets)
    sort_key = struct("size", "basket")
    largest_baskets = keep_top(members, ["item"], [sort_key.desc()], min_baskets - 1)
    skipped_baskets = materialize(
        largest_baskets.groupBy("item").agg(
            sort_array(collect_list(sort_key)).alias("sat_out")
        )
    )
    prefixes = lookup_join(members, skipped_baskets, "item").filter(
        sort_key < col("sat_out")[0]
    )
    candidates = _count_pairs(
        materialize(_filter_multi_item_baskets(prefixes)), tile_size
    )
    pairs = _add_skipped_basket_counts(candidates, skipped_baskets, members)
    return pairs.filter(col("baskets") >= min_baskets)


def find_frequent_edges(members: DataFrame, min_baskets: int) -> DataFrame:
    """Return (item_a, item_b) edges with the same connected components as `find_frequent_pairs`.

    Items with identical basket sets are linked to the smallest of them, and only that representative
    is paired with other items. A repeated bulk order therefore yields a star instead of a clique.
    """
    members = _filter_pairable_members(members, min_baskets)
    fingerprint = struct(*(bit_xor(xxhash64(lit(seed), "basket")) for seed in range(2)))
    items = members.groupBy("item").agg(
        fingerprint.alias("baskets"), count("*").alias("count")
    )
    items = items.filter(col("count") >= min_baskets)
    representatives = items.groupBy("baskets").agg(F.min("item").alias("first"))
    item_mapping = materialize(
        lookup_join(items, representatives, "baskets").select("first", "item")
    )
    deduplicated = lookup_join(
        members, item_mapping.filter("item = first"), "item", "left_semi"
    )
    pairs = find_frequent_pairs(materialize(deduplicated), min_baskets).select(
        *_PAIR_KEY
    )
    return pairs.unionByName(item_mapping.filter("item != first").toDF(*_PAIR_KEY))


def _filter_pairable_members(members: DataFrame, min_baskets: int) -> DataFrame:
    if min_baskets < 2:
        raise ValueError("min_baskets must be at least 2")
    frequent_items = members.groupBy("item").count().filter(col("count") >= min_baskets)
    return materialize(
        _filter_multi_item_baskets(
            lookup_join(members, frequent_items, "item", "left_semi")
        )
    )


def _filter_multi_item_baskets(members: DataFrame) -> DataFrame:
    """Keep rows from baskets with at least two items, and add the basket's `size`."""
    sizes = (
        members.groupBy("basket").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    return lookup_join(members.select("basket", "item"), sizes, "basket")


def _count_pairs(members: DataFrame, tile_size: int) -> DataFrame:
    num_tiles = ceil(col("size") / tile_size)
    all_tiles = explode(sequence(lit(0), num_tiles - 1))
    item_tile = pmod(xxhash64("item"), num_tiles)
    left = members.select("basket", item_tile, all_tiles, "item").toDF(
        *_TILE_KEY, "item_a"
    )
    right = members.select("basket", all_tiles, item_tile, "item").toDF(
        *_TILE_KEY, "item_b"
    )
    # Repartition explicitly: the input is far smaller than the output, so Spark would use one task.
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        side.repartition(num_partitions, *_TILE_KEY) for side in (left, right)
    )
    pairs = (
        left.hint("merge").join(right, _TILE_KEY).filter(col("item_a") < col("item_b"))
    )
    return pairs.groupBy(*_PAIR_KEY).agg(count("*").alias("baskets"))


def _add_skipped_basket_counts(
    candidates: DataFrame, skipped_baskets: DataFrame, members: DataFrame
) -> DataFrame:
    """Add the shared baskets skipped by prefix filtering to each candidate pair's count.

    Only the item whose prefix ends first is needed: it skipped every uncounted shared basket.
    """
    for item_col in _PAIR_KEY:
        renames = {"item": item_col, "sat_out": f"{item_col}_sat_out"}
        candidates = lookup_join(
            candidates, skipped_baskets.withColumnsRenamed(renames), item_col
        )
    skipped_a = col("item_a_sat_out")
    skipped_b = col("item_b_sat_out")
    a_skips_first = skipped_a[0] <= skipped_b[0]
    probes = candidates.select(
        *_PAIR_KEY,
        "baskets",
        when(a_skips_first, col("item_b")).otherwise(col("item_a")).alias("item"),
        explode(when(a_skips_first, skipped_a).otherwise(skipped_b)["basket"]).alias(
            "basket"
        ),
    )
    joined = lookup_join(probes, members, ["basket", "item"], "left")
    return joined.groupBy(*_PAIR_KEY).agg(
        (F.max("baskets") + count("size")).alias("baskets")
    )
