"""Item-to-item product recommendations based on co-purchases.

Two products are associated when several customers bought both. Pairs are counted exactly over
full purchase histories, without generating every pair for a heavy buyer. A product's score for a
customer is its overall popularity plus its strongest association with any product they bought.

The top-k products are found exactly, without scoring every customer-product pair. Each product
has a ranked list of associated products, and one global list ranks all products by popularity.
A customer's lists are scanned only as deep as needed to find enough unpurchased products.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from marketmill.datasets import PURCHASED_AT
from marketmill.functions.numbers import is_finite
from marketmill.marketplace import CUSTOMER_UNIQUE_ID, Marketplace
from marketmill.models.holdout import DEFAULT_CUTOFF, is_before
from marketmill.operators.cooccurrence import find_frequent_pairs
from marketmill.operators.dedup import keep_top
from marketmill.operators.joins import lookup_join
from marketmill.operators.ordering import chunked_window
from marketmill.workspace import materialize

# A pair bought by only one customer is treated as noise.
MIN_COMMON_BUYERS = 2
# Smoothing term added to a product's total, to shrink the associations of rarely bought products.
PRIOR_ASSOCIATIONS = 30

_CANDIDATES_PER_TASK = 1_000_000
# Candidates are salted across several tasks for customers who bought more products than this.
_PRODUCTS_PER_SALT_BUCKET = 1_000
_CUSTOMER_PRODUCT_KEY = [CUSTOMER_UNIQUE_ID, "product_id"]
_POPULAR_LIST_ID = 0


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF, places: int = 10
) -> DataFrame:
    """Rank the top unpurchased products for each customer with a purchase before the cutoff."""
    marketplace = Marketplace(spark, data_dir)
    purchases = marketplace.shopper_purchases().filter(is_before(PURCHASED_AT, cutoff))
    items = marketplace.items().filter(col("product_id").isNotNull())
    return recommend(lookup_join(items, purchases, "order_id"), places)


def recommend(purchases: DataFrame, places: int) -> DataFrame:
    """Return the top `places` recommendations per customer from customer-product rows."""
    purchased = materialize(purchases.select(*_CUSTOMER_PRODUCT_KEY).distinct())
    window = chunked_window(
        _build_scored_lists(purchased), ["list"], [desc("score"), "product_id"]
    )
    entries = window.select(
        "list", "product_id", "score", window.row_number().alias("rank")
    )
    entries = materialize(entries.withColumn("page", _page_number(col("rank"), places)))

    # In the worst case, every product the customer already bought ranks at the top of a list.
    depths = purchased.groupBy(CUSTOMER_UNIQUE_ID).agg(
        (count("*") + places).alias("depth")
    )
    history = materialize(lookup_join(purchased, depths, CUSTOMER_UNIQUE_ID))
    # Mark purchased products with an infinite score to filter them out without an extra shuffle.
    excluded = history.withColumn("score", lit(math.inf))
    candidates = (
        _generate_candidates(history, depths, entries, places)
        .drop("list")
        .unionByName(excluded)
    )
    scores = _aggregate_max_scores(
        candidates, expected_offers=purchased.count() * 2 * places
    )
    scores = scores.filter(is_finite(col("score")))
    top_k = keep_top(
        scores, [CUSTOMER_UNIQUE_ID], [desc("score"), asc("product_id")], places
    )
    return top_k.select(CUSTOMER_UNIQUE_ID, "place", "product_id")


def _build_scored_lists(purchased: DataFrame) -> DataFrame:
    """Build the association lists and the popularity list as (list, product_id, score) rows."""
    share = count("*") / purchased.count()
    popularity = purchased.groupBy("product_id").agg(share.alias("score"))

    pairs = find_frequent_pairs(purchased.toDF("basket", "item"), MIN_COMMON_BUYERS)
    directed_pairs = array(
        _list_entry("item_a", "item_b"), _list_entry("item_b", "item_a")
    )
    pair_counts = materialize(
        pairs.select(inline(directed_pairs), col("baskets").alias("owners"))
    )

    totals = pair_counts.groupBy("list").agg(F.sum("owners").alias("total"))
    association = (col("owners") - 1) / (col("total") + PRIOR_ASSOCIATIONS)
    scored_pairs = lookup_join(
        lookup_join(pair_counts, totals, "list"), popularity, "product_id"
    ).select("list", "product_id", (col("score") + association).alias("score"))
    return scored_pairs.unionByName(
        popularity.withColumn("list", lit(_POPULAR_LIST_ID))
    )


def _generate_candidates(
    history: DataFrame, depths: DataFrame, entries: DataFrame, places: int
) -> DataFrame:
    """Return candidates covering the top `places` unpurchased products of each customer's lists."""
    customer_lists = history.select(CUSTOMER_UNIQUE_ID, _list_id("product_id"), "depth")

    def limit_depth(df: DataFrame) -> DataFrame:
        within_depth = df.filter(col("rank") <= col("depth"))
        return within_depth.select(*customer_lists.columns, "product_id", "score")

    first_pages = entries.filter(col("page") == 0)
    # Broadcast this small page: every customer needs it, so a key join would skew to one task.
    bestsellers = broadcast(first_pages.filter(col("list") == _POPULAR_LIST_ID))
    candidates = limit_depth(
        lookup_join(customer_lists, first_pages, "list")
    ).unionByName(limit_depth(depths.crossJoin(bestsellers)))

    last_page = _page_number(col("depth"), places)
    purchased = lookup_join(
        candidates.filter(last_page > 0), history, _CUSTOMER_PRODUCT_KEY, "left_semi"
    )
    lists_to_extend = (
        purchased.groupBy(*customer_lists.columns).count().filter(col("count") > places)
    )
    extra_pages = lists_to_extend.withColumn(
        "page", explode(sequence(lit(1), last_page))
    )
    return candidates.unionByName(
        limit_depth(lookup_join(extra_pages, entries, ["list", "page"]))
    )


def _aggregate_max_scores(candidates: DataFrame, expected_offers: int) -> DataFrame:
    """Return the maximum score per customer and product.

    Each input row fans out into many candidates, which partial aggregation would hold in one task.
    They are therefore repartitioned first, with a partition count scaled to their expected number.
    """
    min_partitions = int(
        candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(
        min_partitions, math.ceil(expected_offers / _CANDIDATES_PER_TASK)
    )
    salt = pmod(xxhash64("product_id"), ceil(col("depth") / _PRODUCTS_PER_SALT_BUCKET))
    salted = candidates.withColumn("lane", salt).repartition(
        num_partitions, CUSTOMER_UNIQUE_ID, "lane"
    )
    return (
        salted.groupBy(*_CUSTOMER_PRODUCT_KEY, "lane")
        .agg(F.max("score").alias("score"))
        .drop("lane")
    )


def _page_number(rank: Column, places: int) -> Column:
    """Map a rank to its page. Page 0 has `2 * places` entries; each later page doubles the depth."""
    return ceil(log2(ceil(rank / (2 * places))))


def _list_id(product_col: str) -> Column:
    """Hash a product id to a numeric list id, which is much cheaper to shuffle and sort."""
    return xxhash64(product_col).alias("list")


def _list_entry(source_col: str, target_col: str) -> Column:
    return struct(_list_id(source_col), col(target_col).alias("product_id"))
