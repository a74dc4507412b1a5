"""Market basket analysis of co-purchased products, with no limit on order size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from marketmill.marketplace import Marketplace
from marketmill.operators.components import connected_components
from marketmill.operators.cooccurrence import find_frequent_edges, find_frequent_pairs
from marketmill.operators.joins import lookup_join
from marketmill.workspace import materialize

MIN_SHARED_ORDERS = 3


def products_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = MIN_SHARED_ORDERS
) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` orders, with their lift."""
    basket_items = _get_order_items(spark, data_dir)
    order_count = basket_items.select("basket").distinct().count()
    product_counts = basket_items.groupBy("item").count()
    pairs = find_frequent_pairs(basket_items, min_orders).toDF(
        "product_a", "product_b", "pair_orders"
    )
    for side in ("a", "b"):
        counts = product_counts.toDF(f"product_{side}", f"orders_{side}")
        pairs = lookup_join(pairs, counts, f"product_{side}")
    lift = col("pair_orders") / col("orders_a") / col("orders_b") * order_count
    return pairs.select(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        lift.alias("lift"),
    )


def product_purchase_groups(
    spark: SparkSession, data_dir: str, min_orders: int = MIN_SHARED_ORDERS
) -> DataFrame:
    """Group products by connected component in the co-purchase graph.

    Each group's id is its smallest product id. Products with no edges form singleton groups.
    """
    basket_items = _get_order_items(spark, data_dir)
    components = connected_components(
        find_frequent_edges(basket_items, min_orders), "item_a", "item_b"
    )
    groups = lookup_join(
        components, components.groupBy("component").count(), "component"
    )
    products = basket_items.select(col("item").alias("node")).distinct()
    return products.join(groups, "node", "left").select(
        col("node").alias("product_id"),
        coalesce("component", "node").alias("group_id"),
        coalesce("count", lit(1)).alias("group_size"),
    )


def _get_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    items = Marketplace(spark, data_dir).items().select("order_id", "product_id")
    return materialize(items.toDF("basket", "item").dropna().distinct())
