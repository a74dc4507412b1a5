"""Enrich order items with columns derived from prices, orders and payments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, to_date

from marketmill.datasets import (
    DELIVERED_AT,
    ESTIMATED_AT,
    ORDER_PAYMENTS,
    ORDERS,
    PURCHASED_AT,
)
from marketmill.functions.numbers import sum_or_zero
from marketmill.functions.times import days_between
from marketmill.operators.joins import lookup_join

ENRICHMENT_DATASETS = (ORDERS, ORDER_PAYMENTS)
# Order columns required by the window reports and the fact table.
ORDER_DETAIL_COLUMNS = ("customer_id", PURCHASED_AT, DELIVERED_AT)


def has_order_details(items: DataFrame) -> bool:
    """Return whether `items` already has the order detail columns, so the join can be skipped."""
    return set(ORDER_DETAIL_COLUMNS) <= set(items.columns)


def monetary_measures() -> dict[str, Column]:
    price = col("price")
    freight = col("freight_value")
    return {"total_price": price + freight, "profit_margin": price - freight}


def delivery_days() -> Column:
    """Return fractional days from purchase to delivery."""
    return days_between(PURCHASED_AT, DELIVERED_AT)


def days_late() -> Column:
    """Return calendar days from estimated to actual delivery (negative if early)."""
    return datediff(to_date(DELIVERED_AT), to_date(ESTIMATED_AT))


def sum_installments_by_order(
    payments: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Sum installments across cleaned payments, returning one row per paid order."""
    return (
        payments.filter(col("order_id").isNotNull())
        .groupBy(*within, "order_id")
        .agg(sum_or_zero("payment_installments").alias("payment_installments"))
    )


def join_order_columns(
    items: DataFrame, order_tables: Sequence[DataFrame], within: Sequence[str] = ()
) -> DataFrame:
    """Left-join `items` to tables that have one row per order.

    The order-level tables are joined first so `items`, by far the largest, is shuffled only once.
    """
    if not order_tables:
        return items
    join_keys = [*within, "order_id"]
    order_lookup, *remaining_tables = order_tables
    for table in remaining_tables:
        order_lookup = order_lookup.join(table, join_keys, "full")
    return lookup_join(items, order_lookup, join_keys, "left")


def enrich_order_items(
    items: DataFrame,
    orders: DataFrame | None = None,
    payments: DataFrame | None = None,
    within: Sequence[str] = (),
    order_columns: Sequence[str] = (),
) -> DataFrame:
    """Add total price, profit margin and optional order-level columns to order items.

    Delivery days and installments are derived from the cleaned `orders` and `payments`, if given.
    Any `order_columns` are copied from `orders` unchanged.
    """
    order_tables = []
    if orders is not None:
        delivery_time = delivery_days().alias("delivery_time_days")
        order_tables.append(
            orders.select(*within, "order_id", delivery_time, *order_columns)
        )
    if payments is not None:
        order_tables.append(sum_installments_by_order(payments, within))
    joined_df = join_order_columns(items, order_tables, within)
    measures = (measure.alias(name) for name, measure in monetary_measures().items())
    added_cols = (name for name in joined_df.columns if name not in items.columns)
    return joined_df.select(*items.columns, *measures, *added_cols)
