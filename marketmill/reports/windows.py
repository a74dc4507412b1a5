"""The two window function reports. Both stay parallel under heavy customer or category skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit, try_divide, when

from marketmill.cleaning.enrichment import has_order_details
from marketmill.functions.numbers import two_places
from marketmill.marketplace import (
    CATEGORY,
    CUSTOMER_UNIQUE_ID,
    Marketplace,
    get_delivered_orders,
)
from marketmill.operators.joins import lookup_join
from marketmill.operators.ordering import (
    PlainWindow,
    WindowSums,
    balanced_window,
    chunked_window,
)
from marketmill.sources.csv_files import write_csv
from marketmill.workspace import checkpoint_in_order, materialize, resolve_output_folder

CUSTOMER_SALES_OUTPUT = "window_customer_sales"
CATEGORY_DELIVERY_OUTPUT = "window_category_delivery_time"
# Window frame sizes in rows, not days, despite the `d` suffix on the output column names.
ROLLING_ROWS = (3, 7, 14)


def customer_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each customer's items with cumulative spend, percent of lifetime spend and price rank.

    Also overwrites the `window_customer_sales` CSV output, sorted by customer and shipping deadline.
    """
    marketplace = Marketplace(spark, data_dir)
    report = running_spend(
        marketplace.items(), marketplace.orders(), marketplace.customers()
    )
    return _publish(
        report, f"{resolve_output_folder(spark, output_dir)}/{CUSTOMER_SALES_OUTPUT}"
    )


def category_delivery_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return delivery days per delivered item, with rolling averages and the category mean.

    Also overwrites the `window_category_delivery_time` CSV output, sorted by category and days.
    """
    marketplace = Marketplace(spark, data_dir)
    report = rolling_delivery_days(
        marketplace.items(), marketplace.orders(), marketplace.categories()
    )
    return _publish(
        report, f"{resolve_output_folder(spark, output_dir)}/{CATEGORY_DELIVERY_OUTPUT}"
    )


def running_spend(
    items: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute the `customer_sales` report from cleaned datasets."""
    sort_columns = ["shipping_limit_date", "order_id", "order_item_id", "price"]
    customer_keys = customers.select("customer_id", CUSTOMER_UNIQUE_ID).filter(
        col(CUSTOMER_UNIQUE_ID).isNotNull()
    )
    priced_items = items.filter(col("price").isNotNull())
    if has_order_details(items):
        purchases = lookup_join(priced_items, customer_keys, "customer_id")
    else:
        order_customers = lookup_join(
            orders.select("order_id", "customer_id"), customer_keys, "customer_id"
        )
        purchases = lookup_join(priced_items, order_customers, "order_id")
    purchases = materialize(purchases.select(CUSTOMER_UNIQUE_ID, *sort_columns))

    customer_window = balanced_window(
        purchases, [CUSTOMER_UNIQUE_ID], [asc_nulls_last(name) for name in sort_columns]
    )
    spend = _exact_sums(customer_window, col("price"))
    return customer_window.select(
        CUSTOMER_UNIQUE_ID,
        "order_id",
        "price",
        spend.running.alias("cumulative_sales"),
        spend.total.alias("total_customer_sales"),
        two_places(try_divide(spend.running, spend.total) * 100).alias(
            "percent_of_total"
        ),
        customer_window.dense_rank_descending("price")
        .cast("double")
        .alias("price_rank"),
    )


def rolling_delivery_days(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the `category_delivery_time` report from cleaned datasets."""
    days_column = "delivery_time_days"
    if has_order_details(items):
        delivered_items = get_delivered_orders(items)
    else:
        delivered_items = lookup_join(
            items.select("order_id", "product_id"),
            get_delivered_orders(orders),
            "order_id",
        )
    categories = products.select("product_id", CATEGORY)
    categorized_items = lookup_join(
        delivered_items.select("order_id", "product_id", days_column),
        categories,
        "product_id",
    )

    category_window = chunked_window(
        categorized_items, [CATEGORY], [days_column, "order_id", "product_id"]
    )
    category_mean = (
        category_window.sums(col(days_column)).total
        / category_window.sums(lit(1)).total
    )
    return category_window.select(
        "order_id",
        "product_id",
        CATEGORY,
        days_column,
        *(
            two_places(category_window.moving_average(days_column, frame_size)).alias(
                f"rolling_avg_{frame_size}d"
            )
            for frame_size in ROLLING_ROWS
        ),
        two_places(category_mean).alias("category_mean"),
    )


def _exact_sums(window: PlainWindow, amount: Column) -> WindowSums:
    """Compute running and total sums as decimals, so 0.10, 0.20 and -0.30 sum to exactly zero.

    Only amounts that would overflow the decimal type are summed as doubles.
    """
    decimal_amount = amount.try_cast("decimal(30, 12)")
    decimal_sums = window.sums(coalesce(decimal_amount, lit(0)))
    overflow_sums = window.sums(when(F.abs(amount) < 1e18, 0.0).otherwise(amount))
    return WindowSums(
        *(
            exact.cast("double") + overflow
            for exact, overflow in zip(decimal_sums, overflow_sums, strict=True)
        )
    )


def _publish(df: DataFrame, folder: str) -> DataFrame:
    """Checkpoint `df`, write it as CSV and return it, so the window is computed only once."""
    checkpointed_df = checkpoint_in_order(df)
    write_csv(checkpointed_df, folder)
    return checkpointed_df
