"""Sales over time, by state and by product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    col,
    count,
    desc,
    explode,
    lag,
    lit,
    try_divide,
    when,
    year,
)

from marketmill.datasets import PURCHASED_AT
from marketmill.functions.numbers import cents, from_cents, sum_or_zero, sums
from marketmill.functions.times import is_weekend, month_start, reporting_periods
from marketmill.marketplace import CATEGORY, CUSTOMER_UNIQUE_ID, Marketplace
from marketmill.operators.dedup import keep_top
from marketmill.operators.joins import lookup_join
from marketmill.operators.ordering import chunked_window
from marketmill.operators.quantiles import group_distribution, mean, quantile

# ABC class cutoffs: exclusive upper bounds on the revenue percentage of all higher-ranked products.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def sales_by_month_and_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales per category, with month-over-month ratios and year-to-date totals."""
    marketplace = Marketplace(spark, data_dir)
    monthly = (
        lookup_join(
            marketplace.categorised_items(), marketplace.purchases(), "order_id"
        )
        .groupBy(CATEGORY, month_start(PURCHASED_AT).alias("month_start"))
        .agg(
            count("*").alias("item_count"),
            sum_or_zero("total_price").alias("total_sales"),
        )
    )
    month_window = Window.partitionBy(CATEGORY).orderBy("month_start")
    ytd_window = Window.partitionBy(CATEGORY, year("month_start")).orderBy(
        "month_start"
    )
    is_consecutive = lag("month_start").over(month_window) == add_months(
        "month_start", -1
    )
    previous_sales = when(is_consecutive, lag("total_sales").over(month_window))
    return monthly.withColumn(
        "ratio_to_previous", try_divide("total_sales", previous_sales)
    ).withColumn("year_to_date_sales", F.sum("total_sales").over(ytd_window))


def sales_by_period_and_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, orders and shoppers by period, per state and across all states.

    Rows are pre-aggregated by shopper, state and month before being exploded into the month,
    quarter, year and overall periods.
    """
    marketplace = Marketplace(spark, data_dir)
    customers = marketplace.customers().filter(col("customer_state").isNotNull())
    order_sales = (
        marketplace.items()
        .groupBy("order_id")
        .agg(sum_or_zero("total_price").alias("sales"))
    )
    orders = lookup_join(
        marketplace.purchases().join(order_sales, "order_id"), customers, "customer_id"
    )
    month = month_start(PURCHASED_AT).alias("month")
    monthly = orders.groupBy(CUSTOMER_UNIQUE_ID, "customer_state", month).agg(
        count("*").alias("order_count"),
        F.sum("sales").alias("total_sales"),
        sum_or_zero(when(is_weekend(PURCHASED_AT), col("sales"))).alias(
            "weekend_sales"
        ),
    )

    group_cols = ["period", "all_states", "customer_state"]
    order_count, *sales_sums = sums("order_count", "total_sales", "weekend_sales")
    state = when(col("all_states"), "all").otherwise(col("customer_state"))
    return (
        monthly.withColumn("period", explode(reporting_periods("month")))
        .withColumn("all_states", explode(lit([False, True])))
        .withColumn("customer_state", state)
        .groupBy(*group_cols, CUSTOMER_UNIQUE_ID)
        .agg(order_count, *sales_sums)
        .groupBy(*group_cols)
        .agg(order_count, count(CUSTOMER_UNIQUE_ID).alias("shopper_count"), *sales_sums)
    )


def order_value_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distinct order count and the mean and exact median order value per category."""
    items = Marketplace(spark, data_dir).categorised_items()
    orders = (
        items.dropna(subset=["order_id", "price", "freight_value"])
        .groupBy(CATEGORY, "order_id")
        .agg(F.sum("total_price").alias("value"), count("*").alias("items"))
    )
    return group_distribution(
        orders, [CATEGORY], "value", F.sum("items").alias("items")
    ).agg(
        F.sum("frequency").alias("order_count"),
        mean("value").alias("average_order_value"),
        quantile("value", 0.5).alias("median_order_value"),
        (F.sum("items") / F.sum("frequency")).alias("items_per_order"),
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top `places` products by revenue per category, with their share of its revenue."""
    marketplace = Marketplace(spark, data_dir)
    products = _aggregate_product_revenue(marketplace).join(
        marketplace.categories(), "product_id"
    )
    totals = products.groupBy(CATEGORY).agg(F.sum("cents").alias("category_cents"))
    top_products = keep_top(
        products, [CATEGORY], [desc("cents"), asc("product_id")], places
    )
    return top_products.join(totals, CATEGORY).select(
        CATEGORY,
        "place",
        "product_id",
        "item_count",
        from_cents("cents").alias("revenue"),
        (col("cents").cast("double") / col("category_cents")).alias("category_share"),
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sold products by revenue and assign ABC classes by cumulative revenue share."""
    products = _aggregate_product_revenue(Marketplace(spark, data_dir)).drop(
        "item_count"
    )
    rank_window = chunked_window(products, [], [desc("cents"), "product_id"])
    revenue = rank_window.sums(col("cents"))
    # Compare integers so rounding cannot misclassify a product on a class boundary.
    scaled_prior_revenue = (revenue.running - col("cents")) * 100
    total = revenue.total
    return rank_window.select(
        "product_id",
        from_cents("cents").alias("revenue"),
        rank_window.row_number().alias("place"),
        (revenue.running.cast("double") / total).alias("cumulative_share"),
        when(scaled_prior_revenue < total * CLASS_A_PERCENT, "A")
        .when(scaled_prior_revenue < total * CLASS_B_PERCENT, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def _aggregate_product_revenue(marketplace: Marketplace) -> DataFrame:
    """Aggregate item count and revenue in cents per product, for items priced at 0.01 or more."""
    return (
        marketplace.items()
        .filter(col("product_id").isNotNull() & (col("price") >= 0.01))
        .groupBy("product_id")
        .agg(count("*").alias("item_count"), F.sum(cents("price")).alias("cents"))
    )
