"""Delivery analytics: lead times, order backlog, seller performance and review scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_add,
    explode,
    inline,
    lit,
    sequence,
    struct,
    to_date,
    unix_date,
    when,
)

from marketmill.cleaning.enrichment import join_order_columns, days_late, delivery_days
from marketmill.datasets import (
    APPROVED_AT,
    DELIVERED_AT,
    ESTIMATED_AT,
    HANDED_OVER_AT,
    PURCHASED_AT,
)
from marketmill.functions.numbers import sum_or_zero
from marketmill.functions.times import hours_between, month_start
from marketmill.marketplace import CATEGORY, Marketplace
from marketmill.operators.joins import lookup_join
from marketmill.operators.ordering import PlainWindow
from marketmill.operators.quantiles import group_distribution, mean, quantile
from marketmill.workspace import materialize

TRAILING_DAYS = (3, 7, 14)
# Start and end timestamp columns for each order stage.
ORDER_STAGES = {
    "approval": (PURCHASED_AT, APPROVED_AT),
    "handover": (APPROVED_AT, HANDED_OVER_AT),
    "delivery": (HANDED_OVER_AT, DELIVERED_AT),
}
UNFULFILLED_STATUSES = ("canceled", "unavailable")

_DELIVERY_DAYS_COL = "delivery_time_days"


def category_delivery_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling mean delivery days by category and purchase date (3, 7, 14 calendar days)."""
    marketplace = Marketplace(spark, data_dir)
    daily = (
        lookup_join(
            marketplace.categorised_items(), marketplace.deliveries(), "order_id"
        )
        .groupBy(CATEGORY, to_date(PURCHASED_AT).alias("purchase_date"))
        .agg(
            count("*").alias("item_count"),
            F.sum(_DELIVERY_DAYS_COL).alias("total_days"),
        )
    )
    date_window = Window.partitionBy(CATEGORY).orderBy("day_number")

    def trailing_mean(days: int) -> Column:
        frame = date_window.rangeBetween(1 - days, Window.currentRow)
        average = F.sum("total_days").over(frame) / F.sum("item_count").over(frame)
        return average.alias(f"avg_{days}_days")

    return daily.withColumn("day_number", unix_date("purchase_date")).select(
        CATEGORY, "purchase_date", "item_count", *map(trailing_mean, TRAILING_DAYS)
    )


def delivery_by_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, exact median and p90 delivery days by seller state and customer state.

    A shipment is a distinct (order, seller) pair for a delivered order.
    """
    marketplace = Marketplace(spark, data_dir)
    lane_cols = ["seller_state", "customer_state"]
    shipments = marketplace.items().select("order_id", "seller_id").distinct()
    shipments = lookup_join(shipments, marketplace.sellers(), "seller_id")
    destinations = lookup_join(
        marketplace.deliveries(), marketplace.customers(), "customer_id"
    )
    shipments = lookup_join(shipments, destinations, "order_id").dropna(
        subset=lane_cols
    )
    late_count = count_if(days_late() > 0).alias("late")
    return group_distribution(shipments, lane_cols, _DELIVERY_DAYS_COL, late_count).agg(
        F.sum("frequency").alias("shipment_count"),
        mean(_DELIVERY_DAYS_COL).alias("avg_days"),
        quantile(_DELIVERY_DAYS_COL, 0.5).alias("median_days"),
        quantile(_DELIVERY_DAYS_COL, 0.9).alias("p90_days"),
        F.sum("late").alias("late_count"),
    )


def order_step_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly order funnel: orders reaching each stage, exact median duration, and
    the number of orders whose stage end timestamp precedes its start."""
    stage_structs = (
        struct(
            lit(stage).alias("step"),
            col(end_col).isNotNull().alias("is_reached"),
            hours_between(start_col, end_col).alias("elapsed"),
        )
        for stage, (start_col, end_col) in ORDER_STAGES.items()
    )
    durations = (
        Marketplace(spark, data_dir)
        .purchases()
        .select(
            month_start(PURCHASED_AT).alias("month_start"),
            inline(array(*stage_structs)),
        )
        .withColumn("hours", when(col("elapsed") >= 0, col("elapsed")))
    )
    reached_count = count_if("is_reached").alias("reached")
    reversed_count = count_if(col("elapsed") < 0).alias("reversed")
    return group_distribution(
        durations, ["month_start", "step"], "hours", reached_count, reversed_count
    ).agg(
        F.sum("frequency").alias("order_count"),
        F.sum("reached").alias("reached_count"),
        F.sum("reversed").alias("reversed_count"),
        quantile("hours", 0.5).alias("median_hours"),
    )


def open_orders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue orders for each day from the first purchase to the last.

    Each order emits up to four events, and the backlog is their running sum. This avoids a range
    join between orders and the days they are open.
    """
    placed_date = to_date(PURCHASED_AT)
    delivered_date = to_date(DELIVERED_AT)
    day_after_due = date_add(to_date(ESTIMATED_AT), 1)
    overdue_start = when(day_after_due < placed_date, placed_date).otherwise(
        day_after_due
    )
    becomes_overdue = delivered_date.isNull() | (overdue_start < delivered_date)
    event_dates = {
        "placed_count": placed_date,
        "delivered_count": delivered_date,
        "went_overdue": when(becomes_overdue, overdue_start),
        "delivered_overdue": when(becomes_overdue, delivered_date),
    }
    is_excluded = col("order_status").isin(*UNFULFILLED_STATUSES) | (
        delivery_days() < 0
    )
    orders = (
        Marketplace(spark, data_dir).purchases().filter(~is_excluded.eqNullSafe(True))
    )
    daily = materialize(
        orders.withColumns(event_dates)
        .unpivot([], list(event_dates), "event", "calendar_date")
        .groupBy("calendar_date")
        .agg(*(count_if(col("event") == name).alias(name) for name in event_dates))
    )
    date_range = sequence(F.min("calendar_date"), F.max("calendar_date"))
    date_spine = daily.filter(col("placed_count") > 0).select(
        explode(date_range).alias("calendar_date")
    )
    daily_filled = date_spine.join(daily, "calendar_date", "left").fillna(0)

    # An unpartitioned window is safe here because there is only one row per calendar day.
    date_window = PlainWindow(daily_filled, [], ["calendar_date"])
    backlog_sums = date_window.sums(col("placed_count") - col("delivered_count"))
    overdue_sums = date_window.sums(col("went_overdue") - col("delivered_overdue"))
    return date_window.select(
        "calendar_date",
        "placed_count",
        "delivered_count",
        backlog_sums.running.alias("open_count"),
        overdue_sums.running.alias("overdue_count"),
    )


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by days past the estimated delivery date (negative if early)."""
    marketplace = Marketplace(spark, data_dir)
    reviews = marketplace.scored_reviews(
        (col("review_comment_message") != "").alias("has_message")
    )
    delays = (
        marketplace.orders().select("order_id", days_late().alias("days_late")).dropna()
    )
    return (
        lookup_join(reviews, delays, "order_id")
        .groupBy("days_late")
        .agg(
            count("*").alias("review_count"),
            avg("review_score").alias("avg_score"),
            (count_if(col("review_score") <= 2) / count("*")).alias("low_share"),
            (count_if("has_message") / count("*")).alias("comment_share"),
        )
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per seller with sales, late handovers, delivery days and review scores.

    Items are pre-aggregated by seller and order to avoid double-counting orders.
    """
    marketplace = Marketplace(spark, data_dir)
    shipments = (
        marketplace.items()
        .groupBy("seller_id", "order_id")
        .agg(
            count("*").alias("items"),
            F.sum("total_price").alias("sales"),
            F.min("shipping_limit_date").alias("deadline"),
        )
    )
    timings = marketplace.orders().select(
        "order_id", HANDED_OVER_AT, delivery_days().alias(_DELIVERY_DAYS_COL)
    )
    reviews = (
        marketplace.scored_reviews()
        .groupBy("order_id")
        .agg(F.sum("review_score").alias("stars"), count("*").alias("reviews"))
    )
    metrics = (
        join_order_columns(shipments, [timings, reviews])
        .groupBy("seller_id")
        .agg(
            F.sum("items").alias("item_count"),
            count("order_id").alias("order_count"),
            sum_or_zero("sales").alias("total_sales"),
            count_if(col(HANDED_OVER_AT) > col("deadline")).alias("late_handovers"),
            avg(when(col(_DELIVERY_DAYS_COL) > 0, col(_DELIVERY_DAYS_COL))).alias(
                "avg_delivery_days"
            ),
            (F.sum("stars") / F.sum("reviews")).alias("avg_review_score"),
        )
    )
    scorecard = (
        marketplace.sellers().select("seller_id").join(metrics, "seller_id", "left")
    )
    return scorecard.fillna(
        0, ["item_count", "order_count", "total_sales", "late_handovers"]
    )
