"""Cohort retention and RFM scoring, aggregated across each shopper's accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    col,
    collect_set,
    count,
    explode,
    lit,
    to_date,
    unix_date,
    when,
)

from marketmill.datasets import PURCHASED_AT
from marketmill.functions.numbers import cents, from_cents
from marketmill.functions.times import month_start, calendar_months_between
from marketmill.marketplace import CUSTOMER_UNIQUE_ID, Marketplace
from marketmill.operators.ordering import chunked_window
from marketmill.workspace import materialize

MAX_SCORE = 5
# Maps each score column to its source measure. Higher is better for all three.
_SCORED_MEASURES = {
    "recency_score": "last_day",
    "frequency_score": "order_count",
    "spend_score": "cents",
}


def shopper_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly shopper retention for cohorts defined by first purchase month."""
    purchases = Marketplace(spark, data_dir).shopper_purchases()
    # The set is bounded to one entry per calendar month, regardless of purchase volume.
    shoppers = purchases.groupBy(CUSTOMER_UNIQUE_ID).agg(
        collect_set(month_start(PURCHASED_AT)).alias("months")
    )
    cohort_window = Window.partitionBy("cohort_month")
    return (
        shoppers.select(array_min("months").alias("cohort_month"), explode("months"))
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "col").alias("months_since"),
        )
        .agg(count("*").alias("active_shoppers"))
        .withColumn("cohort_size", F.max("active_shoppers").over(cohort_window))
        .withColumn("retention", col("active_shoppers") / col("cohort_size"))
    )


def shopper_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each shopper quintile scores (1 to 5) for recency, frequency and spend.

    Scores depend on the fraction of shoppers with a strictly lower value, so ties score the same.
    Only the twelve score thresholds are computed, which avoids joining back a full ranking.
    """
    marketplace = Marketplace(spark, data_dir)
    priced_items = marketplace.items().filter(col("price") >= 0)
    order_spend = priced_items.groupBy("order_id").agg(
        F.sum(cents("price")).alias("cents")
    )
    shoppers = materialize(
        order_spend.join(marketplace.shopper_purchases(), "order_id")
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            F.max(unix_date(to_date(PURCHASED_AT))).alias("last_day"),
            count("*").alias("order_count"),
            F.sum("cents").alias("cents"),
        )
    )
    thresholds = {
        row.measure: row for row in _compute_score_thresholds(shoppers).collect()
    }
    latest_day = int(thresholds["last_day"].highest) if thresholds else None
    return shoppers.select(
        CUSTOMER_UNIQUE_ID,
        (lit(latest_day) - col("last_day")).alias("recency_days"),
        "order_count",
        from_cents("cents").alias("spend"),
        *(
            _score(measure, thresholds.get(measure)).alias(score_col)
            for score_col, measure in _SCORED_MEASURES.items()
        ),
    )


def _compute_score_thresholds(shoppers: DataFrame) -> DataFrame:
    """Return one row per measure with its maximum and the lower bound of each score above 1."""
    values = shoppers.unpivot([], list(_SCORED_MEASURES.values()), "measure", "value")
    window = chunked_window(
        values.groupBy("measure", "value").count(), ["measure"], ["value"]
    )
    counts = window.sums(col("count"))
    count_below = counts.running - col("count")
    ranked = window.select(
        "measure", "value", count_below.alias("worse"), counts.total.alias("all")
    )
    thresholds = (
        F.min(when(col("worse") * MAX_SCORE >= col("all") * quintile, col("value")))
        for quintile in range(1, MAX_SCORE)
    )
    return ranked.groupBy("measure").agg(
        F.max("value").alias("highest"),
        array_compact(array(*thresholds)).alias("steps"),
    )


def _score(measure: str, summary: Row | None) -> Column:
    thresholds = summary.steps if summary else []
    return sum(
        ((col(measure) >= threshold).cast("int") for threshold in thresholds), lit(1)
    )
