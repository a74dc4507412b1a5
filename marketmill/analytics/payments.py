"""Payment reconciliation and payment type breakdowns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    try_divide,
    when,
)

from marketmill.datasets import PURCHASED_AT
from marketmill.functions.numbers import cents, sum_or_zero, sums
from marketmill.functions.times import month_start
from marketmill.marketplace import Marketplace
from marketmill.operators.joins import lookup_join


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order costs against payments in cents, including orders missing from either side.

    Items and payments are unioned and summed in a single shuffle to avoid join fan-out.
    Amounts that overflow a bigint become null, but `outcome` remains correct.
    """
    marketplace = Marketplace(spark, data_dir)
    item_cents = _cents_or_zero("price") + _cents_or_zero("freight_value")
    items = marketplace.items().select("order_id", item_cents.alias("item_cents"))
    paid_cents = _cents_or_zero("payment_value")
    payments = marketplace.payments().select("order_id", paid_cents.alias("paid_cents"))
    difference = col("paid_cents") - col("item_cents")
    outcome = (
        when(col("item_cents").isNull(), "no_items")
        .when(col("paid_cents").isNull(), "no_payments")
        .when(difference > 0, "overpaid")
        .when(difference < 0, "underpaid")
        .otherwise("matched")
    )
    totals = (
        items.unionByName(payments, allowMissingColumns=True)
        .filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(*sums("item_cents", "paid_cents"))
        .withColumns({"difference_cents": difference, "outcome": outcome})
    )
    amount_cols = ("item_cents", "paid_cents", "difference_cents")
    return totals.withColumns(
        {name: col(name).try_cast("bigint") for name in amount_cols}
    )


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment and order counts, value and installments by month and payment type."""
    marketplace = Marketplace(spark, data_dir)
    payment_mix = (
        lookup_join(marketplace.payments(), marketplace.purchases(), "order_id")
        .groupBy(month_start(PURCHASED_AT).alias("month_start"), "payment_type")
        .agg(
            count("*").alias("payment_count"),
            count_distinct("order_id").alias("order_count"),
            sum_or_zero("payment_value").alias("total_paid"),
            avg("payment_installments").alias("avg_installments"),
        )
    )
    month_total = F.sum("total_paid").over(Window.partitionBy("month_start"))
    *leading_cols, avg_installments = payment_mix.columns
    month_share = try_divide("total_paid", month_total).alias("month_share")
    return payment_mix.select(*leading_cols, month_share, avg_installments)


def _cents_or_zero(amount_col: str) -> Column:
    return coalesce(cents(amount_col), lit(0))
