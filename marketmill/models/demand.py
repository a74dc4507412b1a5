"""Daily unit demand forecasts per category.

Most categories are too sparse to estimate their own trend or weekly seasonality. Both are
therefore fitted on total marketplace demand, which is allocated by each category's recent share.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    element_at,
    explode,
    lit,
    pmod,
    sequence,
    to_date,
)

from marketmill.datasets import PURCHASED_AT
from marketmill.marketplace import CATEGORY, Marketplace
from marketmill.operators.joins import lookup_join
from marketmill.workspace import materialize

# Half-life of the exponential recency weight, measured back from the last day of the history.
HALF_LIFE_DAYS = 150
# A shorter history gets a flat forecast.
MIN_DAYS_FOR_TREND_AND_SEASONALITY = 28


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    last_day: date = date(2022, 12, 3),
    horizon: int = 28,
) -> DataFrame:
    """Return forecast and actual item counts per category for `horizon` days after `last_day`."""
    marketplace = Marketplace(spark, data_dir)
    day = datediff(to_date(PURCHASED_AT), lit(last_day)).alias("day")
    items = lookup_join(
        marketplace.categorised_items(), marketplace.purchases(), "order_id"
    )
    daily_demand = materialize(
        items.groupBy(CATEGORY, day).agg(count("*").alias("items"))
    )
    history = daily_demand.filter(col("day") <= 0)

    forecast_factors = _forecast_total_demand(history, horizon)
    forecasts = (
        history.groupBy(CATEGORY)
        .agg(F.sum(_recency_weight() * col("items")).alias("weighted_items"))
        .withColumn("day", explode(sequence(lit(1), lit(horizon))))
    )
    forecast = col("weighted_items") * element_at(lit(forecast_factors), col("day"))
    return forecasts.join(daily_demand, [CATEGORY, "day"], "left").select(
        CATEGORY,
        date_add(lit(last_day), "day").alias("forecast_date"),
        coalesce("items", lit(0)).alias("actual_items"),
        forecast.alias("forecast_items"),
    )


def _recency_weight() -> Column:
    return F.pow(2.0, col("day") / HALF_LIFE_DAYS)


def _forecast_total_demand(history: DataFrame, horizon: int) -> list[float]:
    """Forecast total daily demand, normalised by the history's recency-weighted item count.

    The forecast is a weighted least-squares trend times a day-of-week factor. Both are computed
    from seven aggregate rows, one per weekday.
    """
    totals = history.groupBy("day").agg(F.sum("items").alias("items"))
    calendar = totals.select(explode(sequence(F.min("day"), lit(0))).alias("day"))
    day = col("day").cast("double")
    items = coalesce("items", lit(0))
    moments = (
        F.sum(_recency_weight() * term)
        for term in (1, day, day * day, items, day * items)
    )
    weekday_stats = (
        calendar.join(totals, "day", "left")
        .groupBy(pmod("day", lit(7)).alias("weekday"))
        .agg(count("*"), *moments)
        .collect()
    )
    sums = np.array(sorted(weekday_stats), dtype=float).reshape(-1, 7)
    _, day_counts, weight, day_sum, day_sq_sum, item_sum, day_item_sum = sums.T
    if item_sum.sum() == 0:
        return [0.0] * horizon
    if day_counts.sum() < MIN_DAYS_FOR_TREND_AND_SEASONALITY:
        return [float(1 / weight.sum())] * horizon

    level, slope = np.linalg.solve(
        [[weight.sum(), day_sum.sum()], [day_sum.sum(), day_sq_sum.sum()]],
        [1.0, day_item_sum.sum() / item_sum.sum()],
    )
    weekday_means = item_sum / item_sum.sum() / weight
    forecast_days = np.arange(1, horizon + 1)
    weekday_factors = (weekday_means / weekday_means.mean()).take(
        forecast_days, mode="wrap"
    )
    return (np.maximum(level + slope * forecast_days, 0) * weekday_factors).tolist()
