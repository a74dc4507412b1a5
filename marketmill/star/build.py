"""Build the star schema from cleaned datasets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    dayofmonth,
    explode,
    lit,
    month,
    quarter,
    to_date,
    weekday,
    year,
)

from marketmill import datasets
from marketmill.cleaning.enrichment import (
    join_order_columns,
    delivery_days,
    has_order_details,
    monetary_measures,
    sum_installments_by_order,
)
from marketmill.datasets import DELIVERED_AT, PURCHASED_AT, Dataset
from marketmill.functions.times import date_key, is_weekend
from marketmill.operators.joins import lookup_join
from marketmill.star import schema
from marketmill.star.schema import UNDELIVERED_DATE_ID, Table

REQUIRED_DATASETS = (
    datasets.ORDER_ITEMS,
    datasets.CUSTOMERS,
    datasets.PRODUCTS,
    datasets.SELLERS,
    datasets.ORDERS,
)
ZIP_PREFIX = "geolocation_zip_code_prefix"


def build_star(cleaned: Mapping[Dataset, DataFrame]) -> dict[Table, DataFrame]:
    """Build all five tables. The geolocation, translation and payments datasets are optional."""
    missing = [dataset.name for dataset in REQUIRED_DATASETS if dataset not in cleaned]
    if missing:
        raise LookupError(f"missing required datasets: {', '.join(missing)}")
    orders = cleaned[datasets.ORDERS]
    return {
        schema.DIM_DATE: build_dim_date(orders),
        schema.DIM_CUSTOMERS: build_dim_customers(
            cleaned[datasets.CUSTOMERS], cleaned.get(datasets.GEOLOCATION)
        ),
        schema.DIM_PRODUCTS: build_dim_products(
            cleaned[datasets.PRODUCTS], cleaned.get(datasets.CATEGORY_TRANSLATION)
        ),
        schema.DIM_SELLERS: schema.DIM_SELLERS.conform(cleaned[datasets.SELLERS]),
        schema.FACT_ORDER_ITEMS: build_fact(
            cleaned[datasets.ORDER_ITEMS], orders, cleaned.get(datasets.ORDER_PAYMENTS)
        ),
    }


def build_dim_date(orders: DataFrame) -> DataFrame:
    """Return one row per purchase or delivery date, in ascending order. Monday is day 0."""
    exploded_date = explode(array(to_date(PURCHASED_AT), to_date(DELIVERED_AT)))
    dates = orders.select(exploded_date.alias("date")).dropna().distinct()
    date_attributes = {
        "date_id": date_key("date"),
        "year": year("date"),
        "month": month("date"),
        "day": dayofmonth("date"),
        "quarter": quarter("date"),
        "day_of_week": weekday("date"),
        "is_weekend": is_weekend("date"),
    }
    return schema.DIM_DATE.conform(dates.withColumns(date_attributes)).orderBy("date")


def build_zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Return the count and mean coordinates of the cleaned points for each zip prefix."""
    return (
        geolocation.filter(col(ZIP_PREFIX).isNotNull())
        .groupBy(ZIP_PREFIX)
        .agg(
            count("*").alias("point_count"),
            avg("geolocation_lat").alias("geolocation_lat"),
            avg("geolocation_lng").alias("geolocation_lng"),
        )
    )


def build_dim_customers(
    customers: DataFrame, geolocation: DataFrame | None = None
) -> DataFrame:
    """Enrich customers with zip prefix centroids. Coordinates are null without geolocation."""
    if geolocation is None:
        null_coordinates = dict.fromkeys(
            ("geolocation_lat", "geolocation_lng"), lit(None)
        )
        return schema.DIM_CUSTOMERS.conform(customers.withColumns(null_coordinates))
    centroids = build_zip_centroids(geolocation).withColumnRenamed(
        ZIP_PREFIX, "customer_zip_code_prefix"
    )
    return schema.DIM_CUSTOMERS.conform(
        lookup_join(customers, centroids, "customer_zip_code_prefix", "left")
    )


def translate_categories(
    products: DataFrame, translation: DataFrame | None
) -> DataFrame:
    """Add the English category name; without a translation dataset it is `Unknown`."""
    if translation is None:
        return products.withColumn("product_category_name_english", lit("Unknown"))
    return lookup_join(products, translation, "product_category_name", "left")


def build_dim_products(
    products: DataFrame, translation: DataFrame | None = None
) -> DataFrame:
    return schema.DIM_PRODUCTS.conform(translate_categories(products, translation))


def select_order_fact_columns(orders: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the order-level fact columns, plus any `extra_cols` from `orders`."""
    measures = (measure.alias(name) for name, measure in _order_measures().items())
    return orders.select("order_id", "customer_id", *extra_cols, *measures)


def _order_measures() -> dict[str, Column]:
    return {
        "purchase_date_id": date_key(PURCHASED_AT),
        "delivery_date_id": date_key(DELIVERED_AT),
        "delivery_time": delivery_days().cast("int"),
    }


def fill_undelivered_defaults(df: DataFrame) -> DataFrame:
    return df.fillna({"delivery_date_id": UNDELIVERED_DATE_ID, "delivery_time": 0})


def build_fact(
    items: DataFrame,
    orders: DataFrame,
    payments: DataFrame | None = None,
    unpaid_installments: int | None = None,
) -> DataFrame:
    """Build one fact row per item, including items with no matching order.

    Measures already present in `items` are not recomputed. Installments come from `payments`,
    defaulting to `unpaid_installments` for orders with no payments; without a payments dataset,
    every item has one installment. The join to `orders` is skipped if `items` already includes
    the order details.
    """
    derived_cols = monetary_measures()
    order_lookups = []
    if has_order_details(items):
        derived_cols |= _order_measures()
    elif "delivery_time" in items.columns:
        order_lookups.append(select_order_fact_columns(orders).drop("delivery_time"))
    else:
        order_lookups.append(select_order_fact_columns(orders))
    if payments is None:
        derived_cols["payment_installments"] = lit(1)
    elif "payment_installments" not in items.columns:
        order_lookups.append(sum_installments_by_order(payments))
        derived_cols["payment_installments"] = coalesce(
            "payment_installments", lit(unpaid_installments)
        )
    missing_cols = {
        name: expr for name, expr in derived_cols.items() if name not in items.columns
    }
    fact_df = join_order_columns(items, order_lookups).withColumns(missing_cols)
    return schema.FACT_ORDER_ITEMS.conform(fill_undelivered_defaults(fact_df))
