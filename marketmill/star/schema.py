"""Warehouse table definitions: columns, keys and constraints.

File storage does not enforce the constraints. `marketmill.quality.warehouse` reports violations,
and `marketmill.plans.enforced_load` quarantines the violating rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketmill import datasets
from marketmill.datasets import BIGINT, DOUBLE, PRODUCT_MEASUREMENT_COLUMNS, STRING
from marketmill.operators.rules import Rule, max_length, not_null

INT = "int"
ID_LENGTH, NAME_LENGTH, STATE_LENGTH = 50, 100, 2
# Sentinel delivery_date_id for undelivered items. It has no row in dim_date.
UNDELIVERED_DATE_ID = 0


@dataclass(frozen=True, eq=False)
class Table:
    name: str
    columns: Mapping[str, str]
    primary_key: Sequence[str] = ()
    constraints: Sequence[Rule] = ()
    # Files are sorted by these columns so that min/max statistics enable data skipping.
    sorted_by: Sequence[str] = ()
    # Integer column used to range-partition parallel database reads.
    split_by: str | None = None

    def conform(self, df: DataFrame) -> DataFrame:
        """Select only the declared columns, in order, and cast them to their declared types."""
        return df.select(
            *(col(name).cast(dtype) for name, dtype in self.columns.items())
        )


DIM_DATE = Table(
    "dim_date",
    {
        "date": "date",
        "date_id": INT,
        "year": INT,
        "month": INT,
        "day": INT,
        "quarter": INT,
        "day_of_week": INT,
        "is_weekend": INT,
    },
    ["date_id"],
    not_null(
        "date",
        "date_id",
        "year",
        "month",
        "day",
        "quarter",
        "day_of_week",
        "is_weekend",
    ),
)

DIM_CUSTOMERS = Table(
    "dim_customers",
    {
        **datasets.CUSTOMERS.columns,
        "geolocation_lat": DOUBLE,
        "geolocation_lng": DOUBLE,
    },
    ["customer_id"],
    not_null(*datasets.CUSTOMERS.columns)
    + max_length(ID_LENGTH, "customer_id", "customer_unique_id")
    + max_length(NAME_LENGTH, "customer_city")
    + max_length(STATE_LENGTH, "customer_state"),
    sorted_by=["customer_state"],
    split_by="customer_zip_code_prefix",
)

DIM_PRODUCTS = Table(
    "dim_products",
    {
        "product_id": STRING,
        "product_category_name": STRING,
        "product_name_length": DOUBLE,
        "product_description_length": DOUBLE,
        "product_photos_qty": BIGINT,
        **dict.fromkeys(PRODUCT_MEASUREMENT_COLUMNS, BIGINT),
        "product_category_name_english": STRING,
    },
    ["product_id"],
    not_null("product_id")
    + max_length(ID_LENGTH, "product_id")
    + max_length(NAME_LENGTH, "product_category_name", "product_category_name_english"),
    sorted_by=["product_category_name"],
    split_by="product_length_cm",
)

DIM_SELLERS = Table(
    "dim_sellers",
    datasets.SELLERS.columns,
    ["seller_id"],
    not_null(*datasets.SELLERS.columns)
    + max_length(ID_LENGTH, "seller_id")
    + max_length(NAME_LENGTH, "seller_city")
    + max_length(STATE_LENGTH, "seller_state"),
    sorted_by=["seller_state"],
    split_by="seller_zip_code_prefix",
)

_FACT_ID_COLUMNS = ("order_id", "product_id", "seller_id", "customer_id")
_FACT_MONEY_COLUMNS = ("price", "freight_value", "total_price", "profit_margin")

FACT_ORDER_ITEMS = Table(
    "fact_order_items",
    {
        "order_id": STRING,
        "order_item_id": BIGINT,
        "product_id": STRING,
        "seller_id": STRING,
        "customer_id": STRING,
        "purchase_date_id": INT,
        "delivery_date_id": INT,
        **dict.fromkeys(_FACT_MONEY_COLUMNS, DOUBLE),
        "delivery_time": INT,
        "payment_installments": BIGINT,
    },
    ["order_id", "order_item_id"],
    not_null(
        *_FACT_ID_COLUMNS, "order_item_id", "purchase_date_id", *_FACT_MONEY_COLUMNS
    )
    + max_length(ID_LENGTH, *_FACT_ID_COLUMNS),
    sorted_by=["purchase_date_id", "delivery_date_id"],
    split_by="purchase_date_id",
)
FACT_ORDERS = Table(
    "fact_orders",
    {
        **dict.fromkeys(("order_id", "customer_id", "order_status"), STRING),
        **dict.fromkeys(("purchase_date_id", "delivery_date_id", "delivery_time"), INT),
        "item_count": BIGINT,
        "total_price": DOUBLE,
        "payment_count": BIGINT,
        "payment_value": DOUBLE,
        "payment_installments": BIGINT,
        "review_count": BIGINT,
        "avg_review_score": DOUBLE,
    },
    ["order_id"],
    sorted_by=["purchase_date_id"],
    split_by="purchase_date_id",
)

ERROR_LOG = Table(
    "etl_error_log",
    {"table_name": STRING, "error_message": STRING, "error_time": "timestamp"},
)

DIMENSIONS = (DIM_DATE, DIM_CUSTOMERS, DIM_PRODUCTS, DIM_SELLERS)
STAR_TABLES = (*DIMENSIONS, FACT_ORDER_ITEMS)

# Maps each foreign key in the fact table to the dimension it references.
FOREIGN_KEYS = {
    "product_id": DIM_PRODUCTS,
    "seller_id": DIM_SELLERS,
    "customer_id": DIM_CUSTOMERS,
    "purchase_date_id": DIM_DATE,
    "delivery_date_id": DIM_DATE,
}
