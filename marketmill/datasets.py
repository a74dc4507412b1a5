"""Schemas and validation rules for the raw datasets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from marketmill.operators.rules import Rule, at_least, between, not_null, one_of, unique

STRING = "string"
BIGINT = "bigint"
DOUBLE = "double"
TIMESTAMP = "timestamp_ntz"

# A record's position in its source file. Determines which duplicate of a review is kept.
LINE_NO = "line_no"

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
HANDED_OVER_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_AT = "order_estimated_delivery_date"
ORDER_TIMESTAMP_COLUMNS = (
    PURCHASED_AT,
    APPROVED_AT,
    HANDED_OVER_AT,
    DELIVERED_AT,
    ESTIMATED_AT,
)

PRODUCT_MEASUREMENT_COLUMNS = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
# Two product columns are misspelt at the source.
PRODUCT_COLUMN_RENAMES = {
    "product_name_lenght": "product_name_length",
    "product_description_lenght": "product_description_length",
}

# The payment types the marketplace accepts.
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")
MIN_ZIP_PREFIX = 1000


@dataclass(frozen=True, eq=False)
class Dataset:
    """A raw table definition. Its validation rules use the cleaned column names."""

    name: str
    columns: Mapping[str, str]
    rules: Sequence[Rule] = ()
    corrected_names: Mapping[str, str] = field(default_factory=dict)
    needs_file_order: bool = False

    @property
    def stored_columns(self) -> dict[str, str]:
        """The columns of the stored table, including `line_no` when file order is needed."""
        return (
            {LINE_NO: BIGINT, **self.columns}
            if self.needs_file_order
            else dict(self.columns)
        )

    @property
    def stored_schema(self) -> str:
        return to_schema_ddl(self.stored_columns)

    @property
    def raw_rules(self) -> list[Rule]:
        """The validation rules, mapped to the source column names."""
        source_names = {
            corrected: raw for raw, corrected in self.corrected_names.items()
        }
        return [
            replace(rule, column=source_names.get(rule.column, rule.column))
            for rule in self.rules
        ]


def to_schema_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


CUSTOMERS = Dataset(
    "customers",
    {
        "customer_id": STRING,
        "customer_unique_id": STRING,
        "customer_zip_code_prefix": BIGINT,
        "customer_city": STRING,
        "customer_state": STRING,
    },
    unique("customer_id")
    + not_null("customer_id", "customer_unique_id", "customer_city", "customer_state")
    + at_least(MIN_ZIP_PREFIX, "customer_zip_code_prefix"),
)

GEOLOCATION = Dataset(
    "geolocation",
    {
        "geolocation_zip_code_prefix": BIGINT,
        "geolocation_lat": DOUBLE,
        "geolocation_lng": DOUBLE,
        "geolocation_city": STRING,
        "geolocation_state": STRING,
    },
    not_null(
        "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state"
    )
    + at_least(MIN_ZIP_PREFIX, "geolocation_zip_code_prefix")
    + between(-90, 90, "geolocation_lat")
    + between(-180, 180, "geolocation_lng"),
)

ORDERS = Dataset(
    "orders",
    {
        "order_id": STRING,
        "customer_id": STRING,
        "order_status": STRING,
        **dict.fromkeys(ORDER_TIMESTAMP_COLUMNS, STRING),
    },
    unique("order_id")
    + not_null("order_id", "customer_id", "order_status", PURCHASED_AT, ESTIMATED_AT),
)

ORDER_ITEMS = Dataset(
    "order_items",
    {
        "order_id": STRING,
        "order_item_id": BIGINT,
        "product_id": STRING,
        "seller_id": STRING,
        "shipping_limit_date": TIMESTAMP,
        "price": DOUBLE,
        "freight_value": DOUBLE,
    },
    not_null(
        "order_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    )
    + at_least(1, "order_item_id")
    + at_least(0, "price", "freight_value"),
)

ORDER_PAYMENTS = Dataset(
    "order_payments",
    {
        "order_id": STRING,
        "payment_sequential": BIGINT,
        "payment_type": STRING,
        "payment_installments": BIGINT,
        "payment_value": DOUBLE,
    },
    not_null("order_id", "payment_type", "payment_value")
    + one_of(PAYMENT_TYPES, "payment_type")
    + at_least(1, "payment_sequential", "payment_installments")
    + at_least(0, "payment_value"),
)

ORDER_REVIEWS = Dataset(
    "order_reviews",
    {
        "review_id": STRING,
        "order_id": STRING,
        "review_score": BIGINT,
        "review_comment_title": STRING,
        "review_comment_message": STRING,
        "review_creation_date": TIMESTAMP,
        "review_answer_timestamp": TIMESTAMP,
    },
    unique("review_id")
    + not_null("review_id", "order_id", "review_creation_date")
    + between(1, 5, "review_score"),
    needs_file_order=True,
)

PRODUCTS = Dataset(
    "products",
    {
        "product_id": STRING,
        "product_category_name": STRING,
        **dict.fromkeys(PRODUCT_COLUMN_RENAMES, DOUBLE),
        "product_photos_qty": BIGINT,
        **dict.fromkeys(PRODUCT_MEASUREMENT_COLUMNS, BIGINT),
    },
    unique("product_id")
    + not_null("product_id")
    + at_least(
        0,
        *PRODUCT_COLUMN_RENAMES.values(),
        "product_photos_qty",
        *PRODUCT_MEASUREMENT_COLUMNS,
    ),
    corrected_names=PRODUCT_COLUMN_RENAMES,
)

SELLERS = Dataset(
    "sellers",
    {
        "seller_id": STRING,
        "seller_zip_code_prefix": BIGINT,
        "seller_city": STRING,
        "seller_state": STRING,
    },
    unique("seller_id")
    + not_null("seller_id", "seller_city", "seller_state")
    + at_least(MIN_ZIP_PREFIX, "seller_zip_code_prefix"),
)

CATEGORY_TRANSLATION = Dataset(
    "category_translation",
    {"product_category_name": STRING, "product_category_name_english": STRING},
    unique("product_category_name")
    + not_null("product_category_name", "product_category_name_english"),
)

DATASETS = (
    CUSTOMERS,
    GEOLOCATION,
    ORDERS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    PRODUCTS,
    SELLERS,
    CATEGORY_TRANSLATION,
)

# The order change feed: each row is a full snapshot of the order after a change.
ORDER_UPDATES = Dataset(
    "order_updates",
    {
        "update_id": BIGINT,
        "updated_at": TIMESTAMP,
        "received_at": TIMESTAMP,
        **ORDERS.columns,
    },
    [rule for rule in ORDERS.rules if rule.kind == "not_null"],
)

# CSV files from other storefronts, one row per unparsed record.
CSV_RECORDS = Dataset(
    "csv_records",
    {
        "record_id": BIGINT,
        "export_id": BIGINT,
        "dataset": STRING,
        "record_text": STRING,
    },
)

# Free-text delivery addresses entered by customers.
DELIVERY_ADDRESSES = Dataset(
    "delivery_addresses",
    {
        "address_id": BIGINT,
        "address_zip_code_prefix": BIGINT,
        "address_city": STRING,
        "address_state": STRING,
    },
)

# Responses to the post-purchase survey.
SURVEY_COMMENTS = Dataset(
    "survey_comments",
    {
        "comment_id": BIGINT,
        "order_id": STRING,
        "survey_score": BIGINT,
        "comment_text": STRING,
    },
)
