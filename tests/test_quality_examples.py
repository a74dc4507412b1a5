"""Test the quality and ingestion reports against hand-computed results on synthetic data."""

from __future__ import annotations

from datetime import datetime

import pytest

from marketmill.datasets import ORDER_REVIEWS
from marketmill.intake.gate import export_rule_report
from marketmill.intake.inspection import (
    csv_bad_cells,
    csv_header_check,
    csv_read_order_reviews,
)
from marketmill.quality import warehouse
from marketmill.quality.coverage import report_coverage
from marketmill.quality.raw import raw_column_profile
from tests.helpers import collect_as_set, write_tables
from tests.small_shop import SHOP_TABLES

SELLER_HEADER = "seller_id,seller_zip_code_prefix,seller_city,seller_state"
FILES = {
    (1, "sellers"): [f"﻿{SELLER_HEADER}\r", "s1,999,a,SP", "", "s1,1000.0,NA,SP"],
    (2, "sellers"): [
        SELLER_HEADER,
        's1," 12",a,SP',
        "s2,1,a,SP,surplus",
        's3,1,a"b,SP',
        "s4",
    ],
    (3, "sellers"): ["seller_id,seller_id,Seller_City,seller_state", "not, looked, at"],
    (4, "sellers"): [SELLER_HEADER],
    (4, "order_reviews"): [
        ",".join(ORDER_REVIEWS.columns),
        'r1,o1,5,,"so ""good"",\nreally",2022-01-06 00:00:00',
        "r1,o2,1,again,,2022-01-07 00:00:00,",
    ],
}


@pytest.fixture(scope="module")
def flawed_dir(tmp_path_factory) -> str:
    """Sample data plus CSV records and three copies of the first item, one with a null item ID."""
    first_item = SHOP_TABLES["order_items"][0]
    records = [(*file_key, text) for file_key, texts in FILES.items() for text in texts]
    overrides = {
        "order_items": [
            *SHOP_TABLES["order_items"],
            first_item,
            first_item,
            first_item | {"order_item_id": None},
        ],
        "sellers": [SHOP_TABLES["sellers"][0] | {"seller_state": "SP "}],
        "csv_records": [
            {
                "record_id": record_id,
                "export_id": export_id,
                "dataset": dataset,
                "record_text": text,
            }
            for record_id, (export_id, dataset, text) in enumerate(records)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("flawed"), **(SHOP_TABLES | overrides))


def test_report_coverage_lists_exclusions_by_reason(spark, shop_dir):
    assert collect_as_set(report_coverage(spark, shop_dir)) == {
        ("sales_by_category", "included", 4, 73),
        ("sales_by_category", "unmeasured_product", 1, 55),
        ("delivery_by_seller", "included", 3, 66),
        ("delivery_by_seller", "unknown_order", 1, 7),
        ("delivery_by_seller", "undelivered", 1, 55),
        ("orders_by_state", "included", 4, 121),
        ("orders_by_state", "unknown_order", 1, 7),
    }


def test_column_profile(spark, shop_dir):
    profile = collect_as_set(raw_column_profile(spark, shop_dir))
    assert len(profile) == 52
    assert profile >= {
        ("geolocation", "geolocation_city", 4, 0, 2, 3, 9),
        ("customers", "customer_zip_code_prefix", 3, 1, 2, 1, None),
        ("orders", "order_approved_at", 3, 3, 0, 0, None),
    }


def test_foreign_keys(spark, flawed_dir):
    assert collect_as_set(warehouse.warehouse_foreign_key_check(spark, flawed_dir)) == {
        ("product_id", 7, 0, 0, 1, 1),
        ("seller_id", 6, 0, 0, 2, 1),
        ("customer_id", 7, 1, 0, 0, 0),
        ("purchase_date_id", 7, 1, 0, 0, 0),
        ("delivery_date_id", 6, 0, 2, 0, 0),
    }


def test_csv_header_check(spark, flawed_dir):
    assert collect_as_set(csv_header_check(spark, flawed_dir)) == {
        (1, "sellers", 0, 0, True, 2),
        (2, "sellers", 0, 0, True, 4),
        (3, "sellers", 2, 2, False, 1),
        (4, "sellers", 0, 0, True, 0),
        (4, "order_reviews", 0, 0, True, 2),
    }


def test_csv_bad_cells(spark, flawed_dir):
    assert collect_as_set(csv_bad_cells(spark, flawed_dir)) == {
        (5, 2, "sellers", "seller_zip_code_prefix", "wrong_type", " 12"),
        (6, 2, "sellers", "", "malformed", None),
        (7, 2, "sellers", "", "malformed", None),
    }


def test_rule_report_counts_violations_in_readable_files(spark, flawed_dir):
    assert collect_as_set(
        export_rule_report(spark, flawed_dir).filter("violations > 0")
    ) == {
        ("sellers", "seller_id", "unique", 2, 1, 2),
        ("sellers", "seller_zip_code_prefix", "range", 2, 1, 1),
        ("sellers", "seller_city", "not_null", 2, 1, 1),
    }


def test_review_deduplication_keeps_first_record(spark, flawed_dir):
    columns = "record_id", "order_id", "review_comment_message", "review_creation_date"
    reviews = csv_read_order_reviews(spark, flawed_dir)
    assert collect_as_set(reviews, *columns) == {
        (13, "o1", 'so "good",\nreally', datetime(2022, 1, 6))
    }
