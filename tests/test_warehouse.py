from __future__ import annotations

import uuid

import pytest
from marketmill.datasets import ORDER_ITEMS, SELLERS
from marketmill.plans.enforced_load import warehouse_enforce_constraints
from marketmill.quality.warehouse import (
    check_columns,
    check_foreign_keys,
    check_primary_keys,
)
from marketmill.reports.stored import reports_from_warehouse
from marketmill.star.order_fact import fact_orders
from marketmill.star.schema import DIM_SELLERS, FACT_ORDER_ITEMS
from tests.helpers import collect_as_set


@pytest.mark.parametrize(
    "options", [None, {"numPartitions": "4"}], ids=["catalog", "database"]
)
def test_warehouse_reports_are_sorted_and_do_not_require_raw_tables(
    spark, shop_dir, options
):
    target = {"schema": "loaded_earlier", "options": options}
    reports_from_warehouse(spark, shop_dir, **target)
    rows = reports_from_warehouse(spark, None, **target).collect()
    assert [tuple(value for value in row if value is not None) for row in rows] == [
        ("delivery_by_seller", "s1", 3),
        ("orders_by_state", "RJ", 2, 2),
        ("orders_by_state", "SP", 1, 1),
        ("sales_by_category", 1, 43, 43),
        ("sales_by_category", "fun_things", 3, 30, 10),
    ]


def test_item_payment_and_review_joins_do_not_fan_out(spark, shop_dir):
    assert collect_as_set(
        fact_orders(spark, shop_dir).drop("customer_id", "order_status")
    ) == {
        ("o1", 20220101, 20220105, 4, 2, 55, 2, 55, 3, 1, 5),
        ("o2", 20220207, 20220209, 2, 1, 11, 1, 11, 0, 1, 2),
        ("o3", 20220210, 0, 0, 1, 55, 0, None, None, 0, None),
    }
