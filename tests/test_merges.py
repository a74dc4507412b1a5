from __future__ import annotations

import pytest

from marketmill.datasets import ORDER_ITEMS, ORDER_UPDATES
from marketmill.marketplace import Marketplace
from marketmill.plans.current_orders import CurrentOrders
from marketmill.plans.monthly_fact import MonthlyFact
from marketmill.plans.order_feed import build_status_history
from marketmill.sources.monthly_table import MonthlyTable
from marketmill.sql_specs import load_sql_spec
from marketmill.workspace import create_local_dataframe
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.helpers import make_raw_df
from tests.small_shop import make_order, update

UPDATED_ORDER = make_order("o1", "c3", "2022-03-01 00:00:00", None)
DELIVERED_ORDER = make_order("lost", "c1", "2022-03-02 00:00:00", "2022-03-04 12:00:00")
BATCHES = [
    [update(2, 5, UPDATED_ORDER), update(2, 5, UPDATED_ORDER)],
    [
        update(
            1, 5, make_order("o1", "same second, lower id", "2022-01-01 00:00:00", None)
        ),
        update(3, 1, make_order("o1", "late and older", "2022-01-01 00:00:00", None)),
        update(4, 9, make_order("o1", None, "yesterday", None)),
        update(5, 2, DELIVERED_ORDER),
    ],
]


@pytest.fixture
def inputs(spark, shop_dir):
    marketplace = Marketplace(spark, shop_dir)
    return (
        marketplace.cleaned(ORDER_ITEMS),
        marketplace.orders(),
        marketplace.payments(),
    )


@pytest.fixture
def fact(spark, inputs, tmp_path):
    table = MonthlyFact(spark, str(tmp_path))
    table.create(*inputs)
    return table


@pytest.mark.parametrize("batch_ids", [(0, 1, 0), (1, 0, 1)])
def test_merge_is_idempotent_and_independent_of_batch_order(
    spark, shop_dir, tmp_path, batch_ids
):
    orders = CurrentOrders(spark, str(tmp_path))
    orders.create(Marketplace(spark, shop_dir).orders())
    for batch_id in batch_ids:
        orders.merge(make_raw_df(spark, ORDER_UPDATES, BATCHES[batch_id]), batch_id)
    assert_same_rows(
        orders.read().select("order_id", "customer_id", "update_id"),
        [("o1", "c3", 2), ("o2", "c2", None), ("o3", "c3", None), ("lost", "c1", 5)],
    )
    assert_same_rows(
        orders.invalid_updates().select("update_id", "broken_rules"),
        [(4, "customer_id:not_null order_purchase_timestamp:not_null")],
    )


def test_interrupted_rewrite_recovers_from_staged_copy(spark, tmp_path, monkeypatch):
    table = MonthlyTable(spark, str(tmp_path / "table"), "id int")
    table.create(
        create_local_dataframe(
            spark, [(1, 1), (2, 2), (3, 3)], "id int, purchase_month int"
        )
    )
    merged_df = table.read().filter("id < 3").selectExpr("id", "2 AS purchase_month")
    with monkeypatch.context() as patch:
        patch.setattr(MonthlyTable, "recover", lambda self: None)
        table.rewrite_months([1, 2], merged_df)
    table.replace_months(
        create_local_dataframe(spark, [(None, 2)], "id int, purchase_month int")
    )
    table.recover()
    assert_same_rows(table.read(), [(1, 2), (2, 2), (3, 3)])


@pytest.mark.usefixtures("many_partitions")
def test_status_history_matches_sql_spec_under_key_skew(spark, awkward_dir):
    history = build_status_history(Marketplace(spark, awkward_dir).raw(ORDER_UPDATES))
    assert_matches_sql(history, awkward_dir, load_sql_spec("order_status_history"))
