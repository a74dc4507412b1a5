"""Test ties, boundaries, gaps and zero totals in analytics jobs.

The input rows are synthetic and the expected results are calculated by hand.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest

from marketmill.analytics import delivery, payments, sales, shoppers
from marketmill.datasets import APPROVED_AT, ESTIMATED_AT, HANDED_OVER_AT
from marketmill.geo.logistics import freight_by_distance
from marketmill.geo.zips import zip_city_names
from marketmill.plans.order_feed import order_status_history
from marketmill.reports.windows import customer_sales
from tests.comparison import assert_same_rows
from tests.helpers import write_tables
from tests.small_shop import SHOP_TABLES, make_order, update

JANUARY, FEBRUARY, MARCH = (date(2022, month, 1) for month in (1, 2, 3))


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the small shop dataset with the given tables overridden."""
    return lambda job, **tables: job(
        spark, write_tables(tmp_path, **(SHOP_TABLES | tables))
    )


def item(
    order_id="o1", price=1.0, product="p1", freight=0.0, seller="s1", due=None
) -> dict:
    values = order_id, 1, product, seller, due, price, freight
    return dict(zip(SHOP_TABLES["order_items"][0], values, strict=True))


def make_order_on_day(
    order_id: str, day: str, delivery_day: str | None = None, customer="c1", **overrides
) -> dict:
    timestamps = (
        date_str and f"{date_str} 00:00:00" for date_str in (day, delivery_day)
    )
    return make_order(order_id, customer, *timestamps) | overrides


def make_payment(
    order_id: str, value: float | None, payment_type=None, installments=None
) -> dict:
    values = order_id, 1, payment_type, installments, value
    return dict(zip(SHOP_TABLES["order_payments"][0], values, strict=True))


def test_monthly_sales_are_compared_only_with_previous_calendar_month(run):
    price_by_day = {
        "2021-12-31": 10.0,
        "2022-01-01": 30.0,
        "2022-03-09": None,
        "2022-04-02": 5.0,
    }
    tables = {
        "orders": [make_order_on_day(day, day) for day in price_by_day],
        "order_items": [item(day, price) for day, price in price_by_day.items()],
    }
    assert_same_rows(
        run(sales.sales_by_month_and_category, **tables),
        [
            ("toys", date(2021, 12, 1), 1, 10.0, None, 10.0),
            ("toys", JANUARY, 1, 30.0, 3.0, 30.0),
            ("toys", MARCH, 1, 0.0, None, 30.0),
            ("toys", date(2022, 4, 1), 1, 5.0, None, 35.0),
        ],
    )


def test_shopper_in_two_states_is_counted_once_in_total(run):
    # Ann spent 55 on a Saturday in SP and 11 in RJ; Bob spent 55 in RJ.
    assert_same_rows(
        run(sales.sales_by_period_and_state)
        .filter("period = '2022-Q1'")
        .drop("period"),
        [
            (False, "SP", 1, 1, 55.0, 55.0),
            (False, "RJ", 2, 2, 66.0, 0.0),
            (True, "all", 3, 2, 121.0, 55.0),
        ],
    )


def test_order_value_is_computed_per_category(run):
    items = [
        item("a", 1.0),
        item("a", 1.0),
        item("b", 4.0),
        item("c", 6.0),
        item("d", 20.0),
    ]
    items += [item("a", 3.0, "p2"), item(None, 9.0), item("e", None)]
    assert_same_rows(
        run(sales.order_value_by_category, order_items=items),
        [("toys", 4, 8.0, 5.0, 1.25), ("unknown", 1, 3.0, 3.0, 1.0)],
    )


def test_revenue_ties_in_cents_are_broken_by_product_id(run):
    items = [
        item(price=1.01, product="p4"),
        item(price=1.005, product="p1"),
        item(price=0.009),
    ]
    products = [
        product | {"product_category_name": "toys"}
        for product in SHOP_TABLES["products"]
    ]
    assert_same_rows(
        run(sales.top_products_per_category, order_items=items, products=products),
        [("toys", 1, "p1", 1, 1.01, 0.5), ("toys", 2, "p4", 1, 1.01, 0.5)],
    )


@pytest.mark.parametrize(
    ("prices", "classes"),
    [
        ([80, 15, 5], "ABC"),
        ([79.99, 15, 5.01], "AAB"),
        ([8e19, 1.5e19, 5e18], "ABC"),
        ([1], "A"),
    ],
)
def test_abc_class_boundaries_are_exactly_80_and_95_percent(run, prices, classes):
    items = [
        item(price=float(price), product=f"p{i}") for i, price in enumerate(prices)
    ]
    rows = run(sales.product_abc_classes, order_items=items).orderBy("place").collect()
    assert "".join(row.abc_class for row in rows) == classes
    assert rows[-1].cumulative_share == 1


def test_cohort_retention_skips_inactive_months_and_merges_shopper_accounts(run):
    purchases = [
        ("2022-01-31", "c1"),
        ("2022-01-01", "c3"),
        ("2022-04-01", "c2"),
        ("2022-04-30", "c1"),
    ]
    orders = [
        make_order_on_day(day, day, customer=customer) for day, customer in purchases
    ]
    assert_same_rows(
        run(shoppers.shopper_cohort_retention, orders=orders),
        [(JANUARY, 0, 2, 2, 1.0), (JANUARY, 3, 1, 2, 0.5)],
    )


def test_tied_shoppers_get_equal_rfm_scores(run):
    prices_by_shopper = {
        "a": [0.1, 0.2],
        "b": [0.295],
        "c": [0.31],
        "d": [0.0],
        "e": [1e20],
    }
    tables = {
        "customers": [
            {"customer_id": name, "customer_unique_id": name}
            for name in prices_by_shopper
        ],
        "orders": [
            make_order_on_day(name, f"2022-01-0{1 + (name == 'e')}", customer=name)
            for name in prices_by_shopper
        ],
        "order_items": [
            item(name, price)
            for name in prices_by_shopper
            for price in prices_by_shopper[name]
        ],
    }
    assert_same_rows(
        run(shoppers.shopper_rfm_scores, **tables),
        [
            ("a", 1, 1, 0.3, 1, 1, 2),
            ("b", 1, 1, 0.3, 1, 1, 2),
            ("c", 1, 1, 0.31, 1, 1, 4),
            ("d", 1, 1, 0.0, 1, 1, 1),
            ("e", 0, 1, 1e20, 5, 1, 5),
        ],
    )


def test_payments_are_reconciled_in_cents(run):
    items = [
        item("a", 1.005, freight=0.285),
        item("b", -1.005),
        item("c", None),
        item("e", 1e20),
    ]
    payment_rows = [
        make_payment("a", 0.65),
        make_payment("a", 0.65),
        make_payment("b", None),
        make_payment("d", 1.0),
        make_payment("e", 1.0),
    ]
    assert_same_rows(
        run(
            payments.payment_reconciliation,
            order_items=items,
            order_payments=payment_rows,
        ),
        [
            ("a", 130, 130, 0, "matched"),
            ("b", -101, 0, 101, "overpaid"),
            ("c", 0, None, None, "no_payments"),
            ("d", None, 100, None, "no_items"),
            ("e", None, 100, None, "underpaid"),
        ],
    )


def test_payment_share_is_null_when_monthly_total_is_zero(run):
    payment_rows = [
        make_payment("o1", 1.0, "boleto", 0),
        make_payment("o1", 2.0, "boleto", 4),
        make_payment("o1", 1.0),
    ]
    assert_same_rows(
        run(
            payments.payment_mix_by_month,
            order_payments=[*payment_rows, make_payment("o2", None)],
        ),
        [
            (JANUARY, "boleto", 2, 1, 3.0, 0.75, 2.5),
            (JANUARY, "not_defined", 1, 1, 1.0, 0.25, None),
            (FEBRUARY, "not_defined", 1, 1, 0.0, None, None),
        ],
    )


def test_percent_of_total_is_null_for_zero_total_and_defined_for_very_large_total(run):
    items = [item("o1", price) for price in (0.1, 0.2, -0.3)] + [
        item("o3", 1e30),
        item("o3", 3e30),
    ]
    assert_same_rows(
        run(customer_sales, order_items=items).select(
            "price", "total_customer_sales", "percent_of_total"
        ),
        [
            (0.1, 0.0, None),
            (0.2, 0.0, None),
            (-0.3, 0.0, None),
            (1e30, 4e30, 25.0),
            (3e30, 4e30, 100.0),
        ],
    )


def test_handover_at_deadline_is_on_time(run):
    handover = {HANDED_OVER_AT: "2022-01-03 00:00:00"}
    orders = [
        make_order_on_day("o1", "2022-01-01", "2022-01-05", **handover),
        make_order_on_day("o2", "2022-01-01", "2022-01-01", **handover),
    ]
    deadlines = [("o1", 3), ("o1", 4), ("o2", 2), ("o2", 9)]
    items = [item(order_id, due=datetime(2022, 1, day)) for order_id, day in deadlines]
    assert_same_rows(
        run(delivery.seller_scorecard, orders=orders, order_items=items),
        [("s1", 4, 2, 4.0, 1, 4.0, 3.5), ("s2", 0, 0, 0.0, 0, None, None)],
    )


def test_trailing_window_counts_days_without_items(run):
    delivery_days = {
        "2022-01-01": "2022-01-11",
        "2022-01-03": "2022-01-05",
        "2022-01-08": "2022-01-14",
    }
    tables = {
        "orders": [
            make_order_on_day(day, day, delivery_days[day]) for day in delivery_days
        ],
        "order_items": [item(day) for day in delivery_days],
    }
    assert_same_rows(
        run(delivery.category_delivery_by_day, **tables).drop(
            "product_category_name", "item_count"
        ),
        [
            (JANUARY, 10.0, 10.0, 10.0),
            (date(2022, 1, 3), 6.0, 6.0, 6.0),
            (date(2022, 1, 8), 6.0, 4.0, 6.0),
        ],
    )


def test_lane_percentiles_are_interpolated_and_delivery_on_estimated_date_is_on_time(
    run,
):
    delivery_days = ("2022-02-21", "2022-03-01", "2022-03-02")
    tables = {
        "orders": [make_order_on_day(day, "2022-02-20", day) for day in delivery_days],
        "order_items": [item(day) for day in delivery_days * 2],
    }
    assert_same_rows(
        run(delivery.delivery_by_lane, **tables), [("SP", "SP", 3, 20 / 3, 9.0, 9.8, 1)]
    )


def test_out_of_order_step_counts_as_reached_but_is_excluded_from_duration(run):
    approval_times = (
        "2022-01-02 00:00:00",
        "2022-01-02 03:00:00",
        "2022-01-01 23:59:59",
        "2022-01-03",
    )
    orders = [
        make_order_on_day(ts, "2022-01-02", **{APPROVED_AT: ts})
        for ts in approval_times
    ]
    assert_same_rows(
        run(delivery.order_step_times, orders=orders).drop("month_start"),
        [
            ("approval", 4, 3, 1, 1.5),
            ("handover", 4, 0, 0, None),
            ("delivery", 4, 0, 0, None),
        ],
    )


def test_order_is_overdue_from_day_after_estimated_date_until_delivered(run):
    orders = [
        make_order_on_day("late", "2022-02-28", "2022-03-03"),
        make_order_on_day("same day", "2022-03-04", "2022-03-04"),
        make_order_on_day(
            "no estimate", "2022-03-01", **{ESTIMATED_AT: None, "order_status": None}
        ),
        make_order_on_day("canceled", "2022-01-01", order_status="canceled"),
    ]
    rows = (
        run(delivery.open_orders_by_day, orders=orders)
        .orderBy("calendar_date")
        .collect()
    )
    assert [row[1:] for row in rows] == [
        (1, 0, 1, 0),
        (1, 0, 2, 0),
        (0, 0, 2, 1),
        (0, 1, 1, 0),
        (1, 1, 1, 0),
    ]


def test_review_score_by_delay_uses_only_first_record_per_review(run):
    assert_same_rows(
        run(delivery.review_score_by_delay),
        [(-55, 1, 5.0, 0.0, 1.0), (-20, 1, 2.0, 1.0, 0.0)],
    )


def test_reverting_to_previous_status_starts_new_history_record(run):
    changes = [
        (1, 1, "approved"),
        (2, 2, "approved"),
        (3, 3, "shipped"),
        (4, 3, "approved"),
        (5, 4, None),
    ]
    feed = [
        update(update_id, day, {"order_id": "a", "order_status": status})
        for update_id, day, status in changes
    ]
    april_1 = datetime(2022, 4, 1)
    april_3 = datetime(2022, 4, 3)
    assert_same_rows(
        run(order_status_history, order_updates=feed[::-1] * 2).drop("order_id"),
        [
            (1, "approved", april_1, april_3, False),
            (2, "shipped", april_3, april_3, False),
            (3, "approved", april_3, None, True),
        ],
    )


def test_distance_bands_start_every_100_kilometres(run):
    # A degree of latitude is 111.19 km, so these customers are 99.96 and 100.08 km away.
    points = [(1, 0.0), (1001, 0.899), (1002, 0.9)]
    tables = {
        "geolocation": [
            dict(zip(SHOP_TABLES["geolocation"][0], (*point, 0.0))) for point in points
        ],
        "sellers": [{"seller_id": "s1", "seller_zip_code_prefix": 1}],
        "order_items": [
            item("o1", 10.0, freight=1.0),
            item("o1", 30.0, freight=3.0),
            item("o2", 0.0, freight=5.0),
        ],
    }
    assert_same_rows(
        run(freight_by_distance, **tables), [(0, 2, 2.0, 0.1), (100, 1, 5.0, None)]
    )


def test_city_name_frequency_ties_are_broken_by_code_point(run):
    cities = ["água  boa", "ÁGUA BOA", "zeta", " Zeta ", "zeta", " ", None]
    points = [
        {"geolocation_zip_code_prefix": 1, "geolocation_city": city} for city in cities
    ]
    assert_same_rows(run(zip_city_names, geolocation=points), [(1, "Zeta", 2, 4, 2)])
