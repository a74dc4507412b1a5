"""Test that approximate aggregates stay within their stated error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from marketmill.analytics import estimates
from marketmill.cleaning.cleaners import PRODUCT_LENGTH_COLUMNS
from marketmill.functions.sketches import estimate_distinct_count, distinct_sketch
from marketmill.reports.standing import report_orders_by_state
from marketmill.sql_specs import load_sql_spec
from tests.comparison import fetch_rows
from tests.helpers import settings, capture_tasks


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_quantile_within_tolerance(
    estimate: float, values: list[float], probability: float
) -> None:
    assert np.mean(np.array(values) <= estimate) >= probability - 0.005
    assert np.mean(np.array(values) >= estimate) >= 0.995 - probability


def test_sketch_is_independent_of_duplicates_and_partitioning(spark):
    distinct_df = spark.range(300_000, numPartitions=1)
    duplicated_df = spark.range(900_000, numPartitions=7).selectExpr("id div 3 AS id")
    estimate = estimate_distinct_count(distinct_sketch("id"))
    assert (
        distinct_df.agg(estimate).first()[0]
        == duplicated_df.agg(estimate).first()[0]
        == approx_count(300_000)
    )


def test_orders_by_state(spark, data_dir):
    exact = fetch_rows(
        data_dir,
        """SELECT customer_state, count(*), count(DISTINCT order_id), count(DISTINCT customer_id)
           FROM shop_order_items JOIN shop_orders USING (order_id)
           JOIN shop_customers USING (customer_id) GROUP BY ALL""",
    )
    rows = estimates.report_orders_by_state_approx(spark, data_dir).collect()
    assert {row[0]: row[1:] for row in rows} == {
        state: (items, approx_count(orders), approx_count(customers))
        for state, items, orders, customers in exact
    }


def test_product_length_medians(spark, data_dir):
    rows = estimates.product_length_medians_approx(spark, data_dir).collect()
    assert [row.column_name for row in rows] == list(PRODUCT_LENGTH_COLUMNS)
    for name, value_count, missing_count, median in rows:
        sql = f"SELECT {name.replace('length', 'lenght')} FROM ({load_sql_spec('measured_products')})"
        lengths = [length for (length,) in fetch_rows(data_dir, sql)]
        values = [length for length in lengths if length is not None]
        assert (value_count, missing_count) == (len(values), lengths.count(None))
        if values:
            assert_quantile_within_tolerance(median, values, 0.5)
        else:
            assert median is None


def test_delivery_percentiles(spark, data_dir):
    sql = (
        "SELECT product_category_name, list(delivery_time_days) FROM ({}) GROUP BY ALL"
    )
    delivery_days = dict(
        fetch_rows(data_dir, sql.format(load_sql_spec("delivered_items")))
    )
    rows = estimates.delivery_percentiles_approx(spark, data_dir).collect()
    assert {row[0]: row.item_count for row in rows} == {
        name: len(delivery_days[name]) for name in delivery_days
    }
    for category, _, *percentiles in rows:
        for estimate, probability in zip(percentiles, (0.5, 0.9, 0.99), strict=True):
            assert_quantile_within_tolerance(
                estimate, delivery_days[category], probability
            )


def test_shopper_reach(spark, data_dir, tmp_path):
    exact = fetch_rows(
        data_dir,
        f"""SELECT product_category_name, period, count(DISTINCT customer_unique_id) FROM (
                SELECT *, unnest([strftime(purchased, '%Y-%m'), strftime(purchased, '%Y'), 'all',
                                  strftime(purchased, '%Y-Q') || quarter(purchased)]) AS period
                FROM shop_order_items JOIN ({load_sql_spec("timed_orders")}) USING (order_id)
                JOIN ({load_sql_spec("measured_products")}) USING (product_id)
                JOIN shop_customers USING (customer_id)
                WHERE purchased IS NOT NULL AND customer_unique_id IS NOT NULL
            ) GROUP BY ALL""",
    )
    rows = estimates.shopper_reach_approx(spark, data_dir, str(tmp_path)).collect()
    assert {row[:2]: row[2] for row in rows} == {
        row[:2]: approx_count(row[2]) for row in exact
    }
    sketches_df = spark.read.parquet(str(tmp_path / "shopper_sketches"))
    assert sorted(estimates.estimate_reach_by_period(sketches_df).collect()) == sorted(
        rows
    )


def test_approx_state_report_shuffles_fewer_bytes_than_exact_report(spark, medium_dir):
    def measure_shuffle_bytes(report) -> int:
        return sum(
            task.bytes_sent
            for task in capture_tasks(spark, report(spark, medium_dir).collect)
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        approx_report_bytes = measure_shuffle_bytes(
            estimates.report_orders_by_state_approx
        )
        assert approx_report_bytes < 0.8 * measure_shuffle_bytes(report_orders_by_state)
