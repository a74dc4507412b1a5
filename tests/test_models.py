"""Test that models beat a naive baseline on held-out data, avoid data leakage and handle edge cases."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from marketmill.datasets import DELIVERED_AT, PURCHASED_AT
from marketmill.models.categories import product_category_model
from marketmill.models.delivery import delivery_time_model, late_delivery_model
from marketmill.models.demand import category_demand_forecast
from marketmill.models.recommendations import product_recommendations, recommend
from marketmill.sql_specs import load_sql_spec
from marketmill.workspace import run_concurrently, create_local_dataframe
from tests.comparison import fetch_rows
from tests.helpers import read_tables, capture_tasks, write_tables

CUTOFF_DATE = "2022-10-01"
ORDERS_SQL = f"({load_sql_spec('timed_orders')})"
DELIVERIES_SQL = f"(SELECT * FROM {ORDERS_SQL} WHERE delivered > purchased)"
PURCHASES_SQL = f"""
    SELECT customer_unique_id, product_id, min(purchased) < '{CUTOFF_DATE}'
    FROM shop_order_items JOIN {ORDERS_SQL} USING (order_id) JOIN shop_customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL AND product_id IS NOT NULL AND purchased IS NOT NULL
    GROUP BY customer_unique_id, product_id"""


@pytest.fixture
def run_on(spark):
    """Return a function that runs a model on several data directories and collects each result."""

    def run_model(model, *data_dirs: str) -> list[list]:
        return run_concurrently(
            spark, lambda data_dir: model(spark, data_dir).collect(), data_dirs
        )

    return run_model


@pytest.fixture
def altered(awkward_dir, tmp_path):
    """Return a function that copies the edge-case tables, updating the matching rows of one table."""

    def write_modified_tables(table: str, predicate, **overrides) -> str:
        tables = read_tables(awkward_dir)
        matching_rows = list(filter(predicate, tables[table]))
        assert matching_rows
        for row in matching_rows:
            row.update(overrides)
        return write_tables(tmp_path, **tables)

    return write_modified_tables


def area_under_roc(rows) -> float:
    """Compute ROC AUC from rows whose last two fields are a label and a score, ignoring null labels."""
    positives = [row[-1] for row in rows if row[-2] is True]
    negatives = np.sort([row[-1] for row in rows if row[-2] is False])
    negatives_below = (
        negatives.searchsorted(positives, "left")
        + negatives.searchsorted(positives, "right")
    ) / 2
    return negatives_below.mean() / len(negatives)


def predictions(rows) -> dict:
    return {row[0]: row[-1] for row in rows}


def is_purchased_after(cutoff_date: str):
    return lambda order: (order[PURCHASED_AT] or "") > cutoff_date


def test_delivery_time(run_on, altered, small_dir, awkward_dir, empty_dir):
    delayed_dir = altered(
        "orders",
        is_purchased_after(CUTOFF_DATE),
        **{DELIVERED_AT: "2023-06-01 00:00:00"},
    )
    typical, edge_case, perturbed, empty = run_on(
        delivery_time_model, small_dir, awkward_dir, delayed_dir, empty_dir
    )

    baseline_sql = f"SELECT median(delivery_time_days) FROM {DELIVERIES_SQL} WHERE delivered < '{CUTOFF_DATE}'"
    ((median,),) = fetch_rows(small_dir, baseline_sql)
    actual, predicted = np.array([row[1:] for row in typical]).T
    assert np.abs(actual - predicted).mean() <= 0.9 * np.abs(actual - median).mean()

    expected = fetch_rows(
        awkward_dir,
        f"SELECT order_id FROM {DELIVERIES_SQL} WHERE purchased >= '{CUTOFF_DATE}'",
    )
    assert sorted(row[:1] for row in edge_case) == sorted(expected)
    assert all(0 < row.predicted_days < math.inf for row in edge_case)
    perturbed_predictions = predictions(perturbed)
    assert predictions(edge_case) == pytest.approx(
        {row[0]: perturbed_predictions[row[0]] for row in edge_case}
    )
    assert empty == []


def test_late_delivery(run_on, altered, medium_dir, awkward_dir):
    def is_before_cutoff(order: dict) -> bool:
        return (order[PURCHASED_AT] or "") < CUTOFF_DATE

    no_history_dir = altered("orders", is_before_cutoff, **{DELIVERED_AT: None})
    typical, edge_case, untrained = run_on(
        late_delivery_model, medium_dir, awkward_dir, no_history_dir
    )
    assert area_under_roc(typical) >= 0.7
    expected = fetch_rows(
        awkward_dir,
        f"""SELECT order_id, delivered::DATE > estimated::DATE FROM {DELIVERIES_SQL}
            WHERE purchased >= '{CUTOFF_DATE}' AND estimated IS NOT NULL""",
    )
    for rows in (edge_case, untrained):
        assert sorted(row[:2] for row in rows) == sorted(expected)
        assert all(0 <= row.late_probability <= 1 for row in rows)


def test_late_delivery_model_has_no_target_leakage(run_on, altered, awkward_dir):
    delayed_dir = altered(
        "orders",
        is_purchased_after(CUTOFF_DATE),
        **{DELIVERED_AT: "2023-06-01 00:00:00"},
    )
    original, perturbed = map(
        predictions, run_on(late_delivery_model, awkward_dir, delayed_dir)
    )
    assert original and original == pytest.approx(
        {order_id: perturbed[order_id] for order_id in original}
    )


def test_product_categories(run_on, altered, small_dir, awkward_dir, empty_dir):
    def is_held_out(product: dict) -> bool:
        return product["product_id"].endswith(("0", "1", "2"))

    relabelled_dir = altered("products", is_held_out, product_category_name="other")
    data_dirs = small_dir, awkward_dir, relabelled_dir, empty_dir
    typical, edge_case, perturbed, empty = run_on(product_category_model, *data_dirs)

    training_rows = (
        row for row in read_tables(small_dir)["products"] if not is_held_out(row)
    )
    class_counts = Counter(
        filter(None, (row["product_category_name"] for row in training_rows))
    )
    labelled_rows = [row for row in typical if row.known_category]
    accuracy = np.mean(
        [row.known_category == row.predicted_category for row in labelled_rows]
    )
    baseline = np.mean(
        [
            row.known_category == max(class_counts, key=class_counts.get)
            for row in labelled_rows
        ]
    )
    assert accuracy >= baseline + 0.15
    assert {row.predicted_category for row in typical} <= set(class_counts)

    products = read_tables(awkward_dir)["products"]
    expected = (
        row
        for row in products
        if is_held_out(row) or row["product_category_name"] is None
    )
    assert sorted(row.product_id for row in edge_case) == sorted(
        row["product_id"] for row in expected
    )
    assert predictions(perturbed) == predictions(edge_case)
    assert empty == []


def test_demand_forecast(run_on, altered, medium_dir, awkward_dir, empty_dir):
    demand_spike_dir = altered(
        "orders",
        is_purchased_after("2022-12-04"),
        **{PURCHASED_AT: "2022-12-24 12:00:00"},
    )
    data_dirs = medium_dir, awkward_dir, demand_spike_dir, empty_dir
    typical, edge_case, perturbed, empty = run_on(category_demand_forecast, *data_dirs)
    daily_means = dict(
        fetch_rows(
            medium_dir,
            f"""SELECT product_category_name,
                       count(*) / (DATE '2022-12-04' - min(min(purchased::DATE)) OVER ())
                FROM shop_order_items JOIN {ORDERS_SQL} USING (order_id)
                JOIN ({load_sql_spec("measured_products")}) USING (product_id)
                WHERE purchased < '2022-12-04' GROUP BY product_category_name""",
        )
    )
    assert Counter(row[0] for row in typical) == dict.fromkeys(daily_means, 28)
    squared_error = sum((row.actual_items - row.forecast_items) ** 2 for row in typical)
    assert squared_error <= 0.95 * sum(
        (row.actual_items - daily_means[row[0]]) ** 2 for row in typical
    )
    assert all(0 <= row.forecast_items < math.inf for row in edge_case)
    assert {row[:2]: row[-1] for row in perturbed} == pytest.approx(
        {row[:2]: row[-1] for row in edge_case}
    )
    assert empty == []


def get_purchase_histories(data_dir: str) -> tuple[dict, dict]:
    """Return each shopper's products, split by first purchase: before the cutoff, and on or after it."""
    before_cutoff = defaultdict(set)
    after_cutoff = defaultdict(set)
    for shopper, product, is_before_cutoff in fetch_rows(data_dir, PURCHASES_SQL):
        (before_cutoff if is_before_cutoff else after_cutoff)[shopper].add(product)
    return before_cutoff, after_cutoff


def validate_recommendations(rows, history: dict, top_k: int) -> dict:
    """Return recommendations by shopper, asserting they are distinct, unpurchased and fill top_k if possible."""
    catalog = set().union(*history.values())
    recommendations = defaultdict(list)
    for shopper, rank, product in sorted(rows):
        recommendations[shopper].append(product)
        assert rank == len(recommendations[shopper])
    assert set(recommendations) <= set(history)
    for shopper, products in history.items():
        new_products = set(recommendations[shopper]) & catalog - products
        assert (
            len(recommendations[shopper])
            == len(new_products)
            == min(top_k, len(catalog) - len(products))
        )
    return recommendations


def test_recommendations(run_on, medium_dir, awkward_dir, empty_dir):
    typical, edge_case, empty = run_on(
        product_recommendations, medium_dir, awkward_dir, empty_dir
    )
    history, held_out = get_purchase_histories(medium_dir)
    recommendations = validate_recommendations(typical, history, 10)
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    products_by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = bestseller_hits = 0
    for shopper in set(history) & set(held_out):
        bestsellers = [
            product
            for product in products_by_popularity
            if product not in history[shopper]
        ][:10]
        hits += not held_out[shopper].isdisjoint(recommendations[shopper])
        bestseller_hits += not held_out[shopper].isdisjoint(bestsellers)
    assert hits > bestseller_hits
    validate_recommendations(edge_case, get_purchase_histories(awkward_dir)[0], 10)
    assert empty == []


def test_recommends_remaining_products_when_most_are_already_purchased(spark):
    catalog = [f"p{i:02}" for i in range(60)]
    history = {
        "all": catalog,
        "most": catalog[:58],
        "many": catalog[:50],
        "one": catalog[:1],
    }
    purchases = [
        (shopper, product, datetime(2022, 1, 1))
        for shopper in history
        for product in history[shopper]
    ]
    schema = (
        f"customer_unique_id string, product_id string, {PURCHASED_AT} timestamp_ntz"
    )
    rows = recommend(
        create_local_dataframe(spark, purchases, schema), places=3
    ).collect()
    validate_recommendations(
        rows, {shopper: set(products) for shopper, products in history.items()}, 3
    )


def test_recommendations_are_distributed_across_tasks(spark, many_partitions):
    num_shoppers, top_k = 4_000, 10
    purchases = spark.range(num_shoppers).selectExpr(
        "string(id) AS customer_unique_id", "string(id % 50) AS product_id"
    )
    recommendations_df = recommend(purchases, top_k)
    rows = []
    tasks = capture_tasks(spark, lambda: rows.extend(recommendations_df.collect()))
    assert len(rows) == num_shoppers * top_k
    assert max(task.rows_sent for task in tasks) < len(rows) / 4
