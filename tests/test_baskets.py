from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from marketmill.operators.components import connected_components
from marketmill.operators.cooccurrence import find_frequent_edges, find_frequent_pairs
from marketmill.workspace import create_local_dataframe
from tests.helpers import collect_as_set, capture_tasks


@pytest.mark.parametrize("min_baskets", [2, 3, 5])
def test_frequent_pairs_match_brute_force_counts(spark, min_baskets):
    rng = random.Random(min_baskets)
    baskets = [rng.sample(range(40), rng.choice([1, 2, 2, 3, 5, 9])) for _ in range(80)]
    baskets += [rng.sample(range(40), 25) for _ in range(4)]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    basket_items = create_local_dataframe(spark, basket_items, "basket int, item int")
    pairs_df = find_frequent_pairs(basket_items, min_baskets, 4)
    assert collect_as_set(pairs_df) == {
        (*pair, n) for pair, n in counts.items() if n >= min_baskets
    }
    components_from_pairs, components_from_edges = (
        collect_as_set(connected_components(edges_df, "item_a", "item_b"))
        for edges_df in (pairs_df, find_frequent_edges(basket_items, min_baskets))
    )
    assert components_from_edges == components_from_pairs


def test_identical_bulk_orders_are_paired_across_tasks_and_form_star_graph(spark):
    basket_items = spark.range(1_000).selectExpr(
        "explode(array(1, 2, 3)) AS basket", "id AS item"
    )
    tasks = capture_tasks(spark, find_frequent_pairs(basket_items, 3).count)
    pairs_per_task = [
        task.rows_sent for task in tasks if task.rows_sent > 10 * task.rows_received > 0
    ]
    assert sum(pairs_per_task) == 499_500 > 2 * max(pairs_per_task)
    assert collect_as_set(find_frequent_edges(basket_items, 3)) == {
        (0, item) for item in range(1, 1_000)
    }


def test_single_item_baskets_do_not_count_toward_pair_support(spark):
    basket_items = [(0, "a"), (0, "b"), (1, "a"), (2, "a"), (3, "b"), (4, "b")]
    assert find_frequent_edges(
        create_local_dataframe(spark, basket_items, "basket int, item string"), 3
    ).isEmpty()


def test_bulk_orders_are_counted_without_enumerating_all_pairs(spark):
    """Enumerating all pairs in either bulk order would produce five billion rows."""
    items_df = spark.range(100_000)
    basket_items = items_df.selectExpr(
        "explode(array(-1, -2, id div 2)) AS basket", "id AS item"
    )
    pairs_df = find_frequent_pairs(basket_items, 3).selectExpr(
        "item_b - item_a AS gap", "baskets"
    )
    assert collect_as_set(pairs_df.groupBy("gap", "baskets").count()) == {
        (1, 3, 50_000)
    }


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    nodes = random.Random(1).sample(range(1000), 500)
    chain, (hub, *spokes), pair = nodes[:200], nodes[200:498], nodes[498:]
    edges = [
        *pairwise(chain),
        *((spoke, hub) for spoke in spokes),
        pair,
        pair,
        pair[::-1],
    ]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a int, b int"), "a", "b"
    )
    expected_components = (chain, [hub, *spokes], pair)
    assert sorted(components_df.collect()) == sorted(
        (node, min(component))
        for component in expected_components
        for node in component
    )
