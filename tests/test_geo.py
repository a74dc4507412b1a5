from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from marketmill.geo.city_matching import (
    city_name_matching,
    delivery_address_cities,
    match_cities,
)
from marketmill.geo.logistics import delivery_hub_sites
from marketmill.geo.zips import zip_geometric_medians
from marketmill.operators.fuzzy import find_fuzzy_candidates
from marketmill.operators.geometric_median import compute_geometric_medians
from marketmill.operators.proximity import compute_site_coverage
from marketmill.workspace import create_local_dataframe
from tests.comparison import assert_same_rows, fetch_rows
from tests.helpers import collect_as_set, write_tables


def haversine_km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    (lat_a, lng_a), (lat_b, lng_b) = np.radians(a).T[:, :, None], np.radians(b).T
    lng_term = np.cos(lat_a) * np.cos(lat_b) * np.sin((lng_b - lng_a) / 2) ** 2
    return 2 * 6371 * np.arcsin(np.sqrt(np.sin((lat_b - lat_a) / 2) ** 2 + lng_term))


def brute_force_min_distance_sum(points: np.ndarray) -> float:
    """Minimize the sum of distances by coarse-to-fine grid search from the best data point."""
    best = min(points, key=lambda point: np.abs(points - point).sum())
    offsets = np.linspace(-1, 1, 9)
    for radius in np.abs(points - best).max() * 0.7 ** np.arange(50):
        grid = (best + radius * (offsets[:, None] + 1j * offsets)).ravel()
        best = grid[np.abs(points[:, None] - grid).sum(axis=0).argmin()]
    return np.abs(points - best).sum()


def assert_near_optimal(medians_df, points) -> None:
    groups = defaultdict(list)
    for key, x, y in points:
        groups[key].append(complex(x, y))
    rows = medians_df.collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (key, len(groups[key])) for key in groups
    )
    for key, count, x, y in rows:
        group = np.array(groups[key])
        assert (
            np.abs(group - complex(x, y)).sum()
            <= brute_force_min_distance_sum(group) * 1.001 + 1e-6 * count
        )


def test_site_coverage_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = np.array(
        [(-23.5, -46.6), (88.0, 10.0), (0.0, 179.9), (0.0, -179.9), (0.0, 0.0)]
    )
    noise_scale = rng.choice([0.0, 0.001, 0.1, 0.7], (1200, 1))
    positions = (
        centres[rng.integers(5, size=1200)] + rng.normal(size=(1200, 2)) * noise_scale
    )
    points = np.vstack([positions[:300], [(-70.0, 100.0)]])
    sites = positions[300:]
    weights = rng.integers(1, 4, len(sites))

    coverage = compute_site_coverage(
        create_local_dataframe(
            spark, zip(range(301), *points.T), "id int, lat double, lng double"
        ),
        create_local_dataframe(
            spark, zip(weights, *sites.T), "weight bigint, lat double, lng double"
        ),
        "id",
        radius_km=100,
    )
    distances_km = haversine_km(points, sites)
    expected = zip(
        range(301),
        (distances_km <= 100) @ weights,
        distances_km.min(axis=1),
        strict=True,
    )
    assert_same_rows(coverage.select("id", "nearby", "nearest_km"), expected)


def test_geometric_medians_are_near_optimal_for_edge_cases(spark):
    rng = np.random.default_rng(5)
    cluster = rng.normal((-20, -45), 0.01, (2000, 2))
    shapes = {
        "single": [(1, 2)],
        "copies": [(1, 2)] * 5,
        "two": [(0, 0), (50, 50)],
        "line": [(i**2, 0) for i in range(8)],
        "heavy corner": [(0, 0)] * 3 + [(1, 0), (0, 1), (1, 1)],
        "obtuse": [(0, 0), (10, 0.1), (-10, 0.1)],
        "town with strays": [*cluster, (0, 0), (20, 45), (-45, -20)],
        "two towns": [*cluster[:300], *(cluster[300:601] + 30)],
    }
    points = [
        (name, float(x), float(y)) for name, shape in shapes.items() for x, y in shape
    ]
    df = create_local_dataframe(spark, points, "name string, x double, y double")
    assert_near_optimal(compute_geometric_medians(df, "name"), points)


def test_geometric_median_raises_when_tolerance_cannot_be_met(spark, monkeypatch):
    monkeypatch.setattr(
        "marketmill.operators.geometric_median.RELATIVE_TOLERANCE", -0.5
    )
    df = create_local_dataframe(
        spark, [(1, 0.0, 0.0), (1, 3.0, 4.0)], "zip int, x double, y double"
    )
    with pytest.raises(ArithmeticError, match="cannot be proven"):
        compute_geometric_medians(df, "zip")


def test_zip_medians_are_near_optimal(spark, awkward_dir, empty_dir):
    points = fetch_rows(
        awkward_dir,
        """SELECT geolocation_zip_code_prefix AS zip, geolocation_lat AS x, geolocation_lng AS y
           FROM (SELECT DISTINCT * FROM shop_geolocation)
           WHERE zip IS NOT NULL AND abs(x) <= 90 AND abs(y) <= 180""",
    )
    assert_near_optimal(zip_geometric_medians(spark, awkward_dir), points)
    assert zip_geometric_medians(spark, empty_dir).isEmpty()


def test_city_spellings_resolve_to_canonical_names(spark):
    # The city names and their misspellings are synthetic.
    reference_rows = (
        [(1, "SP", "São Bento")] * 5
        + [(2, "SP", "São Benta")] * 4
        + [(3, "RJ", "Lagoa 2")] * 3
    )
    reference_rows += [
        (4, "RJ", "Lo" * 600),
        (5, "RJ", "Ma" * 400),
        (6, "SP", "São Bernardo"),
    ] * 3
    expected = {
        (None, "RJ", "la" + "lo" * 599): ("Lo" + "lo" * 599, "RJ", "typo"),
        (None, "RJ", "x" * 500_000): ("X" + "x" * 499_999, "RJ", "unconfirmed"),
        (None, "RJ", "xo" + "lo" * 598 + "lx"): ("Lo" + "lo" * 599, "RJ", "typo"),
        (None, "RJ", "xa" + "ma" * 398 + "mx"): ("Ma" + "ma" * 399, "RJ", "typo"),
        (6, "SP", "rua 7, sao bernardo"): ("São Bernardo", "SP", "address"),
        (None, "SP", "sao bxrnardu"): ("São Bernardo", "SP", "typo"),
        (None, None, "via um,12,sao bernado , sp"): ("São Bernardo", "SP", "typo"),
        (6, "RJ", "sao bernardo"): ("São Bernardo", "SP", "spelling"),
        (6, "SP", "rua 7, vila nova, sp"): ("Vila Nova", "SP", "unconfirmed"),
        (1, "sp ", "SÃO  BENTO"): ("São Bento", "SP", "exact"),
        (1, "SP", "sao-bento"): ("São Bento", "SP", "spelling"),
        (1, None, "sao bento, rua 7"): ("São Bento", "SP", "address"),
        (1, "SP", "sao bento centro sul"): ("São Bento", "SP", "address"),
        (1, "SP", "sao bneto"): ("São Bento", "SP", "typo"),
        (None, "SP", "sao bemto"): ("São Bento", "SP", "typo"),
        (1, "SP", "sao benta"): ("São Benta", "SP", "spelling"),
        (3, "RJ", "lagoa 3"): ("Lagoa 3", "RJ", "unconfirmed"),
        (3, "RJ", "sao bento"): ("Sao Bento", "RJ", "unconfirmed"),
        (3, "RJ", "0"): (None, "RJ", "unresolved"),
        (3, "RJ", " ?"): (None, "RJ", "unresolved"),
    }
    schema = "zip_code_prefix bigint, raw_state string, raw_city string"
    matches = match_cities(
        create_local_dataframe(
            spark, [*reference_rows, *expected, (1, "SP", None)], schema
        )
    )
    actual = {row[:3]: row[3:6] for row in matches.collect()}
    assert {address: actual[address] for address in expected} == expected


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_city_lookup_has_one_row_per_distinct_address(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    addresses = fetch_rows(
        data_dir,
        """SELECT *, count(*) FROM (
               SELECT customer_zip_code_prefix, customer_state, customer_city AS city
               FROM shop_customers
               UNION ALL SELECT seller_zip_code_prefix, seller_state, seller_city FROM shop_sellers
               UNION ALL SELECT geolocation_zip_code_prefix, geolocation_state, geolocation_city
               FROM shop_geolocation
           ) WHERE city IS NOT NULL GROUP BY ALL""",
    )
    matches = city_name_matching(spark, data_dir)
    assert_same_rows(matches.drop("city", "state", "match_kind"), addresses)
    assert collect_as_set(matches.filter("city IS NULL"), "match_kind") <= {
        ("unresolved",)
    }


@pytest.mark.parametrize("max_edits", [1, 3])
def test_fuzzy_candidates_include_all_pairs_within_edit_distance(spark, max_edits):
    rng = random.Random(max_edits)
    words = {"".join(rng.choices("abc", k=rng.randint(0, 11))) for _ in range(400)}
    texts_df = create_local_dataframe(spark, zip(words), "text string")
    reference_df = texts_df.toDF("known_text")
    expected = collect_as_set(
        texts_df.crossJoin(reference_df).filter(
            f"levenshtein(text, known_text) <= {max_edits}"
        )
    )
    assert expected <= collect_as_set(
        find_fuzzy_candidates(texts_df, reference_df, [], max_edits)
    )


def test_frequent_delivery_address_typo_does_not_become_canonical_city(spark, tmp_path):
    # The city name and its misspelling are synthetic.
    point = {
        "geolocation_zip_code_prefix": 1,
        "geolocation_state": "SP",
        "geolocation_city": "Água Boa",
    }
    cities = [*["agua bao"] * 9, "AGUA BOA, lote 3", None]
    addresses = [
        {"address_id": address_id, "address_zip_code_prefix": 1, "address_city": city}
        for address_id, city in enumerate(cities)
    ]
    data_dir = write_tables(
        tmp_path, geolocation=[point] * 3, delivery_addresses=addresses
    )
    assert collect_as_set(delivery_address_cities(spark, data_dir)) == {
        *((address_id, "Água Boa", "SP", "typo") for address_id in range(9)),
        (9, "Água Boa", "SP", "address"),
        (10, None, None, "unresolved"),
    }
