from __future__ import annotations

import math

import numpy as np

from marketmill.llm import queries
from marketmill.llm.projection_forest import ForestSettings, find_similar_vectors
from marketmill.workspace import create_local_dataframe
from tests.llm.corpus import (
    by_id,
    summarize_graph,
    read_stored_rows,
    with_conflicting_columns,
)

EMBEDDINGS = "vec_id bigint, embedding array<double>, label int"


def brute_force_link_summary(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    ids, vectors, labels = map(np.array, zip(*rows, strict=True))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (vectors @ vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    return summarize_graph(
        {vec_id: set(ids[mask]) for vec_id, mask in zip(ids, adjacency, strict=True)}
    )


def collect_link_summary(df) -> dict[int, tuple[int, int]]:
    rows = by_id(df, "vec_id")
    assert all(row.kept == (row.component_id == vec_id) for vec_id, row in rows.items())
    return {vec_id: (row.n_links, row.component_id) for vec_id, row in rows.items()}


def rotate_vectors(vectors: np.ndarray, cosine: float, seed: int) -> np.ndarray:
    """Rotate each unit vector in a random direction by the angle with the given cosine."""
    orthogonal = np.random.default_rng(seed).normal(size=vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def random_unit_vectors(count: int) -> np.ndarray:
    vectors = np.random.default_rng(0).normal(size=(count, 64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_stored_embedding_links_match_brute_force(spark, medium_dir):
    rows = [tuple(row.values()) for row in read_stored_rows(medium_dir, "embeddings")]
    assert collect_link_summary(
        queries.near_duplicate_vectors(spark, medium_dir)
    ) == brute_force_link_summary(rows)


def test_deep_trees_find_pairs_just_above_threshold_and_none_below(spark):
    base = random_unit_vectors(2_000)
    vectors = [
        *base,
        *rotate_vectors(base[:1_500], 0.9301, 1),
        *rotate_vectors(base[1_500:], 0.9299, 2),
    ]
    embeddings_df = create_local_dataframe(
        spark, [(i, vector, 0) for i, vector in enumerate(vectors)], EMBEDDINGS
    )
    actual = collect_link_summary(
        find_similar_vectors(embeddings_df, ForestSettings(leaf_size=8, task_rows=500))
    )
    assert sum(actual[2_000 + i] == (1, i) for i in range(1_500)) >= 0.99 * 1_500
    assert all(actual[i] == (0, i) for i in range(3_500, 4_000))


def test_tree_count_scales_with_depth_to_maintain_recall(spark):
    base = random_unit_vectors(2_000)
    vectors = [*base, *rotate_vectors(base, 0.9301, 1)]
    embeddings_df = create_local_dataframe(
        spark, [(i, vector, 0) for i, vector in enumerate(vectors)], EMBEDDINGS
    )
    actual = collect_link_summary(
        find_similar_vectors(embeddings_df, ForestSettings(fewest_trees=1, leaf_size=8))
    )
    assert sum(actual[2_000 + i] == (1, i) for i in range(2_000)) >= 0.99 * 2_000
    defaults = ForestSettings()
    assert (
        defaults.trees_for(0)
        == defaults.trees_for(10**5)
        == 8
        < defaults.trees_for(10**9)
    )
    assert ForestSettings(min_cosine=1.0, fewest_trees=1).trees_for(10**9) == 1


def test_dominant_cluster_is_split_without_double_counting(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr("marketmill.llm.links.BLOCK_NODES", 60)
    centre, *background = random_unit_vectors(200)
    cluster = rotate_vectors(np.tile(centre, (150, 1)), 0.965, 3)
    vectors = [
        *background,
        *cluster,
        *[centre] * 100,
        *(centre * 2.0**n for n in range(1, 150)),
    ]
    rows = [(i, vector, int(i % 10 == 0)) for i, vector in enumerate(vectors)]
    settings = ForestSettings(leaf_size=40, task_rows=100)
    assert collect_link_summary(
        find_similar_vectors(create_local_dataframe(spark, rows, EMBEDDINGS), settings)
    ) == brute_force_link_summary(rows)


def test_finds_all_links_in_large_diffuse_cluster(spark):
    centre, *background = random_unit_vectors(5_000)
    cluster = rotate_vectors(np.tile(centre, (20_000, 1)), math.sqrt(0.85), 4)
    neighbours = {i: set() for i in range(len(cluster) + len(background))}
    for batch_start in range(0, len(cluster), 1_000):
        for offset, neighbour_id in np.argwhere(
            cluster[batch_start : batch_start + 1_000] @ cluster.T >= 0.93
        ):
            neighbours[batch_start + offset] |= {neighbour_id} - {batch_start + offset}
    assert sum(map(len, neighbours.values())) > 500
    rows = [(i, vector, 0) for i, vector in enumerate([*cluster, *background])]
    actual = collect_link_summary(
        find_similar_vectors(create_local_dataframe(spark, rows, EMBEDDINGS))
    )
    assert actual == summarize_graph(neighbours)


def test_handles_edge_case_vectors_duplicate_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(vector, 1) for vector in invalid_vectors * 2] + [([1.0, 0.0], None)] * 2
    rows += [([1.0, 0.0], 2), ([1.0, 0.0, 0.0], 1), ([-1.0, 0.0], 1)]
    num_isolated = len(rows)
    rows += [([1.0, 0.0], 1), ([1e300, 1e299], 1), ([1e-300, 0.0], 1)]
    embeddings_df = create_local_dataframe(
        spark, [(i, *row) for i, row in enumerate(rows)], EMBEDDINGS
    )
    null_id_df = create_local_dataframe(spark, [(None, [1.0, 0.0], 1)], EMBEDDINGS)
    actual = collect_link_summary(
        find_similar_vectors(
            with_conflicting_columns(
                embeddings_df.unionAll(embeddings_df).unionAll(null_id_df)
            )
        )
    )
    assert actual == {
        i: (0, i) if i < num_isolated else (2, num_isolated) for i in range(len(rows))
    }
    assert find_similar_vectors(embeddings_df.limit(0)).isEmpty()
