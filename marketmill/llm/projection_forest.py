"""Detect near-duplicate embeddings with a forest of spill trees (Liu et al., 2004).

Each tree recursively splits its vectors at the median of their projections onto a random direction.
Vectors nearest the median *spill* into both children, so similar pairs are rarely separated, and a
pair missed by one tree is likely found by another. Comparisons within each leaf produce candidates,
which are verified and merged into connected components. Spark performs the upper splits, and each
branch that fits in a task is finished locally.

In a *dense cluster* of vectors around one direction, every median falls inside the cluster and
separates its pairs far more often. Leaves therefore also report dense clusters (`is_crowd`), which
are merged across leaves and verified as a whole. The number of trees is sized for vectors just
below the dense cluster threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist, fmean

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    exists,
    explode,
    forall,
    lit,
    percentile_approx,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from marketmill.llm import links
from marketmill.llm.workers import flatten_with_offsets, make_sliced_udf
from marketmill.operators.components import connected_components
from marketmill.operators.joins import lookup_join
from marketmill.workspace import materialize, run_checkpointed_steps

_BRANCH_KEY = ["space", "tree", "path"]
# Relative error bound for approximate quantiles, as a fraction of a branch's rows.
_QUANTILE_ERROR = 0.001
_LEAF_COLUMNS = (*links.GROUP_COLUMNS, "is_crowd")


@dataclass(frozen=True)
class ForestSettings:
    """The near-duplicate similarity threshold and the parameters of the spill tree forest."""

    min_cosine: float = 0.93
    # Minimum probability of finding a pair at exactly `min_cosine`, outside dense clusters.
    recall: float = 0.99
    fewest_trees: int = 8
    # Fraction of a branch on each side of the median that is also assigned to the other child.
    spill: float = 0.05
    leaf_size: int = 256
    task_rows: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.spill <= 0.2 or min(self.leaf_size, self.task_rows) < 8:
            raise ValueError(
                "spill must be from 0 to 0.2, and a leaf must hold 8 vectors or more"
            )
        if not (0 < self.recall < 1 and -1 < self.min_cosine <= 1):
            raise ValueError(
                "the recall must lie between 0 and 1, and the cosine be above -1"
            )

    @property
    def crowd_cosine(self) -> float:
        """The cosine similarity a vector needs with over half its leaf to be in a dense cluster.

        A higher threshold would need more trees; a lower one would treat scattered vectors as a
        cluster.
        """
        return 0.4 * max(self.min_cosine, 0)

    def trees_for(self, vectors: int) -> int:
        """Return the number of trees needed to reach the target recall for this many vectors.

        More vectors mean more splits that can separate a pair. A pair's projections are normally
        distributed. Their correlation is the pair's cosine similarity, less the component shared
        with the whole branch (at most `crowd_cosine`). A split separates the pair if they fall on
        opposite sides of the spill region.
        """
        normal, tail_prob = NormalDist(), 0.5 - self.spill
        correlation = (self.min_cosine - self.crowd_cosine) / (1 - self.crowd_cosine)
        boundary = normal.inv_cdf(tail_prob)
        stddev = math.sqrt(1 - correlation**2) or 1e-9
        quantiles = map(normal.inv_cdf, tail_prob * (np.arange(1000) + 0.5) / 1000)
        cross_prob = fmean(
            normal.cdf((correlation * z + boundary) / stddev) for z in quantiles
        )
        depth = _required_split_depth(vectors / self.leaf_size, 0.5 + self.spill)
        miss_prob = 1 - (1 - 2 * tail_prob * cross_prob) ** depth
        n_trees = math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1
        return max(self.fewest_trees, n_trees)


@dataclass(frozen=True)
class _CosineSimilarity:
    """A cosine `links.SimilarityMetric` for vectors of equal dimension, using angular distance."""

    threshold: float

    @property
    def halfway(self) -> float:
        return math.sqrt((1 + self.threshold) / 2)

    def similarities(self, vectors: pa.Array) -> np.ndarray:
        rows = _normalize_rows(_to_matrix(vectors))
        return rows @ rows.T

    def centre(self, vectors: pa.Array) -> bytes:
        rows = _normalize_rows(_to_matrix(vectors))
        total = rows.sum(axis=0)
        return _normalize_rows(total if total.any() else rows[0]).tobytes()

    def closeness(self, vector: pa.Scalar, centroid: bytes) -> float:
        return _normalize_rows(np.asarray(vector.values, np.float64)) @ np.frombuffer(
            centroid
        )


def find_similar_vectors(
    embeddings: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Find near duplicates, returning `n_links`, `component_id` and `kept` for each `vec_id`.

    Two rows are linked if they have the same `label` and the double-precision cosine similarity of
    their `embedding`s is at least `min_cosine`. Links may be missed, but there are no false
    positives. `component_id` is the smallest id in the connected component, and that row is `kept`.

    A row has no links if its label is null, or its vector is null, empty, zero or contains a null
    or non-finite value. Vectors of different dimensions never link. Rows with a null id are
    dropped, rows sharing an id are deduplicated to the minimum (label, embedding), and other
    columns are ignored.
    """
    vectors = materialize(_prepare_vectors(embeddings))
    members = materialize(links.group_exact_duplicates(vectors))
    nodes = materialize(
        vectors.join(members.filter("id = node"), "id").selectExpr(
            "node", "space", "copies", "8 * size(vector) AS weight", "vector AS payload"
        )
    )
    # Vectors are replicated for every tree, so quantize them to one byte per dimension.
    quantize_udf = make_sliced_udf(
        embeddings.sparkSession, _quantize_to_int8, "array<tinyint>"
    )
    quantized = nodes.select("node", quantize_udf("payload").alias("coarse"))
    branches = _partition_into_branches(nodes, settings).join(quantized, "node")
    leaf_groups = links.map_cells(
        branches,
        _BRANCH_KEY,
        lambda branch: _search_leaves(branch, settings),
        _LEAF_COLUMNS,
    )
    groups = _merge_dense_clusters(materialize(leaf_groups))
    components = links.find_similarity_components(
        groups, nodes, _CosineSimilarity(settings.min_cosine)
    )
    return links.propagate_to_duplicates(members, components).selectExpr(
        "id AS vec_id", "n_links", "component AS component_id", "id = component AS kept"
    )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one row per id with its `vector`, blocking key `space` and, if linkable, `digest`."""
    row = struct("label", col("embedding").alias("vector"))
    rows = embeddings.select(col("vec_id").cast("bigint").alias("id"), row.alias("row"))
    rows = rows.dropna(subset="id").groupBy("id").agg(F.min("row").alias("row"))
    label = col("row.label")
    vector = col("row.vector")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    can_link = label.isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    return rows.select(
        "id",
        vector,
        struct(label, size(vector).alias("dimensions")).alias("space"),
        when(can_link, unhex(sha2(to_json("row"), 256))).alias("digest"),
    )


def _partition_into_branches(nodes: DataFrame, settings: ForestSettings) -> DataFrame:
    """Partition nodes into branches of about `task_rows`, returning a row per node and branch.

    All splits at the same depth of a tree share a direction, so projections are computed once and
    the vectors themselves are not shuffled.
    """
    (max_space_size,) = nodes.groupBy("space").count().agg(F.max("count")).first()
    n_trees = settings.trees_for(max_space_size or 0)
    depth = _required_split_depth(
        (max_space_size or 0) / settings.task_rows,
        0.5 + settings.spill + 2 * _QUANTILE_ERROR,
    )
    project_udf = make_sliced_udf(
        nodes.sparkSession,
        lambda vectors: _project_vectors(vectors, n_trees * depth, settings.seed),
        "array<float>",
    )
    rows = nodes.select("node", "space", project_udf("payload").alias("heights"))
    rows = rows.withColumn("tree", explode(lit(list(range(n_trees)))))
    tree_projections = F.slice("heights", col("tree") * depth + 1, depth)
    rows = rows.withColumns({"heights": tree_projections, "path": lit("")})
    split_steps = (
        partial(_split_oversized_branches, level=level, settings=settings)
        for level in range(depth)
    )
    return run_checkpointed_steps(rows, split_steps).drop("heights")


def _split_oversized_branches(
    rows: DataFrame, level: int, settings: ForestSettings
) -> DataFrame:
    """Split oversized branches on the first projection in `heights`, then drop that projection."""
    # Add jitter to break ties between equal projections, so that every split is balanced.
    jitter = xxhash64("node", "tree", lit(level)) * 1e-29
    projection = col("heights")[0].cast("double") + jitter
    quantiles = [0.5 - settings.spill, 0.5 + settings.spill]
    bounds = percentile_approx(projection, quantiles, round(1 / _QUANTILE_ERROR))
    splits = rows.groupBy(*_BRANCH_KEY).agg(
        count("*").alias("size"), bounds.alias("band")
    )
    splits = materialize(splits.filter(col("size") > settings.task_rows).drop("size"))
    bounds = col("band")
    children = array(
        when(projection <= bounds[1], "0"), when(projection > bounds[0], "1")
    )
    sides = when(bounds.isNull(), array(lit(""))).otherwise(array_compact(children))
    rows = lookup_join(rows, splits, _BRANCH_KEY, "left").withColumn(
        "side", explode(sides)
    )
    updates = {
        "path": concat("path", "side"),
        "heights": F.slice("heights", 2, size("heights")),
    }
    return rows.withColumns(updates).drop("band", "side")


def _required_split_depth(size_ratio: float, child_fraction: float) -> int:
    """Return the number of split levels needed to shrink a branch by a factor of `size_ratio`."""
    return math.ceil(math.log(max(size_ratio, 1), 1 / child_fraction))


def _project_vectors(vectors: pa.Array, n_directions: int, seed: int) -> pa.ListArray:
    """Project each vector, scaled to unit length, onto `n_directions` random directions."""
    projections = np.empty((len(vectors), n_directions), np.float32)
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        directions = np.random.default_rng(seed).standard_normal((dim, n_directions))
        mask = dims == dim
        projections[mask] = (
            _normalize_rows(_to_matrix(vectors.filter(mask))) @ directions
        )
    return pa.ListArray.from_arrays(
        np.arange(len(vectors) + 1) * n_directions, projections.ravel()
    )


def _quantize_to_int8(vectors: pa.Array) -> pa.ListArray:
    values, offsets = flatten_with_offsets(vectors)
    values = values.to_numpy().astype(np.float64)
    max_abs = np.maximum.reduceat(np.abs(values), offsets[:-1]).repeat(np.diff(offsets))
    return pa.ListArray.from_arrays(
        offsets, np.rint(values / max_abs * 127).astype(np.int8)
    )


def _search_leaves(
    branch: pa.StructArray, settings: ForestSettings
) -> Iterator[np.ndarray]:
    nodes = branch.field("node").to_numpy()
    vectors = _to_matrix(branch.field("coarse"))
    norms = np.linalg.norm(vectors, axis=1)
    vectors /= norms[:, None]
    # Quantization changes each element by at most 0.5, which gives this bound on the angular error.
    angle_errors = np.arcsin(np.minimum(math.sqrt(vectors.shape[1]) / 2 / norms, 1))
    rng = np.random.default_rng([settings.seed, branch.field("tree")[0].as_py() + 1])
    stack = [np.arange(len(nodes))]
    while stack:
        indices = np.sort(stack.pop())
        subset = vectors[indices]
        if len(indices) <= settings.leaf_size:
            max_angle = min(
                math.acos(settings.min_cosine) + 2 * angle_errors[indices].max(),
                math.pi,
            )
            cosines = subset @ subset.T
            candidate_pairs = cosines >= math.cos(max_angle)
            dense_pairs = _find_dense_cluster_pairs(cosines, settings)
            for is_dense, adjacency in enumerate([candidate_pairs, dense_pairs]):
                for group in links.find_similar_groups(nodes[indices], adjacency):
                    yield np.vstack([group, np.full_like(group[0], is_dense)])
        else:
            projections = subset @ rng.standard_normal(subset.shape[1])
            sorted_indices = indices[np.argsort(projections, kind="stable")]
            child_size = math.ceil(len(indices) * (0.5 + settings.spill))
            stack += [sorted_indices[:child_size], sorted_indices[-child_size:]]


def _find_dense_cluster_pairs(
    cosines: np.ndarray, settings: ForestSettings
) -> np.ndarray:
    """Return a boolean matrix marking the pairs in a leaf that share a dense cluster."""
    is_near = cosines >= settings.crowd_cosine
    in_cluster = 2 * np.count_nonzero(is_near, axis=1) > len(is_near)
    return is_near & in_cluster & in_cluster[:, None]


def _merge_dense_clusters(leaf_groups: DataFrame) -> DataFrame:
    """Merge overlapping dense cluster fragments into one group, leaving other groups unchanged."""
    edges = leaf_groups.filter("is_crowd = 1").select("anchor", "node").distinct()
    clusters = connected_components(edges, "anchor", "node")
    merged = clusters.selectExpr(
        "xxhash64(component) AS group", "component AS anchor", "node"
    )
    return leaf_groups.filter("is_crowd = 0").drop("is_crowd").unionByName(merged)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    """L2-normalize rows. Prescaling by a power of two is exact and avoids overflow or underflow."""
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=-1, keepdims=True))[1])
    return rows / np.linalg.norm(rows, axis=-1, keepdims=True)
