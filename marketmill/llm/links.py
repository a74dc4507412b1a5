"""Verify similarity links within candidate groups without materializing candidate pairs.

A similarity search supplies *groups*: sets of nodes that are likely to contain matches. Overlapping
groups form a *family*, which is hash-partitioned into blocks of bounded size. Each pair of blocks
is compared in one *tile*, which receives only the nodes that share a group with the other block.
Every pair in a group is therefore verified exactly, no pair is verified twice, and large families
are distributed across many tasks. A tile returns one row per linked node: its link count and the
smallest node reachable from it.

Most of a large family needs no pairwise comparison. Nodes within half the distance threshold of its
centre (the *core*) are all linked by the triangle inequality, so those links are simply counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    create_map,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from marketmill.llm.workers import flatten_with_offsets, map_batches
from marketmill.operators.components import connected_components
from marketmill.operators.joins import lookup_join
from marketmill.shipping import ship_package
from marketmill.workspace import materialize

# Target block size, by node count or total payload `weight`, whichever is reached first.
BLOCK_NODES = 512
BLOCK_WEIGHT = 4 << 20

GROUP_COLUMNS = ("group", "anchor", "node")
_LINK_COLUMNS = ("node", "anchor", "n_links")
# Prevents floating-point error from placing a node in a core.
_TOLERANCE = 1e-9


class SimilarityMetric(Protocol):
    """A payload similarity with a corresponding distance metric, such as Jaccard or cosine."""

    # Minimum similarity for two nodes to be linked.
    threshold: float

    @property
    def halfway(self) -> float:
        """The similarity at half the distance that corresponds to `threshold`."""

    def similarities(self, payloads: pa.Array) -> np.ndarray:
        """Return the pairwise similarity matrix."""

    def centre(self, payloads: pa.Array) -> bytes:
        """Return a central point of the payloads, which need not be one of them."""

    def closeness(self, payload: pa.Scalar, centre: bytes) -> float:
        """Return the similarity between a payload and a centre."""


def find_similarity_components(
    groups: DataFrame, nodes: DataFrame, metric: SimilarityMetric
) -> DataFrame:
    """Return each linked `node` with its `n_links` and `component` (smallest reachable node).

    `groups` has `GROUP_COLUMNS`, where `anchor` is the group's smallest node. `nodes` has one row
    per node: its `payload`, the payload's `weight`, and `copies`, the multiplicity of a link to it.
    """
    groups = materialize(groups.distinct())
    families = _compute_components(groups).withColumnRenamed("component", "family")
    candidates = materialize(nodes.join(families, "node"))
    large_families = materialize(_assign_blocks(candidates, ["family"]))
    core_nodes = materialize(_find_core_nodes(large_families, candidates, metric))
    tile_nodes = lookup_join(
        _assign_nodes_to_tiles(groups, large_families, core_nodes), candidates, "node"
    )
    tile_links = map_cells(
        tile_nodes.select(
            "family", "low", "high", "node", "block", "copies", "payload"
        ),
        ["family", "low", "high"],
        lambda tile: [_verify_tile(tile, metric)],
        _LINK_COLUMNS,
    )
    verified_links = materialize(tile_links.unionByName(_count_core_links(core_nodes)))
    link_counts = verified_links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    return link_counts.join(_compute_components(verified_links), "node")


def propagate_to_duplicates(members: DataFrame, components: DataFrame) -> DataFrame:
    """Assign each `id` in `members` the `n_links` and `component` of its representative `node`.

    Each member is also linked to the node's other `copies`. Members without a node have no links.
    """
    # Members without a node use their own id as the join key, to avoid skew on the null key.
    keyed = members.withColumn("node", coalesce("node", "id"))
    n_links = coalesce("n_links", lit(0)) + coalesce("copies", lit(1)) - 1
    return lookup_join(keyed, components, "node", "left").select(
        "id", n_links.alias("n_links"), coalesce("component", "node").alias("component")
    )


def group_exact_duplicates(df: DataFrame) -> DataFrame:
    """Return each `id` with the smallest id (`node`) and row count (`copies`) for its `digest`.

    Both are null when the digest is null.
    """
    with_digest = df.filter(col("digest").isNotNull()).select("id", "digest")
    representatives = with_digest.groupBy("digest").agg(
        F.min("id").alias("node"), count("*").alias("copies")
    )
    without_digest = df.filter(col("digest").isNull()).select("id")
    members = lookup_join(with_digest, representatives, "digest").drop("digest")
    return members.unionByName(without_digest, allowMissingColumns=True)


def map_cells(
    df: DataFrame,
    cell_keys: Sequence[str],
    func: Callable[[pa.StructArray], Iterable[np.ndarray]],
    output_columns: Sequence[str],
) -> DataFrame:
    """Group rows into cells by `cell_keys` and apply `func` to each cell, sorted by `node`.

    Cells must be bounded in size. `func` yields integer matrices with one row per output column.
    Most cells contain only a few rows, so many are packed into each Arrow batch.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, offsets = flatten_with_offsets(batch["members"])
            results = [
                matrix
                for start, end in pairwise(offsets)
                for matrix in func(members[start:end])
            ]
            if results:
                yield pa.record_batch(
                    list(np.concatenate(results, axis=1)), names=output_columns
                )

    # A cell's cost is superlinear in its byte size, so partitions must not be coalesced by size.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    member = struct("node", *(name for name in df.columns if name != "node"))
    members = sort_array(collect_list(member)).alias("members")
    cells = (
        df.repartition(n_partitions, *cell_keys)
        .groupBy(*cell_keys)
        .agg(members)
        .select("members")
    )
    return map_batches(
        cells, process_batches, ", ".join(f"{name} bigint" for name in output_columns)
    )


def find_similar_groups(
    nodes: np.ndarray, adjacency: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a `GROUP_COLUMNS` matrix for each connected component of two or more nodes.

    `nodes` must be in ascending order and `adjacency` must be symmetric.
    """
    for indices in _iter_local_components(adjacency & ~np.eye(len(nodes), dtype=bool)):
        members = nodes[indices]
        # Hash the members so that a group found more than once always gets the same id.
        group_id = xxhash.xxh3_64_intdigest(members.tobytes()) - (1 << 63)
        yield np.stack(
            [
                np.full_like(members, group_id),
                np.full_like(members, members[0]),
                members,
            ]
        )


def _iter_local_components(adjacency: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the sorted indices of each connected component, skipping isolated nodes."""
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        unvisited_before = unvisited.copy()
        frontier = [unvisited.argmax()]
        while len(frontier):
            unvisited[frontier] = False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
        yield np.flatnonzero(unvisited_before & ~unvisited)


def _compute_components(edges: DataFrame) -> DataFrame:
    return connected_components(
        edges.select("anchor", "node").distinct(), "anchor", "node"
    )


def _assign_blocks(
    nodes: DataFrame, partition_keys: list[str], fewest: int = 2
) -> DataFrame:
    """Hash each node to a `block`, keeping only partitions that need at least `fewest` blocks."""
    nodes = nodes.select(*partition_keys, "node", "weight")
    required_blocks = greatest(count("*") / BLOCK_NODES, F.sum("weight") / BLOCK_WEIGHT)
    block_counts = nodes.groupBy(*partition_keys).agg(
        ceil(required_blocks).alias("blocks")
    )
    with_counts = lookup_join(
        nodes, block_counts.filter(col("blocks") >= fewest), partition_keys
    )
    return with_counts.withColumn("block", pmod(xxhash64("node"), col("blocks"))).drop(
        "blocks"
    )


def _find_core_nodes(
    large_families: DataFrame, candidates: DataFrame, metric: SimilarityMetric
) -> DataFrame:
    """Return the core nodes of large families.

    The choice of centre affects only how many tiles are skipped, not correctness, so it is
    computed from the first block alone.
    """

    def compute_centres(blocks: pa.Array) -> pa.Array:
        return pa.array([metric.centre(block.values) for block in blocks], pa.binary())

    def is_in_core(payloads: pa.Array, centres: pa.Array) -> pa.Array:
        similarities = np.fromiter(
            map(metric.closeness, payloads, centres.to_pylist()), float
        )
        return pa.array(similarities >= metric.halfway + _TOLERANCE)

    ship_package(large_families.sparkSession)
    first_blocks = candidates.join(
        large_families.filter("block = 0"), "node", "left_semi"
    ).groupBy("family")
    centre = arrow_udf(compute_centres, "binary")(collect_list("payload")).alias(
        "centre"
    )
    with_centres = lookup_join(
        candidates, materialize(first_blocks.agg(centre)), "family"
    )
    core_nodes = with_centres.filter(
        arrow_udf(is_in_core, "boolean")("payload", "centre")
    )
    return core_nodes.select("family", "node", "copies")


def _count_core_links(core_nodes: DataFrame) -> DataFrame:
    totals = core_nodes.groupBy("family").agg(
        F.min("node").alias("anchor"), F.sum("copies").alias("all")
    )
    link_counts = lookup_join(core_nodes, totals, "family").withColumn(
        "n_links", col("all") - col("copies")
    )
    return link_counts.filter("n_links > 0").select(*_LINK_COLUMNS)


def _assign_nodes_to_tiles(
    groups: DataFrame, large_families: DataFrame, core_nodes: DataFrame
) -> DataFrame:
    """Return each `node` and its `block` once per tile (`low`, `high`) it must be compared in.

    Core nodes get separate blocks with negative ids, which are paired only with non-core blocks.
    """
    flagged = large_families.join(
        core_nodes.select("node", lit(True).alias("is_core")), "node", "left"
    )
    blocks = _assign_blocks(
        flagged.fillna({"is_core": False}), ["family", "is_core"], fewest=1
    )
    blocks = materialize(
        blocks.selectExpr("node", "if(is_core, -1 - block, block) AS block")
    )
    members = groups.join(blocks, "node", "left").fillna({"block": 0})
    all_blocks = sort_array(collect_set("block"))
    target_blocks = create_map(
        lit(False),
        all_blocks,
        lit(True),
        F.filter(all_blocks, lambda block: block >= 0),
    )
    target_blocks = members.groupBy("group").agg(
        explode(target_blocks).alias("is_core", "reach")
    )
    assignments = lookup_join(
        members.withColumn("is_core", col("block") < 0),
        target_blocks,
        ["group", "is_core"],
    )
    assignments = (
        assignments.select("node", "block", "reach").repartition("node").distinct()
    )
    assignments = assignments.select(
        "node", "block", explode("reach").alias("other")
    ).distinct()
    low = least("block", "other")
    high = greatest("block", "other")
    return assignments.select("node", "block", low.alias("low"), high.alias("high"))


def _verify_tile(tile: pa.StructArray, metric: SimilarityMetric) -> np.ndarray:
    nodes, blocks, copies, low, high = (
        tile.field(name).to_numpy()
        for name in ("node", "block", "copies", "low", "high")
    )
    side_ids = nodes if low[0] == high[0] else blocks
    is_similar = metric.similarities(tile.field("payload")) >= metric.threshold
    adjacency = is_similar & (side_ids[:, None] != side_ids)
    anchors = nodes.copy()
    for indices in _iter_local_components(adjacency):
        anchors[indices] = nodes[indices[0]]
    return np.stack([nodes, anchors, adjacency @ copies])[:, adjacency.any(axis=1)]
