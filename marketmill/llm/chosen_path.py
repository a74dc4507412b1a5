"""Jaccard self-join of shingle sets using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

All sets start in one bucket. Each bucket samples 1 / threshold signature positions on average and
splits by the token at each position, so a similar pair is expected to share one child bucket while
dissimilar pairs are quickly separated. Small buckets are compared by brute force, as are large
buckets whose sets are so similar that splitting would not shrink them. Independent runs raise
recall to the target, and all candidates are verified against the full texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    flatten,
    floor,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from marketmill.llm import links
from marketmill.llm.shingles import (
    SIGNATURE_LENGTH,
    SIGNATURE_TYPE,
    JaccardSimilarity,
    signatures,
)
from marketmill.llm.workers import make_sliced_udf
from marketmill.operators.joins import lookup_join
from marketmill.workspace import materialize

# Counting needs a shuffle but splitting does not, so buckets are counted only every few levels.
_LEVELS_BETWEEN_COUNTS = (3, 4, 4)
# How many standard errors below the threshold an estimate may lie and still be verified.
_ESTIMATE_TOLERANCE = 4
_DENSITY_BITS = 64
_MAX_RUNS = 500


@dataclass(frozen=True)
class SimilarityJoinSettings:
    """Similarity criteria and candidate search parameters for the self-join."""

    threshold: float = 0.8
    shingle_words: int = 5
    # Minimum probability of finding a pair whose similarity equals the threshold.
    recall: float = 0.99
    small_bucket: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def fewest_equal_tokens(self) -> float:
        standard_error = math.sqrt(
            SIGNATURE_LENGTH * self.threshold * (1 - self.threshold)
        )
        return SIGNATURE_LENGTH * self.threshold - _ESTIMATE_TOLERANCE * standard_error

    @property
    def runs(self) -> int:
        """Number of runs needed for the target recall, even if buckets are split at every level."""
        match_counts = np.arange(SIGNATURE_LENGTH + 1)
        binomial_coeffs = np.array(
            [math.comb(SIGNATURE_LENGTH, count) for count in match_counts], float
        )
        match_probs = (
            binomial_coeffs
            * self.threshold**match_counts
            * (1 - self.threshold) ** match_counts[::-1]
        )
        match_probs[match_counts < self.fewest_equal_tokens] = 0
        branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        collision_prob = 1.0
        for _ in range(sum(_LEVELS_BETWEEN_COUNTS)):
            child_collision_prob = collision_prob * match_counts / SIGNATURE_LENGTH
            collision_prob = 1 - (1 - child_collision_prob) ** branches * (
                1 - extra_branch_prob * child_collision_prob
            )
        for runs in range(1, _MAX_RUNS + 1):
            if match_probs @ (1 - (1 - collision_prob) ** runs) >= self.recall:
                return runs
        raise ValueError(f"a recall of {self.recall} is out of reach at this threshold")


def find_similar_documents(
    docs: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """Cluster near-duplicates, returning one row per `doc_id` with `class_id`, `n_links` and `kept`.

    Two documents are linked if the Jaccard similarity of their full-text shingle sets reaches the
    threshold. `n_links` counts a document's links, including exact duplicates. `class_id` is the
    smallest id in its connected component, and the document with that id is marked `kept`.

    A text that is null or has no words has no links. Rows with a null id are dropped. Rows that
    share an id are deduplicated, with one text chosen deterministically. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    shingle_width = settings.shingle_words
    texts = docs.select(col("doc_id").cast("bigint").alias("id"), "text").dropna(
        subset="id"
    )
    texts = texts.withColumn("version", xxhash64("text"))
    signature_udf = make_sliced_udf(
        spark, partial(signatures, width=shingle_width), SIGNATURE_TYPE
    )
    doc_signatures = texts.select(
        "id", "version", signature_udf("text").alias("signature")
    )
    doc_signatures = materialize(
        _deduplicate_by_id(doc_signatures).select("id", "signature.*")
    )
    members = materialize(links.group_exact_duplicates(doc_signatures))
    representatives = members.filter(col("id") == col("node"))
    candidate_groups = _find_candidate_groups(
        doc_signatures.join(representatives, "id").select("node", "tokens"), settings
    )
    nodes = _deduplicate_by_id(texts).join(representatives, "id")
    components = links.find_similarity_components(
        candidate_groups,
        nodes.selectExpr(
            "id AS node", "copies", "length(text) AS weight", "text AS payload"
        ),
        JaccardSimilarity(settings.threshold, shingle_width),
    )
    return links.propagate_to_duplicates(members, components).selectExpr(
        "id AS doc_id", "component AS class_id", "n_links", "id = component AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each `find_similar_documents` cluster."""
    canonical_ids = (
        find_similar_documents(docs, settings)
        .filter("kept")
        .select(col("doc_id").alias("id"))
    )
    keyed_docs = docs.select(
        col("doc_id").cast("bigint").alias("id"),
        xxhash64("text").alias("version"),
        struct("*").alias("row"),
    )
    return (
        _deduplicate_by_id(keyed_docs)
        .join(canonical_ids, "id", "left_semi")
        .select("row.*")
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    rank = row_number().over(Window.partitionBy("id").orderBy("version"))
    return df.withColumn("rank", rank).filter("rank = 1").drop("rank", "version")


def _find_candidate_groups(
    node_signatures: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Find candidate groups in `node_signatures` (node, tokens), processing all runs together."""
    root_buckets = [
        xxhash64(lit(settings.seed), lit(run)) for run in range(settings.runs)
    ]
    members, buckets = node_signatures, array(*root_buckets)
    small_bucket_dfs, dense_bucket_dfs = [], []
    for levels in _LEVELS_BETWEEN_COUNTS:
        candidates = materialize(
            _drop_singleton_buckets(
                _split_buckets(members, buckets, levels, settings.threshold)
            )
        )
        buckets = array("bucket")
        small_bucket_dfs.append(candidates.filter(col("size") <= settings.small_bucket))
        members = candidates.filter(col("size") > settings.small_bucket)
        if members.isEmpty():
            break
        dense_buckets = materialize(
            _find_dense_buckets(
                members.join(node_signatures, "node"), settings.threshold
            )
        )
        dense_bucket_dfs.append(
            lookup_join(members, dense_buckets, "bucket", "left_semi")
        )
        members = lookup_join(members, dense_buckets, "bucket", "left_anti").join(
            node_signatures, "node"
        )
    small_bucket_groups = links.map_cells(
        reduce(DataFrame.unionByName, small_bucket_dfs)
        .join(node_signatures, "node")
        .select("bucket", "node", "tokens"),
        ["bucket"],
        lambda bucket: _compare_all_pairs(bucket, settings.fewest_equal_tokens),
        links.GROUP_COLUMNS,
    )
    # A bucket that is dense, or still large at the last level, is verified in tiles as one group.
    large_bucket_groups = (
        df.selectExpr("bucket AS group", "anchor", "node")
        for df in [*dense_bucket_dfs, members]
    )
    return reduce(DataFrame.unionByName, large_bucket_groups, small_bucket_groups)


def _split_buckets(
    node_signatures: DataFrame, buckets: Column, levels: int, threshold: float
) -> DataFrame:
    """Split each node's `buckets` `levels` times, exploding only the last level into rows.

    A bucket's id is the hash of its path and also seeds its sampling of signature positions.
    """

    def get_child_buckets(bucket: Column) -> Column:
        def hash_child(branch: Column) -> Column:
            position = pmod(xxhash64(bucket, branch), lit(SIGNATURE_LENGTH)).cast("int")
            return xxhash64(bucket, branch, get("tokens", position))

        uniform_sample = pmod(xxhash64(bucket), lit(1 << 20)) / (1 << 20)
        return transform(
            sequence(lit(1), floor(uniform_sample + 1 / threshold)), hash_child
        )

    for _ in range(levels):
        buckets = flatten(transform(buckets, get_child_buckets))
    return node_signatures.select(explode(buckets).alias("bucket"), "node")


def _drop_singleton_buckets(members: DataFrame) -> DataFrame:
    sizes = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("node").alias("anchor")
    )
    return lookup_join(members, sizes.filter("size > 1"), "bucket")


def _find_dense_buckets(members: DataFrame, threshold: float) -> DataFrame:
    """Find dense buckets, whose children would together hold at least as many similar sets.

    Treat a token's lowest bit as a sign. Its mean over a bucket, squared and averaged over
    signature positions, estimates the mean pairwise similarity J. When sets share a common core,
    each child retains a fraction 2J / (1 + J) of the bucket, which equals the threshold when J is
    threshold / (2 - threshold).
    """
    mean_sign_exprs = (
        f"avg(2 * (tokens[{i}] & 1) - 1) AS sign_{i}" for i in range(_DENSITY_BITS)
    )
    sum_of_squares = " + ".join(f"pow(sign_{i}, 2)" for i in range(_DENSITY_BITS))
    is_dense = expr(sum_of_squares) / _DENSITY_BITS >= threshold / (2 - threshold)
    return (
        members.groupBy("bucket")
        .agg(*map(expr, mean_sign_exprs))
        .filter(is_dense)
        .select("bucket")
    )


def _compare_all_pairs(
    bucket: pa.StructArray, min_matching_tokens: float
) -> Iterator[np.ndarray]:
    tokens = bucket.field("tokens").flatten().to_numpy().reshape(len(bucket), -1)
    match_counts = (tokens[:, None] == tokens).sum(axis=2, dtype=np.int16)
    return links.find_similar_groups(
        bucket.field("node").to_numpy(), match_counts >= min_matching_tokens
    )
