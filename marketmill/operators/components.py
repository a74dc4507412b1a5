"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a `min` aggregation and a join, so adjacency lists are never collected. The number
of steps is logarithmic rather than linear in path length.
"""

from __future__ import annotations

from itertools import repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from marketmill.operators.joins import lookup_join
from marketmill.workspace import materialize, run_checkpointed_steps


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each connected `node` with its `component`, the smallest node reachable from it."""
    edges = df.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    star_steps = repeat(lambda edges: _small_star(_large_star(edges)))
    edges = run_checkpointed_steps(
        materialize(edges), star_steps, until=_is_star_forest
    )
    roots = edges.select(col("low").alias("high"), "low").distinct()
    return edges.unionByName(roots).withColumnsRenamed(
        {"high": "node", "low": "component"}
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup_join(edges, min_neighbours, "low", "left")
    return joined.select("high", coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its other smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    joined = lookup_join(edges, _get_min_neighbours(edges), "high")
    return joined.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), bool_or(col("end") == "high").alias("has_smaller")
    )
    return degrees.filter(col("has_smaller") & (col("degree") > 1)).isEmpty()
