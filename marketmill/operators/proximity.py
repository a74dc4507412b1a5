"""Exact radius counts and nearest-neighbour distances without a cross join of points and sites.

Sites are aggregated into a hierarchical grid of cubic cells around the unit sphere. Each point
traverses the levels using equi-joins: a cell fully inside the radius contributes its total weight,
and a cell is expanded only if it crosses the radius boundary or may contain the nearest site. A
dense cluster of sites therefore takes a single row for points inside it or far away from it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    when,
)

from marketmill.functions.geo import EARTH_RADIUS_KM, great_circle_km, unit_vector
from marketmill.operators.joins import lookup_join
from marketmill.workspace import materialize

_AXES = ("x", "y", "z")
# Level 0 is the eight octants. Each level divides the edge length by four, down to about 25 metres.
_MAX_DEPTH = 9
# Traversal stops at the first level where no cell has more distinct site locations than this.
LEAF_SITES = 32
# Tolerance on the unit sphere (about 6 mm on Earth) so rounding error cannot misclassify a cell.
_MARGIN = 1e-9


def compute_site_coverage(
    points: DataFrame,
    sites: DataFrame,
    key: str,
    radius_km: float,
    max_leaf_sites: int = LEAF_SITES,
) -> DataFrame:
    """Add `nearby` (total site `weight` within the radius) and `nearest_km` to each point.

    `nearest_km` is the distance to the nearest site, even if it is outside the radius. Both inputs
    must have finite `lat` and `lng`, and `key` must be a unique, non-null point identifier.
    """
    sites = sites.groupBy("lat", "lng").agg(F.sum("weight").alias("weight"))
    sites = materialize(sites.withColumns(unit_vector("lat", "lng")))
    cells = materialize(_summarize_cells(sites))
    max_split_level = (
        cells.filter(col("positions") > max_leaf_sites).agg(F.max("level")).first()[0]
    )
    leaf_level = min((max_split_level or 0) + 1, _MAX_DEPTH)

    octants = explode(sequence(lit(0), lit(7).cast("bigint")))
    frontier = (
        points.select(key, "lat", "lng", octants.alias("parent"))
        .withColumns(unit_vector("lat", "lng"))
        .withColumns({"nearby": lit(0), "counted": lit(False)})
    )
    for level in range(1, leaf_level + 1):
        frontier = _expand_frontier(
            frontier, cells.filter(col("level") == level), key, radius_km
        )

    leaves = sites.select(
        _cell_id(lit(leaf_level)).alias("parent"),
        col("lat").alias("site_lat"),
        col("lng").alias("site_lng"),
        "weight",
    )
    distance_km = great_circle_km("lat", "lng", "site_lat", "site_lng")
    coverage = (
        lookup_join(frontier, leaves, "parent")
        .groupBy(key)
        .agg(
            (F.max("nearby") + _uncounted_weight(distance_km <= radius_km)).alias(
                "nearby"
            ),
            F.min(distance_km).alias("nearest_km"),
        )
    )
    return points.join(coverage, key, "left").fillna({"nearby": 0})


def _cell_id(level: Column) -> Column:
    cells_per_axis = (2 * F.pow(4.0, level)).cast("bigint")
    cell = lit(0)
    for axis in _AXES:
        cell = cell * cells_per_axis + least(
            floor((col(axis) + 1) / 2 * cells_per_axis), cells_per_axis - 1
        )
    return cell


def _summarize_cells(sites: DataFrame) -> DataFrame:
    """Compute the weight, location count and bounding box of each non-empty cell from level 1."""
    level = col("level")
    return (
        sites.withColumn("level", explode(sequence(lit(1), lit(_MAX_DEPTH))))
        .groupBy(
            level, _cell_id(level - 1).alias("parent"), _cell_id(level).alias("cell")
        )
        .agg(
            F.sum("weight").alias("weight"),
            count("*").alias("positions"),
            *(F.min(axis).alias(f"min_{axis}") for axis in _AXES),
            *(F.max(axis).alias(f"max_{axis}") for axis in _AXES),
        )
    )


def _expand_frontier(
    frontier: DataFrame, cells: DataFrame, key: str, radius_km: float
) -> DataFrame:
    """Expand each point's candidate cells into their children and prune by distance bounds."""
    chord = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    gaps = [
        (expr(f"min_{axis} - {axis}"), expr(f"{axis} - max_{axis}")) for axis in _AXES
    ]
    bounds = {
        "near": _euclidean_norm([greatest(*gap, lit(0.0)) for gap in gaps]) - _MARGIN,
        "far": _euclidean_norm([least(*gap) for gap in gaps]) + _MARGIN,
    }
    min_dist, max_dist = col("near"), col("far")
    point_window = Window.partitionBy(key)
    state_updates = {
        "nearby": col("nearby")
        + _uncounted_weight(max_dist < chord).over(point_window),
        "counted": col("counted") | (max_dist < chord),
        "may_be_nearest": min_dist <= F.min(max_dist).over(point_window),
        "parent": col("cell"),
    }
    return (
        lookup_join(frontier, cells, "parent")
        .withColumns(bounds)
        .withColumns(state_updates)
        .filter(col("may_be_nearest") | (~col("counted") & (min_dist <= chord)))
        .select(*frontier.columns)
    )


def _uncounted_weight(is_inside: Column) -> Column:
    return F.sum(when(~col("counted") & is_inside, col("weight")).otherwise(0))


def _euclidean_norm(vector: list[Column]) -> Column:
    return sqrt(sum(component * component for component in vector))
