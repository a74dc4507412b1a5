"""Geometric medians for groups of any size, computed in a few passes with a guaranteed error bound.

Each group's points are aggregated into polar cells around an initial estimate. Cells widen with
distance, so any group reduces to at most tens of thousands of cells, which one task can solve.
The cell means and variances give lower and upper bounds on the true sum of distances. The rare
group whose bounds are too far apart is aggregated again around its updated median.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    atan2,
    avg,
    col,
    collect_list,
    count,
    floor,
    greatest,
    hypot,
    lit,
    log,
    percentile_approx,
    struct,
    var_pop,
)

from marketmill.operators import weiszfeld
from marketmill.operators.joins import lookup_join
from marketmill.operators.unions import union_all
from marketmill.shipping import ship_package
from marketmill.workspace import materialize

RELATIVE_TOLERANCE = 0.0009
TOLERANCE_PER_POINT = 5e-7
_CELL_ANGLE = 2 * math.pi / 128
_INNERMOST_RADIUS = 1e-7


def compute_geometric_medians(points: DataFrame, key: str) -> DataFrame:
    """Return `point_count` and the geometric median (`x`, `y`) for each non-null key.

    The sum of distances exceeds the optimum by at most the two tolerances above. Iterates until
    every key meets that bound, and raises `ArithmeticError` if an iteration makes no progress.
    """
    ship_package(points.sparkSession)
    points = materialize(points.select(key, "x", "y"))
    estimates = points.groupBy(key).agg(
        *(percentile_approx(axis, 0.5, 100).alias(axis) for axis in ("x", "y"))
    )
    converged, previous_excess = [], math.inf
    while True:
        medians = materialize(
            _solve(_aggregate_polar_cells(points, estimates, key), key)
        )
        converged.append(medians.filter("excess <= 0"))
        estimates = medians.filter("excess > 0")
        num_unconverged, excess = estimates.agg(count("*"), F.sum("excess")).first()
        if not num_unconverged:
            return union_all(converged).drop("excess")
        if not excess < previous_excess:
            raise ArithmeticError(
                f"the error bound of {num_unconverged} medians cannot be proven"
            )
        previous_excess = excess


def _aggregate_polar_cells(
    points: DataFrame, estimates: DataFrame, key: str
) -> DataFrame:
    origins = estimates.select(
        key, col("x").alias("origin_x"), col("y").alias("origin_y")
    )
    dx = col("x") - col("origin_x")
    dy = col("y") - col("origin_y")
    ring = floor(log(greatest(hypot(dx, dy), lit(_INNERMOST_RADIUS))) / _CELL_ANGLE)
    sector = floor(atan2(dy, dx) / _CELL_ANGLE)
    return (
        lookup_join(points, origins, key)
        .groupBy(
            key, "origin_x", "origin_y", ring.alias("ring"), sector.alias("sector")
        )
        .agg(
            count("*").alias("weight"),
            avg(dx).alias("dx"),
            avg(dy).alias("dy"),
            (var_pop(dx) + var_pop(dy)).alias("variance"),
        )
        .drop("ring", "sector")
    )


def _solve(cells: DataFrame, key: str) -> DataFrame:
    """Compute each key's median from its bounded list of cells. `excess <= 0` means converged."""

    @arrow_udf("point_count bigint, dx double, dy double, excess double")
    def solve(cell_lists: pa.Array) -> pa.Array:
        weights, dx, dy, variances = map(np.asarray, cell_lists.flatten().flatten())
        point_sets = weiszfeld.PointSets(
            dx + 1j * dy, weights, np.asarray(cell_lists.value_lengths())
        )
        medians, lower_bound = weiszfeld.compute_weighted_medians(point_sets)
        distances = np.sqrt(
            np.abs(point_sets.points - point_sets.spread(medians)) ** 2 + variances
        )
        counts = point_sets.sum(weights)
        upper_bound = point_sets.sum(weights * distances)
        excess = (
            upper_bound
            - lower_bound * (1 + RELATIVE_TOLERANCE)
            - counts * TOLERANCE_PER_POINT
        )
        names = ["point_count", "dx", "dy", "excess"]
        return pa.StructArray.from_arrays(
            [counts, medians.real, medians.imag, excess], names
        )

    cell_lists = collect_list(struct("weight", "dx", "dy", "variance"))
    solved = cells.groupBy(key, "origin_x", "origin_y").agg(
        solve(cell_lists).alias("median")
    )
    return solved.select(
        key,
        "median.point_count",
        (col("origin_x") + col("median.dx")).alias("x"),
        (col("origin_y") + col("median.dy")).alias("y"),
        "median.excess",
    )
