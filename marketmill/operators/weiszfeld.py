"""Vectorised geometric medians of many small weighted point sets. Points are complex numbers."""

from __future__ import annotations

import numpy as np

_MAX_STEPS = 1000
_RELATIVE_GAP = 1e-5
_EPSILON = 1e-15


class PointSets:
    """Non-empty point sets concatenated into flat arrays; `sizes` holds each set's length."""

    def __init__(self, points: np.ndarray, weights: np.ndarray, sizes: np.ndarray):
        self.points = points
        self.weights = weights
        self.sizes = sizes
        self._starts = sizes.cumsum() - sizes

    def sum(self, point_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(point_values, self._starts)

    def spread(self, set_values: np.ndarray) -> np.ndarray:
        return set_values.repeat(self.sizes)

    def argmin(self, point_values: np.ndarray) -> np.ndarray:
        minima = self.spread(np.minimum.reduceat(point_values, self._starts))
        min_indices = np.flatnonzero(point_values == minima)
        return min_indices[min_indices.searchsorted(self._starts)]

    def only(self, set_mask: np.ndarray) -> PointSets:
        point_mask = self.spread(set_mask)
        return PointSets(
            self.points[point_mask], self.weights[point_mask], self.sizes[set_mask]
        )


def compute_weighted_medians(sets: PointSets) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's geometric median and a lower bound on its weighted sum of distances.

    Uses a modified Weiszfeld iteration starting at the origin. The nearest point's term is handled
    exactly, which avoids stalling at a data point or converging slowly toward one.
    """
    medians = np.zeros(len(sets.sizes), complex)
    lower_bounds = np.zeros(len(sets.sizes))
    active = np.arange(len(medians))
    for _ in range(_MAX_STEPS):
        if not active.size:
            break
        offsets = sets.points - sets.spread(medians[active])
        distances = np.abs(offsets)
        nearest = sets.argmin(distances)
        inv_dist_weights = sets.weights / np.maximum(distances, _EPSILON)
        inv_dist_weights[nearest] = 0
        bounds = np.maximum(
            lower_bounds[active], _dual_bounds(sets, offsets, inv_dist_weights, nearest)
        )
        lower_bounds[active] = bounds
        unconverged = sets.sum(sets.weights * distances) > bounds * (1 + _RELATIVE_GAP)
        medians[active[unconverged]] = _update_medians(sets, inv_dist_weights, nearest)[
            unconverged
        ]
        sets = sets.only(unconverged)
        active = active[unconverged]
    return medians, lower_bounds


def _update_medians(
    sets: PointSets, inv_dist_weights: np.ndarray, nearest: np.ndarray
) -> np.ndarray:
    nearest_points = sets.points[nearest]
    nearest_weights = sets.weights[nearest]
    direction = sets.sum(inv_dist_weights * (sets.points - sets.spread(nearest_points)))
    shrinkage = 1 - nearest_weights / np.maximum(np.abs(direction), nearest_weights)
    return nearest_points + direction * shrinkage / np.maximum(
        sets.sum(inv_dist_weights), _EPSILON
    )


def _dual_bounds(
    sets: PointSets,
    offsets: np.ndarray,
    inv_dist_weights: np.ndarray,
    nearest: np.ndarray,
) -> np.ndarray:
    """Compute a lower bound on each set's optimum from a feasible dual solution.

    The dual vectors must sum to zero, and no vector's norm may exceed its point's weight.
    """
    duals = inv_dist_weights * offsets
    nearest_weights = sets.weights[nearest]
    dual_sum = sets.sum(duals)
    duals[nearest] = (
        -dual_sum * nearest_weights / np.maximum(np.abs(dual_sum), nearest_weights)
    )
    residual = sets.spread(sets.sum(duals) / sets.sum(sets.weights))
    feasible_duals = (duals - sets.weights * residual) / (1 + np.abs(residual))
    return sets.sum((feasible_duals.conj() * offsets).real)
