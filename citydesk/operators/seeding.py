"""Initialize k-means centers from a single group's coarse grid. Runs on executors."""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_N_RESTARTS = 6
_MAX_ITERATIONS = 100


def _squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return sum((points[:, [axis]] - centers[:, axis]) ** 2 for axis in (0, 1))


def _run_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run weighted k-means with k-means++ seeding until convergence or the iteration limit."""
    centers, sampling_weights = points[:0], weights
    while len(centers) < k and sampling_weights.sum() > 0:
        centers = np.vstack(
            [centers, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * _squared_distances(points, centers).min(axis=1)
    for _ in range(_MAX_ITERATIONS):
        labels = _squared_distances(points, centers).argmin(axis=1)
        totals = np.bincount(labels, weights)
        sums = np.column_stack(
            [np.bincount(labels, weights * coords) for coords in points.T]
        )
        centers, previous_centers = sums[totals > 0] / totals[totals > 0, None], centers
        if np.array_equal(centers, previous_centers):
            break
    return centers


def initialize_centers(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return up to `k` centers from the lowest-inertia restart, independent of input order."""
    order = np.lexsort(points.T)
    points, weights = points[order], weights[order].astype(float)
    rng = np.random.default_rng(0)
    runs = (_run_kmeans(points, weights, k, rng) for _ in range(_N_RESTARTS))
    return min(
        runs,
        key=lambda centers: weights @ _squared_distances(points, centers).min(axis=1),
    )
