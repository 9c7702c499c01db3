"""An inverted multi-index for unit vectors (Babenko and Lempitsky, 2012).

Each half of a vector has its own codebook, and an index cell is a pair of codes. Two small
codebooks therefore give a fine grid whose cells can be enumerated by distance without a full scan.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_KMEANS_ITERATIONS = 10

# Vectors per batch. Limits the size of the vector-to-centroid distance matrix held in memory.
_BATCH_ROWS = 1_024


def normalize_rows(values: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision, scaling first to avoid overflow and underflow."""
    scaled = values / np.abs(values).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and normalized vectors for each distinct vector dimension."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        yield indices, normalize_rows(
            vectors.take(indices).flatten().to_numpy().reshape(-1, dim)
        )


def _chunks(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(_BATCH_ROWS, len(rows), _BATCH_ROWS))


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _kmeans(points: np.ndarray, n_codes: int) -> np.ndarray:
    centroids = points[:n_codes].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [_distances(batch, centroids).argmin(1) for batch in _chunks(points)]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _multi_sequence(
    first_dists: np.ndarray, second_dists: np.ndarray, n_cells: int
) -> np.ndarray:
    """Return each row's nearest `n_cells` cells, ordered by the sum of both codebook distances.

    Both distance lists are sorted. Each code in the first keeps a cursor into the second, and each
    step emits the nearest cell on the frontier and advances its cursor.
    """
    rows = np.arange(len(first_dists))
    n_codes = second_dists.shape[1]
    first_codes, second_codes = (
        np.argsort(dists, kind="stable")[:, :n_cells]
        for dists in (first_dists, second_dists)
    )
    first_sorted = np.take_along_axis(first_dists, first_codes, axis=1)
    second_sorted = np.take_along_axis(second_dists, second_codes, axis=1)
    second_sorted = np.pad(second_sorted, ((0, 0), (0, 1)), constant_values=np.inf)
    cursors = np.zeros_like(first_codes)
    frontier = first_sorted + second_sorted[:, :1]
    cells = np.empty((len(rows), n_cells), np.int64)
    for step in range(n_cells):
        best = frontier.argmin(axis=1)
        cells[:, step] = (
            first_codes[rows, best] * n_codes + second_codes[rows, cursors[rows, best]]
        )
        cursors[rows, best] += 1
        frontier[rows, best] = (
            first_sorted[rows, best] + second_sorted[rows, cursors[rows, best]]
        )
    return cells


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks for the first and second halves of a vector, with one centroid per row."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_codes: int) -> "MultiIndex":
        """Train the codebooks on a sample of unit vectors, which must be in random order."""
        return cls(
            *(_kmeans(half, n_codes) for half in np.array_split(sample, 2, axis=1))
        )

    @property
    def n_cells(self) -> int:
        return len(self.first) * len(self.second)

    def nearest_cells(self, unit_vectors: np.ndarray, n_cells: int) -> np.ndarray:
        """Return each vector's nearest cells, starting with its assigned cell.

        Vectors are truncated or zero-padded to the index dimension.
        """
        split = self.first.shape[1]
        dim = self.first.shape[1] + self.second.shape[1]
        resized = np.pad(
            unit_vectors[:, :dim], ((0, 0), (0, max(dim - unit_vectors.shape[1], 0)))
        )
        distance_pairs = (
            (
                _distances(batch[:, :split], self.first),
                _distances(batch[:, split:], self.second),
            )
            for batch in _chunks(resized)
        )
        return np.vstack(
            [
                _multi_sequence(*pair, min(n_cells, self.n_cells))
                for pair in distance_pairs
            ]
        )


def is_candidate_pair(cells_a: np.ndarray, cells_b: np.ndarray) -> np.ndarray:
    """Return whether the vector assigned to the lower cell id probes the other's assigned cell."""
    assigned_a = cells_a[..., :1]
    assigned_b = cells_b[..., :1]
    return np.where(
        assigned_a <= assigned_b, cells_a == assigned_b, cells_b == assigned_a
    ).any(axis=-1)


def estimate_n_probes(
    index: MultiIndex, unit_vectors: np.ndarray, cosine: float, recall: float
) -> int:
    """Estimate how many cells to probe to reach `recall` for neighbours at similarity `cosine`.

    Pairs exactly at the threshold are the hardest to find. One such neighbour is generated in a
    random direction for each of `unit_vectors`.
    """
    orthogonal = np.random.default_rng(0).normal(size=unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    orthogonal /= np.maximum(
        np.linalg.norm(orthogonal, axis=1, keepdims=True), np.finfo(float).tiny
    )
    neighbours = cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal
    n_probes = 1
    while n_probes < index.n_cells:
        is_candidate = is_candidate_pair(
            index.nearest_cells(unit_vectors, n_probes),
            index.nearest_cells(neighbours, n_probes),
        )
        if is_candidate.mean() >= recall:
            break
        n_probes += 1 + n_probes // 4
    return min(n_probes, index.n_cells)
