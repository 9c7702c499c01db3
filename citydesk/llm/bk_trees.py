"""Vectorized BK-trees over 64-bit fingerprints, built and searched level by level.

A forest is an array of fingerprints split into trees by `offsets`; each tree's first entry is its
root. Every other node has a `branch`: its parent's index within the tree times `FAN_OUT`, plus its
Hamming distance from that parent. No two children of a node have the same distance.
"""

from collections.abc import Iterator

import numpy as np

FAN_OUT = 65

# Number of probes searched per batch, which limits how many nodes are visited at once.
_PROBE_BATCH_SIZE = 512


def _root_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the root index of each node's tree."""
    return np.repeat(offsets[:-1], np.diff(offsets))


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def build_trees(fingerprints: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each node's `branch` (-1 for roots), as if the nodes were inserted sequentially."""
    roots = _root_indices(offsets)
    branches = np.full(len(fingerprints), -1)
    pending = np.flatnonzero(roots != np.arange(len(roots)))
    parents = roots[pending]
    while len(pending):
        keys = parents * FAN_OUT + _hamming_distance(
            fingerprints[pending], fingerprints[parents]
        )
        unique_keys, first_idx, inverse = np.unique(
            keys, return_index=True, return_inverse=True
        )
        children = pending[first_idx]
        branches[children] = unique_keys - roots[children] * FAN_OUT
        is_pending = children[inverse] != pending
        pending = pending[is_pending]
        parents = children[inverse][is_pending]
    return branches


def search(
    fingerprints: np.ndarray,
    branches: np.ndarray,
    offsets: np.ndarray,
    probes: np.ndarray,
    probe_tree_indices: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (probe, fingerprint) pairs within Hamming distance `radius`.

    Each probe searches only its own tree, and exact matches are excluded. By the triangle
    inequality, a probe at distance d from a node only needs to follow the branches from
    d - radius to d + radius.
    """
    children = np.flatnonzero(branches >= 0)
    keys = branches[children] + _root_indices(offsets)[children] * FAN_OUT
    order = np.argsort(keys)
    children, keys = children[order], keys[order]
    for start in range(0, len(probes), _PROBE_BATCH_SIZE):
        batch = slice(start, start + _PROBE_BATCH_SIZE)
        active_probes = probes[batch]
        nodes = offsets[probe_tree_indices[batch]]
        while len(nodes):
            distance = _hamming_distance(active_probes, fingerprints[nodes])
            if (is_match := (distance > 0) & (distance <= radius)).any():
                yield active_probes[is_match], fingerprints[nodes[is_match]]
            low = keys.searchsorted(nodes * FAN_OUT + np.maximum(distance - radius, 0))
            high = keys.searchsorted(
                nodes * FAN_OUT + np.minimum(distance + radius + 1, FAN_OUT)
            )
            n_candidates = high - low
            candidate_indices = np.repeat(high - n_candidates.cumsum(), n_candidates)
            candidate_indices += np.arange(len(candidate_indices))
            active_probes = np.repeat(active_probes, n_candidates)
            nodes = children[candidate_indices]
