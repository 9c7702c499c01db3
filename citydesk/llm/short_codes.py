"""Int8 quantization of unit vectors, with a guaranteed bound on their true cosine similarity."""

import numpy as np

from citydesk.llm.multi_index import normalize_rows

_MAX_CODE = np.iinfo(np.int8).max

# Larger than the double-precision rounding error of a squared distance.
_TOLERANCE = 1e-9


def quantize(unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's int8 code and quantization error (distance to the normalized code)."""
    scale = _MAX_CODE / np.abs(unit_vectors).max(axis=1, keepdims=True)
    codes = np.rint(unit_vectors * scale).astype(np.int8)
    return codes, np.linalg.norm(unit_vectors - normalize_rows(codes), axis=1)


def candidate_mask(
    a: np.ndarray,
    a_errors: np.ndarray,
    b: np.ndarray,
    b_errors: np.ndarray,
    min_cosine: float,
) -> np.ndarray:
    """Flag pairs of normalized codes in `a` and `b` whose original vectors may reach `min_cosine`.

    By the triangle inequality, the distance between two codes is at most the distance between their
    original vectors plus both quantization errors, so this filter has no false negatives.
    """
    max_distance = np.sqrt(2 - 2 * min_cosine) + a_errors[:, None] + b_errors
    return 2 - 2 * (a @ b.T) <= max_distance**2 + _TOLERANCE
