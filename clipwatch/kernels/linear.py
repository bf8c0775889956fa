"""Principal axes, distances and rounding on small matrices."""

from __future__ import annotations

import numpy as np

DECIMALS = 6

# Axes with variance at or below this threshold contain only rounding noise.
NEGLIGIBLE_VARIANCE = 1e-9

# Floating-point error can leave a sum of decimal inputs a few ULPs short of an exact rounding tie.
_SUMMATION_TOLERANCE_FACTOR = 1 + 2e-15


def round_half_up(values: np.ndarray, decimals: int = DECIMALS) -> np.ndarray:
    """Round with Spark's semantics: ties round away from zero, and the result is never negative zero."""
    scale = 10.0**decimals
    return (
        np.trunc(
            values * (scale * _SUMMATION_TOLERANCE_FACTOR) + np.copysign(0.5, values)
        )
        / scale
        + 0.0
    )


def principal_axes(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all eigenvalues in descending order, and the top ``count`` unit eigenvectors as rows.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive. Ties within
    floating-point tolerance resolve to the first entry.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    axes = eigenvectors.T[::-1][:count]
    magnitudes = np.abs(axes)
    max_idx = np.argmax(
        magnitudes >= magnitudes.max(axis=1, keepdims=True) - 1e-12, axis=1
    )
    signs = np.sign(axes[np.arange(len(axes)), max_idx])
    return np.maximum(eigenvalues[::-1], 0.0), axes * signs[:, None]


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances between rows of ``left`` and ``right``, up to rounding error."""
    distances = left @ (-2 * right.T)
    distances += np.einsum("ij,ij->i", right, right)
    distances += np.einsum("ij,ij->i", left, left)[:, None]
    return distances
