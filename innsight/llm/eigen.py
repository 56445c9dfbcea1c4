"""Eigenvectors of symmetric matrices: a fast start in single precision, then refined."""

from __future__ import annotations

import numpy as np

#: Eigenvalues closer than this share of the largest one are told apart in a problem of their own.
CLOSE = 1e-4
#: Refining steps at most; each about doubles the number of right digits.
STEPS = 12


def _clusters(values: np.ndarray) -> np.ndarray:
    """Number of the cluster of close eigenvalues that each value belongs to."""
    order = np.argsort(values)
    cluster = np.empty(len(values), int)
    cluster[order] = np.cumsum(np.r_[0, np.diff(values[order]) > CLOSE * np.abs(values).max(initial=0)])
    return cluster


def _turn_clusters(matrix: np.ndarray, vectors: np.ndarray, cluster: np.ndarray) -> None:
    """Turn the vectors of each cluster so that they diagonalise their own block."""
    for number in np.flatnonzero(np.bincount(cluster) > 1):
        base = vectors[:, cluster == number]
        block = base.T @ matrix @ base
        # Without its mean the block keeps the digits in which the values differ.
        block -= np.trace(block) / len(block) * (base.T @ base)
        vectors[:, cluster == number] = base @ np.linalg.eigh(((block + block.T) / 2).astype(float))[1]


def _refine(matrix: np.ndarray, vectors: np.ndarray, cluster: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, and the change that makes the vectors better, by the step of Ogita and Aishima.

    It only takes matrix products. Within a cluster it restores right angles alone.
    """
    short = np.eye(len(matrix)) - vectors.T @ vectors
    inner = vectors.T @ matrix @ vectors
    values = np.diag(inner) / (1 - np.diag(short))
    apart = cluster[:, None] != cluster
    gap = np.where(apart, values - values[:, None], 1)
    return values, vectors @ np.where(apart, (inner + values * short) / gap, short / 2)


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors (columns), to double precision.

    The steps run in the widest floating point type of the machine.
    """
    scale = np.abs(matrix).max(initial=0) or 1.0
    wide = np.asarray(matrix, np.longdouble) / scale
    values, vectors = np.linalg.eigh(wide.astype(np.float32))
    vectors, cluster = vectors.astype(np.longdouble), _clusters(values)
    for _ in range(STEPS):
        _turn_clusters(wide, vectors, cluster)
        values, change = _refine(wide, vectors, cluster)
        vectors += change
        if np.abs(change).max(initial=0) < 1e-15:
            break
    order = np.argsort(-values)
    return (values[order] * scale).astype(float), vectors[:, order].astype(float)
