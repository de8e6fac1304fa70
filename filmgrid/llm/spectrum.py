"""Leading eigenvalues of a symmetric matrix by slicing its spectrum.

The pivots of the factorisation L D Lᵀ of a shifted matrix have as many positive
signs as the matrix has eigenvalues above the shift.  Counting at a few shifts
encloses the eigenvalue of a given number.  Rayleigh quotient iteration started
there converges cubically, and counts just below and above its result prove
that it is the eigenvalue asked for.
"""

from __future__ import annotations

import numpy as np


def tridiagonal(matrix: np.ndarray) -> tuple[list[float], list[float]]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = np.array(matrix, dtype=float)
    off = []
    for k in range(len(a) - 1):
        column = a[k + 1 :, k].copy()
        size = float(np.linalg.norm(column))
        off.append(size**2)
        column[0] += np.copysign(size, column[0])
        length = np.linalg.norm(column)
        if length > 0:
            v = column / length
            rest = a[k + 1 :, k + 1 :]
            w = rest @ v
            w -= (v @ w) * v
            rest -= 2 * (np.outer(v, w) + np.outer(w, v))
    return np.diag(a).tolist(), off


def count_above(form: tuple[list[float], list[float]], shift: float, tiny: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the shifted tridiagonal matrix."""
    diagonal, off = form
    pivot, found = 1.0, 0
    for d, e in zip(diagonal, [0.0, *off]):
        pivot = d - shift - e / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        found += pivot > 0
    return found


def _iterate(
    matrix: np.ndarray, shift: float, others: np.ndarray, tiny: float, seed: int
) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its unit vector, at right angles to ``others`` (rows)."""

    def solve(at: float, vector: np.ndarray) -> np.ndarray:
        try:
            found = np.linalg.solve(matrix - at * identity, vector)
        except np.linalg.LinAlgError:
            found = np.linalg.solve(matrix - (at + tiny) * identity, vector)
        found /= np.linalg.norm(found)
        for _ in range(2):
            found -= others.T @ (others @ found)
            found /= np.linalg.norm(found)
        return found

    identity = np.eye(len(matrix))
    vector = np.random.default_rng(seed).standard_normal(len(matrix))
    for _ in range(3):
        vector = solve(shift, vector)
    best = None
    for _ in range(12):
        value = float(vector @ matrix @ vector)
        residual = float(np.linalg.norm(matrix @ vector - value * vector))
        if best is not None and residual >= best[0]:
            break
        best = (residual, value, vector)
        vector = solve(value, vector)
    return best[1], best[2]


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit vectors as rows.

    ``matrix`` is a covariance (no negative eigenvalues).  Eigenvalues that
    rounding cannot tell from 0 are left out, so fewer may come back.  Vectors
    of equal eigenvalues are at right angles to each other.
    """
    total = float(np.trace(matrix))
    tiny = max(len(matrix) * np.finfo(float).eps * total, np.finfo(float).tiny)
    form = tridiagonal(matrix)
    values, vectors = [], np.zeros((0, len(matrix)))
    high = total + tiny
    for number in range(1, min(count, len(matrix)) + 1):
        low = 4 * tiny
        if count_above(form, low, tiny * 1e-3) < number:
            break
        while True:
            for _ in range(8):
                middle = (low + high) / 2
                if count_above(form, middle, tiny * 1e-3) >= number:
                    low = middle
                else:
                    high = middle
            value, vector = _iterate(matrix, (low + high) / 2, vectors, tiny, number)
            proved = (
                count_above(form, value - 4 * tiny, tiny * 1e-3) >= number
                and count_above(form, value + 4 * tiny, tiny * 1e-3) < number
            )
            if proved or high - low <= tiny:
                break
        values.append(value)
        vectors = np.vstack([vectors, vector])
        # The next eigenvalue is no larger; equal ones differ by rounding alone.
        high = value + 8 * tiny
    return np.array(values), vectors
