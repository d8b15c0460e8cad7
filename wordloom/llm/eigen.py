"""Leading eigenvalues and eigenvectors of a small symmetric matrix.

Householder reflections make the matrix tridiagonal.  How many eigenvalues
of a tridiagonal matrix lie below a number is told by the signs of a short
recurrence (a Sturm count), so bisection finds the wanted ones without the
rest.  Inverse iteration then gives their eigenvectors; those of eigenvalues
that nearly coincide are made orthogonal to each other.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(np.float64).eps

#: Eigenvalues closer than this part of the matrix's size count as a cluster.
CLUSTER = 1e-3


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The diagonal, what stands beside it, and the unit vectors of the reflections, the first one first."""
    a = np.array(matrix, np.float64)
    reflections = []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        v = v / length if length else v
        reflections.append(v)
        a[k + 1 :, k:] -= 2 * np.outer(v, v @ a[k + 1 :, k:])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
    return a.diagonal().copy(), a.diagonal(-1).copy(), reflections


def count_below(diagonal: np.ndarray, beside: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix are less than each number of ``at``."""
    least = EPS * (np.abs(diagonal).max() + np.abs(beside).max(initial=0)) + np.finfo(np.float64).tiny
    count = np.zeros(len(at), int)
    q = np.ones(len(at))
    for d, squared in zip(diagonal, np.append(0, beside**2)):
        q = d - at - squared / q
        q[np.abs(q) < least] = -least
        count += q < 0
    return count


def leading_values(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, by bisection."""
    n = len(diagonal)
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    low, high = low - EPS * np.abs(low), high + EPS * np.abs(high) + np.finfo(np.float64).tiny
    wanted = n - np.arange(k)  # the i-th largest one has so many at or below it
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        below = count_below(diagonal, beside, middle) >= wanted
        low, high = np.where(below, low, middle), np.where(below, middle, high)


def solve_shifted(diagonal: np.ndarray, beside: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve (T - shift) y = right for the tridiagonal matrix T, with row exchanges; a pivot of zero counts as tiny."""
    n = len(diagonal)
    least = EPS * (np.abs(diagonal).max() + np.abs(beside).max(initial=0)) + np.finfo(np.float64).tiny
    y = right.copy()
    rows = np.zeros((n, 3))  # the pivot and what stands right of it
    current = np.array([diagonal[0] - shift, beside[0] if n > 1 else 0, 0.0])
    for i in range(n - 1):
        below = np.array([beside[i], diagonal[i + 1] - shift, beside[i + 1] if i + 2 < n else 0])
        if abs(below[0]) > abs(current[0]):
            current, below = below, current
            y[i], y[i + 1] = y[i + 1], y[i]
        if abs(current[0]) < least:
            current[0] = least
        factor = below[0] / current[0]
        rows[i] = current
        y[i + 1] -= factor * y[i]
        current = np.array([below[1] - factor * current[1], below[2] - factor * current[2], 0.0])
    rows[n - 1] = current if abs(current[0]) >= least else (least, 0, 0)
    for i in reversed(range(n)):
        right_of = sum(rows[i, j] * y[i + j] for j in (1, 2) if i + j < n)
        y[i] = (y[i] - right_of) / rows[i, 0]
    return y


def leading_pairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows."""
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(k), np.eye(len(matrix))[:k]
    diagonal, beside, reflections = tridiagonalise(matrix / scale)
    values = leading_values(diagonal, beside, k)
    size = np.abs(diagonal).max() + 2 * np.abs(beside).max(initial=0)
    draw = np.random.default_rng(0)
    vectors = np.zeros((k, len(matrix)))
    for i in range(k):
        first = i
        while first and values[first - 1] - values[first] < CLUSTER * size:
            first -= 1
        y = draw.standard_normal(len(matrix))
        for _ in range(4):
            y = solve_shifted(diagonal, beside, values[i], y / np.abs(y).max())
            y /= np.linalg.norm(y)
            for _ in range(2):
                y -= vectors[first:i].T @ (vectors[first:i] @ y)
            y /= np.linalg.norm(y)
        vectors[i] = y
    for at, v in reversed(list(enumerate(reflections))):
        vectors[:, at + 1 :] -= 2 * np.outer(vectors[:, at + 1 :] @ v, v)
    values = np.einsum("ki,ij,kj->k", vectors, matrix, vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[order]
