"""Leading eigenvalues and eigenvectors of a symmetric matrix.

Householder reflections make the matrix tridiagonal, counting sign changes
(Sturm counts) brackets each wanted eigenvalue by bisection, and inverse
iteration gives its vector. Vectors of close eigenvalues are made orthogonal to
each other in every iteration. The matrix has one row for each dimension of the
data, so its size does not depend on the number of rows behind it.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
#: Eigenvalues closer than this share of the matrix's norm form a cluster.
CLUSTER = 1e-3


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, off-diagonal, reflections) of the tridiagonal matrix similar to ``a``.

    Row k of ``reflections`` is the unit vector v of the k-th reflection I - 2vv', or zero if none was needed.
    """
    a = np.array(a, float)
    n = len(a)
    reflections = np.zeros((max(n - 2, 0), n))
    for k in range(n - 2):
        v = reflections[k]
        v[k + 1:] = a[k + 1:, k]
        if not v[k + 2:].any():
            v[:] = 0
            continue
        v[k + 1] += np.copysign(np.linalg.norm(v), v[k + 1])
        v /= np.linalg.norm(v)
        p = a @ v
        w = 2 * (p - (v @ p) * v)
        a -= np.outer(v, w) + np.outer(w, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), reflections


def count_below(d: np.ndarray, e: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each of ``x``: the negative pivots of T - x."""
    tiny = EPS * EPS * max(1.0, np.abs(d).max() + np.abs(e).max(initial=0)) + np.finfo(float).tiny
    q, below = d[0] - x, np.zeros(len(x), int)
    for i in range(len(d)):
        if i:
            q = d[i] - x - e[i - 1] ** 2 / q
        q = np.where(np.abs(q) < tiny, -tiny, q)
        below += q < 0
    return below


def leading_values(d: np.ndarray, e: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of the tridiagonal matrix, falling."""
    reach = np.zeros(len(d))
    reach[1:] += np.abs(e)
    reach[:-1] += np.abs(e)
    slack = EPS * len(d) * (np.abs(d) + reach).max() + np.finfo(float).tiny
    low, high = np.full(k, (d - reach).min() - slack), np.full(k, (d + reach).max() + slack)
    rank = len(d) - np.arange(k)  # the value of rank r has r - 1 values below it
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(d, e, middle) >= rank
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def solve_shifted(d: np.ndarray, e: np.ndarray, x: float, b: np.ndarray, least: float) -> np.ndarray:
    """A solution of (T - x) y = b by elimination with row exchanges; pivots are kept from vanishing."""
    n = len(d)
    rows = np.zeros((n, 3))  # each row from its pivot on
    rows[:, 0] = d - x
    rows[:-1, 1] = e
    b = b.copy()
    for i in range(n - 1):
        under = np.array([e[i], rows[i + 1, 0], rows[i + 1, 1]])
        if abs(under[0]) > abs(rows[i, 0]):
            rows[i], under = under, rows[i].copy()
            b[i], b[i + 1] = b[i + 1], b[i]
        if abs(rows[i, 0]) < least:
            rows[i, 0] = least
        factor = under[0] / rows[i, 0]
        rows[i + 1] = [under[1] - factor * rows[i, 1], under[2] - factor * rows[i, 2], 0]
        b[i + 1] -= factor * b[i]
    if abs(rows[-1, 0]) < least:
        rows[-1, 0] = least
    y = np.zeros(n + 2)
    for i in range(n - 1, -1, -1):
        y[i] = (b[i] - rows[i, 1] * y[i + 1] - rows[i, 2] * y[i + 2]) / rows[i, 0]
    return y[:n]


def leading(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of symmetric ``a``, falling, and their unit eigenvectors as rows.

    The entry of greatest size in each vector is positive. Within a multiple
    eigenvalue the vectors are one orthogonal basis of many.
    """
    n = len(a)
    k = min(k, n)
    if not k:
        return np.zeros(0), np.zeros((0, n))
    norm = np.abs(a).max()
    if not norm:
        return np.zeros(k), np.eye(k, n)
    d, e, reflections = tridiagonal(a / norm)
    values = leading_values(d, e, k)
    size = max(1.0, np.abs(values).max())
    least = EPS * size
    vectors, random = np.zeros((k, n)), np.random.default_rng(0)
    begin = 0  # of the cluster
    for i in range(k):
        if i and values[i - 1] - values[i] > CLUSTER * size:
            begin = i
        near = vectors[begin:i]
        y = random.standard_normal(n)
        for _ in range(5):
            y = solve_shifted(d, e, values[i], y / np.linalg.norm(y), least)
            for _ in range(2):  # once leaves rounding errors of the first subtraction
                y = y / np.linalg.norm(y)
                y = y - near.T @ (near @ y)
        vectors[i] = y / np.linalg.norm(y)
    for v in reflections[::-1]:
        vectors -= 2 * np.outer(vectors @ v, v)
    vectors *= np.sign(vectors[np.arange(k), np.abs(vectors).argmax(axis=1)])[:, None]
    return values * norm, vectors
