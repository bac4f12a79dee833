"""Singular values and right singular vectors of a small upper triangular matrix, by the qd algorithm.

Householder reflections make the matrix bidiagonal. The differential qd algorithm with shifts (dqds) then finds all
singular values with high relative accuracy, the small ones included, and a twisted factorisation at each of them gives
its vector without iteration. The cost grows with the cube of the matrix's width.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
_TINY = np.finfo(float).tiny
CLOSE = 1e-9  # relative distance of squared singular values below which vectors are made orthogonal one by one


def bidiagonalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``diagonal``, ``above`` and ``right`` with ``matrix = left @ bidiagonal @ right.T`` for some orthogonal ``left``."""
    a = np.array(matrix, float)
    n = len(a)
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.sqrt(x @ x), x[0])
        length = np.sqrt(v @ v)
        return v / length if length > 0 else v

    for k in range(n):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 2 < n:
            v = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One transform of the qd array, whose eigenvalues fall by ``shift``; None if that is more than the least of them."""
    new_q, new_e, d = [], [], q[0] - shift
    for k, above in enumerate(e):
        if d < 0:
            return None
        total = max(d + above, _TINY)
        ratio = q[k + 1] / total
        new_q.append(total)
        new_e.append(above * ratio)
        d = d * ratio - shift
    return None if d < 0 else ([*new_q, d], new_e)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """The squares of a bidiagonal matrix's singular values, the largest first."""
    found: list[float] = []
    scale = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))
    if scale == 0:
        return np.zeros(len(diagonal))
    waiting = [(((diagonal / scale) ** 2).tolist(), ((above / scale) ** 2).tolist(), 0.0)]
    while waiting:
        q, e, shifted = waiting.pop()
        while True:
            cut = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= _EPS**2 * (shifted + min(q[k], q[k + 1])) or e[k] <= _TINY), None)
            if cut is not None:
                waiting.append((q[: cut + 1], e[:cut], shifted))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            if not e:
                found.append(q[0] + shifted)
                break
            if q[0] < q[-1]:  # the same singular values from the other end, where the least ones converge faster
                q, e = q[::-1], e[::-1]
            # the lower eigenvalue of the last two rows is close to the least one, or too high: then less is tried
            x, y, z = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1], q[-2] * e[-1]
            guess = max(0.0, (x * y - z) / ((x + y) / 2 + np.hypot((x - y) / 2, np.sqrt(z))))
            for shift in (guess * (1 - 4 * _EPS), 0.9 * guess, 0.25 * guess, 0.0):
                if (stepped := _step(q, e, shift)) is not None:
                    (q, e), shifted = stepped, shifted + shift
                    break
    return np.sort(np.array(found))[::-1] * scale**2


def _twisted_vector(diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """The eigenvector of ``bidiagonal.T @ bidiagonal`` for the eigenvalue ``value``.

    Factorisations from the top and from the bottom meet where the remaining pivot is least.
    """
    n = len(diagonal)
    q, e, cross = diagonal**2, above**2, diagonal[:-1] * above
    top, bottom, down, up = np.empty(n), np.empty(n), np.empty(n - 1), np.empty(n - 1)
    tiny = _EPS**2 * max(value, _TINY)
    top[0], bottom[-1] = -value, q[-1] - value
    for k in range(n - 1):
        pivot = top[k] + q[k]
        pivot = pivot if abs(pivot) > tiny else tiny
        down[k], top[k + 1] = cross[k] / pivot, e[k] * top[k] / pivot - value
    for k in range(n - 2, -1, -1):
        pivot = bottom[k + 1] + e[k]
        pivot = pivot if abs(pivot) > tiny else tiny
        up[k], bottom[k] = cross[k] / pivot, q[k] * bottom[k + 1] / pivot - value
    twist = int(np.argmin(np.abs(top + bottom + value)))
    vector = np.zeros(n)
    vector[twist] = 1
    for k in range(twist - 1, -1, -1):
        vector[k] = -down[k] * vector[k + 1]
    for k in range(twist, n - 1):
        vector[k + 1] = -up[k] * vector[k]
    return vector / np.sqrt(vector @ vector)


def leading_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The squares of all singular values of ``matrix``, the largest first, and the first ``count`` right singular vectors
    as columns.

    There are fewer vectors if fewer singular values differ from zero. Vectors of equal singular values are any
    orthogonal ones of their space.
    """
    diagonal, above, right = bidiagonalize(matrix)
    values = squared_singular_values(diagonal, above)
    count = min(count, int((values > (len(values) * _EPS) ** 2 * values.max(initial=0)).sum()))
    draw, vectors = np.random.default_rng(1), np.zeros((len(values), count))
    for k in range(count):
        vector = _twisted_vector(diagonal, above, values[k])
        near = vectors[:, :k][:, values[:k] - values[k] <= CLOSE * values[k]]
        if near.shape[1]:
            vector -= near @ (near.T @ vector)
            if vector @ vector < 0.5:  # the same vector again: look for another one of this space
                bidiagonal = np.diag(diagonal) + np.diag(above, 1)
                lifted = bidiagonal.T @ bidiagonal - values[k] * (1 + 8 * _EPS) * np.eye(len(values))
                vector = draw.standard_normal(len(values))
                for _ in range(3):
                    vector = np.linalg.solve(lifted, vector - near @ (near.T @ vector))
                    vector /= np.sqrt(vector @ vector)
            vector -= near @ (near.T @ vector)
            vector /= np.sqrt(vector @ vector)
        vectors[:, k] = vector
    return values, right @ vectors
