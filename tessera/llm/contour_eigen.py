"""Leading eigenvectors of a symmetric matrix by contour integration (the FEAST method).

A contour around an interval of the real line, integrated over the resolvent, projects random
vectors onto the eigenvectors with eigenvalues in the interval. The integral is a sum of a few
solves with the matrix shifted by complex numbers. The Rayleigh-Ritz method takes the
eigenvectors out of the projected space, and inertia counts tell how many there must be.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues sought within one contour, quadrature points on its upper half, and rounds at most.
MOST_INSIDE, POINTS, ROUNDS = 12, 8, 30


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a tridiagonal matrix with the same eigenvalues, by reflections."""
    a = matrix.astype(float).copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        norm = np.linalg.norm(v)
        if norm == 0:
            continue
        v[0] += np.copysign(norm, v[0])
        v /= np.linalg.norm(v)
        rest = a[k + 1 :, k + 1 :]
        p = rest @ v
        w = p - (p @ v) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1, k] = -np.copysign(norm, a[k + 1, k])
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, side: np.ndarray, shift: float) -> int:
    """Eigenvalues above ``shift``: the positive pivots of the shifted matrix (Sylvester's law of inertia)."""
    tiny = np.finfo(float).tiny ** 0.5
    pivot, count = 1.0, 0
    for d, s in zip((diagonal - shift).tolist(), [0.0, *(side**2).tolist()]):
        pivot = d - s / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        count += pivot > 0
    return count


def eigenpairs_within(matrix: np.ndarray, low: float, high: float, count: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, and their eigenvectors as columns."""
    size = len(matrix)
    scale = np.abs(matrix).sum(axis=1).max()
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = radius * np.exp(1j * np.pi / 2 * (nodes + 1))
    inner = min(size, 2 * count + 4)
    space = rng.standard_normal((size, inner))
    last = np.inf
    for _ in range(ROUNDS):
        projected = np.zeros_like(space)
        for turn, weight in zip(turns, weights):
            solved = np.linalg.solve((centre + turn) * np.eye(size) - matrix, space.astype(complex))
            projected += weight / 2 * (turn * solved).real
        basis = np.linalg.qr(projected)[0]
        values, small = np.linalg.eigh(basis.T @ matrix @ basis)
        space = basis @ small
        residuals = np.linalg.norm(matrix @ space - space * values, axis=0) / scale
        # The space is larger than need be, so other values can fall inside; true ones leave the least residual.
        inside = np.flatnonzero((values > low) & (values <= high))
        inside = np.sort(inside[np.argsort(residuals[inside])[:count]])
        residual = residuals[inside].max(initial=0)
        # Done when the vectors are as exact as doubles allow, or stop getting better.
        if len(inside) == count and (residual < 1e-15 or (residual < 1e-12 and residual > last / 2)):
            return values[inside], space[:, inside]
        last = residual
    raise ArithmeticError(f"found {len(inside)} of {count} eigenvalues between {low} and {high}")


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest eigenvalues of a positive semidefinite matrix, falling, and unit eigenvectors as columns.

    Eigenvalues that are zero within rounding are left out, so there may be fewer.
    """
    size = len(matrix)
    top = np.abs(matrix).sum(axis=1).max(initial=0.0) * (1 + 1e-9)
    if top == 0:
        return np.zeros(0), np.zeros((size, 0))
    rng = np.random.default_rng(0)
    diagonal, side = tridiagonal(matrix)
    # Nothing below this can be told from zero.
    floor = top * size * np.finfo(float).eps
    known = count_above(diagonal, side, floor)

    def located(rank: int) -> float:
        """The eigenvalue of that rank, 1 being the largest, as far as inertia counts can tell."""
        low, high = 0.0, top
        for _ in range(55):
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(diagonal, side, middle) >= rank else (low, middle)
        return (low + high) / 2

    near = [located(rank) for rank in range(1, min(most + 1, known) + 1)]
    while len(near) < known and near[-2] - near[-1] <= floor:
        near.append(located(len(near) + 1))
    if len(near) == known:
        near.append(0.0)
    # Contours pass through gaps, so equal eigenvalues stay together, even beyond ``most``. A gap that is
    # narrow against the group would leave eigenvalues outside barely damped.
    gaps = [high - low for high, low in zip(near, near[1:])]
    found, first = [], 0
    while first < len(gaps):
        width = {i: gaps[i] / (near[first] - near[i + 1]) for i in range(first, len(gaps)) if gaps[i] > floor}
        few = [i for i in width if i < first + MOST_INSIDE] or [min(width)]
        last = max([i for i in few if width[i] > 0.05] or [max(few, key=width.get)])
        margin = min(gaps[last], gaps[first - 1] if first else gaps[last]) / 2
        found.append(eigenpairs_within(matrix, near[last] - margin, near[first] + margin, last + 1 - first, rng)[1])
        first = last + 1
    # One more Rayleigh-Ritz step makes vectors of different parts orthogonal to the last digit.
    basis = np.linalg.qr(np.hstack(found))[0]
    values, small = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(-values)[:most]
    vectors = (basis @ small)[:, order]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))])
    return values[order], vectors * signs
