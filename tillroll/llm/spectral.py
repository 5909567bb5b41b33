"""Eigenvectors of symmetric matrices by spectral divide and conquer.

The polar factor of the matrix less a shift has the eigenvalue 1 for every eigenvalue above the
shift and -1 for every one below. It gives the projectors on both invariant subspaces, and the
matrix is solved within each of them. Polar factors come from dynamically weighted Halley steps,
each a QR decomposition.
"""

from __future__ import annotations

import numpy as np

# What a matrix's entries may differ by from rounding alone, as a share of its norm.
ROUNDING = 1e-14


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric, regular matrix."""
    size = len(matrix)
    x, low = matrix / np.linalg.norm(matrix), 1e-16  # no singular value of x is below low
    while True:
        # The weights lift the smallest singular value as far as a step can.
        ratio = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + ratio)
        a = root + np.sqrt(8 - 4 * ratio + 8 * (2 - low**2) / (low**2 * root)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        x = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        x = (x + x.T) / 2
        if 1 - low < 1e-8:  # steps converge with the third power
            return x
        low = min(low * (a + b * low**2) / (1 + c * low**2), 1.0)


def _split(matrix: np.ndarray, shift: float, chance: np.random.Generator) -> tuple[np.ndarray, int]:
    """An orthogonal basis whose first k columns span the eigenvectors above ``shift``, and k."""
    size = len(matrix)
    projector = (polar_factor(matrix - shift * np.eye(size)) + np.eye(size)) / 2
    above = int(round(np.trace(projector)))
    basis = projector @ chance.standard_normal((size, above))
    basis = projector @ np.linalg.qr(basis)[0]
    return np.linalg.qr(basis, mode="complete")[0], above


def _solve(matrix: np.ndarray, rounding: float, chance: np.random.Generator) -> np.ndarray:
    size = len(matrix)
    diagonal = np.diag(matrix)
    if np.linalg.norm(matrix - np.diag(diagonal)) <= rounding / 10:
        return np.eye(size)
    # The mean of the eigenvalues lies between the outer ones. Where a shift meets an eigenvalue,
    # the subspaces don't come apart and the next one is taken.
    spread = np.linalg.norm(matrix - diagonal.mean() * np.eye(size)) / np.sqrt(size)
    shifts = [np.median(diagonal), diagonal.mean(), *(diagonal.mean() + spread * chance.uniform(-1, 1, 30))]
    best = None
    for shift in shifts:
        basis, above = _split(matrix, shift, chance)
        if not 0 < above < size:
            continue
        turned = basis.T @ matrix @ basis
        left_over = np.linalg.norm(turned[:above, above:])
        if best is None or left_over < best[0]:
            best = left_over, basis, above, (turned + turned.T) / 2
        if left_over <= rounding:
            break
    if best is None:  # all eigenvalues are equal but for rounding
        return np.eye(size)
    _, basis, above, turned = best
    return np.hstack([
        basis[:, :above] @ _solve(turned[:above, :above], rounding, chance),
        basis[:, above:] @ _solve(turned[above:, above:], rounding, chance),
    ])


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns."""
    norm = np.linalg.norm(matrix)
    vectors = _solve(matrix, ROUNDING * norm, np.random.default_rng(0)) if norm else np.eye(len(matrix))
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
