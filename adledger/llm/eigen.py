"""Leading eigenpairs of a symmetric matrix that is known only by its products.

Jacobi-Davidson: Rayleigh-Ritz in a growing subspace gives approximate
eigenvectors, and each of them that isn't exact yet asks for the correction that
would make it so.  Those projected equations are solved by a few steps of MINRES,
all in step with each other, so one product with a block of vectors serves all.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]


def _dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of equal columns."""
    return np.einsum("ij,ij->j", a, b)


def _ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.divide(a, b, out=np.zeros_like(a), where=b > 0)


def _corrections(product: Product, ritz: np.ndarray, values: np.ndarray, residual: np.ndarray, steps: int) -> np.ndarray:
    """For each column t: (A - value) t = -residual, everything projected off ``ritz``."""

    def shifted(t: np.ndarray) -> np.ndarray:
        t = product(t) - t * values
        return t - ritz @ (ritz.T @ t)

    out, rest = np.zeros_like(residual), -residual
    way, image = [rest], [shifted(rest)]
    for step in range(steps):
        size = _dot(image[0], image[0])
        length = _ratio(_dot(rest, image[0]), size)
        out += length * way[0]
        rest = rest - length * image[0]
        if step + 1 < steps:
            new_way, new_image = image[0], shifted(image[0])
            # Products of the last two directions make the new one orthogonal to all earlier ones.
            for old_way, old_image in zip(way, image):
                share = _ratio(_dot(new_image, old_image), _dot(old_image, old_image))
                new_way, new_image = new_way - share * old_way, new_image - share * old_image
            way, image = [new_way, way[0]], [new_image, image[0]]
    return out


def _new_directions(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormal columns that span what ``block`` adds to ``basis``."""
    block = block / np.maximum(np.linalg.norm(block, axis=0), 1e-300)
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
        left, size, _ = np.linalg.svd(block, full_matrices=False)
        block = left[:, size > 1e-10]
    return block


def leading_eigenpairs(
    product: Product, dimension: int, count: int, tolerance: float = 1e-13, inner_steps: int = 3, seed: int = 11
) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    A pair is locked once its residual is at most ``tolerance`` times the largest
    eigenvalue: it stays in the subspace and gets no more corrections.  Raises
    ArithmeticError if some pair doesn't get there.
    """
    count = min(count, dimension)
    largest_basis = min(dimension, 8 * count)
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(dimension, count)))[0]
    image = product(basis)
    for _ in range(500):
        values, mix = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        values, mix = values[::-1], mix[:, ::-1]
        ritz, ritz_image = basis @ mix[:, :count], image @ mix[:, :count]
        residual = ritz_image - ritz * values[:count]
        still_open = np.linalg.norm(residual, axis=0) > tolerance * abs(values[0])
        if not still_open.any() or basis.shape[1] == dimension:
            return values[:count], ritz
        if basis.shape[1] + still_open.sum() > largest_basis and largest_basis < dimension:
            basis, image = basis @ mix[:, : 3 * count], image @ mix[:, : 3 * count]
        new = _corrections(product, ritz, values[:count][still_open], residual[:, still_open], inner_steps)
        new = _new_directions(new, basis)
        if not new.shape[1]:
            break
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])
    raise ArithmeticError("the residuals didn't reach the tolerance")
