"""Exact integer matrix products by Strassen's algorithm ("Gaussian elimination is not optimal").

Each level uses seven block multiplications instead of eight. The extra additions would lose
precision with floats, but not with int64: even if a sum overflows, a result that fits is exact.
"""

import numpy as np

# Blocks are multiplied directly once any dimension is at most this size.
LEAF_SIZE = 32


def inner_products(
    left: np.ndarray, right: np.ndarray, leaf_size: int = LEAF_SIZE
) -> np.ndarray:
    """Compute `left @ right.T` for equal-width int64 matrices, with at least one Strassen step."""

    def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        if min(*a.shape, len(b)) <= leaf_size:
            return np.einsum("ik,jk->ij", a, b)
        return inner_products(a, b, leaf_size)

    a11, a12, a21, a22 = _split_quadrants(left)
    b11, b21, b12, b22 = _split_quadrants(right)
    m1 = multiply(a11 + a22, b11 + b22)
    m2 = multiply(a21 + a22, b11)
    m3 = multiply(a11, b12 - b22)
    m4 = multiply(a22, b21 - b11)
    m5 = multiply(a11 + a12, b22)
    m6 = multiply(a21 - a11, b11 + b12)
    m7 = multiply(a12 - a22, b21 + b22)
    result = np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])
    return result[: len(left), : len(right)]


def _split_quadrants(matrix: np.ndarray) -> list[np.ndarray]:
    """Return the four quadrants in row-major order, zero-padding odd dimensions first."""
    if any(dim % 2 for dim in matrix.shape):
        matrix = np.pad(matrix, [(0, dim % 2) for dim in matrix.shape])
    return [
        quadrant for half in np.vsplit(matrix, 2) for quadrant in np.hsplit(half, 2)
    ]
