"""Exact int64 matrix multiplication with Strassen's algorithm (1969): seven half-size products instead of eight.

NumPy has no fast kernel for integer matrix multiplication, so replacing products with additions is faster even on
small tiles. The identities hold in any ring, so intermediate sums may overflow and the result is still exact as long
as it fits in 64 bits.
"""

import numpy as np


def _split_quadrants(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    mid_row = matrix.shape[0] // 2
    mid_col = matrix.shape[1] // 2
    return (
        matrix[:mid_row, :mid_col],
        matrix[:mid_row, mid_col:],
        matrix[mid_row:, :mid_col],
        matrix[mid_row:, mid_col:],
    )


def _multiply(left: np.ndarray, right: np.ndarray, levels: int) -> np.ndarray:
    if not levels:
        return left @ right
    (a11, a12, a21, a22), (b11, b12, b21, b22) = _split_quadrants(
        left
    ), _split_quadrants(right)
    m1 = _multiply(a11 + a22, b11 + b22, levels - 1)
    m2 = _multiply(a21 + a22, b11, levels - 1)
    m3 = _multiply(a11, b12 - b22, levels - 1)
    m4 = _multiply(a22, b21 - b11, levels - 1)
    m5 = _multiply(a11 + a12, b22, levels - 1)
    m6 = _multiply(a21 - a11, b11 + b12, levels - 1)
    m7 = _multiply(a12 - a22, b21 + b22, levels - 1)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])


def strassen_product(
    left: np.ndarray, right: np.ndarray, levels: int = 2
) -> np.ndarray:
    """Compute ``left @ right`` for any compatible shapes, zero-padding each dimension to a multiple of ``2**levels``."""
    padded = (
        np.pad(matrix, [(0, -size % 2**levels) for size in matrix.shape])
        for matrix in (left, right)
    )
    return _multiply(*padded, levels)[: left.shape[0], : right.shape[1]]
