"""Fit multiple ridge regressions in a single pass over the data."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for ridge regression: the summed cross products of ``(1, features..., label)``.

    Moments of disjoint sets are additive, so one pass covers every training window and penalty.
    """

    products: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.products + other.products)

    @property
    def rows(self) -> int:
        """The number of rows aggregated."""
        return int(self.products[0, 0])

    def ridge(self, alpha: float) -> tuple[float, list[float]]:
        """Return the unpenalised intercept and coefficients ``w`` minimising squared error + ``alpha * ||w||^2``."""
        means = self.products[0, 1:] / self.rows
        scatter = self.products[1:, 1:] - self.rows * np.outer(means, means)
        coefficients = np.linalg.solve(
            scatter[:-1, :-1] + alpha * np.eye(len(means) - 1), scatter[:-1, -1]
        )
        return float(means[-1] - means[:-1] @ coefficients), coefficients.tolist()


def sum_moments(
    df: DataFrame,
    by: Sequence[Column | str],
    feature_cols: Sequence[str],
    label_col: str,
) -> dict[tuple, Moments]:
    """Compute the moments of each group and collect them to the driver.

    Groups can be of any size but should be few in number. The input must not contain nulls.
    """
    terms = ["1D", *(f"`{name}`" for name in (*feature_cols, label_col))]
    products_sql = ", ".join(
        f"sum({left} * {right})"
        for left, right in combinations_with_replacement(terms, 2)
    )
    upper_indices = np.triu_indices(len(terms))
    moments = {}
    for *group_key, sums in (
        df.groupBy(*by).agg(F.expr(f"array({products_sql}) AS sums")).collect()
    ):
        matrix = np.empty((len(terms), len(terms)))
        matrix[upper_indices] = matrix.T[upper_indices] = sums
        moments[tuple(group_key)] = Moments(matrix)
    return moments
