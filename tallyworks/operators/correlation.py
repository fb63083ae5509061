"""Pearson correlation from per-cell moments, which can be computed once and then reused or pooled by any grouping."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.numbers import clamp

# Relative differences below this tolerance are treated as floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-12


def compute_cell_moments(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each cell's count, means, variances, min/max and covariance over rows with non-null ``x`` and ``y``."""
    agg_funcs = {"mean": F.avg, "variance": F.var_pop, "min": F.min, "max": F.max}
    agg_exprs = (
        agg_func(column).alias(f"{column}_{name}")
        for column in "xy"
        for name, agg_func in agg_funcs.items()
    )
    complete_pairs = pairs.filter("x IS NOT NULL AND y IS NOT NULL")
    return complete_pairs.groupBy(*by).agg(
        F.count("*").alias("pairs"),
        *agg_exprs,
        F.covar_pop("x", "y").alias("covariance"),
    )


def with_constant_x(cells: DataFrame, x: Column) -> DataFrame:
    """Return the moments each cell would have if ``x`` were constant at the given value."""
    zero_moments = dict.fromkeys(["x_variance", "covariance"], F.lit(0.0))
    return cells.withColumns(
        dict.fromkeys(["x_mean", "x_min", "x_max"], x) | zero_moments
    )


def pooled_correlation(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ``pairs`` count and ``correlation`` (null if either variable is constant) per group of cells.

    Combines within-cell and between-cell variance. No raw squares are summed, so a large mean causes no loss of
    precision. All cells of a group are shuffled to one task, so choose cells of bounded cardinality, such as months.
    """
    window = Window.partitionBy(*by)
    n_pairs = F.col("pairs")
    pooled_means = {
        column: F.sum(n_pairs * F.col(f"{column}_mean")).over(window)
        / F.sum(n_pairs).over(window)
        for column in "xy"
    }
    centred = cells.withColumns(
        {
            f"d{column}": F.col(f"{column}_mean") - mean
            for column, mean in pooled_means.items()
        }
    )

    def centred_norm(column: str) -> Column:
        low = F.min(f"{column}_min")
        high = F.max(f"{column}_max")
        has_variance = high - low > _ROUNDING_TOLERANCE * F.greatest(
            F.abs(low), F.abs(high)
        )
        return F.when(
            has_variance,
            F.expr(f"sqrt(sum(pairs * ({column}_variance + d{column} * d{column})))"),
        )

    correlation = F.try_divide(
        F.expr("sum(pairs * (covariance + dx * dy))"),
        centred_norm("x") * centred_norm("y"),
    )
    return centred.groupBy(*by).agg(
        F.sum(n_pairs).alias("pairs"),
        clamp(correlation, -1.0, 1.0).alias("correlation"),
    )
