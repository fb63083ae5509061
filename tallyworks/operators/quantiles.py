"""Exact medians, robust scale estimates and conformal quantiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Scales the median absolute deviation (MAD) to estimate the standard deviation of normally distributed data.
MAD_TO_DEVIATION = 1.4826


def robust_spread(mad: Column, floor: float) -> Column:
    """Scale a median absolute deviation to a standard deviation estimate, with ``floor`` as the lower bound."""
    return F.greatest(MAD_TO_DEVIATION * mad, F.lit(floor))


def median_and_spread(
    counts_df: DataFrame,
    by: Sequence[str],
    value_col: str,
    count_col: str,
    floor: float,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute the exact ``median`` and robust ``spread`` of each group from its value counts.

    ``extra_aggs`` are computed in the same aggregation, so they need no additional shuffle.
    """
    median_df = counts_df.withColumn(
        "median",
        F.percentile(value_col, 0.5, F.col(count_col)).over(Window.partitionBy(*by)),
    )
    spread = robust_spread(
        F.percentile(F.abs(F.col(value_col) - F.col("median")), 0.5, F.col(count_col)),
        floor,
    )
    return median_df.groupBy(*by).agg(
        F.max("median").alias("median"), spread.alias("spread"), *extra_aggs
    )


def _conformal_bands(
    size_sql: str, value_template: str, bands: Sequence[int]
) -> Column:
    """Build an array with one ``(band, q_lo, q_hi)`` struct per band.

    ``size_sql`` is SQL for the sample size, and ``value_template`` is SQL for the ``{rank}``-th smallest value.
    """
    band_structs = []
    for band in bands:
        lower_rank = f"greatest(({size_sql} + 1L) * {100 - band} div 200, 1)"
        low, high = (
            value_template.format(rank=rank)
            for rank in (lower_rank, f"{size_sql} + 1 - {lower_rank}")
        )
        band_structs.append(f"struct({band} AS band, {low} AS q_lo, {high} AS q_hi)")
    return F.expr(f"array({', '.join(band_structs)})")


def conformal_quantiles(
    ranked_df: DataFrame, by: Sequence[str], value_col: str, bands: Sequence[int]
) -> DataFrame:
    """Compute each group's size ``n`` and ``quantiles``: one ``(band, q_lo, q_hi)`` per central band, in percent.

    The input must be ranked on ``value_col`` using ``with_position``. The bounds are observed values whose ranks
    include a finite-sample correction, so a new value is covered with at least the band's probability.
    """
    quantiles = _conformal_bands(
        "group_size", f"max(`{value_col}`) FILTER (WHERE position = {{rank}})", bands
    )
    return ranked_df.groupBy(*by).agg(
        F.count("*").alias("n"), quantiles.alias("quantiles")
    )


def array_conformal_quantiles(array_col: str, bands: Sequence[int]) -> Column:
    """Compute conformal ``quantiles`` for a small sample stored as a sorted, non-empty array."""
    return _conformal_bands(
        f"size(`{array_col}`)", f"element_at(`{array_col}`, int({{rank}}))", bands
    )
