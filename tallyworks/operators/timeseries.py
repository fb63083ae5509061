"""Window functions for monthly time series. Each series has one row per month, so window partitions stay small."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def fill_missing_months(
    df: DataFrame, month_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Insert zero-filled rows for the month numbers missing between each series' first and last month.

    New rows are flagged as ``inserted``. Each row is exploded over the gap that follows it to avoid a calendar join.
    """
    next_month = F.lead(month_col).over(Window.partitionBy(*by).orderBy(month_col))
    spans_df = df.withColumn("_until", F.coalesce(next_month - 1, month_col))
    exploded_df = spans_df.withColumn(
        "_month", F.explode(F.sequence(month_col, "_until"))
    )
    is_inserted = F.col("_month") > F.col(month_col)
    measure_cols = [name for name in df.columns if name not in (month_col, *by)]
    filled_measures = (
        F.when(is_inserted, 0).otherwise(F.col(name)).alias(name)
        for name in measure_cols
    )
    return exploded_df.select(
        *by,
        F.col("_month").alias(month_col),
        *filled_measures,
        is_inserted.alias("inserted")
    )


def rolling_mean(value_col: str, window: WindowSpec, window_size: int | None) -> Column:
    """Return the mean of up to ``window_size`` rows ending at the current row, or the expanding mean for None."""
    return F.avg(value_col).over(
        window.rowsBetween(
            Window.unboundedPreceding if window_size is None else 1 - window_size, 0
        )
    )


def with_trailing_levels(
    df: DataFrame,
    level_cols: Mapping[str, str],
    window: WindowSpec,
    window_size: int,
    min_rows: int,
) -> DataFrame:
    """Add trailing means over up to ``window_size`` preceding rows, or null if there are fewer than ``min_rows``.

    ``level_cols`` maps each output column to its source column, which must not contain nulls.
    """
    trailing_window = window.rowsBetween(-window_size, -1)
    means = {
        name: F.avg(source_col).over(trailing_window)
        for name, source_col in level_cols.items()
    }
    means_df = df.withColumns({**means, "_earlier": F.count("*").over(trailing_window)})
    has_min_rows = F.col("_earlier") >= min_rows
    return means_df.withColumns(
        {name: F.when(has_min_rows, F.col(name)) for name in level_cols}
    ).drop("_earlier")


def fill_gaps(value_col: str, window: WindowSpec) -> Column:
    """Forward-fill nulls, then backfill any leading nulls."""
    forward_filled = F.last(value_col, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.coalesce(
        forward_filled, F.first(value_col, ignorenulls=True).over(full_window)
    )
