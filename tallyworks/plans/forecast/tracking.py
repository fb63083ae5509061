"""Evaluate published forecasts against actuals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import round_half_even
from tallyworks.plans.forecast.accuracy import FEED_COLUMN_NAMES
from tallyworks.plans.forecast.intervals import BANDS

_KEY = list(FEED_COLUMN_NAMES.values())


def compare_to_actuals(
    forecast: DataFrame, benchmark: DataFrame, actuals: DataFrame
) -> DataFrame:
    """Join published and naive forecasts to smoothed actuals ``y`` and flag which intervals contain each actual.

    Months without an actual are dropped. Values are compared at the published precision of one decimal place.
    The flag is null when a prediction interval has no bounds.
    """
    naive = benchmark.select(
        *FEED_COLUMN_NAMES,
        "h",
        round_half_even(F.col("naive"), 1).alias("naive_forecast"),
    )
    observed = actuals.select(
        *FEED_COLUMN_NAMES, round_half_even(F.col("y"), 1).alias("actual")
    )
    # Force sort-merge joins: stored forecasts compress so well that Spark would otherwise broadcast millions of rows.
    benchmarked = observed.join(
        naive.hint("merge"), list(FEED_COLUMN_NAMES)
    ).withColumnsRenamed(FEED_COLUMN_NAMES)
    joined = forecast.hint("merge").join(benchmarked, _KEY)
    in_interval = (
        F.expr(f"actual BETWEEN pi_lower_{band} AND pi_upper_{band} AS inside_{band}")
        for band in BANDS
    )
    model_forecast = F.col("completions_value").alias("model_forecast")
    return joined.select(
        *_KEY, "h", "actual", model_forecast, "naive_forecast", *in_interval
    )
