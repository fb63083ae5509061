"""Backtest accuracy metrics, compared with the seasonal naive benchmark."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.arrays import array_mean
from tallyworks.functions.numbers import round_half_even, safe_ratio, sum_tenths
from tallyworks.operators.metrics import wape
from tallyworks.plans.forecast.config import MODEL_NAME
from tallyworks.plans.forecast.panel import SERIES_KEY

# Maps the series key and period columns to their names in the dashboard feeds.
FEED_COLUMN_NAMES = {
    "district": "regional_district",
    "target": "target_type",
    "period": "date",
}
_HOLDOUT_COLUMN_NAMES = {
    "actual": "actual",
    "forecast": "model_forecast",
    "naive": "naive_forecast",
}

# Replaces a zero denominator where a metric must not be null.
EPSILON = 1e-9


def _wape_aggregates(
    model_col: str = "forecast", naive_col: str = "naive"
) -> list[Column]:
    return [
        wape("actual", model_col).alias("model_wape"),
        wape("actual", naive_col).alias("naive_wape"),
    ]


def beats_naive() -> Column:
    """Return whether the model's WAPE is strictly below the benchmark's, or false if either is null."""
    return F.coalesce(F.col("model_wape") < F.col("naive_wape"), F.lit(False))


def with_seasonal_error(forecast_inputs: DataFrame) -> DataFrame:
    """Add ``seasonal_error``: the mean absolute year-over-year change in the history available at the origin."""
    pair_count = F.greatest(F.col("known") - 12, F.lit(0))
    abs_changes = F.zip_with(
        F.slice("y", 13, pair_count),
        F.slice("y", 1, pair_count),
        lambda current, prior: F.abs(current - prior),
    )
    return forecast_inputs.withColumn("seasonal_error", array_mean(abs_changes))


def holdout_metrics(holdout: DataFrame) -> DataFrame:
    """Compute each series' WAPE, MASE and R-squared relative to the naive benchmark over the holdout year."""
    model_error = F.col("actual") - F.col("forecast")
    naive_error = F.col("actual") - F.col("naive")
    return holdout.groupBy(*SERIES_KEY, "alpha").agg(
        *_wape_aggregates(),
        safe_ratio(F.avg(F.abs(model_error)), F.max("seasonal_error")).alias("mase"),
        (
            1
            - F.sum(model_error * model_error)
            / F.greatest(F.sum(naive_error * naive_error), F.lit(EPSILON))
        ).alias("r2_vs_naive"),
    )


def wape_by_horizon(backtest: DataFrame) -> DataFrame:
    """Compute WAPE by target and horizon. WAPE is a ratio of sums, so large series carry more weight."""
    return backtest.groupBy("target", "h").agg(
        F.count("*").alias("points"), *_wape_aggregates()
    )


def receipts(holdout: DataFrame) -> DataFrame:
    """Return the monthly holdout actuals and forecasts, rounded and renamed for the dashboard."""
    rounded_cols = (
        round_half_even(F.col(column), 1).alias(name)
        for column, name in _HOLDOUT_COLUMN_NAMES.items()
    )
    return holdout.select(*FEED_COLUMN_NAMES, *rounded_cols).withColumnsRenamed(
        FEED_COLUMN_NAMES
    )


def summarize_holdout(holdout_feed: DataFrame) -> DataFrame:
    """Compute each series' totals and WAPE from exact sums of the rounded holdout feed.

    If the WAPEs tie after rounding, the naive benchmark is the winner.
    """
    actual_tenths = sum_tenths(F.col("actual"))

    def rounded_wape(column: str) -> Column:
        error_tenths = sum_tenths(F.abs(F.col("actual") - F.col(column)))
        return F.when(
            actual_tenths > 0, F.rint(1000 * error_tenths / actual_tenths) / 1000
        ).otherwise(F.rint(error_tenths / 10 / EPSILON))

    totals = holdout_feed.groupBy("regional_district", "target_type").agg(
        (actual_tenths / 10).alias("actual_total"),
        (sum_tenths(F.col("model_forecast")) / 10).alias("model_total"),
        (sum_tenths(F.col("naive_forecast")) / 10).alias("naive_total"),
        rounded_wape("model_forecast").alias("model_wape"),
        rounded_wape("naive_forecast").alias("naive_wape"),
    )
    return totals.withColumn(
        "winner", F.when(beats_naive(), "Model").otherwise("Naive")
    )


def overall_wape(holdout_feed: DataFrame) -> DataFrame:
    """Return one row with the model and benchmark WAPE over the whole holdout feed, including totals."""
    return holdout_feed.agg(*_wape_aggregates("model_forecast", "naive_forecast"))


def diagnostics(
    metrics: DataFrame, series: DataFrame, top_features: DataFrame
) -> DataFrame:
    """Return each series' holdout skill metrics, intermittency flag and top model features."""
    flags = series.select(*SERIES_KEY, "intermittent")
    enriched = metrics.join(flags, SERIES_KEY, "left").join(
        top_features, "target", "left"
    )
    skill = 100 * (1 - safe_ratio(F.col("model_wape"), F.col("naive_wape")))
    return enriched.select(
        F.col("district").alias("regional_district"),
        "target",
        F.lit(MODEL_NAME).alias("winning_model"),
        F.col("model_wape").alias("oot_wape"),
        "naive_wape",
        round_half_even(skill, 1).alias("skill_vs_naive_pct"),
        F.col("mase").alias("oot_mase"),
        F.col("r2_vs_naive").alias("oot_r2_vs_naive"),
        beats_naive().alias("beats_naive"),
        F.col("intermittent").alias("intermittent_data"),
        "top_features",
    )
