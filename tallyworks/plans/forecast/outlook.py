"""Forecast tables for the dashboard. Values are rounded half to even, and only on output."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.arrays import array_mean, array_median, array_sum, tail
from tallyworks.functions.numbers import round_half_even, safe_ratio, sum_tenths
from tallyworks.operators.rows import union_by_name
from tallyworks.plans.forecast.accuracy import FEED_COLUMN_NAMES
from tallyworks.plans.forecast.config import MODEL_NAME
from tallyworks.plans.forecast.intervals import BANDS
from tallyworks.plans.forecast.panel import SERIES_KEY, TOTAL_DISTRICT
from tallyworks.plans.forecast.projection import explode_paths
from tallyworks.plans.forecast.series import explode_months

OWN_BANDS = "Empirical (burst-reported series)"
POOLED_BANDS = "Conformal (pooled, holdout-calibrated)"

# Rate shocks in basis points. Rate sensitivity is the relative difference between these two scenarios.
SENSITIVITY_SCENARIOS = {"flat": 0, "raised": 100}

BUILD_MONTHS = 18

# Decimal places for each published backlog column.
BACKLOG_DIGITS = {
    "uc_current_3mavg": 0,
    "completions_trailing_12m": 0,
    "months_of_backlog": 1,
    "hist_18m_conversion_ratio": 2,
    "implied_next_18m_completions": 0,
    "model_next_18m_completions": 0,
}


def _round_for_display(column: str, alias: str = "completions_value") -> Column:
    return round_half_even(F.col(column), 1).alias(alias)


def _is_district() -> Column:
    return F.col("district") != TOTAL_DISTRICT


def scenarios(paths: DataFrame) -> DataFrame:
    """Return the forecast per series and scenario. Totals are forecast independently and are not reconciled."""
    return (
        explode_paths(paths)
        .select(*FEED_COLUMN_NAMES, "scenario", _round_for_display("forecast"))
        .withColumnsRenamed(FEED_COLUMN_NAMES)
    )


def build_unified_feed(series: DataFrame, forecast_with_bounds: DataFrame) -> DataFrame:
    """Union the smoothed history with the baseline forecast and its prediction intervals."""
    bound_columns = [f"{side}_{band}" for band in BANDS for side in ("lower", "upper")]
    history = explode_months(series).select(
        *FEED_COLUMN_NAMES,
        F.lit("Historical").alias("data_type"),
        _round_for_display("actual"),
    )
    forecast = forecast_with_bounds.select(
        *FEED_COLUMN_NAMES,
        F.lit("Forecast").alias("data_type"),
        _round_for_display("forecast"),
        *(_round_for_display(bound, f"pi_{bound}") for bound in bound_columns),
        F.when(F.col("intermittent"), OWN_BANDS)
        .otherwise(POOLED_BANDS)
        .alias("pi_method"),
    )
    combined = union_by_name(history, forecast).withColumnsRenamed(FEED_COLUMN_NAMES)
    columns = list(combined.columns)
    columns.insert(
        columns.index("pi_lower_80"), F.lit(MODEL_NAME).alias("winning_model")
    )
    return combined.select(columns)


def build_timeline(series: DataFrame, paths: DataFrame) -> DataFrame:
    """Union history and forecast into one unrounded ``value`` per series and month."""
    common_columns = (*SERIES_KEY, "intermittent", "period")
    history = explode_months(series).select(
        *common_columns,
        F.col("actual").alias("value"),
        F.lit(False).alias("is_forecast"),
    )
    return history.union(
        explode_paths(paths).select(*common_columns, "forecast", F.lit(True))
    )


def annual_totals(timeline: DataFrame) -> DataFrame:
    """Aggregate a timeline by series and calendar year. Partial years are not annualized."""
    by_year = timeline.groupBy(*SERIES_KEY, F.year("period").alias("year"))
    return by_year.agg(
        F.count_if(~F.col("is_forecast")).cast("int").alias("history_months"),
        F.count_if("is_forecast").cast("int").alias("forecast_months"),
        F.sum("value").alias("completions"),
        F.max("intermittent").alias("intermittent"),
    )


def rate_sensitivity(paths: DataFrame) -> DataFrame:
    """Compute the relative change in completions across districts for a 100 bp rate rise, per target and month."""
    flat, raised = (
        F.sum(F.when(F.col("scenario") == name, F.col("forecast")))
        for name in SENSITIVITY_SCENARIOS
    )
    by_month = explode_paths(paths.filter(_is_district())).groupBy(
        "target", F.col("h").alias("horizon_month"), "period"
    )
    relative_change = round_half_even(safe_ratio(raised - flat, flat, default=0.0), 4)
    return by_month.agg(
        relative_change.alias("pct_change_per_plus100bp")
    ).withColumnsRenamed(FEED_COLUMN_NAMES)


def apply_rate_shocks(
    timeline: DataFrame,
    sensitivity: DataFrame,
    shocks_bp: Sequence[int] = range(-200, 201, 25),
) -> DataFrame:
    """Sum the timeline across districts and apply each rate slider shock, scaling the sensitivity linearly."""
    total_tenths = sum_tenths(F.col("value"))
    totals = (
        timeline.filter(_is_district())
        .groupBy("target", "period")
        .agg((total_tenths / 10).alias("base_value"))
    )
    # The sensitivity table is small enough to broadcast: one row per target and forecast month.
    joined = totals.withColumnsRenamed(FEED_COLUMN_NAMES).join(
        F.broadcast(sensitivity), ["target_type", "date"], "left"
    )
    factor = (
        1 + F.coalesce("pct_change_per_plus100bp", F.lit(0.0)) * F.col("shock_bp") / 100
    )
    return joined.withColumn("shock_bp", F.explode(F.lit(list(shocks_bp)))).select(
        "target_type",
        "date",
        "shock_bp",
        "base_value",
        (F.col("base_value") * factor).alias("adjusted_value"),
    )


def _conversion_ratios() -> Column:
    """Return each month's ratio of completions over the next ``BUILD_MONTHS`` to units under construction.

    Months without positive stock or a full forward window are skipped.
    """

    def conversion_ratio(stock: Column, index: Column) -> Column:
        return F.when(
            stock > 0, array_sum(F.slice("y", index + 2, BUILD_MONTHS)) / stock
        )

    eligible_stock = F.slice("uc", 1, F.greatest(F.size("uc") - BUILD_MONTHS, F.lit(0)))
    return F.array_compact(F.transform(eligible_stock, conversion_ratio))


def backlog(series: DataFrame, paths: DataFrame) -> DataFrame:
    """Compare each forecast with the completions implied by the backlog at its median historical conversion ratio."""
    series_stats = series.select(
        *SERIES_KEY,
        array_mean(tail(F.col("uc"), 3)).alias("stock"),
        array_sum(tail(F.col("y"), 12)).alias("last_year"),
        _conversion_ratios().alias("ratios"),
    )
    forecast = paths.select(
        *SERIES_KEY,
        array_sum(F.slice("path", 1, BUILD_MONTHS)).alias("model_next_18m_completions"),
    )
    stock = F.col("stock")
    last_year = F.col("last_year")
    median_ratio = array_median(F.col("ratios"))
    backlog_metrics = series_stats.select(
        *SERIES_KEY,
        stock.alias("uc_current_3mavg"),
        last_year.alias("completions_trailing_12m"),
        F.when(last_year > 0, stock / (last_year / 12)).alias("months_of_backlog"),
        median_ratio.alias("hist_18m_conversion_ratio"),
        (median_ratio * stock).alias("implied_next_18m_completions"),
    )
    return backlog_metrics.join(
        forecast, ["district", "target"], "left"
    ).withColumnsRenamed(FEED_COLUMN_NAMES)


def round_backlog(backlog_metrics: DataFrame) -> DataFrame:
    """Round the backlog metrics to the precision shown on the dashboard."""
    return backlog_metrics.withColumns(
        {
            name: round_half_even(F.col(name), digits)
            for name, digits in BACKLOG_DIGITS.items()
        }
    )
