"""Conformal prediction intervals.

Regular series pool their holdout residuals, standardized by each series' error scale. Intermittent series
would distort that pool, so each one is calibrated on its own backtest residuals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.arrays import array_median, tail
from tallyworks.functions.labels import case_label
from tallyworks.functions.numbers import clamp, safe_ratio
from tallyworks.operators.quantiles import (
    array_conformal_quantiles,
    conformal_quantiles,
    robust_spread,
)
from tallyworks.operators.ranking import with_position
from tallyworks.operators.rows import explode_variants
from tallyworks.plans.forecast.panel import SERIES_KEY
from tallyworks.plans.forecast.projection import explode_paths

BANDS = (95, 80, 50)

MIN_ERROR_SCALE, DEFAULT_ERROR_SCALE = 0.05, 0.3

# Beyond the calibrated year, intervals widen by sqrt(horizon / midpoint of the last bucket).
CALIBRATED_MONTHS = 12
LAST_BUCKET_MIDDLE = 9.5
MAX_WIDENING = 1.6

# An upper bound is capped at this multiple of the series' recent peak.
CAP_FACTOR, CAP_MONTHS = 3, 36


def _horizon_bucket() -> Column:
    return case_label({"h1_3": F.col("h") <= 3, "h4_6": F.col("h") <= 6}, "h7_12")


def _error_scale() -> Column:
    return F.coalesce("error_scale", F.lit(DEFAULT_ERROR_SCALE))


def error_profiles(backtest: DataFrame, cutoff: Column) -> DataFrame:
    """Summarize each series' backtest residuals (only a few dozen per series).

    ``error_scale`` is the robust spread of the ``points`` residuals up to the cutoff, or null if there are none.
    ``holdout`` holds residuals from the cutoff origin, and ``unseen`` holds post-cutoff residuals from other origins.
    An intermittent series also gets its own ``quantiles``, computed from all its ``n`` residuals.
    """
    resid = F.col("resid")
    pre_cutoff_resids = F.col("early")
    is_out_of_sample = (F.col("origin") != cutoff) & (F.col("period") > cutoff)
    residuals = backtest.groupBy(*SERIES_KEY, "intermittent").agg(
        F.sort_array(F.collect_list(F.when(F.col("intermittent"), resid))).alias(
            "ordered"
        ),
        F.collect_list(F.when(F.col("period") <= cutoff, resid)).alias("early"),
        F.collect_list(F.when(F.col("origin") == cutoff, F.struct("h", resid))).alias(
            "holdout"
        ),
        F.collect_list(F.when(is_out_of_sample, F.struct("h", resid))).alias("unseen"),
    )
    with_median = residuals.withColumn("centre", array_median(pre_cutoff_resids))
    spread = robust_spread(array_median(F.col("deviations")), MIN_ERROR_SCALE)
    return with_median.withColumn(
        "deviations", F.expr("transform(early, resid -> abs(resid - centre))")
    ).select(
        *SERIES_KEY,
        "intermittent",
        F.expr("bigint(size(early)) AS points"),
        F.when(F.col("centre").isNotNull(), spread).alias("error_scale"),
        "holdout",
        "unseen",
        F.expr("bigint(size(ordered)) AS n"),
        F.when(
            F.col("intermittent"), array_conformal_quantiles("ordered", BANDS)
        ).alias("quantiles"),
    )


def _standardize_residuals(profiles: DataFrame, residuals_col: str) -> DataFrame:
    residuals = profiles.filter(~F.col("intermittent")).select(
        "*", F.inline(residuals_col)
    )
    return residuals.select(
        _horizon_bucket().alias("bucket"), (F.col("resid") / _error_scale()).alias("z")
    )


def calibration_scores(profiles: DataFrame) -> DataFrame:
    """Return the standardized holdout residuals ``z`` of regular series, ranked within each horizon ``bucket``."""
    return with_position(
        _standardize_residuals(profiles, "holdout"), ["z"], by=["bucket"]
    )


def out_of_sample_scores(profiles: DataFrame) -> DataFrame:
    """Return regular series' standardized residuals that were not used for error scales or pooled quantiles."""
    return _standardize_residuals(profiles, "unseen")


def pooled_quantiles(scores: DataFrame) -> DataFrame:
    """Compute each band's lower and upper conformal quantiles per horizon bucket."""
    return conformal_quantiles(scores, ["bucket"], "z", BANDS)


def explode_bands(calibrated: DataFrame, *keys: str) -> DataFrame:
    """Explode calibrated quantiles into one row per ``band``."""
    return calibrated.select(*keys, "n", F.inline_outer("quantiles")).select(
        *keys, "band", "n", "q_lo", "q_hi"
    )


def coverage(scores: DataFrame, bucket_quantiles: DataFrame) -> DataFrame:
    """Compute the fraction of scores inside each band. Coverage measured on the calibration scores is optimistic."""
    covered_counts = [
        F.expr(f"count_if(z BETWEEN quantiles[{i}].q_lo AND quantiles[{i}].q_hi)")
        for i in range(len(BANDS))
    ]
    counts = scores.join(bucket_quantiles, "bucket").agg(
        F.count("*").alias("points"), F.array(*covered_counts).alias("counts")
    )
    bands = counts.select(
        "points",
        explode_variants(
            {"band": b, "inside": F.col("counts")[i]} for i, b in enumerate(BANDS)
        ),
    )
    return bands.select(
        "band",
        "points",
        "inside",
        safe_ratio(F.col("inside"), F.col("points")).alias("coverage"),
    )


def with_size_and_peak(series: DataFrame) -> DataFrame:
    """Add each series' latest scale (``size``) and recent maximum (``peak``), used to scale and cap its intervals."""
    return series.withColumns(
        {
            "size": F.element_at("scale", -1),
            "peak": F.array_max(tail(F.col("y"), CAP_MONTHS)),
        }
    )


def with_bounds(
    paths: DataFrame, profiles: DataFrame, bucket_quantiles: DataFrame
) -> DataFrame:
    """Return one row per forecast month with ``lower_<band>`` and ``upper_<band>``, which are null if uncalibrated.

    Profiles are joined before the paths are exploded. An interval is not guaranteed to contain its point forecast.
    """
    is_intermittent = F.col("intermittent")
    h = F.col("h")
    forecast = F.col("forecast")
    series_paths = paths.select(
        *SERIES_KEY, "origin", "path", "intermittent", "size", "peak"
    )
    series_profiles = profiles.select(
        *SERIES_KEY, "error_scale", F.col("quantiles").alias("own_quantiles")
    )
    monthly = explode_paths(
        series_paths.join(series_profiles, SERIES_KEY, "left")
    ).join(bucket_quantiles, _horizon_bucket() == F.col("bucket"), "left")
    widening = F.when(h <= CALIBRATED_MONTHS, 1.0).otherwise(
        clamp(F.sqrt(h / LAST_BUCKET_MIDDLE), high=MAX_WIDENING)
    )
    calibrated = monthly.withColumns(
        {
            "quantiles": F.when(is_intermittent, F.col("own_quantiles")).otherwise(
                F.col("quantiles")
            ),
            "unit": F.when(is_intermittent, 1.0).otherwise(_error_scale())
            * F.col("size")
            * widening,
            "cap": F.greatest(CAP_FACTOR * F.greatest("size", "peak"), forecast),
        }
    )
    bounds = []
    for index, band in enumerate(BANDS):
        lower, upper = (
            F.expr(f"forecast + quantiles[{index}].{field} * unit")
            for field in ("q_lo", "q_hi")
        )
        bounds += [
            clamp(lower, 0.0).alias(f"lower_{band}"),
            clamp(upper, 0.0, F.col("cap")).alias(f"upper_{band}"),
        ]
    return calibrated.select(
        *SERIES_KEY, "intermittent", "h", "period", "forecast", *bounds
    )


def bounds_by_band(forecasts: DataFrame) -> DataFrame:
    """Unpivot the interval bounds into one row per forecast month and ``band``."""
    bands = explode_variants(
        {
            "band": b,
            "lower_bound": F.col(f"lower_{b}"),
            "upper_bound": F.col(f"upper_{b}"),
        }
        for b in BANDS
    )
    return forecasts.select("*", bands).select(
        *SERIES_KEY, "h", "band", "forecast", "lower_bound", "upper_bound"
    )
