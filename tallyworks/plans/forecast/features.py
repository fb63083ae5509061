"""Features scaled by each series' trailing mean, so that districts of any size can share one model."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.dates import cyclic_encode
from tallyworks.operators.timeseries import with_trailing_levels
from tallyworks.plans.forecast.panel import MEASURES, TARGETS, district_window
from tallyworks.plans.forecast.rates import RateCalendar
from tallyworks.plans.forecast.recursion import (
    FLOW_LAGS,
    LEVEL_MONTHS,
    MIN_LEVEL_MONTHS,
    RATE_LAGS,
    STOCK_LAGS,
)
from tallyworks.plans.forecast.series import explode_months

_LAG_FEATURES = {
    f"{name}_lag{lag}": (name, lag)
    for name, lags in (("ys", FLOW_LAGS), ("ucs", STOCK_LAGS))
    for lag in lags
}
FEATURES = (*_LAG_FEATURES, "month_sin", "month_cos", "rate_d12")


def with_levels(smoothed: DataFrame, measures: Iterable[str] = MEASURES) -> DataFrame:
    """Add each measure's mean over the preceding year (e.g. ``y_level``) and its value scaled by that mean (``ys``)."""
    level_cols = {
        f"{target}_{measure}_level": f"{target}_{measure}"
        for target in TARGETS
        for measure in measures
    }
    levels = with_trailing_levels(
        smoothed, level_cols, district_window(), LEVEL_MONTHS, MIN_LEVEL_MONTHS
    )
    return levels.withColumns(
        {
            f"{column}s": F.try_divide(column, level_col)
            for level_col, column in level_cols.items()
        }
    )


def build_features(
    series: DataFrame, calendar: RateCalendar, month_range: range | None = None
) -> DataFrame:
    """Build one row per series and month with the label ``ys``, the features, and ``complete`` (all are non-null).

    Features use only data from earlier months.
    """
    month_sin, month_cos = cyclic_encode(F.expr("month % 12 + 1"))
    newer_rate, older_rate = (
        calendar.rate(F.expr(f"if(at >= {lag}, month - {lag}, NULL)"))
        for lag in RATE_LAGS
    )
    features = explode_months(series, month_range).withColumns(
        {
            **{
                feature: F.expr(f"get({name}, at - {lag})")
                for feature, (name, lag) in _LAG_FEATURES.items()
            },
            "month_sin": month_sin,
            "month_cos": month_cos,
            "rate_d12": F.coalesce(newer_rate - older_rate, F.lit(0.0)),
            "ys": F.expr("ys[at]"),
        }
    )
    return features.withColumn(
        "complete",
        F.expr(" AND ".join(f"{name} IS NOT NULL" for name in ("ys", *_LAG_FEATURES))),
    )
