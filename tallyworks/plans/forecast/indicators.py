"""Lagged correlations between leading indicators and completions, which support the forecast's feature selection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.dates import ISO_MONTH, as_date, month_number
from tallyworks.operators.correlation import (
    compute_cell_moments,
    pooled_correlation,
    with_constant_x,
)
from tallyworks.operators.rows import explode_variants, first_non_null
from tallyworks.operators.timeseries import fill_gaps
from tallyworks.plans.forecast import panel
from tallyworks.plans.forecast.config import ForecastConfig
from tallyworks.plans.forecast.features import with_levels
from tallyworks.plans.forecast.series import pack_series
from tallyworks.sources.tables import checkpoint, run_concurrently

MAX_LAG = 18

# Per-series indicators, keyed by measure name, and indicators shared by all series.
SERIES_INDICATORS = {"start": "housing_starts", "uc": "under_construction"}
SHARED_INDICATORS = ("mortgage_rate", "policy_rate", "permit_value")
INDICATORS = (*SERIES_INDICATORS.values(), *SHARED_INDICATORS)

_KEY = ["target", "indicator", "lag_months"]
_SHARED_PLACEHOLDER = "(shared)"


def yearly_changes(returns: DataFrame) -> DataFrame:
    """Return each shared indicator's year-over-year change and an ``in_panel`` flag per reported ``month`` number.

    As with the mortgage rate, each month uses its first parseable value, and gaps are filled from a neighbouring month.
    """
    distinct_values = returns.groupBy("report_month", *SHARED_INDICATORS).agg(
        F.min("row_id").alias("first_row"),
        F.bool_or(panel.is_in_panel()).alias("in_panel"),
    )
    month = month_number(as_date(F.col("report_month"), ISO_MONTH)).alias("month")
    first_values = (
        first_non_null(panel.parse_numeric_field(name), F.col("first_row")).alias(name)
        for name in SHARED_INDICATORS
    )
    monthly = (
        distinct_values.filter(panel.has_valid_month())
        .groupBy(month)
        .agg(F.bool_or("in_panel").alias("in_panel"), *first_values)
    )
    month_window = Window.orderBy("month")
    filled = monthly.withColumns(
        {name: fill_gaps(name, month_window) for name in SHARED_INDICATORS}
    )
    prior_year_window = month_window.rangeBetween(-12, -12)
    return filled.withColumns(
        {
            name: F.col(name) - F.max(name).over(prior_year_window)
            for name in SHARED_INDICATORS
        }
    )


def _monthly_moments(
    returns: DataFrame, config: ForecastConfig, max_lag: int
) -> DataFrame:
    """Compute the moments of scaled completions and each lagged per-series indicator, by target and month.

    Shared indicators are constant across series within a month, so one extra row per target and month covers them all.
    """
    measures = {"y": "completions", **SERIES_INDICATORS}
    smoothed = panel.smooth(
        panel.reported_months(returns, measures), config.smoothing, measures
    )
    scaled_cols = [f"{measure}s" for measure in measures]
    series = pack_series(
        with_levels(smoothed, measures), scaled_cols, config.intermittent_share
    )
    monthly = series.select("*", F.posexplode("ys").alias("at", "y")).filter(
        "y IS NOT NULL"
    )
    lagged = [
        {
            "indicator": name,
            "lag_months": lag,
            "x": F.expr(f"get({measure}s, at - {lag})"),
        }
        for measure, name in SERIES_INDICATORS.items()
        for lag in range(1, max_lag + 1)
    ]
    pairs = explode_variants(
        [*lagged, {"indicator": _SHARED_PLACEHOLDER, "lag_months": 0, "x": 0.0}]
    )
    return compute_cell_moments(
        monthly.select("target", F.expr("start + at AS month"), "y", pairs),
        [*_KEY, "month"],
    )


def leading_indicators(
    returns: DataFrame, config: ForecastConfig | None = None, max_lag: int = MAX_LAG
) -> DataFrame:
    """Compute the lagged ``correlation`` with completions for each target, ``indicator`` and ``lag_months``.

    Completions and per-series indicators are scaled by their trailing mean, so all districts carry equal weight. Shared
    indicators use their year-over-year change. ``strongest`` flags the lag with the largest absolute correlation; ties
    go to the shortest lag. Every lag has a row unless the panel is empty.
    """
    moments = _monthly_moments(returns, config or ForecastConfig(), max_lag)
    tasks = [lambda: checkpoint(moments), lambda: checkpoint(yearly_changes(returns))]
    moments, changes = run_concurrently(returns.sparkSession, tasks)

    lags = F.explode(F.sequence(F.lit(1), F.lit(max_lag))).alias("lag_months")
    unpivoted = changes.select(
        "month",
        explode_variants(
            {"indicator": name, "x": F.col(name)} for name in SHARED_INDICATORS
        ),
    ).na.drop()
    lagged = F.broadcast(
        unpivoted.select("*", lags).withColumn("month", F.expr("month + lag_months"))
    )
    is_shared = F.col("indicator") == _SHARED_PLACEHOLDER
    shared_moments = with_constant_x(
        moments.filter(is_shared).drop(*_KEY[1:]).join(lagged, "month"), F.col("x")
    ).drop("x")
    correlations = pooled_correlation(
        moments.filter(~is_shared).unionByName(shared_moments), _KEY
    )

    target_indicators = explode_variants(
        {"target": target, "indicator": name}
        for target in panel.TARGETS
        for name in INDICATORS
    )
    all_keys = (
        changes.filter("in_panel").limit(1).select(target_indicators).select("*", lags)
    )
    rank_window = Window.partitionBy(_KEY[:2]).orderBy(
        F.round(F.abs("correlation"), 12).desc(), "lag_months"
    )
    is_strongest = F.col("correlation").isNotNull() & (
        F.row_number().over(rank_window) == 1
    )
    return all_keys.join(correlations, _KEY, "left").withColumns(
        {"pairs": F.zeroifnull("pairs"), "strongest": is_strongest}
    )
