"""Forecast series from a given origin. The only join broadcasts the small model table, so there is no shuffle."""

from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.dates import month_start
from tallyworks.operators.rows import explode_variants
from tallyworks.plans.forecast import recursion
from tallyworks.plans.forecast.config import ForecastConfig
from tallyworks.plans.forecast.models import Model, model_table
from tallyworks.plans.forecast.panel import SERIES_KEY
from tallyworks.plans.forecast.rates import RateCalendar, phase_in_weights

# Pickle the recursion module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(recursion)


def _with_history_length(series_origins: DataFrame) -> DataFrame:
    """Add ``known``, the months of history available at ``origin``, and drop series that start after the origin."""
    elapsed_months = F.col("origin") - F.col("start") + 1
    return series_origins.filter(elapsed_months > 0).withColumn(
        "known", F.least(elapsed_months, F.size("y"))
    )


def join_series_to_models(series: DataFrame, models: Iterable[Model]) -> DataFrame:
    """Join series to models on ``target``, keeping pairs where the series starts on or before the model's origin."""
    return _with_history_length(
        series.join(F.broadcast(model_table(series.sparkSession, models)), "target")
    )


def with_path(
    forecast_inputs: DataFrame,
    horizon: int,
    calendar: RateCalendar,
    config: ForecastConfig,
    shock_bp: Column | int = 0,
) -> DataFrame:
    """Add ``path``, the array of monthly forecasts over the horizon under a rate shock of ``shock_bp``.

    Each prediction is corrected by the series' ``bias``: the clipped mean of its last ``rows_used`` errors.
    A series that ended before the origin is continued as though there were no gap.
    """
    # The UDF closure must capture only plain values, since executors may be unable to import this package's classes.
    rates = np.array(calendar.rates, dtype=float)
    first_rate_month = calendar.first
    ramp_weights = phase_in_weights(horizon, config.rate_ramp)
    damping = config.damping
    bias_params = config.bias_months, config.min_bias_months, config.max_bias

    @F.arrow_udf("rows_used int, bias double, path array<double>")
    def forecast_batch(rows: pa.Array, shocks: pa.Array) -> pa.Array:
        batch = recursion.Launches.from_arrow(rows, rates, first_rate_month)
        rows_used, bias = batch.bias(*bias_params)
        paths = batch.forecast(
            bias, np.outer(ramp_weights, shocks.to_numpy() / 100), damping
        )
        path_array = pa.ListArray.from_arrays(
            np.arange(0, paths.size + 1, horizon), paths.T.ravel()
        )
        return pa.StructArray.from_arrays(
            [rows_used, bias, path_array], ["rows_used", "bias", "path"]
        )

    result = forecast_batch(
        F.struct(*recursion.HISTORY_COLUMNS, *recursion.SCALAR_COLUMNS, "coef"),
        F.lit(shock_bp),
    )
    return forecast_inputs.withColumn("outcome", result).select("*", "outcome.*")


def with_scenario_paths(
    forecast_inputs: DataFrame,
    scenarios: Mapping[str, int],
    calendar: RateCalendar,
    config: ForecastConfig,
) -> DataFrame:
    """Explode each input into one row per ``scenario`` and add the ``path`` under its rate shock in basis points."""
    scenario_inputs = forecast_inputs.select(
        "*",
        explode_variants(
            {"scenario": name, "shock_bp": bp} for name, bp in scenarios.items()
        ),
    )
    return with_path(
        scenario_inputs, config.horizon, calendar, config, F.col("shock_bp")
    )


def _with_forecast_dates(steps: DataFrame) -> DataFrame:
    origin = F.col("origin")
    return steps.withColumns(
        {"origin": month_start(origin), "period": month_start(origin + F.col("h"))}
    )


def explode_paths(paths: DataFrame) -> DataFrame:
    """Explode each path into one row per month, with ``h``, ``forecast``, and the dates ``origin`` and ``period``."""
    steps = paths.select("*", F.posexplode_outer("path").alias("step", "forecast"))
    return _with_forecast_dates(steps.withColumn("h", F.col("step") + 1))


def _naive_forecast() -> Column:
    """Return the seasonal naive forecast for step ``h``, or the last value if there is under a year of history."""
    history_length = F.col("known")
    return F.col("y")[
        F.when(
            history_length >= 12, history_length - 12 + (F.col("h") - 1) % 12
        ).otherwise(history_length - 1)
    ]


def seasonal_naive(series: DataFrame, horizons: Mapping[int, int]) -> DataFrame:
    """Compute the seasonal naive benchmark. ``horizons`` maps each origin to the number of months to forecast."""
    series_origins = series.select(
        "*",
        explode_variants(
            {"origin": origin, "horizon": horizon}
            for origin, horizon in horizons.items()
        ),
    )
    steps = _with_history_length(series_origins).withColumn(
        "h", F.explode(F.sequence(F.lit(1), "horizon"))
    )
    return _with_forecast_dates(steps).select(
        *SERIES_KEY, "origin", "h", "period", _naive_forecast().alias("naive")
    )


def run_backtest(
    forecast_inputs: DataFrame, calendar: RateCalendar, config: ForecastConfig
) -> DataFrame:
    """Forecast the observed months after each origin, adding ``actual``, the ``naive`` benchmark and ``resid``.

    ``resid`` is the forecast error divided by the series' scale at the origin.
    """
    history_length = F.col("known")
    forecasts = explode_paths(
        with_path(
            forecast_inputs.filter(history_length < F.size("y")),
            config.holdout,
            calendar,
            config,
        )
    )
    actual = F.get("y", history_length + F.col("step"))
    resid = (actual - F.col("forecast")) / F.get("scale", history_length - 1)
    return forecasts.filter(actual.isNotNull()).withColumns(
        {"actual": actual, "naive": _naive_forecast(), "resid": resid}
    )
