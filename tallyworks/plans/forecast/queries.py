"""Forecast queries over a directory of raw tables. Queries that write output use a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import month_start
from tallyworks.plans.forecast import (
    accuracy,
    features,
    intervals,
    jobs,
    models,
    outlook,
    panel,
    projection,
    rates,
)
from tallyworks.plans.forecast.config import ForecastConfig
from tallyworks.plans.forecast.indicators import leading_indicators
from tallyworks.plans.forecast.panel import SERIES_KEY
from tallyworks.plans.forecast.reconciliation import accuracy_by_level
from tallyworks.plans.forecast.run import ForecastRun
from tallyworks.sources.folders import create_scratch_dir
from tallyworks.sources.tables import checkpoint, read_table


def _read_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "housing_months")


def _run(spark: SparkSession, data_dir: str) -> ForecastRun:
    return ForecastRun(_read_returns(spark, data_dir))


def housing_workbooks_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all readable housing workbooks as typed records."""
    return jobs.load_housing_workbooks(
        spark, data_dir, create_scratch_dir(spark, "housing-workbooks")
    )


def housing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all releases into the stored housing returns and return the updated table."""
    return jobs.upsert_returns(
        spark, data_dir, create_scratch_dir(spark, "housing-returns")
    )


def panel_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly completions and units under construction by district and target, with all-district totals."""
    is_total = (F.col("district") == panel.TOTAL_DISTRICT).alias("is_total")
    return panel.as_panel(
        panel.reported_months(_read_returns(spark, data_dir)), ["y", "uc"], is_total
    )


def panel_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap-filled panel, smoothed with a three-month rolling mean."""
    return panel.as_panel(_run(spark, data_dir).smoothed, ["y", "uc"], "inserted")


def series_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scale of each series as of each month."""
    return panel.as_panel(panel.with_scale(_run(spark, data_dir).smoothed), ["scale"])


def intermittent_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the intermittent (burst-reported) series."""
    return _run(spark, data_dir).packed().drop("start")


def driver_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one mortgage rate per reported month."""
    return rates.monthly_rates(_read_returns(spark, data_dir)).drop("in_panel")


def rate_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the mortgage rate under each scenario."""
    return rates.rate_paths(
        rates.monthly_rates(_read_returns(spark, data_dir)), ForecastConfig()
    )


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label and the eight features for each series and month."""
    run = _run(spark, data_dir)
    feature_rows = features.build_features(
        run.packed("y", "y_level", "ys", "ucs"), run.calendar
    )
    return feature_rows.select(
        *SERIES_KEY,
        "period",
        F.get("y_level", "at").alias("level"),
        "ys",
        *features.FEATURES,
        "complete"
    )


def forecast_seasonal_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal naive benchmark for the holdout period and the forecast horizon."""
    run = _run(spark, data_dir)
    horizons = {run.cutoff: run.config.holdout, run.calendar.end: run.config.horizon}
    return projection.seasonal_naive(run.packed("y"), horizons)


def ridge_fit_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pooled ridge coefficients for each target, origin and penalty."""
    return models.coefficient_table(spark, _run(spark, data_dir).all_models)


def ridge_select_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation loss of each ridge penalty and the penalty selected for each target."""
    return models.trial_table(spark, _run(spark, data_dir).trials)


def forecast_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most important features of each target's final model."""
    return _run(spark, data_dir).top_features


def forecast_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias correction added to the pooled model for each series and origin."""
    run = _run(spark, data_dir)
    corrected = projection.with_path(run.launches(), 1, run.calendar, run.config)
    return corrected.select(
        *SERIES_KEY, month_start(F.col("origin")).alias("origin"), "rows_used", "bias"
    )


def forecast_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded three-year forecast for each series."""
    return projection.explode_paths(_run(spark, data_dir).baseline).select(
        *SERIES_KEY, "h", "period", "forecast"
    )


def scenario_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast under flat, rising and falling mortgage rates."""
    return _run(spark, data_dir).scenarios


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return backtest forecasts and scaled residuals from eight past origins."""
    backtest = _run(spark, data_dir).backtest
    return backtest.select(
        *SERIES_KEY, "origin", "h", "period", "actual", "forecast", "naive", "resid"
    )


def backtest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model and benchmark forecasts with actuals over the holdout year."""
    return _run(spark, data_dir).receipts


def backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the model or the benchmark was more accurate over each series' holdout year."""
    return accuracy.summarize_holdout(_run(spark, data_dir).receipts)


def backtest_wape_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute backtest WAPE by forecast horizon."""
    return accuracy.wape_by_horizon(rolling_origin_backtest(spark, data_dir))


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the holdout metrics for each series and return the stored table."""
    return jobs.store_holdout_metrics(
        spark, data_dir, create_scratch_dir(spark, "holdout")
    )


def residual_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scale of each series' forecast errors before the holdout period."""
    return (
        _run(spark, data_dir)
        .error_profiles.filter("points > 0")
        .select(*SERIES_KEY, "points", "error_scale")
    )


def conformal_calibrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pooled prediction interval quantiles for non-intermittent series, by horizon bucket."""
    return intervals.explode_bands(
        intervals.pooled_quantiles(_run(spark, data_dir).calibration_scores), "bucket"
    )


def intermittent_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction interval quantiles for each intermittent series."""
    return intervals.explode_bands(
        _run(spark, data_dir).error_profiles.filter("intermittent"), *SERIES_KEY
    )


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction interval's in-sample coverage of the holdout errors."""
    return _run(spark, data_dir).coverage


def interval_coverage_out_of_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction interval's coverage of the backtest errors not used for calibration."""
    return _run(spark, data_dir).unseen_coverage


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three prediction intervals for each baseline forecast."""
    return intervals.bounds_by_band(_run(spark, data_dir).bounded)


def forecast_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's main table of history, forecasts and prediction intervals."""
    run = _run(spark, data_dir)
    return outlook.build_unified_feed(run.series, run.bounded)


def forecast_annual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate history and forecast by calendar year to smooth out intermittent reporting."""
    run = _run(spark, data_dir)
    return outlook.annual_totals(outlook.build_timeline(run.series, run.baseline))


def rate_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the relative change in completions for a 100 bp rise in the mortgage rate."""
    return _run(spark, data_dir).sensitivity


def what_if_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history and forecast for each shock on the dashboard's rate slider."""
    run = _run(spark, data_dir)
    return outlook.apply_rate_shocks(
        outlook.build_timeline(run.series, run.baseline), run.sensitivity
    )


def construction_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each forecast with the units under construction as a plausibility check."""
    run = _run(spark, data_dir)
    return outlook.backlog(run.series, run.baseline)


def forecast_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast reliability diagnostics for each series."""
    run = _run(spark, data_dir)
    return accuracy.diagnostics(
        accuracy.holdout_metrics(run.holdout), run.series, run.top_features
    )


def forecast_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the forecast run in a single row."""
    run = _run(spark, data_dir)
    return run.summary(accuracy.holdout_metrics(run.holdout))


def forecast_publish_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the eight CSV feeds and return a summary of them."""
    return jobs.publish_feeds(
        spark, data_dir, create_scratch_dir(spark, "forecast-feeds")
    )


def forecast_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the new releases, republish the feeds and return the updated forecast."""
    return jobs.refresh_feeds(
        spark, data_dir, create_scratch_dir(spark, "forecast-refresh")
    )


def housing_extracts_to_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the workbooks with the monthly returns, then publish and return the history and forecast."""
    return jobs.forecast_from_extracts(
        spark, data_dir, create_scratch_dir(spark, "housing-extracts")
    )


def forecast_tracking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the previous forecast, benchmark and prediction intervals with newly released actuals."""
    return jobs.track_forecast(
        spark, data_dir, create_scratch_dir(spark, "forecast-tracking")
    )


def forecast_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' forecast before and after reconciling districts and dwelling types to the overall total."""
    return jobs.reconcile_forecast(
        spark, data_dir, create_scratch_dir(spark, "forecast-reconciled")
    )


def reconciliation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout error before and after reconciliation at each hierarchy level."""
    return accuracy_by_level(
        checkpoint(
            _run(spark, data_dir).holdout.select(
                *SERIES_KEY, "period", "actual", "forecast"
            )
        )
    )


def housing_leading_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how strongly starts, units under construction, permits and rates lead completions by 1 to 18 months."""
    return leading_indicators(_read_returns(spark, data_dir))
