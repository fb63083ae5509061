"""Forecast pipeline runs with lazily built steps."""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.dates import month_start
from tallyworks.operators.joins import broadcast_if_small
from tallyworks.operators.rows import literal_table, cross_join_summaries
from tallyworks.plans.forecast import (
    accuracy,
    features,
    intervals,
    models,
    outlook,
    panel,
    projection,
)
from tallyworks.plans.forecast.config import ForecastConfig
from tallyworks.plans.forecast.models import Model, AlphaTrial
from tallyworks.plans.forecast.rates import RateCalendar, read_calendar
from tallyworks.plans.forecast.series import pack_series
from tallyworks.sources.tables import checkpoint, run_concurrently

_BACKTEST_COLUMNS = [
    *panel.SERIES_KEY,
    *(
        "intermittent",
        "alpha",
        "seasonal_error",
        "origin",
        "h",
        "period",
        "actual",
        "forecast",
        "naive",
        "resid",
    ),
]
_PROJECTION_COLUMNS = [
    *panel.SERIES_KEY,
    "intermittent",
    "size",
    "peak",
    "origin",
    "shock_bp",
    "path",
]


class ForecastRun:
    """Forecast tables derived from one set of housing returns and one configuration.

    The returns are scanned twice: once for the calendar and once for ``series``, which is checkpointed with one row
    per series. Everything else is derived from that table and a few models and quantiles. Forecast paths are not
    materialized, which suits a single output; use ``PublishingRun`` for multiple outputs.
    """

    def __init__(self, returns: DataFrame, config: ForecastConfig | None = None):
        self.spark = returns.sparkSession
        self.returns = returns
        self.config = config or ForecastConfig()

    @cached_property
    def calendar(self) -> RateCalendar:
        """The panel's last month and the rate for each month."""
        return read_calendar(self.returns)

    @property
    def cutoff(self) -> int:
        """The month number of the last month before the holdout period."""
        return self.calendar.end - self.config.holdout

    @cached_property
    def smoothed(self) -> DataFrame:
        """Gap-filled, smoothed monthly values per district, used as the actuals in all downstream steps."""
        return panel.smooth(panel.reported_months(self.returns), self.config.smoothing)

    def packed(self, *fields: str) -> DataFrame:
        """Pack the given monthly fields into arrays, one row per series. Spark prunes windows for unused fields."""
        months = features.with_levels(panel.with_scale(self.smoothed))
        return pack_series(months, fields, self.config.intermittent_share)

    @cached_property
    def series(self) -> DataFrame:
        """The checkpointed series with all model inputs. The calendar is loaded concurrently."""
        tasks = [
            lambda: checkpoint(self.packed("y", "uc", "ys", "ucs", "scale")),
            lambda: self.calendar,
        ]
        return run_concurrently(self.spark, tasks)[0]

    def examples(self, month_range: range | None = None) -> DataFrame:
        """Return complete feature rows, optionally limited to the month numbers in ``month_range``."""
        return features.build_features(self.series, self.calendar, month_range).filter(
            "complete"
        )

    @cached_property
    def all_models(self) -> list[Model]:
        """Models fitted for each alpha at every origin needed for tuning, backtesting and the final forecast."""
        lags = (
            *self.config.backtest_lags,
            self.config.holdout + self.config.validation,
            0,
        )
        return models.fit_models(
            self.examples(),
            (self.calendar.end - lag for lag in lags),
            self.config.alphas,
        )

    @cached_property
    def trials(self) -> list[AlphaTrial]:
        """The loss for each alpha over the validation period, which ends at the cutoff."""
        fitted_models = self.all_models
        origin = self.cutoff - self.config.validation
        validation = self.examples(range(origin + 1, self.cutoff + 1))
        targets = panel.TARGETS if self.calendar.end else ()
        candidates = [model for model in fitted_models if model.origin == origin]
        return models.tune_alphas(validation, candidates, targets, self.config)

    def chosen_models(self, lags: Sequence[int] | None = None) -> list[Model]:
        """Return models with the selected alphas at origins ``lags`` months before the end (default: all origins).

        Alphas selected at the cutoff are reused for earlier origins, which introduces slight look-ahead bias there.
        """
        best_alphas = {
            (trial.target, trial.alpha) for trial in self.trials if trial.chosen
        }
        selected = [
            model
            for model in self.all_models
            if (model.target, model.alpha) in best_alphas
        ]
        return [
            model
            for model in selected
            if lags is None or self.calendar.end - model.origin in lags
        ]

    def launches(self, lags: Sequence[int] | None = None) -> DataFrame:
        """Build forecast inputs by joining each series to its models from ``chosen_models``."""
        return projection.join_series_to_models(self.series, self.chosen_models(lags))

    @cached_property
    def backtest(self) -> DataFrame:
        """Backtest forecasts for all configured origins."""
        return projection.run_backtest(
            self.launches(self.config.backtest_lags), self.calendar, self.config
        )

    @cached_property
    def holdout(self) -> DataFrame:
        """The backtest forecast with the cutoff as its origin."""
        inputs = accuracy.with_seasonal_error(self.launches([self.config.holdout]))
        return projection.run_backtest(inputs, self.calendar, self.config)

    @cached_property
    def receipts(self) -> DataFrame:
        """Holdout results in their published format."""
        return accuracy.receipts(self.holdout)

    @cached_property
    def error_profiles(self) -> DataFrame:
        """Backtest errors, aggregated per series and checkpointed."""
        return checkpoint(
            intervals.error_profiles(self.backtest, month_start(F.lit(self.cutoff)))
        )

    @cached_property
    def calibration_scores(self) -> DataFrame:
        """Ranked holdout errors of the non-intermittent series."""
        return intervals.calibration_scores(self.error_profiles)

    @cached_property
    def pooled_quantiles(self) -> DataFrame:
        """Prediction interval quantiles pooled across non-intermittent series."""
        return broadcast_if_small(intervals.pooled_quantiles(self.calibration_scores))

    @cached_property
    def coverage(self) -> DataFrame:
        """Coverage of each prediction interval on the holdout errors."""
        return intervals.coverage(self.calibration_scores, self.pooled_quantiles)

    @cached_property
    def unseen_coverage(self) -> DataFrame:
        """Coverage of each prediction interval on backtest errors not used for calibration."""
        scores = intervals.out_of_sample_scores(self.error_profiles)
        return intervals.coverage(scores, self.pooled_quantiles)

    @cached_property
    def final_launches(self) -> DataFrame:
        """Each series joined to the model trained on the full history."""
        return intervals.with_size_and_peak(self.launches([0]))

    @cached_property
    def baseline(self) -> DataFrame:
        """Each series' forecast path assuming a constant rate."""
        return projection.with_path(
            self.final_launches, self.config.horizon, self.calendar, self.config
        )

    def scenario_paths(self, scenarios: Mapping[str, int]) -> DataFrame:
        """Return each series' forecast path for each named rate shock, given in basis points."""
        return projection.with_scenario_paths(
            self.final_launches, scenarios, self.calendar, self.config
        )

    @cached_property
    def bounded(self) -> DataFrame:
        """The monthly baseline forecast with prediction intervals."""
        return intervals.with_bounds(
            self.baseline, self.error_profiles, self.pooled_quantiles
        )

    @cached_property
    def scenarios(self) -> DataFrame:
        """The forecast under each configured scenario."""
        return outlook.scenarios(self.scenario_paths(self.config.scenarios))

    @cached_property
    def sensitivity(self) -> DataFrame:
        """Forecast sensitivity to a rate increase."""
        return outlook.rate_sensitivity(
            self.scenario_paths(outlook.SENSITIVITY_SCENARIOS)
        )

    @cached_property
    def top_features(self) -> DataFrame:
        """The most important features of each target's final model."""
        return models.top_feature_table(self.spark, self.chosen_models([0]))

    def summary(self, metrics: DataFrame) -> DataFrame:
        """Return a one-row summary of date range, error versus the benchmark and coverage, given holdout metrics."""
        end = F.max(F.col("start") + F.size("y") - 1)
        span = self.series.agg(
            F.count("*").alias("series_count"),
            month_start(F.min("start")).alias("data_start"),
            month_start(end).alias("data_end"),
            month_start(end + 1 - self.config.holdout).alias("holdout_start"),
        )
        win_count = metrics.agg(
            F.count_if(accuracy.beats_naive()).alias("series_beating_naive")
        )
        bands = (
            F.max(F.when(F.col("band") == b, F.col("coverage"))).alias(f"coverage_{b}")
            for b in intervals.BANDS
        )
        return cross_join_summaries(
            span,
            accuracy.overall_wape(self.receipts),
            win_count,
            self.coverage.agg(*bands),
        )


class PublishingRun(ForecastRun):
    """A run that computes and checkpoints backtests and forecast paths once for reuse across multiple outputs."""

    @cached_property
    def backtest(self) -> DataFrame:
        inputs = accuracy.with_seasonal_error(self.launches(self.config.backtest_lags))
        return checkpoint(
            projection.run_backtest(inputs, self.calendar, self.config).select(
                _BACKTEST_COLUMNS
            )
        )

    @cached_property
    def holdout(self) -> DataFrame:
        return self.backtest.filter(F.col("origin") == month_start(F.lit(self.cutoff)))

    @cached_property
    def paths(self) -> DataFrame:
        """Each series' checkpointed forecast path for every rate shock required by the outputs."""
        shocks = {
            0,
            *self.config.scenarios.values(),
            *outlook.SENSITIVITY_SCENARIOS.values(),
        }
        return checkpoint(
            super()
            .scenario_paths({str(shock): shock for shock in shocks})
            .select(_PROJECTION_COLUMNS)
        )

    @cached_property
    def baseline(self) -> DataFrame:
        return self.paths.filter(F.col("shock_bp") == 0)

    def scenario_paths(self, scenarios: Mapping[str, int]) -> DataFrame:
        scenario_lookup = literal_table(
            self.spark, scenarios.items(), "scenario string, shock_bp int"
        )
        return self.paths.join(F.broadcast(scenario_lookup), "shock_bp")
