"""Brute-force reference implementation of the housing forecast, computed per series and month with plain lists.

Months are indexed as ``12 * year + month - 1``. Each public method returns the expected rows for the same-named query.
"""

import datetime
import math
from collections import defaultdict
from fractions import Fraction
from functools import cache
from statistics import fmean, median

import numpy as np

from tests.support.compare import run_expected_sql

ALPHAS = (0.3, 1.0, 3.0, 10.0, 30.0)
FEATURE_NAMES = (
    "ys_lag1",
    "ys_lag3",
    "ys_lag6",
    "ucs_lag6",
    "ucs_lag12",
    "month_sin",
    "month_cos",
    "rate_d12",
)
INTERVAL_QUANTILES = {
    95: ("0.025", "0.975"),
    80: ("0.10", "0.90"),
    50: ("0.25", "0.75"),
}
TOTAL = "All Districts (Total)"


def month_to_date(month: int) -> datetime.date:
    return datetime.date(month // 12, month % 12 + 1, 1)


def shown(value: float | None, digits: int = 1) -> float | None:
    return None if value is None else float(np.round(value, digits))


def reconcile_month(
    forecasts: dict[tuple[str, str], float],
) -> dict[tuple[str, str], float]:
    leaves = {
        key: value
        for key, value in forecasts.items()
        if key[0] != "Total" and key[1] != TOTAL
    }
    if (total := sum(leaves.values())) and ("Total", TOTAL) in forecasts:
        leaves = {
            key: value * forecasts["Total", TOTAL] / total
            for key, value in leaves.items()
        }

    def roll_up(target: str, district: str) -> float:
        return sum(
            (
                value
                for (t, d), value in leaves.items()
                if target in (t, "Total") and district in (d, TOTAL)
            ),
            0.0,
        )

    return {key: roll_up(*key) for key in forecasts}


def safe_divide(numerator, denominator) -> float | None:
    return numerator / denominator if denominator and numerator is not None else None


def trailing_mean(values: list, index: int) -> float | None:
    return fmean(values[max(index - 12, 0) : index]) if index >= 6 else None


def ratio_to_trailing_mean(values: list, index: int) -> float | None:
    return (
        safe_divide(values[index], trailing_mean(values, index)) if index >= 0 else None
    )


def build_features(y: list, uc: list, rate: list, index: int, month: int) -> list:
    angle = 2 * math.pi * month_to_date(month).month / 12
    rate_change = (
        rate[index - 6] - rate[index - 18]
        if index >= 18 and None not in (rate[index - 6], rate[index - 18])
        else 0.0
    )
    lags = [ratio_to_trailing_mean(y, index - lag) for lag in (1, 3, 6)] + [
        ratio_to_trailing_mean(uc, index - lag) for lag in (6, 12)
    ]
    return [*lags, math.sin(angle), math.cos(angle), rate_change]


def apply(model: np.ndarray, x: list) -> float:
    return float(model[0] + model[1:] @ x)


def compute_interval_bounds(sorted_scores: list, band: int) -> tuple:
    low, high = (
        (len(sorted_scores) + 1) * Fraction(quantile)
        for quantile in INTERVAL_QUANTILES[band]
    )
    return (
        sorted_scores[max(math.floor(low), 1) - 1],
        sorted_scores[min(math.ceil(high), len(sorted_scores)) - 1],
    )


def get_horizon_bucket(h: int) -> str:
    return ("h1_3", "h4_6", "h7_12")[(h > 3) + (h > 6)]


def compute_wapes(triples: list) -> list:
    """Return the model WAPE and the naive WAPE for (actual, forecast, naive) triples."""
    return [
        safe_divide(
            sum(abs(t[0] - t[i]) for t in triples), sum(abs(t[0]) for t in triples)
        )
        for i in (1, 2)
    ]


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


class Series:
    def __init__(self, observations: dict, rate_at):
        self.months = list(range(min(observations), max(observations) + 1))
        raw = [observations.get(month, (0.0, 0.0)) for month in self.months]
        self.y, self.uc = (
            [fmean(r[i] for r in raw[max(n - 2, 0) : n + 1]) for n in range(len(raw))]
            for i in (0, 1)
        )
        self.rate = [rate_at(month) for month in self.months]
        self.bursty = 10 * sum(y == 0 for y, _ in observations.values()) >= 3 * len(
            observations
        )
        rows = [
            (
                m,
                build_features(self.y, self.uc, self.rate, n, m),
                ratio_to_trailing_mean(self.y, n),
            )
            for n, m in enumerate(self.months)
        ]
        self.examples = [
            (month, x, label) for month, x, label in rows if None not in (*x, label)
        ]

    def until(self, values: list, origin: int) -> list:
        return [value for month, value in zip(self.months, values) if month <= origin]

    def scale(self, origin: int) -> float:
        history = self.until(self.y, origin)
        return max(fmean(history[-12:]), fmean(history) / 2, 1.0)


class ReferenceForecast:
    def __init__(self, panel: list[dict], rates: list[dict]):
        def to_month_index(row: dict) -> int:
            return 12 * row["period"].year + row["period"].month - 1

        self.rates = {to_month_index(row): row["rate"] for row in rates}
        observations = group_by_key(
            (
                (row["target"], row["district"]),
                (to_month_index(row), (row["y"], row["uc"])),
            )
            for row in panel
        )
        self.series = {
            key: Series(dict(months), self._rate_at)
            for key, months in observations.items()
        }
        self.targets = sorted({target for target, _ in self.series})
        self.end = max(map(to_month_index, panel), default=24000)
        self.cutoff = self.end - 12
        self.origins = range(self.end - 24, self.end + 1, 3)
        for name in (
            "_model",
            "_losses",
            "_path",
            "_backtest",
            "_error_scales",
            "_pools",
        ):
            setattr(self, name, cache(getattr(self, name)))

    def _rate_at(self, month):
        return self.rates[
            max(rate_month for rate_month in self.rates if rate_month <= month)
        ]

    def _examples(self, target, origin):
        return [
            row
            for (t, _), s in self.series.items()
            if t == target
            for row in s.examples
            if row[0] <= origin
        ]

    def _model(self, target, origin, alpha):
        rows = self._examples(target, origin)
        if not rows:
            return None
        design = np.vstack(
            [[[1.0, *x] for _, x, _ in rows], math.sqrt(alpha) * np.eye(9)[1:]]
        )
        return np.linalg.lstsq(design, [label for *_, label in rows] + [0.0] * 8)[0]

    def _losses(self, target):
        validation_sets = group_by_key(
            (key, row)
            for key, s in self.series.items()
            for row in s.examples
            if key[0] == target and self.cutoff - 6 < row[0] <= self.cutoff
        )
        losses = dict.fromkeys(ALPHAS)
        for alpha in ALPHAS:
            model = self._model(target, self.cutoff - 6, alpha)
            if validation_sets and model is not None:
                series_maes = (
                    fmean(abs(label - apply(model, x)) for _, x, label in rows)
                    for rows in validation_sets.values()
                )
                losses[alpha] = fmean(series_maes)
        return len(validation_sets), losses

    def _alpha(self, target):
        _, losses = self._losses(target)
        return 1.0 if losses[1.0] is None else min(ALPHAS, key=losses.get)

    def _chosen(self, key, origin):
        has_history = self.series[key].months[0] <= origin
        return self._model(key[0], origin, self._alpha(key[0])) if has_history else None

    def _bias(self, key, origin):
        rows = [row for row in self.series[key].examples if row[0] <= origin][-6:]
        residuals = [
            label - apply(self._chosen(key, origin), x) for _, x, label in rows
        ]
        return len(rows), (
            sorted([-0.2, fmean(residuals), 0.2])[1] if len(rows) >= 3 else 0.0
        )

    def _path(self, key, origin, shock=0):
        series = self.series[key]
        model = self._chosen(key, origin)
        if model is None:
            return []
        y, uc, rate = (
            series.until(values, origin)
            for values in (series.y, series.uc, series.rate)
        )
        observed, (_, bias), last_rate = (
            list(y),
            self._bias(key, origin),
            self._rate_at(origin),
        )
        for h in range(1, 37 if origin == self.end else 13):
            x = [
                1.0 if value is None else value
                for value in build_features(y, uc, rate, len(y), origin + h)
            ]
            base = trailing_mean(y, len(y)) or 0
            damped = 1 + 0.97**h * (apply(model, x) + bias - 1)
            y.append(
                max(
                    damped * (base if base > 0 else max(fmean(observed[-12:]), 1e-6)),
                    0.0,
                )
            )
            uc.append(uc[-1])
            rate.append(
                None if last_rate is None else last_rate + shock * min(h / 6, 1)
            )
        return y[len(observed) :]

    def _backtest(self):
        rows = []
        for key, series in self.series.items():
            actuals = dict(zip(series.months, series.y))
            for origin in self.origins[:-1]:
                history = series.until(series.y, origin)
                benchmark = history[-12:] if len(history) >= 12 else history[-1:] * 12
                for h, (forecast, naive) in enumerate(
                    zip(self._path(key, origin), benchmark), start=1
                ):
                    if (actual := actuals.get(origin + h)) is not None:
                        resid = (actual - forecast) / series.scale(origin)
                        rows.append((key, origin, h, (actual, forecast, naive), resid))
        return rows

    def _holdout(self):
        return group_by_key(
            (key, values)
            for key, origin, _, values, _ in self._backtest()
            if origin == self.cutoff
        )

    def _error_scales(self):
        pre_holdout = group_by_key(
            (key, resid)
            for key, origin, h, _, resid in self._backtest()
            if origin + h <= self.cutoff
        )
        return {
            key: (len(e), max(1.4826 * median(abs(r - median(e)) for r in e), 0.05))
            for key, e in pre_holdout.items()
        }

    def _error_scale(self, key):
        return self._error_scales().get(key, (0, 0.3))[1]

    def _pools(self):
        by_bucket = group_by_key(
            (get_horizon_bucket(h), resid / self._error_scale(key))
            for key, origin, h, _, resid in self._backtest()
            if origin == self.cutoff and not self.series[key].bursty
        )
        by_series = group_by_key(
            (key, resid)
            for key, *_, resid in self._backtest()
            if self.series[key].bursty
        )
        return [
            {key: sorted(pool) for key, pool in pools.items()}
            for pools in (by_bucket, by_series)
        ]

    def _bounds(self, key, h, forecast, band):
        series, (by_bucket, by_series) = self.series[key], self._pools()
        pool = (
            by_series.get(key)
            if series.bursty
            else by_bucket.get(get_horizon_bucket(h))
        )
        if not pool:
            return None, None
        scale = series.scale(self.end)
        horizon_factor = min(math.sqrt(h / 9.5), 1.6) if h > 12 else 1
        width = (
            scale * (1 if series.bursty else self._error_scale(key)) * horizon_factor
        )
        lower, upper = (
            max(forecast + q * width, 0.0) for q in compute_interval_bounds(pool, band)
        )
        return lower, min(upper, max(forecast, 3 * scale, 3 * max(series.y[-36:])))

    def _future(self, shock=0):
        return [
            (key, h, value)
            for key in self.series
            for h, value in enumerate(self._path(key, self.end, shock), 1)
        ]

    def ridge_fit_pooled(self):
        return [
            (
                target,
                month_to_date(origin),
                alpha,
                len(rows),
                *self._model(target, origin, alpha).tolist(),
            )
            for target in self.targets
            for origin in self.origins
            if (rows := self._examples(target, origin))
            for alpha in ALPHAS
        ]

    def ridge_select_alpha(self):
        return [
            (target, alpha, self._losses(target)[0], loss, alpha == self._alpha(target))
            for target in self.targets
            for alpha, loss in self._losses(target)[1].items()
        ]

    def forecast_top_features(self):
        models = {
            target: self._model(target, self.end, self._alpha(target))
            for target in self.targets
        }
        return [
            (
                target,
                " | ".join(
                    sorted(
                        FEATURE_NAMES,
                        key=lambda name: -abs(model[1 + FEATURE_NAMES.index(name)]),
                    )[:3]
                ),
            )
            for target, model in models.items()
            if model is not None
        ]

    def forecast_bias(self):
        return [
            (*key, month_to_date(origin), *self._bias(key, origin))
            for key in self.series
            for origin in self.origins
            if self._chosen(key, origin) is not None
        ]

    def forecast_recursive(self):
        return [
            (*key, h, month_to_date(self.end + h), value)
            for key, h, value in self._future()
        ]

    def _reconciled_future(self):
        reconciled = {
            h: reconcile_month(dict(rows))
            for h, rows in group_by_key(
                (h, (k, v)) for k, h, v in self._future()
            ).items()
        }
        return [
            (*key, h, month_to_date(self.end + h), value, reconciled[h][key])
            for key, h, value in self._future()
        ]

    def reconciliation_backtest(self):
        rows = [
            (key, h, *values[:2])
            for key, origin, h, values, _ in self._backtest()
            if origin == self.cutoff
        ]
        reconciled = {
            h: reconcile_month(dict(pairs))
            for h, pairs in group_by_key((h, (key, f)) for key, h, _, f in rows).items()
        }
        level_names = {
            (True, True): "headline",
            (False, True): "type",
            (True, False): "district",
            (False, False): "part",
        }
        errors_by_level = group_by_key(
            (
                level_names[key[0] == "Total", key[1] == TOTAL],
                np.abs([actual, actual - forecast, actual - reconciled[h][key]]),
            )
            for key, h, actual, forecast in rows
        )
        sums = [
            (level, len(errors), *sum(errors).tolist())
            for level, errors in errors_by_level.items()
        ]
        return [
            (
                level,
                count,
                safe_divide(base_error, actual_total),
                safe_divide(reconciled_error, actual_total),
            )
            for level, count, actual_total, base_error, reconciled_error in sums
        ]

    def scenario_forecast(self):
        shocks = {"Baseline": 0, "Downside_+100bp": 1, "Upside_-100bp": -1}
        return [
            (*key[::-1], month_to_date(self.end + h), scenario, shown(value))
            for scenario, shock in shocks.items()
            for key, h, value in self._future(shock)
        ]

    def rolling_origin_backtest(self):
        return [
            (*key, month_to_date(origin), h, month_to_date(origin + h), *values, resid)
            for key, origin, h, values, resid in self._backtest()
        ]

    def backtest_receipts(self):
        return [
            (*key[::-1], month_to_date(origin + h), *map(shown, values))
            for key, origin, h, values, _ in self._backtest()
            if origin == self.cutoff
        ]

    def backtest_summary(self):
        rows = []
        exact_values = group_by_key(
            (row[:2], [Fraction(str(value)) for value in row[3:]])
            for row in self.backtest_receipts()
        )
        for key, months in exact_values.items():
            totals = [sum(column) for column in zip(*months)]
            divisor = max(totals[0], Fraction("1e-9"))
            model_wape, naive_wape = (
                round(sum(abs(m[0] - m[i]) for m in months) / divisor, 3)
                for i in (1, 2)
            )
            rows.append(
                (
                    *key,
                    *map(float, (*totals, model_wape, naive_wape)),
                    "Model" if model_wape < naive_wape else "Naive",
                )
            )
        return rows

    def backtest_wape_by_horizon(self):
        horizons = group_by_key(
            ((key[0], h), values) for key, _, h, values, _ in self._backtest()
        )
        return [
            (*key, len(triples), *compute_wapes(triples))
            for key, triples in horizons.items()
        ]

    def holdout_metrics(self):
        rows = []
        for key, months in self._holdout().items():
            history = self.series[key].until(self.series[key].y, self.cutoff)
            seasonal_diffs = [
                abs(later - earlier) for earlier, later in zip(history, history[12:])
            ]
            mase = safe_divide(
                fmean(abs(m[0] - m[1]) for m in months), fmean(seasonal_diffs or [0])
            )
            model_sse, naive_sse = (
                sum((m[0] - m[i]) ** 2 for m in months) for i in (1, 2)
            )
            rows.append(
                (
                    *key,
                    self._alpha(key[0]),
                    *compute_wapes(months),
                    mase,
                    1 - model_sse / max(naive_sse, 1e-9),
                )
            )
        return rows

    def residual_scale(self):
        return [(*key, *values) for key, values in self._error_scales().items()]

    def conformal_calibrate(self):
        return [
            (bucket, band, len(z), *compute_interval_bounds(z, band))
            for bucket, z in self._pools()[0].items()
            for band in INTERVAL_QUANTILES
        ]

    def intermittent_quantiles(self):
        return [
            (*key, band, len(e), *compute_interval_bounds(e, band))
            for key, e in self._pools()[1].items()
            for band in INTERVAL_QUANTILES
        ]

    def interval_coverage(self):
        rows = []
        for band in INTERVAL_QUANTILES:
            pools = [
                (pool, *compute_interval_bounds(pool, band))
                for pool in self._pools()[0].values()
            ]
            covered = [low <= z <= high for pool, low, high in pools for z in pool]
            rows.append(
                (
                    band,
                    len(covered),
                    sum(covered),
                    safe_divide(sum(covered), len(covered)),
                )
            )
        return rows

    def interval_coverage_out_of_sample(self):
        rows, pools = [], self._pools()[0]
        scores = [
            (get_horizon_bucket(h), resid / self._error_scale(key))
            for key, origin, h, _, resid in self._backtest()
            if origin != self.cutoff < origin + h
            and not self.series[key].bursty
            and get_horizon_bucket(h) in pools
        ]
        for band in INTERVAL_QUANTILES:
            bounds = {
                bucket: compute_interval_bounds(pool, band)
                for bucket, pool in pools.items()
            }
            covered_count = sum(
                bounds[bucket][0] <= z <= bounds[bucket][1] for bucket, z in scores
            )
            rows.append(
                (
                    band,
                    len(scores),
                    covered_count,
                    safe_divide(covered_count, len(scores)),
                )
            )
        return rows

    def prediction_intervals(self):
        return [
            (*key, h, band, v, *self._bounds(key, h, v, band))
            for key, h, v in self._future()
            for band in INTERVAL_QUANTILES
        ]

    def forecast_unified(self):
        model_name = "Pooled Ridge v13"
        rows = [
            (
                *key[::-1],
                month_to_date(month),
                "Historical",
                shown(y),
                None,
                None,
                model_name,
                None,
                None,
                None,
                None,
                None,
            )
            for key, series in self.series.items()
            for month, y in zip(series.months, series.y)
        ]
        for key, h, value in self._future():
            bounds = [
                shown(bound)
                for band in INTERVAL_QUANTILES
                for bound in self._bounds(key, h, value, band)
            ]
            is_intermittent = self.series[key].bursty
            method = (
                "Empirical (burst-reported series)"
                if is_intermittent
                else "Conformal (pooled, holdout-calibrated)"
            )
            rows.append(
                (
                    *key[::-1],
                    month_to_date(self.end + h),
                    "Forecast",
                    shown(value),
                    *bounds[:2],
                    model_name,
                    *bounds[2:],
                    method,
                )
            )
        return rows

    def forecast_annual_totals(self):
        points = [
            (key, month, y)
            for key, series in self.series.items()
            for month, y in zip(series.months, series.y)
        ]
        points += [(key, self.end + h, value) for key, h, value in self._future()]
        years = group_by_key(
            ((key, m // 12), (m <= self.end, m > self.end, value))
            for key, m, value in points
        )
        return [
            (*key, year, *map(sum, zip(*months)), self.series[key].bursty)
            for (key, year), months in years.items()
        ]

    def rate_sensitivity(self):
        def sum_districts(shock):
            steps = group_by_key(
                ((key[0], h), value)
                for key, h, value in self._future(shock)
                if key[1] != TOTAL
            )
            return {step: sum(values) for step, values in steps.items()}

        baseline = sum_districts(0)
        shocked = sum_districts(1)
        changes = {
            step: safe_divide(shocked[step] - baseline[step], baseline[step]) or 0.0
            for step in baseline
        }
        return [
            (target, h, month_to_date(self.end + h), shown(change, 4))
            for (target, h), change in changes.items()
        ]

    def what_if_forecast(self):
        slopes = {
            (target, date): slope for target, _, date, slope in self.rate_sensitivity()
        }
        points = group_by_key(
            (row[1:3], row[4]) for row in self.forecast_unified() if row[0] != TOTAL
        )
        return [
            (
                *point,
                shock,
                sum(values),
                sum(values) * (1 + slopes.get(point, 0) * shock / 100),
            )
            for point, values in points.items()
            for shock in range(-200, 225, 25)
        ]

    def construction_backlog(self):
        rows = []
        for key, series in self.series.items():
            y, backlog, forecasts = (
                series.y,
                fmean(series.uc[-3:]),
                self._path(key, self.end),
            )
            completion_ratios = [
                sum(y[n + 1 : n + 19]) / uc
                for n, uc in enumerate(series.uc)
                if uc > 0 and n + 18 < len(y)
            ]
            median_ratio, implied = (
                (median(completion_ratios), median(completion_ratios) * backlog)
                if completion_ratios
                else (None, None)
            )
            backlog_months = safe_divide(12 * backlog, max(sum(y[-12:]), 0))
            rows.append(
                (
                    *key[::-1],
                    backlog,
                    sum(y[-12:]),
                    backlog_months,
                    median_ratio,
                    implied,
                    sum(forecasts[:18]) if forecasts else None,
                )
            )
        return rows

    def forecast_diagnostics(self):
        rows = []
        top_features = dict(self.forecast_top_features())
        for (
            target,
            district,
            _,
            model_wape,
            naive_wape,
            mase,
            r2,
        ) in self.holdout_metrics():
            skill = shown(100 * (1 - model_wape / naive_wape)) if naive_wape else None
            flags = (
                model_wape is not None and model_wape < naive_wape,
                self.series[target, district].bursty,
            )
            scores = model_wape, naive_wape, skill, mase, r2
            rows.append(
                (
                    district,
                    target,
                    "Pooled Ridge v13",
                    *scores,
                    *flags,
                    top_features[target],
                )
            )
        return rows

    def forecast_run_summary(self):
        start_months = [series.months[0] for series in self.series.values()]
        dates = (
            (
                month_to_date(min(start_months)),
                month_to_date(self.end),
                month_to_date(self.end - 11),
            )
            if start_months
            else (None, None, None)
        )
        wapes = compute_wapes([row[3:] for row in self.backtest_receipts()])
        beats_naive_count = sum(row[8] for row in self.forecast_diagnostics())
        return [
            (
                len(self.series),
                *dates,
                *wapes,
                beats_naive_count,
                *(row[3] for row in self.interval_coverage()),
            )
        ]


def build_reference_forecast(data_dir: str) -> ReferenceForecast:
    return ReferenceForecast(
        *(
            run_expected_sql(data_dir, name).to_pylist()
            for name in ("panel_build", "driver_series")
        )
    )
