"""Recursive multi-step forecasting. Each prediction feeds the next, so window functions cannot express it.

This runs on executors, vectorized over an Arrow batch of series. Matrices have one column per series, and NaN marks
missing values. Months are integer month numbers, and indices are relative to the start of each series.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Lookback windows and lags, in months.
LEVEL_MONTHS, MIN_LEVEL_MONTHS = 12, 6
FLOW_LAGS = (1, 3, 6)
STOCK_LAGS = (6, 12)
RATE_LAGS = (6, 18)

MIN_LEVEL = 1e-6

# Input columns required by the forecast UDF.
HISTORY_COLUMNS = ("y", "uc", "ys", "ucs")
SCALAR_COLUMNS = ("intercept", "start", "known", "origin")

_MAX_LOOKBACK_MONTHS = max(LEVEL_MONTHS, *FLOW_LAGS, *STOCK_LAGS, *RATE_LAGS)

Lagged = list[np.ndarray]


def _gather_values(list_array: pa.Array, indices: np.ndarray) -> np.ndarray:
    """Return each series' values at the given indices, or NaN where an index is negative."""
    values = list_array.values.to_numpy(zero_copy_only=False)
    return np.where(
        indices >= 0,
        values[list_array.offsets.to_numpy()[:-1] + np.maximum(indices, 0)],
        np.nan,
    )


def _mean(window: np.ndarray, min_periods: int = 1) -> np.ndarray:
    valid_count = np.count_nonzero(~np.isnan(window), axis=0)
    return np.nansum(window, axis=0) / np.where(
        valid_count >= min_periods, valid_count, np.nan
    )


def _level(history: list[np.ndarray]) -> np.ndarray:
    level = _mean(np.array(history[-LEVEL_MONTHS:]), MIN_LEVEL_MONTHS)
    return np.where(level != 0, level, np.nan)


@dataclass(frozen=True)
class Launches:
    """A batch of series with their models and the shared monthly rates. Only the first ``known`` months may be used."""

    y: pa.Array
    uc: pa.Array
    ys: pa.Array
    ucs: pa.Array
    coef: np.ndarray
    intercept: np.ndarray
    start: np.ndarray
    known: np.ndarray
    origin: np.ndarray
    rates: np.ndarray
    first_rate_month: int

    @classmethod
    def from_arrow(
        cls, rows: pa.StructArray, rates: np.ndarray, first_rate_month: int
    ) -> "Launches":
        """Build a batch from an Arrow struct array of the history columns, scalar columns and ``coef``."""
        return cls(
            **{name: rows.field(name) for name in HISTORY_COLUMNS},
            **{name: rows.field(name).to_numpy() for name in SCALAR_COLUMNS},
            coef=rows.field("coef").flatten().to_numpy().reshape(len(rows), -1).T,
            rates=rates,
            first_rate_month=first_rate_month,
        )

    def _rate(self, indices: np.ndarray) -> np.ndarray:
        return np.where(
            indices >= 0,
            self.rates[self.start + np.maximum(indices, 0) - self.first_rate_month],
            np.nan,
        )

    def _predict(
        self, month: np.ndarray, ys: Lagged, ucs: Lagged, rates: Lagged
    ) -> np.ndarray:
        """Predict a month's ``ys`` from lagged values. Missing ``ys``/``ucs`` lags default to 1, the trailing level."""
        angle = 2 * np.pi * (month % 12 + 1) / 12
        newer_rate, older_rate = rates
        rate_change = np.nan_to_num(newer_rate - older_rate)
        features = [
            *np.nan_to_num(ys + ucs, nan=1.0),
            np.sin(angle),
            np.cos(angle),
            rate_change,
        ]
        return self.intercept + sum(
            coef * feature for coef, feature in zip(self.coef, features, strict=True)
        )

    def _last_complete(self, count: int) -> np.ndarray:
        """Return the indices of the last ``count`` known months with a label and all features, padded with -1.

        The lookback is unbounded. All series are stored contiguously in the batch, so one search covers them all.
        """
        has_ys, has_ucs = (
            list_array.values.is_valid().to_numpy(zero_copy_only=False)
            for list_array in (self.ys, self.ucs)
        )
        valid_masks = [np.roll(has_ys, lag) for lag in (0, *FLOW_LAGS)] + [
            np.roll(has_ucs, lag) for lag in STOCK_LAGS
        ]
        complete_indices = np.flatnonzero(np.all(valid_masks, axis=0))
        offsets = self.ys.offsets.to_numpy()[:-1]
        ranks = (
            np.searchsorted(complete_indices, offsets + self.known)
            - np.arange(count)[:, None]
        )
        indices = np.append(-1, complete_indices)[np.maximum(ranks, 0)] - offsets
        # Indices below the maximum lag either belong to a previous series in the batch or took their lags from it.
        return np.where(indices >= max(*FLOW_LAGS, *STOCK_LAGS), indices, -1)

    def bias(
        self, max_months: int, min_months: int, max_bias: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the count and clipped mean of recent one-step errors. The mean is 0 with fewer than ``min_months``."""
        indices = self._last_complete(max_months)
        predicted = self._predict(
            self.start + indices,
            ys=[_gather_values(self.ys, indices - lag) for lag in FLOW_LAGS],
            ucs=[_gather_values(self.ucs, indices - lag) for lag in STOCK_LAGS],
            rates=[self._rate(indices - lag) for lag in RATE_LAGS],
        )
        mean_error = _mean(_gather_values(self.ys, indices) - predicted, min_months)
        return np.sum(indices >= 0, axis=0, dtype=np.int32), np.nan_to_num(
            mean_error
        ).clip(-max_bias, max_bias)

    def forecast(
        self, bias: np.ndarray, rate_changes: np.ndarray, damping: float
    ) -> np.ndarray:
        """Forecast one row of ``y`` per row of ``rate_changes``, which are offsets from the rate at the origin.

        Units under construction are held constant. Predictions are relative to the trailing level and damped towards it.
        """
        lookback_indices = self.known + np.arange(-_MAX_LOOKBACK_MONTHS, 0)[:, None]
        y, uc, ys, ucs = (
            list(_gather_values(list_array, lookback_indices))
            for list_array in (self.y, self.uc, self.ys, self.ucs)
        )
        rates = list(self._rate(lookback_indices))
        origin_rate = self._rate(self.origin - self.start)
        fallback_level = np.maximum(_mean(np.array(y[-LEVEL_MONTHS:])), MIN_LEVEL)
        for h, rate_change in enumerate(rate_changes, start=1):
            predicted = self._predict(
                self.origin + h,
                ys=[ys[-lag] for lag in FLOW_LAGS],
                ucs=[ucs[-lag] for lag in STOCK_LAGS],
                rates=[rates[-lag] for lag in RATE_LAGS],
            )
            damped = damping**h * (predicted + bias) + 1 - damping**h
            level = _level(y)
            y.append(
                np.maximum(damped * np.where(level > 0, level, fallback_level), 0.0)
            )
            ys.append(y[-1] / level)
            ucs.append(uc[-1] / _level(uc))
            uc.append(uc[-1])
            rates.append(origin_rate + rate_change)
        return np.array(y[_MAX_LOOKBACK_MONTHS:])
