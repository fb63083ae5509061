"""Configuration for a forecast run."""

from collections.abc import Mapping
from dataclasses import dataclass, field

MODEL_NAME = "Pooled Ridge v13"

# Maps each published scenario to its mortgage rate change in basis points.
SCENARIOS = {"Baseline": 0, "Downside_+100bp": 100, "Upside_-100bp": -100}


@dataclass(frozen=True)
class ForecastConfig:
    """Forecast settings. All durations are in months."""

    smoothing: int = 3
    horizon: int = 36
    holdout: int = 12
    validation: int = 6
    backtest_lags: tuple[int, ...] = (24, 21, 18, 15, 12, 9, 6, 3)

    alphas: tuple[float, ...] = (0.3, 1.0, 3.0, 10.0, 30.0)
    default_alpha: float = 1.0
    damping: float = 0.97

    bias_months: int = 6
    min_bias_months: int = 3
    max_bias: float = 0.2

    intermittent_share: float = 0.30

    scenarios: Mapping[str, int] = field(default_factory=SCENARIOS.copy)
    rate_ramp: int = 6

    def __post_init__(self):
        if self.holdout not in self.backtest_lags:
            raise ValueError(
                "The bands are calibrated on the holdout, so its length must be one of the backtest lags."
            )
        if self.default_alpha not in self.alphas:
            raise ValueError("The default penalty must be one of the alphas.")
