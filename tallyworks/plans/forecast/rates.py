"""Mortgage rates shared by all series. These tables have one row per month regardless of input size."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.arrays import double_array
from tallyworks.functions.dates import ISO_MONTH, month_number, parse_date
from tallyworks.operators.rows import explode_variants, first_non_null
from tallyworks.operators.timeseries import fill_gaps
from tallyworks.plans.forecast.config import ForecastConfig
from tallyworks.plans.forecast.panel import is_in_panel, parse_numeric_field


def monthly_rates(returns: DataFrame) -> DataFrame:
    """Return the ``rate`` and an ``in_panel`` flag for each reported month.

    Each month uses its first parseable rate in file order. Months without one are forward-filled and flagged as
    ``filled``. Leading gaps are back-filled from the first known rate, which introduces a small look-ahead bias.
    """
    distinct_rates = returns.groupBy("report_month", "mortgage_rate").agg(
        F.min("row_id").alias("first_row"), F.bool_or(is_in_panel()).alias("in_panel")
    )
    rates_by_month = distinct_rates.groupBy("report_month").agg(
        F.max(parse_date(F.col("report_month"), ISO_MONTH)).alias("period"),
        first_non_null(parse_numeric_field("mortgage_rate"), F.col("first_row")).alias(
            "own_rate"
        ),
        F.bool_or("in_panel").alias("in_panel"),
    )
    return rates_by_month.filter(F.col("period").isNotNull()).select(
        "period",
        fill_gaps("own_rate", Window.orderBy("period")).alias("rate"),
        F.col("own_rate").isNull().alias("filled"),
        "in_panel",
    )


@dataclass(frozen=True)
class RateCalendar:
    """Forward-filled monthly rates starting at month number ``first``. ``end`` is the panel's last month number."""

    end: int
    first: int
    rates: Sequence[float | None]

    @cached_property
    def _rates(self) -> Column:
        return double_array(self.rates)

    def rate(self, month: Column) -> Column:
        """Look up the rate for the given month number."""
        return F.get(self._rates, month - self.first)


def read_calendar(returns: DataFrame) -> RateCalendar:
    """Collect the monthly rates into a calendar. For an empty panel, ``end`` is 0, before any series can start."""
    rows = (
        monthly_rates(returns)
        .select(month_number(F.col("period")).alias("month"), "rate", "in_panel")
        .collect()
    )
    rates_by_month = {row["month"]: row["rate"] for row in rows}
    rates = []
    first_month = min(rates_by_month, default=0)
    for month in range(first_month, max(rates_by_month, default=-1) + 1):
        rates.append(rates_by_month[month] if month in rates_by_month else rates[-1])
    return RateCalendar(
        max((row["month"] for row in rows if row["in_panel"]), default=0),
        first_month,
        rates,
    )


def phase_in_weights(horizon: int, ramp_months: int) -> list[float]:
    """Return the fraction of a rate shock in effect in each month, phased in linearly over ``ramp_months``."""
    return [min(h / ramp_months, 1.0) for h in range(1, horizon + 1)]


def rate_paths(rates: DataFrame, config: ForecastConfig) -> DataFrame:
    """Project the rate for each scenario and forecast month after the end of the panel."""
    latest_rate = rates.filter("in_panel").agg(
        F.max("period").alias("end"), F.max_by("rate", "period").alias("rate")
    )
    scenarios = explode_variants(
        {"scenario": name, "shock_bp": shock}
        for name, shock in config.scenarios.items()
    )
    scenario_inputs = latest_rate.filter(F.col("end").isNotNull()).select(
        "*", scenarios
    )
    ramp_weights = double_array(phase_in_weights(config.horizon, config.rate_ramp))
    steps = scenario_inputs.select(
        "*", F.posexplode(ramp_weights).alias("step", "share")
    )
    h = F.col("step") + 1
    rate = F.col("rate") + F.col("shock_bp") / 100 * F.col("share")
    return steps.select(
        "scenario",
        h.alias("h"),
        F.add_months("end", h).alias("period"),
        rate.alias("rate"),
    )
