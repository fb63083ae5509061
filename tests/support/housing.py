"""Synthetic housing returns covering time series edge cases that break forecasts."""

import math
import random
from collections.abc import Callable, Iterable


def format_month(month: int) -> str:
    return f"{2015 + month // 12}-{month % 12 + 1:02d}"


def _make_housing_returns(
    districts: dict[str, tuple[Iterable[int], Callable[[int], float]]], with_rates: bool
) -> list[dict]:
    rng, rows = random.Random(7), []
    for district, (months, baseline_fn) in districts.items():
        for month in months:
            for dwelling_type in ("Multi-Unit", "Single-Detached"):
                rows.append(
                    {
                        "row_id": len(rows),
                        "report_month": format_month(month),
                        "district": district,
                        "dwelling_type": dwelling_type,
                        "surveyed": "Yes",
                        "completions": f"{round(baseline_fn(month) * rng.uniform(0.7, 1.3)):,}",
                        "under_construction": f"{round(baseline_fn(month + 6) * rng.uniform(9, 12)):,}",
                        "mortgage_rate": (
                            f"{4 + math.sin(month / 7):.2f}"
                            if with_rates and month % 9
                            else ".."
                        ),
                    }
                )
    return rows


def _seasonal_value(month: int) -> float:
    return 300 + 2 * month + 80 * math.sin(month * math.pi / 6)


def make_edge_case_returns() -> list[dict]:
    """Build five years of returns with no reports in the cutoff month, plus a later unsurveyed month."""
    months = [month for month in range(60) if month != 47]
    rows = _make_housing_returns(
        {
            "Steady": (months, _seasonal_value),
            "Small": (months, lambda month: 3),
            "Gappy": (months[::2], _seasonal_value),
            "Bursty": (months, lambda month: 90 * (month % 3 == 0)),
            "Dormant": (months, lambda month: 40 * (month < 38)),
            "Idle": (months, lambda month: 0),
            "Corrected": (months, lambda month: -5 if month > 44 else 20),
            "Ends early": (range(30), _seasonal_value),
            "Ends in holdout": (months[:52], _seasonal_value),
            "Starts at origin": (months[44:], _seasonal_value),
            "Starts late": (range(56, 60), _seasonal_value),
            "Bursty and late": (range(57, 60), lambda month: 10 * (month == 58)),
            "One month": ([59], _seasonal_value),
            "All Districts (Total)": (months, _seasonal_value),
        },
        with_rates=True,
    )
    unsurveyed_row = {
        "row_id": len(rows),
        "report_month": format_month(62),
        "surveyed": "No",
        "mortgage_rate": "9.5",
    }
    return [
        *rows,
        unsurveyed_row,
        {"row_id": len(rows) + 1, "report_month": "Subtotal", "completions": "1,000"},
    ]


def make_short_history_returns(num_months: int) -> list[dict]:
    """Build returns without mortgage rates. Model fitting needs at least 19 months, and tuning at least 37."""
    return _make_housing_returns(
        {
            "North": (range(num_months), _seasonal_value),
            "South": (range(2, num_months), lambda month: 25),
        },
        False,
    )
