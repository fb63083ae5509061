"""Test forecast reconciliation and leading indicators."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworks.operators.correlation import compute_cell_moments, pooled_correlation
from tallyworks.operators.rows import literal_table
from tallyworks.plans.forecast import jobs, queries
from tallyworks.plans.forecast.panel import TOTAL_DISTRICT
from tallyworks.plans.forecast.reconciliation import reconcile
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.housing import format_month, make_edge_case_returns
from tests.support.slow_forecast import build_reference_forecast
from tests.support.stops import stopped_at
from tests.support.tables import add_file, get_file_mtimes


def test_reconciled_forecast_is_written_without_modifying_feeds(spark, tmp_path):
    data_dir = add_file(tmp_path / "data", "housing_months", make_edge_case_returns())
    feed_dir = tmp_path / "out" / "forecast_unified"
    feed_dir.mkdir(parents=True)
    (feed_dir / "part-0.csv").write_text("a feed that is made up for the test")
    mtimes_before = get_file_mtimes(feed_dir)

    with stopped_at("forecast_reconciled", after_write=True):
        jobs.reconcile_forecast(
            spark, add_file(tmp_path / "none", "housing_months", []), f"{tmp_path}/out"
        )
    reconciled_df = jobs.reconcile_forecast(spark, data_dir, f"{tmp_path}/out")
    assert_same_rows(
        reconciled_df,
        build_reference_forecast(data_dir)._reconciled_future(),
        tolerance=1e-9,
    )
    grand_totals = reconciled_df.filter(
        (F.col("target") == "Total") & (F.col("district") == TOTAL_DISTRICT)
    ).collect()
    assert len(grand_totals) == 36 and all(
        row.base_forecast == row.reconciled_forecast for row in grand_totals
    )
    assert get_file_mtimes(feed_dir) == mtimes_before


def test_bottom_level_forecasts_are_unchanged_without_grand_total_or_when_all_zero(
    spark,
):
    cases = [
        ("scaled", "Multi", "a", 1.0, 2.5),
        ("scaled", "Single", "a", 3.0, 7.5),
        ("scaled", "Total", "a", 5.0, 10.0),
        ("scaled", "Total", "no parts", 5.0, 0.0),
        ("scaled", "Multi", TOTAL_DISTRICT, 9.0, 2.5),
        ("scaled", "Total", TOTAL_DISTRICT, 10.0, 10.0),
        ("no headline", "Multi", "a", 4.0, 4.0),
        ("no headline", "Single", TOTAL_DISTRICT, 6.0, 0.0),
        ("all zero", "Multi", "a", 0.0, 0.0),
        ("all zero", "Total", TOTAL_DISTRICT, 8.0, 0.0),
    ]
    df = literal_table(
        spark,
        cases,
        "period string, target string, district string, forecast double, wanted double",
    )
    assert_same_rows(reconcile(df.drop("wanted")), cases)


def test_pooled_correlation_matches_correlation_over_all_pairs(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=300)
    y = 1e6 + x + rng.normal(size=300)
    rows = [("far from zero", n % 7, *pair) for n, pair in enumerate(zip(x, y))] + [
        ("far from zero", 0, None, 1.0)
    ]
    rows += [("constant", n, (n + 0.1) - n, float(n)) for n in range(9)] + [
        ("one pair", 0, 1.0, 2.0)
    ]
    moments_df = compute_cell_moments(
        literal_table(spark, rows, "case string, cell int, x double, y double"),
        ["case", "cell"],
    )
    expected = [
        ("far from zero", 300, np.corrcoef(x, y)[0, 1]),
        ("constant", 9, None),
        ("one pair", 1, None),
    ]
    assert_same_rows(pooled_correlation(moments_df, ["case"]), expected, tolerance=1e-9)


def test_detects_leading_indicator_at_known_lag(spark, tmp_path):
    rng, rows = random.Random(5), []
    for district in ("North", "South"):
        starts = [rng.randrange(50, 150) for _ in range(67)]
        for month in (
            month for month in range(60) if (district, month) != ("South", 30)
        ):
            measures = {
                "housing_starts": starts[month + 7],
                "completions": starts[month],
                "policy_rate": month / 10,
            }
            dimensions = {
                "district": district,
                "dwelling_type": "Multi-Unit",
                "surveyed": "Yes",
            }
            raw_measures = {name: str(value) for name, value in measures.items()}
            rows.append(
                {
                    "row_id": len(rows),
                    "report_month": format_month(month),
                    **dimensions,
                    **raw_measures,
                }
            )
    data_dir = add_file(tmp_path, "housing_months", rows)

    indicators_df = queries.housing_leading_indicators(spark, data_dir)
    assert_matches_sql(indicators_df, data_dir, "housing_leading_indicators")
    # The rate's year-over-year change is constant, and the other indicators are always null.
    strongest_df = indicators_df.filter("strongest").select(
        "target", "indicator", "lag_months"
    )
    assert_same_rows(
        strongest_df, [("Multi", "housing_starts", 7), ("Total", "housing_starts", 7)]
    )
