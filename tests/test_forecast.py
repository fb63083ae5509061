"""Test every model-dependent forecast step against a brute-force reference implementation."""

from functools import partial

import pytest

from tallyworks.operators.rows import literal_table
from tallyworks.plans.forecast import accuracy, projection, queries
from tallyworks.plans.forecast.config import ForecastConfig
from tallyworks.plans.forecast.models import Model
from tallyworks.plans.forecast.run import ForecastRun
from tallyworks.sources.tables import read_table, run_concurrently
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.housing import (
    format_month,
    make_edge_case_returns,
    make_short_history_returns,
)
from tests.support.slow_forecast import ReferenceForecast, build_reference_forecast
from tests.support.tables import add_file

STEPS = [
    name
    for name in vars(ReferenceForecast)
    if not name.startswith("_") and name != "holdout_metrics"
]
HOUSING_SCENARIOS = {
    "odd": make_edge_case_returns(),
    "untuned": make_short_history_returns(33),
    "unmodelled": make_short_history_returns(14),
    "empty": [],
}


@pytest.fixture(scope="module")
def cases(
    spark, sample_dir, tmp_path_factory
) -> dict[str, tuple[ForecastRun, ReferenceForecast]]:
    data_dirs = {
        name: add_file(tmp_path_factory.mktemp(name), "housing_months", rows)
        for name, rows in HOUSING_SCENARIOS.items()
    }
    return {
        name: (
            ForecastRun(read_table(spark, data_dir, "housing_months")),
            build_reference_forecast(data_dir),
        )
        for name, data_dir in {**data_dirs, "sample": sample_dir}.items()
    }


def write_single_district(tmp_path, completions: dict[int, int]) -> str:
    base_row = {
        "district": "Vale",
        "dwelling_type": "Multi-Unit",
        "surveyed": "Yes",
        "under_construction": "50",
    }
    rows = [
        {
            **base_row,
            "row_id": m,
            "report_month": format_month(m),
            "completions": str(y),
        }
        for m, y in completions.items()
    ]
    return add_file(tmp_path, "housing_months", rows)


def filter_vale_multi(df):
    return df.filter("target = 'Multi' AND district = 'Vale'")


@pytest.mark.parametrize("step", STEPS)
def test_step_matches_reference(spark, monkeypatch, cases, step):
    # Share one run per input across steps so that its models are fitted only once.
    monkeypatch.setattr(queries, "_run", lambda _, name: cases[name][0])

    def check_case(name: str) -> None:
        assert_same_rows(
            getattr(queries, step)(spark, name),
            getattr(cases[name][1], step)(),
            tolerance=1e-9,
        )

    run_concurrently(spark, [partial(check_case, name) for name in cases])


def test_holdout_metrics_match_reference(cases):
    for run, reference in cases.values():
        assert_same_rows(
            accuracy.holdout_metrics(run.holdout),
            reference.holdout_metrics(),
            tolerance=1e-9,
        )


@pytest.mark.parametrize(
    "name",
    [
        "forecast_features",
        "forecast_seasonal_naive",
        "intermittent_series",
        "rate_paths",
    ],
)
def test_edge_case_series_match_sql(spark, tmp_path, name):
    data_dir = add_file(tmp_path, "housing_months", HOUSING_SCENARIOS["odd"])
    assert_matches_sql(getattr(queries, name)(spark, data_dir), data_dir, name)


def test_missing_month_is_smoothed_as_zero(spark, tmp_path):
    months = (
        filter_vale_multi(
            queries.panel_smooth(spark, write_single_district(tmp_path, {0: 3, 2: 6}))
        )
        .orderBy("period")
        .collect()
    )
    assert [(row.y, row.inserted) for row in months] == [
        (3.0, False),
        (1.5, True),
        (3.0, False),
    ]


def test_intermittency_counts_reported_zeros_but_not_missing_months(spark, tmp_path):
    zeros_dir = write_single_district(
        tmp_path / "zeros", {month: 5 * (month > 2) for month in range(10)}
    )
    missing_months_dir = write_single_district(
        tmp_path / "absent", dict.fromkeys([0, 4, 5, 6, 7, 8, 9], 5)
    )
    assert (
        filter_vale_multi(queries.intermittent_series(spark, zeros_dir))
        .first()
        .intermittent
    )
    assert (
        not filter_vale_multi(queries.intermittent_series(spark, missing_months_dir))
        .first()
        .intermittent
    )


def test_level_only_model_extends_constant_series(spark, tmp_path):
    run = ForecastRun(
        read_table(
            spark,
            write_single_district(tmp_path, dict.fromkeys(range(30), 8)),
            "housing_months",
        )
    )
    origins_df = projection.join_series_to_models(
        run.series, [Model("Multi", run.calendar.end, 1.0, 0, 1.0, [0.0] * 8)]
    )
    assert filter_vale_multi(
        projection.with_path(origins_df, 36, run.calendar, run.config)
    ).first().path == pytest.approx([8] * 36)


def test_holdout_summary_picks_naive_on_rounded_tie_and_handles_divergent_forecast(
    spark,
):
    rows = [
        ("Tie", "Total", 4000.0, 4006.0, 4010.0),
        ("Runaway", "Total", 1.0, 1e60, 1.0),
    ]
    schema = "regional_district string, target_type string, actual double, model_forecast double, naive_forecast double"
    summary_df = accuracy.summarize_holdout(literal_table(spark, rows, schema))
    expected = [("Tie", 0.002, 0.002, "Naive"), ("Runaway", 1e60, 0.0, "Naive")]
    assert_same_rows(
        summary_df.select("regional_district", "model_wape", "naive_wape", "winner"),
        expected,
    )


def test_rate_change_has_no_effect_before_month_seven(cases):
    sensitivity_rows = cases["sample"][0].sensitivity.collect()
    assert all(
        row.pct_change_per_plus100bp == 0
        for row in sensitivity_rows
        if row.horizon_month <= 6
    )
    assert any(
        row.pct_change_per_plus100bp != 0
        for row in sensitivity_rows
        if row.horizon_month == 12
    )


def test_horizon_and_scenarios_are_configurable(cases):
    config = ForecastConfig(
        horizon=5, holdout=6, backtest_lags=(12, 6), scenarios={"Crunch": 300}
    )
    run = ForecastRun(cases["untuned"][0].returns, config)
    assert run.scenarios.groupBy("scenario").count().collect() == [("Crunch", 9 * 5)]
    assert run.bounded.filter("lower_80 <= upper_80").count() == 9 * 5


@pytest.mark.parametrize("setting", [{"holdout": 7}, {"default_alpha": 2.0}])
def test_rejects_inconsistent_config(setting):
    with pytest.raises(ValueError):
        ForecastConfig(**setting)
