import csv
import re
from pathlib import Path

import pytest

from tallyworks.plans.forecast import jobs, store
from tallyworks.plans.forecast.outlook import BACKLOG_DIGITS
from tallyworks.sources.tables import read_table
from tests.support.compare import assert_matches_sql, assert_same_rows, run_expected_sql
from tests.support.housing import (
    format_month,
    make_edge_case_returns,
    make_short_history_returns,
)
from tests.support.plans import recorded_plans
from tests.support.slow_forecast import shown, build_reference_forecast
from tests.support.stops import stopped_at
from tests.support.tables import add_file, get_file_mtimes


def read_feed(feed_dir: Path) -> list[list[str]]:
    return [
        row
        for file in feed_dir.glob("*.csv")
        for row in list(csv.reader(file.read_text().splitlines()))[1:]
    ]


def stringify_rows(rows) -> list[list[str]]:
    def format_value(value) -> str:
        return (
            ""
            if value is None
            else str(value + 0 if isinstance(value, float) else value)
        )

    return [[format_value(value) for value in row] for row in rows]


def test_publishes_and_refreshes_feeds(spark, tmp_path):
    data_dir = add_file(tmp_path / "data", "housing_months", make_edge_case_returns())
    output_dir = tmp_path / "feeds"
    reference = build_reference_forecast(data_dir)

    with stopped_at("rate_sensitivity"):
        jobs.publish_feeds(spark, data_dir, str(output_dir))
    feeds = {
        row.feed: row
        for row in jobs.publish_feeds(spark, data_dir, str(output_dir)).collect()
    }
    assert feeds.pop("forecast_run_summary")[1:] == (10, "item,value")
    assert {name: row.row_count for name, row in feeds.items()} == {
        name: len(getattr(reference, name)()) for name in feeds
    }
    assert len(feeds) == 7
    assert (
        feeds["rate_sensitivity"].header
        == "target_type,horizon_month,date,pct_change_per_plus100bp"
    )
    assert_same_rows(
        read_feed(output_dir / "forecast_unified"),
        stringify_rows(reference.forecast_unified()),
    )
    expected_backlog = [
        (*row[:2], *map(shown, row[2:], BACKLOG_DIGITS.values()))
        for row in reference.construction_backlog()
    ]
    assert_same_rows(
        read_feed(output_dir / "construction_backlog"), stringify_rows(expected_backlog)
    )
    assert (
        dict(read_feed(output_dir / "forecast_run_summary"))["data_end"] == "2019-12-01"
    )
    assert [
        row.report_month
        for row in spark.read.parquet(f"{output_dir}/unreadable_months").collect()
    ] == ["Subtotal"]

    base_row = {
        "district": "Steady",
        "dwelling_type": "Multi-Unit",
        "surveyed": "Yes",
        "under_construction": "4,000",
    }
    releases = [
        (1, 59, "380", "7.0"),
        (2, 60, "390", "5.0"),
        (1, 60, "1", "1.0"),
        (2, 60, "15", "6.0"),
    ]
    updates = [
        dict(
            base_row,
            update_id=n,
            release_no=release,
            report_month=format_month(m),
            completions=y,
            mortgage_rate=r,
        )
        for n, (release, m, y, r) in enumerate(releases)
    ]
    add_file(tmp_path / "data", "housing_updates", updates)
    merged = run_expected_sql(data_dir, "housing_upsert").sort_by(
        [("source", "ascending"), ("source_id", "ascending")]
    )
    renumbered_rows = [
        {**row, "row_id": row_id} for row_id, row in enumerate(merged.to_pylist())
    ]
    reference = build_reference_forecast(
        add_file(tmp_path / "merged", "housing_months", renumbered_rows)
    )

    expected_forecast = [
        (*row[:3], row[4], row[8], row[9])
        for row in reference.forecast_unified()
        if row[3] == "Forecast"
    ]
    with stopped_at("holdout_metrics"):
        jobs.refresh_feeds(spark, data_dir, str(output_dir))
    with recorded_plans() as plans:
        assert_same_rows(
            jobs.refresh_feeds(spark, data_dir, str(output_dir)), expected_forecast
        )
    assert "".join(plans).count("ArrowEvalPython") == 2
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/holdout_metrics"),
        reference.holdout_metrics(),
        tolerance=1e-9,
    )
    assert_same_rows(
        read_feed(output_dir / "scenario_forecast"),
        stringify_rows(reference.scenario_forecast()),
    )


def test_holdout_metrics_overwrite_partial_output_and_are_written_once(spark, tmp_path):
    data_dir = add_file(
        tmp_path / "data", "housing_months", make_short_history_returns(40)
    )
    metrics_dir = tmp_path / "holdout_metrics"
    metrics_dir.mkdir()
    # Simulate a partial file left by an interrupted write.
    (metrics_dir / "part-0.parquet").write_bytes(b"PAR1")
    expected = build_reference_forecast(data_dir).holdout_metrics()
    assert_same_rows(
        jobs.store_holdout_metrics(spark, data_dir, str(tmp_path)),
        expected,
        tolerance=1e-9,
    )

    mtimes_before = get_file_mtimes(metrics_dir)
    assert_same_rows(
        jobs.store_holdout_metrics(spark, data_dir, str(tmp_path)),
        expected,
        tolerance=1e-9,
    )
    assert get_file_mtimes(metrics_dir) == mtimes_before


def test_tracking_does_not_broadcast_district_month_tables(spark, tmp_path):
    returns = make_short_history_returns(44)
    last_month_rows = [
        row for row in returns if row["report_month"] == format_month(43)
    ]
    updates = [
        {**row, "report_month": format_month(44), "update_id": n, "release_no": 1}
        for n, row in enumerate(last_month_rows)
    ]
    add_file(tmp_path, "housing_updates", updates)
    with recorded_plans() as plans:
        tracking_df = jobs.track_forecast(
            spark, add_file(tmp_path, "housing_months", returns), f"{tmp_path}/output"
        )
    assert_same_rows(tracking_df.groupBy("h").count(), [(1, 9)])

    joins = re.findall(r"(\w+Join) \[(.*)", "\n".join(plans))
    district_month_joins = [
        strategy
        for strategy, keys in joins
        if "district" in keys and re.search("(period|date|report_month)#", keys)
    ]
    assert district_month_joins == ["SortMergeJoin"] * 4


@pytest.mark.parametrize("batches", [[[3], [1], [2]], [[1, 2], [2, 3], [1, 2, 3]]])
def test_merge_handles_out_of_order_and_duplicate_releases(
    spark, awkward_dir, tmp_path, batches
):
    base_df, updates_df = (
        read_table(spark, awkward_dir, name)
        for name in ("housing_months", "housing_updates")
    )
    for releases in batches:
        merged_df = store.merge_releases(
            spark,
            str(tmp_path),
            base_df,
            updates_df.filter(updates_df.release_no.isin(releases)),
        )
    assert_matches_sql(merged_df, awkward_dir, "housing_upsert")

    mtimes_before = get_file_mtimes(tmp_path)
    store.merge_releases(spark, str(tmp_path), base_df, updates_df)
    assert get_file_mtimes(tmp_path) == mtimes_before
