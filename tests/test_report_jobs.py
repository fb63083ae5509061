"""Tests for report job output, including reruns over the partial output of an interrupted run."""

import pytest
from tallyworks.plans.dashboard.jobs import write_dashboard
from tallyworks.plans.incidents.jobs import write_delay_report
from tallyworks.plans.retail import jobs
from tests.support.compare import assert_matches_sql, assert_same_rows, run_expected_sql
from tests.support.stops import stopped_at

DELAY_TABLES = [
    "incidents_by_line",
    "incident_top_stations",
    "incident_top_causes",
    "incident_monthly_trend",
    "incident_hourly_profile",
    "incident_peak_hours",
    "incident_weekday_profile",
]


def test_delay_report_overwrites_previous_output(
    spark, sample_dir, awkward_dir, tmp_path
):
    with stopped_at("incident_top_causes", after_write=True):
        write_delay_report(spark, sample_dir, str(tmp_path))
    write_delay_report(spark, awkward_dir, str(tmp_path))
    for name in DELAY_TABLES:
        assert_matches_sql(spark.read.parquet(f"{tmp_path}/{name}"), awkward_dir, name)
    incidents = run_expected_sql(awkward_dir, "logged_incidents").to_pylist()
    undated_ids = [
        (row["log_id"],)
        for row in incidents
        if row["log_id"] is not None and row["incident_date"] is None
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/unreadable_dates").select("log_id"), undated_ids
    )
