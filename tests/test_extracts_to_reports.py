"""End-to-end tests: reports built from extract files match those built from the same rows in the raw tables."""

from tallyworks.plans.dashboard.queries import kpi_monthly
from tallyworks.plans.forecast import jobs as forecast_jobs
from tallyworks.plans.incidents import jobs as incident_jobs
from tallyworks.plans.retail import jobs as retail_jobs
from tallyworks.sources.tables import read_table
from tests.support.compare import assert_same_rows, run_expected_sql
from tests.support.housing import format_month, make_short_history_returns
from tests.support.slow_forecast import shown, build_reference_forecast
from tests.support.stops import stopped_at
from tests.support.tables import add_file, add_rows, read_rows
from tests.support.xlsx import make_workbook


def test_delay_report_includes_workbooks_and_both_extracts(
    spark, awkward_dir, tmp_path
):
    output_dir = f"{tmp_path}/output"
    merged_dir = tmp_path / "merged"
    with stopped_at("incident_top_causes"):
        incident_jobs.report_from_extracts(spark, awkward_dir, output_dir)
    report_df = incident_jobs.report_from_extracts(spark, awkward_dir, output_dir)

    workbook_rows = spark.read.parquet(f"{output_dir}/incidents").toArrow().to_pylist()
    assert workbook_rows
    add_file(merged_dir, "delay_archive", workbook_rows)
    for table in ("delay_archive", "delay_log", "delay_codes"):
        add_file(merged_dir, table, read_rows(awkward_dir, table))
    (kpis,) = run_expected_sql(str(merged_dir), "incident_kpis").to_pylist()
    expected = [
        (
            name,
            str(row[key]),
            row.get("incidents"),
            row.get("total_min"),
            row.get("position"),
        )
        for name, key in incident_jobs.REPORT_KEYS.items()
        for row in run_expected_sql(str(merged_dir), name).to_pylist()
    ]
    expected.append(
        ("headline", "all", kpis["delay_incidents"], kpis["total_delay_minutes"], None)
    )
    assert_same_rows(report_df, expected)


def test_forecast_reads_early_months_and_rates_from_workbooks(spark, tmp_path):
    returns = sorted(
        make_short_history_returns(44), key=lambda row: row["report_month"]
    )
    layout = forecast_jobs.RETURNS_SHEET
    early_rows = [
        {**row, "period": row["report_month"], "mortgage_rate": str(n / 8)}
        for n, row in enumerate(returns[:60])
    ]
    later_rows = [
        {**row, "row_id": -n, "mortgage_rate": "2"}
        for n, row in enumerate(returns[50:])
    ]

    def make_returns_workbook(rows: list[dict]) -> bytes:
        cells = [[row.get(column.name) for column in layout.columns] for row in rows]
        return make_workbook(
            {
                layout.sheet: [
                    ["Title"],
                    [column.header for column in layout.columns],
                    *cells,
                    ["A footnote"],
                ]
            }
        )

    # The last file is deliberately corrupt.
    files = {
        "B.xlsx": make_returns_workbook(early_rows[:31]),
        "a.xlsx": make_returns_workbook(early_rows[31:]),
        "c.xlsx": b"not a workbook",
    }
    add_file(
        tmp_path,
        "housing_workbooks",
        [{"file_name": name, "content": data} for name, data in files.items()],
    )
    data_dir = add_file(tmp_path, "housing_months", later_rows)
    unified_df = forecast_jobs.forecast_from_extracts(
        spark, data_dir, f"{tmp_path}/out"
    )

    renumbered_rows = [
        {**row, "row_id": row_id} for row_id, row in enumerate(early_rows + later_rows)
    ]
    merged_dir = add_file(tmp_path / "merged", "housing_months", renumbered_rows)
    assert_same_rows(
        unified_df, build_reference_forecast(merged_dir).forecast_unified()
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/unreadable_files").select("file_name"),
        [("c.xlsx",)],
    )
    assert spark.read.parquet(f"{tmp_path}/out/unreadable_months").count() == 2


def test_tracking_compares_earlier_forecast_with_revised_actuals(spark, tmp_path):
    returns = make_short_history_returns(44)
    last_month_rows = [
        row for row in returns if row["report_month"] == format_month(43)
    ]
    updates = [
        {**row, "report_month": format_month(n), "completions": "90"}
        for n in (43, 44, 45)
        for row in last_month_rows
    ]
    add_file(
        tmp_path,
        "housing_updates",
        [{**row, "update_id": n, "release_no": 1} for n, row in enumerate(updates)],
    )
    data_dir = add_file(tmp_path, "housing_months", returns)
    output_dir = f"{tmp_path}/output"
    with stopped_at("forecast_tracking"):
        forecast_jobs.track_forecast(spark, data_dir, output_dir)

    merged_dir = add_file(
        tmp_path / "merged",
        "housing_months",
        [row for row in returns if row not in last_month_rows] + updates,
    )
    actuals, naive_forecasts = (
        {
            (row["district"], row["target"], row["period"]): row
            for row in table.to_pylist()
        }
        for table in (
            run_expected_sql(merged_dir, "panel_smooth"),
            run_expected_sql(data_dir, "forecast_seasonal_naive"),
        )
    )
    expected = []
    for row in build_reference_forecast(data_dir).forecast_unified():
        if row[3] == "Forecast" and (key := row[:3]) in actuals:
            actual = shown(actuals[key]["y"])
            within_intervals = (
                None if row[i] is None else row[i] <= actual <= row[i + 1]
                for i in (5, 8, 10)
            )
            expected.append(
                (
                    *key,
                    naive_forecasts[key]["h"],
                    actual,
                    row[4],
                    shown(naive_forecasts[key]["naive"]),
                    *within_intervals,
                )
            )
    assert {row[3] for row in expected} == {1, 2}
    assert_same_rows(
        forecast_jobs.track_forecast(spark, data_dir, output_dir), expected
    )


def test_each_extract_is_parsed_with_its_most_common_order_date_format(spark, tmp_path):
    lines = [
        ("tie", "1/2/2020", "2020-01-03"),
        ("tie", "2020-01-02", "1/3/2020"),
        ("iso", "0099-12-31", " 2020-01-03"),
        (None, "43832", "-1"),
        (None, "43833", "2958466"),
        (None, "2/30/2020", "43832.5"),
    ]
    raw_df = read_table(
        spark,
        add_rows(tmp_path, "order_lines", "country order_date ship_date", *lines),
        "order_lines",
    )
    imported_df = retail_jobs.import_order_extracts(
        raw_df, "country", f"{tmp_path}/imported"
    )
    expected = [
        (0, "slash", "1/2/2020", None),
        (1, "slash", None, "1/3/2020"),
        (2, "iso", "12/31/0099", None),
        (3, "serial", "1/2/2020", "12/29/1899"),
        (4, "serial", "1/3/2020", None),
        (5, "serial", None, None),
    ]
    assert_same_rows(
        imported_df.select("row_id", "layout", "order_date", "ship_date"), expected
    )
    assert {
        row.month for row in kpi_monthly(spark, f"{tmp_path}/imported").collect()
    } == {"0099-12", "2020-01"}
