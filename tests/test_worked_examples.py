"""Tests for each domain's tables using small synthetic inputs and hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyworks.plans.churn import queries as churn
from tallyworks.plans.churn.evaluation import calibration_table
from tallyworks.plans.dashboard import queries as dashboard
from tallyworks.plans.forecast import queries as forecast
from tallyworks.plans.forecast.panel import TOTAL_DISTRICT
from tallyworks.plans.quality.queries import extract_quality_report
from tallyworks.plans.retail import queries as retail
from tests.support.compare import assert_same_rows
from tests.support.tables import add_file, add_rows, order_lines

HOUSING_RETURN_COLUMNS = "report_month district dwelling_type surveyed completions under_construction mortgage_rate"


@pytest.fixture(scope="module")
def housing_dir(tmp_path_factory) -> str:
    return add_rows(
        tmp_path_factory.mktemp("housing"),
        "housing_months",
        HOUSING_RETURN_COLUMNS,
        ("2020-01", "Vale", "Multi-Unit", "Yes", "1,200", " 30 ", ".."),
        ("2020-01", "Vale", "Multi-Unit", "Yes", "x", "5", None),
        ("2020-01", "Hill", "Single-Detached", "Yes", "7", "nan", "x"),
        ("2020-01", TOTAL_DISTRICT, "Multi-Unit", "Yes", "999", "999", None),
        ("2020-02", "Vale", "Houseboat", "Yes", "4", "4", "0.5"),
        ("2020-02", "Hill", "Multi-Unit", "yes", "4", "4", "9.9"),
        ("2020-04", "Vale", None, "Yes", "4", "4", None),
        ("2020-05", None, None, None, None, None, "3"),
        ("2020-13", "Vale", "Multi-Unit", "Yes", "4", "4", "1"),
    )


def test_panel_zero_fills_missing_dwelling_types_and_drops_input_totals(
    spark, housing_dir
):
    january = date(2020, 1, 1)
    february = date(2020, 2, 1)
    sums = {
        ("Vale", january): [(1200, 35), (0, 0), (1200, 35)],
        ("Hill", january): [(0, 0), (7, 0), (7, 0)],
        (TOTAL_DISTRICT, january): [(1200, 35), (7, 0), (1207, 35)],
        ("Vale", february): [(0, 0)] * 3,
        (TOTAL_DISTRICT, february): [(0, 0)] * 3,
    }
    expected = [
        (target, district, period, float(y), float(uc), district == TOTAL_DISTRICT)
        for (district, period), target_sums in sums.items()
        for target, (y, uc) in zip(("Multi", "Single", "Total"), target_sums)
    ]
    assert_same_rows(forecast.panel_build(spark, housing_dir), expected)


def test_rates_backfill_leading_gaps_and_forward_fill_later_gaps(spark, housing_dir):
    expected = [(1, 0.5, True), (2, 0.5, False), (4, 0.5, True), (5, 3.0, False)]
    assert_same_rows(
        forecast.driver_series(spark, housing_dir),
        [(date(2020, m, 1), *rest) for m, *rest in expected],
    )


def test_rate_paths_start_from_panel_end_and_have_no_floor(spark, housing_dir):
    paths = {
        (row.scenario, row.h): row[2:]
        for row in forecast.rate_paths(spark, housing_dir).collect()
    }
    assert len(paths) == 3 * 36
    assert paths["Baseline", 1] == (date(2020, 3, 1), 0.5)
    assert paths["Downside_+100bp", 3] == (date(2020, 5, 1), 1.0)
    assert paths["Upside_-100bp", 36] == (date(2023, 2, 1), -0.5)


def test_scale_falls_back_from_recent_mean_to_half_overall_mean_to_one(spark, tmp_path):
    reports = [
        (month, "Vale", "Multi-Unit", "Yes", y, "0", None)
        for month, y in (("2020-01", "36"), ("2023-12", "0"))
    ]
    df = forecast.series_scale(
        spark, add_rows(tmp_path, "housing_months", HOUSING_RETURN_COLUMNS, *reports)
    )
    scales = [
        row.scale
        for row in df.filter("target = 'Multi' AND district = 'Vale'")
        .orderBy("period")
        .collect()
    ]
    # The smoothed series is 36, 18, 12 and then zeros.
    assert [scales[month] for month in (0, 2, 11, 14, 47)] == pytest.approx(
        [36, 22, 66 / 12, 33 / 15, 1]
    )


def test_upsert_replaces_all_matching_rows_with_latest_release_except_null_keys(
    spark, tmp_path
):
    key = "report_month district dwelling_type"
    revised = ("2020-01", "Vale", "Multi")
    unchanged = ("2020-01", "vale", "Multi")
    null_key = ("2020-01", None, "Multi")
    add_rows(
        tmp_path,
        "housing_months",
        key,
        revised,
        revised,
        unchanged,
        unchanged,
        null_key,
    )
    updates = [
        (2, *revised),
        (1, *revised),
        (2, *revised),
        (1, *null_key),
        (2, *null_key),
    ]
    merged_df = forecast.housing_upsert(
        spark, add_rows(tmp_path, "housing_updates", f"release_no {key}", *updates)
    )
    expected = [("base", n, 0) for n in (2, 3, 4)] + [
        ("update", n, updates[n][0]) for n in (0, 2, 3, 4)
    ]
    assert_same_rows(merged_df.select("source", "source_id", "release_no"), expected)


def test_churn_rates_round_half_to_even_and_bands_include_upper_bound(spark, tmp_path):
    subscribers = [
        ("Annual", 6, "1", "Yes"),
        *[("Annual", 1, "1", "yes")] * 15,
        ("Rolling", 7, "1e2", "Yes"),
    ]
    subscribers += [
        (None, 0, " 5 ", "Yes"),
        (None, 73, "5", None),
        (None, 72, "5", "No"),
        ("Rolling", 7, "$5", "No"),
    ]
    data_dir = add_rows(
        tmp_path, "subscribers", "contract tenure total_charges churn", *subscribers
    )
    rates = [
        ("overall", "all", 20, 0.15, 1),
        ("contract", "Rolling", 1, 1.0, 1),
        ("contract", "Annual", 16, 0.062, 2),
    ]
    assert_same_rows(churn.churn_rates(spark, data_dir), rates)
    bands = [("0-6m", 1, 16, 0.062), ("7-12m", 2, 1, 1.0), ("49-72m", 5, 1, 0.0)]
    assert_same_rows(churn.churn_by_tenure(spark, data_dir), bands)


def test_dashboard_margins_use_rounded_sums_and_null_labels_are_excluded_per_dimension(
    spark, tmp_path
):
    data_dir = order_lines(
        tmp_path,
        "category sub_category region sales profit quantity",
        ("Desks", "Oak", "East", Decimal("4.5"), Decimal("1.5"), 2),
        ("Desks", "Ash", None, Decimal("3.5"), None, None),
        (None, "Ash", "West", Decimal("0.4"), Decimal("-3"), 1),
    )
    expected = [
        ("category", "Desks", 8.0, 2.0, 0.25),
        ("region", "East", 4.0, 2.0, 0.5),
    ]
    assert_same_rows(
        dashboard.kpi_breakdowns(spark, data_dir),
        [*expected, ("region", "West", 0.0, -3.0, None)],
    )
    products = [
        ("Desks", "Ash", 4.0, 0.0, 0, 0.0, 1),
        ("Desks", "Oak", 4.0, 2.0, 2, 0.5, 2),
    ]
    assert_same_rows(dashboard.kpi_products(spark, data_dir), products)


def test_most_profitable_subcategory_can_rank_outside_top_ten_by_revenue(
    spark, tmp_path
):
    lines = [(f"p{n}", "Desks", f"kind {n}", 100 * n, 20 - n) for n in range(1, 13)]
    data_dir = order_lines(
        tmp_path,
        "product_id category sub_category sales profit",
        *lines,
        (None, "A", "B", 1, 99),
    )
    top_rows = (
        retail.retail_top_subcategories(spark, data_dir).orderBy("position").collect()
    )
    assert top_rows[0] == ("Desks", "kind 1", 100.0, 19.0, 19.0, 12, 1)
    assert top_rows[9:] == [("Desks", "kind 10", 1000.0, 10.0, 1.0, 3, 10)]


def test_losses_and_discounts_use_first_subcategory_per_product(spark, tmp_path):
    low_discount = Decimal("0.10")
    high_discount = Decimal("0.25")
    data_dir = order_lines(
        tmp_path,
        "product_id sub_category discount sales profit",
        ("p", "Lamps", low_discount, 10, Decimal("1")),
        ("p", "Renamed", high_discount, 40, Decimal("-3.5")),
        ("p", "Renamed", None, None, None),
        ("q", None, None, 0, Decimal("-0.2")),
        ("r", "Rugs", low_discount, 8, Decimal("0")),
    )
    assert_same_rows(
        retail.retail_loss_makers(spark, data_dir),
        [("Lamps", 17.5, -3.0, 3, 1), (None, None, 0.0, 1, 2)],
    )
    expected_profile = [
        ("Lamps", low_discount, 1, 0, 10.0, 1.0, 10.0),
        ("Lamps", high_discount, 1, 1, 40.0, -4.0, -8.8),
        ("Lamps", None, 1, 0, None, None, None),
        (None, None, 1, 1, 0.0, 0.0, None),
        ("Rugs", low_discount, 1, 0, 8.0, 0.0, 0.0),
    ]
    assert_same_rows(retail.retail_discount_profile(spark, data_dir), expected_profile)


def test_cohort_matrix_uses_calendar_months_and_distinct_customers(spark, tmp_path):
    orders = [
        ("a", "1/31/2020"),
        ("a", "2/1/2020"),
        ("a", "2/29/2020"),
        ("b", "1/1/2020"),
        (None, "1/1/2019"),
    ]
    matrix_df = retail.retail_cohort_matrix(
        spark, order_lines(tmp_path, "customer_id order_date", *orders)
    )
    assert_same_rows(matrix_df, [("2020-01", 0, 2, 2, 1.0), ("2020-01", 1, 1, 2, 0.5)])


def test_shipping_lag_averages_over_orders_and_key_conflicts_compare_parsed_dates(
    spark, tmp_path
):
    shipments = [
        ("a", "1/20/2020"),
        ("a", "01/20/2020"),
        ("a", "1/30/2020"),
        ("b", "1/13/2020"),
        ("c", "1/15/2020"),
    ]
    data_dir = order_lines(
        tmp_path,
        "order_id ship_date",
        *shipments,
        (None, "1/17/2020"),
        (None, "3/1/2020"),
    )
    assert_same_rows(
        retail.retail_shipping_lag(spark, data_dir), [(None, None, 1.3, 4, 1)]
    )
    assert_same_rows(
        retail.retail_key_conflicts(spark, data_dir), [("order", "a", 2, 3, 1)]
    )


def test_quality_rules_are_evaluated_independently_and_nulls_always_fail(
    spark, tmp_path
):
    add_rows(tmp_path, "delay_codes", "code", ("A",))
    add_rows(tmp_path, "delay_archive", "line min_delay code", ("\xa0yu", 0, "a"))
    add_rows(
        tmp_path,
        "delay_log",
        "line min_delay code log_date",
        ("BD", 1, "A", " 2024-01-01"),
        (None,) * 4,
    )
    add_rows(
        tmp_path, "order_lines", "order_date ship_date", ("2/29/2020", "2/29/2021")
    )
    add_rows(
        tmp_path, "subscribers", "total_charges", (" -1e3 ",), ("1,000",), ("nan",)
    )
    data_dir = add_rows(
        tmp_path,
        "housing_months",
        "report_month surveyed completions",
        ("2020-1", "Yes ", "1,000"),
    )
    expected = {
        "known_line": (3, 1),
        "positive_delay": (3, 2),
        "known_code": (3, 2),
        "log_date": (2, 2),
        "order_date": (1, 0),
        "ship_date": (1, 1),
        "total_charges": (3, 2),
        "report_month": (1, 1),
        "surveyed": (1, 1),
        "completions": (1, 0),
    }
    assert_same_rows(
        extract_quality_report(spark, data_dir),
        [(rule, *counts) for rule, counts in expected.items()],
    )


def test_revenue_bridge_breaks_down_changes_by_customer_status(spark, tmp_path):
    spend = {
        "steady": {2020: 100, 2021: 130, 2022: 90},
        "on and off": {2020: 50, 2022: 20, 2024: 7},
        "unpriced": {2020: None, 2021: 5},
        None: {2021: 8},
    }
    orders = [
        (customer, f"1/1/{year}", sales)
        for customer in spend
        for year, sales in spend[customer].items()
    ]
    lines = [
        {
            "row_id": n,
            "order_id": f"o{n}",
            "customer_id": customer,
            "order_date": day,
            "ship_date": day,
            "sales": sales,
        }
        for n, (customer, day, sales) in enumerate(orders)
    ]
    bridge_df = retail.retail_revenue_bridge(
        spark, add_file(tmp_path, "order_lines", lines)
    )
    # Column order: previous revenue, changes (unattributed, new, won back, lost, expansion, contraction), revenue.
    assert {row.year: row[1:] for row in bridge_df.collect()} == {
        "2020": (0, 0, 150, 0, 0, 0, 0, 150),
        "2021": (150, 8, 0, 0, -50, 35, 0, 143),
        "2022": (143, -8, 0, 20, -5, 0, -40, 110),
        "2023": (110, 0, 0, 0, -110, 0, 0, 0),
        "2024": (0, 0, 0, 7, 0, 0, 0, 7),
    }


def test_calibration_maps_score_of_one_half_to_base_churn_rate(spark):
    df = spark.createDataFrame(
        [(0.0, 0), (0.5, 0), (0.5, 1), (0.75, 0), (1.0, 1)],
        ["churn_prob", "churn_flag"],
    )
    expected = [
        (0.0, 0.25, 1, 0.0, 0.0, 0.0),
        (0.5, 0.75, 2, 0.5, 0.25, 0.5),
        (0.75, 1.0, 2, 0.875, 0.75, 0.5),
    ]
    assert_same_rows(calibration_table(df, F.lit(0.25), bands=4), expected)
