"""Business rule edge cases for the delay, retail and dashboard reports, checked against hand-computed results."""

import datetime
from decimal import Decimal

import pytest

from tallyworks.plans.dashboard import queries as dashboard
from tallyworks.plans.incidents import queries as incidents
from tallyworks.plans.retail import queries as retail
from tests.support.compare import assert_same_rows
from tests.support.tables import add_file, order_lines


@pytest.fixture(scope="module")
def delays_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("delays")
    base_row = {
        "log_time": "08:15",
        "day_name": "Monday",
        "station": "Elm Station",
        "code": "A",
        "line": " yu",
    }
    add_file(
        data_dir, "delay_codes", [{"code": "A", "code_id": 1, "description": "DOORS"}]
    )
    add_file(
        data_dir,
        "delay_archive",
        [{**base_row, "log_date": datetime.date(2023, 11, 6), "min_delay": 2}] * 2,
    )
    log_rows = [
        {
            **base_row,
            "log_date": "2024-01-08",
            "min_delay": 4,
            "station": "ELM TO OAK",
            "code": "a",
        },
        {
            **base_row,
            "log_date": "2024-02-30",
            "min_delay": 9,
            "log_time": "24:05",
            "day_name": "monday",
        },
        {**base_row, "log_date": "2024-03-04", "min_delay": 0},
        {**base_row, "log_date": "2024-03-04", "min_delay": 7, "line": "YU + BD"},
    ]
    return add_file(
        data_dir,
        "delay_log",
        [{**row, "log_id": log_id} for log_id, row in enumerate(log_rows)],
    )


def test_kpis_include_unknown_codes_and_invalid_dates(spark, delays_dir):
    assert_same_rows(
        incidents.incident_kpis(spark, delays_dir), [(6, 4, 17, 0.0, 4.2, 3.0)]
    )
    assert_same_rows(
        incidents.incident_top_causes(spark, delays_dir), [("DOORS", 3, 13, 1)]
    )
    assert_same_rows(
        incidents.incident_unknown_codes(spark, delays_dir), [("a", 1, 4, 4 / 17)]
    )


def test_empty_months_and_hours_are_zero_filled_but_empty_weekdays_are_null(
    spark, delays_dir
):
    months = incidents.incident_monthly_trend(spark, delays_dir).collect()
    hours = (
        incidents.incident_hourly_profile(spark, delays_dir).orderBy("hour").collect()
    )
    days = (
        incidents.incident_weekday_profile(spark, delays_dir)
        .orderBy("position")
        .collect()
    )
    assert {row.month_start.month: row.total_min for row in months} == {
        11: 4,
        12: 0,
        1: 4,
    }
    assert [row.total_min for row in hours] == [0] * 8 + [8] + [0] * 15
    assert [row.total_min for row in days] == [8] + [None] * 6


def test_scorecard_groups_by_normalized_station_name(spark, delays_dir):
    assert_same_rows(
        incidents.station_scorecard(spark, delays_dir),
        [("ELM", 4, 17, 3.0, 1.4826, "DOORS")],
    )


def test_retention_requires_repeat_order_one_to_twelve_calendar_months_later(
    spark, tmp_path
):
    repeat_orders = {
        "same month": "1/31/2020",
        "twelve": "1/31/2021",
        "thirteen": "2/1/2021",
    }
    rows = [
        *repeat_orders.items(),
        *((customer, "1/1/2020") for customer in repeat_orders),
    ]
    data_dir = order_lines(tmp_path, "customer_id order_date", *rows)
    assert_same_rows(
        retail.retail_cohort_retention(spark, data_dir), [("2020", 3, 33.3)]
    )


def test_top_customers_are_grouped_by_name(spark, tmp_path):
    rows = [
        ("a", "Kim", 3),
        ("b", "Kim", 3),
        ("c", "Lee", 5),
        ("c", "Renamed", None),
        (None, "Nobody", 9),
    ]
    data_dir = order_lines(tmp_path, "customer_id customer_name sales", *rows)
    assert_same_rows(
        retail.retail_top_customers(spark, data_dir),
        [(None, "Kim", 6.0, 1), (None, "Lee", 5.0, 2)],
    )


def test_growth_compares_rounded_revenue_with_previous_available_year(spark, tmp_path):
    rows = [
        ("a", "1/1/2020", Decimal("1.5")),
        ("a", "1/1/2021", 1),
        ("b", "1/1/2022", 4),
        (None, "1/1/2023", 9),
    ]
    data_dir = order_lines(tmp_path, "order_id order_date sales", *rows)
    expected = [("2020", 3.0, None, 1, None), ("2022", 4.0, None, 1, 33.3)]
    assert_same_rows(retail.retail_yearly_growth(spark, data_dir), expected)


def test_rfm_breaks_ties_by_customer_id_and_latest_date_includes_null_order_ids(
    spark, tmp_path
):
    rows = [
        (f"order of {customer}", customer, "1/1/2020") for customer in [*"fedcba", None]
    ]
    data_dir = order_lines(
        tmp_path, "order_id customer_id order_date", *rows, (None, "a", "1/11/2020")
    )
    expected = [
        (key, 10, 1, None, quintile, quintile, quintile)
        for key, quintile in zip([None, *"abcdef"], [1, 1, 2, 2, 3, 4, 5])
    ]
    assert_same_rows(retail.retail_rfm_scores(spark, data_dir), expected)


def test_kpi_cards_sum_monthly_totals_rounded_half_to_even(spark, tmp_path):
    rows = [
        ("a", "1/31/2020", "pending", Decimal("2.5")),
        ("a", "2/1/2020", None, Decimal("4.5")),
    ]
    data_dir = order_lines(tmp_path, "order_id order_date ship_date sales", *rows)
    assert_same_rows(
        dashboard.kpi_cards(spark, data_dir), [(6.0, 0.0, 0.0, 2, 3.0, 4.0)]
    )
