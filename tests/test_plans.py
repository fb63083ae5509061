"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tallyworks.catalog import get_all_queries
from tallyworks.plans.retail.jobs import load_increment
from tallyworks.streaming.customers import track_customers
from tests.support.plans import get_executed_plan, recorded_plans
from tests.support.tables import add_file


@pytest.fixture
def plan(spark, awkward_dir):
    return lambda name: get_executed_plan(get_all_queries()[name](spark, awkward_dir))


@pytest.mark.parametrize(
    "name, columns",
    [
        ("kpi_monthly", {"order_id", "order_date", "sales", "profit"}),
        (
            "retail_yearly_growth",
            {"row_id", "order_id", "order_date", "ship_date", "sales", "profit"},
        ),
        (
            "retail_cohort_retention",
            {"row_id", "order_id", "order_date", "ship_date", "customer_id"},
        ),
        ("incidents_by_line", {"min_delay", "line"}),
        ("churn_by_tenure", {"tenure", "total_charges", "churn"}),
    ],
)
def test_unused_columns_are_pruned(plan, name, columns):
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan(name))
    assert {
        column.split("#")[0] for scan in scans for column in scan.split(",")
    } == columns


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("incident_clean", "GreaterThan(min_delay,0)"),
        ("panel_build", "IsNotNull(surveyed)"),
    ],
)
def test_filters_are_pushed_down(plan, name, pushed):
    assert pushed in plan(name)


@pytest.mark.parametrize(
    "name",
    [
        "retail_yearly_growth",
        "retail_revenue_bridge",
        "retail_top_subcategories",
        "retail_key_conflicts",
        "panel_smooth",
    ],
)
def test_plan_has_single_scan_and_no_joins(plan, name):
    plan_text = plan(name)
    assert plan_text.count("FileScan") == 1 and "Join" not in plan_text


@pytest.mark.parametrize(
    "name", ["retail_orders", "retail_customers", "retail_top_customers"]
)
def test_window_group_limit_reduces_skew_before_shuffle(plan, name):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "retail_rfm_scores",
        "retail_winback_list",
        "churn_split",
        "rolling_origin_backtest",
    ],
)
def test_rank_split_and_forecast_queries_avoid_extra_shuffle(plan, name):
    plan_text = plan(name)
    assert not re.search(r"\bExchange|NestedLoop|Cartesian|BatchEvalPython", plan_text)
    assert plan_text.count("ArrowEvalPython") <= 1


@pytest.mark.parametrize(
    "name, typed",
    [("incident_top_stations", "station"), ("incident_hourly_profile", "log_time")],
)
def test_free_text_is_cleaned_after_aggregation(plan, name, typed):
    row_filters = re.findall(r"Filter (.*)\n.*FileScan", plan(name))
    assert row_filters and not any(typed in condition for condition in row_filters)


@pytest.fixture
def all_plans(spark, awkward_dir):
    """Return a function that captures every plan a query executes, including those before its checkpoints."""

    def capture_plans(name: str) -> str:
        with recorded_plans() as plans:
            get_all_queries()[name](spark, awkward_dir).collect()
        return "\n".join(plans)

    return capture_plans


@pytest.mark.parametrize(
    "name, table, scans, sorts, recursions",
    [
        ("retail_rfm_scores", "order_lines", 1, 1, 0),
        ("retail_winback_list", "order_lines", 2, 2, 0),
        ("incident_unknown_codes", "delay_log", 1, 0, 0),
        ("churn_report_job", "subscribers", 1, 1, 0),
        ("rolling_origin_backtest", "housing_months", 2, 0, 1),
        ("forecast_publish_feeds", "housing_months", 3, 1, 2),
    ],
)
def test_no_recomputation_before_or_after_checkpoints(
    all_plans, name, table, scans, sorts, recursions
):
    plan_text = all_plans(name)
    counts = [
        plan_text.count(node)
        for node in (
            f"/{table}.parquet",
            "Exchange rangepartitioning",
            "ArrowEvalPython",
        )
    ]
    assert counts == [scans, sorts, recursions]
    assert not re.search("NestedLoop|Cartesian|BatchEvalPython", plan_text)


def extract_partition_filters(plans: str, table: str = "") -> list[str]:
    """Return the partition filter for each scan of a keyed table's full snapshot."""
    return re.findall(
        rf"{table}/\d+-full\], PartitionFilters: \[(.*?)\], PushedFilters", plans
    )


@pytest.mark.parametrize(
    "name, table, whole_reads",
    [
        ("order_lines_upsert", "order_lines", 1),
        ("housing_upsert", "returns", 1),
        ("stream_kpi_monthly", "lines", 1),
        ("stream_kpi_monthly", "orders", 0),
    ],
)
def test_upsert_scans_full_table_only_to_seed_or_return_it(
    all_plans, name, table, whole_reads
):
    filters = extract_partition_filters(all_plans(name), table)
    assert filters.count("") == whole_reads and len(filters) == whole_reads + 1


def test_incremental_load_reads_only_affected_partitions(spark, tmp_path):
    line = {
        "order_id": "o",
        "customer_id": "c",
        "product_id": "p",
        "order_date": "1/1/2024",
        "ship_date": "1/2/2024",
    }
    add_file(
        tmp_path,
        "order_lines",
        [{**line, "row_id": part << 20, "order_id": f"o{part}"} for part in range(9)],
    )
    load_increment(spark, add_file(tmp_path, "order_feed", []), f"{tmp_path}/store")

    add_file(
        tmp_path,
        "order_feed",
        [{**line, "row_id": (8 << 20) + 1, "feed_id": 1, "changed_at": 0}],
    )
    with recorded_plans() as plans:
        assert [
            row.change
            for row in load_increment(
                spark, str(tmp_path), f"{tmp_path}/store"
            ).collect()
        ] == ["insert"]
    assert all(extract_partition_filters("".join(plans)))
    assert all(
        "= 8)" in condition
        for condition in extract_partition_filters("".join(plans), "order_lines")
    )


def test_single_customer_batch_reads_one_partition_per_table(spark, tmp_path):
    lines = [
        {"row_id": n, "order_id": f"o{n}", "customer_id": f"c{n}"} for n in range(9)
    ]
    dated_lines = [
        {**line, "order_date": "1/1/2024", "ship_date": "1/2/2024"} for line in lines
    ]
    track_customers(
        spark, add_file(tmp_path, "order_lines", dated_lines[1:]), f"{tmp_path}/output"
    ).final()
    with recorded_plans() as plans:
        track_customers(
            spark,
            add_file(tmp_path, "order_lines", dated_lines[:1]),
            f"{tmp_path}/output",
        ).final()
    filters = extract_partition_filters("".join(plans))
    assert filters and all(
        re.search(r"_partition#\d+ = \d+", condition) for condition in filters
    )
