"""Tests that approximate queries stay within their stated error bounds."""

import numpy as np
from pyspark.sql import functions as F

from tallyworks.plans.dashboard.kpis import approximate_distinct_counts
from tallyworks.plans.dashboard.queries import approx_distinct_orders
from tallyworks.plans.incidents.queries import approx_delay_median
from tallyworks.plans.retail.queries import approx_rfm_scores
from tests.support.compare import run_expected_sql
from tests.support.slow_forecast import group_by_key


def test_approx_medians_are_observed_values_within_rank_error(spark, sample_dir):
    delays = [
        row
        for row in run_expected_sql(sample_dir, "delays").to_pylist()
        if row["incident_date"]
    ]
    groups = group_by_key(
        ((row["line_name"], row["incident_date"].replace(day=1)), row["min_delay"])
        for row in delays
    )
    for line, month, count, median in approx_delay_median(spark, sample_dir).collect():
        minutes = np.array(groups.pop((line, month)))
        assert count == len(minutes) and median in minutes
        assert (
            max((minutes < median).sum(), (minutes > median).sum()) <= 0.51 * count + 1
        )
    assert not groups


def test_approx_distinct_counts_are_within_tolerance_at_high_cardinality(spark):
    month_col = F.expr("add_months(DATE '2024-01-01', int(id % 7)) AS month_start")
    id_cols = F.expr("string(id) AS order_id"), F.expr(
        "string(id div 8) AS customer_id"
    )
    sales_df = spark.range(400_000).select(month_col, *id_cols)
    overall = approximate_distinct_counts(sales_df).filter("grain = 'all'").first()
    assert np.allclose(
        [overall.orders, overall.customers], [400_000, 50_000], rtol=0.03
    )


def test_approx_queries_return_no_rows_for_empty_input(spark, empty_dir):
    for query in (approx_delay_median, approx_distinct_orders, approx_rfm_scores):
        assert query(spark, empty_dir).isEmpty()
