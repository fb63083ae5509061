"""Registry of queries, jobs and streams by name, for the CLI and notebooks."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.churn import queries as churn
from tallyworks.plans.churn.jobs import (
    estimate_offer_impact,
    plan_retention,
    score_base,
    write_churn_report,
)
from tallyworks.plans.dashboard import queries as dashboard
from tallyworks.plans.dashboard.jobs import write_dashboard
from tallyworks.plans.forecast import jobs as forecast_jobs
from tallyworks.plans.forecast import queries as forecast
from tallyworks.plans.incidents import jobs as incident_jobs
from tallyworks.plans.incidents import queries as incidents
from tallyworks.plans.quality import queries as quality
from tallyworks.plans.retail import jobs as retail_jobs
from tallyworks.plans.retail import queries as retail
from tallyworks.streaming import queries as streams
from tallyworks.streaming.churn import append_churn_scores
from tallyworks.streaming.customers import track_customers
from tallyworks.streaming.incidents import append_clean_delays, track_monthly_delays
from tallyworks.streaming.sales import track_monthly_sales

Query = Callable[[SparkSession, str], DataFrame]

# Each job takes (spark, input directory, output directory).
JOBS = {
    "delay-workbooks": incident_jobs.load_delay_workbooks,
    "delay-report": incident_jobs.write_delay_report,
    "delay-from-extracts": incident_jobs.report_from_extracts,
    "order-files": retail_jobs.load_order_files,
    "order-csv": retail_jobs.import_order_csv,
    "order-dates": retail_jobs.import_dated_extracts,
    "retail-tables": retail_jobs.build_tables,
    "retail-reports": retail_jobs.run_report_suite,
    "retail-from-extracts": retail_jobs.report_from_extracts,
    "discount-cap": retail_jobs.compare_discount_cap,
    "product-export": retail_jobs.export_products,
    "order-upsert": retail_jobs.upsert_lines,
    "retail-increment": retail_jobs.load_increment,
    "dashboard": write_dashboard,
    "churn-report": write_churn_report,
    "churn-scores": score_base,
    "churn-retention": plan_retention,
    "churn-offers": estimate_offer_impact,
    "housing-workbooks": forecast_jobs.load_housing_workbooks,
    "housing-upsert": forecast_jobs.upsert_returns,
    "holdout-metrics": forecast_jobs.store_holdout_metrics,
    "forecast-publish": forecast_jobs.publish_feeds,
    "forecast-refresh": forecast_jobs.refresh_feeds,
    "forecast-from-extracts": forecast_jobs.forecast_from_extracts,
    "forecast-reconcile": forecast_jobs.reconcile_forecast,
    "forecast-tracking": forecast_jobs.track_forecast,
}

# Each stream takes (spark, input directory, output directory, trigger config).
STREAMS = {
    "clean-delays": append_clean_delays,
    "monthly-delays": track_monthly_delays,
    "monthly-sales": track_monthly_sales,
    "customer-activity": track_customers,
    "churn-scoring": append_churn_scores,
}


def collect_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given ``queries`` modules, keyed by name."""
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return all business queries, ordered by domain."""
    return collect_queries(
        incidents, retail, dashboard, churn, forecast, quality, streams
    )
