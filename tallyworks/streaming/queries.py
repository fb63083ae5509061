"""Run each streaming job over all available raw data, writing to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.churn.jobs import train_and_save_model
from tallyworks.sources.folders import create_scratch_dir
from tallyworks.streaming import churn, customers, incidents, sales


def stream_incident_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delay log to completion and return the cleaned delays."""
    return incidents.append_clean_delays(
        spark, data_dir, create_scratch_dir(spark, "clean-delays")
    ).final()


def stream_incident_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delay log to completion and return the monthly delay totals."""
    return incidents.track_monthly_delays(
        spark, data_dir, create_scratch_dir(spark, "monthly-delays")
    ).final()


def stream_kpi_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order feed to completion and return the monthly sales KPIs."""
    return sales.track_monthly_sales(
        spark, data_dir, create_scratch_dir(spark, "monthly-sales")
    ).final()


def stream_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order lines to completion and return the customer table."""
    return customers.track_customers(
        spark, data_dir, create_scratch_dir(spark, "customer-activity")
    ).final()


def stream_churn_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a churn model, then stream the subscribers to completion and return their scores."""
    output_dir = create_scratch_dir(spark, "churn-stream")
    train_and_save_model(spark, data_dir, output_dir)
    return churn.append_churn_scores(spark, data_dir, output_dir).final()
