"""Dashboard queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.dashboard import jobs, kpis
from tallyworks.sources.folders import create_scratch_dir
from tallyworks.sources.tables import read_table


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.dated_sales(read_table(spark, data_dir, "order_lines"))


def kpi_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dashboard tables to a new scratch directory and return the six KPI cards."""
    return jobs.write_dashboard(spark, data_dir, create_scratch_dir(spark, "dashboard"))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six KPI cards without writing the dashboard tables."""
    return kpis.cards(kpis.monthly_kpis(_read_sales(spark, data_dir)))


def kpi_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, profit and order count by month."""
    return kpis.monthly_kpis(_read_sales(spark, data_dir))


def kpi_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, profit and margin for each category, customer segment and region."""
    return kpis.breakdowns(_read_sales(spark, data_dir))


def kpi_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sub-categories ranked by sales."""
    return kpis.products(_read_sales(spark, data_dir))


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of orders and customers by month, by year and overall."""
    return kpis.approximate_distinct_counts(_read_sales(spark, data_dir))
