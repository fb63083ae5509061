"""Retail queries over a directory of raw tables. Queries that write output use a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.retail import jobs, reports, rfm, tables
from tallyworks.sources.folders import create_scratch_dir
from tallyworks.sources.tables import read_table


def _read_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.valid_lines(read_table(spark, data_dir, "order_lines"))


def order_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all raw CSV order extracts and return the typed order lines."""
    return jobs.load_order_files(
        spark, data_dir, create_scratch_dir(spark, "order-files")
    )


def retail_build_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the flat order file, write the resulting tables, and return their row counts."""
    return jobs.build_tables(
        spark, data_dir, create_scratch_dir(spark, "retail-tables")
    )


def retail_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the retail tables, export the standard SQL reports, and return a summary of the exports."""
    scratch_dir = create_scratch_dir(spark, "retail-suite")
    jobs.build_tables(spark, data_dir, f"{scratch_dir}/tables")
    return jobs.run_report_suite(
        spark, f"{scratch_dir}/tables", f"{scratch_dir}/reports"
    )


def retail_discount_cap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a 15% discount cap per sub-category and flag those that would stop losing money."""
    scratch_dir = create_scratch_dir(spark, "discount-cap")
    jobs.build_tables(spark, data_dir, f"{scratch_dir}/tables")
    return jobs.compare_discount_cap(
        spark, f"{scratch_dir}/tables", f"{scratch_dir}/pricing"
    )


def order_extracts_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard reports on the union of the CSV extracts and the flat order file; return one row per cell."""
    return jobs.report_from_extracts(
        spark, data_dir, create_scratch_dir(spark, "order-extracts")
    )


def retail_products_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product table after a round trip through CSV."""
    return jobs.export_products(
        spark, data_dir, create_scratch_dir(spark, "product-export")
    )


def order_lines_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order feed into the flat order table and return the table."""
    return jobs.upsert_lines(spark, data_dir, create_scratch_dir(spark, "order-lines"))


def retail_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the order feed to the stored retail tables and return the changed orders."""
    return jobs.load_increment(
        spark, data_dir, create_scratch_dir(spark, "retail-store")
    )


def retail_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer, taken from their first valid line."""
    return tables.CUSTOMER.rows(_read_valid_lines(spark, data_dir))


def retail_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product, taken from its first valid line."""
    return tables.PRODUCT.rows(_read_valid_lines(spark, data_dir))


def retail_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order, taken from its first valid line."""
    return tables.ORDER.rows(_read_valid_lines(spark, data_dir))


def retail_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers, products and orders whose lines have conflicting attributes."""
    return tables.find_key_conflicts(_read_valid_lines(spark, data_dir))


def retail_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, profit, order count and revenue growth by year."""
    return reports.yearly_growth(_read_valid_lines(spark, data_dir))


def retail_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each year's revenue change into new, won-back and lost customers, expansion and contraction."""
    return reports.revenue_bridge(_read_valid_lines(spark, data_dir))


def retail_top_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most profitable sub-categories."""
    return reports.top_subcategories(_read_valid_lines(spark, data_dir))


def retail_loss_makers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sub-categories with negative total profit."""
    return reports.loss_makers(_read_valid_lines(spark, data_dir))


def retail_discount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit margin by sub-category and discount level."""
    return reports.discount_profile(_read_valid_lines(spark, data_dir))


def retail_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve-month retention rate of each year's new customers."""
    return reports.cohort_retention(_read_valid_lines(spark, data_dir))


def retail_cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active customer counts by monthly cohort and months since first order."""
    return reports.cohort_matrix(_read_valid_lines(spark, data_dir))


def retail_shipping_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average days to ship by ship mode and region."""
    return reports.shipping_lag(_read_valid_lines(spark, data_dir))


def retail_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by revenue in each region."""
    return reports.top_customers(_read_valid_lines(spark, data_dir))


def retail_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's exact recency, frequency and monetary (RFM) quintiles."""
    return rfm.scores(_read_valid_lines(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM scores using approximate quintile boundaries."""
    return rfm.approximate_scores(_read_valid_lines(spark, data_dir))


def retail_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, average spend and average recency per RFM segment."""
    return rfm.segments(
        rfm.scores(_read_valid_lines(spark, data_dir), rfm.SEGMENT_SCORES)
    )


def retail_winback_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the at-risk customers to contact in a win-back campaign."""
    lines = _read_valid_lines(spark, data_dir)
    return rfm.winback_list(
        rfm.scores(lines, rfm.SEGMENT_SCORES), tables.CUSTOMER.rows(lines)
    )
