"""Job that writes the sales dashboard tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.dashboard import kpis
from tallyworks.sources.tables import (
    checkpoint,
    read_table,
    run_concurrently,
    write_table,
    write_tables,
)


def write_dashboard(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write the monthly, category, segment, region and product tables and the KPI cards, and return the cards.

    The three breakdowns are also written as one combined table. The cards are computed from the written monthly
    table to keep the two consistent. A rerun overwrites the previous output.
    """
    sales = kpis.dated_sales(read_table(spark, data_dir, "order_lines"))

    def write_monthly_tables() -> DataFrame:
        monthly = write_table(kpis.monthly_kpis(sales), f"{output_dir}/kpi_monthly")
        return write_table(kpis.cards(monthly), f"{output_dir}/kpi_cards")

    def write_breakdown_tables() -> None:
        totals = checkpoint(kpis.aggregate_by_labels(sales))
        tables = {
            f"kpi_by_{dimension}": kpis.breakdowns(totals, [dimension])
            for dimension in kpis.DIMENSIONS
        }
        tables |= {
            "kpi_breakdowns": kpis.breakdowns(totals),
            "kpi_products": kpis.products(totals),
        }
        write_tables(spark, tables, output_dir)

    cards, _ = run_concurrently(spark, [write_monthly_tables, write_breakdown_tables])
    return cards
