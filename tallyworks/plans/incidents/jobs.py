"""Jobs that load delay extracts and write the delay report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.rows import union_by_name
from tallyworks.plans.incidents import reports
from tallyworks.plans.incidents.clean import (
    combine_extracts,
    aggregate_delays_per_grain,
    find_invalid_dates,
)
from tallyworks.sources.tables import checkpoint, read_table, write_tables
from tallyworks.sources.workbooks import (
    SheetColumn,
    SheetLayout,
    date_cell,
    ingest_workbooks,
    integer_cell,
)

DELAY_SHEET = SheetLayout(
    columns=(
        SheetColumn("Date", "log_date", date_cell),
        SheetColumn("Time", "log_time"),
        SheetColumn("Day", "day_name"),
        SheetColumn("Station", "station"),
        SheetColumn("Code", "code"),
        SheetColumn("Min Delay", "min_delay", integer_cell),
        SheetColumn("Line", "line"),
    )
)

# The key column of each report table.
REPORT_KEYS = {
    "incidents_by_line": "line_name",
    "incident_top_stations": "station_clean",
    "incident_top_causes": "cause",
    "incident_monthly_trend": "month_start",
    "incident_hourly_profile": "hour",
    "incident_peak_hours": "hour",
    "incident_weekday_profile": "day_name",
}


def read_incidents(
    spark: SparkSession, data_dir: str, *extra_dfs: DataFrame
) -> DataFrame:
    """Read the archived and current extracts and union them with any additional extracts."""
    return combine_extracts(
        *(read_table(spark, data_dir, name) for name in ("delay_archive", "delay_log")),
        *extra_dfs
    )


def load_delay_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Load workbook extracts into the typed table ``incidents``, list the unreadable files, and return the table."""
    return ingest_workbooks(
        read_table(spark, data_dir, "delay_workbooks"),
        DELAY_SHEET,
        output_dir,
        "incidents",
    )


def _write_report(
    spark: SparkSession, data_dir: str, output_dir: str, *extra_dfs: DataFrame
) -> dict[str, DataFrame]:
    incidents = read_incidents(spark, data_dir, *extra_dfs)
    codes = read_table(spark, data_dir, "delay_codes")
    grains = ("line_name", "station_clean", "code", "month_start", "hour", "day_name")
    totals = checkpoint(aggregate_delays_per_grain(incidents, *grains))
    totals_by_grain = {
        grain: totals.filter(F.col("grain") == grain) for grain in grains
    }
    tables = {
        "incident_headline": reports.headline_metrics(incidents),
        "incidents_by_line": reports.by_line(totals_by_grain["line_name"]),
        "incident_top_stations": reports.top_stations(totals_by_grain["station_clean"]),
        "incident_top_causes": reports.top_causes(totals_by_grain["code"], codes),
        "incident_monthly_trend": reports.monthly_trend(totals_by_grain["month_start"]),
        "incident_hourly_profile": reports.hourly_profile(totals_by_grain["hour"]),
        "incident_peak_hours": reports.peak_hours(totals_by_grain["hour"]),
        "incident_weekday_profile": reports.weekday_profile(
            totals_by_grain["day_name"]
        ),
        "unreadable_dates": find_invalid_dates(
            read_table(spark, data_dir, "delay_log")
        ),
    }
    return write_tables(spark, tables, output_dir)


def write_delay_report(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Write the headline metrics, seven report tables and rows with invalid dates, and return the headline metrics.

    All seven tables come from a single pass over the extracts. A rerun overwrites the previous output.
    """
    return _write_report(spark, data_dir, output_dir)["incident_headline"]


def report_from_extracts(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Load the workbooks, write the report for them and both later extracts, and return the union of its tables."""
    tables = _write_report(
        spark, data_dir, output_dir, load_delay_workbooks(spark, data_dir, output_dir)
    )
    headline = tables["incident_headline"].selectExpr(
        "'headline' AS report",
        "'all' AS label",
        "delay_incidents AS incidents",
        "total_delay_minutes AS total_min",
    )
    labelled = (
        tables[name].withColumns(
            {"report": F.lit(name), "label": F.col(key).cast("string")}
        )
        for name, key in REPORT_KEYS.items()
    )
    return union_by_name(headline, *labelled).select(*headline.columns, "position")
