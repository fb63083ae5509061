"""Delay queries over a directory of raw tables. Queries that write output use a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.incidents import jobs, reports
from tallyworks.plans.incidents.clean import (
    clean_delays,
    repair_cause_encoding,
    aggregate_delays,
    with_cause,
)
from tallyworks.sources.folders import create_scratch_dir
from tallyworks.sources.tables import checkpoint, read_table


def _load_delay_totals(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    return aggregate_delays(jobs.read_incidents(spark, data_dir), *keys)


def _read_delay_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "delay_codes")


def delay_workbooks_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all readable workbook extracts and return the typed incidents."""
    return jobs.load_delay_workbooks(
        spark, data_dir, create_scratch_dir(spark, "delay-workbooks")
    )


def cause_text_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cause lookup with double-encoded descriptions repaired."""
    return repair_cause_encoding(_read_delay_codes(spark, data_dir))


def incident_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned delays from both extracts, with hour, line, station and cause."""
    return with_cause(
        clean_delays(jobs.read_incidents(spark, data_dir)),
        _read_delay_codes(spark, data_dir),
    )


def incident_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline metrics without writing the report."""
    return reports.headline_metrics(jobs.read_incidents(spark, data_dir))


def incident_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full delay report and return its headline metrics."""
    return jobs.write_delay_report(
        spark, data_dir, create_scratch_dir(spark, "delay-report")
    )


def delay_extracts_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the delay report from the workbooks and both later extracts, and return all its rows."""
    return jobs.report_from_extracts(
        spark, data_dir, create_scratch_dir(spark, "delay-extracts")
    )


def incidents_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay counts and durations per line."""
    return reports.by_line(_load_delay_totals(spark, data_dir, "line_name"))


def incident_top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stations by total delay minutes."""
    return reports.top_stations(_load_delay_totals(spark, data_dir, "station_clean"))


def incident_top_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten causes by total delay minutes."""
    return reports.top_causes(
        _load_delay_totals(spark, data_dir, "code"), _read_delay_codes(spark, data_dir)
    )


def incident_unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return codes missing from the cause lookup, with their total delay minutes."""
    return reports.unknown_codes(
        checkpoint(_load_delay_totals(spark, data_dir, "code")),
        _read_delay_codes(spark, data_dir),
    )


def incident_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly delay counts and durations, with missing months zero-filled."""
    return reports.monthly_trend(_load_delay_totals(spark, data_dir, "month_start"))


def incident_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay counts and total minutes by hour of day."""
    return reports.hourly_profile(_load_delay_totals(spark, data_dir, "hour"))


def incident_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five hours by delay count."""
    return reports.peak_hours(_load_delay_totals(spark, data_dir, "hour"))


def incident_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total delay minutes by day of week, Monday to Sunday."""
    return reports.weekday_profile(_load_delay_totals(spark, data_dir, "day_name"))


def station_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's median delay, spread and top three causes by delay minutes, scanning the extracts once."""
    totals = checkpoint(
        _load_delay_totals(spark, data_dir, "station_clean", "code", "min_delay")
    )
    return reports.station_scorecard(totals, _read_delay_codes(spark, data_dir))


def approx_delay_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median delay per line and month."""
    delays = clean_delays(
        jobs.read_incidents(spark, data_dir), ["line_name", "month_start", "min_delay"]
    )
    return reports.approximate_medians(delays)
