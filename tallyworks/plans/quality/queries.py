"""Count the raw rows that each cleaning rule would drop or fail to parse, using the same rules as the jobs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import ISO_DATE, US_DATE, is_date
from tallyworks.functions.numbers import to_number
from tallyworks.operators.rows import explode_variants, union_by_name
from tallyworks.plans.forecast.panel import (
    parse_numeric_field,
    has_valid_month,
    is_surveyed,
)
from tallyworks.plans.incidents.clean import line_name, has_positive_delay
from tallyworks.plans.incidents.jobs import read_incidents
from tallyworks.plans.retail.tables import DATE_COLUMNS
from tallyworks.sources.tables import read_table


def _check_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Compute ``rows_checked`` and ``rows_failed`` per rule in a single pass. A null result counts as a failure."""
    pass_counts = (F.count_if(rule).alias(name) for name, rule in rules.items())
    total = F.col("total")
    results = explode_variants(
        {"rule_name": name, "rows_checked": total, "rows_failed": total - F.col(name)}
        for name in rules
    )
    return df.agg(F.count("*").alias("total"), *pass_counts).select(results)


def extract_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts for all cleaning rules, each evaluated independently."""
    codes, delay_log, order_lines, subscribers, returns = (
        read_table(spark, data_dir, name)
        for name in (
            "delay_codes",
            "delay_log",
            "order_lines",
            "subscribers",
            "housing_months",
        )
    )
    incident_rules = {
        "known_line": line_name(F.col("line")).isNotNull(),
        "positive_delay": has_positive_delay(),
        "known_code": F.col("code_id").isNotNull(),
    }
    housing_rules = {
        "report_month": has_valid_month(),
        "surveyed": is_surveyed(),
        "completions": parse_numeric_field("completions").isNotNull(),
    }
    return union_by_name(
        _check_rules(
            read_incidents(spark, data_dir).join(codes, "code", "left"), incident_rules
        ),
        _check_rules(delay_log, {"log_date": is_date(F.col("log_date"), ISO_DATE)}),
        _check_rules(
            order_lines, {name: is_date(F.col(name), US_DATE) for name in DATE_COLUMNS}
        ),
        _check_rules(
            subscribers,
            {"total_charges": to_number(F.col("total_charges")).isNotNull()},
        ),
        _check_rules(returns, housing_rules),
    )
