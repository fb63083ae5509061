"""Delay reports. Most take the output of ``aggregate_delays``, grouped by the keys that the report needs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.dates import month_number, month_start
from tallyworks.functions.numbers import Rounding, round_quotient, safe_ratio
from tallyworks.operators.quantiles import median_and_spread
from tallyworks.operators.ranking import (
    concat_ordered,
    sort_and_number_rows,
    top_k,
    top_k_per_group,
)
from tallyworks.operators.rows import reindex_by_domain
from tallyworks.operators.timeseries import fill_missing_months
from tallyworks.plans.incidents.clean import is_delay, with_cause

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MINUTES_PER_DAY = 1440
MIN_SPREAD = 0.05


def _hours() -> Column:
    return F.col("total_min") / 60


def roll_up_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Aggregate delay totals to one row per combination of ``keys``."""
    return totals.groupBy(*keys).agg(
        F.sum("incidents").alias("incidents"), F.sum("total_min").alias("total_min")
    )


def headline_metrics(incidents: DataFrame) -> DataFrame:
    """Summarize combined extracts in one row: record count, delay count, and total, mean and median delay.

    The median is exact, computed from a histogram of whole-minute delay durations.
    """
    histogram = incidents.groupBy(
        F.when(is_delay(), F.col("min_delay")).alias("minutes")
    ).count()
    delay_count = F.coalesce(
        F.sum(F.when(F.col("minutes").isNotNull(), F.col("count"))), F.lit(0)
    )
    total_minutes = F.coalesce(F.sum(F.col("minutes") * F.col("count")), F.lit(0))
    return histogram.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("records_raw"),
        delay_count.alias("delay_incidents"),
        total_minutes.alias("total_delay_minutes"),
        round_quotient(
            total_minutes, F.lit(MINUTES_PER_DAY), 1, Rounding.HALF_EVEN
        ).alias("total_delay_days"),
        round_quotient(total_minutes, delay_count, 1, Rounding.HALF_EVEN).alias(
            "avg_delay_min"
        ),
        F.percentile("minutes", 0.5, F.col("count")).alias("median_delay_min"),
    )


def by_line(totals: DataFrame) -> DataFrame:
    """Return the delay count, total duration and mean duration per line, ranked by total minutes descending."""
    mean = round_quotient(F.col("total_min"), F.col("incidents"), 1, Rounding.HALF_EVEN)
    lines = roll_up_totals(totals, "line_name").withColumns(
        {"avg_min": mean, "total_hours": _hours()}
    )
    return sort_and_number_rows(lines, [F.desc("total_min"), "line_name"])


def top_stations(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` stations by total delay minutes."""
    stations = roll_up_totals(totals, "station_clean").filter(
        F.col("station_clean").isNotNull()
    )
    return top_k(
        stations.withColumn("total_hours", _hours()),
        [F.desc("total_min"), "station_clean"],
        k,
    )


def top_causes(totals: DataFrame, codes: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` causes by total delay minutes. Codes with the same description count as one cause."""
    matched = with_cause(roll_up_totals(totals, "code"), codes).filter(
        F.col("cause").isNotNull()
    )
    return top_k(roll_up_totals(matched, "cause"), [F.desc("total_min"), "cause"], k)


def unknown_codes(totals: DataFrame, codes: DataFrame) -> DataFrame:
    """Return codes missing from the lookup, and thus from the cause ranking, with their share of all delay minutes."""
    total_minutes = totals.agg(F.sum("total_min")).scalar()
    unmatched = roll_up_totals(totals, "code").join(codes, "code", "left_anti")
    return unmatched.select(
        "code",
        "incidents",
        "total_min",
        safe_ratio(F.col("total_min"), total_minutes).alias("share_of_minutes"),
    )


def monthly_trend(totals: DataFrame) -> DataFrame:
    """Return delay totals per calendar month from the first to the last observed, zero-filling missing months."""
    months = roll_up_totals(totals, "month_start").filter(
        F.col("month_start").isNotNull()
    )
    indexed = months.select(
        month_number(F.col("month_start")).alias("month"), "incidents", "total_min"
    )
    filled = fill_missing_months(indexed, "month")
    first_day = month_start(F.col("month")).alias("month_start")
    return filled.select(
        first_day, "incidents", "total_min", _hours().alias("total_hours")
    )


def hourly_profile(totals: DataFrame) -> DataFrame:
    """Return delay totals for all 24 hours of the day. Unparseable and out-of-range hours are excluded."""
    return (
        reindex_by_domain(roll_up_totals(totals, "hour"), "hour", range(24))
        .drop("position")
        .na.fill(0)
    )


def peak_hours(totals: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` hours by delay count, regardless of duration."""
    return top_k(
        hourly_profile(totals).select("hour", "incidents"),
        [F.desc("incidents"), "hour"],
        k,
    )


def weekday_profile(totals: DataFrame) -> DataFrame:
    """Return total delay minutes by the day of week that staff recorded, or null for days without delays."""
    days = reindex_by_domain(roll_up_totals(totals, "day_name"), "day_name", WEEKDAYS)
    return days.select("day_name", "position", "total_min")


def station_scorecard(
    totals: DataFrame, codes: DataFrame, max_causes: int = 3
) -> DataFrame:
    """Return each station's median delay, robust spread and top causes by total delay minutes.

    Each station is pre-aggregated to one row per whole-minute duration and one per cause, regardless of its size.
    """
    keys = ["station_clean"]
    station_totals = totals.filter(F.col("station_clean").isNotNull())
    aggregates = F.sum("incidents").alias("incidents"), F.sum("total_min").alias(
        "total_min"
    )
    histogram = roll_up_totals(station_totals, *keys, "min_delay")
    stats = median_and_spread(
        histogram, keys, "min_delay", "incidents", MIN_SPREAD, *aggregates
    )

    cause_totals = roll_up_totals(
        with_cause(station_totals, codes).filter(F.col("cause").isNotNull()),
        *keys,
        "cause",
    )
    ranked = top_k_per_group(
        cause_totals, keys, [F.desc("total_min"), "cause"], max_causes
    )
    cause_lists = ranked.groupBy(keys).agg(
        concat_ordered(F.col("cause"), F.col("position"), " | ").alias("top_causes")
    )
    return stats.join(cause_lists, keys, "left").select(
        *keys,
        "incidents",
        "total_min",
        F.col("median").alias("median_min"),
        F.col("spread").alias("spread_min"),
        "top_causes",
    )


def approximate_medians(delays: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Return the approximate median delay per line and month.

    Each median is an observed value with a relative rank error of at most 1 / ``accuracy``.
    """
    dated_delays = delays.filter(F.col("month_start").isNotNull())
    return dated_delays.groupBy("line_name", "month_start").agg(
        F.count("*").alias("incidents"),
        F.percentile_approx("min_delay", 0.5, accuracy).alias("median_min"),
    )
