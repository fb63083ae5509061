"""Clean raw incident extracts and combine them into a single table of delays."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tallyworks.functions.dates import ISO_DATE, hour_from_text, is_date, parse_date
from tallyworks.functions.labels import case_label, map_values
from tallyworks.functions.text import clean_text, repair_text, strip_suffix
from tallyworks.operators.rows import union_by_name

# Rail line names by code. Shuttles and combined codes are not analysed.
LINE_NAMES = {"YU": "Line 1", "BD": "Line 2", "SRT": "Line 3", "SHP": "Line 4"}

# Suffix patterns that staff append to station names.
STATION_SUFFIXES = ("STATION", "BD STATION", "YUS STATION", "TO .*")

DELAY_COLUMNS = (
    "incident_date",
    "hour",
    "day_name",
    "line_name",
    "station_clean",
    "code",
    "min_delay",
)


def line_name(line: Column) -> Column:
    """Map a line code to its name, or null if unknown. Most codes are already valid and skip text cleaning."""
    return map_values(
        F.when(line.isin(*LINE_NAMES), line).otherwise(clean_text(line)), LINE_NAMES
    )


# Derived column -> (source column, transformation).
_CLEANING_RULES = {
    "line_name": ("line", line_name),
    "station_clean": (
        "station",
        lambda station: strip_suffix(station, STATION_SUFFIXES),
    ),
    "hour": ("log_time", hour_from_text),
    "month_start": ("incident_date", lambda date: F.trunc(date, "month")),
}


def has_positive_delay() -> Column:
    """Return whether an incident has a delay greater than zero minutes."""
    return F.col("min_delay") > 0


def is_delay() -> Column:
    """Return whether an incident has a positive delay on a known line."""
    return has_positive_delay() & line_name(F.col("line")).isNotNull()


def combine_extracts(*extracts: DataFrame) -> DataFrame:
    """Union extracts by name, converting ``log_date`` (date or string) to a date-typed ``incident_date``."""

    def with_incident_date(extract: DataFrame) -> DataFrame:
        log_date = F.col("log_date")
        is_date_type = extract.schema["log_date"].dataType == DateType()
        return extract.withColumn(
            "incident_date",
            log_date if is_date_type else parse_date(log_date, ISO_DATE),
        )

    return union_by_name(
        *(with_incident_date(extract).drop("log_date") for extract in extracts)
    )


def find_invalid_dates(extract: DataFrame) -> DataFrame:
    """Return the rows of a text extract whose date is missing or invalid."""
    return extract.filter(~is_date(F.col("log_date"), ISO_DATE))


def repair_cause_encoding(codes: DataFrame) -> DataFrame:
    """Repair double-encoded descriptions in the cause lookup and flag the modified rows as ``changed``."""
    repaired = codes.withColumn("cause", repair_text(F.col("description")))
    return repaired.select(
        "code",
        "cause",
        (~F.col("cause").eqNullSafe(F.col("description"))).alias("changed"),
    )


def _clean_value(name: str) -> Column:
    source, transform = _CLEANING_RULES.get(name, (name, lambda value: value))
    return transform(F.col(source)).alias(name)


def _get_source_column(name: str) -> str:
    return _CLEANING_RULES[name][0] if name in _CLEANING_RULES else name


def clean_delays(
    incidents: DataFrame, columns: Sequence[str] = DELAY_COLUMNS
) -> DataFrame:
    """Filter combined extracts to delays, deriving hour, line name and normalized station. Duplicates are kept."""
    return incidents.filter(is_delay()).select([_clean_value(name) for name in columns])


def _delay_aggregates() -> list[Column]:
    return [F.count("*").alias("incidents"), F.sum("min_delay").alias("total_min")]


def _key_with_pushdown_barrier(name: str) -> Column:
    """Return a cleaned key that depends on the count, preventing predicate pushdown below the aggregation."""
    return F.when(F.col("incidents") > 0, _clean_value(name)).alias(name)


def aggregate_delays(incidents: DataFrame, *keys: str) -> DataFrame:
    """Aggregate delays into an ``incidents`` count and a ``total_min`` sum, with the given cleaned key columns.

    Rows are grouped by raw value, so cleaning runs once per group instead of once per input row.
    The result may therefore contain duplicate keys.
    """
    totals = (
        incidents.filter(is_delay())
        .groupBy([_get_source_column(key) for key in keys])
        .agg(*_delay_aggregates())
    )
    return totals.select(
        *map(_key_with_pushdown_barrier, keys), "incidents", "total_min"
    )


def aggregate_delays_per_grain(incidents: DataFrame, *keys: str) -> DataFrame:
    """Aggregate delays in a single pass with one grouping set per key. ``grain`` names each row's grouping key."""
    sources = [_get_source_column(key) for key in keys]
    grain = case_label(
        {key: F.grouping(source) == 0 for key, source in zip(keys, sources)}
    )
    groups = incidents.filter(is_delay()).groupingSets(
        [[source] for source in sources], *sources
    )
    totals = groups.agg(grain.alias("grain"), *_delay_aggregates())
    return totals.select(
        "grain", *map(_key_with_pushdown_barrier, keys), "incidents", "total_min"
    )


def with_cause(delays: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``cause`` after ``code``, or null for unknown codes. Spark broadcasts the lookup if it is small enough."""
    columns = list(delays.columns)
    columns.insert(columns.index("code") + 1, "cause")
    return delays.join(repair_cause_encoding(codes), "code", "left").select(columns)
