"""Infer each extract's date format, normalize dates to M/d/yyyy, and count parse failures."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.dates import (
    ISO_DATE,
    US_DATE,
    as_date,
    from_serial_date,
    parse_date,
    format_us_date,
)
from tallyworks.functions.labels import case_label
from tallyworks.operators.joins import broadcast_if_small, join_null_safe
from tallyworks.operators.rows import explode_variants

DateParser = Callable[[Column], Column]

PARSE_OUTCOMES = ("read", "missing", "lost")


def _make_date_parser(pattern: str) -> DateParser:
    return lambda text: parse_date(text, pattern)


# Parsers for the built-in date formats, in tie-breaking order.
DATE_PARSERS: dict[str, DateParser] = {
    "slash": _make_date_parser(US_DATE),
    "iso": _make_date_parser(ISO_DATE),
    "serial": lambda text: from_serial_date(
        F.when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast("int"))
    ),
}


def build_date_parsers(
    custom_formats: Mapping[str, str] | None,
) -> dict[str, DateParser]:
    """Return the built-in parsers followed by parsers for custom formats, such as ``{"day_first": "d/M/yyyy"}``."""
    if conflicts := sorted(DATE_PARSERS.keys() & (custom_formats or {})):
        raise ValueError(
            f"Choose other names for the added layouts: {', '.join(conflicts)} are the standard ones."
        )
    return DATE_PARSERS | {
        name: _make_date_parser(pattern)
        for name, pattern in (custom_formats or {}).items()
    }


def detect_date_formats(
    df: DataFrame,
    extract_col: str,
    date_col: str,
    parsers: Mapping[str, DateParser] = DATE_PARSERS,
) -> DataFrame:
    """Return the date format (``layout``) that parses the most values in each extract. Ties go to the first parser."""
    value_counts_df = df.groupBy(extract_col, date_col).count()
    parsed_counts = F.array(
        *(
            F.sum(F.nvl2(parser(F.col(date_col)), "count", F.lit(0)))
            for parser in parsers.values()
        )
    )
    best_format = case_label(
        {
            name: F.col("readable")[index] == F.array_max("readable")
            for index, name in enumerate(parsers)
        }
    )
    return (
        value_counts_df.groupBy(extract_col)
        .agg(parsed_counts.alias("readable"))
        .select(extract_col, best_format.alias("layout"))
    )


def normalize_dates(
    df: DataFrame,
    extract_col: str,
    date_cols: Sequence[str],
    parsers: Mapping[str, DateParser] = DATE_PARSERS,
) -> DataFrame:
    """Normalize ``date_cols`` to M/d/yyyy using the format detected from each extract's first date column.

    The detected format is added as ``layout``. No rows are dropped: unparseable values become null, and the original
    text is preserved in ``<column>_unread``.
    """

    def normalize_date(text: Column) -> Column:
        candidates = (
            F.when(F.col("layout") == name, parser(text))
            for name, parser in parsers.items()
        )
        return format_us_date(F.coalesce(*candidates))

    with_format_df = join_null_safe(
        df,
        broadcast_if_small(detect_date_formats(df, extract_col, date_cols[0], parsers)),
        [extract_col],
    )
    raw_cols = {
        f"{name}_unread": F.nullif(F.col(name), F.lit("")) for name in date_cols
    }
    normalized_df = with_format_df.withColumns(
        raw_cols | {name: normalize_date(F.col(name)) for name in date_cols}
    )
    return normalized_df.withColumns(
        {
            f"{name}_unread": F.nvl2(name, F.lit(None), f"{name}_unread")
            for name in date_cols
        }
    )


def count_parse_outcomes(
    normalized_df: DataFrame, extract_col: str, date_cols: Sequence[str]
) -> DataFrame:
    """Count normalized rows (``line_count``) by extract, ``date_column``, ``stored_date`` and ``outcome``.

    The outcome is ``read`` (parsed), ``missing`` (null or empty) or ``lost`` (unparseable).
    """

    def build_outcome_fields(name: str) -> dict[str, object]:
        outcome = case_label(
            {
                "read": F.col(name).isNotNull(),
                "missing": F.col(f"{name}_unread").isNull(),
            },
            "lost",
        )
        return {"date_column": name, "outcome": outcome, "stored_date": F.col(name)}

    outcomes_df = normalized_df.select(
        extract_col, "layout", explode_variants(map(build_outcome_fields, date_cols))
    )
    counts_df = outcomes_df.groupBy(outcomes_df.columns).agg(
        F.count("*").alias("line_count")
    )
    return counts_df.withColumn("stored_date", as_date(F.col("stored_date"), US_DATE))


def summarize_parse_outcomes(outcomes_df: DataFrame, extract_col: str) -> DataFrame:
    """Pivot outcome counts into ``read``, ``missing`` and ``lost`` totals per extract and ``date_column``."""
    grouped = outcomes_df.groupBy(extract_col, "layout", "date_column")
    return (
        grouped.pivot("outcome", list(PARSE_OUTCOMES))
        .sum("line_count")
        .na.fill(0, PARSE_OUTCOMES)
    )
