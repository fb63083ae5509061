"""Build smoothed, gap-filled time series from the raw monthly returns.

The transformations use a wide format: one row per district and ``month`` number, with a ``<target>_<field>`` column
for each target. Window functions then sort only a third of the rows they would in long format.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyworks.functions.dates import (
    ISO_MONTH,
    as_date,
    is_date,
    month_number,
    month_start,
)
from tallyworks.functions.numbers import to_number
from tallyworks.operators.timeseries import fill_missing_months, rolling_mean

SERIES_KEY = ["target", "district"]
TOTAL_DISTRICT = "All Districts (Total)"

# Dwelling types included in each target.
TARGETS = {
    "Total": ("Multi-Unit", "Single-Detached"),
    "Multi": ("Multi-Unit",),
    "Single": ("Single-Detached",),
}
MEASURES = {"y": "completions", "uc": "under_construction"}


def district_window() -> WindowSpec:
    """Return a window partitioned by district and ordered by month."""
    return Window.partitionBy("district").orderBy("month")


def has_valid_month() -> Column:
    """Check whether ``report_month`` can be parsed."""
    return is_date(F.col("report_month"), ISO_MONTH)


def is_surveyed() -> Column:
    """Check whether a record is marked as surveyed."""
    return F.col("surveyed") == "Yes"


def is_in_panel() -> Column:
    """Check whether a record with a valid month belongs in the panel. Totals are excluded to avoid double counting."""
    return (
        is_surveyed()
        & (F.col("district") != TOTAL_DISTRICT)
        & F.col("dwelling_type").isNotNull()
    )


def parse_numeric_field(column: str) -> Column:
    """Parse a numeric column that may contain thousands separators."""
    return to_number(F.col(column), thousands=",")


def reported_months(
    returns: DataFrame, measures: Mapping[str, str] = MEASURES
) -> DataFrame:
    """Sum each measure by district and reported month, adding the overall total as an extra district."""
    parsed = returns.filter(is_in_panel() & has_valid_month()).select(
        "district",
        "dwelling_type",
        month_number(as_date(F.col("report_month"), ISO_MONTH)).alias("month"),
        *(
            F.coalesce(parse_numeric_field(column), F.lit(0.0)).alias(measure)
            for measure, column in measures.items()
        ),
    )
    sum_exprs = [
        F.expr(
            f"sum(if(dwelling_type IN ({', '.join(map(repr, dwelling_types))}), {measure}, 0D)) AS {target}_{measure}"
        )
        for target, dwelling_types in TARGETS.items()
        for measure in measures
    ]
    grouped = parsed.groupingSets(
        [["month", "district"], ["month"]], "month", "district"
    )
    return grouped.agg(*sum_exprs).na.fill({"district": TOTAL_DISTRICT})


def smooth(
    reported: DataFrame, window_size: int, measures: Iterable[str] = MEASURES
) -> DataFrame:
    """Zero-fill each district's missing months, then take trailing means. ``<target>_reported`` keeps the raw ``y``."""
    window = district_window()
    columns = [f"{target}_{measure}" for target in TARGETS for measure in measures]
    raw_columns = {f"{target}_reported": F.col(f"{target}_y") for target in TARGETS}
    filled = fill_missing_months(reported, "month", by=["district"])
    return filled.withColumns(
        {
            **raw_columns,
            **{name: rolling_mean(name, window, window_size) for name in columns},
        }
    )


def with_scale(smoothed: DataFrame) -> DataFrame:
    """Add ``<target>_scale``: the trailing 12-month mean, floored so that consecutive zeros cannot drive it to 0."""
    window = district_window()

    def compute_scale(column: str) -> Column:
        return F.greatest(
            rolling_mean(column, window, 12),
            rolling_mean(column, window, None) / 2,
            F.lit(1.0),
        )

    return smoothed.withColumns(
        {f"{target}_scale": compute_scale(f"{target}_y") for target in TARGETS}
    )


def explode_targets(*fields: str) -> Column:
    """Return a ``stack`` expression that unpivots the given fields into one row per ``target``."""
    row_exprs = (
        ", ".join([repr(target), *(f"{target}_{field}" for field in fields)])
        for target in TARGETS
    )
    return F.expr(
        f"stack({len(TARGETS)}, {', '.join(row_exprs)}) AS (target, {', '.join(fields)})"
    )


def as_panel(
    district_months: DataFrame, fields: list[str], *shared_columns: Column | str
) -> DataFrame:
    """Unpivot to one row per series and ``period``, with the target's fields followed by the shared columns."""
    period = month_start(F.col("month")).alias("period")
    return district_months.select("*", explode_targets(*fields)).select(
        *SERIES_KEY, period, *fields, *shared_columns
    )
