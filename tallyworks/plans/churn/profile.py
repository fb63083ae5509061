"""Subscriber data cleaning and churn rates by segment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.labels import bin_values
from tallyworks.functions.numbers import Rounding, round_quotient, to_number
from tallyworks.operators.ranking import sort_and_number_rows
from tallyworks.operators.rows import explode_variants

DIMENSIONS = ("contract", "internet_service", "payment_method")

# Tenure bands in months. Each excludes its lower edge and includes its upper edge.
TENURE_EDGES = (0, 6, 12, 24, 48, 72)
TENURE_BANDS = ("0-6m", "7-12m", "13-24m", "25-48m", "49-72m")


def has_valid_total_charges() -> Column:
    """Check whether the raw ``total_charges`` value parses as a number."""
    return to_number(F.col("total_charges")).isNotNull()


def clean_subscribers(subscribers_df: DataFrame) -> DataFrame:
    """Parse ``total_charges``, drop unparseable rows, and add ``churn_flag`` (1 where churn is exactly ``Yes``)."""
    total_charges = to_number(F.col("total_charges"))
    churn_flag = F.col("churn").eqNullSafe("Yes").cast("int")
    return subscribers_df.filter(has_valid_total_charges()).withColumns(
        {"total_charges": total_charges, "churn_flag": churn_flag}
    )


def _churn_aggregates() -> list[Column]:
    return [F.count("*").alias("customers"), F.sum("churn_flag").alias("churned")]


def _rate() -> Column:
    return round_quotient(
        F.col("churned"), F.col("customers"), 3, Rounding.HALF_EVEN
    ).alias("churn_rate")


def rates(clean_df: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Compute the churn rate overall and per non-null level, ranked highest first within each dimension."""
    levels = {"overall": "all", **{name: F.col(name) for name in dimensions}}
    counts_df = (
        clean_df.select(
            "churn_flag",
            explode_variants(
                {"dimension": name, "level": level} for name, level in levels.items()
            ),
        )
        .filter(F.col("level").isNotNull())
        .groupBy("dimension", "level")
        .agg(*_churn_aggregates())
    )
    ranked_df = sort_and_number_rows(
        counts_df,
        [(F.col("churned") / F.col("customers")).desc(), "level"],
        by=["dimension"],
    )
    return ranked_df.select("dimension", "level", "customers", _rate(), "position")


def by_tenure(
    clean_df: DataFrame,
    edges: Sequence[int] = TENURE_EDGES,
    bands: Sequence[str] = TENURE_BANDS,
) -> DataFrame:
    """Compute the churn rate for each non-empty tenure band."""
    tenure = F.col("tenure")
    band = bin_values(tenure, edges, bands)
    band_no = bin_values(tenure, edges, range(1, len(bands) + 1))
    counts_df = (
        clean_df.filter(band.isNotNull())
        .groupBy(band.alias("band"), band_no.alias("band_no"))
        .agg(*_churn_aggregates())
    )
    return counts_df.select("band", "band_no", "customers", _rate())
