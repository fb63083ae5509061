"""Customer scoring and segmentation by recency, frequency and monetary value (RFM)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.labels import case_label
from tallyworks.functions.numbers import round_money, round_quotient
from tallyworks.operators.ranking import (
    sort_and_number_rows,
    with_approximate_tiles,
    with_position,
    with_tiles,
)
from tallyworks.plans.retail.reports import ROUNDING
from tallyworks.plans.retail.tables import ORDER
from tallyworks.sources.tables import checkpoint

TILES, LOW, HIGH = 5, 2, 4
AT_RISK = "At Risk (was loyal)"
SEGMENT_SCORES = ("r", "f")


def _rfm_measures() -> dict[str, Column]:
    """Return the ranking expression for each score. Higher values are better."""
    return {
        "r": -F.col("recency_days"),
        "f": F.col("frequency"),
        "m": F.col("monetary"),
    }


def _segment() -> Column:
    r, f = F.col("r"), F.col("f")
    rules = {
        "Champions": (r >= HIGH) & (f >= HIGH),
        "New / Promising": (r >= HIGH) & (f <= LOW),
        AT_RISK: (r <= LOW) & (f >= HIGH),
        "Lost": (r <= LOW) & (f <= LOW),
    }
    return case_label(rules, "Regular")


def customer_values(lines: DataFrame) -> DataFrame:
    """Compute ``recency_days``, ``frequency`` and rounded ``monetary`` value for each customer.

    Recency is relative to the latest order date in the dataset. Lines with a null order id are not attributed to any
    customer, but the first of them can still determine that date.
    """
    orders = ORDER.roll_up(lines, F.sum("sales").alias("sales"))
    customer_totals = checkpoint(
        orders.groupBy(
            "customer_id", F.col("order_id").isNotNull().alias("identified")
        ).agg(
            F.max("order_date").alias("last_order"),
            F.count("*").alias("frequency"),
            round_money(F.sum("sales"), ROUNDING).alias("monetary"),
        )
    )
    as_of_date = F.lit(customer_totals.agg(F.max("last_order")).first()[0]).cast("date")
    recency = F.datediff(as_of_date, "last_order").alias("recency_days")
    return customer_totals.filter("identified").select(
        "customer_id", recency, "frequency", "monetary"
    )


def scores(lines: DataFrame, names: Sequence[str] = ("r", "f", "m")) -> DataFrame:
    """Return RFM values with the named scores as exact quintiles from 1 to 5 (best), breaking ties by customer id."""
    return with_tiles(
        customer_values(lines),
        "customer_id",
        {name: _rfm_measures()[name] for name in names},
        TILES,
    )


def approximate_scores(lines: DataFrame) -> DataFrame:
    """Like ``scores``, but with approximate quintile boundaries. Ties share a score, so bucket sizes may differ."""
    return with_approximate_tiles(customer_values(lines), _rfm_measures(), TILES)


def segments(scored_df: DataFrame) -> DataFrame:
    """Return customer count, average spend and average recency per ``r``/``f`` segment, largest first."""
    avg_spend = round_quotient(
        F.sum(F.col("monetary").cast("decimal(20,0)")), F.count("monetary"), 0, ROUNDING
    )
    segment_stats = scored_df.groupBy(_segment().alias("segment")).agg(
        F.count("*").alias("customers"),
        avg_spend.alias("avg_lifetime_sales"),
        round_quotient(F.sum("recency_days"), F.count("*"), 0, ROUNDING).alias(
            "avg_days_since_order"
        ),
    )
    return sort_and_number_rows(segment_stats, [F.desc("customers"), "segment"])


def winback_list(scored_df: DataFrame, customers: DataFrame) -> DataFrame:
    """Return at-risk customers (frequent buyers with no recent orders), ranked by descending monetary value."""
    at_risk_df = customers.join(
        scored_df.filter(_segment() == AT_RISK).drop(*_rfm_measures()), "customer_id"
    )
    return with_position(at_risk_df, [F.desc("monetary"), "customer_id"]).drop(
        "group_size"
    )
