"""Top-down reconciliation of district and dwelling type forecasts to the independently forecast overall total."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.labels import case_label
from tallyworks.operators.metrics import wape
from tallyworks.plans.forecast.panel import TOTAL_DISTRICT

WHOLE_TARGET = "Total"
PART_TARGETS = ("Multi", "Single")


def _hierarchy_level() -> Column:
    """Label a series' hierarchy level. ``part`` is the bottom level: one dwelling type in one district."""
    is_all_districts = F.col("district") == TOTAL_DISTRICT
    is_all_types = F.col("target") == WHOLE_TARGET
    return case_label(
        {
            "headline": is_all_districts & is_all_types,
            "type": is_all_districts,
            "district": is_all_types,
        },
        "part",
    )


def reconcile(forecasts: DataFrame) -> DataFrame:
    """Add ``reconciled_forecast``. The input should be materialized, with one ``forecast`` per series and ``period``.

    Each month's bottom-level forecasts are scaled by a common factor to match the overall total (``headline``), then
    summed to produce the higher levels. This preserves proportions and non-negativity. Bottom-level forecasts are
    unchanged if the total is missing or they are all 0. The monthly sums are broadcast, as their row count is bounded
    by the horizon.
    """
    level = _hierarchy_level()
    forecast = F.col("forecast")
    bottom_forecast = F.when(level == "part", forecast).otherwise(0.0)
    monthly_totals = forecasts.groupBy("period").agg(
        F.max(F.when(level == "headline", forecast)).alias("_headline"),
        F.sum(bottom_forecast).alias("_parts"),
        *(
            F.sum(
                F.when(F.col("target") == target, bottom_forecast).otherwise(0.0)
            ).alias(f"_{target}")
            for target in PART_TARGETS
        ),
    )
    bottom_up_sum = (
        F.when(level == "part", forecast)
        .when(
            level == "district",
            F.sum(bottom_forecast).over(Window.partitionBy("district", "period")),
        )
        .when(
            level == "type",
            F.coalesce(
                *(F.when(F.col("target") == t, F.col(f"_{t}")) for t in PART_TARGETS)
            ),
        )
        .otherwise(F.col("_parts"))
    )
    joined = forecasts.join(F.broadcast(monthly_totals), "period").withColumn(
        "_covered", bottom_up_sum
    )
    scaled = F.try_divide("_covered", "_parts") * F.col("_headline")
    return joined.select(
        *forecasts.columns, F.coalesce(scaled, "_covered").alias("reconciled_forecast")
    )


def accuracy_by_level(backtest: DataFrame) -> DataFrame:
    """Compute WAPE per hierarchy ``level`` for a single-origin backtest, before and after reconciliation.

    Reconciling to the overall total can improve accuracy at some levels and reduce it at others.
    """
    by_level = reconcile(backtest).groupBy(_hierarchy_level().alias("level"))
    return by_level.agg(
        F.count("*").alias("forecasts"),
        wape("actual", "forecast").alias("base_wape"),
        wape("actual", "reconciled_forecast").alias("reconciled_wape"),
    )
