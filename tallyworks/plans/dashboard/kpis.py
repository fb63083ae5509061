"""Sales KPIs over the denormalized order file, using the values recorded on each order line.

Sums are exact, and are rounded half to even to whole units before any ratio or total is derived from them.
This keeps the displayed dashboard figures consistent with each other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.dates import ISO_MONTH, US_DATE, as_date, is_date
from tallyworks.functions.numbers import Rounding, round_money, safe_ratio
from tallyworks.operators.ranking import sort_and_number_rows
from tallyworks.operators.rows import explode_variants

DIMENSIONS = ("category", "segment", "region")

# 2 ** 14 HyperLogLog registers keep the standard error of a distinct count below 1%.
SKETCH_LG_K = 14


def to_display_amount(amount: Column) -> Column:
    """Round an exact sum for display, replacing null with 0."""
    return F.coalesce(round_money(amount, Rounding.HALF_EVEN), F.lit(0.0))


def _sales_and_profit_aggregates() -> list[Column]:
    return [to_display_amount(F.sum(name)).alias(name) for name in ("sales", "profit")]


def _margin() -> Column:
    return safe_ratio(F.col("profit"), F.col("sales"))


def dated_sales(order_lines: DataFrame) -> DataFrame:
    """Keep order lines with a valid order date and add ``month_start``, the first day of the order month."""
    order_date = F.col("order_date")
    return order_lines.filter(is_date(order_date, US_DATE)).withColumn(
        "month_start", F.trunc(as_date(order_date, US_DATE), "month")
    )


def aggregate_by_labels(sales: DataFrame) -> DataFrame:
    """Pre-aggregate exact sums per label combination, as a smaller input for ``breakdowns`` and ``products``."""
    sums = (F.sum(name).alias(name) for name in ("sales", "profit", "quantity"))
    return sales.groupBy(*DIMENSIONS, "sub_category").agg(*sums)


def monthly_kpis(sales: DataFrame) -> DataFrame:
    """Compute sales, profit and distinct order count for each month with order lines."""
    monthly = sales.groupBy("month_start").agg(
        *_sales_and_profit_aggregates(), F.count_distinct("order_id").alias("orders")
    )
    return monthly.select(
        F.date_format("month_start", ISO_MONTH).alias("month"),
        "sales",
        "profit",
        "orders",
    )


def breakdowns(sales: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Compute sales, profit and margin for each non-null ``label`` of each ``dimension`` in one pass."""
    unpivoted = sales.select(
        "sales",
        "profit",
        explode_variants({"dimension": d, "label": F.col(d)} for d in dimensions),
    )
    totals = (
        unpivoted.filter(F.col("label").isNotNull())
        .groupBy("dimension", "label")
        .agg(*_sales_and_profit_aggregates())
    )
    return totals.withColumn("margin", _margin())


def products(sales: DataFrame) -> DataFrame:
    """Rank all sub-categories by descending sales, with profit, quantity and margin."""
    group_cols = ["category", "sub_category"]
    quantity = F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity")
    totals = (
        sales.na.drop(subset=group_cols)
        .groupBy(group_cols)
        .agg(*_sales_and_profit_aggregates(), quantity)
    )
    return sort_and_number_rows(
        totals.withColumn("margin", _margin()), [F.desc("sales"), *group_cols]
    )


def cards(monthly: DataFrame) -> DataFrame:
    """Compute the six KPI cards from the monthly table."""
    revenue, profit, orders = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("sales", "profit", "orders")
    )
    return monthly.agg(
        revenue.alias("total_revenue"),
        profit.alias("total_profit"),
        safe_ratio(profit, revenue).alias("profit_margin"),
        orders.alias("total_orders"),
        safe_ratio(revenue, orders).alias("avg_order_value"),
        F.coalesce(F.max("sales"), F.lit(0)).alias("best_month_revenue"),
    )


def approximate_distinct_counts(sales: DataFrame) -> DataFrame:
    """Count order lines and estimate distinct orders and customers per month, per year and overall.

    HyperLogLog sketches are built once per month and merged for the yearly and overall counts, so no ID is shuffled.
    """
    id_cols = {"orders": F.col("order_id"), "customers": F.col("customer_id")}
    # Hash the IDs first because the sketch ignores empty strings.
    sketches = (
        F.hll_sketch_agg(
            F.when(id_col.isNotNull(), F.xxhash64(id_col)), SKETCH_LG_K
        ).alias(name)
        for name, id_col in id_cols.items()
    )
    monthly = sales.groupBy("month_start").agg(
        F.count("*").alias("line_count"), *sketches
    )
    periods = {
        "month": F.date_format("month_start", ISO_MONTH),
        "year": F.date_format("month_start", "yyyy"),
        "all": "all",
    }
    return (
        monthly.select(
            "*",
            explode_variants(
                {"grain": grain, "period": period} for grain, period in periods.items()
            ),
        )
        .groupBy("grain", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in id_cols
            ),
        )
    )
