"""Growth, profit, cohort and shipping reports over valid order lines.

The aggregation that rolls lines up to order or product level also selects the first row's attributes, so no report
needs a line-level join. Monetary amounts are summed exactly and rounded half away from zero.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.dates import ISO_MONTH, month_number, month_start
from tallyworks.functions.numbers import Rounding, round_money, round_quotient
from tallyworks.operators.ranking import sort_and_number_rows, top_k_per_group
from tallyworks.plans.retail.tables import CUSTOMER, ORDER

ROUNDING = Rounding.HALF_AWAY

_LABELS = ("category", "sub_category")


def _sums(*col_names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in col_names]


def _round_amount(amount_col: str) -> Column:
    return round_money(F.col(amount_col), ROUNDING)


def _percent(numerator: Column, denominator: Column) -> Column:
    return round_quotient(numerator * 100, denominator, 1, ROUNDING)


def _profitability_columns() -> list[Column]:
    return [
        _round_amount("sales").alias("revenue"),
        _round_amount("profit").alias("profit"),
        _percent(F.col("profit"), F.col("sales")).alias("margin_pct"),
    ]


def yearly_growth(lines: DataFrame) -> DataFrame:
    """Return revenue, profit and order count by order year, with year-over-year growth in rounded revenue."""
    orders = ORDER.roll_up(
        lines.filter(F.col("order_id").isNotNull()), *_sums("sales", "profit")
    )
    yearly_totals = orders.groupBy(F.year("order_date").alias("number")).agg(
        F.round(F.sum("sales"), 0).alias("revenue"),
        *_sums("profit"),
        F.count("*").alias("orders"),
    )
    with_previous = yearly_totals.withColumn(
        "previous", F.lag("revenue").over(Window.orderBy("number"))
    )
    return with_previous.select(
        F.lpad("number", 4, "0").alias("year"),
        F.col("revenue").cast("double"),
        _round_amount("profit").alias("profit"),
        "orders",
        _percent(F.col("revenue") - F.col("previous"), F.col("previous")).alias(
            "yoy_revenue_pct"
        ),
    )


def _customer_years(lines: DataFrame) -> DataFrame:
    """Return a row per customer for each active year and the year after it.

    ``now`` and ``before`` hold current-year and prior-year spend, and are null for a year without orders.
    """
    orders = ORDER.roll_up(lines.filter(F.col("order_id").isNotNull()), *_sums("sales"))
    yearly_spend = orders.groupBy(
        "customer_id", F.year("order_date").alias("number")
    ).agg(*_sums("sales"))
    spend_map = F.map_from_entries(
        F.collect_list(F.struct("number", F.zeroifnull("sales")))
    )
    histories = yearly_spend.groupBy("customer_id").agg(
        spend_map.alias("by_year"), F.min("number").alias("first")
    )
    years = F.map_keys("by_year")
    year = F.col("number")
    exploded_df = histories.withColumn(
        "number", F.explode(F.array_union(years, F.transform(years, lambda y: y + 1)))
    )
    spend_cols = {
        "now": F.try_element_at("by_year", year),
        "before": F.try_element_at("by_year", year - 1),
    }
    return exploded_df.withColumns(spend_cols)


def revenue_bridge(lines: DataFrame) -> DataFrame:
    """Break down the revenue change between calendar years. Amounts are not rounded, so the components reconcile.

    A customer is ``new`` in the year of their first order, ``won_back`` after one or more inactive years, and ``lost``
    in the first inactive year. Customers active in both years contribute to ``expansion`` or ``contraction``, and the
    change from orders without a customer is ``unattributed``. The final year is included even if it is incomplete.
    """
    current = F.zeroifnull("now")
    prior = F.zeroifnull("before")
    rules = {
        "unattributed": F.col("customer_id").isNull(),
        "new": F.col("number") == F.col("first"),
        "won_back": F.col("before").isNull(),
        "lost": F.col("now").isNull(),
        "expansion": current > prior,
        "contraction": current < prior,
    }
    change_type = F.coalesce(
        *(F.when(condition, name) for name, condition in rules.items())
    )
    deltas = (
        F.sum(F.when(change_type == name, current - prior).otherwise(0)).alias(name)
        for name in rules
    )
    agg_exprs = (
        F.sum(prior).alias("previous_revenue"),
        *deltas,
        F.sum(current).alias("revenue"),
    )
    totals = _customer_years(lines).groupBy("number").agg(*agg_exprs)
    bridge = totals.withColumn(
        "next", F.lead("number").over(Window.orderBy("number"))
    ).filter(F.col("next").isNotNull())
    amount_cols = (
        F.col(name).cast("double") for name in ("previous_revenue", *rules, "revenue")
    )
    return bridge.select(F.lpad("number", 4, "0").alias("year"), *amount_cols)


def _product_label_totals(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate lines with a non-null product id by product, category, sub-category and ``group_cols``.

    Selecting the first string value requires a sort. This hash aggregation leaves only a few rows per product to sort.
    """
    grouped = lines.filter(F.col("product_id").isNotNull()).groupBy(
        "product_id", *_LABELS, *group_cols
    )
    return grouped.agg(
        F.min("row_id").alias("row_id"),
        F.count("*").alias("line_items"),
        F.count_if(F.col("profit") < 0).alias("loss_lines"),
        F.sum("discount").alias("discount_sum"),
        F.count("discount").alias("discounts"),
        *_sums("sales", "profit"),
    )


def _product_totals(lines: DataFrame, *group_cols: str) -> DataFrame:
    first_values = (
        F.min_by(name, "row_id").alias(name) for name in (*_LABELS, "row_id")
    )
    sum_exprs = _sums(
        "line_items", "loss_lines", "discount_sum", "discounts", "sales", "profit"
    )
    return (
        _product_label_totals(lines, *group_cols)
        .groupBy("product_id", *group_cols)
        .agg(*first_values, *sum_exprs)
    )


def top_subcategories(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most profitable sub-categories, with margin and revenue rank across all sub-categories."""
    totals = (
        _product_totals(lines)
        .groupBy("category", "sub_category")
        .agg(*_sums("sales", "profit"))
    )
    revenue_rank = F.rank().over(Window.orderBy(F.desc("sales")))
    ranked_df = totals.select(
        "category",
        "sub_category",
        *_profitability_columns(),
        revenue_rank.alias("revenue_rank"),
    )
    return top_k_per_group(
        ranked_df, [], [F.desc("profit"), "category", "sub_category"], k
    )


def loss_makers(lines: DataFrame) -> DataFrame:
    """Return sub-categories with negative profit, largest loss first, with their unweighted average discount."""
    sum_exprs = _sums("profit", "discount_sum", "discounts", "line_items")
    totals = _product_totals(lines).groupBy("sub_category").agg(*sum_exprs)
    unprofitable_df = totals.filter(F.col("profit") < 0).select(
        "sub_category",
        _percent(F.col("discount_sum"), F.col("discounts")).alias("avg_discount_pct"),
        _round_amount("profit").alias("total_profit"),
        "line_items",
    )
    return sort_and_number_rows(unprofitable_df, ["total_profit", "sub_category"])


def discount_profile(lines: DataFrame) -> DataFrame:
    """Return revenue, profit and loss-making line count by sub-category and discount level."""
    product_totals = _product_totals(lines, "discount")
    # Each window partition holds one row per two-digit discount, regardless of the product's line count.
    labeled_df = product_totals.withColumn(
        "sub_category",
        F.min_by("sub_category", "row_id").over(Window.partitionBy("product_id")),
    )
    totals = labeled_df.groupBy("sub_category", "discount").agg(
        *_sums("line_items", "loss_lines", "sales", "profit")
    )
    return totals.select(
        "sub_category",
        "discount",
        "line_items",
        "loss_lines",
        *_profitability_columns(),
    )


def _customer_cohorts(lines: DataFrame) -> DataFrame:
    """Return each customer's first order month (``cohort``) and the month offsets of their orders (``ages``).

    The collected set holds distinct months rather than orders, so its size is bounded even for high-volume customers.
    """
    orders = ORDER.rows(lines).filter(F.col("customer_id").isNotNull())
    month = month_number(F.col("order_date"))
    activity = orders.groupBy("customer_id").agg(
        F.min(month).alias("first"), F.collect_set(month).alias("months")
    )
    month_offsets = F.transform(
        "months", lambda order_month: order_month - F.col("first")
    )
    return activity.select(
        month_start(F.col("first")).alias("cohort"), month_offsets.alias("ages")
    )


def cohort_retention(lines: DataFrame, months: int = 12) -> DataFrame:
    """Return the share of each yearly cohort that reorders 1 to ``months`` calendar months after their first order.

    Rates are not adjusted for the shorter observation window of recent cohorts.
    """
    is_retained = F.exists("ages", lambda offset: offset.between(1, months))
    yearly_counts = (
        _customer_cohorts(lines)
        .groupBy(F.year("cohort").alias("year"))
        .agg(
            F.count("*").alias("new_customers"),
            F.count_if(is_retained).alias("retained"),
        )
    )
    return yearly_counts.select(
        F.lpad("year", 4, "0").alias("cohort_year"),
        "new_customers",
        _percent(F.col("retained"), F.col("new_customers")).alias(
            f"retained_{months}m_pct"
        ),
    )


def cohort_matrix(lines: DataFrame) -> DataFrame:
    """Count active customers by monthly cohort and months since first order."""
    activity = _customer_cohorts(lines).select(
        "cohort", F.explode_outer("ages").alias("months_since")
    )
    active_counts = activity.groupBy("cohort", "months_since").agg(
        F.count("*").alias("active_customers")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return active_counts.select(
        F.date_format("cohort", ISO_MONTH).alias("cohort"),
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        (F.col("active_customers") / cohort_size).alias("active_share"),
    )


def shipping_lag(lines: DataFrame) -> DataFrame:
    """Return days from order to shipment by ship mode and region, averaged over orders rather than lines."""
    totals = (
        ORDER.rows(lines)
        .groupBy("ship_mode", "region")
        .agg(
            F.sum(F.datediff("ship_date", "order_date")).alias("days"),
            F.count("*").alias("orders"),
        )
    )
    avg_days = round_quotient(F.col("days"), F.col("orders"), 1, ROUNDING)
    return sort_and_number_rows(
        totals.select("ship_mode", "region", avg_days.alias("avg_ship_days"), "orders"),
        ["ship_mode", "region"],
    )


def top_customers(lines: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` customer names by revenue in each region. Customers with the same name are combined."""
    orders = ORDER.roll_up(lines.filter(F.col("order_id").isNotNull()), *_sums("sales"))
    spend = orders.groupBy("region", "customer_id").agg(*_sums("sales"))
    totals = (
        spend.join(CUSTOMER.rows(lines), "customer_id")
        .groupBy("region", "customer_name")
        .agg(*_sums("sales"))
    )
    top_df = top_k_per_group(totals, ["region"], [F.desc("sales"), "customer_name"], k)
    return top_df.select(
        "region", "customer_name", _round_amount("sales").alias("revenue"), "position"
    )
