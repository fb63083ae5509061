"""What-if analysis of order item revenue and profit under an alternative discount policy."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISCOUNT_CAP = 0.15


def discount_cap(
    items: DataFrame, products: DataFrame, cap: float = DISCOUNT_CAP
) -> DataFrame:
    """Return actual and simulated revenue and profit per sub-category, with discounts limited to ``cap``.

    Quantities and costs are held constant, so revenue and profit both rise by the price increase. This is an upper
    bound, since some customers would not have paid the higher price. Returns are repriced like sales. Fully discounted
    lines and lines with null sales or profit are unchanged, and lines with no matching product are excluded.

    Lines are pre-aggregated by product and discount before the join, and each total is repriced once in exact decimals.
    """
    if not 0 <= cap < 1:
        raise ValueError(
            f"The cap is a fraction of the list price, from 0 to below 1, and not {cap}."
        )
    cap_lit = F.lit(Decimal(str(cap)))
    discount = F.col("discount")
    is_repriced = (
        (discount > cap_lit)
        & (discount < 1)
        & F.col("sales").isNotNull()
        & F.col("profit").isNotNull()
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("line_items", "sales", "profit")]

    lines = items.withColumns(
        {"discount": F.when(is_repriced, discount), "line_items": F.lit(1)}
    )
    product_totals = lines.groupBy("product_id", "discount").agg(*sum_exprs)
    joined_df = product_totals.join(
        products.select("product_id", "sub_category"), "product_id"
    )
    gain = F.col("sales").cast("decimal(22,4)") * (discount - cap_lit) / (1 - discount)
    totals = (
        joined_df.groupBy("sub_category", "discount")
        .agg(*sum_exprs)
        .groupBy("sub_category")
        .agg(
            *sum_exprs,
            F.sum(F.nvl2(discount, "line_items", F.lit(0))).alias("repriced_lines"),
            F.sum(gain).alias("gain"),
        )
    )
    revenue, profit, total_gain = (
        F.col(name).cast("double") for name in ("sales", "profit", "gain")
    )
    return totals.select(
        "sub_category",
        "line_items",
        "repriced_lines",
        revenue.alias("revenue"),
        profit.alias("profit"),
        (revenue + F.zeroifnull(total_gain)).alias("capped_revenue"),
        (profit + F.zeroifnull(total_gain)).alias("capped_profit"),
        F.coalesce((profit < 0) & (profit + total_gain >= 0), F.lit(False)).alias(
            "stops_losing"
        ),
    )
