"""Pack each time series into one row so that downstream per-series steps need no sort or shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.dates import month_start
from tallyworks.plans.forecast.panel import SERIES_KEY, TARGETS, explode_targets


def pack_series(
    smoothed: DataFrame, fields: Sequence[str], intermittent_share: float
) -> DataFrame:
    """Pack smoothed district months into one row per series, with ``fields`` as arrays from month number ``start``.

    ``months`` counts reported months, and ``zero_months`` counts those with no completions. A series is flagged
    ``intermittent`` when their ratio, ``zero_share``, is at least ``intermittent_share``.
    Each district has one input row per month, so array size is bounded by the number of calendar months.
    """
    columns = [f"{target}_{field}" for target in TARGETS for field in fields]
    districts = smoothed.groupBy("district").agg(
        F.expr("min(month) AS start"),
        F.expr(
            f"sort_array(collect_list(struct({', '.join(['month', *columns])}))) AS history"
        ),
        F.expr("count_if(NOT inserted) AS months"),
        *(
            F.expr(
                f"count_if(NOT inserted AND {target}_reported = 0) AS {target}_zero_months"
            )
            for target in TARGETS
        ),
    )
    arrays = districts.selectExpr("*", *(f"history.{name}" for name in columns))
    return arrays.select(
        "district", "start", "months", explode_targets("zero_months", *fields)
    ).selectExpr(
        *SERIES_KEY,
        "months",
        "zero_months",
        "zero_months / months AS zero_share",
        f"zero_months / months >= {intermittent_share}D AS intermittent",
        "start",
        *fields,
    )


def explode_months(series: DataFrame, month_range: range | None = None) -> DataFrame:
    """Explode each series into one row per month of its history, optionally limited to ``month_range``.

    Adds the ``month`` number, its ``period``, its array index ``at``, and its ``y`` value as ``actual``.
    """
    last_month_sql = "start + size(y) - 1"
    if month_range is None:
        months = series.selectExpr(
            "*", f"explode(sequence(start, {last_month_sql})) AS month"
        )
    else:
        exploded = series.selectExpr(
            "*", f"explode(sequence({month_range[0]}, {month_range[-1]})) AS month"
        )
        months = exploded.filter(f"month BETWEEN start AND {last_month_sql}")
    period = month_start(F.col("month")).alias("period")
    return months.select(
        "*", F.expr("month - start AS at"), period, F.expr("y[month - start] AS actual")
    )
