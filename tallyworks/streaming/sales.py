"""Incrementally update monthly sales KPIs from a feed of new, corrected and redelivered order lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import ISO_MONTH, US_DATE, parse_date
from tallyworks.operators.rows import union_by_name
from tallyworks.plans.dashboard.kpis import to_display_amount
from tallyworks.plans.retail.store import (
    REVISION_COLUMNS,
    drop_stale_messages,
    line_table,
    get_latest_messages,
    with_initial_revision,
)
from tallyworks.sources.keyed_table import KeyedTable
from tallyworks.sources.sorted_files import build_monthly_layout
from tallyworks.sources.tables import read_table, run_concurrently, staged
from tallyworks.streaming.runner import (
    AVAILABLE_NOW,
    StreamingTable,
    TriggerConfig,
    start,
    read_table_stream,
)

_ORDER_MONTH_KEY = ["month_start", "order_id"]
_AMOUNT_COLUMNS = ("sales", "profit")


def _compute_kpi_contributions(lines_df: DataFrame) -> DataFrame:
    """Return each line's KPI contribution. An invalid date gives a null month, but the revision is still tracked."""
    month = F.trunc(parse_date(F.col("order_date"), US_DATE), "month").alias(
        "month_start"
    )
    return lines_df.select(
        "row_id", *REVISION_COLUMNS, month, "order_id", *_AMOUNT_COLUMNS
    )


def _to_signed_deltas(contributions_df: DataFrame, sign: int) -> DataFrame:
    amounts = (
        F.col(name) if sign > 0 else (-F.col(name)).alias(name)
        for name in _AMOUNT_COLUMNS
    )
    return contributions_df.select(
        *_ORDER_MONTH_KEY, *amounts, F.lit(sign).alias("lines")
    )


def _build_sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in (*_AMOUNT_COLUMNS, "lines")]


def _compute_monthly_totals(
    order_deltas_df: DataFrame, *previous_totals: DataFrame
) -> DataFrame:
    """Compute exact monthly totals from each order's monthly deltas and previous line count, ``lines_before``.

    An order counts toward a month as long as it has at least one line in that month.
    """
    lines_before = F.col("lines_before")
    order_count_delta = (lines_before + F.col("lines") > 0).cast("long") - (
        lines_before > 0
    ).cast("long")
    orders_df = order_deltas_df.withColumn(
        "orders", F.when(F.col("order_id").isNotNull(), order_count_delta)
    )
    return (
        union_by_name(orders_df, *previous_totals)
        .groupBy("month_start")
        .agg(*_build_sum_aggregates(), F.sum("orders").alias("orders"))
    )


class MonthlySales:
    """State tables for the latest revision of each line, line counts per order and month, and exact monthly totals.

    Batch ``n`` commits version ``n + 1`` of all three, unless it contains no changes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.lines = line_table(spark, f"{folder}/lines")
        self.orders = KeyedTable(
            spark,
            f"{folder}/orders",
            _ORDER_MONTH_KEY,
            layout=build_monthly_layout(*_ORDER_MONTH_KEY),
        )
        self.months = KeyedTable(spark, f"{folder}/months", ["month_start"])

    def read(self) -> DataFrame:
        """Return each month's rounded sales and profit, and its distinct order count."""
        months_df = self.months.read().filter(
            F.col("month_start").isNotNull() & (F.col("lines") > 0)
        )
        return months_df.select(
            F.date_format("month_start", ISO_MONTH).alias("month"),
            *(to_display_amount(F.col(name)).alias(name) for name in _AMOUNT_COLUMNS),
            F.coalesce("orders", F.lit(0)).alias("orders"),
        )

    def seed(self, base_lines_df: DataFrame) -> None:
        """Initialize the state tables from the base order lines, unless they are already initialized."""
        if self.months.version() is None:
            self.lines.replace(
                0, _compute_kpi_contributions(with_initial_revision(base_lines_df))
            )
            with staged(
                _to_signed_deltas(self.lines.read(), +1)
                .groupBy(_ORDER_MONTH_KEY)
                .agg(*_build_sum_aggregates())
            ) as orders_df:
                self.orders.replace(0, orders_df.drop(*_AMOUNT_COLUMNS))
                self.months.replace(
                    0,
                    _compute_monthly_totals(
                        orders_df.withColumn("lines_before", F.lit(0))
                    ),
                )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the lines and totals. Only earlier versions are read, so replays are idempotent."""
        with (
            staged(
                get_latest_messages(_compute_kpi_contributions(batch_df))
            ) as latest_df,
            staged(drop_stale_messages(self.lines, latest_df, batch_id)) as upserts_df,
        ):
            if not upserts_df.isEmpty():
                self._store(upserts_df, batch_id + 1)

    def _store(self, upserts_df: DataFrame, version: int) -> None:
        """Retract the changed lines' previous contributions, add the new ones and commit. No other lines are read."""
        previous_df = upserts_df.filter(F.col("previous").isNotNull()).select(
            "previous.*"
        )
        line_deltas_df = _to_signed_deltas(upserts_df, +1).union(
            _to_signed_deltas(previous_df, -1)
        )
        line_counts_df = self.orders.lookup(
            line_deltas_df, version - 1
        ).withColumnRenamed("lines", "lines_before")
        lines_before = F.zeroifnull(F.sum("lines_before")).alias("lines_before")
        with staged(
            union_by_name(line_deltas_df, line_counts_df)
            .groupBy(_ORDER_MONTH_KEY)
            .agg(*_build_sum_aggregates(), lines_before)
        ) as order_deltas_df:
            writes = [
                lambda: self.lines.commit(version, upserts_df),
                lambda: self.orders.commit(
                    version,
                    order_deltas_df.withColumn("lines", F.expr("lines_before + lines")),
                ),
                lambda: self.months.replace(
                    version,
                    _compute_monthly_totals(
                        order_deltas_df, self.months.read(version - 1)
                    ),
                ),
            ]
            run_concurrently(upserts_df.sparkSession, writes)


def track_monthly_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingTable:
    """Seed the monthly KPIs from ``order_lines``, then update them incrementally from the order feed."""
    sales = MonthlySales(spark, output_dir)
    sales.seed(read_table(spark, data_dir, "order_lines"))
    writer = read_table_stream(
        spark, data_dir, "order_feed", pace
    ).writeStream.foreachBatch(sales.apply)
    return StreamingTable(start(writer, output_dir, pace), sales.read)
