"""Incrementally update a customer table from a stream of order lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.joins import anti_join
from tallyworks.operators.rows import union_by_name
from tallyworks.plans.retail.tables import CUSTOMER, valid_lines
from tallyworks.sources.keyed_table import KeyedTable
from tallyworks.sources.sorted_files import by_hash
from tallyworks.sources.tables import run_concurrently, staged
from tallyworks.streaming.runner import (
    AVAILABLE_NOW,
    StreamingTable,
    TriggerConfig,
    start,
    read_table_stream,
)

_PURCHASE_KEY = ["customer_id", "order_id"]
_PURCHASES_SCHEMA = "customer_id string, order_id string"
_CUSTOMERS_SCHEMA = """
    customer_id string, customer_name string, segment string, first_order date, last_order date,
    orders bigint, total_sales decimal(28,4), row_id bigint
"""


def _build_activity_aggregates() -> list[Column]:
    """Build expressions that merge partial activity aggregates. ``row_id`` identifies the attributes' source line."""
    return [
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
        F.sum("orders").alias("orders"),
        F.coalesce(F.sum("total_sales"), F.lit(0))
        .cast("decimal(28,4)")
        .alias("total_sales"),
        F.min("row_id").alias("row_id"),
    ]


class CustomerActivity:
    """State tables for customers and their already counted orders. Batch ``n`` commits version ``n`` of both."""

    def __init__(self, spark: SparkSession, folder: str):
        self.customers = KeyedTable(
            spark,
            f"{folder}/customers",
            [CUSTOMER.key],
            _CUSTOMERS_SCHEMA,
            by_hash(CUSTOMER.key),
        )
        self.purchases = KeyedTable(
            spark,
            f"{folder}/purchases",
            _PURCHASE_KEY,
            _PURCHASES_SCHEMA,
            by_hash(*_PURCHASE_KEY),
        )

    def read(self) -> DataFrame:
        """Return each customer's first-seen attributes, first and last order dates, distinct orders and total sales."""
        return self.customers.read().drop("row_id")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the customers in a micro-batch. Only earlier versions are read, so replays are idempotent."""
        lines_df = valid_lines(batch_df).filter(F.col("customer_id").isNotNull())
        date_columns = dict.fromkeys(["first_order", "last_order"], F.col("order_date"))
        activity_df = lines_df.withColumns(
            {**date_columns, "orders": F.lit(0), "total_sales": F.col("sales")}
        )
        with (
            staged(
                activity_df.groupBy(CUSTOMER.key, *CUSTOMER.attributes).agg(
                    *_build_activity_aggregates()
                )
            ) as incoming_df,
            staged(lines_df.select(_PURCHASE_KEY).na.drop().distinct()) as purchases_df,
            # Look up the batch's purchases first, so the anti join sees only the matching stored rows.
            staged(
                anti_join(
                    purchases_df,
                    self.purchases.lookup(purchases_df, batch_id - 1),
                    _PURCHASE_KEY,
                )
            ) as new_purchases_df,
        ):
            writes = [
                lambda: self.purchases.commit(batch_id, new_purchases_df),
                lambda: self.customers.commit(
                    batch_id, self._updated(incoming_df, new_purchases_df, batch_id - 1)
                ),
            ]
            run_concurrently(batch_df.sparkSession, writes)

    def _updated(
        self, incoming_df: DataFrame, new_purchases_df: DataFrame, version: int
    ) -> DataFrame:
        """Merge a batch's activity and new orders with the stored rows of the affected customers."""
        order_counts_df = new_purchases_df.select(
            CUSTOMER.key, F.lit(1).alias("orders")
        )
        combined_df = union_by_name(
            incoming_df, order_counts_df, self.customers.lookup(incoming_df, version)
        )
        first_seen_attributes = (
            F.min_by(name, "row_id").alias(name) for name in CUSTOMER.attributes
        )
        return combined_df.groupBy(CUSTOMER.key).agg(
            *first_seen_attributes, *_build_activity_aggregates()
        )


def track_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingTable:
    """Start a stream that maintains each customer's recency, frequency and monetary (RFM) inputs."""
    activity = CustomerActivity(spark, output_dir)
    writer = read_table_stream(
        spark, data_dir, "order_lines", pace
    ).writeStream.foreachBatch(activity.apply)
    return StreamingTable(start(writer, output_dir, pace), activity.read)
