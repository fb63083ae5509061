"""Streaming jobs that process the delay log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.plans.incidents.clean import (
    DELAY_COLUMNS,
    clean_delays,
    combine_extracts,
    aggregate_delays,
    with_cause,
)
from tallyworks.plans.incidents.reports import roll_up_totals
from tallyworks.sources.keyed_table import KeyedTable
from tallyworks.sources.tables import read_table
from tallyworks.streaming.runner import (
    AVAILABLE_NOW,
    StreamingTable,
    TriggerConfig,
    append_to_table,
    start,
    read_table_stream,
)

_LINE_MONTH_KEY = ["line_name", "month_start"]
_MONTHLY_DELAYS_SCHEMA = (
    "line_name string, month_start date, incidents bigint, total_min bigint"
)


def append_clean_delays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingTable:
    """Clean incoming incidents, enrich them with their causes, and append them to the ``delays`` table."""
    incidents_df = combine_extracts(
        read_table_stream(spark, data_dir, "delay_log", pace)
    )
    delays_df = clean_delays(incidents_df, ["log_id", *DELAY_COLUMNS])
    return append_to_table(
        with_cause(delays_df, read_table(spark, data_dir, "delay_codes")),
        output_dir,
        "delays",
        pace,
    )


def track_monthly_delays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingTable:
    """Maintain delay totals per line and month in the ``monthly_delays`` table.

    Batch ``n`` adds its totals to version ``n - 1``, so replays are idempotent and late incidents are never dropped.
    A streaming aggregation would checkpoint one state store per shuffle partition for only a few rows.
    """
    table = KeyedTable(
        spark, f"{output_dir}/monthly_delays", _LINE_MONTH_KEY, _MONTHLY_DELAYS_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = aggregate_delays(
            combine_extracts(batch_df), *_LINE_MONTH_KEY
        ).filter(F.col("month_start").isNotNull())
        table.replace(
            batch_id,
            roll_up_totals(
                totals_df.unionByName(table.read(batch_id - 1)), *_LINE_MONTH_KEY
            ),
        )

    writer = read_table_stream(
        spark, data_dir, "delay_log", pace
    ).writeStream.foreachBatch(process_batch)
    return StreamingTable(start(writer, output_dir, pace), table.read)
