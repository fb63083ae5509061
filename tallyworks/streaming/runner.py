"""Helpers for reading raw tables as streams and starting checkpointed streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyworks.sources.folders import escape_glob
from tallyworks.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    Without an ``interval``, such as ``"5 minutes"``, the query processes all available files and then stops.
    Each micro-batch reads at most ``files_per_batch`` files.
    """

    interval: str | None = None
    files_per_batch: int = 10_000


AVAILABLE_NOW = TriggerConfig()

# By default, Spark silently skips files modified more than a week before the newest file it has seen.
_MAX_FILE_AGE = "3650000d"


@dataclass(frozen=True)
class StreamingTable:
    """A running streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def final(self) -> DataFrame:
        """Wait for the query to terminate, then read the output table."""
        self.query.awaitTermination()
        return self.read()


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, trigger: TriggerConfig
) -> DataFrame:
    """Read a raw table as a file stream with its declared schema, regardless of file age."""
    # The file source requires a directory or a glob. A glob matches both single-file and directory tables.
    pattern = f"{escape_glob(data_dir)}/{{{name}.parquet}}"
    reader = spark.readStream.options(
        maxFilesPerTrigger=trigger.files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.schema(SCHEMAS[name]).parquet(pattern)


def start(
    writer: DataStreamWriter, output_dir: str, trigger: TriggerConfig
) -> StreamingQuery:
    """Start or resume a streaming query that checkpoints to ``<output_dir>/checkpoint``."""
    configured_writer = (
        writer.trigger(processingTime=trigger.interval)
        if trigger.interval
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    ).start()


def append_to_table(
    stream_df: DataFrame, output_dir: str, table_name: str, trigger: TriggerConfig
) -> StreamingTable:
    """Append a stream to a Parquet table. The file sink's metadata log hides uncommitted files from readers."""
    table_path = f"{output_dir}/{table_name}"
    query = start(
        stream_df.writeStream.format("parquet").option("path", table_path),
        output_dir,
        trigger,
    )
    return StreamingTable(
        query,
        lambda: stream_df.sparkSession.read.schema(stream_df.schema).parquet(
            table_path
        ),
    )
