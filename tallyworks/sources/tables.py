"""Parquet I/O for raw input tables, job outputs, and intermediate results that survive executor loss."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.sources.folders import (
    is_write_complete,
    require_safe_overwrite,
    get_scratch_root,
    short_lived_folder,
)
from tallyworks.sources.schemas import SCHEMAS

# Write option that enables the _SUCCESS marker checked by ``is_write_complete``, regardless of the cluster default.
MARK_SUCCESS_CONFIG_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def write_table(
    rows: DataFrame,
    folder: str,
    partition_by: list[str] | None = None,
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Write the rows to ``folder``, overwriting any existing table, and return a DataFrame that reads them back."""
    require_safe_overwrite(rows.sparkSession, folder)
    writer = rows.write.mode("overwrite").options(
        **{MARK_SUCCESS_CONFIG_KEY: "true", **(options or {})}
    )
    writer.parquet(folder, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def run_concurrently[Result](
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that one action's last tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write each table to ``<output_dir>/<name>`` and return DataFrames that read them back."""
    writes = [
        partial(write_table, df, f"{output_dir}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, writes), strict=True))


def write_bucketed(
    rows: DataFrame, table_name: str, folder: str, join_key: str, num_buckets: int
) -> DataFrame:
    """Write a catalog table bucketed on a join key. Joins between identically bucketed tables need no shuffle."""
    require_safe_overwrite(rows.sparkSession, folder)
    writer = (
        rows.repartition(num_buckets, join_key)
        .write.mode("overwrite")
        .format("parquet")
        .option("path", folder)
    )
    writer.bucketBy(num_buckets, join_key).sortBy(join_key).saveAsTable(table_name)
    return rows.sparkSession.table(table_name)


def count_table_rows(
    tables: Mapping[str, DataFrame], name_column: str = "table_name"
) -> DataFrame:
    """Return one row per table, with its name and ``row_count``."""
    counts = (
        df.select(F.lit(name).alias(name_column), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, counts)


def materialize_if_missing(
    spark: SparkSession, folder: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read a materialized table, building it first if it is missing or a previous write was incomplete."""
    return (
        spark.read.parquet(folder)
        if is_write_complete(spark, folder)
        else write_table(build(), folder)
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint the rows to shared scratch storage and truncate their lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage the rows as temporary Parquet on shared storage, for column pruning and accurate size estimates in joins."""
    with short_lived_folder(rows.sparkSession, "staged") as folder:
        yield write_table(rows, f"{folder}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows while several outputs are written from them."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
