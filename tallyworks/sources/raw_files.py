"""Load unparsed files as ``(file_name, content)`` rows for the extract parsers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_raw_files(spark: SparkSession, source: str) -> DataFrame:
    """Read binary file contents from a file path, a directory (recursively) or a glob pattern."""
    files_df = spark.read.format("binaryFile").load(source, recursiveFileLookup=True)
    return files_df.select(F.col("path").alias("file_name"), "content")


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition ahead of expensive parsing if there are too few partitions to use all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
