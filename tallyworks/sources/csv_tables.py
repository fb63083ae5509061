"""Read and write CSV tables with headers, in the RFC 4180 dialect used by spreadsheets and dashboards."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.functions.labels import map_values
from tallyworks.sources.folders import require_safe_overwrite
from tallyworks.sources.tables import count_table_rows, run_concurrently

# By default Spark escapes with backslashes and trims values, which alters strings on a round trip.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Enough decimal places to represent the smallest double.
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 339


def read_csv(
    spark: SparkSession,
    location: str,
    schema: StructType | str | None = None,
    single_line: bool = False,
    **options,
) -> DataFrame:
    """Read CSV files, matching columns to the schema by position. Empty fields become null.

    Without a schema, all columns are strings and the read fails if headers differ between files.
    By default quoted fields may contain line breaks, so files are not splittable and each is read by one task.
    Set ``single_line`` if there are no multiline fields, so that large files can be read in parallel.
    """
    read_options = {
        **_CSV_OPTIONS,
        "multiLine": not single_line,
        "enforceSchema": schema is not None,
        **options,
    }
    return spark.read.options(**read_options).csv(location, schema=schema)


def format_float_columns(rows: DataFrame) -> DataFrame:
    """Format floating-point columns as full-precision strings without scientific notation (0.0004, not 4.0E-4)."""

    def to_plain_string(value: Column) -> Column:
        text = value.cast("string")
        formatted = F.call_function(
            "format_number", text.cast("double"), F.lit(_PLAIN_DECIMAL_FORMAT)
        )
        return F.when(text.contains("E"), formatted).otherwise(text)

    positional_df = rows.toDF(*(f"c{index}" for index in range(len(rows.columns))))
    columns = (
        to_plain_string(F.col(name)) if dtype in ("float", "double") else name
        for name, dtype in positional_df.dtypes
    )
    return positional_df.select(*columns).toDF(*rows.columns)


def write_csv(rows: DataFrame, folder: str, header: bool = True) -> DataFrame:
    """Write one CSV file per task, overwriting any previous export, and return a DataFrame that reads the output.

    Nulls and empty strings are both written as empty fields, so both are read back as null. With ``header=False``,
    the part files can be concatenated.
    """
    require_safe_overwrite(rows.sparkSession, folder)
    format_float_columns(rows).write.mode("overwrite").options(**_CSV_OPTIONS).csv(
        folder, header=header, emptyValue=""
    )
    return read_csv(rows.sparkSession, folder, rows.schema, header=header)


def export_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Export each table to ``<output_dir>/<name>`` and return DataFrames that read the exports, keyed by name."""
    write_tasks = [
        partial(write_csv, df, f"{output_dir}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_tasks), strict=True))


def describe_exports(
    spark: SparkSession, output_dir: str, table_names: list[str], label_col: str
) -> DataFrame:
    """Return one row per export with the ``row_count`` and comma-separated ``header`` read from its files."""
    read_tasks = [
        partial(read_csv, spark, f"{output_dir}/{name}") for name in table_names
    ]
    exports = dict(zip(table_names, run_concurrently(spark, read_tasks), strict=True))
    headers = {name: ",".join(df.columns) for name, df in exports.items()}
    return count_table_rows(exports, label_col).withColumn(
        "header", map_values(F.col(label_col), headers)
    )
