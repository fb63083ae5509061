"""Helpers to deduplicate, union, reshape and reindex DataFrames."""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame of settings or coefficients, embedded in the query plan to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    struct_array = pa.array(list(rows), pa.struct(to_arrow_schema(struct_type)))
    return spark.createDataFrame(pa.Table.from_struct_array(struct_array), struct_type)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalize column names, for example `` Sub-Category`` to ``sub_category``."""
    stripped_names = (
        name.removeprefix("\N{BYTE ORDER MARK}").strip() for name in df.columns
    )
    return df.toDF(*(re.sub("[ -]", "_", name.lower()) for name in stripped_names))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def cross_join_summaries(*summary_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row summaries into one row."""
    union_df = union_by_name(*summary_dfs)
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))


def explode_variants(variants: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator that explodes each row into one row per variant, a mapping of column name to value."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in variant.items()))
        for variant in variants
    )
    return F.inline(F.array(*structs))


def first_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order. Null is treated as a regular key value.

    Spark keeps only each task's first row per key before the shuffle, so hot keys do not cause skew.
    Hashing the key avoids sort comparisons between IDs that share a long prefix.
    """
    row_number = F.row_number().over(
        Window.partitionBy(F.xxhash64(*key_cols), *key_cols).orderBy(*order_by)
    )
    return df.withColumn("_rank", row_number).where(F.col("_rank") == 1).drop("_rank")


def first_non_null(value: Column, order_by: Column) -> Column:
    """Return an aggregate that selects the non-null value with the lowest ``order_by``."""
    return F.min_by(value, F.when(value.isNotNull(), order_by))


def reindex_by_domain(
    totals_df: DataFrame, key_col: str, domain: Sequence[object]
) -> DataFrame:
    """Return one row per key in ``domain``, with its 1-based ``position``.

    Missing keys get null values, and keys outside the domain are dropped.
    """
    domain_df = totals_df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.lit(list(domain))).alias("position", key_col)
    )
    matched_df = F.broadcast(totals_df.where(F.col(key_col).isin(*domain)))
    return domain_df.withColumn("position", F.col("position") + 1).join(
        matched_df, key_col, "left"
    )
