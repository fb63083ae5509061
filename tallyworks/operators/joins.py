"""Null-safe joins and size-checked broadcasts."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 << 20


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``key`` using null-safe equality. Each join key column appears once in the result."""
    right_aliases = {name: f"_right_{name}" for name in key}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {name: F.coalesce(name, alias) for name, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def semi_join(df: DataFrame, members: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose join key has a null-safe match in ``members``."""
    return join_null_safe(df, members.select(*key), key, "left_semi")


def anti_join(df: DataFrame, members: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose join key has no null-safe match in ``members``."""
    return join_null_safe(df, members.select(*key), key, "left_anti")


def _collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect ``df`` if it is within the broadcast row and byte limits, otherwise return None.

    The size is checked before the data is sent to the driver, and ``df`` is evaluated only once.
    """
    packed = df.select(F.struct("*").alias("row"))
    row_bytes = F.octet_length(F.col("row").cast("string")) + 8 * len(df.columns)
    head = packed.withColumn("size", row_bytes).limit(MAX_BROADCAST_ROWS + 1)
    window = Window.partitionBy()
    within_limits = (F.count("*").over(window) <= MAX_BROADCAST_ROWS) & (
        F.sum("size").over(window) <= MAX_BROADCAST_BYTES
    )
    # If a limit is exceeded, each row becomes an empty list, as Arrow rejects a null struct with non-nullable fields.
    collected = (
        head.select(F.slice(F.array("row"), 1, within_limits.cast("int")).alias("rows"))
        .toArrow()["rows"]
        .combine_chunks()
    )
    return (
        pa.Table.from_struct_array(collected.flatten())
        if len(collected.flatten()) == len(collected)
        else None
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Return ``df`` with a broadcast hint if it is within the row and byte limits, otherwise unchanged.

    Spark cannot tell that an aggregate is small until it has already shuffled the large side of the join, so this
    evaluates the first rows eagerly. The byte limit applies to the total size, not to individual rows.
    """
    collected = _collect_if_small(df)
    return (
        df
        if collected is None
        else F.broadcast(df.sparkSession.createDataFrame(collected, df.schema))
    )


def broadcast_or_salted_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: Column, n_salts: int = 256
) -> DataFrame:
    """Inner join on a low-cardinality key, where a plain shuffle join would leave most of the cluster idle.

    A small lookup is broadcast. A large one is replicated per salt, and ``df`` is salted by hashing ``spread_by``.
    """
    broadcast_lookup = broadcast_if_small(lookup)
    if broadcast_lookup is not lookup:
        return df.join(broadcast_lookup, key)
    salted = df.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(n_salts)))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    return salted.join(replicated_lookup, [key, "_salt"]).drop("_salt")
