"""Exact row numbers, running totals and ntiles that scale to large tables.

A window function processes each group in a single task. These operators range-partition and sort the rows instead,
regardless of group size, and derive each partition's offset from a summary with one row per partition and group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.joins import broadcast_if_small, join_null_safe
from tallyworks.operators.rows import explode_variants
from tallyworks.sources.tables import checkpoint

Order = Sequence[Column | str]


def _range_partition_and_sort(
    df: DataFrame, order_by: Order, by: Sequence[str]
) -> DataFrame:
    """Range-partition and sort, adding the partition ID ``_range`` and a ``_slot`` that is consecutive within it.

    Range boundaries are sampled, so the checkpoint is needed to keep the summary consistent with the rows.
    """
    partitioned_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    return checkpoint(
        partitioned_df.withColumns(
            {"_range": F.spark_partition_id(), "_slot": F.monotonically_increasing_id()}
        )
    )


def with_position(df: DataFrame, order_by: Order, by: Sequence[str] = ()) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``. Ties get distinct positions."""
    partitioned_df = _range_partition_and_sort(df, order_by, by)
    group_window = Window.partitionBy(*by)
    summary_df = partitioned_df.groupBy(*by, "_range").agg(
        F.count("*").alias("_rows"), F.max("_slot").alias("_last")
    )
    offsets_df = summary_df.select(
        *by,
        "_range",
        (F.sum("_rows").over(group_window.orderBy("_range")) - F.col("_last")).alias(
            "_offset"
        ),
        F.sum("_rows").over(group_window).alias("group_size"),
    )
    joined_df = join_null_safe(
        partitioned_df, broadcast_if_small(offsets_df), [*by, "_range"]
    )
    return joined_df.select(
        *df.columns, (F.col("_slot") + F.col("_offset")).alias("position"), "group_size"
    )


def with_running_total(
    df: DataFrame, amount_col: str, order_by: Order, by: Sequence[str] = ()
) -> DataFrame:
    """Add the ``running_total`` of a non-null column within each group, up to and including the current row."""
    partitioned_df = _range_partition_and_sort(df, order_by, by)
    summary_df = partitioned_df.groupBy(*by, "_range").agg(
        F.sum(amount_col).alias("_amount")
    )
    preceding_total = F.sum("_amount").over(
        Window.partitionBy(*by).orderBy("_range")
    ) - F.col("_amount")
    offsets_df = broadcast_if_small(
        summary_df.select(*by, "_range", preceding_total.alias("_offset"))
    )
    running_window = (
        Window.partitionBy(*by, "_range")
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined_df = join_null_safe(partitioned_df, offsets_df, [*by, "_range"])
    return joined_df.select(
        *df.columns,
        (F.col("_offset") + F.sum(amount_col).over(running_window)).alias(
            "running_total"
        ),
    )


def _is_tile_start(num_tiles: int) -> Column:
    """Check whether a ranked row starts any tile but the first.

    The first ``group_size % num_tiles`` tiles have one extra row.
    """
    tile_offsets = (
        f"{n} * (group_size div {num_tiles}) + least({n}, group_size % {num_tiles})"
        for n in range(1, num_tiles)
    )
    return (F.col("position") - 1).isin([F.expr(offset) for offset in tile_offsets])


def with_tiles(
    df: DataFrame, key_col: str, measures: Mapping[str, Column], num_tiles: int
) -> DataFrame:
    """Add the SQL ``ntile`` of each numeric measure, in ascending order of the measure and then the unique key.

    A single sort of all measures finds the tile boundaries, and each row is scored by comparing it with them.
    The input is scanned more than once, so pass a materialized or checkpointed DataFrame.
    """
    values = {name: measure.cast("double") for name, measure in measures.items()}
    unpivoted_df = df.select(
        key_col,
        explode_variants(
            {"_measure": name, "_value": value} for name, value in values.items()
        ),
    )
    boundaries_df = with_position(
        unpivoted_df, ["_value", key_col], by=["_measure"]
    ).filter(_is_tile_start(num_tiles))
    scores = dict.fromkeys(measures, F.lit(1))
    for name, value, boundary_key in boundaries_df.select(
        "_measure", "_value", key_col
    ).collect():
        bound = F.struct(
            F.lit(value).cast("double"),
            F.lit(boundary_key).cast(df.schema[key_col].dataType),
        )
        scores[name] += (F.struct(values[name], F.col(key_col)) >= bound).cast("int")
    return df.withColumns(scores)


def with_approximate_tiles(
    df: DataFrame,
    measures: Mapping[str, Column],
    num_tiles: int,
    accuracy: int = 10_000,
) -> DataFrame:
    """Add a score per measure: 1 plus the number of approximate quantile bounds below its value. Nulls score 1.

    Equal values get equal scores and no sort is needed. A bound's relative rank error is at most 1 / ``accuracy``.
    """
    probabilities = [tile / num_tiles for tile in range(1, num_tiles)]
    quantile_aggs = [
        F.percentile_approx(measure, probabilities, accuracy).alias(name)
        for name, measure in measures.items()
    ]
    bounds = df.agg(*quantile_aggs).first()
    scores = {
        name: sum(
            (F.when(measure > bound, 1).otherwise(0) for bound in bounds[name] or []),
            F.lit(1),
        )
        for name, measure in measures.items()
    }
    return df.withColumns(scores)


def sort_and_number_rows(
    report_df: DataFrame, order_by: Order, by: Sequence[str] = ()
) -> DataFrame:
    """Sort a small report with one row per label, such as a line or region, and add the row number as ``position``.

    Use ``with_position`` for tables that grow with the data.
    """
    return report_df.withColumn(
        "position", F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``position``. Each task emits only its local top ``k``."""
    return sort_and_number_rows(df.orderBy(*order_by).limit(k), order_by)


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with their ``position``. Spark also applies the limit before the shuffle."""
    return sort_and_number_rows(df, order_by, by).filter(F.col("position") <= k)


def concat_ordered(value: Column, position: Column, separator: str) -> Column:
    """Aggregate the values of a top-k group into a delimited string, ordered by position."""
    sorted_structs = F.sort_array(
        F.collect_list(F.struct(position, value.alias("value")))
    )
    return F.array_join(sorted_structs["value"], separator)
