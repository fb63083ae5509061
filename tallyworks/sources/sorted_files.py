"""Parquet sorted by key, so that a join with a batch of keys reads little more than one page per key.

A ``SortLayout`` maps a row's key to a numeric sort position. Files are sorted by position and written with small pages.
A batch's positions are pushed down to the scan as a filter, and Parquet min/max statistics prune the other files, row
groups and pages. There is no index to maintain. The filter can only yield false positives, so the join stays exact.
"""

from bisect import bisect
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, batched, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import month_number
from tallyworks.sources.folders import list_names, get_size_bytes
from tallyworks.sources.tables import write_table

POSITION_COLUMN = "_position"
PARTITION_COLUMN = "_partition"

# A page is the smallest unit that a key lookup can read.
PAGE_ROWS = 256

# Point lookups need at least this many table bytes per key. Any denser, and they would hit nearly every page.
BYTES_PER_SOUGHT_KEY = 8 << 10
MAX_SOUGHT_KEYS = 1 << 17

# Planning the filter costs the driver a millisecond per key and cannot be distributed. For a long key list to pay off,
# the table needs as many bytes per key as a small cluster scans in that time.
_MIN_LOOKUP_KEY_LIMIT = 1 << 13
_BYTES_PER_PLANNED_KEY = 1 << 20

_OFFSET_BITS = 40
_BLOCK_BITS = 18
_RANGES_PER_SCAN = 4096
# An IN list of up to ten values is pushed down as separate comparisons. Longer lists prune pages only by min and max.
_RANGES_PER_LEAF = 10

Range = tuple[int, int]


@dataclass(frozen=True)
class SortLayout:
    """A row's low-cardinality ``partition`` and its offset within it, ``place``. ``name`` is stored as column metadata.

    A layout with a known key distribution sets ``block_bits``, which maps a task count to the number of low position
    bits in a block written by one task. This avoids range-partition sampling, which would compute all rows twice.
    """

    name: str
    columns: Sequence[str]
    partition: Column
    place: Column
    block_bits: Callable[[int], int] | None = None

    @property
    def position(self) -> Column:
        """The partition and offset packed into one long, derived from ``columns`` and never null."""
        return F.shiftleft(
            self.partition.cast("long"), _OFFSET_BITS
        ) + self.place.bitwiseAND((1 << _OFFSET_BITS) - 1)


def by_hash(*columns: str, partitions: int = 32) -> SortLayout:
    """Build a hash layout for keys with no useful ordering."""
    name = f"hash({', '.join(columns)}, {partitions})"
    key_hash = F.xxhash64(*columns)
    partition = F.pmod(key_hash, F.lit(partitions))
    return SortLayout(
        name,
        columns,
        partition,
        key_hash,
        lambda num_tasks: _OFFSET_BITS - (num_tasks // partitions).bit_length(),
    )


def by_range(column: str, bits: int = 20, partitions: int = 4096) -> SortLayout:
    """Build a range layout for increasing ids. Ranges of ``2 ** bits`` ids are assigned to partitions round-robin."""
    key = F.zeroifnull(column).cast("long")
    partition = F.pmod(F.shiftright(key, bits), F.lit(partitions))
    return SortLayout(
        f"range({column}, {bits}, {partitions})",
        [column],
        partition,
        key,
        lambda num_tasks: _BLOCK_BITS,
    )


def build_monthly_layout(
    column: str, hash_column: str, date: Column | None = None
) -> SortLayout:
    """Partition by the month of ``column``, or of a ``date`` derived from it, and sort by another column's hash."""
    month = F.zeroifnull(month_number(F.col(column) if date is None else date))
    return SortLayout(
        f"month({column}, {hash_column})",
        [column, hash_column],
        month,
        F.xxhash64(hash_column),
    )


def write_sorted(
    df: DataFrame,
    folder: str,
    layout: SortLayout,
    partitioned: bool,
    in_place: bool = False,
) -> None:
    """Add the position column and write files clustered and sorted by it, optionally with a directory per partition.

    Rows read directly from files with this layout are already clustered, so ``in_place`` can skip the shuffle.
    """
    positioned_df = df.withColumn(POSITION_COLUMN, layout.position).withMetadata(
        POSITION_COLUMN, {"layout": layout.name}
    )
    partition_columns = [PARTITION_COLUMN] if partitioned else []
    if partitioned:
        positioned_df = positioned_df.withColumn(
            PARTITION_COLUMN, layout.partition.cast("int")
        )
    if in_place:
        clustered_df = positioned_df
    elif layout.block_bits:
        num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        clustered_df = positioned_df.repartition(
            F.shiftright(POSITION_COLUMN, layout.block_bits(num_tasks))
        )
    else:
        clustered_df = positioned_df.repartitionByRange(POSITION_COLUMN)
    sorted_df = clustered_df.sortWithinPartitions(*partition_columns, POSITION_COLUMN)
    write_table(
        sorted_df,
        folder,
        partition_columns or None,
        {"parquet.page.row.count.limit": PAGE_ROWS},
    )


def require_layout(spark: SparkSession, folder: str, layout: SortLayout) -> None:
    """Raise if the layout in the Parquet footer is different or missing, since lookups would miss rows."""
    entries = [
        name
        for name in list_names(spark, folder)
        if name.startswith((PARTITION_COLUMN, "part-"))
    ]
    if entries:
        schema = spark.read.parquet(f"{folder}/{entries[0]}").schema
        if not any(
            field.name == POSITION_COLUMN
            and field.metadata.get("layout") == layout.name
            for field in schema
        ):
            raise ValueError(
                f"{folder} is not sorted by this layout, {layout.name}. Build the table again."
            )


def merge_ranges(ranges: Iterable[Range]) -> list[Range]:
    """Sort inclusive integer ranges and merge those that overlap or are adjacent."""
    merged = []
    for low, high in sorted(ranges):
        if merged and low <= merged[-1][1] + 1:
            merged[-1] = merged[-1][0], max(merged[-1][1], high)
        else:
            merged.append((low, high))
    return merged


def _get_lookup_key_limit(table_bytes: int) -> int:
    """Return the maximum number of keys for which point lookups pay off in a table of this size."""
    planning_limit = max(_MIN_LOOKUP_KEY_LIMIT, table_bytes // _BYTES_PER_PLANNED_KEY)
    return min(table_bytes // BYTES_PER_SOUGHT_KEY, planning_limit, MAX_SOUGHT_KEYS)


def compute_key_ranges(
    members: DataFrame, layout: SortLayout, folder: str
) -> list[Range]:
    """Return position ranges covering all keys in ``members``, for a lookup in the partitioned table at ``folder``.

    A partition with few lookup keys for its size gets point lookups, and a dense one gets a single range. This way, a
    long run of new ids does not disable page skipping for scattered updates in the same batch.
    """
    positions_df = members.select(layout.position.alias(POSITION_COLUMN))
    partition_expr = f"shiftright({POSITION_COLUMN}, {_OFFSET_BITS})"
    stats_df = positions_df.groupBy(F.expr(partition_expr).alias(PARTITION_COLUMN)).agg(
        F.approx_count_distinct(POSITION_COLUMN).alias("keys"),
        F.min(POSITION_COLUMN).alias("low"),
        F.max(POSITION_COLUMN).alias("high"),
    )
    spark = members.sparkSession
    spans = sorted(stats_df.drop(PARTITION_COLUMN).collect())
    sparse_spans, key_limit = spans, _get_lookup_key_limit(
        get_size_bytes(spark, folder)
    )
    if sum(span["keys"] for span in spans) > key_limit:
        existing_names = set(list_names(spark, folder))
        spans_by_partition = {
            f"{PARTITION_COLUMN}={span.low >> _OFFSET_BITS}": span for span in spans
        }
        sparse_spans = [
            span
            for name, span in spans_by_partition.items()
            if name in existing_names
            and span["keys"] * BYTES_PER_SOUGHT_KEY
            <= get_size_bytes(spark, f"{folder}/{name}")
        ]
        sparse_spans = sparse_spans[
            : bisect(list(accumulate(span["keys"] for span in sparse_spans)), key_limit)
        ]

    dense_ranges = sorted(
        (span.low, span.high) for span in set(spans) - set(sparse_spans)
    )
    # Merge adjacent dense partitions into one range, or the filter would grow with the table while pruning very little.
    gaps = [(end, start) for (_, end), (start, _) in pairwise(dense_ranges)]
    ranges = dense_ranges + [
        (end, start)
        for end, start in gaps
        if (start >> _OFFSET_BITS) - (end >> _OFFSET_BITS) == 1
    ]
    if sparse_spans:
        partition_ids_sql = ", ".join(
            str(span.low >> _OFFSET_BITS) for span in sparse_spans
        )
        lookup_positions = (
            positions_df.filter(f"{partition_expr} IN ({partition_ids_sql})")
            .distinct()
            .toArrow()[0]
            .to_pylist()
        )
        ranges += zip(lookup_positions, lookup_positions)
    return merge_ranges(ranges)


def compute_span_ranges(spans_df: DataFrame, folder: str) -> list[Range]:
    """Return ranges covering each ``low`` to ``high`` span, or one range if there are too many for the table size."""
    max_ranges = _get_lookup_key_limit(get_size_bytes(spans_df.sparkSession, folder))
    ranges = spans_df.select("low", "high").take(max_ranges + 1)
    return merge_ranges(
        ranges
        if len(ranges) <= max_ranges
        else spans_df.agg(F.min("low"), F.max("high")).collect()
    )


def _build_range_predicate(column: str, ranges: Sequence[Range]) -> str:
    """Build a SQL predicate that binary-searches the ranges, so that each row needs only a few comparisons."""
    if len(ranges) > _RANGES_PER_LEAF:
        mid = len(ranges) // 2
        left = _build_range_predicate(column, ranges[:mid])
        right = _build_range_predicate(column, ranges[mid:])
        return f"({column} < {ranges[mid][0]}L AND {left} OR {column} >= {ranges[mid][0]}L AND {right})"
    points = ", ".join(f"{low}L" for low, high in ranges if low == high)
    range_predicates = [
        f"{column} >= {low}L AND {column} <= {high}L"
        for low, high in ranges
        if low < high
    ]
    return f"({' OR '.join([f'{column} IN ({points})', *range_predicates] if points else range_predicates)})"


def filter_by_ranges(
    scan_df: DataFrame, column: str, ranges: Sequence[Range]
) -> DataFrame:
    """Filter a Parquet scan to rows whose ``column`` is in one of the merged ranges, reading only matching pages."""

    def filter_batch(range_batch: Sequence[Range]) -> DataFrame:
        filtered_df = scan_df.filter(_build_range_predicate(column, range_batch))
        if column == POSITION_COLUMN and PARTITION_COLUMN in scan_df.columns:
            partition_ranges = (
                range(low >> _OFFSET_BITS, (high >> _OFFSET_BITS) + 1)
                for low, high in range_batch
            )
            partitions = sorted(set().union(*partition_ranges))
            filtered_df = filtered_df.filter(
                f"{PARTITION_COLUMN} IN ({', '.join(map(str, partitions))})"
            )
        # A lambda keeps the filter out of whole-stage codegen, where a large tree would exceed the method size limit.
        return (
            filtered_df.filter(f"exists(array({column}), value -> true)")
            if len(range_batch) > 64
            else filtered_df
        )

    return (
        reduce(DataFrame.union, map(filter_batch, batched(ranges, _RANGES_PER_SCAN)))
        if ranges
        else scan_df.limit(0)
    )
