"""Store corpora in shards, and change the shard count or capacities with minimal data movement.

A shard is an ordered list of Parquet files tracked in a manifest. Identical texts form a block, the unit of transfer.
``shard_plan`` assigns blocks using a minimum-cost flow, and only files with outgoing blocks are rewritten.

Layouts are immutable. A new layout is written to its own folder, references unchanged files, and is committed once
its manifest is complete, so a failed run leaves the old layout intact.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.llm.shard_plan import Plan, ShardConfig, plan_transfers
from tallyworks.operators.joins import broadcast_if_small
from tallyworks.operators.rows import literal_table, union_by_name
from tallyworks.sources.folders import escape_glob, is_write_complete
from tallyworks.sources.tables import checkpoint, write_table

_MANIFEST_SCHEMA = "shard int, file string, rows long, bytes long, first_slot long"
_TRANSFERS_SCHEMA = "source int, target int, bytes long"


@dataclass(frozen=True)
class ShardSet:
    """A stored shard layout. Its files contain the document columns followed by a struct of ``size`` and ``block``."""

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        """Return one row per ``file`` with its ``shard``, ``rows``, ``bytes`` and ``first_slot``."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )

    def sizes(self) -> DataFrame:
        """Return the total ``rows`` and ``bytes`` of each non-empty shard, ordered by ``shard``."""
        totals = (F.sum(name).alias(name) for name in ("rows", "bytes"))
        return self.manifest().groupBy("shard").agg(*totals).orderBy("shard")

    def transfers(self) -> DataFrame:
        """Return the ``bytes`` moved from each ``source`` to each ``target`` when resharding into this layout."""
        return self.spark.read.schema(_TRANSFERS_SCHEMA).parquet(
            f"{self.folder}/transfers"
        )

    def template(self) -> DataFrame:
        """Return an empty DataFrame with the schema of the data files."""
        return self.spark.read.parquet(f"{self.folder}/schema")

    def read(self) -> DataFrame:
        """Read each row as a ``doc`` struct with its ``size``, ``shard`` and zero-based ``slot`` in read order."""
        return self.scan(self.manifest()).select(
            "doc", "size", F.col("source").alias("shard"), "slot"
        )

    def scan(self, files: DataFrame) -> DataFrame:
        """Read ``doc``, ``size``, ``block``, ``file``, ``source`` shard and ``slot`` for the given manifest entries."""
        template = self.template()
        paths = [
            escape_glob(unquote(file))
            for file in files.select("file").toArrow()["file"].to_pylist()
        ]
        df = (
            self.spark.read.schema(template.schema).parquet(*paths)
            if paths
            else template
        )
        layout_col = template.columns[-1]
        file_metadata = df.metadataColumn("_metadata")
        projected = df.select(
            F.struct("*").dropFields(layout_col),
            f"{layout_col}.*",
            file_metadata.file_path,
            file_metadata.row_index,
        )
        joined = projected.toDF("doc", "size", "block", "file", "index").join(
            broadcast_if_small(files), "file"
        )
        return joined.selectExpr(
            "doc",
            "size",
            "block",
            "file",
            "shard AS source",
            "first_slot + index AS slot",
        )


def _write_files(df: DataFrame, plan: Plan, layout: ShardSet) -> DataFrame:
    """Write each ``doc`` to its file, one task per file, and return the new files with their ``number`` and sizes."""
    template = layout.template()
    data_folder = f"{layout.folder}/files-{uuid.uuid4().hex}"
    layout_col = template.columns[-1]
    partitioned = plan.place(df).repartitionById(max(plan.files, 1), "number")
    sorted_rows = partitioned.sortWithinPartitions(
        "block", "doc.doc_id", "source", "slot"
    )
    writer = sorted_rows.select(
        "doc.*", F.struct("size", "block").alias(layout_col)
    ).write
    writer.options(compression="zstd", maxRecordsPerFile=0).parquet(data_folder)

    written_rows = layout.spark.read.schema(template.select(layout_col).schema).parquet(
        escape_glob(data_folder)
    )
    file_groups = written_rows.groupBy(F.col("_metadata.file_path").alias("file"))
    file_sizes = file_groups.agg(
        F.count("*").alias("rows"), F.sum(f"{layout_col}.size").alias("bytes")
    )
    numbered_files = file_sizes.withColumn(
        "number", F.regexp_extract("file", r"/part-(\d+)-[^/]*$", 1).cast("int")
    )
    return numbered_files.join(
        plan.targets().withColumnRenamed("target", "shard"), "number"
    )


def _commit(
    layout: ShardSet,
    retained_files: DataFrame,
    new_files: DataFrame,
    transfers: DataFrame,
) -> ShardSet:
    shard_window = Window.partitionBy("shard").orderBy(
        F.asc_nulls_first("number"), "first_slot"
    )
    files = union_by_name(retained_files, new_files).withColumn(
        "first_slot", F.sum("rows").over(shard_window) - F.col("rows")
    )
    write_table(transfers, f"{layout.folder}/transfers")
    write_table(files.drop("number"), f"{layout.folder}/manifest")
    return layout


def _new_layout(template: DataFrame, folder: str) -> ShardSet:
    if is_write_complete(template.sparkSession, f"{folder}/manifest"):
        raise FileExistsError(
            f"{folder} already holds a layout, to whose files others may refer."
        )
    write_table(template.limit(0), f"{folder}/schema")
    return ShardSet(template.sparkSession, folder)


def write_shards(
    docs: DataFrame,
    folder: str,
    capacities: int | Sequence[int],
    config: ShardConfig = ShardConfig(),
) -> ShardSet:
    """Write all rows to an initial layout, given each shard's capacity in bytes or a number of equal-sized shards.

    A row's ``size`` is its text's UTF-8 byte length (0 for null) plus 1. Duplicate rows and all columns are preserved,
    regardless of column name. Rows of a block too large for one file or shard are distributed in input order.
    """
    layout_col = "_layout" + "_" * max(
        (len(name) for name in docs.columns if name.lower().startswith("_layout")),
        default=0,
    )
    size = F.zeroifnull(F.octet_length("text").cast("long")) + 1
    df = docs.select(F.struct("*"), size, F.xxhash64("text"), F.lit(0)).toDF(
        "doc", "size", "block", "source"
    )
    layout = _new_layout(
        df.select("doc.*", F.struct("size", "block").alias(layout_col)), folder
    )
    # Rows that tie in this sort order are identical, so slot assignment is deterministic across task retries.
    sorted_rows = df.withColumn(
        "content", F.expr("xxhash64(string(doc))")
    ).sortWithinPartitions("block", "content")
    numbered_rows = sorted_rows.withColumn("slot", F.monotonically_increasing_id())
    new_files = _write_files(
        numbered_rows, plan_transfers(df, capacities, None, config), layout
    )
    empty_manifest, empty_transfers = (
        literal_table(docs.sparkSession, [], schema)
        for schema in (_MANIFEST_SCHEMA, _TRANSFERS_SCHEMA)
    )
    return _commit(layout, empty_manifest, new_files, empty_transfers)


def reshard(
    old_layout: ShardSet,
    folder: str,
    capacities: int | Sequence[int],
    costs: np.ndarray | None = None,
    config: ShardConfig = ShardConfig(),
) -> ShardSet:
    """Write a new layout of the same rows, given each new shard's capacity in bytes or a number of equal-sized shards.

    ``costs[source, target]`` is the integer cost of moving one byte, e.g. higher across racks. It defaults to 0 for the
    same shard number and 1 otherwise, which minimizes bytes moved. Blocks move whole, so a shard may miss its target
    size by one light block per source shard, or by about one document if documents are larger than that.
    """
    layout = _new_layout(old_layout.template(), folder)
    manifest = old_layout.manifest()
    row_metadata = old_layout.scan(manifest).drop("doc")
    plan = plan_transfers(row_metadata, capacities, costs, config)
    outgoing_groups = (
        plan.place(row_metadata)
        .filter("source != target")
        .groupBy("file", "source", "target")
    )
    moves = checkpoint(outgoing_groups.agg(F.sum("size").alias("moved")))

    new_files = _write_files(
        old_layout.scan(manifest.join(moves, "file", "left_semi")), plan, layout
    )
    transfers = moves.groupBy("source", "target").agg(F.sum("moved").alias("bytes"))
    return _commit(
        layout, manifest.join(moves, "file", "left_anti"), new_files, transfers
    )
