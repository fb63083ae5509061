"""Merge-on-read upserts and deletes on plain Parquet.

Change sets are written alongside a full snapshot, and lookups read only the pages that may contain the affected rows
(see ``sorted_files``). The snapshot is rewritten only once the changes exceed a configured fraction of its rows.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tallyworks.operators.joins import semi_join, anti_join
from tallyworks.operators.rows import first_row_per_key
from tallyworks.sources import sorted_files
from tallyworks.sources.folders import is_write_complete, list_names
from tallyworks.sources.sorted_files import (
    PARTITION_COLUMN,
    POSITION_COLUMN,
    SortLayout,
    Range,
    filter_by_ranges,
    write_sorted,
)
from tallyworks.sources.tables import materialize_if_missing, write_table


@dataclass(frozen=True)
class _Layer:
    version: int
    kind: str
    folder: str


class KeyedTable:
    """A table with one row per key, stored as a full snapshot followed by versioned change sets.

    Each version is a single Spark write to its own directory and becomes visible once that write completes.
    Readers therefore never see partial commits, and an interrupted job can safely retry the same version.
    Null is a valid key. Concurrent writers are not supported. If a ``schema`` is provided, the table reads as
    empty until its first commit. Lookups and commits fail if the snapshot was written with a different ``layout``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        schema: StructType | str | None = None,
        layout: SortLayout | None = None,
        max_change_sets: int = 12,
        max_changed_share: float = 0.1,
    ):
        self.spark = spark
        self.folder = folder
        self.key = list(key)
        self.layout = layout
        self.max_change_sets = max_change_sets
        self.max_changed_share = max_changed_share
        self._template = f"{folder}/schema"
        self._sorted_copies: set[str] = set()
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    @property
    def schema(self) -> StructType:
        """The declared schema, falling back to the schema of the stored data."""
        if self._schema is None:
            layers = self._layers()
            if not layers:
                raise FileNotFoundError(f"No table is stored in {self.folder}.")
            self._schema = self.spark.read.parquet(
                self._template if self.layout else layers[0].folder
            ).schema
        return self._schema

    def version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return next((layer.version for layer in self._finished()), None)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of a version (default: latest). The snapshot is only filtered, never deduplicated."""
        snapshot_df, *change_sets = self._scans(self._layers(version))
        return self._overlay(snapshot_df, change_sets)

    def related(
        self, keys_df: DataFrame, join_cols: Sequence[str], version: int | None = None
    ) -> DataFrame:
        """Return rows that match ``keys_df`` on non-unique join columns. ``keys_df`` should be materialized."""
        snapshot_df, *change_sets = self._scans_around(keys_df, join_cols, version)
        # Repeated values compress well, so on-disk size is not a reliable guide to whether a broadcast would fit.
        return semi_join(
            self._overlay(snapshot_df, change_sets), keys_df.hint("merge"), join_cols
        )

    def lookup(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Look up rows by key as of a version, filtering each scan first. ``keys_df`` should be materialized."""
        scans = self._scans_around(keys_df, self.key, version)
        return self._live(
            self._newest([semi_join(scan, keys_df, self.key) for scan in scans])
        )

    def between(self, spans_df: DataFrame) -> DataFrame:
        """Return a superset of the rows whose single integer key lies between any span's ``low`` and ``high``."""
        layers = self._layers()
        ranges = (
            sorted_files.compute_span_ranges(spans_df, layers[0].folder)
            if layers
            else []
        )
        snapshot_df, *change_sets = (
            filter_by_ranges(scan, *self.key, ranges) for scan in self._scans(layers)
        )
        return self._overlay(snapshot_df, change_sets)

    def rewritten(self, since_version: int) -> bool:
        """Return whether a full snapshot was written after ``since_version``."""
        return any(layer.version > since_version for layer in self._layers()[:1])

    def changed_keys(self, since_version: int) -> DataFrame:
        """Return a superset of the keys changed after ``since_version``, or all keys if the table was rewritten."""
        if self.rewritten(since_version):
            return reduce(
                DataFrame.union,
                self._scans(self._layers() + self._layers(since_version)),
            ).select(self.key)
        return reduce(DataFrame.union, self._changes_after(since_version)).select(
            self.key
        )

    def changed_rows(self, since_version: int) -> DataFrame:
        """Return the current rows for ``changed_keys``, reading the snapshot only if it has since been rewritten."""
        return (
            self.read()
            if self.rewritten(since_version)
            else self._live(self._newest(self._changes_after(since_version)))
        )

    def replace(self, version: int, df: DataFrame, in_place: bool = False) -> None:
        """Write a version as a full snapshot. This is a no-op if the table is already at that version.

        Rows read directly from a snapshot with the same layout can be written ``in_place`` to avoid a shuffle.
        """
        if self._has(version):
            return
        snapshot_dir = self._folder(version, "full")
        if self.layout is None:
            self._schema = write_table(df, snapshot_dir).schema
            return
        # An empty partitioned write produces no files to infer the schema from.
        self._schema = (
            self._schema
            or materialize_if_missing(
                self.spark, self._template, lambda: df.limit(0)
            ).schema
        )
        write_sorted(df, snapshot_dir, self.layout, partitioned=True, in_place=in_place)
        self._sorted_copies.add(snapshot_dir)

    def commit(
        self, version: int, upserts_df: DataFrame, withdrawn: DataFrame | None = None
    ) -> None:
        """Commit a version that deletes the ``withdrawn`` keys and then upserts the rows in ``upserts_df``.

        This is a no-op if the table is already at that version. To keep reads fast, once ``max_change_sets`` is reached
        the change sets are compacted into one, or into a new snapshot if they exceed ``max_changed_share`` of the
        current snapshot's rows.
        """
        if self._has(version):
            return
        upserts_df = upserts_df.select(self.schema.names)
        layers = self._sorted_layers()
        changes_df = upserts_df.withColumn("_step", F.lit(2 * version + 1).cast("long"))
        if withdrawn is not None:
            deletes_df = withdrawn.select(
                *self.key, F.lit(2 * version).cast("long").alias("_step")
            ).distinct()
            changes_df = changes_df.unionByName(deletes_df, allowMissingColumns=True)
        if 0 < len(layers) <= self.max_change_sets:
            self._write_changes(changes_df, self._folder(version, "changes"))
            return
        snapshot_df, *change_sets = self._scans(layers)
        if (
            change_sets
            and sum(scan.count() for scan in change_sets)
            <= self.max_changed_share * snapshot_df.count()
        ):
            self._write_changes(
                self._newest([*change_sets, changes_df]),
                self._folder(version, "merged"),
            )
        else:
            self.replace(
                version,
                anti_join(
                    self._overlay(snapshot_df, change_sets), changes_df, self.key
                ).union(upserts_df),
            )

    def superseded_folders(self) -> list[str]:
        """List directories not needed to read or replay the latest version, so a retention policy can delete them."""
        latest_version = self.version()
        if latest_version is None:
            return []
        required_layers = {*self._layers(), *self._layers(latest_version - 1)}
        return [
            layer.folder
            for layer in self._written()
            if layer.version < latest_version and layer not in required_layers
        ]

    def _folder(self, version: int, kind: str) -> str:
        return f"{self.folder}/{version:010d}-{kind}"

    def _write_changes(self, changes_df: DataFrame, output_dir: str) -> None:
        if self.layout is None or not set(self.layout.columns) <= set(self.key):
            write_table(changes_df, output_dir)
        else:
            write_sorted(changes_df, output_dir, self.layout, partitioned=False)

    def _has(self, version: int) -> bool:
        latest_version = self.version()
        if latest_version is not None and latest_version > version:
            raise ValueError(
                f"{self.folder} is at version {latest_version}, so version {version} cannot be written."
            )
        return latest_version == version

    def _written(self) -> list[_Layer]:
        matches = (
            re.fullmatch(r"(\d+)-(full|merged|changes)", name)
            for name in list_names(self.spark, self.folder)
        )
        return [
            _Layer(int(match[1]), match[2], f"{self.folder}/{match[0]}")
            for match in matches
            if match
        ]

    def _finished(self, version: int | None = None) -> Iterator[_Layer]:
        """Yield the committed layers up to and including a version, newest first."""
        for layer in reversed(self._written()):
            if (version is None or layer.version <= version) and is_write_complete(
                self.spark, layer.folder
            ):
                yield layer

    def _layers(self, version: int | None = None) -> list[_Layer]:
        """Return a version's snapshot, then its change sets in order. A compacted set supersedes earlier ones."""
        layers = []
        for layer in self._finished(version):
            if layer.kind == "full":
                return [layer, *layers]
            if not layers or layers[0].kind != "merged":
                layers.insert(0, layer)
        return layers

    def _sorted_layers(self, version: int | None = None) -> list[_Layer]:
        """Return a version's layers after validating that its snapshot has the table's sort layout."""
        layers = self._layers(version)
        if layers and self.layout and layers[0].folder not in self._sorted_copies:
            sorted_files.require_layout(self.spark, layers[0].folder, self.layout)
            self._sorted_copies.add(layers[0].folder)
        return layers

    def _scan(
        self, layer: _Layer, position_ranges: Sequence[Range] | None = None
    ) -> DataFrame:
        """Read a layer with a ``_step`` sequence number: ``2 * version`` for deletes, ``2 * version + 1`` for upserts."""
        metadata_field = (
            StructField(PARTITION_COLUMN, IntegerType())
            if layer.kind == "full"
            else StructField("_step", LongType())
        )
        reader = self.spark.read.schema(
            StructType(
                [*self.schema, StructField(POSITION_COLUMN, LongType()), metadata_field]
            )
        )
        df = reader.parquet(layer.folder)
        df = (
            df
            if position_ranges is None
            else filter_by_ranges(df, POSITION_COLUMN, position_ranges)
        ).drop(POSITION_COLUMN, PARTITION_COLUMN)
        return (
            df.withColumn("_step", F.lit(2 * layer.version + 1))
            if layer.kind == "full"
            else df
        )

    def _scans(self, layers: Sequence[_Layer]) -> list[DataFrame]:
        if not layers:
            return [
                self.spark.createDataFrame([], self.schema)
                .withColumn("_step", F.lit(1))
                .limit(0)
            ]
        return [self._scan(layer) for layer in layers]

    def _changes_after(self, since_version: int) -> list[DataFrame]:
        newer_scans = self._scans(
            [layer for layer in self._layers() if layer.version > since_version]
        )
        return [
            scan.filter(F.col("_step") > 2 * since_version + 1) for scan in newer_scans
        ]

    def _scans_around(
        self, keys_df: DataFrame, join_cols: Sequence[str], version: int | None
    ) -> list[DataFrame]:
        """Return a version's scans, pruning pages that cannot match ``keys_df`` on ``join_cols``."""
        layers = self._sorted_layers(version)
        if (
            not layers
            or self.layout is None
            or not set(self.layout.columns) <= set(join_cols)
        ):
            return self._scans(layers)
        position_ranges = sorted_files.compute_key_ranges(
            keys_df, self.layout, layers[0].folder
        )
        # Prune change sets only if the key determines the position; otherwise an update may move a row out of range.
        change_set_ranges = (
            position_ranges if set(self.layout.columns) <= set(self.key) else None
        )
        return [
            self._scan(layers[0], position_ranges),
            *(self._scan(layer, change_set_ranges) for layer in layers[1:]),
        ]

    def _overlay(
        self, snapshot_df: DataFrame, change_sets: Sequence[DataFrame]
    ) -> DataFrame:
        if not change_sets:
            return self._live(snapshot_df)
        unchanged_df = anti_join(
            snapshot_df, reduce(DataFrame.union, change_sets), self.key
        )
        return self._live(unchanged_df.union(self._newest(change_sets)))

    def _newest(self, scans: Sequence[DataFrame]) -> DataFrame:
        combined_df = reduce(DataFrame.union, scans)
        return (
            first_row_per_key(combined_df, self.key, [F.desc("_step")])
            if len(scans) > 1
            else combined_df
        )

    @staticmethod
    def _live(df: DataFrame) -> DataFrame:
        return df.filter(F.col("_step").bitwiseAND(1) == 1).drop("_step")
