"""Incremental maintenance of the flat order table and its four derived tables from a change feed."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.operators.joins import join_null_safe, anti_join
from tallyworks.operators.ranking import top_k_per_group
from tallyworks.operators.rows import first_row_per_key, union_by_name
from tallyworks.plans.retail import tables
from tallyworks.plans.retail.tables import ENTITIES, ORDER, EntitySpec
from tallyworks.sources.keyed_table import KeyedTable
from tallyworks.sources.sorted_files import by_hash, by_range
from tallyworks.sources.tables import run_concurrently, staged

# Columns that order the revisions of a line. Both are null for lines never updated by the feed, and nulls sort first.
REVISION_COLUMNS = {"changed_at": "timestamp_ntz", "feed_id": "bigint"}

_ENTITY_BY_TABLE = {entity.table: entity for entity in ENTITIES}

# Row id bounds for the remaining lines of a customer, product or order. The lower bound is null if there are none.
_LINE_POINTER_COLUMNS = ("next_row_id", "last_row_id")


def _revision() -> Column:
    return F.struct(*REVISION_COLUMNS)


def with_initial_revision(base_lines: DataFrame) -> DataFrame:
    """Add null revision columns so that the base lines match the stored schema."""
    return base_lines.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in REVISION_COLUMNS.items()}
    )


def line_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return an order line table range-partitioned by ``row_id``, so new and recent lines span few partitions."""
    return KeyedTable(spark, path, ["row_id"], layout=by_range("row_id"))


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest feed message for each order line."""
    return first_row_per_key(
        feed, ["row_id"], [F.desc(name) for name in REVISION_COLUMNS]
    )


def drop_stale_messages(
    table: KeyedTable, latest_messages: DataFrame, version: int
) -> DataFrame:
    """Keep only messages newer than the line stored at ``version``, attaching that line as ``previous``.

    Duplicate and superseded messages are dropped here, so the result does not depend on delivery order or batching.
    """
    stored_df = table.lookup(latest_messages, version)
    previous_df = stored_df.select(
        "row_id", _revision().alias("stored_revision"), F.struct("*").alias("previous")
    )
    is_newer = F.col("stored_revision").isNull() | (
        _revision() > F.col("stored_revision")
    )
    return (
        latest_messages.join(previous_df, "row_id", "left")
        .filter(is_newer)
        .drop("stored_revision")
    )


def _first_line_per_key(
    entity: EntitySpec, lines: DataFrame, among: DataFrame
) -> DataFrame:
    """Return the first line per key, with the key's second row id and its maximum row id in ``among``.

    ``among`` must be a superset of ``lines``. It may include invalid rows, since the maximum is only an upper bound.
    Hot keys are reduced map-side before both shuffles.
    """
    # Encode the key so it sorts fast and is never null. A null-safe join would shuffle both sides again.
    key_cols = {
        "_hash": F.xxhash64(entity.key),
        "_key": F.ifnull(entity.key, F.lit("")),
        "_no_key": F.isnull(entity.key),
    }
    lines = lines.withColumns(key_cols).select(*key_cols, "row_id", *entity.attributes)
    next_id = F.lead("row_id").over(Window.partitionBy(*key_cols).orderBy("row_id"))
    first_lines = (
        top_k_per_group(lines, list(key_cols), ["row_id"], 2)
        .withColumn("next_row_id", next_id)
        .filter("position = 1")
    )
    last_ids = (
        among.withColumns(key_cols)
        .groupBy(*key_cols)
        .agg(F.max("row_id").alias("last_row_id"))
    )
    key = F.when(~F.col("_no_key"), F.col("_key")).alias(entity.key)
    return first_lines.join(last_ids.hint("merge"), list(key_cols)).select(
        "row_id", key, *entity.attributes, *_LINE_POINTER_COLUMNS
    )


class RetailStore:
    """Versioned storage for order lines and their derived tables under one directory.

    The lines are committed first, and each derived table is then updated to that version independently, so an
    interrupted load is completed by the next run. Each stored customer, product or order records the ``row_id`` of its
    first line, so a changed line only needs to be compared with that line. It also records bounds on the row ids of its
    remaining lines, so a replacement can be found without a full scan if the first line changes key or becomes invalid.
    """

    def __init__(self, spark: SparkSession, root_dir: str):
        self.spark = spark
        self.lines = line_table(spark, f"{root_dir}/order_lines")
        self.derived = {
            name: line_table(spark, f"{root_dir}/{name}")
            for name in ("order_items", "rejects")
        }
        for name, entity in _ENTITY_BY_TABLE.items():
            self.derived[name] = KeyedTable(
                spark, f"{root_dir}/{name}", [entity.key], layout=by_hash(entity.key)
            )

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a derived table."""
        df = self.derived[name].read()
        return df if name == "rejects" else df.drop("row_id", *_LINE_POINTER_COLUMNS)

    def version(self) -> int | None:
        """Return the minimum version across the derived tables, or None if any of them does not exist."""
        versions = [table.version() for table in self.derived.values()]
        return None if None in versions else min(versions)

    def seed(self, base_lines: DataFrame) -> None:
        """Write the base lines as version 0, unless the line table already exists."""
        if self.lines.version() is None:
            self.lines.replace(0, with_initial_revision(base_lines))

    def merge(self, feed: DataFrame) -> None:
        """Upsert the feed into the line table. No version is committed if nothing changes."""
        version = self.lines.version()
        with (
            staged(get_latest_messages(feed)) as latest_messages,
            staged(
                drop_stale_messages(self.lines, latest_messages, version).drop(
                    "previous"
                )
            ) as upserts,
        ):
            if not upserts.isEmpty():
                self.lines.commit(version + 1, upserts)

    def catch_up(self) -> None:
        """Incrementally update stale derived tables, or rebuild them if they are missing or lines were rewritten."""
        target_version = self.lines.version()
        versions = {name: table.version() for name, table in self.derived.items()}
        for since in set(versions.values()) - {target_version}:
            names = [name for name, version in versions.items() if version == since]
            if since is None or self.lines.rewritten(since):
                run_concurrently(
                    self.spark,
                    [partial(self._build, name, target_version) for name in names],
                )
            else:
                with staged(self._touched_lines(since)) as changes:
                    run_concurrently(
                        self.spark,
                        [
                            partial(self._update, name, target_version, changes)
                            for name in names
                        ],
                    )

    def _build(self, name: str, version: int) -> None:
        """Fully rebuild one derived table. Items and rejects keep the line order if the lines were just rewritten."""
        lines = self.lines.read().drop(*REVISION_COLUMNS)
        table = self.derived[name]
        if name in _ENTITY_BY_TABLE:
            table.replace(
                version,
                _first_line_per_key(
                    _ENTITY_BY_TABLE[name], tables.valid_lines(lines), among=lines
                ),
            )
        else:
            table.replace(
                version,
                tables.normalize(lines, "row_id")[name],
                in_place=self.lines.rewritten(version - 1),
            )

    def _touched_lines(self, since: int) -> DataFrame:
        """Return full post-images (``is_current``) and key-only pre-images of lines changed after version ``since``."""
        previous_df = self.lines.lookup(self.lines.changed_keys(since), since)
        pre_images = previous_df.select(
            "row_id", *(entity.key for entity in ENTITIES)
        ).withColumn("is_current", F.lit(False))
        post_images = (
            self.lines.changed_rows(since)
            .drop(*REVISION_COLUMNS)
            .withColumn("is_current", F.lit(True))
        )
        return union_by_name(post_images, pre_images)

    def _update(self, name: str, version: int, changes: DataFrame) -> None:
        """Recompute one derived table's rows for the old and new keys of the changed lines."""
        if name in _ENTITY_BY_TABLE:
            self._update_entity(_ENTITY_BY_TABLE[name], version, changes)
        else:
            filter_lines = (
                tables.valid_lines if name == "order_items" else tables.rejected_lines
            )
            self.derived[name].commit(
                version, filter_lines(changes.filter("is_current")), withdrawn=changes
            )

    def _update_entity(
        self, entity: EntitySpec, version: int, changes: DataFrame
    ) -> None:
        """Recompute the first line of each affected key from its stored first line and the changed lines.

        Other lines are read only if the stored first line changed key or became invalid. The second line is tried
        first, falling back to all remaining lines if it no longer qualifies either.
        """
        table = self.derived[entity.table]
        key = entity.key
        columns = ["row_id", entity.key, *entity.attributes]
        upserts = tables.valid_lines(changes.filter("is_current")).select(columns)
        stale_ids = changes.filter("not is_current").select(
            "row_id", F.lit(True).alias("stale")
        )
        with (
            staged(
                table.lookup(changes).join(stale_ids, "row_id", "left")
            ) as stored_df,
            staged(
                anti_join(
                    stored_df.filter("stale"), upserts.hint("merge"), [key, "row_id"]
                )
            ) as orphaned_df,
            staged(
                self._other_lines(orphaned_df, key, "next_row_id").select(columns)
            ) as next_lines,
        ):
            remaining = self._other_lines(
                anti_join(orphaned_df, next_lines, [key]), key, "last_row_id"
            ).select(columns)
            unchanged = stored_df.filter(F.col("stale").isNull()).select(columns)
            with staged(
                upserts.union(unchanged).union(next_lines).union(remaining)
            ) as candidates:
                first_lines = _first_line_per_key(entity, candidates, among=candidates)
                table.commit(
                    version, self._widened(first_lines, stored_df, key), orphaned_df
                )

    def _other_lines(self, stored_df: DataFrame, key: str, end_col: str) -> DataFrame:
        """Return the valid lines of each stored key with row ids from ``next_row_id`` to ``end_col``, inclusive."""
        ranges = (
            stored_df.filter("next_row_id <= last_row_id")
            .select(key, "next_row_id", end_col)
            .toDF(key, "low", "high")
        )
        matched_df = join_null_safe(self.lines.between(ranges), ranges, [key])
        return tables.valid_lines(matched_df.filter("row_id BETWEEN low AND high"))

    @staticmethod
    def _widened(first_lines: DataFrame, stored_df: DataFrame, key: str) -> DataFrame:
        """Extend each key's row id bounds to include the stored bounds, so they still cover unread lines."""
        joined_df = join_null_safe(
            first_lines,
            stored_df.select(key, *_LINE_POINTER_COLUMNS).toDF(key, "low", "high"),
            [key],
            "left",
        )
        min_id = F.least("next_row_id", "low")
        next_id = F.when(min_id > F.col("row_id"), min_id).when(
            min_id.isNotNull(), F.try_add("row_id", F.lit(1))
        )
        return joined_df.withColumns(
            {"next_row_id": next_id, "last_row_id": F.greatest("last_row_id", "high")}
        )

    def order_changes(self, since: int) -> DataFrame:
        """Return the orders inserted, updated or deleted after version ``since``, with their last known values."""
        orders = self.derived[ORDER.table]
        keys = orders.changed_keys(since)
        values = F.struct(*ORDER.attributes)
        before = orders.lookup(keys, since).select(ORDER.key, values.alias("before"))
        after = orders.changed_rows(since).select(ORDER.key, values.alias("after"))
        joined_df = join_null_safe(before, after, [ORDER.key], "full")
        change = (
            F.when(F.col("before").isNull(), "insert")
            .when(F.col("after").isNull(), "delete")
            .otherwise("update")
        )
        return (
            joined_df.filter(~F.col("before").eqNullSafe(F.col("after")))
            .select(
                ORDER.key,
                change.alias("change"),
                F.coalesce("after", "before").alias("values"),
            )
            .select(ORDER.key, "change", "values.*")
        )
