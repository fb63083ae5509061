"""Incrementally merge releases of new and revised months into the housing returns table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import ISO_MONTH, parse_date
from tallyworks.sources.keyed_table import KeyedTable
from tallyworks.sources.sorted_files import build_monthly_layout
from tallyworks.sources.tables import staged

ROW_KEY = ["source", "source_id"]
RETURN_KEY = ["report_month", "district", "dwelling_type"]


def _to_stored_schema(df: DataFrame, source: str, id_column: str) -> DataFrame:
    fields = [name for name in df.columns if name not in (id_column, "release_no")]
    return df.select(
        F.lit(source).alias("source"),
        F.col(id_column).alias("source_id"),
        "release_no",
        *fields,
    )


def returns_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """Return the housing returns table, partitioned by month and clustered by district."""
    layout = build_monthly_layout(
        "report_month", "district", parse_date(F.col("report_month"), ISO_MONTH)
    )
    return KeyedTable(spark, table_dir, ROW_KEY, layout=layout)


def merge_releases(
    spark: SparkSession, table_dir: str, base: DataFrame, updates: DataFrame
) -> DataFrame:
    """Upsert releases into the returns table and return its contents. ``base`` initializes a new table as release 0.

    For each month, district and dwelling type, rows from the latest release replace all others. Rows with a null
    in that key are always kept. Duplicate and out-of-order releases are supported. The merge reads only the affected
    months and commits no new version if nothing changes.
    """
    table = returns_table(spark, table_dir)
    if table.version() is None:
        table.replace(
            0,
            _to_stored_schema(
                base.withColumn("release_no", F.lit(0)), "base", "row_id"
            ),
        )

    incoming = _to_stored_schema(updates, "update", "update_id")
    existing = table.related(incoming, RETURN_KEY).withColumn("is_stored", F.lit(True))
    # Use a null release for base rows so that any update supersedes them, regardless of its release number.
    release = F.when(F.col("source") == "update", F.col("release_no"))
    should_keep = F.col("newest").isNull() | release.eqNullSafe(F.col("newest"))
    with staged(
        existing.unionByName(incoming.withColumn("is_stored", F.lit(False)))
    ) as candidates:
        latest = (
            candidates.groupBy(RETURN_KEY)
            .agg(F.max(release).alias("newest"))
            .hint("merge")
        )
        deduplicated = candidates.groupBy(incoming.columns).agg(
            F.max("is_stored").alias("is_stored")
        )
        # The change set consists of superseded rows to delete and new rows to insert.
        with staged(
            deduplicated.join(latest, RETURN_KEY, "left").filter(
                should_keep != F.col("is_stored")
            )
        ) as changes:
            if not changes.isEmpty():
                table.commit(
                    table.version() + 1,
                    changes.filter("not is_stored"),
                    withdrawn=changes.filter("is_stored"),
                )
    return table.read()


def with_ordered_row_id(returns: DataFrame) -> DataFrame:
    """Add a ``row_id`` to the stored returns that sorts all base rows before all update rows."""
    offset = F.when(F.col("source") == "update", F.expr(f"{2**64}BD")).otherwise(0)
    return returns.withColumn("row_id", F.col("source_id") + offset)
