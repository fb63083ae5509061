"""Corpus table access, the document key, and helpers shared across operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.joins import MAX_BROADCAST_ROWS, anti_join
from tallyworks.operators.rows import first_row_per_key
from tallyworks.sources.folders import create_scratch_dir
from tallyworks.sources.raw_files import repartition_for_parsing
from tallyworks.sources.tables import checkpoint, get_table_path, write_table

# A document is identified by its id and text. The hash distinguishes rows with null or duplicate ids.
KEY = ("doc_id", "doc_hash")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``embeddings`` without enforcing a schema."""
    return spark.read.parquet(get_table_path(data_dir, name))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def _key() -> list[Column]:
    doc_id = F.col("doc_id").cast("long")
    return [doc_id.alias("doc_id"), F.xxhash64(doc_id, "text").alias("doc_hash")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key and sanitized text, with enough partitions to use all cores."""
    return repartition_for_parsing(docs.select(*_key(), sanitized_text().alias("text")))


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the document key and nest the full row in a ``doc`` struct to avoid collisions with operator columns."""
    return docs.select(*_key(), F.struct("*").alias("doc"))


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared scratch storage, retained until the application ends."""
    return write_table(df, f"{create_scratch_dir(df.sparkSession, purpose)}/rows")


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether a materialized DataFrame of fixed-width rows is small enough to broadcast."""
    return df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame of fixed-width rows and add a broadcast hint if it is small enough."""
    df = checkpoint(df)
    return F.broadcast(df) if is_broadcastable(df) else df


def exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join the documents against ``rejected_df`` on the document key, preserving all their columns."""
    return anti_join(
        select_keyed_rows(docs),
        broadcast_if_small(rejected_df.select(*KEY).distinct()),
        KEY,
    ).select("doc.*")


def refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, after ``text`` has been rewritten."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the holdout set, a deterministic third of ids reserved for model evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def sample_labelled_rows(
    df: DataFrame, labels: DataFrame, column: str, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` labelled ids by hash, and return their rows with a binary ``label``.

    Labels other than 0 and 1 are ignored, and conflicting labels resolve to 1. Ids are prefiltered by hash to about
    twice the sample size before the shuffle, which bounds the single ranking task's input for any partition count.
    """
    valid_labels = labels.select(
        "doc_id", F.col(column).try_cast("int").alias("label")
    ).filter(F.col("label").isin(0, 1))
    labels_by_id = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    matched_labels = checkpoint(
        labels_by_id.join(df.select("doc_id"), "doc_id", "left_semi")
    )
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(matched_labels.count(), 1)))
    sampled_labels = (
        matched_labels.filter(hash_bucket < 2 * max_rows)
        .orderBy(hash_bucket, "doc_id")
        .limit(max_rows)
    )
    return df.join(F.broadcast(sampled_labels), "doc_id")


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, column: str, max_rows: int
) -> DataFrame:
    """Sample ``doc_id``, full ``text`` and ``label`` with ``sample_labelled_rows``, deduplicated to one text per id."""
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )
    return first_row_per_key(
        sample_labelled_rows(texts, labels, column, max_rows),
        ["doc_id"],
        [F.xxhash64("text")],
    )
