"""Exact detection and removal of repeated passages in a corpus using a sparse suffix array.

1. Select content-defined anchors, about one word in twenty (see ``sparse_suffixes``).
2. Drop anchors with a unique head before joining the text, since they cannot be part of a repeat.
3. Bucket the remaining suffixes by head and sort within each bucket.
4. Compare adjacent suffixes and extend the matches in both directions.

To handle skew, frequent heads are salted across several buckets, each of which emits one digest per distinct window.
A final shuffle matches the digests, so even a passage shared by a third of all documents is spread across tasks.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.llm.batches import chunk_by_text_bytes, rebatch_by_key
from tallyworks.llm.corpus import (
    KEY,
    select_keyed_rows,
    select_keyed_texts,
    materialize,
    refresh_n_chars,
)
from tallyworks.llm.spans import bind, merged, span, total_length
from tallyworks.llm.sparse_suffixes import (
    ANCHOR_TYPE,
    MATCHES_SCHEMA,
    SUFFIXES_SCHEMA,
    RepeatConfig,
    extract_suffixes,
    extend_matches,
    select_anchors,
)
from tallyworks.operators.joins import join_null_safe
from tallyworks.sources.tables import checkpoint

# Document key with null ids set to 0 (the hash disambiguates them). A window and a join on it share one shuffle.
_NON_NULL_KEY = ["plain_id", "doc_hash"]


def _compute_document_anchors(texts: DataFrame, config: RepeatConfig) -> DataFrame:
    def select_partition_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (select_anchors(chunk, config) for chunk in chunk_by_text_bytes(batches))

    return texts.mapInArrow(
        select_partition_anchors,
        f"doc_id long, doc_hash long, n_words long, anchors array<{ANCHOR_TYPE}>",
    )


def _with_non_null_id(df: DataFrame) -> DataFrame:
    return df.withColumn("plain_id", F.zeroifnull("doc_id"))


def _deduplicate_documents(df: DataFrame) -> DataFrame:
    """Keep one row per key. Each task emits only one before the shuffle, so heavily duplicated rows cause no skew."""
    row_number = F.row_number().over(
        Window.partitionBy(*_NON_NULL_KEY).orderBy("doc_id")
    )
    return (
        _with_non_null_id(df)
        .withColumn("copy", row_number)
        .filter("copy = 1")
        .drop("copy")
    )


def _find_shared_anchors(doc_anchors: DataFrame, config: RepeatConfig) -> DataFrame:
    """Return each document's anchors whose head occurs more than once, with their assigned ``bucket``."""
    anchors = doc_anchors.select(*KEY, F.inline("anchors"))
    repeated_heads = checkpoint(anchors.groupBy("head").count().filter("count > 1"))
    num_buckets = F.ceil(F.col("count") / config.bucket_rows)
    bucket = F.xxhash64("head", F.pmod(F.xxhash64("doc_hash", "position"), num_buckets))
    anchor = F.struct(
        "position",
        "n_before",
        "n_after",
        bucket.alias("bucket"),
        (num_buckets > 1).alias("is_split"),
    )
    return checkpoint(
        anchors.join(repeated_heads, "head")
        .groupBy(*KEY)
        .agg(F.collect_set(anchor).alias("anchors"))
    )


def _build_sorted_suffixes(texts: DataFrame, shared_anchors: DataFrame) -> DataFrame:
    def extract_partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_text_bytes(batches):
            yield from extract_suffixes(chunk)

    anchored_texts = _deduplicate_documents(texts).join(
        _with_non_null_id(shared_anchors).drop("doc_id"), _NON_NULL_KEY
    )
    suffixes = anchored_texts.select(*KEY, "text", "anchors").mapInArrow(
        extract_partition_suffixes, SUFFIXES_SCHEMA
    )
    return suffixes.repartition("bucket").sortWithinPartitions("bucket", "suffix")


def _find_repeated_spans(suffixes: DataFrame, config: RepeatConfig) -> DataFrame:
    """Return the key, ``start``, ``end`` and ``is_later`` of overlapping spans that cover all repeated windows."""

    def extend_partition_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for bucket_batch in rebatch_by_key(batches, "bucket"):
            yield from extend_matches(bucket_batch, config)

    matches = materialize(
        suffixes.mapInArrow(extend_partition_matches, MATCHES_SCHEMA), "repeats"
    )
    # A digest has at most one row per bucket, so its partition is thousands of times smaller than the head's group.
    digest_window = Window.partitionBy("digest").orderBy(
        F.col("doc_id").asc_nulls_last(), "doc_hash", "start"
    )
    cross_bucket_spans = matches.select(*KEY, F.inline("undecided")).select(
        *KEY,
        "start",
        (F.col("start") + config.min_words).alias("end"),
        F.lag("start").over(digest_window).isNotNull().alias("is_later"),
        F.lead("start").over(digest_window).isNotNull().alias("recurs"),
    )
    resolved_spans = matches.filter(F.col("start").isNotNull()).drop("undecided")
    return resolved_spans.unionByName(
        cross_bucket_spans.filter("is_later or recurs").drop("recurs")
    )


def find_repeated_passages(
    docs: DataFrame, config: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Return each row's key, ``n_words``, ``repeated`` and ``removable`` spans, and the word count of each span type.

    Words are split on ASCII whitespace and compared exactly; spans use zero-based word offsets. A word is repeated if
    it is in a sequence of ``min_words`` that occurs elsewhere, including in the same text. It is removable if that
    sequence also occurs earlier, by ``doc_id`` and then position, so one occurrence is kept. Shorter or null texts have
    no spans. Rows with the same id and text are one document: they get the same result and do not count as repeats.
    """
    texts = select_keyed_texts(docs)
    doc_anchors = materialize(_compute_document_anchors(texts, config), "anchors")
    spans = _find_repeated_spans(
        _build_sorted_suffixes(texts, _find_shared_anchors(doc_anchors, config)), config
    )
    word_span = span(F.col("start"), F.col("end"))
    span_cols = {
        "repeated": word_span,
        "removable": F.when(F.col("is_later"), word_span),
    }
    doc_spans = spans.groupBy(*KEY).agg(
        *(F.collect_list(value).alias(name) for name, value in span_cols.items())
    )
    merged_spans = checkpoint(
        doc_spans.select(*KEY, *(merged(F.col(name)).alias(name) for name in span_cols))
    )
    report = join_null_safe(doc_anchors.drop("anchors"), merged_spans, KEY, "left")
    report = report.withColumns(
        {name: F.coalesce(name, F.array()) for name in span_cols}
    )
    return report.withColumns(
        {f"n_{name}": total_length(F.col(name)) for name in span_cols}
    )


def _remove_word_spans(text: Column, spans: Column) -> Column:
    """Remove the words in ``spans`` from the text, along with their trailing whitespace."""

    def join_remaining_words(words: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(words))
        segments = F.zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return F.concat(
            F.regexp_extract(text, r"^\s*", 0), F.array_join(F.flatten(segments), "")
        )

    return F.when(
        F.size(spans) > 0,
        bind(F.regexp_extract_all(text, F.lit(r"\S+\s*"), 0), join_remaining_words),
    ).otherwise(text)


def remove_repeated_passages(
    docs: DataFrame, config: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Strip removable spans from each text, keeping all rows and columns. Later copies of a long text become empty."""
    removable_spans = (
        find_repeated_passages(docs, config)
        .filter("n_removable > 0")
        .select(*KEY, "removable")
    )
    joined = join_null_safe(
        select_keyed_rows(docs),
        checkpoint(removable_spans.dropDuplicates(list(KEY))),
        KEY,
        "left",
    )
    cleaned_doc = F.col("doc").withField(
        "text", _remove_word_spans(F.col("doc.text"), F.col("removable"))
    )
    return refresh_n_chars(joined.select(cleaned_doc.alias("doc")).select("doc.*"))
