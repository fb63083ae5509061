"""Corpus operators exposed as ``(spark, data_dir)`` queries over the full ``documents`` or ``embeddings`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm import quality_classifier
from tallyworks.llm.corpus import is_held_out, read_corpus_table, resolve_tokenizer_path
from tallyworks.llm.decontamination import measure_contamination, index_documents
from tallyworks.llm.hard_negatives import mine_hard_negatives
from tallyworks.llm.personal_data import CERTAIN_KINDS, find_personal_data
from tallyworks.llm.quality import judge_quality
from tallyworks.llm.repeated_passages import find_repeated_passages
from tallyworks.llm.secret_scan import KNOWN_KINDS, find_secrets
from tallyworks.llm.sharding import reshard, write_shards
from tallyworks.llm.simhash import group_near_duplicates
from tallyworks.llm.spans import format_spans, filter_by_kind
from tallyworks.llm.spelling import group_spellings, extract_word_occurrences
from tallyworks.llm.token_files import TokenFormat, read_token_files, write_token_files
from tallyworks.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from tallyworks.llm.unigram import encode_documents, load_model
from tallyworks.sources.folders import create_scratch_dir

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _span_summary(kinds: tuple[str, ...]) -> list[Column]:
    """Build summary columns: a count for each of ``kinds``, a SHA-256 of their spans, and the spans of all kinds."""
    findings = F.col("findings")
    return [
        *(
            F.size(filter_by_kind(findings, kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(findings, *kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(findings).alias("spans"),
    ]


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to SentencePiece IDs with the Unigram algorithm, and check that they decode to its text."""
    return encode_documents(
        _read_documents(spark, data_dir),
        load_model(resolve_tokenizer_path(PIECE_MODEL)),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    groups = group_near_duplicates(_read_documents(spark, data_dir))
    return groups.select("doc_id", fingerprint, "component_id", "component_size")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, whether it is kept, and the fixed or learned rule that rejected it."""
    results = judge_quality(
        _read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated toxicity score. Labels of the held-out third are excluded from training."""
    docs = _read_documents(spark, data_dir)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 12 shards, reshard to 16 balanced by bytes, and read back each one's shard and slot."""
    scratch_dir = create_scratch_dir(spark, "shards")
    resharded = reshard(
        write_shards(_read_documents(spark, data_dir), f"{scratch_dir}/12", 12),
        f"{scratch_dir}/16",
        16,
    )
    return resharded.read().select(
        "doc.doc_id",
        "size",
        F.crc32(F.coalesce("doc.text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark word overlap, exact or with up to two inserted words, and the matched items."""
    index = index_documents(_read_documents(spark, data_dir))
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return measure_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark"), slop=2
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials and high-entropy strings found in each document."""
    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id", *_span_summary(KNOWN_KINDS)
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's email and IP addresses and phone, card, account and ID numbers, with their scores."""
    scores = F.col("findings.score").cast("array<string>")
    score_columns = F.size("findings").cast("long").alias("n_spans"), F.array_join(
        scores, ","
    ).alias("scores")
    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id", *_span_summary(CERTAIN_KINDS), *score_columns
    )


def passage_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repeated passages of at least 50 words, and which of them can be removed."""
    report = find_repeated_passages(_read_documents(spark, data_dir)).withColumn(
        "has_repeat", F.col("n_repeated") > 0
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_repeated",
        "n_removable",
        "has_repeat",
        "repeated",
        "removable",
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as compressed token IDs, then read back each document's location and checksum."""
    scratch_dir = create_scratch_dir(spark, "tokens")
    write_token_files(
        _read_documents(spark, data_dir),
        scratch_dir,
        resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER),
        TokenFormat(end_id=2),
    )
    return read_token_files(spark, scratch_dir, with_ids=False)


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frequent word, its much more frequent variant at edit distance 1 (if any), and its group's root."""
    return group_spellings(extract_word_occurrences(_read_documents(spark, data_dir)))


def hard_negative_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th embedding, return its five nearest same-label neighbours, each with ten hard negatives."""
    return mine_hard_negatives(
        read_corpus_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality classifier score. Labels of the held-out third are excluded from training."""
    docs = _read_documents(spark, data_dir)
    model = quality_classifier.fit_classifier(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    predicted = (
        (F.col("score") >= quality_classifier.THRESHOLD).cast("int").alias("predicted")
    )
    scores = quality_classifier.score_quality(docs, model)
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
