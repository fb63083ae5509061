"""Corpus pipeline: filter toxic, near-duplicate and contaminated documents, mask secrets, and tokenize.

Each stage takes (spark, the previous stage's output, the input table directory). All but the last preserve their
input columns. Null text is treated as empty, and empty input produces empty output. Only the near-duplicate stage
deduplicates repeated rows; the others process every copy the same way.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.llm.corpus import is_held_out, read_corpus_table, resolve_tokenizer_path
from tallyworks.llm.decontamination import drop_contaminated
from tallyworks.llm.jobs import run_stages
from tallyworks.llm.queries import PIECE_MODEL
from tallyworks.llm.secret_scan import mask_secrets
from tallyworks.llm.simhash import SimHashConfig, drop_near_duplicates
from tallyworks.llm.toxicity import drop_toxic, fit_toxicity
from tallyworks.llm.unigram import encode_documents, load_model
from tallyworks.sources.folders import create_scratch_dir


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels outside the holdout set, and drop the documents it flags."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_toxic(docs, fit_toxicity(docs, labels))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, max_distance=3))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets without dropping any documents."""
    return mask_secrets(docs)


def sentencepiece(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and check that its token ids decode back to its text."""
    return encode_documents(docs, load_model(resolve_tokenizer_path(PIECE_MODEL)))


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("sentencepiece", sentencepiece),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each to Parquet under its name and reading it back for the next.

    ``output_dir`` defaults to a new scratch directory. Pass an interrupted run's directory to skip completed stages.
    """
    *_, encoded_df = run_stages(
        spark, STAGES, sf_dir, output_dir or create_scratch_dir(spark, "corpus")
    ).values()
    return encoded_df
