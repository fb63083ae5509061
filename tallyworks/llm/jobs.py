"""Clean a stored corpus with a configurable sequence of operators that filter or rewrite documents."""

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyworks.llm.corpus import read_corpus_table
from tallyworks.llm.decontamination import drop_contaminated
from tallyworks.llm.personal_data import mask_personal_data
from tallyworks.llm.quality import drop_low_quality
from tallyworks.llm.quality_classifier import drop_low_scoring, fit_classifier
from tallyworks.llm.repeated_passages import remove_repeated_passages
from tallyworks.llm.secret_scan import mask_secrets
from tallyworks.llm.simhash import drop_near_duplicates
from tallyworks.llm.toxicity import drop_toxic, fit_toxicity
from tallyworks.sources.tables import materialize_if_missing, count_table_rows

# A stage takes the Spark session, the previous stage's output, and the directory containing the other corpus tables.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _quality_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_low_quality(docs, read_corpus_table(spark, data_dir, "labels"))


def _classifier_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_low_scoring(
        docs, fit_classifier(docs, read_corpus_table(spark, data_dir, "labels"))
    )


def _toxicity_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_toxic(
        docs, fit_toxicity(docs, read_corpus_table(spark, data_dir, "labels"))
    )


def _decontamination_stage(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


CLEANING_STEPS: dict[str, Stage] = {
    "quality": _quality_stage,
    "quality-classifier": _classifier_stage,
    "toxicity": _toxicity_stage,
    "near-duplicates": lambda spark, docs, data_dir: drop_near_duplicates(docs),
    "repeated-passages": lambda spark, docs, data_dir: remove_repeated_passages(docs),
    "benchmark": _decontamination_stage,
    "secrets": lambda spark, docs, data_dir: mask_secrets(docs),
    "personal-data": lambda spark, docs, data_dir: mask_personal_data(docs),
}


def run_stages(
    spark: SparkSession,
    stages: Iterable[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> dict[str, DataFrame]:
    """Run the stages on ``documents`` in order, write each output under its name, and return the stored outputs.

    Stages with complete output are skipped, so an interrupted run resumes where it stopped. Use a new output
    directory if the documents or stages change.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    results = {}
    for name, stage in stages:
        docs = materialize_if_missing(
            spark, f"{output_dir}/{name}", partial(stage, spark, docs, data_dir)
        )
        results[name] = docs
    return results


def clean_corpus(
    spark: SparkSession, data_dir: str, output_dir: str, steps: Sequence[str]
) -> DataFrame:
    """Run the selected ``CLEANING_STEPS`` in the given order, and return each step's output folder and row count."""
    stages = [
        (f"{number}-{name}", CLEANING_STEPS[name])
        for number, name in enumerate(steps, 1)
    ]
    return count_table_rows(run_stages(spark, stages, data_dir, output_dir), "folder")
