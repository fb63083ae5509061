"""Detect benchmark contamination by searching a positional index of the documents for benchmark word n-grams."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.llm.corpus import KEY, sanitized_text, exclude_documents
from tallyworks.llm.inverted_index import PositionalIndex, build_index, extract_words
from tallyworks.llm.spans import bind
from tallyworks.operators.joins import join_null_safe
from tallyworks.sources.folders import create_scratch_dir
from tallyworks.sources.tables import checkpoint

WINDOW_WORDS = 10


def index_documents(docs: DataFrame) -> PositionalIndex:
    """Build a positional index of the documents in the shared scratch directory."""
    return build_index(
        docs, f"{create_scratch_dir(docs.sparkSession, 'index')}/postings"
    )


def benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``item_id`` and ``phrase`` for each n-gram of ``window_words`` words in each benchmark item.

    A shorter item yields a single phrase, or none if it has no words.
    """

    def build_ngrams(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - window_words + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, window_words), " ")
        )

    phrases = F.explode(bind(extract_words(sanitized_text()), build_ngrams))
    return benchmark.select("item_id", phrases.alias("phrase")).filter(
        F.col("phrase") != ""
    )


def _newly_covered_words(condition: Column) -> Column:
    """For each match satisfying ``condition``, count the words not covered by an earlier such match in its document."""
    preceding = (
        Window.partitionBy(*KEY)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    uncovered_start = F.greatest(
        "start", F.max(F.when(condition, F.col("end"))).over(preceding)
    )
    return F.when(condition, F.greatest(F.col("end") - uncovered_start, F.lit(0)))


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return the key, ``n_words``, ``n_hit``, ``n_near``, ``item_ids`` and ``contaminated`` for each indexed row.

    ``n_hit`` counts the words covered by exact n-gram matches, and ``n_near`` those covered by matches with up to
    ``slop`` inserted words. ``item_ids`` holds the sorted, distinct ids of the items with an exact match, and
    ``contaminated`` is true if ``n_hit`` is positive. An item with a null id contributes to the counts but is not
    listed. Null texts, in either the corpus or the benchmark, have no words.
    """
    ngrams = checkpoint(benchmark_windows(benchmark, window_words).distinct())
    matches = checkpoint(index.search(ngrams, slop).distinct())
    is_exact = F.col("extra_words") == 0
    match_coverage = matches.select(
        *KEY,
        _newly_covered_words(is_exact).alias("hit"),
        _newly_covered_words(F.lit(True)).alias("near"),
    )
    doc_coverage = match_coverage.groupBy(*KEY).agg(
        F.sum("hit").alias("n_hit"), F.sum("near").alias("n_near")
    )
    exact_matches = matches.filter(is_exact).join(ngrams, "phrase")
    matched_items = exact_matches.groupBy(*KEY).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    doc_stats = checkpoint(join_null_safe(doc_coverage, matched_items, KEY, "left"))
    report = join_null_safe(index.documents(), doc_stats, KEY, "left").fillna(
        {"n_hit": 0, "n_near": 0}
    )
    return report.withColumns(
        {
            "item_ids": F.coalesce("item_ids", F.array()),
            "contaminated": F.col("n_hit") > 0,
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows containing a benchmark n-gram, preserving all columns. Duplicate rows are kept or dropped together."""
    return exclude_documents(
        docs, index_documents(docs).search(benchmark_windows(benchmark, window_words))
    )
