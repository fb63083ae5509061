"""An interpretable quality filter: two fixed rules followed by rules learned from labelled documents.

Texts are scanned once. Learning and applying rules need only their statistics, and the rules are evaluated as a single
``CASE`` expression.
"""

import operator
import string
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import WHITESPACE, to_byte_strings, chunk_by_text_bytes
from tallyworks.llm.corpus import (
    KEY,
    select_keyed_texts,
    sample_labelled_rows,
    materialize,
    exclude_documents,
)
from tallyworks.llm.decision_list import Rule, first_match, learn_rules

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
MAX_TRAINING_ROWS = 200_000

_SYMBOLS = b"#*$%&|<>"
_NOT_WORD_CHARACTERS = WHITESPACE + bytes(range(0x80, 0xC0))

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_doubled_words",
    "n_digits",
    "n_capitals",
    "n_stops",
)

# Ratio features that rules can use in addition to the word count, as (numerator, denominator) columns.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "digit_share": ("n_digits", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
}
FEATURES = (*RATIOS, "n_words")


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by repeated ``REPEAT_WINDOW``-word n-grams, including their first occurrences."""
    ngrams = list(zip(*(words[shift:] for shift in range(REPEAT_WINDOW))))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(ngram_counts.get, ngrams), np.int64) > 1
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW))))


def _compute_text_counts(text: bytes) -> dict[str, int]:
    def count_occurrences(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return {
        "n_words": len(words),
        "word_chars": len(text) - count_occurrences(_NOT_WORD_CHARACTERS),
        "n_symbols": count_occurrences(_SYMBOLS),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": len(lines),
        "n_distinct_words": len(set(words)),
        "n_doubled_words": sum(map(operator.eq, words, words[1:])),
        "n_digits": count_occurrences(string.digits.encode()),
        "n_capitals": count_occurrences(string.ascii_uppercase.encode()),
        "n_stops": count_occurrences(b".!?"),
    }


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's key, ``COUNTS`` and ``RATIOS``.

    Words are split on ASCII whitespace. All statistics are 0 for a text with no words.
    """

    def compute_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_type = pa.struct(dict.fromkeys(COUNTS, pa.int64()))
        for chunk in chunk_by_text_bytes(batches):
            counts = pa.array(
                map(_compute_text_counts, to_byte_strings(chunk["text"])), counts_type
            )
            yield pa.record_batch(
                [*chunk.select(KEY).columns, *counts.flatten()], [*KEY, *COUNTS]
            )

    text_counts = select_keyed_texts(docs).mapInArrow(
        compute_counts, ", ".join(f"{name} long" for name in (*KEY, *COUNTS))
    )
    ratios = {
        name: F.col(numerator) / F.greatest(denominator, F.lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return text_counts.withColumns(ratios)


def _fixed_rules() -> dict[str, Column]:
    return {
        "too short": F.col("n_words") < MIN_WORDS,
        "too repetitive": 100 * F.col("n_repeat_words")
        > MAX_REPEAT_PERCENT * F.col("n_words"),
    }


def learn_quality_rules(
    statistics: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> list[Rule]:
    """Learn rules that reject documents resembling those with ``labels.quality`` 0. Without any, no rules are learned.

    Training uses a sample of at most ``max_training_rows`` labelled documents. Documents that fail the fixed rules are
    excluded, because those rules are evaluated first.
    """
    candidates = statistics.filter(first_match(_fixed_rules()).isNull())
    sample = sample_labelled_rows(
        candidates, labels, "quality", max_training_rows
    ).distinct()
    rows = (
        sample.orderBy("doc_hash")
        .limit(max_training_rows)
        .select("label", *FEATURES)
        .toArrow()
    )
    return learn_rules(
        {name: rows[name].to_numpy() for name in FEATURES},
        rows["label"].to_numpy() == 0,
    )


def apply_quality_rules(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the columns ``base_failed`` (failed a fixed rule), ``kept`` and ``rejected_by`` (first matching rule)."""
    fixed_rules = _fixed_rules()
    rejected_by = first_match(
        fixed_rules | {str(rule): rule.condition() for rule in rules}
    )
    result_columns = {
        "base_failed": first_match(fixed_rules).isNotNull(),
        "kept": rejected_by.isNull(),
        "rejected_by": rejected_by,
    }
    return statistics.withColumns(result_columns)


def judge_quality(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Learn rules from the labelled rows, and return statistics and filter results for all rows.

    Null or empty text is rejected as too short.
    """
    statistics = materialize(text_statistics(docs), "text-statistics")
    return apply_quality_rules(
        statistics, learn_quality_rules(statistics, labels, max_training_rows)
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Drop the rows rejected by ``judge_quality``, preserving all columns."""
    return exclude_documents(
        docs, judge_quality(docs, labels, max_training_rows).filter("not kept")
    )
