"""Group spelling variants under their canonical form, based on corpus frequency.

Texts are scanned once and word counts are aggregated map-side. All later steps operate on the vocabulary.
"""

import string
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.components import find_component_roots
from tallyworks.llm.corpus import select_keyed_texts
from tallyworks.llm.permuterm import find_similar_words
from tallyworks.operators.ranking import with_position
from tallyworks.sources.tables import checkpoint

# ASCII letters plus the Latin-1 letter range.
LETTERS = r"[A-Za-zÀ-ÿ]"


@dataclass(frozen=True)
class SpellingConfig:
    """Thresholds for grouping spelling variants.

    A word needs at least ``min_length`` code points and ``min_count`` occurrences. Its preferred form must be at least
    ``dominance`` times as frequent.
    """

    min_length: int = 6
    min_count: int = 5
    dominance: float = 5

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.dominance <= 1:
            raise ValueError(f"Out of range: {self}")


def extract_word_occurrences(
    docs: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, lowercasing only A-Z.

    Null texts produce no rows, and duplicate rows are not deduplicated.
    """
    tokens = F.regexp_extract_all(
        "text", F.lit(f"{LETTERS}{{{config.min_length},}}"), 0
    )
    token = F.col("run")
    ascii_lowered = F.translate(token, string.ascii_uppercase, string.ascii_lowercase)
    lowered = F.when(
        F.octet_length(token) == F.length(token), F.lower(token)
    ).otherwise(ascii_lowered)
    return (
        select_keyed_texts(docs)
        .select("doc_id", F.explode(tokens).alias("run"))
        .select("doc_id", lowered.alias("word"))
    )


def _ranked_vocabulary(occurrences: DataFrame, config: SpellingConfig) -> DataFrame:
    """Return each eligible ``word`` with its count ``n`` and its ``rank`` by descending count, then code point order."""
    counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    words = counts.filter(
        (F.col("n") >= config.min_count) & (F.length("word") >= config.min_length)
    )
    return with_position(words, [F.desc("n"), "word"]).select(
        "word", "n", F.col("position").alias("rank")
    )


def group_spellings(
    occurrences: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return one row per distinct non-null ``word`` that meets the length and frequency thresholds.

    ``n`` is the word's count and ``n_near`` is the number of words at Levenshtein distance 1, in code points. The most
    frequent of those, with ties broken by code point order, is its ``form`` if it meets the ``dominance`` ratio;
    otherwise ``form`` and ``form_n`` are null. Following forms transitively gives ``root``, which identifies the group.
    """
    vocabulary = _ranked_vocabulary(occurrences, config)
    with_neighbours = vocabulary.join(find_similar_words(vocabulary), "rank", "left")
    is_dominant = (F.col("form_rank") == F.col("best_rank")) & (
        F.col("form_n") >= config.dominance * F.col("n")
    )
    with_forms = checkpoint(
        with_neighbours.join(
            vocabulary.toDF("form", "form_n", "form_rank"), is_dominant, "left"
        )
    )

    # A form always has a smaller rank than its variants, so the root of each tree is its minimum rank.
    roots = find_component_roots(
        with_forms.filter("form IS NOT NULL").selectExpr(
            "rank AS node", "form_rank AS parent"
        )
    )
    root_words = roots.join(vocabulary, F.col("root") == F.col("rank")).selectExpr(
        "node AS rank", "word AS root"
    )
    return with_forms.join(root_words, "rank", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        F.zeroifnull("n_near").alias("n_near"),
        "form_n",
    )
