"""Small synthetic corpora and helpers for the tests."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.rows import literal_table

Document = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "doc",
    "doc_hash",
    "score",
    "features",
    "label",
    "fingerprint",
    "count",
    "start",
    "file",
    "a.b",
)


def make_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random lowercase words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(make_word(rng.randrange(vocabulary)) for _ in range(num_words))


def make_word(word_id: int) -> str:
    return "".join(
        "bdgkmnprst"[int(digit)] + "aeiou"[int(digit) % 5] for digit in str(word_id)
    )


EDGE_CASE_DOCUMENTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\v\f\r "),
    (9004, "one"),
    (9005, "Two  WORDS\n"),
    (9006, "Été\u00a0ÉTÉ 東京 😀 e\u0301 \x00 \ufeff \u2028 ▁ <s> <|endoftext|> it's"),
    (9007, make_text(1, 70)),
    (9007, make_text(1, 70)),
    (9008, make_text(2, 70)),
    (9008, make_text(3, 70)),
    (None, make_text(4, 70)),
    (None, None),
    (-(2**63), make_text(5, 12)),
    (2**63 - 1, make_text(6, 40_000)),
]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a multi-partition documents DataFrame with the standard metadata columns and ``CLASHING_COLUMNS``."""
    docs_df = literal_table(spark, rows, "doc_id long, text string").repartition(3)
    metadata_columns = {
        "lang": F.lit(None).cast("string"),
        "source": F.lit("made up"),
        "n_chars": F.length("text").cast("long"),
    }
    return docs_df.withColumns(
        metadata_columns | dict.fromkeys(CLASHING_COLUMNS, F.lit("extra"))
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns).collect()))


def assert_retains_documents(
    result_df: DataFrame, input_df: DataFrame, expected: Iterable[Document]
) -> None:
    """Assert that the result contains exactly the expected documents and preserves all input columns."""
    assert result_df.dtypes == input_df.dtypes
    assert Counter(result_df.collect()) == Counter(
        documents(input_df.sparkSession, expected).collect()
    )
