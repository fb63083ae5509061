"""Test that operators that shuffle by key account for every row under heavy duplication, with null and non-null IDs."""

import pytest

from tallyworks.llm.decontamination import measure_contamination, index_documents
from tallyworks.llm.simhash import group_near_duplicates
from tallyworks.llm.spelling import group_spellings, extract_word_occurrences
from tests.llm.support import to_multiset

COPIES = 100_000


@pytest.fixture
def docs(spark):
    return spark.range(2 * COPIES).selectExpr(
        "nullif(id % 2, 0) AS doc_id", "'always the same words' AS text"
    )


def count_by_columns(df, *columns: str) -> set[tuple]:
    return set(to_multiset(df.groupBy(*columns).count(), "*"))


def test_near_duplicate_groups(docs):
    assert count_by_columns(group_near_duplicates(docs), "doc_id", "component_id") == {
        (1, 1, COPIES),
        (None, 1, COPIES),
    }


def test_contamination(spark, docs):
    report = measure_contamination(
        index_documents(docs), spark.sql("SELECT 5 AS item_id, 'same words' AS text")
    )
    assert count_by_columns(report, "doc_id", "n_hit") == {
        (1, 2, COPIES),
        (None, 2, COPIES),
    }


def test_spelling_groups(docs):
    assert to_multiset(
        group_spellings(extract_word_occurrences(docs)), "word", "n"
    ) == {("always", 2 * COPIES): 1}
