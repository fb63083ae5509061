"""Tests for the corpus helpers shared by several operators."""

import pytest
from pyspark.sql import functions as F

from tallyworks.llm import corpus
from tallyworks.operators.rows import literal_table
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_retains_documents,
    to_multiset,
    documents,
)
from tests.support.plans import get_executed_plan


def test_training_sample_is_capped_and_independent_of_partitioning(spark):
    docs = spark.range(3000).toDF("doc_id")
    labels = spark.range(1000, 9000).selectExpr("id AS doc_id", "id % 2 AS toxic")
    first, second = (
        corpus.sample_labelled_rows(docs.repartition(n), labels, "toxic", 100).collect()
        for n in (1, 5)
    )
    assert len(first) == 100 and set(first) == set(second)
    assert all(row.label == row.doc_id % 2 for row in first)


def test_ignores_invalid_labels_and_resolves_conflicts_as_positive(spark):
    label_rows = [
        (0, "0"),
        (1, "0"),
        (1, "1"),
        (2, "maybe"),
        (3, "2"),
        (4, None),
        (None, "1"),
        (99, "1"),
    ]
    labels = literal_table(spark, label_rows, "doc_id long, toxic string").withColumn(
        "label", F.lit("extra")
    )
    sample = corpus.sample_labelled_rows(
        spark.range(9).toDF("doc_id"), labels, "toxic", 2
    )
    assert to_multiset(sample, "doc_id", "label") == {(0, 0): 1, (1, 1): 1}


@pytest.mark.parametrize(
    "limit, join", [(0, "SortMergeJoin"), (100, "BroadcastHashJoin")]
)
def test_broadcasts_rejected_keys_only_within_row_limit(
    spark, monkeypatch, limit, join
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", limit)
    docs = documents(session, EDGE_CASE_DOCUMENTS)
    retained_df = corpus.exclude_documents(
        docs, corpus.select_keyed_texts(docs).filter(F.length("text") % 2 == 0)
    )
    assert join in get_executed_plan(retained_df)
    assert_retains_documents(
        retained_df, docs, [row for row in EDGE_CASE_DOCUMENTS if len(row[1] or "") % 2]
    )


def test_invalid_utf8_is_read_as_replacement_character(spark):
    # The text deliberately contains an invalid UTF-8 byte.
    docs = spark.sql("SELECT 1 AS doc_id, string(x'61ff62') AS text")
    assert corpus.select_keyed_texts(docs).first().text == "a�b"
