"""Test that corpus queries expressible in SQL match the results from DuckDB."""

import os
from pathlib import Path

import pytest

from tallyworks.llm import queries
from tests.support.compare import assert_same_rows, run_expected_sql


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_overlap,
        queries.passage_repeats,
        queries.spelling_groups,
        queries.hard_negative_triplets,
    ],
)
def test_query_matches_reference_sql(spark, query):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")
    actual = query(spark, data_dir)
    expected = run_expected_sql(data_dir, query.__name__)
    assert actual.columns == expected.schema.names
    assert_same_rows(actual, expected)
