"""Helpers for comparing results regardless of row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyworks.plans.expected_sql import expected_sql

Rows = DataFrame | pa.Table | Iterable[tuple]


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                conn.read_parquet(
                    f"{path}/*.parquet" if path.is_dir() else str(path)
                ).create_view(path.stem)
        return pa.table(conn.sql(statement))


def run_expected_sql(data_dir: str, query_name: str) -> pa.Table:
    return run_sql(data_dir, expected_sql(query_name))


def to_sorted_rows(rows: Rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (i, repr(value))
            for i, value in enumerate(row)
            if not isinstance(value, float | None)
        ]
        return exact_values, [
            (i, value) for i, value in enumerate(row) if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-12) -> None:
    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, query_name: str) -> None:
    actual = df.toArrow()
    expected = run_expected_sql(data_dir, query_name)
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} instead of {expected.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} instead of {expected.schema.types}"
    assert_same_rows(actual, expected)
