"""Helpers for inspecting physical plans and counting the rows their scans read."""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def _before_each_action(inspect: Callable[[DataFrame], None]) -> Iterator[None]:
    def wrap_action(action):
        def wrapper(instance, *args, **kwargs):
            inspect(
                (
                    instance._df if isinstance(instance, DataFrameWriter) else instance
                ).select("*")
            )
            return action(instance, *args, **kwargs)

        return wrapper

    actions = {
        DataFrame: ("checkpoint", "collect", "toArrow"),
        DataFrameWriter: ("parquet", "csv"),
    }
    with pytest.MonkeyPatch.context() as patch:
        for cls, name in (
            (cls, name) for cls, names in actions.items() for name in names
        ):
            patch.setattr(cls, name, wrap_action(getattr(cls, name)))
        yield


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Record the plan of each checkpoint, collect or write in the block, since the final result's plan omits them."""
    plans = []
    with _before_each_action(lambda df: plans.append(get_executed_plan(df))):
        yield plans


def _find_file_scans(df: DataFrame) -> list:
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    nodes = map(leaves.apply, range(leaves.size()))
    return [
        node
        for node in nodes
        if node.getClass().getSimpleName() == "FileSourceScanExec"
    ]


@contextmanager
def rows_read(folder: str) -> Iterator[Counter]:
    """Count the rows that the block's Parquet scans read from each table in ``folder``, before post-scan filters.

    To collect the counts, each scan runs an extra time in isolation with its pushed-down filters.
    """
    counts, lock = Counter(), Lock()

    def count_scanned_rows(df: DataFrame) -> None:
        for scan in _find_file_scans(df):
            _, matched, relative_path = (
                scan.relation()
                .location()
                .rootPaths()
                .head()
                .toString()
                .partition(f"{folder}/")
            )
            if matched:
                (
                    scan.executeColumnar()
                    if scan.supportsColumnar()
                    else scan.execute()
                ).count()
                with lock:
                    counts[relative_path.split("/")[0]] += (
                        scan.metrics().apply("numOutputRows").value()
                    )

    with _before_each_action(count_scanned_rows):
        yield counts
