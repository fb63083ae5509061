"""Fault injection for testing interrupted jobs."""

from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter


@contextmanager
def stopped_at(table: str, after_write: bool = False):
    """Inject a failure just before or after writing the table or a version of it, and assert that the block raises."""

    def inject_failure(write):
        def write_or_fail(writer, path, **options):
            if f"/{table}/" not in f"{path}/":
                return write(writer, path, **options)
            if after_write:
                write(writer, path, **options)
            raise InterruptedError("stopped for the test")

        return write_or_fail

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        for method in ("parquet", "csv"):
            patch.setattr(
                DataFrameWriter,
                method,
                inject_failure(getattr(DataFrameWriter, method)),
            )
        yield
