"""Analytics pipelines, with one package per domain.

Each package contains DataFrame transformations, ``jobs`` that read from and write to given paths, and ``queries``:
functions that take ``(spark, data_dir)`` and run one analysis on a directory of raw tables. Its ``expected``
directory contains the equivalent DuckDB SQL, used by the tests.
"""
