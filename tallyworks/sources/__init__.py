"""Data I/O: table schemas, Parquet and CSV tables, raw file extracts and scratch storage."""
