"""Raw tables for tests. All rows built here are made up."""

import os
import random
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyworks.sources.schemas import SCHEMAS, get_table_schema

NON_NULL_COLUMNS = {
    "log_id",
    "code_id",
    "file_name",
    "row_id",
    "feed_id",
    "changed_at",
    "subscriber_id",
    "update_id",
    "release_no",
}
HOT_KEYS = {
    "delay_log": ["station", "code"],
    "delay_archive": ["station"],
    "order_lines": ["order_id", "customer_id", "product_id"],
}


def read_rows(data_dir: str | Path, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def get_file_mtimes(folder: Path) -> dict[str, int]:
    return {file.name: file.stat().st_mtime_ns for file in folder.iterdir()}


def add_file(
    data_dir: Path, table: str, rows: list[dict], schema: pa.Schema | None = None
) -> str:
    """Add one file to a raw table; columns that a row leaves out are null."""
    folder = data_dir / f"{table}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    schema = schema or to_arrow_schema(get_table_schema(table))
    # A running stream must not see the file half written, and it skips names that start with a dot.
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / ".arriving")
    (folder / ".arriving").rename(folder / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def add_rows(data_dir: Path, table: str, columns: str, *rows: tuple) -> str:
    """Add rows with the named columns to a raw table, numbered from 0 in its id column."""
    ids = [
        field.name
        for field in get_table_schema(table)
        if field.dataType.simpleString() == "bigint"
    ]
    named = (dict(zip(columns.split(), row, strict=True)) for row in rows)
    return add_file(
        data_dir,
        table,
        [dict.fromkeys(ids, number) | row for number, row in enumerate(named)],
    )


def order_lines(folder: Path, columns: str, *rows: tuple) -> str:
    """Add order lines that, unless the columns say otherwise, have real dates and an order each."""
    lines = [
        {"order_date": "1/15/2020", **dict(zip(columns.split(), row, strict=True))}
        for row in rows
    ]
    filled = [
        {"row_id": n, "order_id": f"o{n}", "ship_date": "1/1/2030", **line}
        for n, line in enumerate(lines)
    ]
    return add_file(folder, "order_lines", filled)


def add_backdated_file(data_dir: Path, table: str, rows: list[dict]) -> None:
    """Add a file that was last modified years ago, as one that is moved in from an archive would be."""
    earlier = set((data_dir / f"{table}.parquet").iterdir())
    add_file(data_dir, table, rows)
    (added,) = set((data_dir / f"{table}.parquet").iterdir()) - earlier
    os.utime(added, (10**9, 10**9))


def write_empty_tables(data_dir: Path) -> str:
    for table in SCHEMAS:
        add_file(data_dir, table, [])
    return str(data_dir)


def write_edge_case_copy(source: Path, data_dir: Path) -> str:
    for table in SCHEMAS:
        original = pq.read_table(source / f"{table}.parquet")
        rows = original.to_pylist()
        hot = {column: rows[-1][column] for column in HOT_KEYS.get(table, [])}
        for number, row in enumerate(rows):
            # Redelivered messages must stay equal, so they draw the same damage.
            dice = random.Random(f"{table}{row.get('feed_id', number)}")
            for column in row:
                if column in hot and dice.random() < 1 / 3:
                    row[column] = hot[column]
                is_key = column in NON_NULL_COLUMNS or (table, column) == (
                    "delay_codes",
                    "code",
                )
                if not is_key and dice.random() < 0.03:
                    row[column] = None
        random.Random(table).shuffle(rows)
        for part in range(3):
            add_file(data_dir, table, rows[part::3], original.schema)
    return str(data_dir)
