"""Ingest CSV and XLSX source files into the raw Parquet tables that the analyses read."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType

from tallyworks.functions.dates import ISO_DATE, ISO_MONTH, US_DATE
from tallyworks.operators.ranking import with_position
from tallyworks.sources.csv_records import numbered_records
from tallyworks.sources.date_layouts import (
    summarize_parse_outcomes,
    count_parse_outcomes,
    build_date_parsers,
    normalize_dates,
)
from tallyworks.sources.raw_files import read_raw_files
from tallyworks.sources.schemas import get_table_schema
from tallyworks.sources.tables import read_table, staged, get_table_path, write_table
from tallyworks.sources.workbooks import (
    SheetColumn,
    SheetLayout,
    date_cell,
    integer_cell,
    parse_workbooks,
    text_cell,
)

_log = logging.getLogger(__name__)

# Formats that downstream analyses expect for dates stored as strings in raw tables.
_DATE_FORMATS_BY_COLUMN = {
    "order_date": US_DATE,
    "ship_date": US_DATE,
    "log_date": ISO_DATE,
    "report_month": ISO_MONTH,
}
_ORDER_DATE_COLUMNS = ("order_date", "ship_date")

UNPARSED_DATES_DIR = "lost_dates"


def _store(
    df: DataFrame, data_dir: str, table: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new raw table with its declared schema. Missing columns and values that fail to cast become null.

    If the table's numeric ID is missing, zero-based IDs are generated in ``order_by`` order, or else from ``record_no``.
    """
    schema = get_table_schema(table)
    source_cols = {name: F.col(name) for name in schema.names if name in df.columns}
    if not source_cols:
        raise ValueError(
            f"None of the columns {df.columns} belongs to {table}, which has {schema.names}."
        )
    if schema[0].dataType == LongType() and schema[0].name not in source_cols:
        if order_by:
            df = with_position(df.select(*source_cols, *order_by), order_by)
        source_cols[schema[0].name] = F.col("position" if order_by else "record_no") - 1
    if missing_cols := [name for name in schema.names if name not in source_cols]:
        _log.warning(
            "The files have no column for %s, so these are null in %s.",
            ", ".join(missing_cols),
            table,
        )
    typed_cols = [
        source_cols.get(field.name, F.lit(None))
        .try_cast(field.dataType)
        .alias(field.name)
        for field in schema
    ]
    df.select(typed_cols).write.parquet(get_table_path(data_dir, table))
    return read_table(df.sparkSession, data_dir, table)


def report_unparsed_dates(
    outcomes_df: DataFrame, extract_col: str, data_dir: str, table: str
) -> None:
    """Write per-extract date parsing counts to ``lost_dates/<table>``, and warn if any dates failed to parse."""
    report_dir = f"{data_dir}/{UNPARSED_DATES_DIR}/{table}"
    if (
        unparsed_count := write_table(
            summarize_parse_outcomes(outcomes_df, extract_col), report_dir
        )
        .agg(F.sum("lost"))
        .first()[0]
    ):
        _log.warning(
            "%d dates fit no layout and are null in %s. They are counted by file in %s.",
            unparsed_count,
            table,
            report_dir,
        )


def import_csv(
    spark: SparkSession,
    source: str,
    data_dir: str,
    table: str,
    column_mapping: Mapping[str, str],
    single_line: bool = False,
    added_layouts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Import CSV files into a raw table. All files must share the same header, or the import fails.

    ``column_mapping`` maps headers to column names; other headers are matched in snake case. If there is no ID column,
    rows are numbered by file name and position in the file. Set ``single_line`` if no field contains a line break, so
    that large files can be read in parallel. Each file's order dates may use M/d/yyyy, yyyy-MM-dd, spreadsheet serial
    numbers or a custom format from ``added_layouts``. Unparseable dates are reported.
    """
    parsers = build_date_parsers(added_layouts)
    with numbered_records(
        spark, source, columns=column_mapping, single_line=single_line
    ) as df:
        if not (
            date_cols := [name for name in _ORDER_DATE_COLUMNS if name in df.columns]
        ):
            return _store(df, data_dir, table)
        df = normalize_dates(df.drop("layout"), "extract", date_cols, parsers)
        imported_df = _store(df, data_dir, table)
        report_unparsed_dates(
            count_parse_outcomes(df, "extract", date_cols), "extract", data_dir, table
        )
        return imported_df


def _format_date_cell(layout: str, text: Column, numeric: Column) -> Column:
    """Format date cells and ``yyyy-MM-dd`` strings with the ``layout`` pattern, leaving other values unchanged."""
    return F.coalesce(F.date_format(date_cell(text, numeric), layout), text)


def import_workbooks(
    spark: SparkSession,
    source: str,
    data_dir: str,
    table: str,
    column_mapping: Mapping[str, str],
    sheet: str | None = None,
    header_row: int = 1,
) -> DataFrame:
    """Import one sheet from each workbook into a raw table. Any invalid file fails the import.

    ``column_mapping`` selects the headers to import and maps them to column names.
    """
    schema = get_table_schema(table)
    parsers_by_type = {DateType(): date_cell, IntegerType(): integer_cell}
    parsers_by_name = {
        name: partial(_format_date_cell, date_format)
        for name, date_format in _DATE_FORMATS_BY_COLUMN.items()
    }
    sheet_cols = [
        SheetColumn(
            header,
            name,
            parsers_by_type.get(
                schema[name].dataType, parsers_by_name.get(name, text_cell)
            ),
        )
        for header, name in column_mapping.items()
    ]
    parsed_df = parse_workbooks(
        read_raw_files(spark, source), SheetLayout(sheet_cols, sheet, header_row)
    )
    is_readable = F.assert_true(
        F.col("problem").isNull(), F.concat_ws(": ", "file_name", "problem")
    ).isNull()
    with staged(parsed_df.filter(is_readable)) as df:
        return _store(df, data_dir, table, ["file_name", "sheet_row"])


def import_raw_files(
    spark: SparkSession, source: str, data_dir: str, table: str
) -> DataFrame:
    """Import files unparsed, for jobs that load heterogeneous extracts and quarantine the invalid ones."""
    return _store(read_raw_files(spark, source), data_dir, table)
