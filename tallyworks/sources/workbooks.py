"""Load XLSX extracts into one table. Executors unzip the files, then Spark expressions cast the cell values."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.functions.dates import ISO_DATE, ISO_MONTH, from_serial_date, parse_date
from tallyworks.functions.numbers import to_integer, to_number
from tallyworks.sources import xlsx
from tallyworks.sources.raw_files import repartition_for_parsing
from tallyworks.sources.tables import cached, write_tables

# Pickle the sheet reader by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

_CELLS_SCHEMA = "file_name string, sheet_row int, texts array<string>, numeric array<boolean>, problem string"
_BATCH_ROWS = 10_000


def text_cell(text: Column, _numeric: Column) -> Column:
    """Return the raw cell text."""
    return text


def number_cell(text: Column, _numeric: Column) -> Column:
    """Parse a numeric or text cell as a number, ignoring thousands separators."""
    return to_number(text, thousands=",")


def integer_cell(text: Column, numeric: Column) -> Column:
    """Parse an integer from a numeric or text cell."""
    number = to_number(text)
    return F.when(
        numeric, F.when(number == F.rint(number), number.try_cast("int"))
    ).otherwise(to_integer(text))


def date_cell(text: Column, numeric: Column) -> Column:
    """Parse a date from an Excel serial number or ``yyyy-MM-dd`` text."""
    return F.when(numeric, from_serial_date(to_number(text))).otherwise(
        parse_date(text, ISO_DATE)
    )


def month_cell(text: Column, _numeric: Column) -> Column:
    """Parse ``yyyy-MM`` text as the first day of that month."""
    return parse_date(text, ISO_MONTH)


@dataclass(frozen=True)
class SheetColumn:
    """A column to load: its trimmed sheet header, output column name and cell converter."""

    header: str
    name: str
    convert: Callable[[Column, Column], Column] = text_cell


@dataclass(frozen=True)
class SheetLayout:
    """The columns, sheet and header row to read from each workbook. Defaults to the first sheet."""

    columns: Sequence[SheetColumn]
    sheet: str | None = None
    header_row: int = 1


def parse_workbooks(files_df: DataFrame, layout: SheetLayout) -> DataFrame:
    """Parse each ``(file_name, content)`` workbook into one typed row per non-empty sheet row below the header.

    An unreadable file produces a single row with only its name and the error message in ``problem``.
    """
    sheet = layout.sheet
    header_row = layout.header_row
    headers = [column.header for column in layout.columns]
    schema = StructType.fromDDL(_CELLS_SCHEMA)
    row_type = pa.struct(to_arrow_schema(schema))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                rows, error = xlsx.read_sheet(
                    content.as_py(), sheet, header_row, headers
                )
                buffer += (
                    [(name, None, None, None, error)]
                    if error
                    else [(name, *row, None) for row in rows]
                )
                if len(buffer) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                    buffer = []
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    cells_df = repartition_for_parsing(
        files_df.select("file_name", "content")
    ).mapInArrow(parse_batches, schema)
    typed_columns = [
        column.convert(F.col("texts")[index], F.col("numeric")[index]).alias(
            column.name
        )
        for index, column in enumerate(layout.columns)
    ]
    return cells_df.select("file_name", "sheet_row", *typed_columns, "problem")


def ingest_workbooks(
    files_df: DataFrame, layout: SheetLayout, output_dir: str, table_name: str
) -> DataFrame:
    """Write parsed rows to ``table_name`` and parse failures to ``unreadable_files``, and return the parsed table."""
    with cached(parse_workbooks(files_df, layout)) as parsed_df:
        has_error = F.col("problem").isNotNull()
        outputs = {
            table_name: parsed_df.where(~has_error).drop("problem"),
            "unreadable_files": parsed_df.where(has_error).select(
                "file_name", "problem"
            ),
        }
        return write_tables(files_df.sparkSession, outputs, output_dir)[table_name]
