"""Test raw CSV and workbook ingestion against standard library readers and handcrafted edge-case files."""

import csv
import datetime
import io
import random
import re
from decimal import Decimal

import pytest

from tallyworks.plans.forecast.jobs import RETURNS_SHEET, load_housing_workbooks
from tallyworks.plans.incidents.jobs import DELAY_SHEET, load_delay_workbooks
from tallyworks.plans.retail.jobs import ingest_order_files, load_order_files
from tallyworks.sources.raw_files import read_raw_files
from tallyworks.sources.schemas import get_table_schema
from tallyworks.sources.workbooks import parse_workbooks
from tallyworks.sources.xlsx import read_sheet
from tests.support.compare import assert_same_rows
from tests.support.tables import add_file, read_rows
from tests.support.xlsx import read_sheet_records, make_workbook


def try_convert(converter, value):
    try:
        return converter(value)
    except (ArithmeticError, TypeError, ValueError):
        return None


def make_date_parser(date_format: str):
    return lambda text: datetime.datetime.strptime(text, date_format).date()


def test_order_files_match_csv_module(spark, sample_dir, tmp_path):
    converters = dict.fromkeys(
        get_table_schema("order_lines").names, str
    ) | dict.fromkeys(["row_id", "quantity"], int)
    converters |= dict.fromkeys(
        ["order_date", "ship_date"], make_date_parser("%m/%d/%Y")
    )
    converters |= dict.fromkeys(["sales", "discount", "profit"], Decimal)
    expected, expected_quarantine = [], []
    for file in read_rows(sample_dir, "order_files"):
        for record in csv.DictReader(
            io.StringIO(
                (file["content"] or "").encode().decode("utf-8-sig"), newline=""
            )
        ):
            if None in record:
                expected_quarantine.append((file["file_name"],))
                continue
            fields = {
                re.sub("[ -]", "_", header.strip().lower()): text
                for header, text in record.items()
                if text
            }
            values = (
                try_convert(converter, fields[name]) if name in fields else None
                for name, converter in converters.items()
            )
            expected.append((file["file_name"], *values))
    assert_same_rows(load_order_files(spark, sample_dir, str(tmp_path)), expected)
    assert expected_quarantine
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("file_name"),
        expected_quarantine,
    )


def test_arbitrary_text_round_trips_through_quoted_csv_files(spark, tmp_path):
    rng, expected = random.Random(5), []
    for file_index in range(12):
        rows = [
            ["".join(rng.choices('a ,"\\\r\n#\xe9', k=rng.randrange(5))) for _ in "abc"]
            for _ in range(60)
        ]
        rows.append(['say "', '",\n' * 30_000, "x" * 100_000])
        expected += [[field or None for field in row] for row in rows]
        with open(
            tmp_path / f"{file_index}.csv",
            "w",
            newline="",
            encoding=["utf-8", "utf-8-sig"][file_index % 2],
        ) as file:
            quoting = csv.QUOTE_ALL if file_index % 3 == 0 else csv.QUOTE_MINIMAL
            csv.writer(file, quoting=quoting).writerows(
                [[" City", "SUB-CATEGORY ", "Product Name"], *rows]
            )
    loaded_df = ingest_order_files(
        read_raw_files(spark, f"{tmp_path}/*.csv"), str(tmp_path / "out")
    )
    assert_same_rows(loaded_df.select("city", "sub_category", "product_name"), expected)


def test_short_records_are_null_padded_and_long_records_quarantined(spark, tmp_path):
    contents = {
        "odd": '\n\r\nRow ID,Channel,Quantity,Discount\n1,web,two,10\n\n2\n3,,4,0.5,\n4,12" box,1.5,0.25',
        "header only": "Row ID\r\n",
        "empty": "",
        "null": None,
    }
    data_dir = add_file(
        tmp_path,
        "order_files",
        [{"file_name": n, "content": text} for n, text in contents.items()],
    )
    loaded_df = load_order_files(spark, data_dir, str(tmp_path)).select(
        "row_id", "quantity", "discount"
    )
    assert_same_rows(
        loaded_df, [(1, None, None), (2, None, None), (4, None, Decimal("0.25"))]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"), [("odd", "3,,4,0.5,")]
    )


def delay_cell(name: str, value):
    if name == "log_date" and isinstance(value, float):
        return datetime.date(1899, 12, 30) + datetime.timedelta(value)
    return try_convert(
        {"log_date": make_date_parser("%Y-%m-%d"), "min_delay": int}.get(
            name, lambda text: text
        ),
        value,
    )


def housing_cell(name: str, value):
    if name in ("district", "dwelling_type", "surveyed"):
        return value
    if name == "period":
        return try_convert(make_date_parser("%Y-%m"), value)
    return None if value == "nan" else try_convert(float, str(value).replace(",", ""))


@pytest.mark.parametrize(
    "table, load, layout, typed",
    [
        ("delay_workbooks", load_delay_workbooks, DELAY_SHEET, delay_cell),
        ("housing_workbooks", load_housing_workbooks, RETURNS_SHEET, housing_cell),
    ],
)
def test_workbooks_match_reference_reader(
    spark, sample_dir, tmp_path, table, load, layout, typed
):
    expected = [
        (
            file["file_name"],
            row_number,
            *(
                typed(column.name, record.get(column.header))
                for column in layout.columns
            ),
        )
        for file in read_rows(sample_dir, table)
        for row_number, record in read_sheet_records(
            file["content"], layout.sheet, layout.header_row
        ).items()
    ]
    assert expected
    assert_same_rows(load(spark, sample_dir, str(tmp_path)), expected)


@pytest.mark.parametrize("shared", [False, True])
def test_reads_first_sheet_by_trimmed_headers(spark, tmp_path, shared):
    log_rows = [
        ["Min Delay\xa0", "Remarks", " Date", "Station"],
        [5.0, None, 44197.75, " Elm & Oak "],
        [None, "", None],
        [" 7", None, "2021-02-30"],
        [2.5, None, "44197"],
        [None, "only a remark"],
        [1e12, None, 1e12],
    ]
    (tmp_path / "log.xlsx").write_bytes(
        make_workbook({"Log": log_rows, "Notes": [["Date"], [1]]}, shared)
    )
    parsed_df = parse_workbooks(read_raw_files(spark, str(tmp_path)), DELAY_SHEET)
    expected = [(2, datetime.date(2021, 1, 1), " Elm & Oak ", 5), (4, None, None, 7)]
    expected += [(row_number, None, None, None) for row_number in (5, 6, 7)]
    assert_same_rows(
        parsed_df.select("sheet_row", "log_date", "station", "min_delay"), expected
    )


def test_unreadable_workbooks_are_reported_and_skipped(spark, tmp_path):
    sheet_name = RETURNS_SHEET.sheet
    returns = [["Title"], ["Period", "Starts"], ["2017-03", " 1,200 "], ["A footnote"]]
    valid_xlsx = make_workbook({"About": [["x"]], sheet_name: returns})
    rich_text_xml = (
        "<row/><row><c t='str'><v>Surveyed</v></c></row>"
        "<row><c t='inlineStr'><is><r><t>Y</t></r><r><t>es</t></r></is></c></row>"
    )
    # Deliberately corrupt or invalid test files.
    invalid_files = {
        "cut off": valid_xlsx[:-40],
        "scrambled": valid_xlsx[:60] + bytes(300) + valid_xlsx[360:],
        "broken at the end": make_workbook({sheet_name: rich_text_xml + "<row>"}),
        "no such sheet": make_workbook({"About": [["x"]]}),
        "empty": b"",
        "null": None,
    }
    contents = {
        "good": valid_xlsx,
        "rich": make_workbook({sheet_name: rich_text_xml}),
        **invalid_files,
    }
    data_dir = add_file(
        tmp_path,
        "housing_workbooks",
        [{"file_name": n, "content": c} for n, c in contents.items()],
    )
    loaded_df = load_housing_workbooks(spark, data_dir, str(tmp_path))
    expected = [
        ("good", 3, datetime.date(2017, 3, 1), None, 1200.0),
        ("good", 4, None, None, None),
        ("rich", 3, None, "Yes", None),
    ]
    assert_same_rows(
        loaded_df.select(
            "file_name", "sheet_row", "period", "surveyed", "housing_starts"
        ),
        expected,
    )
    assert {
        row.file_name
        for row in spark.read.parquet(f"{tmp_path}/unreadable_files").collect()
    } == set(invalid_files)


@pytest.mark.parametrize(
    "table, load",
    [
        ("delay_workbooks", load_delay_workbooks),
        ("housing_workbooks", load_housing_workbooks),
    ],
)
def test_ingest_tolerates_bit_flips_in_zip_directory(spark, tmp_path, table, load):
    valid_xlsx = make_workbook(
        {RETURNS_SHEET.sheet: [["Date"], ["Period"], ["2017-03"]]}
    )
    unreadable_files = {}
    for bit in range(8 * valid_xlsx.index(b"PK\x01\x02"), 8 * len(valid_xlsx)):
        # Deliberately corrupt the file by flipping one bit.
        corrupt_xlsx = (int.from_bytes(valid_xlsx, "little") ^ 1 << bit).to_bytes(
            len(valid_xlsx), "little"
        )
        if read_sheet(corrupt_xlsx, None, 1, ["Date"])[1]:
            unreadable_files[f"bit {bit}"] = corrupt_xlsx
    files = [
        {"file_name": name, "content": content}
        for name, content in {"good": valid_xlsx, **unreadable_files}.items()
    ]
    assert {
        row.file_name
        for row in load(
            spark, add_file(tmp_path, table, files), str(tmp_path)
        ).collect()
    } == {"good"}
    assert {
        row.file_name
        for row in spark.read.parquet(f"{tmp_path}/unreadable_files").collect()
    } == set(unreadable_files)
