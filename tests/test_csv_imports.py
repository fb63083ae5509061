"""Tests for parallel reads of large CSV files and custom date formats. All order lines are synthetic."""

import csv
import datetime
import random
from decimal import Decimal

import pytest

from tallyworks.cli import main
from tallyworks.plans.dashboard.queries import kpi_monthly
from tallyworks.plans.retail import jobs
from tallyworks.sources.csv_records import numbered_records
from tallyworks.sources.csv_tables import read_csv
from tallyworks.sources.imports import import_csv
from tallyworks.sources.schemas import get_table_schema
from tallyworks.sources.tables import read_table
from tests.support.compare import assert_same_rows
from tests.support.plans import recorded_plans
from tests.support.stops import stopped_at

EDGE_CASE_NAMES = [
    'say "hi", twice',
    " padded ",
    "back\\",
    '\\"',
    "東京 😀",
    "#007",
    "x" * 5000,
    "null",
    None,
]


@pytest.fixture(scope="module")
def small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "40k")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    return session


def write_orders(path, lines: list[dict], **dialect) -> list[tuple]:
    """Write order lines to CSV with the raw source headers and return them as tuples in schema order."""
    columns = get_table_schema("order_lines").names
    rows = [tuple(line.get(name) for name in columns) for line in lines]
    with open(path, "w", newline="", encoding=dialect.pop("encoding", "utf-8")) as file:
        csv.writer(file, **dialect).writerows(
            [[name.replace("_", " ").title() for name in columns], *rows]
        )
    return rows


def make_edge_case_lines(count: int) -> list[dict]:
    rng = random.Random(0)
    dates = {"order_date": "01/2/2020", "ship_date": "1/3/2020"}
    return [
        {
            "row_id": rng.randrange(50),
            "postal_code": "00501",
            "product_name": rng.choice(EDGE_CASE_NAMES),
        }
        | rng.choice([dates, dates, {"order_date": "soon"}])
        | rng.choice(
            [
                {
                    "sales": Decimal("-12.3450"),
                    "quantity": 3,
                    "discount": Decimal("0.15"),
                },
                {},
            ]
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "dialect",
    [{"lineterminator": "\n"}, {"lineterminator": "\r\n", "encoding": "utf-8-sig"}],
)
@pytest.mark.parametrize("single_line", [True, False])
def test_rows_and_record_numbers_are_independent_of_input_splits(
    small_splits, tmp_path, single_line, dialect
):
    source = tmp_path / "orders.csv"
    rows = write_orders(source, [*make_edge_case_lines(1000), {}, {}], **dialect)
    num_partitions = read_csv(
        small_splits, str(source), single_line=single_line
    ).rdd.getNumPartitions()
    assert num_partitions > 10 if single_line else num_partitions == 1

    with recorded_plans() as plans:
        imported_df = jobs.import_order_csv(
            small_splits, str(source), str(tmp_path), single_line
        )
    assert_same_rows(
        imported_df, [(number, *row) for number, row in enumerate(rows, 1)]
    )
    assert not any("product_name" in plan and "partitioning" in plan for plan in plans)


def test_import_rerun_overwrites_table_and_feeds_retail_jobs(spark, tmp_path):
    source = tmp_path / "orders.csv"
    data_dir = f"{tmp_path}/data"
    write_orders(source, [])
    with stopped_at("order_lines.parquet", after_write=True):
        jobs.import_order_csv(spark, str(source), data_dir, single_line=True)
    rows = write_orders(source, make_edge_case_lines(30))
    main(["job", "order-csv", str(source), data_dir, "--single-line"])
    counts = dict(jobs.build_tables(spark, data_dir, f"{tmp_path}/tables").collect())
    assert (counts["order_items"] + counts["rejects"], counts["rejects"]) == (
        30,
        sum("soon" in row for row in rows),
    )


@pytest.mark.parametrize("single_line", [True, False])
def test_ids_are_sequential_across_splits_in_filename_order_and_skip_blank_lines(
    small_splits, tmp_path, single_line
):
    row_counts = {"a.csv": 9000, "b.csv": 0, "c.csv": 3, "d.csv": 5000}
    for name, count in row_counts.items():
        lines = [f"{name} {n},junk" + "\n\n  " * (n % 1000 == 2) for n in range(count)]
        (tmp_path / name).write_text("\n".join(["Station,Min Delay", *lines]))
    imported_df = import_csv(
        small_splits, f"{tmp_path}/*.csv", str(tmp_path), "delay_log", {}, single_line
    )
    expected = enumerate(
        f"{name} {n}" for name, count in row_counts.items() for n in range(count)
    )
    assert_same_rows(imported_df.select("log_id", "station"), expected)


def test_single_line_import_fails_on_multiline_record(spark, tmp_path):
    write_orders(tmp_path / "orders.csv", [{"row_id": 1, "product_name": "two\nlines"}])
    with pytest.raises(Exception, match="orders.csv seems to hold a line break"):
        jobs.import_order_csv(
            spark, f"{tmp_path}/orders.csv", str(tmp_path), single_line=True
        )
    assert not (tmp_path / "order_lines.parquet").exists()


@pytest.mark.parametrize("single_line", [True, False])
def test_unescaped_quote_in_malformed_record_is_not_treated_as_line_break(
    spark, tmp_path, single_line
):
    lines = [
        'many,12" ruler,A',
        '2,3" nail',
        '3,"a, ""b""",5" tack,extra',
        f'junk,{"x" * 200_000}",B',
    ]
    (tmp_path / "in.csv").write_text("\n".join(["Quantity,Product Name,City", *lines]))
    expected = [
        (None, '12" ruler', "A"),
        (2, '3" nail', None),
        (3, 'a, "b"', '5" tack'),
        (None, lines[3][5:-2], "B"),
    ]
    with numbered_records(
        spark, f"{tmp_path}/in.csv", get_table_schema("order_lines"), {}, single_line
    ) as records_df:
        assert_same_rows(
            records_df.drop("extract"),
            [(*row, number) for number, row in enumerate(expected, 1)],
        )


@pytest.mark.parametrize(
    "record",
    [
        '"a\nb",x,y',
        'x,"a, ""b""\nc",y',
        'x,y,"a\n\nb, ""c"""',
        'x,y,"a\n"',
        '2",y,"\nb"',
    ],
)
def test_detects_line_break_in_any_column(spark, tmp_path, record):
    (tmp_path / "in.csv").write_text(f"Station,Code,Line\n{record}\n")
    with pytest.raises(Exception, match="seems to hold a line break"):
        import_csv(
            spark,
            f"{tmp_path}/in.csv",
            str(tmp_path),
            "delay_log",
            {},
            single_line=True,
        )


def test_schema_is_applied_by_header_name_and_missing_column_is_reported(
    spark, tmp_path
):
    (tmp_path / "in.csv").write_text("Quantity,Note.1,Row ID\nmany,007,5\n2,,6\n")
    with numbered_records(
        spark, f"{tmp_path}/in.csv", get_table_schema("order_lines")
    ) as records_df:
        assert_same_rows(
            records_df.drop("extract"), [(None, "007", 5, 1), (2, None, 6, 2)]
        )
    with pytest.raises(ValueError, match="no column for order_id"):
        jobs.import_order_csv(spark, f"{tmp_path}/in.csv", str(tmp_path))


def test_custom_date_formats_are_timezone_independent_and_parse_failures_are_counted(
    spark, tmp_path
):
    # Samoa skipped 30 December 2011.
    session, date = spark.newSession(), datetime.date
    session.conf.set("spark.sql.session.timeZone", "Pacific/Apia")
    extracts = {
        "a": [
            ("2011-12-30 23:30:00", "2011-12-31 24:00:00"),
            ("2011-12-30 00:00:00", None),
        ],
        "b": [("13/01/2020", "2/3/2020"), ("1/13/2020", ""), ("14/1/2020", "soon")],
        "c": [("2020.01.02", "1/3/2020")],
    }
    for name, dates in extracts.items():
        write_orders(
            tmp_path / f"{name}.csv",
            [
                {"order_date": order_date, "ship_date": ship_date}
                for order_date, ship_date in dates
            ],
        )
    custom_formats = {"timestamp": "yyyy-MM-dd HH:mm:ss", "day_first": "d/M/yyyy"}

    with stopped_at("lost_dates"):
        jobs.import_dated_extracts(session, f"{tmp_path}/*.csv", f"{tmp_path}/data")
    outcomes_df = jobs.import_dated_extracts(
        session, f"{tmp_path}/*.csv", f"{tmp_path}/data", custom_formats
    )
    expected_parsed = [
        ("timestamp", "order_date", date(2011, 12, 30), 2),
        ("day_first", "order_date", date(2020, 1, 13), 1),
        ("day_first", "order_date", date(2020, 1, 14), 1),
        ("day_first", "ship_date", date(2020, 3, 2), 1),
        ("slash", "ship_date", date(2020, 1, 3), 1),
    ]
    assert_same_rows(
        outcomes_df.filter("outcome = 'read'").drop("extract", "outcome"),
        expected_parsed,
    )
    expected_counts = [
        ("timestamp", "order_date", 2, 0, 0),
        ("timestamp", "ship_date", 0, 1, 1),
        ("day_first", "order_date", 2, 0, 1),
        ("day_first", "ship_date", 1, 1, 1),
        ("slash", "order_date", 0, 0, 1),
        ("slash", "ship_date", 1, 0, 0),
    ]
    assert_same_rows(
        session.read.parquet(f"{tmp_path}/data/lost_dates/order_lines").drop("extract"),
        expected_counts,
    )
    unparsed_df = (
        session.read.parquet(f"{tmp_path}/data/order_lines.parquet")
        .select("order_date_unread")
        .na.drop()
    )
    assert_same_rows(unparsed_df, [("1/13/2020",), ("2020.01.02",)])
    assert {row.month for row in kpi_monthly(spark, f"{tmp_path}/data").collect()} == {
        "2011-12",
        "2020-01",
    }


def test_generic_import_warns_on_unparsed_dates_unless_format_is_provided(
    spark, tmp_path, caplog
):
    (tmp_path / "in.csv").write_text(
        "Order Date\n2019-03-05 00:00:00\n2019-03-06 17:45:10\n"
    )
    source = f"{tmp_path}/in.csv"
    import_csv(spark, source, f"{tmp_path}/first", "order_lines", {})
    assert "2 dates fit no layout" in caplog.text

    caplog.clear()
    main(
        [
            "import",
            "order_lines",
            f"{tmp_path}/second",
            source,
            "--date-layouts",
            "t=yyyy-MM-dd HH:mm:ss",
        ]
    )
    imported_df = read_table(spark, f"{tmp_path}/second", "order_lines")
    assert_same_rows(
        imported_df.select("row_id", "order_date"), enumerate(["3/5/2019", "3/6/2019"])
    )
    assert "fit no layout" not in caplog.text
    with pytest.raises(ValueError, match="iso are the standard ones"):
        import_csv(
            spark,
            source,
            f"{tmp_path}/third",
            "order_lines",
            {},
            added_layouts={"iso": "d.M.yyyy"},
        )
