import csv
import datetime
import random
from itertools import product
from types import SimpleNamespace

import pytest

from tallyworks.operators.rows import literal_table
from tallyworks.sources import folders
from tallyworks.sources.csv_tables import describe_exports, write_csv
from tallyworks.sources.imports import import_csv, import_workbooks
from tallyworks.sources.keyed_table import KeyedTable
from tallyworks.sources.sorted_files import by_hash
from tallyworks.sources.tables import write_bucketed, write_table
from tests.support.compare import assert_same_rows
from tests.support.plans import get_executed_plan
from tests.support.xlsx import make_workbook

KEY_VALUE_SCHEMA = "key string, value int"


def test_csv_export_round_trips_edge_case_strings(spark, tmp_path):
    texts = ["".join(chars) for chars in product('a ,"\\\r\n#\t', repeat=3)]
    texts += [
        "\N{SNOWMAN}" * 5000,
        '"',
        "null",
        "NaN",
        "left",
        "\N{BYTE ORDER MARK}x",
        "\xa0",
        " ",
        "",
        None,
    ]
    rows = [(text, text) for text in texts] + [(" ", None), ("left", "right")]
    exported_df = write_csv(
        literal_table(spark, rows, "left string, right string"),
        str(tmp_path / "export"),
    )
    assert_same_rows(exported_df, [[text or None for text in row] for row in rows])

    records = []
    for path in (tmp_path / "export").glob("*.csv"):
        with open(path, newline="", encoding="utf-8") as file:
            records += list(csv.reader(file))[1:]
    assert_same_rows(records, [[text or "" for text in row] for row in rows])


def test_csv_export_round_trips_numbers_as_plain_decimals(spark, tmp_path):
    texts = [
        "12345678.0",
        "0.0004",
        "-0.0421",
        "0.0",
        "-0.00000000012345678901234568",
        "1" + "0" * 30 + ".0",
        "",
    ]
    rows = [(index, float(text) if text else None) for index, text in enumerate(texts)]
    exported_df = write_csv(
        literal_table(spark, rows, "place int, number double").coalesce(1),
        str(tmp_path),
    )
    assert sorted(map(tuple, exported_df.collect())) == rows
    (file,) = tmp_path.glob("*.csv")
    assert file.read_text().splitlines()[1:] == [
        f"{index},{text}" for index, text in enumerate(texts)
    ]


def test_empty_export_overwrites_previous_export_and_keeps_header(spark, tmp_path):
    for rows in ([("a", 1)], []):
        write_csv(literal_table(spark, rows, KEY_VALUE_SCHEMA), str(tmp_path / "pairs"))
        assert_same_rows(
            describe_exports(spark, str(tmp_path), ["pairs"], "name"),
            [("pairs", len(rows), "key,value")],
        )


def test_headerless_export_keeps_first_row(spark, tmp_path):
    rows = [("a", 1), ("b", 2)]
    assert_same_rows(
        write_csv(
            literal_table(spark, rows, KEY_VALUE_SCHEMA), str(tmp_path), header=False
        ),
        rows,
    )
    assert sorted(
        "".join(file.read_text() for file in tmp_path.glob("*.csv")).splitlines()
    ) == ["a,1", "b,2"]


@pytest.mark.parametrize("write", [write_csv, write_table])
def test_write_does_not_overwrite_unrelated_files(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_csv_import_maps_columns_by_header_and_assigns_sequential_ids(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "Date,Min Delay,Bound, Line\n2024-01-02,4,N,YU\nsoon,many,S,\n"
    )
    df = import_csv(
        spark,
        str(tmp_path / "in.csv"),
        str(tmp_path),
        "delay_log",
        {"Date": "log_date"},
    )
    expected = [(0, "2024-01-02", None, 4, "YU"), (1, "soon", None, None, None)]
    assert_same_rows(
        df.select("log_id", "log_date", "station", "min_delay", "line"), expected
    )


def test_csv_import_assigns_ids_in_filename_order_and_allows_per_file_date_formats(
    spark, tmp_path
):
    dates = {
        "a_small.csv": ["2019-03-04"],
        "b_large.csv": ["3/5/2020", "soon"] * 50,
        "c.csv": ["44261", "44262"],
    }
    (tmp_path / "in").mkdir()
    for name, values in dates.items():
        (tmp_path / "in" / name).write_text("\n".join(["Order Date", *values]))
    df = import_csv(spark, f"{tmp_path}/in", str(tmp_path), "order_lines", {})
    expected = ["3/4/2019", *["3/5/2020", None] * 50, "3/6/2021", "3/7/2021"]
    assert_same_rows(df.select("row_id", "order_date"), enumerate(expected))


def test_csv_import_rejects_inconsistent_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Order ID,City\no1,Elm\n")
    (tmp_path / "b.csv").write_text("City,Order ID\nOak,o2\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        import_csv(spark, f"{tmp_path}/*.csv", str(tmp_path), "order_lines", {})
    assert not (tmp_path / "order_lines.parquet").exists()


def test_workbook_import_normalizes_dates_to_target_column_format(spark, tmp_path):
    (tmp_path / "in.xlsx").write_bytes(
        make_workbook(
            {"Orders": [["Ordered"], [44197.5], ["2021-01-02"], ["1/3/2021"]]}
        )
    )
    df = import_workbooks(
        spark,
        f"{tmp_path}/in.xlsx",
        str(tmp_path),
        "order_lines",
        {"Ordered": "order_date"},
    )
    assert_same_rows(
        df.select("row_id", "order_date"),
        enumerate(["1/1/2021", "1/2/2021", "1/3/2021"]),
    )


def test_workbook_import_succeeds_unless_any_file_is_corrupt(spark, tmp_path):
    source = f"{tmp_path}/*.xlsx"
    column_mapping = {"When": "log_date", "Minutes": "min_delay"}
    (tmp_path / "good.xlsx").write_bytes(
        make_workbook({"Log": [["When", "Minutes"], [44197, 3.0]]})
    )
    df = import_workbooks(
        spark, source, f"{tmp_path}/first", "delay_archive", column_mapping
    )
    assert_same_rows(
        df.select("log_date", "min_delay", "line"),
        [(datetime.date(2021, 1, 1), 3, None)],
    )

    # Simulate a corrupt workbook.
    (tmp_path / "bad.xlsx").write_bytes(b"not a workbook")
    with pytest.raises(Exception, match="bad.xlsx: damaged file"):
        import_workbooks(
            spark, source, f"{tmp_path}/second", "delay_archive", column_mapping
        )


def test_identically_bucketed_tables_join_without_shuffle(spark, tmp_path):
    left, right = (
        write_bucketed(spark.range(50), name, str(tmp_path / name), "id", 4)
        for name in ("these", "those")
    )
    joined_df = left.hint("merge").join(right, "id")
    assert "Exchange" not in get_executed_plan(joined_df)
    assert joined_df.count() == 50


def test_scratch_dirs_are_created_under_configured_root(spark):
    first, second = (folders.create_scratch_dir(spark, "test") for _ in range(2))
    assert first != second and first.startswith(
        spark.conf.get(folders.SCRATCH_DIR_CONFIG_KEY)
    )


def test_cluster_requires_configured_scratch_root():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=folders.SCRATCH_DIR_CONFIG_KEY):
        folders.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "options, superseded",
    [
        ({}, ["0000000000-full", "0000000001-changes", "0000000002-changes"]),
        ({"max_changed_share": 100}, ["0000000001-changes", "0000000002-changes"]),
    ],
)
def test_keyed_table_behaves_like_versioned_dict(spark, tmp_path, options, superseded):
    rng = random.Random(2)
    keys = [None, *"abcde"]
    states = [{}]
    for version in range(6):
        table = KeyedTable(
            spark,
            str(tmp_path),
            ["key"],
            KEY_VALUE_SCHEMA,
            by_hash("key"),
            max_change_sets=2,
            **options,
        )
        deletes, upserts = dict.fromkeys(rng.sample(keys, 2)), dict.fromkeys(
            rng.sample(keys, 3), version
        )
        table.commit(
            version,
            *(
                literal_table(spark, rows.items(), KEY_VALUE_SCHEMA)
                for rows in (upserts, deletes)
            ),
        )
        states.append(
            {key: value for key, value in states[-1].items() if key not in deletes}
            | upserts
        )
        assert_same_rows(table.read(), states[-1].items())
        changed_keys = {key for key, _ in states[-1].items() ^ states[-2].items()}
        assert changed_keys <= {
            row.key for row in table.changed_keys(version - 1).collect()
        }
        assert_same_rows(
            table.changed_rows(version - 1),
            table.lookup(table.changed_keys(version - 1)),
        )

    keys_df = literal_table(spark, [(None,), ("a",), ("a",)], "key string")
    assert_same_rows(
        table.lookup(keys_df, version=2),
        [(k, v) for k, v in states[3].items() if k in (None, "a")],
    )
    assert table.superseded_folders() == [f"{tmp_path}/{name}" for name in superseded]


@pytest.mark.parametrize("members", [10, 300_000])
def test_related_returns_same_rows_for_small_and_large_lookups(
    spark, tmp_path, members
):
    table = KeyedTable(spark, str(tmp_path), ["key"], layout=by_hash("value"))
    table.replace(
        0,
        literal_table(
            spark, [("a", 1), ("b", 1), ("c", -1), ("d", -1)], KEY_VALUE_SCHEMA
        ),
    )
    table.commit(1, literal_table(spark, [("b", -1), ("d", 2)], KEY_VALUE_SCHEMA))
    values_df = spark.range(members).selectExpr("int(id) AS value")
    assert_same_rows(table.related(values_df, ["value"]), [("a", 1), ("d", 2)])


def test_keyed_table_ignores_incomplete_and_duplicate_commits(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(0, literal_table(spark, [("a", 0)], KEY_VALUE_SCHEMA))
    # Simulate partial output from an interrupted write.
    (tmp_path / "0000000001-changes").mkdir()
    (tmp_path / "0000000001-changes" / "part-0.parquet").write_bytes(b"PAR1")
    assert_same_rows(table.read(), [("a", 0)])

    for value in (1, 2):
        table.commit(1, literal_table(spark, [("a", value)], KEY_VALUE_SCHEMA))
        assert_same_rows(table.read(), [("a", 1)])
    with pytest.raises(ValueError, match="at version 1"):
        table.commit(0, literal_table(spark, [], KEY_VALUE_SCHEMA))
