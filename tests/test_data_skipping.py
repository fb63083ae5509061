"""Updates to a thousand scattered keys scan a small fraction of a much larger table and still find every matching row."""

import random
from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.rows import literal_table, union_by_name
from tallyworks.plans.retail.store import RetailStore
from tallyworks.sources import sorted_files
from tallyworks.sources.keyed_table import KeyedTable
from tallyworks.sources.schemas import SCHEMAS
from tallyworks.sources.sorted_files import (
    by_hash,
    by_range,
    merge_ranges,
    filter_by_ranges,
)
from tallyworks.sources.tables import write_table
from tallyworks.streaming.customers import CustomerActivity
from tests.support.compare import assert_same_rows
from tests.support.plans import rows_read

LINE_COUNT = 400_000


@pytest.fixture
def short_pages(monkeypatch):
    """Shrink pages by a factor of 64 so that a small table behaves like one 64 times its size."""
    monkeypatch.setattr(sorted_files, "PAGE_ROWS", sorted_files.PAGE_ROWS // 64)
    monkeypatch.setattr(
        sorted_files, "BYTES_PER_SOUGHT_KEY", sorted_files.BYTES_PER_SOUGHT_KEY // 64
    )


def lines(ids_df: DataFrame) -> DataFrame:
    """Generate order lines. An order's two lines are adjacent; those of a customer or product are far apart."""
    synthetic_df = ids_df.selectExpr(
        "id AS row_id",
        "'o' || (id div 2) AS order_id",
        f"'c' || (id % {LINE_COUNT // 2}) AS customer_id",
        f"'p' || (id % {LINE_COUNT // 2 + 1}) AS product_id",
        "'name ' || id AS customer_name",
        "'1/1/2024' AS order_date",
        "'1/2/2024' AS ship_date",
    )
    return union_by_name(
        literal_table(ids_df.sparkSession, [], SCHEMAS["order_lines"]), synthetic_df
    )


def test_merges_adjacent_and_overlapping_ranges():
    assert merge_ranges(
        [(7, 7), (1, 3), (2, 2), (4, 5), (9, 12), (8, 8), (14, 14)]
    ) == [(1, 5), (7, 12), (14, 14)]


@pytest.mark.parametrize("count", [0, 1, 11, 300])
def test_range_filter_returns_exactly_the_values_in_range(spark, monkeypatch, count):
    monkeypatch.setattr(sorted_files, "_RANGES_PER_SCAN", 100)
    rng = random.Random(count)
    ranges = [
        (low, low + rng.choice([0, 0, 3]))
        for low in rng.sample(range(-1000, 990), count)
    ]
    expected = {(value,) for low, high in ranges for value in range(low, high + 1)}
    assert_same_rows(
        filter_by_ranges(spark.range(-1000, 1000), "id", merge_ranges(ranges)), expected
    )


def test_lookup_reads_one_page_per_key(spark, tmp_path):
    row_count = 3_000_000
    table = KeyedTable(spark, f"{tmp_path}/table", ["key"], layout=by_hash("key"))
    table.replace(
        0, spark.range(row_count).selectExpr("'k' || id AS key", "id AS value")
    )
    table.commit(
        1,
        spark.range(0, row_count, 2000).selectExpr("'k' || id AS key", "-id AS value"),
    )
    with rows_read(str(tmp_path)) as rows_scanned:
        actual = table.lookup(
            spark.range(0, row_count, 3000).selectExpr("'k' || id AS key")
        ).collect()
    assert_same_rows(
        actual, [(f"k{n}", n if n % 2000 else -n) for n in range(0, row_count, 3000)]
    )
    assert 1000 <= rows_scanned["table"] < 0.09 * row_count


@pytest.mark.parametrize("layout", [by_hash, partial(by_range, bits=10, partitions=8)])
@pytest.mark.parametrize("max_keys", [0, 60, 1000])
def test_point_lookups_and_range_scans_find_all_keys(
    spark, tmp_path, monkeypatch, layout, max_keys
):
    monkeypatch.setattr(sorted_files, "BYTES_PER_SOUGHT_KEY", 1)
    monkeypatch.setattr(sorted_files, "MAX_SOUGHT_KEYS", max_keys)
    edge_case_keys = [(None,), (-(2**63),), (2**63 - 1,), (2**40,)]
    table = KeyedTable(spark, str(tmp_path), ["id"], layout=layout("id"))
    table.replace(
        0,
        spark.range(-20_000, 20_000).union(
            literal_table(spark, edge_case_keys, "id long")
        ),
    )
    expected = [(n,) for n in range(-20_000, 20_000, 333)] + edge_case_keys
    assert_same_rows(
        table.lookup(
            literal_table(spark, [*expected, *expected, (77_777,)], "id long")
        ),
        expected,
    )


@pytest.fixture
def numbered_table(spark, tmp_path, short_pages) -> KeyedTable:
    table = KeyedTable(
        spark, f"{tmp_path}/table", ["id"], layout=by_range("id", bits=14)
    )
    table.replace(0, spark.range(LINE_COUNT))
    return table


def test_scattered_updates_read_one_page_each_when_batched_with_sequential_new_ids(
    spark, tmp_path, numbered_table
):
    batch_df = spark.range(0, LINE_COUNT, 400).union(
        spark.range(LINE_COUNT - 1000, 2 * LINE_COUNT)
    )
    with rows_read(str(tmp_path)) as rows_scanned:
        actual = numbered_table.lookup(batch_df).collect()
    assert_same_rows(
        actual,
        {
            (n,)
            for n in (*range(0, LINE_COUNT, 400), *range(LINE_COUNT - 1000, LINE_COUNT))
        },
    )
    assert 0 < rows_scanned["table"] <= 1000 * sorted_files.PAGE_ROWS + 2**14


def test_batch_touching_every_page_collapses_to_one_range(spark, numbered_table):
    batch_df = spark.range(0, LINE_COUNT, 2)
    snapshot_path = f"{numbered_table.folder}/0000000000-full"
    assert (
        len(
            sorted_files.compute_key_ranges(
                batch_df, numbered_table.layout, snapshot_path
            )
        )
        == 1
    )
    assert numbered_table.lookup(batch_df).agg(F.count("*"), F.sum("id")).first() == (
        LINE_COUNT // 2,
        sum(range(0, LINE_COUNT, 2)),
    )
    spans_df = spark.range(0, LINE_COUNT, 8).selectExpr("id AS low", "id + 4 AS high")
    assert sorted_files.compute_span_ranges(spans_df, snapshot_path) == [
        (0, LINE_COUNT - 4)
    ]


def test_many_short_spans_read_about_one_page_each(spark, tmp_path, numbered_table):
    with rows_read(str(tmp_path)) as rows_scanned:
        actual = numbered_table.between(
            spark.range(0, LINE_COUNT, 80).selectExpr("id AS low", "id AS high")
        ).collect()
    assert_same_rows(actual, [(n,) for n in range(0, LINE_COUNT, 80)])
    assert 0 < rows_scanned["table"] < 0.06 * LINE_COUNT


def test_between_merges_spans_over_limit_and_returns_empty_without_spans(
    spark, numbered_table, monkeypatch
):
    monkeypatch.setattr(sorted_files, "MAX_SOUGHT_KEYS", 1)
    spans_df = literal_table(spark, [(5, 6), (9, 9)], "low long, high long")
    assert_same_rows(numbered_table.between(spans_df), [(n,) for n in range(5, 10)])
    assert numbered_table.between(spans_df.limit(0)).isEmpty()


@pytest.mark.parametrize("was_sorted", [True, False])
def test_layout_mismatch_allows_read_and_replace_but_rejects_lookup_and_commit(
    spark, tmp_path, was_sorted
):
    df = spark.range(100)
    keys_df = spark.range(0, 100, 7)
    if was_sorted:
        KeyedTable(spark, str(tmp_path), ["id"], layout=by_range("id")).replace(0, df)
    else:
        write_table(df, f"{tmp_path}/0000000000-full")
    table = KeyedTable(spark, str(tmp_path), ["id"], "id long", layout=by_hash("id"))
    for operation in (
        partial(table.lookup, keys_df),
        partial(table.commit, 1, keys_df),
    ):
        with pytest.raises(ValueError, match="not sorted by this layout"):
            operation()
    table.replace(1, table.read())
    assert_same_rows(
        KeyedTable(
            spark, str(tmp_path), ["id"], "id long", layout=by_hash("id")
        ).lookup(keys_df),
        keys_df,
    )


def test_incremental_load_scans_small_fraction_of_each_retail_table(
    spark, tmp_path, short_pages
):
    store = RetailStore(spark, str(tmp_path))
    store.seed(lines(spark.range(LINE_COUNT)))
    store.catch_up()
    # Every tenth message invalidates its line, so any order, customer or product that had it as its first line loses it.
    ids = range(0, LINE_COUNT + 1000, 401)
    ship_date = F.when(F.col("row_id") % 10 == 0, "soon").otherwise("1/3/2024")
    change_metadata = {
        "feed_id": F.col("row_id"),
        "changed_at": F.lit("2025-01-01").cast("timestamp_ntz"),
    }
    feed_df = lines(spark.range(ids.start, ids.stop, ids.step)).withColumns(
        {"ship_date": ship_date, **change_metadata}
    )

    with rows_read(str(tmp_path)) as rows_scanned:
        store.merge(feed_df)
        store.catch_up()
        changes = store.order_changes(since=0).collect()
    assert 0 < rows_scanned["order_lines"] < 0.08 * LINE_COUNT
    # Orders are looked up three times: for the update, and before and after it for the report.
    for name, max_fraction in {
        "orders": 0.16,
        "customers": 0.04,
        "products": 0.04,
    }.items():
        assert 0 < rows_scanned[name] < max_fraction * LINE_COUNT / 2, name

    assert {row.order_id for row in changes} >= {
        f"o{n // 2}" for n in ids if n % 10 and n % 2 == 0
    }
    expected_names = {
        f"c{n}": f"name {n + LINE_COUNT // 2}"
        for n in ids
        if n % 10 == 0 and n < LINE_COUNT // 2
    }
    customers_df = store.read("customers").filter(
        F.col("customer_id").isin(*expected_names)
    )
    assert_same_rows(
        customers_df.select("customer_id", "customer_name"), expected_names.items()
    )


def test_customer_batch_scans_small_fraction_of_activity_tables(
    spark, tmp_path, short_pages
):
    activity = CustomerActivity(spark, str(tmp_path))
    activity.apply(lines(spark.range(LINE_COUNT)), 0)
    with rows_read(str(tmp_path)) as rows_scanned:
        activity.apply(lines(spark.range(LINE_COUNT, LINE_COUNT + 199_000, 199)), 1)
    assert (
        0 < rows_scanned["purchases"] < 0.02 * LINE_COUNT
        and 0 < rows_scanned["customers"] < 0.04 * LINE_COUNT / 2
    )
    assert_same_rows(
        activity.read().groupBy("orders").count(),
        [(2, LINE_COUNT // 2 - 1000), (3, 1000)],
    )
