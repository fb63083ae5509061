"""Tests for upserting the order feed into stored tables with arbitrary batching, replays and interrupted runs."""

import random
import re

import pyarrow.compute as pc

from tallyworks.plans.retail import jobs
from tallyworks.plans.retail.store import RetailStore
from tallyworks.plans.retail.tables import ENTITIES, ITEM_COLUMNS, valid_lines
from tallyworks.sources.tables import read_table
from tests.support.compare import assert_matches_sql, assert_same_rows, run_expected_sql
from tests.support.tables import add_file


def assert_tables_match_feed(spark, data_dir: str, store_dir: str, scratch_dir) -> None:
    lines = run_expected_sql(data_dir, "order_lines_upsert").drop_columns("feed_id")
    merged_dir = add_file(scratch_dir, "order_lines", lines.to_pylist())
    tables = jobs.read_tables(spark, store_dir)
    accepted_lines = run_expected_sql(merged_dir, "kept_lines")
    for name in ("customers", "products", "orders"):
        assert_matches_sql(tables[name], merged_dir, f"retail_{name}")
    assert_same_rows(tables["order_items"], accepted_lines.select(ITEM_COLUMNS))
    rejected_lines = lines.filter(~pc.field("row_id").isin(accepted_lines["row_id"]))
    assert_same_rows(RetailStore(spark, store_dir).read("rejects"), rejected_lines)


def test_merge_handles_out_of_order_and_replayed_batches(spark, awkward_dir, tmp_path):
    store = RetailStore(spark, str(tmp_path))
    feed_df = read_table(spark, awkward_dir, "order_feed")
    store.seed(read_table(spark, awkward_dir, "order_lines"))
    for batch_filter in ("feed_id > 90", "feed_id BETWEEN 40 AND 120", "feed_id < 60"):
        store.merge(feed_df.filter(batch_filter))
    store.merge(feed_df)
    assert store.lines.version() == 3
    assert_matches_sql(
        store.lines.read().drop("changed_at"), awkward_dir, "order_lines_upsert"
    )


def test_entity_tables_match_full_rebuild_when_lines_change_keys(spark, tmp_path):
    rng = random.Random(4)
    store = RetailStore(spark, f"{tmp_path}/store")

    def make_line(row_id: int) -> dict:
        keys = {entity.key: rng.choice([None, *"abcdefghijk"]) for entity in ENTITIES}
        names = dict.fromkeys(
            ["city", "customer_name", "product_name"], f"line {row_id}"
        )
        dates = {
            "order_date": "1/1/2024",
            "ship_date": rng.choice(["1/2/2024", "1/2/2024", "soon"]),
        }
        return {"row_id": row_id, **keys, **names, **dates}

    store.seed(
        read_table(
            spark,
            add_file(tmp_path, "order_lines", [make_line(n) for n in range(0, 90, 2)]),
            "order_lines",
        )
    )
    store.catch_up()
    for load_id in range(3):
        feed = [
            make_line(row_id) | {"feed_id": load_id, "changed_at": load_id}
            for row_id in rng.sample(range(60), 25)
        ]
        store.merge(
            read_table(
                spark,
                add_file(tmp_path / str(load_id), "order_feed", feed),
                "order_feed",
            )
        )
        store.catch_up()
    for entity in ENTITIES:
        assert_same_rows(
            store.read(entity.table), entity.rows(valid_lines(store.lines.read()))
        )
