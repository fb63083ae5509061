"""Tests that final streaming results match batch results regardless of batching, file age or interruptions."""

import random
from pathlib import Path

import pytest

from tallyworks.plans.churn.jobs import score_base
from tallyworks.sources.folders import SCRATCH_DIR_CONFIG_KEY
from tallyworks.streaming.churn import append_churn_scores
from tallyworks.streaming.customers import track_customers
from tallyworks.streaming.incidents import append_clean_delays, track_monthly_delays
from tallyworks.streaming.runner import TriggerConfig
from tallyworks.streaming.sales import track_monthly_sales
from tests.support.compare import assert_same_rows
from tests.support.tables import add_backdated_file, add_file, read_rows

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def split_into_batches(
    data_dir: str, table: str, num_batches: int = 3
) -> list[list[dict]]:
    rows = read_rows(data_dir, table)
    random.Random(0).shuffle(rows)
    return [rows[offset::num_batches] for offset in range(num_batches)]


def test_update_clears_old_month_and_stale_update_is_ignored(spark, tmp_path):
    line = {"row_id": 1, "order_id": "a", "order_date": "1/5/2024", "sales": 10}
    add_file(tmp_path, "order_lines", [line])
    for feed_id, date in [(2, "2/5/2024"), (1, "3/5/2024")]:
        data_dir = add_file(
            tmp_path,
            "order_feed",
            [{**line, "feed_id": feed_id, "changed_at": 0, "order_date": date}],
        )
        monthly_sales_df = track_monthly_sales(
            spark, data_dir, f"{tmp_path}/output"
        ).final()
        assert_same_rows(monthly_sales_df, [("2024-02", 10.0, 0.0, 1)])


def test_micro_batch_leaves_no_scratch_files(spark, awkward_dir, tmp_path):
    scratch_dir = Path(spark.conf.get(SCRATCH_DIR_CONFIG_KEY))
    paths_before = set(scratch_dir.iterdir())
    track_customers(spark, awkward_dir, str(tmp_path)).final()
    assert set(scratch_dir.iterdir()) == paths_before


def test_running_stream_scores_match_batch_scores(spark, awkward_dir, tmp_path):
    output_dir, (first, late, *remaining) = str(
        tmp_path / "output"
    ), split_into_batches(awkward_dir, "subscribers", 4)
    expected = [
        (key, prob, prob >= 0.7)
        for key, _, prob in score_base(spark, awkward_dir, output_dir).collect()
    ]
    append_churn_scores(
        spark, add_file(tmp_path, "subscribers", first), output_dir
    ).final()
    add_backdated_file(tmp_path, "subscribers", late)

    stream = append_churn_scores(
        spark, str(tmp_path), output_dir, TriggerConfig("1 second")
    )
    for rows in remaining:
        add_file(tmp_path, "subscribers", rows)
        stream.query.processAllAvailable()
    stream.query.stop()
    assert_same_rows(stream.read(), expected)
