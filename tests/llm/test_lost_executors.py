"""Test that operators that shuffle return the same rows when stages are retried."""

import pytest

from tallyworks.llm import queries
from tallyworks.llm.corpus import read_corpus_table
from tallyworks.llm.shard_plan import ShardConfig
from tallyworks.llm.sharding import reshard, write_shards
from tallyworks.sources.folders import create_scratch_dir
from tests.support.losses import losing_shuffle_output


def grown_shards(spark, data_dir):
    scratch_dir = create_scratch_dir(spark, "shards")
    config = ShardConfig(min_files_per_shard=2)
    old_shards = write_shards(
        read_corpus_table(spark, data_dir, "documents"), f"{scratch_dir}/old", 3, config
    )
    return reshard(old_shards, f"{scratch_dir}/new", 4, config=config).read()


@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_groups,
        queries.quality_verdicts,
        queries.toxicity_scores,
        queries.benchmark_overlap,
        queries.passage_repeats,
        queries.token_file_round_trip,
        queries.spelling_groups,
        queries.hard_negative_triplets,
        queries.quality_scores,
        grown_shards,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_dir, query):
    expected = sorted(query(spark, sample_dir).collect())
    with losing_shuffle_output(spark) as affected_jobs:
        actual = sorted(query(spark, sample_dir).collect())
    assert affected_jobs and actual == expected
