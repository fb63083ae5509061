"""Test the min-cost flow solver against brute force and check the invariants of stored shard layouts."""

import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm import queries
from tallyworks.llm.min_cost_flow import min_cost_flow
from tallyworks.llm.shard_plan import ShardConfig
from tallyworks.llm.sharding import reshard, write_shards
from tallyworks.operators import joins
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, make_text

FEW_FILES_CONFIG = ShardConfig(min_files_per_shard=2)
UNIFORM_ROWS = [(n, make_text(n, 5 + n % 7)) for n in range(4000)]


def sum_bytes_by_shard(layout) -> Counter:
    totals = Counter()
    for row in layout.manifest().collect():
        totals[row.shard] += row.bytes
    return totals


def read_and_verify_shards(layout, docs) -> list:
    """Return the stored rows after checking that they match the input and have correct sizes and contiguous slots."""
    stored = layout.read().collect()
    slots = defaultdict(list)
    assert layout.read().select("doc.*").dtypes == docs.dtypes
    assert Counter(row.doc for row in stored) == Counter(docs.collect())
    for row in stored:
        slots[row.shard].append(row.slot)
        assert row.size == len((row.doc.text or "").encode()) + 1
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return stored


@pytest.fixture(scope="module")
def three_shards(spark, tmp_path_factory):
    return write_shards(
        documents(spark, UNIFORM_ROWS), str(tmp_path_factory.mktemp("old layout")), 3
    )


@given(
    st.lists(st.integers(0, 2), min_size=3, max_size=3),
    st.lists(st.integers(0, 9), min_size=9, max_size=9),
)
@settings(deadline=None)
def test_min_cost_flow_matches_brute_force(supplies, flat_costs):
    capacities = np.array([1, 2, 3])
    costs = np.reshape(flat_costs, (3, 3))
    sparse_costs = {
        route: cost for route, cost in np.ndenumerate(costs) if cost < costs.max()
    }
    flow = np.zeros((3, 3), int)
    sources = np.repeat(range(3), supplies)
    for route, amount in min_cost_flow(
        supplies, capacities, sparse_costs, costs.max()
    ).items():
        flow[route] = amount
    feasible = (
        dst
        for dst in product(range(3), repeat=len(sources))
        if all(dst.count(n) <= capacities[n] for n in range(3))
    )
    assert (
        flow.min() >= 0
        and flow.sum(axis=1).tolist() == supplies
        and np.all(flow.sum(axis=0) <= capacities)
    )
    assert (flow * costs).sum() == min(
        sum(costs[pair] for pair in zip(sources, dst)) for dst in feasible
    )


def test_flow_over_100k_shards_is_sparse_and_moves_only_surplus():
    supplies = np.random.default_rng(0).integers(5 * 10**9, 12 * 10**9, 100_000)
    capacity = 8 * 10**9
    flow = min_cost_flow(
        supplies,
        [capacity] * 120_000,
        {(shard, shard): 0 for shard in range(100_000)},
        1,
    )
    sent, received = (
        np.bincount(endpoints, list(flow.values())) for endpoints in zip(*flow)
    )
    assert (
        sent.tolist() == supplies.tolist()
        and received.max() <= capacity
        and len(flow) < 320_000
    )
    assert [flow[shard, shard] for shard in range(100_000)] == np.minimum(
        supplies, capacity
    ).tolist()


def test_adding_a_shard_moves_only_surplus_and_reuses_other_files(
    spark, tmp_path, three_shards
):
    resharded = reshard(three_shards, str(tmp_path), 4)
    stored = read_and_verify_shards(resharded, documents(spark, UNIFORM_ROWS))
    target_bytes = sum(row.size for row in stored) / 4
    assert all(
        abs(size - target_bytes) < 0.005 * target_bytes
        for size in sum_bytes_by_shard(resharded).values()
    )

    old_shard_by_doc = dict(three_shards.read().select("doc.doc_id", "shard").collect())
    moved_bytes = sum(
        row.size for row in stored if row.shard != old_shard_by_doc[row.doc.doc_id]
    )
    assert (
        moved_bytes
        == sum(row.bytes for row in resharded.transfers().collect())
        < 1.01 * target_bytes
    )
    reused_file_count = (
        resharded.manifest().join(three_shards.manifest(), ["shard", "file"]).count()
    )
    assert reused_file_count >= 0.6 * three_shards.manifest().count()


def test_reshard_respects_uneven_capacities_and_transfer_costs(tmp_path, three_shards):
    sizes = sum_bytes_by_shard(three_shards)
    capacities = [
        sizes[0] + 300,
        0,
        0,
        max(sizes.values()) + 300,
        max(sizes.values()) + 300,
    ]
    costs = np.full((3, 5), 9)
    costs[0, 0], costs[1, 4], costs[2, 3] = 0, 1, 1
    assert sum_bytes_by_shard(
        reshard(three_shards, str(tmp_path), capacities, costs)
    ) == {0: sizes[0], 3: sizes[2], 4: sizes[1]}


def test_reshard_is_noop_when_data_fits_and_rejects_low_capacity_or_existing_path(
    tmp_path, three_shards
):
    unchanged = reshard(three_shards, f"{tmp_path}/same", [10**9] * 3)
    assert sorted(unchanged.manifest().collect()) == sorted(
        three_shards.manifest().collect()
    )
    with pytest.raises(ValueError, match="must be placed"):
        reshard(three_shards, f"{tmp_path}/small", [10, 10])
    with pytest.raises(FileExistsError):
        reshard(three_shards, three_shards.folder, 4)


def test_duplicate_texts_are_colocated_unless_they_exceed_shard_capacity(
    spark, tmp_path
):
    rows = [
        (n, make_text(0, 10) if n % 3 == 0 else make_text(1 + n % 500, 10))
        for n in range(3000)
    ]
    docs = documents(spark, rows)
    resharded = reshard(
        write_shards(docs, f"{tmp_path}/2", 2, FEW_FILES_CONFIG),
        f"{tmp_path}/6",
        6,
        config=FEW_FILES_CONFIG,
    )
    shards_by_text = defaultdict(set)
    for row in read_and_verify_shards(resharded, docs):
        shards_by_text[row.doc.text].add(row.shard)
    assert {text for text, shards in shards_by_text.items() if len(shards) > 1} == {
        make_text(0, 10)
    }
    sizes = sum_bytes_by_shard(resharded).values()
    assert len(sizes) == 6 and max(sizes) < 1.02 * min(sizes)


def test_only_hot_key_is_split_when_plan_is_not_broadcast(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    docs = spark.range(120_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot text', 'no ' || id div 6) AS text"
    )
    resharded = reshard(
        write_shards(docs, f"{tmp_path}/2", 2, FEW_FILES_CONFIG),
        f"{tmp_path}/6",
        6,
        config=FEW_FILES_CONFIG,
    )
    shard_counts_df = (
        resharded.read().select("doc.text", "shard").distinct().groupBy("text").count()
    )
    assert [row.text for row in shard_counts_df.filter("count > 1").collect()] == [
        "hot text"
    ]


def test_identical_rows_are_distributed_across_files_and_shards(spark, tmp_path):
    docs = spark.range(100_000, numPartitions=1).selectExpr(
        "nullif(id % 2, 0) AS doc_id", "'the same' AS text"
    )
    layout = write_shards(docs, str(tmp_path), 4, FEW_FILES_CONFIG)
    row_counts = [row.rows for row in layout.manifest().collect()]
    assert (
        sum(row_counts) == 100_000
        and max(row_counts) < 1.01 * 100_000 / 8
        and len(sum_bytes_by_shard(layout)) == 4
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []])
def test_resharding_up_and_down_preserves_edge_case_and_empty_inputs(
    spark, tmp_path, rows
):
    conflicting_columns = (
        "shard",
        "slot",
        "size",
        "block",
        "number",
        "_layout",
        "_LAYOUT_",
        "_metadata",
    )
    docs = documents(spark, rows).selectExpr(
        "*", *(f"'own {name}' AS {name}" for name in conflicting_columns)
    )
    layout = write_shards(docs, f"{tmp_path}/3", 3, FEW_FILES_CONFIG)
    for num_shards in (5, 2):
        layout = reshard(
            layout, f"{tmp_path}/{num_shards}", num_shards, config=FEW_FILES_CONFIG
        )
        assert all(
            0 <= row.shard < num_shards for row in read_and_verify_shards(layout, docs)
        )


def test_sample_corpus_yields_16_balanced_shards_with_contiguous_slots(
    spark, sample_dir, sample_documents
):
    rows = queries.shard_places(spark, sample_dir).collect()
    shards = defaultdict(list)
    texts = ((doc_id, (text or "").encode()) for doc_id, text in sample_documents)
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    ]
    assert sorted((*row[:4], row.grown_shard) for row in rows) == sorted(expected)

    for row in rows:
        shards[row.shard].append(row)
    sizes = [sum(row.size for row in shards[shard_id]) for shard_id in range(16)]
    assert len(shards) == 16 and max(sizes) < 1.02 * min(sizes)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
