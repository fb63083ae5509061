"""Test SimHash grouping against bit-by-bit reference fingerprints and an all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyworks.llm import corpus, queries
from tallyworks.llm.components import find_component_roots
from tallyworks.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    group_near_duplicates,
    candidate_pairs,
)
from tallyworks.operators.rows import literal_table
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_retains_documents,
    to_multiset,
    documents,
    make_text,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    component = {node: {node} for node in nodes}
    for a, b in edges:
        if component[a] is not component[b]:
            component |= dict.fromkeys(merged := component[a] | component[b], merged)
    return component


def reference_groups(rows, max_distance: int = 3) -> Counter:
    """Return a multiset of each row's ``doc_id``, unsigned fingerprint and component ID."""
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    component = reference_components(range(len(rows)), edges)
    component_ids = [
        min((rows[n][0] for n in component[i] if rows[n][0] is not None), default=None)
        for i in component
    ]
    return Counter(zip((doc_id for doc_id, _ in rows), fingerprints, component_ids))


def make_near_duplicates(count: int) -> list[tuple[int, str]]:
    rng = random.Random(7)
    words = make_text(8, 200).split()
    return [
        (n, " ".join("x" if rng.random() < 0.015 else word for word in words))
        for n in range(count)
    ]


@pytest.mark.parametrize(
    "config",
    [
        SimHashConfig(),
        SimHashConfig(bucket_rows=40),
        SimHashConfig(max_distance=0),
        SimHashConfig(max_distance=4),
    ],
)
def test_groups_match_reference_regardless_of_bucket_splitting(spark, config):
    rows = make_near_duplicates(400) + EDGE_CASE_DOCUMENTS
    actual = group_near_duplicates(documents(spark, rows), config).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == reference_groups(rows, config.max_distance)


def test_groups_match_reference_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", 0)
    rows = make_near_duplicates(300)
    actual = group_near_duplicates(
        documents(spark, rows), SimHashConfig(bucket_rows=40)
    ).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == reference_groups(rows)


def test_candidate_pairs_are_pruned_when_early_blocks_differ_too_much():
    block2_bit = 1 << 16
    block3_bit = 1 << 32
    block4_bit = 1 << 48
    diff_masks = [
        block2_bit + block3_bit + block4_bit,
        7 * block4_bit,
        3 * block2_bit,
        block2_bit + 3 * block3_bit,
        7 * block3_bit,
    ]
    fingerprints = np.array(
        [fingerprint for mask in diff_masks for fingerprint in (0, mask)], np.uint64
    )
    pairs = candidate_pairs(
        np.arange(10) // 2, fingerprints, np.full(10, 16), SimHashConfig()
    )
    assert np.concatenate([left for left, _ in pairs]).tolist() == [0, 2]


def test_component_roots_for_long_chain_and_star_centered_on_max_node(spark):
    chain = random.Random(3).sample(range(-150, 150), 300)
    edges = [*zip(chain, chain[1:]), *((2000, leaf) for leaf in range(1000, 1100))]
    edges_df = literal_table(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, parent long"
    )
    component = reference_components({node for edge in edges for node in edge}, edges)
    expected = {
        node: min(members)
        for node, members in component.items()
        if node != min(members)
    }
    assert sorted(map(tuple, find_component_roots(edges_df).collect())) == sorted(
        expected.items()
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = make_text(9, 900)
    rows = [
        (3, text),
        (2, text.upper()),
        (2, text.upper()),
        (4, text + " ending"),
        (None, text),
        *EDGE_CASE_DOCUMENTS,
    ]
    docs = documents(spark, rows)
    non_blank_rows = {row for row in EDGE_CASE_DOCUMENTS if (row[1] or "").strip()}
    assert_retains_documents(
        drop_near_duplicates(docs),
        docs,
        [(2, text.upper()), (9001, None), *non_blank_rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_sample_corpus_matches_reference(spark, sample_dir, sample_documents):
    expected = {
        (doc_id, f"{value:016x}", group): 1
        for doc_id, value, group in reference_groups(sample_documents)
    }
    assert (
        to_multiset(
            queries.simhash_groups(spark, sample_dir),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )
