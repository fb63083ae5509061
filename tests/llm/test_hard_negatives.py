"""Test hard negative mining against a brute-force Python reference. All vectors are synthetic."""

import math
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworks.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tallyworks.llm.heaps import WindowHeaps
from tallyworks.llm.strassen import strassen_product
from tallyworks.operators.rows import literal_table
from tests.support.compare import assert_same_rows

Embedding = tuple[int | None, list[float | None] | None, object]

SMALL_BLOCKS_CONFIG = MiningConfig(
    anchor_block_bytes=1500,
    candidate_block_bytes=20_000,
    tile_anchors=3,
    tile_candidates=17,
    tile_components=5,
)


def reference_triplets(
    rows: list[Embedding], anchor_step: int, config: MiningConfig = MiningConfig()
) -> list[tuple]:
    valid = {}
    for key, vector, label in rows:
        if None not in (key, vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            row = label, [math.floor(config.scale * x) for x in vector]
            valid[key] = min(valid.get(key, row), row)
    triplets = []
    for anchor, (label, vector) in (
        (key, row) for key, row in valid.items() if key % anchor_step == 0
    ):
        scores = {
            key: sum(a * b for a, b in zip(vector, other))
            for key, (_, other) in valid.items()
            if key != anchor
        }
        ranked = sorted(scores, key=lambda key: (-scores[key], key))
        for positive in [key for key in ranked if valid[key][0] == label][
            : config.positives
        ]:
            low, high = (
                config.low_percent * scores[positive],
                config.high_percent * scores[positive],
            )
            negatives = [
                key
                for key in ranked
                if valid[key][0] != label and low <= 100 * scores[key] <= high
            ]
            top_negatives = enumerate(negatives[: config.negatives], 1)
            triplets += [
                (anchor, positive, rank, key, scores[positive], scores[key])
                for rank, key in top_negatives
            ]
    return triplets


def run_mining(
    spark,
    rows: list[Embedding],
    anchor_step: int,
    config: MiningConfig = MiningConfig(),
    label_type: str = "int",
):
    df = literal_table(
        spark, rows, f"vec_id long, embedding array<double>, label {label_type}"
    ).repartition(3)
    name_collision_df = df.withColumns(
        dict.fromkeys(
            ["vector", "score", "rank", "cell", "is_anchor", "a.b"], F.lit("extra")
        )
    )
    return mine_hard_negatives(
        name_collision_df, F.col("vec_id") % anchor_step == 0, config
    )


@pytest.mark.parametrize(
    "shape", [(1, 1, 1), (5, 64, 3), (16, 16, 16), (33, 7, 129), (2, 0, 2)]
)
@pytest.mark.parametrize("levels", [0, 1, 3])
def test_strassen_product_matches_matmul_for_any_shape(shape, levels):
    rng = np.random.default_rng(0)
    left = rng.integers(-(2**27), 2**27, shape[:2])
    right = rng.integers(-(2**27), 2**27, shape[1:])
    assert (
        strassen_product(left, right, levels).tolist()
        == (left.astype(object) @ right.astype(object)).tolist()
    )


def test_strassen_product_is_exact_despite_intermediate_overflow():
    left = np.array([[2**62 + 1, 0], [0, 2**62 + 3]])
    right = np.eye(2, dtype=np.int64)
    assert strassen_product(left, right, 1).tolist() == left.tolist()


def test_heap_entries_are_independent_of_tile_order():
    rng = np.random.default_rng(1)
    scores = rng.integers(-5, 6, (2, 90))
    ids = rng.permutation(90)
    windows = enumerate([(-1, 3), (4, 2)])
    ranked = [
        sorted((n, -s, key) for s, key in zip(scores[n], ids) if low <= s <= high)
        for n, (low, high) in windows
    ]
    for _ in range(3):
        heaps = WindowHeaps(np.array([-1, 4]), np.array([3, 2]), 12)
        for tile in np.split(rng.permutation(90), 6):
            heaps.merge(scores[:, tile], ids[tile], np.ones((2, 15), bool))
        assert (
            sorted((n, -s, key) for n, s, key in heaps.entries().T)
            == ranked[0][:12] + ranked[1]
        )


@pytest.mark.parametrize(
    "config",
    [
        MiningConfig(),
        SMALL_BLOCKS_CONFIG,
        replace(SMALL_BLOCKS_CONFIG, scale=2, high_percent=100),
    ],
)
def test_triplets_match_brute_force_with_ties_skew_and_edge_cases(spark, config):
    rng = random.Random(3)
    rows = [
        (key, [rng.uniform(-1, 1) for _ in range(11)], rng.choice([0, 0, 0, 1, 2, 3]))
        for key in range(-60, 300)
    ]
    rows += [(key, rows[0][1], key % 3) for key in range(300, 480)]
    rows += [
        (500, None, 1),
        (510, [0.5] * 11, None),
        (520, [0.5, None], 1),
        (530, [math.nan], 1),
        (None, [1.0], 1),
    ]
    rows += [
        (540, [-math.inf], 1),
        (550, [], 1),
        (560, [0.0] * 11, 2),
        (570, [0.7] * 3, 0),
        (580, [0.1] * 2000, 0),
    ]
    rows += [
        (590, [0.9] * 11, 77),
        (600, [0.5] * 11, 88),
        (601, [-0.5] * 11, 88),
        rows[0],
        rows[0],
        (10, [0.3], -1),
    ]
    rows += [(2**63 - 1, rows[0][1], 1), (-(2**63), rows[0][1], 2)]
    expected = reference_triplets(rows, 10, config)
    assert len(expected) > 2000 and not {590, 600} & {row[0] for row in expected}
    assert_same_rows(run_mining(spark, rows, 10, config), expected)


def test_score_window_is_inclusive_and_string_labels_are_supported(spark):
    scores = {
        1: (100, "cat"),
        2: (91, "dog"),
        3: (90, "dog"),
        4: (30, "owl"),
        5: (29, "dog"),
        6: (90, "owl"),
    }
    rows = [
        (0, [1.0], "cat"),
        *((key, [float(score)], label) for key, (score, label) in scores.items()),
    ]
    expected = [(0, 1, 1, 3, 100, 90), (0, 1, 2, 6, 100, 90), (0, 1, 3, 4, 100, 30)]
    assert_same_rows(
        run_mining(spark, rows, 100, MiningConfig(scale=1), "string"), expected
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 0), (2, [1.0], 0), (3, [0.5], 1)]])
def test_returns_no_triplets_without_rows_or_anchors(spark, rows):
    assert run_mining(spark, rows, 100).collect() == []


def test_scores_are_exact_beyond_double_precision_and_raise_on_int64_overflow(spark):
    rows = [(0, [2.0**30 + 1], 0), (1, [2.0**30 + 3], 0), (2, [2.0**29 + 1], 1)]
    assert_same_rows(
        run_mining(spark, rows, 100, MiningConfig(scale=1)),
        reference_triplets(rows, 100, MiningConfig(scale=1)),
    )
    with pytest.raises(OverflowError, match="Choose a smaller"):
        run_mining(spark, rows, 100)
