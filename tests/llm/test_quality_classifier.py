"""Test the quality classifier against a dense NumPy reference and held-out labels. Low-quality texts are synthetic."""

import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.llm import queries
from tallyworks.llm.ngrams import extract_hashed_features, word_shapes
from tallyworks.llm.quality_classifier import (
    ClassifierConfig,
    QualityClassifier,
    drop_low_scoring,
    fit_classifier,
    score_quality,
)
from tallyworks.operators.rows import literal_table
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_retains_documents,
    to_multiset,
    documents,
    make_text,
)


def make_low_quality_text(seed: int, vocab_size: int = 5000) -> str:
    words = make_text(seed, 60, vocab_size).split()
    return [
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join(words[:1] * 60),
    ][seed % 3]


def labels(spark, rows):
    return literal_table(spark, rows, "doc_id long, quality int")


def extract_feature_sets(texts: list[str], bits: int = 30) -> list[set[int]]:
    features, offsets = extract_hashed_features(pa.array(texts), 2, 3, bits)
    return [set(part.tolist()) for part in np.split(features, offsets[1:-1])]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_low_quality_text(n) if n % 4 == 0 else make_text(n, 20 + n % 90))
        for n in range(400)
    ]
    label_rows = [(n, int(n % 4 > 0)) for n, _ in rows] + [
        (9001, 0),
        (9004, None),
        (9007, 1),
        (None, 1),
    ]
    return fit_classifier(
        documents(spark, rows + EDGE_CASE_DOCUMENTS), labels(spark, label_rows)
    )


def test_word_shapes_encode_case_digits_and_punctuation():
    words = pa.array(["Hello,", "WIN!!!", "a", "été", "$12.50", "x###"])
    assert word_shapes(words).to_pylist() == ["Aa,", "A!", "a", "a", "$0.0", "a#"]


def test_hashed_feature_overlap_matches_ngram_overlap():
    shape_by_word = {"to": "a", "be": "a", "Or": "Aa", "not!": "a!", "42": "0"}

    def extract_ngrams(text: str) -> set[tuple]:
        words = text.split()
        shapes = [
            "again" if words[i - 1 : i] == [word] else shape_by_word[word]
            for i, word in enumerate(words)
        ]
        ngram_specs = [
            ("word", words, 1),
            ("word", words, 2),
            *(("shape", shapes, n) for n in (1, 2, 3)),
        ]
        return {
            (kind, *tokens[i : i + n])
            for kind, tokens, n in ngram_specs
            for i in range(len(tokens) - n + 1)
        }

    rng = random.Random(0)
    texts = [
        "",
        " ",
        "to",
        *(
            " ".join(rng.choices(list(shape_by_word), k=rng.randrange(9)))
            for _ in range(40)
        ),
    ]
    actual = extract_feature_sets(texts)
    expected = list(map(extract_ngrams, texts))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]
    assert actual == [extract_feature_sets([text])[0] for text in texts]


@pytest.mark.parametrize("tasks", [1, 3])
def test_ratios_objective_and_scores_match_dense_solution(spark, tasks):
    texts = [
        make_low_quality_text(n, 30) if n % 4 == 0 else make_text(n, n % 25, 30)
        for n in range(120)
    ]
    is_good = np.array([(n % 4 > 0) != (n % 17 == 0) for n in range(120)])
    config = ClassifierConfig(
        feature_bits=10, tasks=tasks, tolerance=0.002, max_passes=200
    )
    docs = documents(spark, enumerate(texts))
    model = fit_classifier(docs, labels(spark, enumerate(is_good.astype(int))), config)

    has_feature = np.array(
        [
            np.isin(np.arange(1024), list(features))
            for features in extract_feature_sets(texts, 10)
        ]
    )
    p, q = (
        (has_feature[class_mask].sum(axis=0) + 1) * has_feature.any(axis=0)
        for class_mask in (is_good, ~is_good)
    )
    ratios = np.log(np.divide(p / p.sum(), q / q.sum(), out=np.ones(1024), where=q > 0))
    assert model.ratios == pytest.approx(ratios)

    x = (
        has_feature
        * ratios
        / np.maximum(
            np.linalg.norm(has_feature * ratios, axis=1, keepdims=True), 1e-300
        )
    )
    signed_x = np.where(is_good, 1, -1)[:, None] * np.c_[x, np.ones(120)]
    gram, duals = signed_x @ signed_x.T, np.zeros(120)
    step_size = 1 / np.linalg.norm(gram, 2)
    for _ in range(20_000):
        duals = np.clip(duals + step_size * (1 - gram @ duals), 0, config.cost)
    dual_loss = duals.sum() - duals @ gram @ duals / 2
    primal_loss = (
        model.weights @ model.weights / 2
        + config.cost * np.maximum(1 - signed_x @ model.weights, 0).sum()
    )
    assert dual_loss <= primal_loss <= 1.0021 * dual_loss

    scores = [row.score for row in sorted(score_quality(docs, model).collect())]
    assert scores == pytest.approx(
        1 / (1 + np.exp(-3 * (x @ model.weights[:-1] + model.weights[-1])))
    )


def test_drops_low_quality_text_with_unseen_words_and_retains_clean_text(spark, model):
    clean = [(n, make_text(n, 80)) for n in range(5000, 5030)] + [
        (None, make_text(1, 40_000)),
        *[(7, make_text(7, 50))] * 2,
    ]
    docs = documents(
        spark,
        clean
        + [(n, make_low_quality_text(n, 10**9)) for n in range(6000, 6030)]
        + [(None, make_low_quality_text(1)), (7, make_low_quality_text(2))],
    )
    assert_retains_documents(drop_low_scoring(docs, model), docs, clean)


def test_edge_case_rows_are_scored_by_text_only(spark, model):
    scores = score_quality(documents(spark, EDGE_CASE_DOCUMENTS), model).collect()
    expected = [
        (key, model.scores(pa.array([text or ""]))[0])
        for key, text in EDGE_CASE_DOCUMENTS
    ]
    assert sorted(map(tuple, scores), key=repr) == sorted(
        ((key, float(score)) for key, score in expected), key=repr
    )
    assert all(0 < row.score < 1 for row in scores)
    assert score_quality(documents(spark, []), model).collect() == []


def test_low_quality_suffix_lowers_score_of_long_text(model):
    text = make_text(1, 300_000, 20)
    before, after = model.scores(
        pa.array(
            [text, f"{text} {make_low_quality_text(3)} {make_low_quality_text(4)}"]
        )
    )
    assert after < before - 0.1


def test_save_load_round_trip_preserves_scores(spark, model, tmp_path):
    docs = documents(
        spark, [(1, make_low_quality_text(1)), (2, make_text(2, 50)), (3, None)]
    )
    model.save(spark, f"{tmp_path}/model")
    loaded = QualityClassifier.load(spark, f"{tmp_path}/model")
    assert to_multiset(score_quality(docs, loaded), "*") == to_multiset(
        score_quality(docs, model), "*"
    )


@pytest.mark.parametrize(
    "known, side", [([], 0), ([(9004, 0), (9001, 0)], -1), ([(9004, 1)], 1)]
)
def test_empty_or_single_class_labels_give_constant_prediction(spark, known, side):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    model = fit_classifier(
        docs, labels(spark, known), ClassifierConfig(feature_bits=8, tasks=1)
    )
    assert {
        np.sign(row.score - 0.5) for row in score_quality(docs, model).collect()
    } == {side}


def test_model_is_independent_of_duplicate_rows_and_partitioning(spark):
    rows, config = [
        (n, make_low_quality_text(n) if n % 2 else make_text(n, 30)) for n in range(40)
    ], ClassifierConfig(feature_bits=12)
    labels_df, config = labels(spark, [(n, 1 - n % 2) for n in range(40)]), replace(
        config, max_training_rows=30
    )
    input_dfs = documents(spark, rows), documents(
        spark, rows[::-1] + rows[:4] * 500
    ).repartition(5)
    first, second = (fit_classifier(docs, labels_df, config) for docs in input_dfs)
    assert np.array_equal(first.weights, second.weights)


def test_held_out_accuracy_on_sample_corpus(
    spark, sample_dir, sample_documents, sample_labels
):
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        doc_id for doc_id, _ in sample_documents
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    held_out = [
        (row, sample_labels[row.doc_id].quality)
        for row in rows
        if row.held_out and row.doc_id in sample_labels
    ]
    assert np.mean([row.predicted for row, is_good in held_out if is_good]) > 0.98
    assert np.mean([row.predicted for row, is_good in held_out if not is_good]) < 0.1
