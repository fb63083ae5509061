"""Test text statistics against a reference, and learned rules against brute force, known rules and held-out labels."""

import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyworks.llm import queries
from tallyworks.llm.corpus import read_corpus_table
from tallyworks.llm.decision_list import first_match, learn_rules
from tallyworks.llm.quality import drop_low_quality, judge_quality
from tallyworks.operators.rows import literal_table
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_retains_documents,
    to_multiset,
    documents,
    make_text,
)

COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD = r"[^\x20\x09-\x0D]+"


def reference_statistics(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(WORD, text or "")
    lines = (text or "").split("\n")
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    n_dup_lines = sum(
        bool(re.search(WORD, line)) and line in lines[:i]
        for i, line in enumerate(lines)
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def reference_rules(features: dict[str, list[int]], target: list[bool]) -> list[tuple]:
    """Run sequential covering with exhaustive split search; return each rule's thresholds, coverage and positives."""

    def filter_rows(splits: list[tuple], rows: list[int]) -> list[int]:
        return [
            row
            for row in rows
            if all(
                (features[name][row] > value) == above for name, above, value in splits
            )
        ]

    def count_positives(rows: list[int]) -> int:
        return sum(target[row] for row in rows)

    def gain(split: tuple, rows: list[int]) -> float:
        matched = filter_rows([split], rows)
        return count_positives(matched) and count_positives(matched) * math.log2(
            count_positives(matched)
            * len(rows)
            / (len(matched) * count_positives(rows))
        )

    def grow_rule(rows: list[int], max_splits: int) -> list[tuple]:
        gaps = {
            name: list(pairwise(sorted({column[row] for row in rows})))
            for name, column in features.items()
        }
        splits = [
            (name, above, sum(gap) / 2)
            for name in features
            for above in (True, False)
            for gap in gaps[name]
        ]
        best = max(splits, key=lambda split: gain(split, rows), default=None)
        return (
            [best, *grow_rule(filter_rows([best], rows), max_splits - 1)]
            if max_splits and best and gain(best, rows) > 0
            else []
        )

    rules, rows = [], sorted(range(len(target)), key=target.__getitem__)
    while count_positives(rows):
        unpruned = grow_rule([row for i, row in enumerate(rows) if i % 3 != 2], 4)
        validation_matches = [
            filter_rows(unpruned[:length], rows[2::3])
            for length in range(len(unpruned) + 1)
        ]
        smoothed_precisions = [
            (count_positives(matched) + 1) / (len(matched) + 2)
            for matched in validation_matches
        ]
        pruned = unpruned[: smoothed_precisions.index(max(smoothed_precisions))]
        covered = filter_rows(pruned, rows)
        if (
            max(smoothed_precisions) <= 0.5
            or 2 * count_positives(covered) - len(covered) < 3
        ):
            break
        rules.append(
            (
                {(name, above): value for name, above, value in pruned},
                len(covered),
                count_positives(covered),
            )
        )
        rows = [row for row in rows if row not in covered]
    return rules


def labels(spark, rows):
    return literal_table(spark, rows, "doc_id long, quality int")


def test_edge_case_statistics_and_verdicts_without_labels(spark):
    five_gram = make_text(1, 5)
    rows = [
        (1, "a b\na b\n \n \na b\r\n<a> | #"),
        (2, f"{five_gram} {make_text(2, 40)} {five_gram}"),
        (3, f"{five_gram} {make_text(2, 39)} {five_gram}"),
        (4, "la " * 6),
        *EDGE_CASE_DOCUMENTS,
    ]
    verdicts = judge_quality(documents(spark, rows), labels(spark, []))
    assert to_multiset(verdicts, *COLUMNS) == Counter(
        reference_statistics(*row) for row in rows
    )
    assert verdicts.where("kept = base_failed").isEmpty()
    assert judge_quality(documents(spark, []), labels(spark, [(1, 0)])).count() == 0


def test_recovers_known_conjunctions_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    dataset = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    dataset["truth"] = (dataset.a > 0.7) & (dataset.b <= 0.4) | (dataset.c > 0.9)
    train = dataset[:4000]
    noisy_labels = train.truth.to_numpy() ^ (rng.random(4000) < 0.03)
    rules = learn_rules({name: train[name].to_numpy() for name in "abcd"}, noisy_labels)

    assert len(rules) <= 6
    matched_rule = first_match({str(rule): rule.condition() for rule in rules})
    sql_matched_rule = first_match({str(rule): F.expr(str(rule)) for rule in rules})
    held_out = spark.createDataFrame(dataset[4000:])
    assert held_out.where(matched_rule.isNotNull() != F.col("truth")).count() < 30
    assert held_out.where(~matched_rule.eqNullSafe(sql_matched_rule)).isEmpty()


@pytest.mark.parametrize("seed", range(8))
def test_learned_rules_match_exhaustive_split_search(seed):
    rng = np.random.default_rng(seed)
    features = {name: rng.integers(8, size=400) for name in "abc"}
    target = ((features["a"] > 4) & (features["b"] < 4) | (features["c"] == 6)) ^ (
        rng.random(400) < 0.08
    )
    learned = [
        (
            {(split.feature, split.above): split.value for split in rule.thresholds},
            rule.covered,
            rule.correct,
        )
        for rule in learn_rules(features, target)
    ]
    assert len(learned) >= 2
    assert learned == reference_rules(
        {name: column.tolist() for name, column in features.items()}, target.tolist()
    )


@pytest.mark.parametrize("names", ["ab", "ba"])
def test_ties_are_broken_by_feature_order(names):
    values = np.arange(90) % 2
    assert list(map(str, learn_rules(dict.fromkeys(names, values), values == 1))) == [
        f"{names[0]} > 0.5"
    ]


def test_handles_single_class_and_unpredictable_labels():
    constant_features = {"a": np.zeros(90)}
    assert learn_rules(constant_features, np.zeros(90, bool)) == []
    assert learn_rules(constant_features, np.arange(90) < 20) == []
    assert list(map(str, learn_rules(constant_features, np.ones(90, bool)))) == ["TRUE"]


def test_learned_rules_drop_unlabelled_low_quality_documents(spark):
    good = [(n, make_text(n, 40 + n)) for n in range(60)]
    bad = [(n, make_text(n, n - 60).replace(" ", " | ")) for n in range(100, 130)]
    label_rows = (
        [(n, 1) for n, _ in good[::2]]
        + [(n, 0) for n, _ in bad[::2]]
        + [(1, None), (None, 0), (0, 1), (777, 0)]
    )
    docs = documents(spark, good + bad + [(200, None), good[0]])
    assert_retains_documents(
        drop_low_quality(docs, labels(spark, label_rows)), docs, [*good, good[0]]
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir, sample_labels):
    train_labels = read_corpus_table(spark, sample_dir, "labels").where(
        "doc_id % 2 = 0"
    )
    verdicts = (
        judge_quality(read_corpus_table(spark, sample_dir, "documents"), train_labels)
        .where("not base_failed")
        .collect()
    )
    held_out = [
        row for row in verdicts if row.doc_id % 2 and row.doc_id in sample_labels
    ]
    assert (
        np.mean([row.kept == sample_labels[row.doc_id].quality for row in held_out])
        > 0.98
    )


def test_quality_verdicts_match_reference_on_sample_corpus(
    spark, sample_dir, sample_documents
):
    verdicts = queries.quality_verdicts(spark, sample_dir)
    assert to_multiset(verdicts, *COLUMNS) == Counter(
        reference_statistics(*row) for row in sample_documents
    )
    assert verdicts.where("base_failed and kept").isEmpty()
