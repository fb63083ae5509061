"""Test spelling groups against a brute-force comparison of all word pairs."""

import random
import re
from collections import Counter
from os.path import commonprefix

import pytest

from tallyworks.llm.permuterm import (
    SKIPS_FIRST,
    SKIPS_REPEAT,
    TERMINATOR,
    WHOLE,
    build_permuterm_index,
    rotations,
)
from tallyworks.llm.spelling import (
    SpellingConfig,
    group_spellings,
    extract_word_occurrences,
)
from tallyworks.operators.rows import literal_table
from tests.llm.support import EDGE_CASE_DOCUMENTS, to_multiset, documents
from tests.support.compare import assert_same_rows


def tokenize(text: str | None) -> list[str]:
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def one_edit_apart(left: str, right: str) -> bool:
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left != right and (
        left[1:] == right[1:] or left[1:] == right or left == right[1:]
    )


def reference_groups(
    occurrences: list[str], config: SpellingConfig = SpellingConfig()
) -> list[tuple]:
    counts = {
        w: n
        for w, n in Counter(occurrences).items()
        if len(w) >= config.min_length and n >= config.min_count
    }
    neighbors = {
        word: [other for other in counts if one_edit_apart(word, other)]
        for word in counts
    }
    best = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    corrections = {
        word: other
        for word, other in best.items()
        if counts[other] >= config.dominance * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    ]


def run_spelling_grouping(
    spark, occurrences: list[str | None], config: SpellingConfig = SpellingConfig()
):
    return group_spellings(
        literal_table(spark, [(word, 0) for word in occurrences], "word string, n int"),
        config,
    )


def test_word_is_indexed_by_each_rotation_with_and_without_last_character():
    entries = {
        (prefix.replace(TERMINATOR, b"$").decode(), role)
        for prefix, role in rotations("zoo")
    }
    full_rotations = {
        (rotation, WHOLE) for rotation in ("zoo$", "oo$z", "o$zo", "$zoo")
    }
    assert entries == full_rotations | {
        ("oo$", SKIPS_FIRST),
        ("o$z", SKIPS_FIRST),
        ("$zo", SKIPS_REPEAT),
    }


def test_index_is_sorted_and_shared_prefix_causes_no_skew(spark):
    words_df = spark.range(3000).selectExpr(
        "'international' || id AS word", "id AS rank"
    )
    prefixes = [bytes(row.prefix) for row in build_permuterm_index(words_df).collect()]
    assert prefixes == sorted(prefixes) and max(Counter(prefixes).values()) == 11


def test_corrections_ties_and_chains_match_hand_computed_results(spark):
    counts = {
        "receive": 125,
        "deceive": 125,
        "eceive": 25,
        "eceivee": 5,
        "receeive": 26,
        "recxive": 4,
        "recei": 900,
    }
    expected = [
        ("receive", None, "receive", 125, 3, None),
        ("deceive", None, "deceive", 125, 2, None),
        ("eceive", "deceive", "deceive", 25, 3, 125),
        ("eceivee", "eceive", "deceive", 5, 1, 25),
        ("receeive", None, "receeive", 26, 1, None),
    ]
    assert_same_rows(
        run_spelling_grouping(spark, [*Counter(counts).elements(), *[None] * 9]),
        expected,
    )


def test_dense_unicode_vocabulary_matches_brute_force(spark):
    rng = random.Random(1)
    config = SpellingConfig(min_length=1, min_count=1, dominance=1.5)
    occurrences = [
        "".join(rng.choices("aa$é😀￿", k=rng.randrange(6))) for _ in range(2500)
    ]
    assert_same_rows(
        run_spelling_grouping(spark, occurrences, config),
        reference_groups(occurrences, config),
    )


def test_long_words_match_regardless_of_edit_position(spark):
    rng, occurrences = random.Random(2), []
    for length in (31, 32, 33, 34, 65, 66, 20_000):
        word = "".join(rng.choices("abé", k=length))
        occurrences += [word] * 25
        for i in (0, 32, length - 33, length - 1):
            occurrences += [
                word[:i] + word[i + 1 :],
                f"{word[:i]}z{word[i + 1 :]}",
                f"z{word[1:i]}z",
            ] * 5
    assert_same_rows(
        run_spelling_grouping(spark, occurrences), reference_groups(occurrences)
    )


def test_edge_case_documents_match_reference_words_and_groups(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "ÉCOLES écoles Écoles x×××××y o'Connor abcdeŸfghijk STRAßE1street"),
    ]
    occurrences_df = extract_word_occurrences(
        documents(spark, rows).selectExpr("*", "0 AS word", "0 AS run")
    )
    expected = [
        (doc_id, word)
        for doc_id, text in rows
        for word in tokenize(text)
        if len(word) >= 6
    ]
    assert to_multiset(occurrences_df, "doc_id", "word") == Counter(expected)
    config = SpellingConfig(min_count=13, dominance=1.2)
    assert_same_rows(
        group_spellings(occurrences_df, config),
        reference_groups([word for _, word in expected], config),
    )


def test_empty_input_returns_no_words(spark):
    assert (
        group_spellings(extract_word_occurrences(documents(spark, []))).collect() == []
    )


def test_config_requires_dominance_greater_than_one():
    with pytest.raises(ValueError, match="Out of range"):
        SpellingConfig(dominance=1)
