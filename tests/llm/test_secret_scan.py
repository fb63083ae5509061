"""Test secret scanning against reference regex and entropy implementations. All credentials are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyworks.llm import queries
from tallyworks.llm.secret_scan import (
    CHARACTER_CLASSES,
    KNOWN_KINDS,
    find_secrets,
    mask_secrets,
    peak_entropy,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_retains_documents,
    to_multiset,
    documents,
)
from tests.support.plans import get_executed_plan

ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Fake key used only in these tests.
RANDOM_KEY = "q7Zp2LxV9bTn4KwR8cYh3MfD"


def reference_known_pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        ("assign", *match.span())
        for match in re.finditer(ASSIGNMENT_PATTERN, text or "")
        if len(match[2]) >= 12
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text or "")
        if len(match[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def findings(spark, texts: list[str], **options) -> list[list[tuple[str, str]]]:
    rows = sorted(find_secrets(documents(spark, enumerate(texts)), **options).collect())
    return [
        [(span.kind, text[span.start : span.end]) for span in row.findings]
        for row, text in zip(rows, texts)
    ]


def test_known_patterns_match_reference_on_random_and_edge_case_texts(spark):
    rng = random.Random(0)
    parts = [
        "token",
        "API_KEY",
        "Secret",
        "toKen",
        "=",
        ": ",
        "'",
        '"',
        " ",
        "😀",
        "AKIA",
        "Q7" * 4,
        "0a1b2c3d",
        "x.-",
    ]
    rows = [
        (n, "".join(rng.choices(parts, k=rng.randint(0, 60)))) for n in range(600)
    ] + EDGE_CASE_DOCUMENTS
    actual = Counter(
        (
            row.doc_id,
            *(
                (span.kind, span.start, span.end)
                for span in row.findings
                if span.kind in KNOWN_KINDS
            ),
        )
        for row in find_secrets(documents(spark, rows)).collect()
    )
    assert actual == Counter(
        (doc_id, *reference_known_pattern_spans(text)) for doc_id, text in rows
    )


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda characters: characters.name
)
def test_incremental_entropy_matches_per_window_computation(spark, characters):
    rng, width = random.Random(1), characters.window
    weights = [rng.random() ** 4 for _ in characters.alphabet]
    texts = [
        "".join(rng.choices(characters.alphabet, weights, k=width + n))
        for n in range(60)
    ] + ["0" * width]
    entropy_df = documents(spark, enumerate(texts)).select(
        "text", peak_entropy(F.col("text"), characters)
    )
    for text, peak in entropy_df.collect():
        windows = (
            Counter(text[i : i + width]).values() for i in range(len(text) - width + 1)
        )
        expected = max(
            -sum(n / width * math.log2(n / width) for n in counts) for counts in windows
        )
        assert peak == pytest.approx(expected, abs=1e-6)


def test_random_strings_are_classified_by_narrowest_character_class(spark):
    padded = "A" * 60 + RANDOM_KEY + "A" * 60
    texts = [
        f"😀 use {RANDOM_KEY}.",
        "id_9F3A7C1E5B8D2046FA",
        "K7Q2ZP9XW4MB8RT3VN6H",
        padded,
    ]
    assert findings(spark, texts) == [
        [("entropy_base64", RANDOM_KEY)],
        [("entropy_base64", texts[1]), ("entropy_hex", "9F3A7C1E5B8D2046FA")],
        [("entropy_base36", texts[2])],
        [("entropy_base64", padded)],
    ]


def test_allow_list_suppresses_false_positives(spark):
    false_positives = [
        "QuickBrownFoxJumpsOverLazyDog",
        "usr/lib/python3/site-packages/my_module_v2",
        "3F2504E0-4F89-41D3-9A0C-7B6E82C3301D",
        f"{RANDOM_KEY}EXAMPLE",
    ]
    assert not any(findings(spark, false_positives))
    assert all(findings(spark, false_positives, allow_list=()))


@pytest.mark.parametrize(
    "alphabet, length",
    [
        (string.ascii_uppercase, 32),
        (string.ascii_lowercase, 32),
        (string.ascii_lowercase + string.digits, 20),
        (string.ascii_uppercase + string.digits, 20),
        (string.digits + "ABCDEF", 32),
        (string.ascii_letters, 32),
        (string.ascii_letters + string.digits + "+/", 40),
    ],
)
def test_random_key_recall_is_at_least_95_percent(spark, alphabet, length):
    rng = random.Random(length)
    texts = [
        f"the key {''.join(rng.choices(alphabet, k=length))} is new" for _ in range(300)
    ]
    assert sum(map(bool, findings(spark, texts))) >= 0.95 * len(texts)


@pytest.mark.parametrize(
    "name, alphabet",
    [("upper26", string.ascii_uppercase), ("lower26", string.ascii_lowercase)],
)
def test_min_length_single_case_key_recall_is_at_least_90_percent(
    spark, name, alphabet
):
    rng = random.Random(3)
    keys = ["".join(rng.choices(alphabet, k=20)) for _ in range(2000)]
    actual = findings(spark, [f"the key {key} is new" for key in keys])
    assert sum(
        spans == [(f"entropy_{name}", key)] for key, spans in zip(keys, actual)
    ) >= 0.9 * len(keys)


def test_long_real_words_are_not_flagged(spark):
    long_words = """
        pneumonoultramicroscopicsilicovolcanoconiosis donaudampfschifffahrtsgesellschaft anticonstitutionnellement
        kraftfahrzeughaftpflichtversicherung electroencefalografistas supercalifragilisticexpialidocious
    """.split()
    assert not any(
        findings(
            spark,
            [
                to_case(word)
                for word in long_words
                for to_case in (str.lower, str.upper, str.title)
            ],
        )
    )


def test_detects_key_at_end_of_megabyte_run(spark):
    blob = "Ab/1" * 250_000 + RANDOM_KEY
    assert findings(spark, [blob]) == [[("entropy_base64", blob)]]


def test_handles_long_runs_and_many_findings(spark):
    long_run_findings, repeated_findings = findings(
        spark, ["ab12" * 25_000, "é token=0f1e2d3c4b5a69788796 " * 3000]
    )
    assert [kind for kind, _ in long_run_findings] == ["hex"]
    assert Counter(kind for kind, _ in repeated_findings) == {
        "assign": 3000,
        "hex": 3000,
        "entropy_hex": 3000,
    }


def test_masking_merges_overlapping_findings_and_preserves_other_text(spark):
    rows = [
        (1, f"😀 password=0f1e2d3c4b5a69788796\ufeff and {RANDOM_KEY}"),
        (2, RANDOM_KEY),
        *EDGE_CASE_DOCUMENTS,
    ]
    docs = documents(spark, rows)
    masked = [(1, "😀 [REDACTED]\ufeff and [REDACTED]"), (2, "[REDACTED]")]
    assert_retains_documents(mask_secrets(docs), docs, masked + EDGE_CASE_DOCUMENTS)
    assert mask_secrets(documents(spark, [])).count() == 0


def test_sample_corpus_matches_reference_without_python_udfs_or_shuffle(
    spark, sample_dir, sample_documents
):
    result = queries.secret_findings(spark, sample_dir)
    expected = Counter()
    for doc_id, text in sample_documents:
        spans = reference_known_pattern_spans(text)
        digest = hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
        ).hexdigest()
        expected[
            doc_id,
            *(sum(span[0] == kind for span in spans) for kind in KNOWN_KINDS),
            digest,
        ] += 1
    assert (
        to_multiset(result, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256")
        == expected
    )
    assert result.where("spans != '' and n_assign + n_access + n_hex = 0").isEmpty()
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(result))
