"""Test PII detection against Python regexes and known check digits. All values are synthetic or test numbers."""

import hashlib
import random
import re
from collections import Counter
from collections.abc import Iterable

from tallyworks.llm import queries
from tallyworks.llm.personal_data import (
    CERTAIN_KINDS,
    find_personal_data,
    mask_personal_data,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_retains_documents,
    to_multiset,
    documents,
    make_text,
)
from tests.support.plans import get_executed_plan


def digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(digits(value)) <= 19 and luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(digits(value)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def mod97(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def weighted_sum(value: str, weights: Iterable[int]) -> int:
    return sum(digit * weight for digit, weight in zip(digits(value), weights))


# Additional PII kinds: context keyword, format templates (# is any digit, % is 2 to 5) and check digit validator.
SYNTHETIC_PII_SPECS = {
    "iban": (
        "account",
        ["DE" + "#" * 20, "GB## WEST #### #### #### ##", "NO## #### #### ###"],
        mod97,
    ),
    "routing_number": (
        "Routing",
        ["#" * 9],
        lambda value: weighted_sum(value, [3, 7, 1] * 3) % 10 == 0,
    ),
    "social_insurance": ("SIN", ["#" * 9, "### ### ###", "###-###-###"], luhn),
    "health_number": (
        "NHS",
        ["#" * 10, "### ### ####"],
        lambda value: weighted_sum(value, range(10, 0, -1)) % 11 == 0,
    ),
    "social_security": ("SSN", ["%##-%#-%###"], None),
    "local_phone": ("call", ["(%##) %##-####", "%##.%##.####", "%##-%##-####"], None),
}


def make_identifier(rng: random.Random, kind: str) -> str:
    _, templates, is_valid = SYNTHETIC_PII_SPECS[kind]
    placeholders = {"#": "0123456789", "%": "2345"}
    while True:
        value = "".join(
            rng.choice(placeholders.get(char, char)) for char in rng.choice(templates)
        )
        if is_valid is None or is_valid(value):
            return value


def findings(spark, *texts: str) -> list[list[tuple]]:
    rows = sorted(find_personal_data(documents(spark, enumerate(texts))).collect())
    return [
        [(span.kind, texts[n][span.start : span.end], span.score) for span in spans]
        for n, spans in rows
    ]


def test_optimized_patterns_match_reference_on_random_and_edge_case_texts(spark):
    rng = random.Random(0)
    parts = [
        "4111",
        "1",
        "0",
        "007",
        "256",
        "1.2",
        "3.4.",
        *"..- +",
        "+4",
        *"(@a",
        "b.c",
        "_",
        "😀",
    ]
    rows = [
        (n, "".join(rng.choices(parts[: 6 + n % 14], k=rng.randint(0, 70))))
        for n in range(1500)
    ] + EDGE_CASE_DOCUMENTS
    expected = Counter((doc_id, *reference_spans(text)) for doc_id, text in rows)
    actual = Counter(
        (
            row.doc_id,
            *(
                (span.kind, span.start, span.end)
                for span in row.findings
                if span.kind in CERTAIN_KINDS
            ),
        )
        for row in find_personal_data(documents(spark, rows)).collect()
    )
    assert {span[0] for row in expected for span in row[1:]} == set(REFERENCE_RULES)
    assert actual == expected


def test_check_digits_accept_or_reject_candidates(spark):
    assert findings(
        spark,
        "😀 GB82 WEST 1234 5698 7654 32 BIC",
        "DE89370400440532013000",
        "DE88370400440532013000",
        "4111 1111 1111 1112",
        "routing 011000015, routing 011000016",
        "NHS 943 476 5919",
    ) == [
        [("iban", "GB82 WEST 1234 5698 7654 32", 0.9)],
        [("iban", "DE89370400440532013000", 0.9)],
        [],
        [],
        [("routing_number", "011000015", 0.6)],
        [("health_number", "943 476 5919", 0.6)],
    ]


def test_detects_synthetic_identifiers_unless_check_digit_is_invalid(spark):
    rng = random.Random(1)
    valid = [
        (kind, make_identifier(rng, kind))
        for kind in SYNTHETIC_PII_SPECS
        for _ in range(200)
    ]
    invalid = [
        (kind, f"{value[:-1]}{(int(value[-1]) + 1) % 10}")
        for kind, value in valid
        if SYNTHETIC_PII_SPECS[kind][2]
    ]
    cases = valid + invalid
    texts = [
        f"{make_text(n, 12)} {SYNTHETIC_PII_SPECS[kind][0]}{rng.choice([' ', ': ', ' no. '])}{value}{rng.choice('.,) ')} end"
        for n, (kind, value) in enumerate(cases)
    ]
    actual = findings(spark, *texts)
    assert [
        case
        for case, spans in zip(cases, actual)
        if case in {span[:2] for span in spans}
    ] == valid


def test_context_keywords_adjust_scores_but_never_drop_high_confidence_kinds(spark):
    card = "4111-1111-1111-1111"
    assert findings(
        spark,
        f"Visa {card}",
        f"{card} invoice",
        f"discard {card} cards",
        f"card{' ' * 41}{card}",
        "Call (212) 555-0142",
        "(212) 555-0142",
        "078-05-1120",
        "order 078-05-1120",
    ) == [
        [("card", card, 1.0)],
        [("card", card, 0.35)],
        [("card", card, 0.7)],
        [("card", card, 0.7)],
        [("local_phone", "(212) 555-0142", 0.75)],
        [],
        [("social_security", "078-05-1120", 0.5)],
        [],
    ]


def test_long_repetitive_inputs_do_not_hang_or_overflow_stack(spark):
    actual = findings(
        spark,
        "7" * 300_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
        "é 10.0.0.1 " * 5000,
    )
    assert list(map(len, actual)) == [0, 0, 1, 5000]


def test_masks_personal_data(spark):
    docs = documents(
        spark, [(1, "é jo@example.com or +1 (212) 555-0142."), *EDGE_CASE_DOCUMENTS]
    )
    assert_retains_documents(
        mask_personal_data(docs),
        docs,
        [(1, "é [REDACTED] or [REDACTED]."), *EDGE_CASE_DOCUMENTS],
    )
    assert find_personal_data(documents(spark, [])).count() == 0


def test_query_returns_context_adjusted_score_per_span(spark, tmp_path):
    texts = [
        "seen at 10.0.0.1",
        "host 10.0.0.1",
        "version 10.0.0.1 by jo@example.com",
        None,
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    actual = (
        queries.personal_data_findings(spark, str(tmp_path))
        .orderBy("doc_id")
        .select("n_spans", "scores")
    )
    assert actual.collect() == [(1, "0.6"), (1, "0.95"), (2, "0.5,0.25"), (0, "")]


def test_sample_corpus_matches_reference_without_python_udfs_or_shuffle(
    spark, sample_dir, sample_documents
):
    actual = queries.personal_data_findings(spark, sample_dir)
    expected = Counter()
    for doc_id, text in sample_documents:
        spans = reference_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        expected[
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ] += 1
    assert (
        to_multiset(
            actual,
            "doc_id",
            "n_email",
            "n_ip",
            "n_card",
            "n_phone",
            "base_sha256",
            "spans",
        )
        == expected
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(actual))
