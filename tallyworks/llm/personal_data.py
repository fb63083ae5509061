"""Detect and mask personal data (PII) using only native Spark expressions.

A regex finds candidate spans, a validator confirms them, and context words adjust their scores. Rows are scanned
independently, so there is no shuffle or key skew. The patterns avoid backtracking over long runs, which keeps runtime
and stack depth manageable even on a megabyte of digits or letters.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.corpus import sanitized_text, refresh_n_chars
from tallyworks.llm.spans import bind, regex_spans, replace_spans, span, with_excerpts

CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.35
MIN_SCORE = 0.5

# Words suggesting that a nearby number is not a personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "order",
    "invoice",
    "serial",
    "tracking",
    "version",
    "isbn",
    "sku",
    "ticket",
    "dummy",
)

# Country codes grouped by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU",
    21: "CH HR LI LV",
    22: "BG BH DE GB GE IE ME RS",
    23: "AE GI IL",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ CY HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW",
    31: "MT",
}
_IBAN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)


def _digit_count(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))


def _digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<int>")


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)


def passes_luhn(value: Column) -> Column:
    """Check the Luhn checksum used by payment cards, which doubles every second digit from the right."""
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        F.reverse(_digits(value)),
        lambda digit, i: F.when(i % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return _sum(terms) % 10 == 0


def passes_mod97(value: Column) -> Column:
    """Check that an IBAN is 1 mod 97 after moving its first four characters to the end and mapping letters to 10-35."""
    compact = F.replace(value, F.lit(" "))
    rotated = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))
    numbers = F.transform(
        F.split(rotated, ""), lambda character: F.conv(character, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )


def weighted_checksum_validator(
    weights: Sequence[int], modulus: int
) -> Callable[[Column], Column]:
    """Return a validator that checks whether the weighted sum of the digits is divisible by ``modulus``."""
    return (
        lambda value: _sum(
            F.zip_with(_digits(value), F.lit(list(weights)), lambda a, b: a * b)
        )
        % modulus
        == 0
    )


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(value: Column) -> Column:
    return F.when(_digit_count(value).between(13, 19), passes_luhn(value)).otherwise(
        False
    )


def _with_boundaries(pattern: str) -> str:
    """Wrap the pattern in lookarounds so it cannot match inside a longer number or word."""
    return rf"(?=[0-9(])(?<![\w+])(?<![0-9][ .-])(?:{pattern})(?!\w|[ .-][0-9])"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    ``score`` is the base score of a valid match. It increases by ``CONTEXT_WEIGHT`` if any ``context`` word is nearby,
    and decreases by the same amount if any of the ``NEGATIVE_CONTEXT_WORDS`` is. If ``always`` is set, valid matches
    bypass the score threshold and the score is informational only.
    """

    kind: str
    pattern: str
    score: float
    context: Sequence[str]
    is_valid: Callable[[Column], Column] = F.isnotnull
    always: bool = False


RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.85,
        ("email", "e-mail", "mailto", "contact", "write"),
        always=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        0.6,
        ("ip", "address", "host", "client", "login"),
        _is_ip_address,
        always=True,
    ),
    Recognizer(
        "card",
        "[0-9](?:[ -]?[0-9]){12,}+",
        0.7,
        ("card", "credit", "debit", "visa", "mastercard", "amex", "expires", "cvv"),
        _is_card,
        always=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.65,
        ("phone", "tel", "call", "mobile", "cell", "fax"),
        lambda value: _digit_count(value).between(9, 15),
        always=True,
    ),
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9]{{2}})(?<!\w)(?:{_IBAN})(?!\w)",
        0.9,
        ("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
        passes_mod97,
    ),
    Recognizer(
        "routing_number",
        _with_boundaries("[0-9]{9}"),
        0.25,
        ("routing", "aba", "bank", "wire"),
        weighted_checksum_validator((3, 7, 1, 3, 7, 1, 3, 7, 1), 10),
    ),
    Recognizer(
        "social_security",
        _with_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        0.5,
        ("ssn", "social security", "taxpayer"),
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000$"),
    ),
    Recognizer(
        "social_insurance",
        _with_boundaries("[0-9]{3}[ -]?[0-9]{3}[ -]?[0-9]{3}"),
        0.25,
        ("sin", "social insurance", "assurance sociale"),
        passes_luhn,
    ),
    Recognizer(
        "health_number",
        _with_boundaries("[0-9]{3}[ -]?[0-9]{3}[ -]?[0-9]{4}"),
        0.25,
        ("nhs", "patient", "health"),
        weighted_checksum_validator((10, 9, 8, 7, 6, 5, 4, 3, 2, 1), 11),
    ),
    Recognizer(
        "local_phone",
        _with_boundaries(
            r"(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[2-9][0-9]{2}[ .-][0-9]{4}"
        ),
        0.4,
        ("phone", "tel", "call", "mobile", "cell", "fax"),
    ),
)

CERTAIN_KINDS = tuple(
    recognizer.kind for recognizer in RECOGNIZERS if recognizer.always
)


def _context_word_flag(before: Column, after: Column, words: Sequence[str]) -> Column:
    """Return 1 if either side has a whole-word match, else 0. Each side's outermost character is only a boundary."""
    pattern = rf"(?iU)\W(?:{'|'.join(words)})\W"
    return (
        F.concat(before, F.lit("\n"), after).rlike(pattern).cast("int")
        if words
        else F.lit(0)
    )


def _recognize(text: Column, recognizer: Recognizer, min_score: float) -> Column:
    def score_match(
        match: Column, excerpt: Callable[[Column, Column], Column]
    ) -> Column:
        start, end = match["start"] + 1, match["end"] + 1
        before = excerpt(F.greatest(start - CONTEXT_CHARACTERS - 1, F.lit(0)), start)
        after = excerpt(end, end + CONTEXT_CHARACTERS + 1)
        context_signal = _context_word_flag(
            before, after, recognizer.context
        ) - _context_word_flag(before, after, NEGATIVE_CONTEXT_WORDS)
        score = F.greatest(
            F.least(recognizer.score + CONTEXT_WEIGHT * context_signal, F.lit(1.0)),
            F.lit(0.0),
        )
        return span(
            match["start"],
            match["end"],
            kind=F.lit(recognizer.kind),
            score=F.round(score, 2),
        )

    def score_matches(matches: Column) -> Column:
        padded = F.concat(F.lit(" "), text, F.lit(" "))
        scored = with_excerpts(
            padded,
            lambda excerpt: F.transform(
                matches, lambda match: score_match(match, excerpt)
            ),
        )
        return F.when(F.size(matches) > 0, scored).otherwise(F.array())

    valid_matches = F.filter(
        regex_spans(text, recognizer.pattern),
        lambda match: recognizer.is_valid(match["value"]),
    )
    return F.filter(
        bind(valid_matches, score_matches),
        lambda match: F.lit(recognizer.always) | (match["score"] >= min_score),
    )


def personal_data_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the ``start``, ``end``, ``kind`` and ``score`` of each finding in a non-null text.

    Offsets are in code points. Findings are ordered by recognizer, then by start, and different kinds may overlap.
    A match that fails validation is discarded without retrying its substrings.
    """
    findings = F.concat(
        *(_recognize(text, recognizer, min_score) for recognizer in recognizers)
    )
    if recognizers is not RECOGNIZERS:
        return findings
    # Every built-in pattern requires a digit or "@", so this pre-check skips all ten regex scans for most prose.
    return F.when(text.rlike("[0-9@]"), findings).otherwise(F.array())


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for each row, including duplicates. Null or empty text has no findings."""
    findings = bind(
        sanitized_text(), lambda text: personal_data_spans(text, recognizers, min_score)
    )
    return docs.select("doc_id", findings.alias("findings"))


def mask_personal_data(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each finding with ``mask``, keeping all rows and columns. Other texts, including nulls, are unchanged."""

    def mask_text(text: Column) -> Column:
        return bind(
            personal_data_spans(text, recognizers, min_score),
            lambda spans: replace_spans(text, spans, mask),
        )

    return refresh_n_chars(
        docs.withColumn(
            "text", F.when(F.col("text").isNotNull(), bind(sanitized_text(), mask_text))
        )
    )
