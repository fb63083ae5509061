"""Detect and mask credentials by known patterns and high entropy, using only native Spark expressions.

Each row is scanned independently, so there is no shuffle and no key skew.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.corpus import sanitized_text, refresh_n_chars
from tallyworks.llm.spans import bind, regex_spans, replace_spans, span


@dataclass(frozen=True)
class CharacterClass:
    """An ASCII alphabet used to encode keys. A run is reported if any window's entropy reaches ``min_bits``."""

    name: str
    alphabet: str
    window: int
    min_bits: float

    def __post_init__(self) -> None:
        if not (self.alphabet.isascii() and self.alphabet.isprintable()):
            raise ValueError(f"The alphabet of {self.name} must be printable ASCII.")

    @property
    def run(self) -> str:
        """Regex matching at least ``window`` consecutive characters from the alphabet."""
        return f"[{re.escape(self.alphabet)}]{{{self.window},}}"


# Smallest alphabet first. Each threshold is about two standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("hex", string.hexdigits, 16, 2.75),
    CharacterClass("upper26", string.ascii_uppercase, 20, 3.25),
    CharacterClass("lower26", string.ascii_lowercase, 20, 3.25),
    CharacterClass("base36", string.digits + string.ascii_uppercase, 20, 3.4),
    CharacterClass("lower36", string.digits + string.ascii_lowercase, 20, 3.4),
    CharacterClass("base64", string.digits + string.ascii_letters + "+/_-", 20, 3.7),
)

_NAME_PART = "(?:(?:[A-Z]?[a-z]{2,}+)++|[A-Z]++|[a-z])?+[0-9]*+"

# Bigrams that are rare in real words but make up one in six random letter pairs.
_RARE_BIGRAM = "q[a-tv-z]|j[b-df-hj-np-tv-z]|[b-df-hj-mpqstv-xz]x|v[b-df-hjkmnpqtv-xz]|w[cgjpqvz]|[cfgkmpy][jq]|[cfkp][vw]"

# A run of 16 or more same-case letters containing a rare bigram is not treated as a word.
_GIBBERISH = "|".join(
    f"(?<!{letter})(?={letter}{{16}}){letter}*?(?={letter}{{2}})(?i:{_RARE_BIGRAM})"
    for letter in ("[a-z]", "[A-Z]")
)

# Candidates matching any of these patterns are ignored regardless of entropy.
ALLOW_LIST = (
    f"^(?!.*?(?:{_GIBBERISH})){_NAME_PART}(?:[+/_-]{_NAME_PART})*+$",  # words, numbers, identifiers and paths
    "(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUIDs
    "^sha(?:1|256|384|512)-",  # Subresource Integrity hashes
    "(?i)example|sample|dummy|placeholder|changeme|xxxxxx",  # documentation placeholders
    "(?i)abcdefgh|01234567|12345678|qwertyui",  # sequential characters and keyboard rows
)

# Known patterns are always reported, regardless of entropy or the allow-list.
KNOWN_KINDS = ("assign", "access", "hex")
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
_HEX_STRING = "[0-9a-f]{16,}"


def peak_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over all sliding windows of a run.

    The entropy of a window of size w is ``log2(w) - S / w``, where S sums ``n log2(n)`` over its character counts.
    Each step updates only the terms for the outgoing and incoming characters. Their counts come from the overlap
    between consecutive windows, so no counts are stored between steps. The initial window contains only padding.
    """
    width = char_class.window
    terms = [0.0, *(n * math.log2(n) for n in range(1, width + 1))]
    term_deltas = F.lit([curr - prev for prev, curr in pairwise(terms)])

    def compute_deltas(padded: Column) -> Column:
        def get_term_delta(overlap: Column, pos: Column) -> Column:
            other_chars = F.replace(overlap, F.substring(padded, pos, 1).cast("string"))
            return term_deltas[width - 1 - F.octet_length(other_chars)]

        def compute_step_delta(outgoing_pos: Column) -> Column:
            overlap = F.substring(padded, outgoing_pos + 1, width - 1).cast("string")
            return get_term_delta(overlap, outgoing_pos + width) - get_term_delta(
                overlap, outgoing_pos
            )

        return F.transform(
            F.sequence(F.lit(1), F.octet_length(padded) - width), compute_step_delta
        )

    def build_state(total: Column, min_total: Column) -> Column:
        return F.struct(total.alias("total"), F.least(total, min_total).alias("lowest"))

    def compute_min_sum(deltas: Column) -> Column:
        first_window_sum = F.aggregate(
            F.slice(deltas, 1, width),
            F.lit(terms[width]),
            lambda acc, delta: acc + delta,
        )
        remaining = F.slice(deltas, width + 1, F.size(deltas))
        initial = build_state(first_window_sum, F.lit(math.inf))
        return F.aggregate(
            remaining,
            initial,
            lambda acc, delta: build_state(acc["total"] + delta, acc["lowest"]),
        )["lowest"]

    # Cast to binary for constant-time indexing; slicing a UTF-8 string scans from the start.
    deltas = bind(F.concat(F.lit(bytes(width)), run.cast("binary")), compute_deltas)
    return F.round(math.log2(width) - bind(deltas, compute_min_sum) / width, 6)


def _known_pattern_spans(text: Column) -> list[Column]:
    def label_spans(spans: Column, kind: str) -> Column:
        null_entropy = F.lit(None).cast("double")
        return F.transform(
            spans,
            lambda match: span(
                match["start"], match["end"], kind=F.lit(kind), entropy=null_entropy
            ),
        )

    assignments = F.filter(
        regex_spans(text, _ASSIGNMENT),
        lambda match: F.length(F.regexp_extract(match["value"], _ASSIGNMENT, 2))
        >= _MIN_ASSIGNED_LENGTH,
    )
    return list(
        map(
            label_spans,
            (
                assignments,
                regex_spans(text, _ACCESS_KEY),
                regex_spans(text, _HEX_STRING),
            ),
            KNOWN_KINDS,
        )
    )


def _matches_any(value: Column, patterns: Sequence[str]) -> Column:
    return (
        value.rlike("|".join(f"(?:{pattern})" for pattern in patterns))
        if patterns
        else F.lit(False)
    )


def _high_entropy_runs(
    candidate: Column,
    char_class: CharacterClass,
    narrower_classes: Sequence[CharacterClass],
) -> Column:
    """Return the candidate's high-entropy runs for one class, skipping runs that fully match a narrower class."""
    offset = candidate["start"]
    kind = F.lit(f"entropy_{char_class.name}")

    def score_run(run: Column) -> Column:
        entropy = peak_entropy(run["value"], char_class)
        return span(
            offset + run["start"], offset + run["end"], kind=kind, entropy=entropy
        )

    runs = regex_spans(candidate["value"], char_class.run)
    eligible_runs = F.filter(
        runs,
        lambda run: ~_matches_any(
            run["value"], [f"^{other.run}+$" for other in narrower_classes]
        ),
    )
    return F.filter(
        F.transform(eligible_runs, score_run),
        lambda run: run["entropy"] >= char_class.min_bits,
    )


def _high_entropy_spans(
    text: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    alphabet = re.escape(
        "".join(
            sorted({char for char_class in classes for char in char_class.alphabet})
        )
    )
    candidates = regex_spans(
        text,
        f"(?<![{alphabet}])[{alphabet}]{{{min(char_class.window for char_class in classes)},}}",
    )
    filtered_candidates = F.filter(
        candidates, lambda candidate: ~_matches_any(candidate["value"], allow_list)
    )

    def scan_candidate(candidate: Column) -> Column:
        return F.concat(
            *(
                _high_entropy_runs(candidate, char_class, classes[:i])
                for i, char_class in enumerate(classes)
            )
        )

    return F.flatten(F.transform(filtered_candidates, scan_candidate))


def secret_spans(
    text: Column,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return ``start``, ``end`` (in code points), ``kind`` and ``entropy`` for each finding in a non-null text.

    Findings are sorted by start, then by kind: known patterns before character classes. Different kinds may overlap.
    """
    kinds = F.lit(
        [*KNOWN_KINDS, *(f"entropy_{char_class.name}" for char_class in classes)]
    )
    findings = F.concat(
        *_known_pattern_spans(text), _high_entropy_spans(text, classes, allow_list)
    )

    def with_sort_key(finding: Column) -> Column:
        return F.struct(
            finding["start"],
            F.array_position(kinds, finding["kind"]),
            finding.alias("finding"),
        )

    return F.sort_array(F.transform(findings, with_sort_key))["finding"]


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for every row, including duplicates. Null or empty texts have no findings."""
    findings = bind(
        sanitized_text(), lambda text: secret_spans(text, classes, allow_list)
    )
    return docs.select("doc_id", findings.alias("findings"))


def mask_secrets(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace each secret with ``mask``, keeping all rows and columns. Null and secret-free texts are unchanged."""

    def mask_text(text: Column) -> Column:
        return bind(
            secret_spans(text, classes, allow_list),
            lambda findings: replace_spans(text, findings, mask),
        )

    return refresh_n_chars(
        docs.withColumn(
            "text", F.when(F.col("text").isNotNull(), bind(sanitized_text(), mask_text))
        )
    )
