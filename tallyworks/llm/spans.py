"""Spark expressions that find, merge and replace text spans within a row, without a shuffle.

A span is a struct with a zero-based ``start`` and an exclusive ``end``. All expressions are subquadratic in both the
text length and the number of spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate every reference."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array under an associative function, doubling the stride each pass."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        passes = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(
            F.transform(passes, lambda n: F.pow(2, n).cast("int")), array, scan_step
        )

    return bind(values, scan)


def span(start: Column, end: Column, **extra_fields: Column) -> Column:
    """Build a span struct with optional extra fields."""
    return F.struct(
        start.alias("start"),
        end.alias("end"),
        *(value.alias(name) for name, value in extra_fields.items())
    )


def regex_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as spans with a ``value`` field.

    The pattern must not produce zero-length matches.
    """

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            ),
            lambda a, b: a + b,
        )
        spans = F.zip_with(
            matches,
            ends,
            lambda value, end: span(end - F.length(value), end, value=value),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), to_spans)


def merged(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent."""

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        last_index = F.size(sorted_spans) - 1
        starts = F.filter(
            sorted_spans["start"],
            lambda start, i: (i == 0) | (start > F.get(max_ends, i - 1)),
        )
        ends = F.filter(
            max_ends,
            lambda end, i: (i == last_index)
            | (F.get(sorted_spans, i + 1)["start"] > end),
        )
        return F.zip_with(starts, ends, lambda start, end: span(start, end))

    return bind(
        F.sort_array(F.transform(spans, lambda s: span(s["start"], s["end"]))),
        lambda sorted_spans: bind(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: merge(sorted_spans, max_ends),
        ),
    )


def total_length(spans: Column) -> Column:
    """Sum the lengths of the spans, which must not overlap."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def with_excerpts(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Return ``body(excerpt)``, where ``excerpt(start, end)`` extracts a substring without scanning up to ``start``."""

    def from_fixed_width(utf32_bytes: Column) -> Column:
        def excerpt(start: Column, end: Column) -> Column:
            byte_slice = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(
                F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), byte_slice), "UTF-32"
            )

        return body(excerpt)

    return bind(F.encode(text, "UTF-32"), from_fixed_width)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Merge the spans and replace each with ``replacement``. Text with no spans is returned unchanged."""

    def join_gaps(
        merged: Column, excerpt: Callable[[Column, Column], Column]
    ) -> Column:
        starts = F.array_prepend(merged["end"], 0)
        ends = F.array_append(merged["start"], F.length(text))
        return F.array_join(F.zip_with(starts, ends, excerpt), replacement)

    rewritten = with_excerpts(
        text,
        lambda excerpt: bind(merged(spans), lambda merged: join_gaps(merged, excerpt)),
    )
    return F.when(F.size(spans) > 0, rewritten).otherwise(text)


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    """Return the spans whose ``kind`` is in ``kinds``."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )
