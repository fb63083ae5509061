"""Strict date parsing and calendar-month arithmetic."""

import datetime
import math
import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.numbers import to_integer

ISO_DATE = "yyyy-MM-dd"
ISO_MONTH = "yyyy-MM"
US_DATE = "M/d/yyyy"

SPREADSHEET_EPOCH = datetime.date(1899, 12, 30)

# Every valid date matches one of these (year, month, day) patterns. "Z" marks a leading zero, which may be optional.
_ANY_YEAR = r"(?!0000)\d{4}"
_LEAP_YEAR = (
    r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:0[48]|[2468][048]|[13579][26])00"
)
_VALID_DATE_PATTERNS = (
    (_ANY_YEAR, "Z[1-9]|1[0-2]", r"1\d|2[0-8]|Z[1-9]"),
    (_ANY_YEAR, "Z[13-9]|1[0-2]", "29|30"),
    (_ANY_YEAR, "Z[13578]|1[02]", "31"),
    (_LEAP_YEAR, "Z2", "29"),
)

# Time fields allowed in a layout. They are validated and then discarded, so time zones cannot shift the date.
_TIME_FIELDS = {
    "HH": r"[01]\d|2[0-3]",
    "H": r"[01]?\d|2[0-3]",
    "hh": "0[1-9]|1[0-2]",
    "h": "0?[1-9]|1[0-2]",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d",
    "SSS": r"\d{3}",
    "a": "[AP]M",
    "XXX": r"Z|[+-]\d\d:\d\d",
}
_DATE_FIELDS = ("yyyy", "MM", "M", "dd", "d")


def _layout_to_regex(layout: str, date_fields: Mapping[str, str]) -> str:
    """Convert a date layout to a regex using the given date field patterns. Letters in single quotes are literal."""
    tokens = [
        match[0] for match in re.finditer(r"'[^']*'|([A-Za-z])\1*|[^A-Za-z']+", layout)
    ]
    fields = {**_TIME_FIELDS, **date_fields}
    date_symbols = sorted(token[0] for token in tokens if token in _DATE_FIELDS)
    unknown_tokens = [
        token
        for token in tokens
        if token.isascii() and token.isalpha() and token not in fields
    ]
    if unknown_tokens or date_symbols not in (["M", "d", "y"], ["M", "y"]):
        raise ValueError(
            f"{layout!r} is no date layout. It needs a year and a month, and may use {', '.join(fields)}."
        )
    return "".join(
        f"(?:{fields[token]})" if token in fields else re.escape(token.strip("'"))
        for token in tokens
    )


def _valid_date_regex(layout: str) -> str:
    alternatives = []
    for year, month, day in _VALID_DATE_PATTERNS:
        patterns = (
            pattern.replace("Z", zero)
            for pattern in (month, day)
            for zero in ("0", "0?")
        )
        alternatives.append(
            _layout_to_regex(
                layout, dict(zip(_DATE_FIELDS, (year, *patterns), strict=True))
            )
        )
    return rf"\A(?:{'|'.join(alternatives)})\z"


def is_date(text: Column, layout: str) -> Column:
    """Check whether the entire text is a valid date in a layout such as ``d.M.yyyy`` or ``yyyy-MM-dd HH:mm``.

    Never returns null. Filter on this rather than on the parsed date, which Spark would parse once for the filter
    and again for the projection.
    """
    return text.isNotNull() & text.rlike(_valid_date_regex(layout))


def as_date(text: Column, layout: str) -> Column:
    """Convert text already validated by ``is_date`` to a date. A cast costs half as much as a date formatter."""
    if layout in (ISO_DATE, ISO_MONTH):
        return text.try_cast("date")
    if layout == US_DATE:
        month_and_day = F.replace(
            F.substring_index(text, "/", 2), F.lit("/"), F.lit("-")
        )
        return F.concat(
            F.substring_index(text, "/", -1), F.lit("-"), month_and_day
        ).try_cast("date")
    groups = (
        r"(?<y>\d{4})",
        r"(?<m>\d\d)",
        r"(?<m>1[0-2]|0?\d)",
        r"(?<d>\d\d)",
        r"(?<d>[0-3]?\d)",
    )
    regex = _layout_to_regex(layout, dict(zip(_DATE_FIELDS, groups, strict=True)))
    return F.regexp_replace(
        text, rf"\A{regex}\z", "${y}-${m}-${d}" if "<d>" in regex else "${y}-${m}"
    ).try_cast("date")


def format_us_date(date: Column) -> Column:
    """Format a date as M/d/yyyy.

    Avoids ``date_format``, which converts via local midnight and so shifts dates that the time zone skipped.
    """
    return F.regexp_replace(
        date.cast("string"), r"\A(\d+)-0?(\d+)-0?(\d+)\z", "$2/$3/$1"
    )


def parse_date(text: Column, *layouts: str, strict: bool = False) -> Column:
    """Parse a date using the first matching layout. Invalid text returns null, or fails the job if ``strict``."""
    attempts = [
        F.when(is_date(text, layout), as_date(text, layout)) for layout in layouts
    ]
    if strict:
        attempts.append(
            F.when(
                text.isNotNull(), F.raise_error(F.concat(F.lit("Not a date: "), text))
            )
        )
    return F.coalesce(*attempts)


def from_serial_date(serial: Column) -> Column:
    """Convert a spreadsheet serial number to a date, discarding the time. Return null outside the years 1 to 9999."""
    min_serial, max_serial = (
        (day - SPREADSHEET_EPOCH).days for day in (datetime.date.min, datetime.date.max)
    )
    in_range = (serial >= min_serial) & (serial < max_serial + 1)
    return F.when(
        in_range, F.date_add(F.lit(SPREADSHEET_EPOCH), F.floor(serial).cast("int"))
    )


def hour_from_text(time: Column) -> Column:
    """Parse the integer before the first colon as the hour. The range is not validated, so ``25:10`` returns 25."""
    return to_integer(F.substring_index(time, ":", 1))


def month_number(date: Column) -> Column:
    """Return the number of months since January of year 0. Differences count calendar months, ignoring the day."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for a ``month_number`` value."""
    return F.make_date(
        F.floor(month_index / 12).cast("int"), F.pmod(month_index, 12) + 1, F.lit(1)
    )


def cyclic_encode(value: Column, period: int = 12) -> tuple[Column, Column]:
    """Encode a cyclical feature as sine and cosine, so that December is adjacent to January."""
    angle = 2 * math.pi * value / period
    return F.sin(angle), F.cos(angle)
