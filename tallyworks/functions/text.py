"""Normalization of manually entered and incorrectly encoded text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"\p{IsWhite_Space}"
_NON_WHITE_SPACE = r"\P{IsWhite_Space}"
_EN_DASH = "\N{EN DASH}"

# The Windows-1252 characters for bytes 0x80 to 0x9F, and the same bytes decoded as Latin-1.
_WINDOWS_CHARACTERS = bytes(range(0x80, 0xA0)).decode("cp1252", "ignore")
_WINDOWS_BYTES = _WINDOWS_CHARACTERS.encode("cp1252").decode("latin-1")

# Well-formed UTF-8 multi-byte sequences (RFC 3629, section 4).
_UTF8_SEQUENCES = (
    r"[\xC2-\xDF][\x80-\xBF]",
    r"\xE0[\xA0-\xBF][\x80-\xBF]",
    r"[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}",
    r"\xED[\x80-\x9F][\x80-\xBF]",
    r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
    r"[\xF1-\xF3][\x80-\xBF]{3}",
    r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
)


def trim(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` leaves tabs and non-breaking spaces."""
    return F.regexp_extract(text, f"(?s){_NON_WHITE_SPACE}(?:.*{_NON_WHITE_SPACE})?", 0)


def clean_text(value: Column) -> Column:
    """Trim and uppercase a value so that manually entered codes can be compared."""
    return F.upper(trim(value.cast("string")))


def snake_case(header: Column) -> Column:
    """Convert a header such as `` Sub-Category`` to the column name ``sub_category``."""
    return F.translate(F.lower(trim(header)), " -", "__")


def strip_suffix(text: Column, suffixes: Sequence[str]) -> Column:
    """Uppercase the text, remove the longest matching suffix pattern preceded by whitespace, then trim.

    Only one suffix is removed. Trimming happens last, so trailing whitespace prevents a match.
    """
    suffix_regex = rf"(?s){WHITE_SPACE}(?:{'|'.join(suffixes)})\z"
    return trim(F.regexp_replace(F.upper(text), suffix_regex, ""))


def repair_text(text: Column) -> Column:
    """Repair mojibake from UTF-8 decoded as Windows-1252, and replace en dashes with hyphens.

    The repair is lossy: non-ASCII characters that are not part of a mojibake sequence are dropped.
    Spark cannot encode to Windows-1252, so each character is mapped to the Latin-1 character with the same byte.
    """
    hyphenated = F.replace(text, F.lit(_EN_DASH.encode().decode("latin-1")), F.lit("-"))
    encodable = F.regexp_replace(
        hyphenated, rf"[^\x00-\x7F\xA0-\xFF{_WINDOWS_CHARACTERS}]", ""
    )
    latin1_text = F.translate(encodable, _WINDOWS_CHARACTERS, _WINDOWS_BYTES)
    well_formed = F.regexp_replace(
        latin1_text, rf"({'|'.join(_UTF8_SEQUENCES)})|[\x80-\xFF]", "$1"
    )
    return F.translate(
        F.encode(well_formed, "ISO-8859-1").cast("string"), _EN_DASH, "-"
    )
