"""Test column expressions against Python's codecs, datetime and exact fraction arithmetic."""

import datetime
import math
import random
import re
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyworks.functions import arrays, dates, labels, numbers, text
from tallyworks.functions.numbers import Rounding
from tallyworks.operators.rows import literal_table
from tallyworks.plans.incidents.clean import STATION_SUFFIXES


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = literal_table(spark, [(value,) for value in values], f"value {data_type}")
    return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()


def check(spark, column_fn, cases: dict, data_type="string") -> None:
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def test_trims_only_leading_and_trailing_unicode_whitespace(spark):
    check(
        spark,
        text.clean_text,
        {"\t yu\xa0": "YU", "\N{IDEOGRAPHIC SPACE}b\nd\n": "B\nD", " ": "", None: None},
    )


def test_strips_only_longest_suffix_then_trims(spark):
    cases = {
        "Elm BD Station": "ELM",
        "Elm Station to Oak": "ELM STATION",
        "Elm Station ": "ELM STATION",
        "Elm \xa0Station": "ELM",
        "Elm Station\n": "ELM STATION",
        "Elm to Oak\nto Ash": "ELM",
        "Station": "STATION",
        None: None,
    }
    check(spark, lambda name: text.strip_suffix(name, STATION_SUFFIXES), cases)


# Synthetic mojibake inputs: UTF-8 decoded with two wrong encodings, arbitrary bytes, and valid text.
mojibake_strategy = st.one_of(
    st.text().map(lambda valid_text: valid_text.encode().decode("cp1252", "ignore")),
    st.text("a\N{EN DASH}\N{REPLACEMENT CHARACTER}").map(
        lambda valid_text: valid_text.encode().decode("latin-1")
    ),
    st.binary().map(lambda raw_bytes: raw_bytes.decode("cp1252", "ignore")),
    st.text(),
)


@settings(max_examples=20, deadline=None, database=None)
@given(
    descriptions=st.lists(
        st.lists(mojibake_strategy, max_size=3).map("".join), min_size=20, max_size=40
    )
)
def test_repair_text_matches_codec_round_trip(spark, descriptions):
    def repair_with_codecs(description: str) -> str:
        encoded = description.replace("\xe2\x80\x93", "-").encode(
            "windows-1252", errors="ignore"
        )
        return encoded.decode(errors="ignore").replace("\N{EN DASH}", "-")

    assert evaluate(spark, text.repair_text, descriptions) == [
        repair_with_codecs(description) for description in descriptions
    ]


def test_to_number_parses_only_finite_decimals(spark):
    def parse_number(candidate: str) -> float | None:
        is_decimal = re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", candidate.strip(), re.ASCII
        )
        return (
            float(candidate) if is_decimal and math.isfinite(float(candidate)) else None
        )

    candidates = [
        "".join(chars)
        for length in range(5)
        for chars in product("1.-+ed \xa0", repeat=length)
    ]
    candidates += [
        "nan",
        "-NaN",
        "-Infinity",
        "0x1p3",
        "0x1",
        "1f",
        "1e999",
        "9" * 400,
        "1,5",
        "$5",
        "\x015",
        "1_0",
    ]
    check(
        spark,
        numbers.to_number,
        {candidate: parse_number(candidate) for candidate in candidates},
    )
    check(
        spark,
        lambda value: numbers.to_number(value, thousands=","),
        {" 1,234.0 ": 1234.0, ",": None, None: None},
    )


def test_hour_from_text_parses_any_integer_before_first_colon(spark):
    cases = {
        "07:40": 7,
        "\xa07 :4": 7,
        "25:10": 25,
        "0815": 815,
        "-1": -1,
        "7.5:00": None,
        ":30": None,
        "9" * 11: None,
    }
    check(spark, dates.hour_from_text, cases)


@pytest.mark.parametrize(
    "layout, template",
    [
        (dates.US_DATE, "{1}/{2:02}/{0:04}"),
        (dates.ISO_DATE, "{:04}-{:02}-{:02}"),
        ("d/M/yyyy h:mm a", "{2}/{1:02}/{0:04} 9:05 PM"),
        ("yyyyMMdd'T'HH:mm:ss.SSSXXX", "{:04}{:02}{:02}T23:59:59.999-11:00"),
    ],
)
def test_parse_date_accepts_exactly_the_valid_calendar_dates(spark, layout, template):
    def try_make_date(*parts: int) -> datetime.date | None:
        try:
            return datetime.date(*parts)
        except ValueError:
            return None

    candidates = [
        *product((0, 1, 1582, 2023, 2024, 9999), range(14), range(33)),
        *product(range(2500), [2], [29]),
    ]
    check(
        spark,
        lambda value: dates.parse_date(value, layout),
        {template.format(*ymd): try_make_date(*ymd) for ymd in candidates},
    )


@pytest.mark.parametrize("layout", ["d/M/yy", "HH:mm", "d MMM yyyy", "yyyy-MM-dd-dd"])
def test_parse_date_rejects_unsupported_format(spark, layout):
    with pytest.raises(ValueError, match="is no date layout"):
        dates.parse_date(F.lit(""), layout)


def test_parse_date_rejects_padding_and_mismatched_formats(spark):
    invalid_values = [
        " 1/2/2020",
        "1/2/2020\n",
        "1/2/20",
        "1/2/3/2020",
        "001/2/2020",
        "2020-1-2",
        "2020-01-02T00",
        "",
        None,
    ]
    cases = {
        "1/2/2020": datetime.date(2020, 1, 2),
        "02.01.2020": datetime.date(2020, 1, 2),
        **dict.fromkeys(invalid_values),
    }
    check(
        spark,
        lambda value: dates.parse_date(
            value, dates.US_DATE, dates.ISO_DATE, "dd.MM.yyyy"
        ),
        cases,
    )
    with pytest.raises(PySparkException, match="Not a date: soon"):
        evaluate(
            spark,
            lambda value: dates.parse_date(value, dates.US_DATE, strict=True),
            [None, "soon"],
        )


def test_month_number_round_trips_to_month_start(spark):
    days = [
        datetime.date(1, 1, 31),
        datetime.date(2019, 12, 31),
        datetime.date(2020, 1, 1),
    ]
    month_starts = {day: day.replace(day=1) for day in days}
    check(
        spark,
        lambda day: dates.month_start(dates.month_number(day)),
        month_starts,
        "date",
    )


@pytest.mark.parametrize("rounding", Rounding)
def test_quotients_are_rounded_exactly(spark, rounding):
    def round_fraction(numerator: Decimal, denominator: Decimal) -> float | None:
        if not denominator:
            return None
        tenths = Fraction(numerator) * 10 / Fraction(denominator)
        half_away = math.floor(abs(tenths) + Fraction(1, 2)) * (1 if tenths > 0 else -1)
        return (half_away if rounding is Rounding.HALF_AWAY else round(tenths)) / 10

    rng = random.Random(1)
    pairs = [
        *product(range(-12, 13), (-20, 0, 3, 4)),
        *((25 * 10**13 + offset, 10**15) for offset in (-1, 0, 1)),
    ]
    pairs = [
        (Decimal(numerator), Decimal(denominator)) for numerator, denominator in pairs
    ]
    pairs += [
        tuple(Decimal(rng.randrange(-(10**9), 10**9)) / 10**4 for _ in "ab")
        for _ in range(100)
    ]

    def compute_quotient(pair):
        return numbers.round_quotient(pair["a"], pair["b"], 1, rounding)

    check(
        spark,
        compute_quotient,
        {pair: round_fraction(*pair) for pair in pairs},
        "struct<a: decimal(38,4), b: decimal(38,4)>",
    )


@pytest.mark.parametrize(
    "rounding, wanted",
    [(Rounding.HALF_AWAY, [3, 4, -3]), (Rounding.HALF_EVEN, [2, 4, -2])],
)
def test_round_money_breaks_ties_by_rounding_mode(spark, rounding, wanted):
    amounts = [Decimal("2.5"), Decimal("3.5"), Decimal("-2.5")]
    assert (
        evaluate(
            spark,
            lambda amount: numbers.round_money(amount, rounding),
            amounts,
            "decimal(9,4)",
        )
        == wanted
    )


def test_clamp_preserves_null(spark):
    check(
        spark,
        lambda value: numbers.clamp(value, 0.0, 1.0),
        {-1.0: 0.0, 0.5: 0.5, 2.0: 1.0, None: None},
        "double",
    )


def test_bins_are_closed_on_the_right(spark):
    cases = {0: None, 6: "new", 7: "old", 72: "old", 73: None, None: None}
    check(
        spark,
        lambda value: labels.bin_values(value, [0, 6, 72], ["new", "old"]),
        cases,
        "int",
    )


def test_array_statistics(spark):
    values = [[], [3.0], [4.0, 1.0], [9.0, 1.0, 2.0]]
    assert evaluate(spark, arrays.array_median, values, "array<double>") == [
        None,
        3.0,
        2.5,
        2.0,
    ]
    tail_means = evaluate(
        spark,
        lambda array: arrays.array_mean(arrays.tail(array, 2)),
        values,
        "array<double>",
    )
    assert tail_means == [None, 3.0, 2.5, 1.5]
