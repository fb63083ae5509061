"""Numeric parsing, and deterministic rounding that is independent of partition aggregation order."""

import math
import sys
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.text import WHITE_SPACE, trim

_INTEGER = r"[+-]?\d++"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


class Rounding(Enum):
    """Rounding mode for values exactly halfway between two results."""

    HALF_AWAY = "away from zero"
    HALF_EVEN = "to the even neighbour"


def _cast_if_matching(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(
        text.rlike(rf"\A{WHITE_SPACE}*+{pattern}{WHITE_SPACE}*+\z"),
        trim(text).try_cast(data_type),
    )


def to_number(text: Column, thousands: str | None = None) -> Column:
    """Parse trimmed text as a finite decimal number with optional sign and exponent, or return null.

    A plain cast would also accept ``nan``, ``inf``, ``1d`` and hexadecimal. Appending an exponent makes those
    invalid, so the fast path casts that way, and only the remaining values fall back to a slower regex.
    """
    if thousands:
        text = F.replace(text, F.lit(thousands))
    use_fast_path = text.between("-", ":") & (
        F.octet_length(text) < sys.float_info.max_10_exp
    )
    fallback = _cast_if_matching(text, _DECIMAL, "double")
    return F.coalesce(
        F.when(use_fast_path, F.concat(text, F.lit("e0")).try_cast("double")),
        F.when(F.abs(fallback) < math.inf, fallback),
    )


def to_integer(text: Column) -> Column:
    """Parse trimmed text as a 32-bit integer, or return null."""
    return _cast_if_matching(text, _INTEGER, "int")


def round_half_even(value: Column, digits: int = 0) -> Column:
    """Round a double half to even, matching NumPy. Adding zero clears the sign of ``-0.0``."""
    scale_factor = float(10**digits)
    return F.rint(value * scale_factor) / scale_factor + 0.0


def sum_tenths(value: Column) -> Column:
    """Sum doubles in units of tenths, rounding each first so that the total is exact and order-independent."""
    return F.sum(F.rint(value * 10))


def round_money(amount: Column, rounding: Rounding) -> Column:
    """Round an exact decimal amount to whole units and return it as a double."""
    rounded = (
        F.round(amount, 0) if rounding is Rounding.HALF_AWAY else F.bround(amount, 0)
    )
    return rounded.cast("double")


def round_quotient(
    numerator: Column, denominator: Column, digits: int, rounding: Rounding
) -> Column:
    """Round the exact quotient of two integers or decimals with a scale of up to 4. Return null for a zero divisor.

    The remainder determines the rounding direction, because dividing first would cause double rounding.
    """
    dividend = F.abs(numerator * 10**digits).cast("decimal(36,4)")
    divisor = F.abs(denominator).cast("decimal(36,4)")
    remainder = F.try_mod(dividend, divisor)
    quotient = F.try_divide(dividend - remainder, divisor)
    round_up_on_tie = (
        F.lit(True) if rounding is Rounding.HALF_AWAY else quotient % 2 == 1
    )
    round_up = (remainder * 2 > divisor) | (
        (remainder * 2 == divisor) & round_up_on_tie
    )
    magnitude = (quotient.cast("double") + round_up.cast("double")) / float(10**digits)
    return F.signum(numerator) * F.signum(denominator) * magnitude + 0.0


def safe_ratio(
    numerator: Column, denominator: Column, default: float | None = None
) -> Column:
    """Return the quotient as a double, or ``default`` where it is undefined."""
    ratio = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    return ratio if default is None else F.coalesce(ratio, F.lit(default))


def clamp(
    value: Column, low: Column | float | None = None, high: Column | float | None = None
) -> Column:
    """Clamp a value to a range. Nulls are preserved, whereas ``greatest`` and ``least`` would return the bound."""
    clamped = value
    if low is not None:
        clamped = F.greatest(clamped, F.lit(low))
    if high is not None:
        clamped = F.least(clamped, F.lit(high))
    return F.when(value.isNotNull(), clamped)
