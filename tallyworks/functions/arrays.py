"""Statistics for short numeric arrays, such as the monthly values of a time series."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_array(values: Sequence[float | None]) -> Column:
    """Build a constant array of finite doubles and nulls, passed to Spark as a single literal."""
    serialized = ",".join(
        "" if value is None else repr(float(value)) for value in values
    )
    return F.slice(F.split(F.lit(serialized), ","), 1, len(values)).try_cast(
        "array<double>"
    )


def tail(values: Column, length: int) -> Column:
    """Return the last ``length`` elements, or the whole array if it is shorter."""
    return F.reverse(F.slice(F.reverse(values), 1, length))


def array_sum(values: Column) -> Column:
    """Return the sum of the elements, or 0 for an empty array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column) -> Column:
    """Return the mean of the elements, or null for an empty array."""
    return F.try_divide(array_sum(values), F.size(values))


def array_median(values: Column) -> Column:
    """Return the median (the mean of the middle two elements for even lengths), or null for an empty array."""
    sorted_values = F.sort_array(values)
    count = F.size(values)
    return (
        F.get(sorted_values, F.shiftright(count - 1, 1))
        + F.get(sorted_values, F.shiftright(count, 1))
    ) / 2
