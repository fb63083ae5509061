"""Column expressions for mapping and binning values into labels."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


def case_label(rules: Mapping[object, Column], default: object = None) -> Column:
    """Return the label of the first true condition, or ``default``. Null conditions are treated as false."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in rules.items()),
        F.lit(default)
    )


def map_values(key: Column, mapping: Mapping[object, object]) -> Column:
    """Look up a key in a small mapping, returning null for unknown keys."""
    return F.try_element_at(
        F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair)), key
    )


def bin_values(
    value: Column, edges: Sequence[float], labels: Sequence[object]
) -> Column:
    """Return the label of the right-closed bin ``(a, b]`` containing the value, or null if it is out of range."""
    bins = zip(labels, pairwise(edges), strict=True)
    return case_label(
        {label: (value > low) & (value <= high) for label, (low, high) in bins}
    )
