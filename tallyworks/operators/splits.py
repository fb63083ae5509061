"""An exact, reproducible stratified split that never sorts or shuffles the rows."""

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_BITS = 64
_BITS_PER_PASS = 12


@dataclass
class _HashRankSearch:
    """Search state for finding the ``rank``-th smallest hash between ``low`` and ``high``, inclusive."""

    rank: int
    low: int = -(2**63)
    high: int = 2**63 - 1

    def narrow(self, buckets: list[dict]) -> None:
        for bucket in sorted(buckets, key=lambda bucket: bucket["low"]):
            if self.rank <= bucket["rows"]:
                self.low, self.high = bucket["low"], bucket["high"]
                return
            self.rank -= bucket["rows"]
        raise RuntimeError("The rows changed while they were being split.")


def allocate_class_quotas(
    class_counts: Mapping[int, int], fraction: float
) -> dict[int, int]:
    """Allocate ``fraction`` of all rows, rounded up, proportionally across classes by the largest remainder method."""
    total = sum(class_counts.values())
    sample_size = math.ceil(total * Fraction(str(fraction)))
    quotas = {
        label: sample_size * count // total for label, count in class_counts.items()
    }
    labels_by_remainder = sorted(
        class_counts,
        key=lambda label: (-(sample_size * class_counts[label] % total), label),
    )
    for label in labels_by_remainder[: sample_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def _histogram(hashes_df: DataFrame, shift: int) -> list[dict]:
    """Collect a histogram of hash prefixes for each class.

    A class's hashes share all higher bits, so it has at most ``2 ** _BITS_PER_PASS`` buckets.
    """
    grouped = hashes_df.groupBy("label", F.shiftright("draw", shift).alias("bin"))
    histogram_df = grouped.agg(
        F.count("*").alias("rows"),
        F.min("draw").alias("low"),
        F.max("draw").alias("high"),
    )
    return histogram_df.toArrow().to_pylist()


def stratified_holdout(
    df: DataFrame, label_col: str, key_col: str, fraction: float, seed: int
) -> Column:
    """Return a predicate matching exactly ``fraction`` of the rows, rounded up, preserving class proportions.

    Within each class, it selects the rows with the smallest seeded hashes of ``key_col``. The key must be a unique
    64-bit integer, which xxHash maps without collisions, and the number of classes should be small. Each class's
    hash cutoff is found from histograms of the leading bits: two passes for a million rows, four for a trillion.
    """
    key_hash = F.xxhash64(F.lit(seed), F.col(key_col).cast("long"))
    hashes_df = df.select(F.col(label_col).alias("label"), key_hash.alias("draw"))
    shift = _HASH_BITS - _BITS_PER_PASS
    buckets = _histogram(hashes_df, shift)
    class_counts = Counter()
    for bucket in buckets:
        class_counts[bucket["label"]] += bucket["rows"]
    searches = {
        label: _HashRankSearch(quota)
        for label, quota in allocate_class_quotas(class_counts, fraction).items()
        if quota
    }

    is_holdout = F.lit(False)
    while searches:
        in_search_range = F.lit(False)
        for label, search in list(searches.items()):
            search.narrow([bucket for bucket in buckets if bucket["label"] == label])
            if search.low == search.high:
                is_holdout |= (F.col(label_col) == label) & (
                    key_hash <= searches.pop(label).high
                )
            else:
                in_search_range |= F.col("draw").between(search.low, search.high) & (
                    F.col("label") == label
                )
        if searches:
            shift = max(shift - _BITS_PER_PASS, 0)
            buckets = _histogram(hashes_df.filter(in_search_range), shift)
    return is_holdout
