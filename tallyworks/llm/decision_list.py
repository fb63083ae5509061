"""Decision lists learned by sequential covering and applied as a single Spark ``CASE`` expression.

Implements incremental reduced-error pruning (Fürnkranz and Widmer, 1994). Each rule is grown on two thirds of the
uncovered rows and pruned on the remaining third. The rows it covers are then removed from the training set.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Features = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Threshold:
    """The predicate ``feature > value`` if ``above``, and ``feature <= value`` otherwise."""

    feature: str
    above: bool
    value: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        """Evaluate the predicate on the feature's values."""
        return values > self.value if self.above else values <= self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds, with counts of the training rows it newly covered and classified correctly."""

    thresholds: tuple[Threshold, ...]
    covered: int
    correct: int

    def condition(self) -> Column:
        """Return the rule as a Spark predicate."""
        return reduce(
            lambda acc, t: acc & t.holds(F.col(t.feature)), self.thresholds, F.lit(True)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.thresholds)) or "TRUE"


def first_match(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first matching condition, or null if none matches."""
    no_match = F.when(F.lit(False), F.lit(None).cast("string"))
    return reduce(
        lambda case, name: case.when(conditions[name], name), conditions, no_match
    )


def _round_midpoint(low: float, high: float) -> float:
    """Round the midpoint to few significant digits, so the rule is readable and still has a margin."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= (high - low) / 8 and value < high
        ),
        low,
    )


def _find_best_threshold(
    features: Features, target: np.ndarray, rows: np.ndarray
) -> Threshold | None:
    """Return the threshold with the highest positive FOIL gain, or None. Ties go to the earlier feature."""
    best_threshold, best_gain = None, 1e-9
    total_pos = target[rows].sum()
    for name, column in features.items():
        sorted_rows = rows[np.argsort(column[rows], kind="stable")]
        values = column[sorted_rows]
        splits = np.flatnonzero(values[1:] > values[:-1])
        pos_below = np.cumsum(target[sorted_rows])[splits]
        for above, n_pos, size in (
            (True, total_pos - pos_below, len(rows) - splits - 1),
            (False, pos_below, splits + 1),
        ):
            gains = n_pos * np.log2(
                np.maximum(n_pos, 1) * len(rows) / (size * max(total_pos, 1))
            )
            if gains.max(initial=0) > best_gain:
                split = splits[gains.argmax()]
                best_gain = gains.max()
                best_threshold = Threshold(
                    name,
                    above,
                    _round_midpoint(float(values[split]), float(values[split + 1])),
                )
    return best_threshold


def _filter_covered_rows(
    thresholds: list[Threshold], features: Features, rows: np.ndarray
) -> np.ndarray:
    return reduce(
        lambda acc, t: acc[t.holds(features[t.feature][acc])], thresholds, rows
    )


def _grow_rule(
    features: Features, target: np.ndarray, rows: np.ndarray, max_thresholds: int
) -> list[Threshold]:
    thresholds = []
    while len(thresholds) < max_thresholds and (
        threshold := _find_best_threshold(features, target, rows)
    ):
        thresholds.append(threshold)
        rows = _filter_covered_rows([threshold], features, rows)
    return thresholds


def _laplace_precision(labels: np.ndarray) -> float:
    """Return the Laplace-smoothed precision, which is 0.5 for empty input."""
    return (labels.sum() + 1) / (len(labels) + 2)


def learn_rules(
    features: Features, target: np.ndarray, max_thresholds: int = 4, min_margin: int = 3
) -> list[Rule]:
    """Learn ordered rules that predict where the boolean target is true. Rows should be in random order.

    Pruning keeps the shortest rule prefix with the highest holdout precision. Learning stops at the first rule whose
    holdout precision is at most 0.5, or whose true positives do not exceed its false positives by ``min_margin``.
    """
    rules, rows = [], np.argsort(target, kind="stable")
    while target[rows].any():
        # Rows are sorted by class, so taking every third row gives a stratified holdout set.
        is_holdout = np.arange(len(rows)) % 3 == 2
        unpruned = _grow_rule(features, target, rows[~is_holdout], max_thresholds)
        precisions = [
            _laplace_precision(
                target[_filter_covered_rows(unpruned[:n], features, rows[is_holdout])]
            )
            for n in range(len(unpruned) + 1)
        ]
        pruned = unpruned[: np.argmax(precisions)]
        covered_rows = _filter_covered_rows(pruned, features, rows)
        n_correct = int(target[covered_rows].sum())
        if max(precisions) <= 0.5 or 2 * n_correct - len(covered_rows) < min_margin:
            break
        tightest_thresholds = {(t.feature, t.above): t for t in pruned}
        rules.append(
            Rule(tuple(tightest_thresholds.values()), len(covered_rows), n_correct)
        )
        rows = rows[~np.isin(rows, covered_rows)]
    return rules
