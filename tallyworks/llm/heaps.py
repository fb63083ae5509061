"""Bounded top-k heaps of scored ids. Merging heaps across tiles or tasks gives the same result in any order."""

import heapq
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.ranking import top_k_per_group

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max


class WindowHeaps:
    """Tracks the top ``size`` ids within each score window, ranked by descending score, then ascending id."""

    def __init__(self, low: np.ndarray, high: np.ndarray, size: int):
        self.size, self.high = size, high
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in low]
        # Admission threshold: the window's lower bound until the heap is full, then the heap's lowest-ranked entry.
        self.bar_score = low.copy()
        self.bar_id = np.full(len(low), HIGHEST)

    def merge(self, scores: np.ndarray, ids: np.ndarray, eligible: np.ndarray) -> None:
        """Merge a score tile of shape (windows, ids). Only the top ``size`` eligible entries per window are pushed."""
        window, column = np.nonzero(
            (scores >= self.bar_score[:, None])
            & (scores <= self.high[:, None])
            & eligible
        )
        entries = np.stack([window, scores[window, column], ids[column]])
        entries = entries[
            :,
            (entries[1] > self.bar_score[window]) | (entries[2] <= self.bar_id[window]),
        ]
        entries = entries[:, np.lexsort((entries[2], ~entries[1], entries[0]))]
        rank = np.arange(entries.shape[1]) - np.searchsorted(entries[0], entries[0])
        for window_idx, score, vec_id in entries[:, rank < self.size].T.tolist():
            heap = self.heaps[window_idx]
            (heapq.heappush if len(heap) < self.size else heapq.heappushpop)(
                heap, (score, -vec_id)
            )
            if len(heap) == self.size:
                self.bar_score[window_idx], self.bar_id[window_idx] = (
                    heap[0][0],
                    -heap[0][1],
                )

    def entries(self) -> np.ndarray:
        """Return all heap entries as an array with three rows: window index, score and id."""
        entries = [
            (window_idx, score, -negated_id)
            for window_idx, heap in enumerate(self.heaps)
            for score, negated_id in heap
        ]
        return np.array(entries, np.int64).reshape(-1, 3).T


def merge_heaps(entries: DataFrame, group_cols: Sequence[str], size: int) -> DataFrame:
    """Merge heap entries from all tasks, returning the top ``size`` per group with their ``rank``.

    Entries are ranked by descending ``score``, then ascending ``vec_id``.
    """
    return top_k_per_group(
        entries, group_cols, [F.desc("score"), "vec_id"], size
    ).withColumnRenamed("position", "rank")
