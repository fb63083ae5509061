"""A linear support vector machine on sparse rows, fitted by dual coordinate descent (Hsieh et al., 2008).

The primal objective is half the squared L2 norm of the weights plus ``cost`` times the total hinge loss. The dual has
one variable per row, between 0 and ``cost``, and the weights are the sum of the rows scaled by their dual variables
and label signs. Each step optimises one dual variable with all others fixed.

Rows are never shuffled between partitions. In each pass, every task optimises its own dual variables and scales its
local weight update by the number of tasks, which makes the updates safe to sum. Momentum is applied between passes (Ma
et al., 2017). The duality gap bounds the distance from the optimum and serves as the stopping criterion.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tallyworks.llm.batches import balanced_slices, release_memory

_log = logging.getLogger(__name__)

_SWEEPS_PER_PASS = 4
_VALUES_PER_CHUNK = 2 << 20


@dataclass(frozen=True)
class SparseRows:
    """Rows in CSR format, with distinct ``features`` per row. Each row has an implicit constant 1 for the bias."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def totals(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` by row, given one term per stored feature."""
        nonempty_rows = np.flatnonzero(np.diff(self.offsets))
        sums = np.zeros(len(self.offsets) - 1)
        sums[nonempty_rows] = np.add.reduceat(terms, self.offsets[nonempty_rows])
        return sums

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's dot product with the weights. The last weight is the bias."""
        return self.totals(weights[self.features] * self.values) + weights[-1]


# Converts stored features and their offsets to sparse rows. Runs on the executors.
FeatureWeighter = Callable[[np.ndarray, np.ndarray], SparseRows]


def run_coordinate_descent(
    rows: SparseRows,
    signs: np.ndarray,
    duals: np.ndarray,
    weights: np.ndarray,
    cost: float,
    tasks: int,
    seed: int,
) -> None:
    """Update ``duals`` and ``weights`` in place, clipping the duals to ``[0, cost]``.

    Rows that have a zero dual variable and already satisfy the margin are skipped.
    """
    curvature = tasks * (rows.totals(rows.values**2) + 1)
    active_rows = np.flatnonzero((duals != 0) | (signs * rows.margins(weights) < 1))
    rng = np.random.default_rng(seed)
    offsets = rows.offsets.tolist()
    for _ in range(_SWEEPS_PER_PASS):
        for row in rng.permutation(active_rows).tolist():
            features, values = (
                array[offsets[row] : offsets[row + 1]]
                for array in (rows.features, rows.values)
            )
            gradient = 1 - signs[row] * (weights.take(features) @ values + weights[-1])
            new_dual = min(max(duals[row] + gradient / curvature[row], 0.0), cost)
            if new_dual != duals[row]:
                step = tasks * signs[row] * (new_dual - duals[row])
                weights[features] += step * values
                weights[-1] += step
                duals[row] = new_dual


def _run_pass(
    state: Broadcast,
    valued: FeatureWeighter,
    cost: float,
    tasks: int,
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per non-empty partition with its updated duals, weight delta and hinge loss before the update."""
    start_weights, start_duals = state.value
    weights = start_weights.copy()
    duals = np.empty(0)
    loss = 0.0
    block = None
    for batch in batches:
        for row_slice in balanced_slices(
            batch["features"].value_lengths().to_numpy(), _VALUES_PER_CHUNK
        ):
            chunk = batch[row_slice]
            block = batch["block"][0].as_py()
            offsets = chunk["features"].offsets.to_numpy()
            rows = valued(chunk["features"].flatten().to_numpy(), offsets - offsets[0])
            signs = 2.0 * chunk["label"].to_numpy() - 1
            chunk_duals = (
                start_duals[block][len(duals) : len(duals) + len(chunk)].copy()
                if start_duals
                else np.zeros(len(chunk))
            )
            loss += np.maximum(1 - signs * rows.margins(start_weights), 0).sum()
            run_coordinate_descent(rows, signs, chunk_duals, weights, cost, tasks, seed)
            duals = np.concatenate((duals, chunk_duals))
    if block is not None:
        delta = (weights - start_weights) / tasks
        changed_indices = np.flatnonzero(delta).astype(np.int32)
        result = {
            "block": block,
            "duals": duals,
            "moved": changed_indices,
            "by": delta[changed_indices],
            "loss": loss,
        }
        yield pa.RecordBatch.from_pylist([result])
    release_memory()


def fit_hinge_loss(
    blocks: DataFrame,
    valued: FeatureWeighter,
    n_features: int,
    cost: float,
    tolerance: float,
    max_passes: int,
) -> np.ndarray:
    """Fit the model and return ``n_features`` weights followed by the bias.

    Training stops once the relative duality gap is within ``tolerance``, or after ``max_passes`` with a warning.

    ``blocks`` is a checkpoint of ``features`` and a 0/1 ``label``, with one ``block`` id per partition. Checkpointing
    fixes the row order, so task retries are deterministic. The driver holds one dual variable per row.
    """
    tasks = blocks.rdd.getNumPartitions()
    sc = blocks.sparkSession.sparkContext
    schema = "block long, duals array<double>, moved array<int>, by array<double>, loss double"
    weights, duals = start_weights, start_duals = np.zeros(n_features + 1), {}
    for pass_index in range(max_passes):
        state = sc.broadcast((start_weights, start_duals))
        results = blocks.mapInArrow(
            partial(_run_pass, state, valued, cost, tasks, pass_index), schema
        ).toArrow()
        state.destroy()

        prev_weights, prev_duals, weights, duals = (
            weights,
            duals,
            start_weights.copy(),
            {},
        )
        for block, block_duals, changed_indices, delta, _ in zip(
            *results.sort_by("block").columns
        ):
            duals[block.as_py()] = block_duals.values.to_numpy()
            weights[changed_indices.values.to_numpy()] += delta.values.to_numpy()
        objective = (
            start_weights @ start_weights / 2 + cost * results["loss"].to_numpy().sum()
        )
        gap = objective - (sum(map(np.sum, duals.values())) - weights @ weights / 2)
        if gap <= tolerance * objective:
            return start_weights

        momentum = pass_index / (pass_index + 3)
        start_weights = weights + momentum * (weights - prev_weights)
        start_duals = {
            block: block_duals + momentum * (block_duals - prev_duals.get(block, 0))
            for block, block_duals in duals.items()
        }
    _log.warning(
        "After %d passes the fit may still be %.1f%% from its optimum.",
        max_passes,
        100 * gap / objective,
    )
    return weights
