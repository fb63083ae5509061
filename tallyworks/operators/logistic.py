"""Weighted, L2-regularised logistic regression for sparse, high-dimensional features.

Newton's method converges in about six passes over the data, where MLlib's L-BFGS takes about forty. The full Hessian is
quadratic in the number of features, so tasks aggregate only its diagonal and its rows for the most frequent features.
This is exact unless two rare features co-occur in a row. If they do, conjugate gradient iterations correct the step, at
one extra pass each. The data collected to the driver is linear in the number of features.
"""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tallyworks.sources.tables import checkpoint

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COMMON_FEATURES = 32

# Newton's method converges quadratically, so after a step this small the remaining error is about 1e-10.
_CONVERGENCE_TOLERANCE = 1e-5

# A relative loss increase below this can come from summation order alone, so it does not count as an overshoot.
_SUMMATION_TOLERANCE = 1e-12

# The conjugate gradient solver stops once the squared residual falls to this fraction of its initial value.
_STEP_TOLERANCE = 1e-6


@dataclass(frozen=True)
class _Block:
    """Examples as matrices with one column per example. ``slots`` holds feature indices, ranked by frequency."""

    label: np.ndarray
    weight: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the dot product of each example's features with ``vector``."""
        return (vector[self.slots] * self.values).sum(axis=0)

    def per_feature(self, terms: np.ndarray, n_features: int) -> np.ndarray:
        """Sum ``terms``, which has the same shape as ``values``, by feature."""
        return np.bincount(self.slots.ravel(), terms.ravel(), n_features)

    def fit(self, coefs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each example's weighted loss and its first and second derivatives with respect to the margin."""
        margin = self.times(coefs)
        softplus = np.logaddexp(0, margin)
        p = np.exp(margin - softplus)
        return self.weight * np.array(
            [softplus - self.label * margin, p - self.label, p * np.exp(-softplus)]
        )


def _build_blocks(examples: DataFrame, feature_ids: np.ndarray) -> DataFrame:
    """Pack each Arrow batch into one row holding a matrix, so that later passes avoid per-row conversion."""
    sort_order = np.argsort(feature_ids)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids = batch["ids"].flatten()
            is_valid = ids.is_valid().to_numpy(zero_copy_only=False)
            slots = 1 + sort_order.take(
                np.searchsorted(feature_ids, ids.fill_null(0), sorter=sort_order),
                mode="clip",
            )
            values = batch["values"].flatten().fill_null(0).to_numpy()
            slots, values = (
                (array * is_valid).reshape(len(batch), -1).T
                for array in (slots, values)
            )
            intercept = np.ones(len(batch))
            matrix = np.vstack(
                [
                    batch["label"],
                    batch["weight"],
                    0 * intercept,
                    slots,
                    intercept,
                    values,
                ]
            )
            yield pa.record_batch(
                {"examples": [len(batch)], "matrix": [matrix.tobytes()]}
            )

    return examples.select("label", "weight", "ids", "values").mapInArrow(
        pack_batches, "examples long, matrix binary"
    )


def _sum_over_blocks(
    blocks: DataFrame,
    shape: tuple[int, int],
    block_func: Callable[[_Block], np.ndarray],
) -> np.ndarray:
    """Sum the ``block_func`` matrices, which have one row per feature, over all blocks. Tasks emit only nonzero rows."""
    sum_cols = [f"c{column}" for column in range(shape[1])]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for n_examples, packed in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            matrix = np.frombuffer(packed.as_buffer()).reshape(-1, n_examples.as_py())
            slots, values = np.split(matrix[2:], 2)
            sums += block_func(
                _Block(matrix[0], matrix[1], slots.astype(np.intp), values)
            )
        nonzero_slots = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_slots, *sums[nonzero_slots].T], ["slot", *sum_cols]
        )

    partial_sums = blocks.mapInArrow(
        sum_partition,
        ", ".join(["slot long", *(f"{name} double" for name in sum_cols)]),
    )
    slots, *totals = (
        column.to_numpy()
        for column in partial_sums.groupBy("slot").sum(*sum_cols).toArrow().columns
    )
    matrix = np.zeros(shape)
    matrix[slots] = np.column_stack(totals)
    return matrix


def _compute_derivatives(block: _Block, coefs: np.ndarray, n_common: int) -> np.ndarray:
    """Compute a block's loss and derivatives as a matrix with one row per feature.

    The columns are the gradient, the Hessian diagonal, the Hessian column of each common feature, the loss, and the
    number of examples in which rare features co-occur. Each diagonal term is scaled by the number of rare features in
    its example, which gives an upper bound that covers the omitted off-diagonal terms.
    """
    n_features, (loss, dloss, d2loss) = len(coefs), block.fit(coefs)
    is_rare = block.slots >= n_common
    rare_count = is_rare.sum(axis=0)
    dense = np.zeros((n_common + 1, len(loss)))
    for slots, values in zip(np.minimum(block.slots, n_common), block.values):
        dense[slots, np.arange(len(loss))] += values
    dense = dense[:n_common]

    sums = np.zeros((n_features, n_common + 4))
    sums[:, 0] = block.per_feature(block.values * dloss, n_features)
    sums[:n_common, 2:-2] = np.einsum("in,jn->ij", dense * d2loss, dense)
    example_indices = np.nonzero(is_rare)[1]
    slots = block.slots[is_rare]
    values = block.values[is_rare]
    for column, factor in enumerate(
        [values * rare_count[example_indices], *dense[:, example_indices]], 1
    ):
        sums[:, column] += np.bincount(
            slots, values * d2loss[example_indices] * factor, n_features
        )
    sums[0, -2:] = loss.sum(), np.count_nonzero(rare_count > 1)
    return sums


def _build_solver(
    coupling: np.ndarray, diagonal: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a linear solver for the symmetric matrix whose first columns are ``coupling``, with ``diagonal`` added."""
    n_common = coupling.shape[1]
    cross_block = coupling[n_common:]
    rare_diagonal = diagonal[n_common:]
    schur_complement = (
        coupling[:n_common]
        + np.diag(diagonal[:n_common])
        - cross_block.T @ (cross_block / rare_diagonal[:, None])
    )

    def solve(rhs: np.ndarray) -> np.ndarray:
        x_common = np.linalg.solve(
            schur_complement,
            rhs[:n_common] - cross_block.T @ (rhs[n_common:] / rare_diagonal),
        )
        return np.concatenate(
            (x_common, (rhs[n_common:] - cross_block @ x_common) / rare_diagonal)
        )

    return solve


def _conjugate_gradients(
    matvec: Callable, precondition: Callable, residual: np.ndarray
) -> np.ndarray:
    solution = np.zeros(len(residual))
    direction = precondition(residual)
    sq_norm = initial_sq_norm = residual @ direction
    while sq_norm > _STEP_TOLERANCE * initial_sq_norm:
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned = precondition(residual)
        direction = preconditioned + residual @ preconditioned / sq_norm * direction
        sq_norm = residual @ preconditioned
    return solution


def fit_logistic(
    examples: DataFrame, feature_ids: np.ndarray, penalty: float, max_steps: int = 2000
) -> tuple[float, np.ndarray]:
    """Fit the model and return the unpenalised intercept and the coefficients.

    The objective is the weighted log loss plus ``penalty / 2`` times the sum of squared coefficients.

    Each example has a ``label``, a ``weight``, and fixed-length arrays of feature ``ids`` and ``values``; null ids are
    ignored. Both labels, 0 and 1, must occur. ``feature_ids`` lists all features, most frequent first, and the
    coefficients are returned in that order. A step that increases the loss is halved. Fitting stops when the step is
    within tolerance or the expected improvement is below double precision.
    """
    n_features = len(feature_ids) + 1
    n_common = min(len(feature_ids) + 1, _COMMON_FEATURES)
    ridge = np.append(0.0, np.full(n_features - 1, penalty))
    coefs, step, best_loss = np.zeros(n_features), np.zeros(n_features), np.inf
    blocks = checkpoint(_build_blocks(examples, feature_ids))

    def hessian_vector_product(vector: np.ndarray) -> np.ndarray:
        def multiply_block(block: _Block) -> np.ndarray:
            return block.per_feature(
                block.values * block.fit(coefs)[2] * block.times(vector), n_features
            )[:, None]

        return (
            _sum_over_blocks(blocks, (n_features, 1), multiply_block)[:, 0]
            + ridge * vector
        )

    for _ in range(max_steps):
        trial_coefs = coefs + step
        sums = _sum_over_blocks(
            blocks,
            (n_features, n_common + 4),
            lambda block, params=trial_coefs: _compute_derivatives(
                block, params, n_common
            ),
        )
        loss = sums[0, -2] + ridge @ trial_coefs**2 / 2
        rare_features_cooccur = sums[0, -1] > 0
        if loss > best_loss * (1 + _SUMMATION_TOLERANCE):
            step /= 2
            continue
        coefs, best_loss = trial_coefs, loss
        gradient = sums[:, 0] + ridge * coefs
        solve = _build_solver(sums[:, 2:-2], sums[:, 1] + ridge)
        step = (
            _conjugate_gradients(hessian_vector_product, solve, -gradient)
            if rare_features_cooccur
            else solve(-gradient)
        )
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE or -gradient @ step < np.spacing(
            loss
        ):
            return float(coefs[0] + step[0]), (coefs + step)[1:]
    raise RuntimeError(
        f"The logistic regression did not converge in {max_steps} steps."
    )
