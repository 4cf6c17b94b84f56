"""Optimization of a fixed-size weight vector over training data that stays distributed in Spark."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millwright.llm.arrays import pack_arrays, unpack_arrays
from millwright.llm.batches import Columns, map_partitions

# Maximum number of partial sums combined by any one task or by the driver.
_FAN_IN = 16
_HISTORY_SIZE = 6
_MIN_IMPROVEMENT = 1e-5


def sum_vectors(
    packed: DataFrame, vector_fn: Callable[..., np.ndarray], size: int
) -> np.ndarray:
    """Apply ``vector_fn`` to each row's packed ``arrays`` and sum the resulting vectors with a tree aggregation."""

    def sum_partition(
        vector_fn: Callable[..., np.ndarray], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        yield {
            "arrays": [
                pack_arrays(
                    _sum_partition_vectors(batches, vector_fn, size).astype(np.float32)
                )
            ]
        }

    partial_sums = map_partitions(
        packed, partial(sum_partition, vector_fn), "arrays binary"
    )
    n_partitions = packed.rdd.getNumPartitions()
    while n_partitions > _FAN_IN:
        n_partitions = math.ceil(n_partitions / _FAN_IN)
        partial_sums = map_partitions(
            partial_sums.repartition(n_partitions),
            partial(sum_partition, np.asarray),
            "arrays binary",
        )
    return _sum_partition_vectors(
        iter(partial_sums.toArrow().to_batches()), np.asarray, size
    )


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    hessian_diag: np.ndarray,
    passes: int,
) -> np.ndarray:
    """Minimize the loss with L-BFGS (Liu and Nocedal, 1989), starting from zero, and return the best weights found.

    Args:
        loss_fn: Returns the loss and its gradient for the given weights.
        hessian_diag: Approximate Hessian diagonal, up to a constant factor, used as a preconditioner.
        passes: Maximum number of loss evaluations. Stops early once the expected improvement is negligible.
    """
    weights = np.zeros(len(hessian_diag))
    history = deque(maxlen=_HISTORY_SIZE)
    loss, gradient = loss_fn(weights)
    step = -gradient / hessian_diag
    for _ in range(passes - 1):
        expected_decrease = -float(np.einsum("i,i", gradient, step))
        if expected_decrease <= _MIN_IMPROVEMENT * abs(loss):
            break
        new_loss, new_gradient = loss_fn(weights + step)
        if not loss - new_loss >= 1e-4 * expected_decrease:
            step = step / 4
            continue
        grad_delta = new_gradient - gradient
        if (curvature := np.einsum("i,i", step, grad_delta)) > 0:
            history.append(
                (step.astype(np.float32), grad_delta.astype(np.float32), curvature)
            )
        weights = weights + step
        loss = new_loss
        gradient = new_gradient
        step = -_apply_inverse_hessian(gradient, history, hessian_diag)
    return weights


def _apply_inverse_hessian(
    vector: np.ndarray, history: deque, hessian_diag: np.ndarray
) -> np.ndarray:
    alphas = []
    for step, grad_delta, curvature in reversed(history):
        alphas.append(np.einsum("i,i", step, vector) / curvature)
        vector = vector - alphas[-1] * grad_delta
    vector = vector / hessian_diag
    if history:
        _, grad_delta, curvature = history[-1]
        vector *= curvature / np.einsum("i,i", grad_delta, grad_delta / hessian_diag)
    for (step, grad_delta, curvature), alpha in zip(history, reversed(alphas)):
        vector += (alpha - np.einsum("i,i", grad_delta, vector) / curvature) * step
    return vector


def _sum_partition_vectors(
    batches: Iterator[pa.RecordBatch], vector_fn: Callable[..., np.ndarray], size: int
) -> np.ndarray:
    return sum(
        (
            vector_fn(*unpack_arrays(row))
            for batch in batches
            for row in batch["arrays"]
        ),
        np.zeros(size),
    )
