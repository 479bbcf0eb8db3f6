"""Multi-target L2-regularised logistic regression, fitted with Newton's method.

With a few dozen features the Hessian is tiny, so one pass over the data gives a full Newton step
for every target. It converges to the exact minimum in a few passes, whereas a quasi-Newton solver
would take dozens of passes per target.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.model.lstm import sigmoid
from cartcast.operators.arrays import sum_over_partitions, to_matrix

# Newton's method converges quadratically, so the error after a step this small is negligible.
CONVERGENCE_TOLERANCE = 1e-5
MAX_ITERATIONS = 100


def fit_logistic(
    examples: DataFrame, num_features: int, num_targets: int, penalty: float
) -> np.ndarray:
    """Minimise the regularised mean log loss and return one row of weights per target, bias last.

    ``examples`` must have the array columns ``inputs`` and ``targets`` and is read several times.
    The L2 term is ``penalty`` times the sum of squared weights, including the bias.
    """
    shape = (num_targets, num_features + 1)
    fit_partition = partial(_fit_batches, shape, penalty)
    *weighted_sum, row_count = sum_over_partitions(
        examples, fit_partition, num_targets * (num_features + 1) + 1
    )
    if not row_count:
        return np.zeros(shape)

    def compute_mean_loss_terms(weights: np.ndarray) -> np.ndarray:
        size = num_targets * (1 + shape[1] + shape[1] ** 2)
        sums = sum_over_partitions(
            examples, partial(_sum_loss_terms, weights, size), size
        )
        return sums.reshape(num_targets, -1) / row_count

    # Warm-start from the mean per-batch solution, which is near the optimum and so saves passes.
    return _minimise(
        compute_mean_loss_terms, np.reshape(weighted_sum, shape) / row_count, penalty
    )


def logistic_probability(features_col: str, weights: np.ndarray) -> Column:
    """Return the predicted probability for an array column, given one ``fit_logistic`` row."""
    *coefficients, bias = weights.tolist()
    products_sql = f"zip_with({features_col}, array({', '.join(f'{w}D' for w in coefficients)}), (x, w) -> x * w)"
    return F.expr(
        f"1 / (1 + exp(-aggregate({products_sql}, {bias}D, (logit, term) -> logit + term)))"
    )


def _minimise(
    loss_terms_fn: Callable[[np.ndarray], np.ndarray],
    weights: np.ndarray,
    penalty: float,
) -> np.ndarray:
    num_params = weights.shape[1]
    best_loss, step = np.inf, np.zeros_like(weights)
    for _ in range(MAX_ITERATIONS):
        trial_weights = weights - step
        losses, gradients, hessians = np.split(
            loss_terms_fn(trial_weights), [1, 1 + num_params], axis=1
        )
        loss = losses.sum() + penalty * np.sum(trial_weights**2)
        if loss > best_loss * (1 + 1e-9):
            step /= 2
            continue
        best_loss, weights = loss, trial_weights
        reg_hessians = hessians.reshape(
            -1, num_params, num_params
        ) + 2 * penalty * np.eye(num_params)
        step = np.linalg.solve(
            reg_hessians, (gradients + 2 * penalty * weights)[..., None]
        )[..., 0]
        if np.abs(step).max() < CONVERGENCE_TOLERANCE:
            return weights - step
    raise ArithmeticError(
        f"The logistic regression did not converge in {MAX_ITERATIONS} passes"
    )


def _compute_loss_terms(batch: pa.RecordBatch, weights: np.ndarray) -> np.ndarray:
    """Return each target's log loss, gradient and Hessian, summed over the batch."""
    inputs = np.column_stack([to_matrix(batch["inputs"]), np.ones(len(batch))])
    targets = to_matrix(batch["targets"]).T
    logits = weights @ inputs.T
    probabilities = sigmoid(logits)
    return np.column_stack(
        [
            np.sum(np.logaddexp(0, logits) - targets * logits, axis=1),
            (probabilities - targets) @ inputs,
            [((inputs.T * (p * (1 - p))) @ inputs).ravel() for p in probabilities],
        ]
    )


def _sum_loss_terms(
    weights: np.ndarray, size: int, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    return sum(
        (_compute_loss_terms(batch, weights).ravel() for batch in batches),
        np.zeros(size),
    )


def _fit_batches(
    shape: tuple[int, int], penalty: float, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Fit each batch and return the row-weighted sum of solutions, followed by the row count."""
    weights = np.zeros(shape)
    weighted_sum = np.zeros(shape)
    row_count = 0
    for batch in batches:
        weights = _minimise(
            lambda w, batch=batch: _compute_loss_terms(batch, w) / len(batch),
            weights,
            penalty,
        )
        weighted_sum += weights * len(batch)
        row_count += len(batch)
    return np.append(weighted_sum, row_count)
