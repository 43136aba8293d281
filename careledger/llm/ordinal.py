"""Cumulative-link ordinal regression with a logit link, fitted on a bounded training set.

All grades share one weight vector, and ordered thresholds split the linear score into grades::

    P(grade > k) = sigmoid(weights . features - thresholds[k])

See McCullagh, "Regression Models for Ordinal Data" (1980). With two grades this reduces to logistic regression.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_ITERATIONS = 200
TOLERANCE = 1e-5
_LBFGS_HISTORY_SIZE = 6
_BLOCK_ENTRIES = 1 << 19


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format: the row, column and value of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, num_rows: int) -> np.ndarray:
        """Compute the matrix-vector product in blocks to limit peak memory."""
        product = np.zeros(num_rows)
        for start in range(0, len(self.values), _BLOCK_ENTRIES):
            rows, columns, values = (
                array[start : start + _BLOCK_ENTRIES] for array in self
            )
            product += np.bincount(rows, values * weights[columns], num_rows)
        return product

    def transposed(self) -> "SparseRows":
        """Return the transpose of this matrix."""
        return SparseRows(self.columns, self.rows, self.values)


def tail_probability(score: Column, threshold: float) -> Column:
    """Return the probability of a grade above the threshold."""
    return 1 / (1 + F.exp(threshold - score))


def fit_cumulative_link(
    features: SparseRows,
    num_features: int,
    grades: np.ndarray,
    penalty: float,
    sample_counts: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and ascending thresholds by maximum likelihood with L2 regularization.

    The regularization term is ``penalty / 2`` times the squared norm of the weights. ``grades`` must be zero-based
    with every grade present. ``sample_counts`` gives the number of examples that each row represents.
    """
    sample_counts = np.ones(len(grades)) if sample_counts is None else sample_counts
    cumulative_probs = np.cumsum(np.bincount(grades, sample_counts))[:-1] / max(
        sample_counts.sum(), 1
    )
    if not len(cumulative_probs):
        return np.zeros(num_features), np.zeros(0)

    # Parameterize by the first threshold and the log of each gap, so the thresholds always stay ordered.
    def unpack_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum([params[num_features], *np.exp(params[num_features + 1 :])])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_features]
        cutpoints = np.array([-np.inf, *unpack_thresholds(params), np.inf])
        scores = features.times(weights, len(grades))
        gaps = np.diff(cutpoints)[grades]
        # P(grade) = sigmoid(upper - score) * sigmoid(score - lower) * (1 - exp(lower - upper)), avoiding cancellation.
        upper_loss = np.logaddexp(0, scores - cutpoints[grades + 1])
        lower_loss = np.logaddexp(0, cutpoints[grades] - scores)
        loss = (
            sample_counts @ (upper_loss + lower_loss - np.log(-np.expm1(-gaps)))
            + penalty / 2 * weights @ weights
        )
        prob_above = -np.expm1(-upper_loss)
        prob_below = -np.expm1(-lower_loss)
        gap_term = np.exp(-gaps) / -np.expm1(-gaps)
        score_grad = sample_counts * (prob_above - prob_below)
        weight_grad = (
            features.transposed().times(score_grad, num_features) + penalty * weights
        )
        cutpoint_grad = np.bincount(
            grades, sample_counts * (prob_below + gap_term), len(cutpoints)
        )
        cutpoint_grad -= np.bincount(
            grades + 1, sample_counts * (prob_above + gap_term), len(cutpoints)
        )
        threshold_param_grad = np.cumsum(cutpoint_grad[-2:0:-1])[::-1] * [
            1,
            *np.exp(params[num_features + 1 :]),
        ]
        return loss, np.concatenate([weight_grad, threshold_param_grad])

    initial_thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    solution = _minimize(
        objective,
        np.concatenate(
            [
                np.zeros(num_features),
                initial_thresholds[:1],
                np.log(np.diff(initial_thresholds)),
            ]
        ),
    )
    return solution[:num_features], unpack_thresholds(solution)


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize the objective using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(MAX_ITERATIONS):
        step = -_newton_step(gradient, history)
        while (
            not (trial := objective(params + step))[0] <= loss + 1e-4 * gradient @ step
        ):
            step /= 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement <= TOLERANCE * loss:
            break
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
    return params


def _newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
