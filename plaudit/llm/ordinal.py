"""Fit a cumulative-link (ordinal regression) model that scores each example by its maximum window.

The examples stay distributed, and Spark aggregates the loss and its derivatives in each pass. The
driver holds only model-sized vectors and runs limited-memory BFGS (Nocedal, "Updating Quasi-Newton
Matrices with Limited Storage", 1980).
"""

import math
from collections import deque
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plaudit.llm.words import Lists
from plaudit.plans.sizing import estimated_bytes
from plaudit.plans.vectors import sum_over_batches
from plaudit.plans.workspace import drop_materialized, materialize

SPARSE_FEATURES_SCHEMA = "array<struct<window: long, column: long, value: double>>"

_BYTES_PER_TASK = 1 << 20
_MAX_EVALUATIONS = 60
_LBFGS_HISTORY_SIZE = 10

# The fit has converged when a full step's predicted decrease is below this fraction of the loss.
_TOLERANCE = 1e-4


def fit_cumulative_link(
    examples: DataFrame, n_weights: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximise the ridge-penalised log-likelihood.

    ``examples`` must be materialized. Each row has the ``rank`` of its grade, its ``n_windows``,
    and the windows' sparse features in ``cells``. Ranks must be contiguous from 0, with at least
    two distinct values. The model is parameterised by the weights, the first threshold and the log
    gaps between thresholds, which keeps the thresholds ordered.
    """
    # Every pass relaunches all tasks, so size the task count by the examples, not the corpus.
    n_tasks = math.ceil(estimated_bytes(examples) / _BYTES_PER_TASK)
    repartitioned = materialize(examples.repartition(n_tasks))
    examples = repartitioned.coalesce(n_tasks)
    rank_counts = [n for _, n in sorted(examples.groupBy("rank").count().collect())]
    cumulative_probs = np.cumsum(rank_counts)[:-1] / sum(rank_counts)
    initial_thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    initial_params = np.concatenate(
        [
            np.zeros(n_weights),
            initial_thresholds[:1],
            np.log(np.diff(initial_thresholds)),
        ]
    )
    ridge = penalty * (np.arange(len(initial_params)) < n_weights)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        evaluate_batch = partial(
            _compute_loss_and_derivatives, *np.split(params, [n_weights])
        )
        totals = sum_over_batches(
            examples, evaluate_batch, np.zeros(1 + 2 * len(params))
        )
        loss, (gradient, hessian_diag) = totals[0], totals[1:].reshape(2, -1)
        return (
            loss + ridge @ params**2 / 2,
            gradient + ridge * params,
            hessian_diag + ridge,
        )

    weights, spacing = np.split(_minimize_lbfgs(objective, initial_params), [n_weights])
    drop_materialized(repartitioned)
    return weights, _spacing_to_thresholds(spacing)


def argmax_windows(scores: Lists) -> np.ndarray:
    """Return the flat index of the first maximum in each list. All lists must be non-empty."""
    max_scores = np.maximum.reduceat(scores.values, scores.bounds[:-1])
    max_indices = np.flatnonzero(scores.values == np.repeat(max_scores, scores.sizes()))
    return max_indices[np.searchsorted(max_indices, scores.bounds[:-1])]


def _spacing_to_thresholds(spacing: np.ndarray) -> np.ndarray:
    return np.cumsum([spacing[0], *np.exp(spacing[1:])])


def _compute_loss_and_derivatives(
    weights: np.ndarray, spacing: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    """Return a batch's loss, gradient and approximate Hessian diagonal as one flat array."""
    ranks = batch["rank"].to_numpy()
    example_indices = batch["cells"].value_parent_indices().to_numpy()
    windows, columns, values = (
        field.to_numpy() for field in batch["cells"].flatten().flatten()
    )
    offsets = np.append(0, np.cumsum(batch["n_windows"]))
    rows = offsets[example_indices] + windows
    window_scores = np.bincount(rows, weights[columns] * values, offsets[-1])
    scores = np.maximum.reduceat(window_scores, offsets[:-1])
    # Split each example's gradient evenly among tied windows. All windows tie at initialisation.
    is_max = window_scores == np.repeat(scores, np.diff(offsets))
    values = values * is_max[rows] / Lists(is_max, offsets).sums()[example_indices]

    edges = np.array([-np.inf, *_spacing_to_thresholds(spacing), np.inf])
    logit_low = edges[ranks] - scores
    logit_high = edges[ranks + 1] - scores
    gaps = np.diff(edges)[ranks]
    loss = (
        np.logaddexp(0, logit_low)
        + np.logaddexp(0, -logit_high)
        - np.log(-np.expm1(-gaps))
    )
    cdf_low, cdf_high = (
        (1 + np.tanh(logit / 2)) / 2 for logit in (logit_low, logit_high)
    )
    pdf_low = cdf_low * (1 - cdf_low)
    pdf_high = cdf_high * (1 - cdf_high)
    gap_grad = 1 / np.expm1(gaps)

    def sum_by_weight(terms: np.ndarray, features: np.ndarray) -> np.ndarray:
        return np.bincount(columns, terms[example_indices] * features, len(weights))

    def sum_by_spacing(low_terms: np.ndarray, high_terms: np.ndarray) -> np.ndarray:
        edge_sums = np.bincount(
            np.append(ranks, ranks + 1), np.append(low_terms, high_terms), len(edges)
        )
        return np.cumsum(edge_sums[-2:0:-1])[::-1]

    jacobian_diag = np.array([1, *np.exp(spacing[1:])])
    gap_hessian = gap_grad * (1 + gap_grad)
    return np.concatenate(
        [
            [loss.sum()],
            sum_by_weight(1 - cdf_low - cdf_high, values),
            sum_by_spacing(cdf_low + gap_grad, cdf_high - 1 - gap_grad) * jacobian_diag,
            sum_by_weight(pdf_low + pdf_high, values**2),
            sum_by_spacing(pdf_low - gap_hessian, pdf_high + gap_hessian)
            * jacobian_diag**2,
        ]
    )


def _minimize_lbfgs(objective: Callable, params: np.ndarray) -> np.ndarray:
    """Minimise ``objective`` with L-BFGS and a backtracking line search.

    ``objective`` returns the loss, the gradient and the Hessian diagonal.
    """
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    step_size = 1.0
    loss, gradient, hessian_diag = objective(params)
    for _ in range(_MAX_EVALUATIONS):
        step = -step_size * _quasi_newton_step(
            gradient, _rescale_curvature(hessian_diag, history), history
        )
        predicted_decrease = -gradient @ step
        if predicted_decrease <= _TOLERANCE * loss:
            return params + step
        trial = objective(params + step)
        if not trial[0] < loss - predicted_decrease / 1000:
            step_size /= 3
            continue
        if step @ (grad_delta := trial[1] - gradient) > 0:
            history.append((step, grad_delta))
        params, (loss, gradient, hessian_diag), step_size = params + step, trial, 1.0
    return params


def _rescale_curvature(hessian_diag: np.ndarray, history: Sequence) -> np.ndarray:
    """Clamp the Hessian diagonal to positive values and scale it to the last step's curvature."""
    hessian_diag = np.maximum(hessian_diag, 1e-6)
    if not history:
        return hessian_diag
    step, grad_delta = history[-1]
    return (
        hessian_diag * (grad_delta @ (grad_delta / hessian_diag)) / (step @ grad_delta)
    )


def _quasi_newton_step(
    gradient: np.ndarray, hessian_diag: np.ndarray, history: Sequence
) -> np.ndarray:
    """Multiply the gradient by the L-BFGS inverse Hessian estimate (the two-loop recursion)."""
    if not history:
        return gradient / hessian_diag
    *earlier_history, (step, grad_delta) = history
    alpha = step @ gradient / (step @ grad_delta)
    direction = _quasi_newton_step(
        gradient - alpha * grad_delta, hessian_diag, earlier_history
    )
    return direction + (alpha - grad_delta @ direction / (step @ grad_delta)) * step
