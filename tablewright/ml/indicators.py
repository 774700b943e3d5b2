"""Fit logistic regression weights on index-encoded columns, using L-BFGS with gradients aggregated on the executors.

A block holds ``codes``, a matrix with one row per feature column, and ``labels``. The weights of all columns are
concatenated into one vector, with the intercept last.

Columns often have functional dependencies, e.g. a site determines its domain. This collinearity makes the problem
ill-conditioned, so plain L-BFGS needs hundreds of passes. The preconditioner offsets a step in a dependent value in
the values that determine it. This only affects the search direction: the loss and gradient are computed over all
rows, so the minimum is unchanged.
"""

import logging
import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
from pyspark import RDD

from tablewright.ml.blocks import total
from tablewright.ml.logistic import MAX_ITERATIONS

logger = logging.getLogger(__name__)

# Stop when a step's expected decrease falls below this fraction of the initial loss.
_TOLERANCE = 1e-10

_LBFGS_HISTORY_SIZE = 30
_SAMPLE_ROWS = 100_000

Preconditioner = Callable[[np.ndarray], np.ndarray]


def minimise_log_loss(
    blocks: RDD, sizes: Sequence[int], class_counts: Sequence[int], penalty: float
) -> np.ndarray:
    """Return the weights that minimise the summed log loss plus ``penalty / 2 * ||w||^2`` (intercept not penalised)."""
    starts = np.cumsum([0, *sizes])
    n_rows = sum(class_counts)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        sums = total(
            blocks.mapPartitions(partial(_compute_gradient_and_loss, weights, starts))
        )
        penalised = np.append(weights[:-1], 0)
        return (
            sums[-1] + penalty / 2 * _dot(penalised, penalised),
            sums[:-1] + penalty * penalised,
        )

    # Express the penalty as a pseudo-count: the number of rows that contribute the same curvature.
    pseudo_count = max(penalty * n_rows**2 / math.prod(class_counts), 1)
    initial_weights = np.append(
        np.zeros(starts[-1]), math.log(class_counts[1] / class_counts[0])
    )
    return _run_lbfgs(
        objective,
        _build_preconditioner(blocks, starts, n_rows, pseudo_count),
        initial_weights,
    )


def _compute_gradient_and_loss(
    weights: np.ndarray, starts: np.ndarray, blocks: Iterable[tuple]
) -> Iterator[np.ndarray]:
    """Yield one array per partition: the gradient of the log loss, followed by the loss."""
    sums = np.zeros(len(weights) + 1)
    for codes, labels in blocks:
        margins = np.full(len(labels), weights[-1])
        for start, column_codes in zip(starts, codes):
            margins += weights[start:].take(column_codes, mode="clip")
        softplus = np.logaddexp(0, margins)
        residuals = np.exp(margins - softplus) - labels
        for start, column_codes in zip(starts, codes):
            column_gradient = np.bincount(column_codes, residuals)
            sums[start : start + len(column_gradient)] += column_gradient
        sums[-2:] += residuals.sum(), (softplus - margins * labels).sum()
    yield sums


def _build_preconditioner(
    blocks: RDD, starts: np.ndarray, n_rows: int, pseudo_count: float
) -> Preconditioner:
    """Build a function that maps a gradient to a search direction, up to a scale factor."""
    sizes = np.diff(starts)
    stride = math.ceil(n_rows / _SAMPLE_ROWS)
    sample = np.hstack(
        blocks.map(lambda block: block[0][:, ::stride]).collect()
    ).astype(np.int64)
    by_size_desc = np.argsort(-sizes, kind="stable")
    links = [
        _find_best_dependency(
            sample, sizes, by_size_desc[i], by_size_desc[:i], pseudo_count / stride
        )
        for i in range(1, len(sizes))
    ]
    counts, *link_supports = np.split(
        total(blocks.map(partial(_count_dependency_support, sizes, links))),
        np.cumsum([starts[-1], *(sizes[source] for source, _, _ in links)])[:-1],
    )
    parts = [np.zeros((3, 0), np.int64)]
    for (source, column, implied_codes), support in zip(links, link_supports):
        source_indices = np.arange(starts[source], starts[source + 1])
        parts.append(
            np.array([source_indices, starts[column] + implied_codes, support])[
                :, 2 * support > counts[source_indices]
            ]
        )
    determinants, dependents, support = np.hstack(parts)
    confidences = support / (counts[determinants] + pseudo_count)
    curvatures = (
        counts
        + pseudo_count
        - np.bincount(dependents, confidences * support, len(counts))
    )

    def precondition(gradient: np.ndarray) -> np.ndarray:
        step = (
            gradient[:-1]
            - np.bincount(dependents, confidences * gradient[determinants], len(counts))
        ) / curvatures
        step -= np.bincount(determinants, confidences * step[dependents], len(counts))
        # Move each column's mean step into the intercept, which is not penalised.
        means = np.add.reduceat(step, starts[:-1]) / sizes
        return np.append(
            step - np.repeat(means, sizes), gradient[-1] / n_rows + means.sum()
        )

    return precondition


def _find_best_dependency(
    sample: np.ndarray,
    sizes: np.ndarray,
    column: int,
    sources: np.ndarray,
    pseudo_count: float,
) -> tuple:
    """Return the source column that best predicts ``column``, ``column`` itself, and the code each source code implies."""
    counts = np.bincount(sample[column], minlength=sizes[column])
    candidates = []
    for source in sources:
        pairs, support = np.unique(
            sample[source] * sizes[column] + sample[column], return_counts=True
        )
        determinants, dependents = np.divmod(pairs, sizes[column])
        determinant_counts = np.bincount(sample[source])[determinants]
        is_majority = 2 * support > determinant_counts
        implied_codes = np.full(sizes[source], -1)
        implied_codes[determinants[is_majority]] = dependents[is_majority]
        explained = np.bincount(
            dependents,
            is_majority * support**2 / (determinant_counts + pseudo_count),
            sizes[column],
        )
        candidates.append(
            (
                np.log(counts + pseudo_count - explained).sum(),
                source,
                column,
                implied_codes,
            )
        )
    return min(candidates)[1:]


def _count_dependency_support(
    sizes: np.ndarray, links: Sequence[tuple], block: tuple
) -> np.ndarray:
    """Return the row count of every value, followed by each dependency's supporting row count per source value."""
    codes, _ = block
    counts = [
        np.bincount(column_codes, minlength=size)
        for column_codes, size in zip(codes, sizes)
    ]
    for source, column, implied_codes in links:
        counts.append(
            np.bincount(
                codes[source][implied_codes[codes[source]] == codes[column]],
                minlength=sizes[source],
            )
        )
    return np.concatenate(counts)


def _run_lbfgs(
    objective: Callable[[np.ndarray], tuple],
    precondition: Preconditioner,
    weights: np.ndarray,
) -> np.ndarray:
    (loss, gradient), history = objective(weights), deque(maxlen=_LBFGS_HISTORY_SIZE)
    min_decrease = _TOLERANCE * loss
    for _ in range(MAX_ITERATIONS):
        step = -_lbfgs_direction(gradient, history, precondition)
        while (expected_decrease := -_dot(gradient, step)) > min_decrease:
            new_loss, new_gradient = objective(weights + step)
            if new_loss <= loss - 1e-4 * expected_decrease:
                break
            step /= 2
        else:
            return weights
        if _dot(step, new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        weights = weights + step
        loss = new_loss
        gradient = new_gradient
    logger.warning("The weights had not settled after %d steps.", MAX_ITERATIONS)
    return weights


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple], precondition: Preconditioner
) -> np.ndarray:
    """Apply the inverse Hessian approximation to the gradient, using the preconditioned L-BFGS two-loop recursion."""
    alphas = []
    for step, gradient_delta in reversed(history):
        alphas.append(_dot(step, gradient) / _dot(step, gradient_delta))
        gradient = gradient - alphas[-1] * gradient_delta
    direction = precondition(gradient)
    if history:
        step, gradient_delta = history[-1]
        direction *= _dot(step, gradient_delta) / _dot(
            gradient_delta, precondition(gradient_delta)
        )
    for step, gradient_delta in history:
        direction += (
            alphas.pop() - _dot(gradient_delta, direction) / _dot(step, gradient_delta)
        ) * step
    return direction


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product on a single thread, as threading overhead would outweigh the gain here."""
    return (a * b).sum()
