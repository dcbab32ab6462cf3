"""Bounded sampling of training data, and an L-BFGS optimiser for fitting small classifiers."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.expressions import deterministic_uniform

_LBFGS_HISTORY_SIZE = 10


def bounded_sample(df: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Sample at most ``limit`` rows by hashing ``keys``, so the result is independent of the data layout."""
    row_count = df.count()
    if row_count <= limit:
        return df
    return (
        df.filter(deterministic_uniform(*keys) < limit / row_count)
        .orderBy(deterministic_uniform(*keys))
        .limit(limit)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    size: int,
    max_iter: int = 200,
) -> np.ndarray:
    """Return the minimiser of a smooth convex ``objective`` using L-BFGS. ``objective`` returns (value, gradient)."""
    params = np.zeros(size)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = direction + step * (
                alpha - grad_diff @ direction / (step @ grad_diff)
            )

        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction and direction.any():
            direction = direction / 2
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        params, (loss, gradient) = params + direction, trial
        if improvement <= 1e-7 * abs(loss) or direction @ grad_diff <= 0:
            break
        history.append((direction, grad_diff))
    return params
