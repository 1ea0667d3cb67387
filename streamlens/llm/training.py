"""Training utilities for small models: deterministic bounded sampling and the Adam optimiser."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, xxhash64

Weights = dict[str, np.ndarray]

_MINIBATCH_SIZE = 128
_MOMENTUM, _SMOOTHING, _EPSILON = 0.9, 0.999, 1e-8


def sample_by_id(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` narrow rows by ``doc_id`` hash, independent of partitioning, and add a broadcast hint."""
    return broadcast(df.orderBy(xxhash64(lit(seed), "doc_id"), *df.columns).limit(size))


def minimise(
    weights: Weights,
    gradient_fn: Callable[[Weights, np.ndarray], Weights],
    n_rows: int,
    *,
    steps: int,
    rate: float,
    decay: float,
    random: np.random.Generator,
) -> Weights:
    """Run minibatch Adam on ``gradient_fn(weights, row_indices)`` with an L2 penalty and linear learning rate decay to 0."""
    weights = dict(weights)
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step in range(1, steps + 1):
        for name, grad in gradient_fn(
            weights, random.integers(n_rows, size=_MINIBATCH_SIZE)
        ).items():
            grad = grad + decay * weights[name]
            first_moments[name] = (
                _MOMENTUM * first_moments[name] + (1 - _MOMENTUM) * grad
            )
            second_moments[name] = (
                _SMOOTHING * second_moments[name] + (1 - _SMOOTHING) * grad**2
            )
            denominator = (
                np.sqrt(second_moments[name] / (1 - _SMOOTHING**step)) + _EPSILON
            )
            weights[name] = (
                weights[name]
                - rate
                * (1 - step / steps)
                * first_moments[name]
                / (1 - _MOMENTUM**step)
                / denominator
            )
    return weights
