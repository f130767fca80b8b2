"""Fixed-point solver for ``x = sweep(x)`` over a DataFrame, used for mutually dependent ratings.

Plain iteration can need hundreds of passes over the data. Anderson acceleration (Walker and Ni,
"Anderson Acceleration for Fixed-Point Iterations", 2011) starts each step from the combination of
recent iterates that minimizes the residual, and usually needs a few dozen. The vector and its
history stay distributed; only one inner product per history entry is sent to the driver.
"""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lit,
    zip_with,
)

from tallybook.functions.numbers import or_zero
from tallybook.sources.scratch import materialize_with_metrics, release

HISTORY_SIZE = 12
# Fall back to a plain step if an accelerated step's residual exceeds the best so far by this factor.
DIVERGENCE_FACTOR = 4.0

Sweep = Callable[[DataFrame], DataFrame]
_Step = Callable[[DataFrame, np.ndarray], tuple[DataFrame, float, list[float]]]


class NotConverged(RuntimeError):
    """Raised when the iteration does not converge within the maximum number of steps."""


def solve_fixed_point(
    start: DataFrame,
    sweep: Sweep,
    sweeps_per_step: int = 2,
    tolerance: float = 1e-8,
    max_steps: int = 2000,
) -> DataFrame:
    """Iterate ``sweep`` to convergence from ``start``, which has key columns and a double ``value``.

    ``sweep`` must be a contraction that returns the same keys. The iteration converges when a step
    changes no value by more than ``tolerance`` (relative for magnitudes above 1). Each step is one
    Spark job whose output is materialized, so losing an executor recomputes at most one step.
    """
    keys = [name for name in start.columns if name != "value"]
    step = _make_step_fn(keys, sweep, sweeps_per_step)
    state = start.select(
        *keys, array("value").alias("results"), lit([0.0]).alias("errors")
    )
    weights = np.ones(1)
    gram = np.empty((0, 0))
    min_residual_norm = math.inf
    for _ in range(max_steps):
        next_state, max_delta, new_products = step(state, weights)
        if max_delta <= tolerance:
            return next_state.select(*keys, col("results")[0].alias("value"))
        residual_norm = math.sqrt(new_products[0])
        if (
            len(weights) > 1
            and not residual_norm <= DIVERGENCE_FACTOR * min_residual_norm
        ):
            weights, gram = np.ones(1), gram[:1, :1]
            release(next_state)
            continue
        release(state)
        state = next_state
        min_residual_norm = min(min_residual_norm, residual_norm)
        gram = _extend_gram_matrix(gram, new_products)
        weights = _solve_mixing_weights(gram)
    raise NotConverged(f"values still move by {max_delta:.1e} after {max_steps} steps")


def _make_step_fn(keys: list[str], sweep: Sweep, num_sweeps: int) -> _Step:
    """Build a step function that sweeps from the weighted sum of recent iterates (newest first).

    The function returns the materialized next state, the maximum change, and the inner products of
    the new residual with the recent ones.
    """
    terms = zip_with(
        "results", "_weights", lambda result, weight: or_zero(result * weight)
    )
    weighted_sum = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    residual = coalesce(col("value") - col("_mix"), lit(math.inf))
    results = F.slice(concat(array("value"), "results"), 1, HISTORY_SIZE).alias(
        "results"
    )
    residuals = F.slice(concat(array(residual), "errors"), 1, HISTORY_SIZE).alias(
        "errors"
    )
    latest = get("errors", 0)
    max_delta = F.max(F.abs(latest) / greatest(F.abs(get("results", 0)), lit(1.0)))
    products = {
        f"product_{lag}": F.sum(latest * get("errors", lag))
        for lag in range(HISTORY_SIZE)
    }

    def step(
        state: DataFrame, weights: np.ndarray
    ) -> tuple[DataFrame, float, list[float]]:
        mixed = state.withColumn("_weights", lit(weights)).withColumn(
            "_mix", weighted_sum
        )
        values = mixed.select(*keys, col("_mix").alias("value"))
        for _ in range(num_sweeps):
            values = sweep(values)
        next_state = values.join(mixed, keys).select(*keys, results, residuals)
        next_state, metrics = materialize_with_metrics(
            next_state, movement=max_delta, **products
        )
        return (
            next_state,
            metrics["movement"] or 0.0,
            [metrics[name] for name in products],
        )

    return step


def _extend_gram_matrix(gram: np.ndarray, new_products: list[float]) -> np.ndarray:
    """Return the Gram matrix of recent residuals, with the newest in the first row and column."""
    size = min(len(gram) + 1, HISTORY_SIZE)
    extended = np.empty((size, size))
    extended[1:, 1:] = gram[: size - 1, : size - 1]
    extended[0, :] = extended[:, 0] = new_products[:size]
    return extended


def _solve_mixing_weights(gram: np.ndarray) -> np.ndarray:
    """Return weights that sum to 1 and minimize the norm of the combined residual."""
    norms = np.sqrt(np.diag(gram))
    cosines = gram / np.outer(norms, norms) + 1e-12 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return weights / weights.sum()
