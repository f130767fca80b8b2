"""Finite-difference checks for analytic gradients."""

import numpy as np
import pytest

from tallybook.llm.training import Weights


def random_weights(shapes) -> Weights:
    return Weights(
        shapes, np.random.default_rng(0).normal(0, 0.3, Weights(shapes).flat.size)
    )


def assert_gradient(weights: Weights, gradient: Weights, loss_fn) -> None:
    """Check ``gradient`` against central differences of the loss in a random direction per array."""
    for name, shape in weights.shapes.items():
        values = getattr(weights, name)
        step = np.random.default_rng(1).normal(0, 1e-7, shape)
        values += step
        loss_plus = loss_fn()
        values -= 2 * step
        loss_minus = loss_fn()
        values += step
        predicted_delta = (getattr(gradient, name) * step).sum()
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            predicted_delta, rel=1e-3
        ), name
