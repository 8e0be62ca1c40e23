"""Test the loss, gradient and Hessian sums used in a logistic regression Newton step."""

import tracemalloc

import numpy as np
import pytest

from staylift.models import logistic
from staylift.models.blocks import Block
from staylift.models.data import FitSpec, log_losses, sigmoid
from staylift.models.scaling import Scaling
from staylift.settings import DEFAULTS


@pytest.mark.parametrize("share", [0.0, 0.8])
def test_derivatives_match_reference_without_copying_block(share):
    rng = np.random.default_rng(0)
    scaling = Scaling(np.arange(50), np.zeros(50), np.ones(50))
    design, (is_train, positive) = (
        rng.random((20_000, 50)),
        rng.random((2, 20_000)) < share,
    )
    block = Block(design=design, where={"chosen": is_train, "positive": positive})
    model = logistic.LogisticModel(scaling, rng.normal(size=51))
    trials = {0: (FitSpec("churn", (), "positive", "chosen"), model, np.ones(2))}
    tracemalloc.start()
    ((_, actual),) = logistic._derivatives(trials, DEFAULTS.models.logistic, block)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < design.nbytes / 4

    inputs = np.column_stack([design, np.ones(20_000)])[is_train]
    labels = positive[is_train]
    predicted = sigmoid(margins := inputs @ model.weights)
    hessian = inputs.T * (predicted * (1 - predicted)) @ inputs
    expected = [
        log_losses(margins, labels).sum(),
        *(predicted - labels) @ inputs,
        *hessian.ravel(),
    ]
    assert actual == pytest.approx(expected)
