"""Test that rescoring permuted features uses little memory and matches a full prediction."""

import tracemalloc

import numpy as np
import pytest

from staylift.models import importance, network
from staylift.models.scaling import Scaling
from staylift.models.trees import Forest


def test_network_rescoring_does_not_copy_full_design_matrix():
    rng = np.random.default_rng(0)
    scaling = Scaling(np.arange(100), np.zeros(100), np.ones(100))
    design = rng.integers(0, 2, (20_000, 100)).astype(float)
    permutation = rng.permutation(20_000)
    model = network.TwoHeadNetwork(
        scaling, 256, network._initial_state(0, 100, 256).values[0]
    )
    tracemalloc.start()
    actual = importance._make_rescorer(model, design)([3, 4], permutation)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < design.nbytes / 2
    design[:, 3:5] = design[permutation, 3:5]
    assert actual == pytest.approx(model.predict(design))


@pytest.mark.parametrize(("symmetric", "questions"), [(True, 3), (False, 7)])
def test_forest_rescores_only_rows_that_change_bins(monkeypatch, symmetric, questions):
    rng = np.random.default_rng(0)
    design = rng.random((5000, 3))
    permutation = rng.permutation(5000)
    columns = rng.integers(0, 3, (600, questions))
    thresholds = np.where(columns > 0, 0.99, rng.random(columns.shape)).astype(
        np.float32
    )
    thresholds[::7, -1] = np.inf
    leaves = rng.normal(0, 0.05, (600, 8)).astype(np.float32)
    model = Forest(columns, thresholds, thresholds, leaves, -1.0, symmetric)
    permuted = np.column_stack([design[:, 0], design[permutation, 1:]])
    expected = model.predict(permuted)
    rescore = importance._make_rescorer(model, design)
    original_margins = Forest.margins
    scored_row_counts = []

    def spy_margins(self, values, trees):
        scored_row_counts.append(values.shape[1])
        return original_margins(self, values, trees)

    monkeypatch.setattr(Forest, "margins", spy_margins)
    assert rescore([1, 2], permutation) == pytest.approx(expected, abs=1e-12)
    assert 0 < max(scored_row_counts) < 250


@pytest.mark.parametrize(("symmetric", "questions"), [(True, 3), (False, 7)])
def test_trees_are_traversed_once_per_permuted_column(
    monkeypatch, symmetric, questions
):
    rng = np.random.default_rng(0)
    design = rng.random((500, 6))
    permutation = rng.permutation(500)
    columns = rng.integers(0, 5, (40, questions))
    thresholds = rng.random(columns.shape, np.float32)
    thresholds[::7, -1] = np.inf
    leaves = rng.normal(0, 0.05, (40, 8)).astype(np.float32)
    model = Forest(columns, thresholds, thresholds, leaves, -1.0, symmetric)
    permuted = (
        np.where(np.arange(6) == column, design[permutation], design)
        for column in range(6)
    )
    expected = list(map(model.predict, permuted))
    rescore = importance._make_rescorer(model, design)
    original_margins, calls = Forest.margins, []
    monkeypatch.setattr(
        Forest, "margins", lambda *args: calls.append(1) or original_margins(*args)
    )
    for column, scores in enumerate(expected):
        assert rescore([column], permutation) == pytest.approx(scores, abs=1e-12)
    assert len(calls) == 6
