"""Tests for the correctness and peak memory of forest scoring and binning on large inputs."""

import tracemalloc

import numpy as np
import pytest

from staylift.models.trees import Forest, Splits


@pytest.mark.parametrize("depth", [4, 9])
def test_forest_scores_large_input_one_tree_at_a_time(depth):
    rng = np.random.default_rng(0)
    values = rng.random((5, 100_000), np.float32)
    columns = rng.integers(0, 5, (32, depth))
    thresholds = rng.random(columns.shape, np.float32)
    leaves = rng.random((32, 2**depth))
    tracemalloc.start()
    actual = Forest(columns, thresholds, thresholds, leaves, 0.0).margins(values)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 2 * values.nbytes
    expected = sum(
        tree_leaves[
            2 ** np.arange(depth)[::-1]
            @ (values[tree_columns] > tree_thresholds[:, None])
        ]
        for tree_leaves, tree_columns, tree_thresholds in zip(
            leaves, columns, thresholds
        )
    )
    assert np.array_equal(actual, expected)


def test_binning_does_not_allocate_full_int64_array():
    values = np.random.default_rng(0).integers(-5, 300, (1, 100_000)).astype(np.float32)
    values[0, :2] = -np.inf, np.inf
    splits = Splits([0], [np.arange(254, dtype=np.float32)])
    tracemalloc.start()
    actual = splits.bins(values)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < values.nbytes
    assert np.array_equal(actual, np.searchsorted(splits.thresholds, values))
