"""Tests that tree traversal reaches the correct leaves without copying the binned features."""

import tracemalloc

import numpy as np
import pytest

from staylift.models.trees import traverse_trees


def test_traversal_of_large_input_does_not_copy_columns():
    values = np.random.default_rng(0).integers(0, 32, (6, 500_000), np.uint8)
    tracemalloc.start()
    list(
        traverse_trees(
            values, np.arange(6)[None], np.full((1, 6), 15, np.uint8), 6, True
        )
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 3.5 * values.shape[1]


@pytest.mark.parametrize("symmetric", [True, False])
@pytest.mark.parametrize("members", [0, 100, 70_000])
def test_traversal_reaches_expected_leaves_across_input_sizes(members, symmetric):
    rng = np.random.default_rng(0)
    values = rng.integers(0, 8, (5, members), np.uint8)
    columns, bins = rng.integers(0, 5, (2, 4, 3 if symmetric else 7), np.uint8)
    actual = traverse_trees(values, columns, bins, 3, symmetric)
    for tree_columns, tree_bins, leaf_indices in zip(
        columns, bins, actual, strict=True
    ):
        node = np.zeros(members, int)
        for level in range(3):
            split = level if symmetric else 2**level - 1 + node
            node = 2 * node + (
                values[tree_columns[split], np.arange(members)] > tree_bins[split]
            )
        assert np.array_equal(leaf_indices, node)
