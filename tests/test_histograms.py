"""Test grouped-column histograms and leaf overlaps against brute-force sums."""

import numpy as np
import pytest

from staylift.models import boosting
from staylift.models.blocks import Block
from staylift.models.histograms import Histograms, column_groups


def make_random_trees(
    num_trees: int, num_members: int, num_nodes: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    rng = np.random.default_rng(1)
    grad_hess = rng.integers(-99, 99, (num_trees, num_members)) + 1j * rng.integers(
        0, 9, (num_trees, num_members)
    )
    return list(
        zip(grad_hess, rng.integers(0, num_nodes, (num_trees, num_members), np.uint8))
    )


@pytest.mark.parametrize("level_size", [1, 4, 256])
@pytest.mark.parametrize("members", [0, 1, 20_000])
def test_grouped_histograms_match_per_column_sums(members, level_size):
    rng = np.random.default_rng(0)
    bin_counts = [2, 255, 3, 32, 2, 5, 7]
    binned = np.array(
        [rng.integers(0, num_bins, members, np.uint8) for num_bins in bin_counts]
    )
    offsets = np.cumsum([0, *(num_bins - 1 for num_bins in bin_counts)])
    trees = make_random_trees(11, members, level_size)
    actual = Histograms(column_groups(binned, level_size), offsets).of(
        trees, level_size
    )
    for histogram, (grad_hess, node_ids) in zip(actual, trees, strict=True):
        for bins, num_bins, offset in zip(binned, bin_counts, offsets):
            expected = np.zeros((level_size, num_bins), complex)
            np.add.at(expected, (node_ids, bins), grad_hess)
            assert np.array_equal(
                histogram[:, offset : offset + num_bins - 1], expected[:, 1:]
            )
            assert np.array_equal(histogram[:, -1], expected.sum(axis=1))


def test_functionally_dependent_columns_share_one_group():
    counts = np.random.default_rng(0).integers(0, 32, (2, 5000), np.uint8)
    groups = column_groups(np.vstack([counts // step for step in range(1, 11)]), 32)
    assert len(groups) == 2
    assert sorted(np.concatenate([columns for columns, _, _ in groups])) == list(
        range(20)
    )


@pytest.mark.parametrize("gradient", [-(2**22), 2**22])
def test_identical_rows_are_split_across_cells_to_avoid_overflow(gradient):
    num_members = 100 * 1023
    grad_hess = complex(gradient, 2**20)
    groups = column_groups(np.ones((2, num_members), np.uint8), 1)
    assert max(np.bincount(codes).max() for _, _, codes in groups) == 1023
    tree = np.full(num_members, grad_hess), np.zeros(num_members, np.uint8)
    assert Histograms(groups, np.arange(3)).of([tree], 1).tolist() == [
        [[num_members * grad_hess] * 3]
    ]


@pytest.mark.parametrize("depth", [1, 3, 4, 6, 8])
def test_leaf_sums_include_overlaps_for_every_tree_pair(depth):
    num_leaves, expected = 2**depth, []
    grad_hess, leaf_ids = zip(*make_random_trees(13, 500, num_leaves))
    for tree, (tree_grad_hess, tree_leaf_ids) in enumerate(zip(grad_hess, leaf_ids)):
        expected += [
            np.bincount(tree_leaf_ids, weights, num_leaves)
            for weights in (tree_grad_hess.real, tree_grad_hess.imag)
        ]
        for earlier_leaf_ids in leaf_ids[:tree]:
            expected.append(np.zeros((num_leaves, num_leaves)))
            np.add.at(
                expected[-1], (earlier_leaf_ids, tree_leaf_ids), tree_grad_hess.imag
            )
    assert np.array_equal(
        boosting._leaf_sums(grad_hess, list(leaf_ids), depth), np.vstack(expected)
    )


def test_merge_blocks_limits_size_and_preserves_all_rows(monkeypatch):
    monkeypatch.setattr(boosting, "_PIECE_VALUES", 100)
    blocks = [
        Block(binned=np.ones((3, 10), np.uint8), draw=np.arange(10) + n)
        for n in (0, 10, 20)
    ]
    merged = list(
        boosting._merge_blocks(8, (Block(train=b, validation=b) for b in blocks))
    )
    assert [block.train.binned.shape for block in merged] == [(3, 20), (3, 10)]
    assert np.concatenate([block.validation.draw for block in merged]).tolist() == list(
        range(30)
    )
