"""Test that the root histograms of a batch of new trees share one aggregation over all members."""

import numpy as np
import pytest

from staylift.models import boosting, histograms
from staylift.models.blocks import Block
from staylift.models.data import FitSpec
from staylift.models.histograms import Histograms, column_groups
from staylift.models.trees import Splits
from staylift.settings import BoostingSettings


@pytest.mark.parametrize("members", [0, 1, 5000])
def test_root_histograms_include_only_sampled_members(members):
    rng = np.random.default_rng(0)
    binned = rng.integers(0, 4, (7, members), np.uint8)
    packed_gradients = histograms.packed(
        *rng.integers([[-(2**22)], [0]], [[2**22], [2**20]], (2, members))
    )
    out_of_bag = rng.random((40, members)) < np.linspace(0, 1, 40)[:, None]
    builder = Histograms(column_groups(binned, 8), 3 * np.arange(8))
    expected = builder.of(
        [
            (packed_gradients * ~mask, np.zeros(members, np.uint8))
            for mask in out_of_bag
        ],
        1,
    )
    assert np.array_equal(
        builder.at_roots(packed_gradients, map(np.flatnonzero, out_of_bag)), expected
    )


@pytest.mark.parametrize("row_share", [1.0, 0.9])
def test_gradients_are_computed_once_per_batch_of_new_trees(monkeypatch, row_share):
    rng = np.random.default_rng(0)
    splits = Splits([0], [np.float32([0.5])])
    masks = {"all": np.ones(500, bool), "churn": rng.random(500) < 0.3}
    block = Block(
        design=rng.random((500, 1)),
        draw=rng.integers(0, 2**64, 500, np.uint64),
        where=masks,
    )
    settings = BoostingSettings(
        trees=20, depth=2, rate=0.1, l2=1.0, row_share=row_share
    )
    step = boosting._ForestTrainer(0, np.ones(2), splits, settings).step()
    fit = FitSpec("churn", (0,), "churn", "all", "all")
    (merged_block,) = boosting._merge_blocks(
        2, boosting._bin_members([fit], [splits], [0.0], 1, 2, block)
    )
    original_derivatives = boosting._derivatives
    calls = []
    monkeypatch.setattr(
        boosting,
        "_derivatives",
        lambda *args: calls.append(1) or original_derivatives(*args),
    )
    ((_, sums),) = boosting._compute_block_stats({0: step}, settings, merged_block)
    assert len(calls) == 1
    sample_sizes = [
        np.count_nonzero(
            boosting._sampled_packed_gradients(merged_block.train, salt, row_share)
        )
        for salt in step.salts
    ]
    assert (sums[:, 0, -1].imag / 2**20).tolist() == sample_sizes
