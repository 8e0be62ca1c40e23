"""Test that gradients computed and aggregated in chunks match the unchunked results."""

import tracemalloc

import numpy as np
import pytest

from staylift.models import boosting, histograms
from staylift.models.blocks import Block
from staylift.models.histograms import Histograms, column_groups


def test_packed_gradients_use_one_int64_per_member():
    rng = np.random.default_rng(0)
    num_members = 500_001
    members = Block(
        margins=rng.normal(0, 3, num_members), positive=rng.random(num_members) < 0.3
    )
    tracemalloc.start()
    packed_gradients = boosting._sampled_packed_gradients(members, np.uint64(1), 1.0)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 10 * num_members
    predicted = 1 / (1 + np.exp(-members.margins))
    assert np.array_equal(
        packed_gradients >> 30, np.rint((predicted - members.positive) * 2**22)
    )
    assert np.array_equal(
        packed_gradients % 2**30, np.rint(predicted * (1 - predicted) * 2**22)
    )


@pytest.mark.parametrize("level_size", [1, 2, 32])
@pytest.mark.parametrize("slopes_at_once", [1, 3000, 10**6])
def test_chunked_and_shared_histograms_include_all_members(
    monkeypatch, level_size, slopes_at_once
):
    monkeypatch.setattr(histograms, "_RUN_MEMBERS", 300)
    monkeypatch.setattr(histograms, "_SLOPES_AT_ONCE", slopes_at_once)
    rng, shape = np.random.default_rng(0), (35, 1000)
    binned = rng.integers(0, 200, (1, 1000), np.uint8)
    gradients = rng.integers(-(2**22), 2**22, shape)
    hessians = rng.integers(0, 2**20, shape)
    node_ids = rng.integers(0, level_size, shape, np.uint8)
    trees = zip(histograms.packed(gradients, hessians), node_ids)
    actual = Histograms(column_groups(binned, level_size), np.array([0, 199])).of(
        trees, level_size
    )
    expected = np.zeros((35, level_size, 200), complex)
    np.add.at(
        expected, (np.arange(35)[:, None], node_ids, binned), gradients + 1j * hessians
    )
    assert np.array_equal(actual[..., :-1], expected[..., 1:])
    assert np.array_equal(actual[..., -1], expected.sum(axis=2))
