"""Test that a boosting pass is balanced across lanes and each lane holds only the rows it needs."""

import numpy as np
import pytest

from staylift.models import boosting
from staylift.models.blocks import Block
from staylift.models.data import FitSpec
from staylift.models.trees import Splits


@pytest.mark.parametrize("depth", range(1, 9))
def test_each_wave_is_assigned_to_exactly_one_lane(depth):
    for num_lanes in range(1, depth + 1):
        assigned_ages = [
            age
            for lane in range(num_lanes)
            for age in boosting._assign_ages_to_lane(lane, num_lanes, depth)
        ]
        assert sorted(assigned_ages) == list(range(depth + 2))


def test_deepest_level_shares_lane_with_roots_and_one_lane_gets_validation_rows():
    held_out = np.arange(10) < 2
    masks = {"train": ~held_out, "held_out": held_out}
    block = Block(
        design=np.ones((10, 1)), draw=np.arange(10, dtype=np.uint64), where=masks
    )
    spec = FitSpec("churn", (0,), "train", "train", "held_out")
    splits = Splits([0], [np.float32([0])])
    lane_blocks = boosting._bin_members([spec], [splits], [0.0], 4, 6, block)
    actual = [(b.ages, len(b.train.draw), len(b.validation.draw)) for b in lane_blocks]
    assert actual == [({5, 0}, 8, 0), ({4, 7}, 8, 2), ({3, 6}, 8, 0), ({2, 1}, 8, 0)]
