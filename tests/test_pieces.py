"""Test that a task's small trailing block merges into the previous one to share its histograms."""

import numpy as np
import pytest

from staylift.models import boosting
from staylift.models.blocks import Block


@pytest.mark.parametrize(
    ("parts", "sizes"),
    [
        (0, []),
        (1, [10]),
        (5, [50]),
        (6, [60]),
        (8, [50, 30]),
        (10, [50, 50]),
        (12, [50, 70]),
    ],
)
def test_small_remainder_is_merged_into_previous_block(monkeypatch, parts, sizes):
    monkeypatch.setattr(boosting, "_PIECE_VALUES", 300)
    draws = np.arange(10 * parts).reshape(parts, 10)
    input_blocks = (
        Block(binned=np.ones((3, 10), np.uint8), draw=draw) for draw in draws
    )
    merged = list(
        boosting._merge_blocks(8, (Block(train=b, validation=b) for b in input_blocks))
    )
    assert [len(block.train.draw) for block in merged] == sizes
    assert [draw for block in merged for draw in block.train.draw] == list(
        range(10 * parts)
    )
