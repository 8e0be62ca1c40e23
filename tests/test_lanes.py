"""Test that boosting a few models on a medium-sized cohort does not shuffle histograms."""

import numpy as np

from staylift.frames import checkpointed
from staylift.models import blocks
from staylift.models.boosting import train_boosted
from staylift.models.data import FitSpec, TrainingData
from staylift.settings import BoostingSettings
from tests import cohorts


def test_level_parallel_training_matches_single_block_without_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    data = TrainingData.of(
        checkpointed(spark.createDataFrame(cohorts.make_synthetic_members(600)))
    )
    specs = [
        FitSpec(
            label,
            data.columns(),
            f"{label} = 1",
            "member_id % 5 > 0",
            "member_id % 5 = 0",
        )
        for label in ("churn", "outreach")
    ]
    settings = BoostingSettings(
        trees=6, depth=4, rate=0.1, l2=1.0, patience=9, wave_size=3
    )
    expected = train_boosted(data, specs, settings)

    original_gather = blocks.Blocks._gather
    shuffles = []

    def gather_spy(self, sums, num_partitions):
        shuffles.append(num_partitions)
        return original_gather(self, sums, num_partitions)

    monkeypatch.setattr(blocks.Blocks, "_gather", gather_spy)
    monkeypatch.setattr(blocks, "BLOCK_VALUES", 100 * len(data.columns()))
    for forest, expected_forest in zip(
        train_boosted(data, specs, settings), expected, strict=True
    ):
        assert all(map(np.array_equal, forest, expected_forest))
    assert not shuffles
