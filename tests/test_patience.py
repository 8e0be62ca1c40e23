"""Test that network training runs no extra epoch once early stopping triggers."""

from dataclasses import replace

import numpy as np
import pytest

from staylift.frames import checkpointed
from staylift.models import blocks, network
from staylift.models.data import FitSpec, TrainingData
from staylift.settings import DEFAULTS
from tests import cohorts


@pytest.mark.parametrize(
    ("losses", "best"),
    [([9, 5, 6, 6], 1), ([9, 5, 6, 4, 6, 6], 3), ([9, 8, 7, 6, 5, 6, 4], 6)],
)
def test_training_stops_at_last_validated_epoch(spark, monkeypatch, losses, best):
    data = TrainingData.of(
        checkpointed(spark.createDataFrame(cohorts.make_synthetic_members(100)))
    )
    original_total = blocks.Blocks.total
    epoch_parameters = []

    def total_with_stubbed_losses(self, *args):
        totals = original_total(self, *args)
        if (0, network._VALIDATION_LOSS) in totals:
            totals[0, network._VALIDATION_LOSS] = [losses[len(epoch_parameters)]]
        if (0, network._STATE) in totals:
            epoch_parameters.append(totals[0, network._STATE][0])
        return totals

    monkeypatch.setattr(blocks.Blocks, "total", total_with_stubbed_losses)
    settings = replace(DEFAULTS.models.two_head, width=4, epochs=6, patience=2)
    fit = FitSpec("churn", data.columns(), "churn = 1", "true", "true", "true")
    (model,) = network.train_two_head(data, [fit], settings)
    assert len(epoch_parameters) == len(losses) - 1
    assert np.array_equal(model.parameters, epoch_parameters[best - 1])
