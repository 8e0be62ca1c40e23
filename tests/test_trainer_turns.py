"""Tests that trainers, which each cache the data, run sequentially once it saturates the cores."""

import threading

import pytest

from staylift.frames import checkpointed
from staylift.models import blocks, crossfit
from staylift.models.data import TrainingData
from staylift.settings import DEFAULTS
from tests import cohorts


@pytest.mark.parametrize(("block_values", "in_turn"), [(1, True), (10**6, False)])
def test_grid_learners_run_sequentially_with_many_blocks(
    spark, monkeypatch, block_values, in_turn
):
    data = TrainingData.of(
        checkpointed(spark.createDataFrame(cohorts.make_synthetic_members(200)))
    )
    threads = []

    def fake_train(data, fits, settings):
        threads.append(threading.current_thread())
        return [None] * len(fits)

    monkeypatch.setattr(blocks, "BLOCK_VALUES", block_values)
    monkeypatch.setattr(crossfit, "train_logistic", fake_train)
    monkeypatch.setattr(crossfit, "learner", lambda name: fake_train)
    crossfit.CrossFit(data, DEFAULTS.models).grid(
        {5: data.space.names}, DEFAULTS.models.learners
    )
    assert [thread is threading.current_thread() for thread in threads] == [in_turn] * 4
