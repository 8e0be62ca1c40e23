"""Test that exact quantiles are computed on the executors for any number of features and models."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from staylift.frames import checkpointed
from staylift.models import blocks
from staylift.models.data import FitSpec, TrainingData
from staylift.models.quantiles import exact_quantiles


@pytest.mark.parametrize("block_members", [1000, 250])
def test_exact_quantiles_do_not_collect_counts_to_driver(spark, block_members):
    keys = np.arange(1000)
    values = np.random.default_rng(0).normal(size=(1000, 60)).astype(np.float32)
    members = pd.DataFrame(values, columns=[f"x{i:02d}" for i in range(60)])
    df = spark.createDataFrame(members.assign(member_id=keys, churn=0, outreach=0))
    sizes = {f"member_id % 10 != {fold}": 900 for fold in range(10)}
    fits = [FitSpec("quantiles", (), "true", condition) for condition in sizes]
    with blocks.cache_member_blocks(
        TrainingData.of(checkpointed(df)), fits, block_members
    ) as cached_blocks:
        blocks.compute_class_sizes(cached_blocks, fits, need_both=False)
        tracemalloc.start()
        actual = exact_quantiles(cached_blocks, sizes, 60, 32)
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
    assert peak_bytes < 255 * sum(quantiles.size for quantiles in actual.values())
    ranks = np.linspace(0, 899, 32).astype(int)
    for fold, quantiles in enumerate(actual.values()):
        assert np.array_equal(quantiles, np.sort(values[keys % 10 != fold].T)[:, ranks])
