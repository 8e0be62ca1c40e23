"""Test that network replicas are distributed across cores and averaged on the executors."""

from dataclasses import replace

from staylift.frames import checkpointed
from staylift.models import blocks
from staylift.models.data import FitSpec, TrainingData
from staylift.models.network import train_two_head
from staylift.settings import DEFAULTS
from tests import cohorts

SETTINGS = replace(DEFAULTS.models.two_head, width=64, epochs=1, replica_members=50)


def train(spark, num_networks: int):
    data = TrainingData.of(
        checkpointed(spark.createDataFrame(cohorts.make_synthetic_members(600)))
    )
    fit = FitSpec("churn", data.columns(), "churn = 1", "true", "true", "true")
    return train_two_head(data, [fit] * num_networks, SETTINGS)


def test_driver_collects_one_state_per_network_regardless_of_replica_count(
    spark, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    original_to_arrow = dataframe_cls.toArrow
    collected_tables = []

    def spy_to_arrow(self):
        collected_tables.append(original_to_arrow(self))
        return collected_tables[-1]

    monkeypatch.setattr(dataframe_cls, "toArrow", spy_to_arrow)
    (model,) = train(spark, 1)
    assert (
        max(table.nbytes for table in collected_tables)
        < 1.1 * 3 * model.parameters.nbytes
    )


def test_each_network_is_trained_across_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    original_total = blocks.Blocks.total
    block_counts = []

    def spy_total(self, *args):
        block_counts.append(self.count)
        return original_total(self, *args)

    monkeypatch.setattr(blocks.Blocks, "total", spy_total)
    train(spark, 3)
    assert block_counts[-1] == 2
