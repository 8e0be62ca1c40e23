"""Test behavior needed at cluster scale: column pruning, skew handling and cache loss recovery."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from staylift.features.members import build_compact_features
from staylift.features.titles import Vocabulary
from staylift.frames import checkpointed
from staylift.models import blocks
from staylift.models.boosting import train_boosted
from staylift.models.crossfit import CrossFit
from staylift.models.data import FitSpec, TrainingData
from staylift.operators.ordering import FINE_GRID, Ordering
from staylift.plans import features
from staylift.settings import DEFAULTS, BoostingSettings
from staylift.sources.tables import read_training
from tests import cohorts
from tests.support import configured, get_physical_plan


@pytest.mark.parametrize(
    ("job", "log_columns"),
    [
        (features.priority_conditions, "icd_code:string"),
        (features.app_period_shift, "event_ts:timestamp_ntz"),
        (features.topic_engagement, "title:string"),
        (features.web_url_profile, "url:string"),
    ],
)
def test_feature_job_scans_log_once_with_column_pruning(
    spark, odd_dir, job, log_columns
):
    scans = re.findall(
        r"ReadSchema: struct<(.*?)>", get_physical_plan(job(spark, odd_dir))
    )
    assert scans == ["member_id:bigint", f"member_id:bigint,{log_columns}"]


def test_feature_table_scans_claims_once_and_visits_twice_with_map_side_aggregation(
    spark, odd_dir
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(features.member_feature_table(spark, odd_dir))
    scans = re.findall(r"ReadSchema: struct<(.*)", plan)
    assert len(scans) == 5 and sum("icd_code" in scan for scan in scans) == 1
    assert sum("title" in scan or "url" in scan for scan in scans) == 2
    map_stages = [
        part.split("FileScan")[0]
        for part in plan.split("Exchange")
        if "FileScan" in part
    ]
    assert ["Aggregate" in stage for stage in map_stages] == [
        False,
        True,
        True,
        True,
        True,
    ]


def test_ordering_slices_aggregate_full_and_partial_cells(spark):
    df = spark.range(10_003).selectExpr(
        "id", "if(id % 3 = 0, 0.3D, id / 10003) AS score"
    )
    ordering = Ordering(
        df, [], ["score", "id"], {"ids": "id"}, FINE_GRID, cell_rows=500
    )
    by_decile = ordering.ranked().groupBy(expr("(rank - 1) * 10 DIV group_rows"))
    assert sorted(ordering.slices(10).collect()) == sorted(
        by_decile.agg(count("*"), F.sum("id")).collect()
    )
    empty_df = ordering.resolve(ordering.locate(1, "1").filter("rank < 0"))
    assert "Range" not in get_physical_plan(empty_df)


def test_skewed_scores_require_one_extra_scan(spark, monkeypatch):
    scans = []
    original_cell_totals = Ordering._cell_totals
    monkeypatch.setattr(
        Ordering,
        "_cell_totals",
        lambda self: scans.append(1) or original_cell_totals(self),
    )
    df = spark.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, 0.3D, id / 90000) AS score"
    )
    ordering = Ordering(df, [], ["score", "id"], grid=FINE_GRID, cell_rows=1000)
    assert ordering.cells.selectExpr("max(cell_rows)").first()[0] <= 1000
    assert len(scans) == 2


def test_skewed_join_key_is_split_across_tasks(spark, odd_dir):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        f"if(id % 3 = 0, {cohorts.FIRST_MEMBER_ID}, id) AS member_id",
        "TIMESTAMP_NTZ '2025-01-01' AS signup_date",
        "sha2(string(id), 256) AS filler",
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with configured(spark, skew_join_conf):
        cohort = read_training(spark, odd_dir)._replace(members=skewed_df)
        features_df = build_compact_features(
            cohort, DEFAULTS.features, Vocabulary((), ()), repeated_keys=True
        )
        features_df = features_df.select("filler", "total_web_visits")
        assert features_df.toArrow().num_rows == 60_000
        assert "skew=true" in get_physical_plan(features_df)


def test_training_produces_same_model_after_cache_loss(spark, monkeypatch):
    data = TrainingData.of(
        checkpointed(spark.createDataFrame(cohorts.make_synthetic_members(500)))
    )
    fits = [FitSpec("churn", data.columns(), "churn = 1", "true")]
    settings = BoostingSettings(trees=5, depth=2, rate=0.1, l2=1.0, row_share=0.9)
    (expected,) = train_boosted(data, fits, settings)

    original_total = blocks.Blocks.total
    evicted_rdd_ids = []

    def total_after_eviction(self, *args):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            spark.sparkContext._jsc.env().blockManager().master().removeRdd(
                rdd.id(), True
            )
            evicted_rdd_ids.append(rdd.id())
        return original_total(self, *args)

    monkeypatch.setattr(blocks.Blocks, "total", total_after_eviction)
    (actual,) = train_boosted(data, fits, settings)
    assert evicted_rdd_ids and all(map(np.array_equal, actual, expected))
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_fold_assignment_avoids_broadcast_when_features_are_small_on_disk(
    spark, tmp_path, monkeypatch
):
    spark.range(25_000).selectExpr(
        "id AS member_id",
        "int(id % 2) AS churn",
        "int(id % 3 = 0) AS outreach",
        "string(id % 200) AS branch",
    ).write.parquet(path := str(tmp_path / "features"))
    data = TrainingData.of(spark.read.parquet(path))
    monkeypatch.setattr("staylift.models.data.checkpointed", lambda df: df)
    folds_df = CrossFit(data, DEFAULTS.models).data.rows
    assert not re.search(r"BroadcastHashJoin \[member_id", get_physical_plan(folds_df))
    sizes = dict(folds_df.groupBy("outcome_fold").count().collect())
    assert sum(sizes.values()) == 25_000
    assert sizes == pytest.approx(dict.fromkeys(range(1, 6), 5000), abs=4)


def test_cached_blocks_are_smaller_than_dense_values(spark):
    df = spark.range(2000).selectExpr(
        "id AS member_id", "0 AS churn", "0 AS outreach", "string(id % 100) AS branch"
    )
    with blocks.cache_member_blocks(
        TrainingData.of(df), [FitSpec("sums", (), "true", "true")]
    ) as cached_blocks:
        assert (
            cached_blocks._frame.selectExpr("sum(length(payload))").first()[0]
            < 2000 * 100
        )
        sums = cached_blocks.total(lambda block: [((0,), block.design.sum(axis=0))])
    assert sums[(0,)].tolist() == [20] * 100
