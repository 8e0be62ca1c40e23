"""Test that splits, folds and samples are exactly sized, random and independent of partitioning."""

import numpy as np
import pytest

from staylift.operators import sampling
from staylift.plans import evaluation, preparation
from staylift.settings import DEFAULTS, with_overrides
from tests import cohorts
from tests.support import run_duckdb_query, rows


@pytest.fixture(scope="module")
def members(spark):
    return spark.createDataFrame(
        cohorts.make_synthetic_members(1003)[["member_id", "churn", "outreach"]]
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_holdout_is_20_percent_of_each_stratum(spark, request, folder):
    split = preparation.stratified_holdout(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    assert split.member_id.is_unique
    for _, stratum in split.groupby("stratum"):
        assert abs((stratum.split == "holdout").sum() - 0.2 * len(stratum)) <= 0.5


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_folds_are_balanced_within_each_stratum(spark, request, folder):
    folds = preparation.stratified_folds(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    assert folds.member_id.is_unique
    strata_by_column = {
        "propensity_fold": ["outreach"],
        "outcome_fold": ["churn", "outreach"],
    }
    for column, strata in strata_by_column.items():
        for _, stratum in folds.groupby(strata):
            sizes = np.bincount(stratum[column] - 1, minlength=5)
            assert len(sizes) == 5 and np.ptp(sizes) <= 1


def test_assignments_depend_on_seed_but_not_partitioning_or_key_order(members):
    def assign_splits(df, seed):
        split_df = sampling.with_holdout(df, sampling.OUTCOME_STRATUM, 0.2, seed)
        return rows(sampling.with_folds(split_df, 5, seed))

    baseline = assign_splits(members, 42)
    assert baseline == assign_splits(
        members.repartition(3).sortWithinPartitions("churn"), 42
    )
    assert baseline != assign_splits(members, 43)
    assert np.abs(np.corrcoef(np.array(baseline, dtype=float).T)[0, 3:]).max() < 0.12


def test_inner_validation_is_20_percent_of_each_training_stratum(members):
    flags = (
        f"{sampling.inner_validation_condition(fold, 5, 0.2)} AS spare{fold}"
        for fold in range(1, 6)
    )
    folds = sampling.with_folds(members, 5, 42).selectExpr("*", *flags).toPandas()
    for fold in range(1, 6):
        for _, stratum in folds[folds.outcome_fold != fold].groupby(
            ["churn", "outreach"]
        ):
            assert abs(stratum[f"spare{fold}"].sum() - 0.2 * len(stratum)) < 1


def test_scatter_sample_has_exact_size_and_uses_full_group_mean(spark, odd_dir):
    settings = with_overrides(DEFAULTS, {"policies": {"scatter_size": 100}})
    sample = evaluation.risk_uplift_sample(spark, odd_dir, settings).toPandas()
    population = (
        run_duckdb_query(odd_dir, "FROM past_predictions")
        .to_pandas()
        .set_index("member_id")
    )
    for (k_features, model), group in population.groupby(["k_features", "model"]):
        group_sample = sample[
            (sample.k_features == k_features) & (sample.model == model)
        ]
        assert (
            len(group_sample)
            == group_sample.member_id.nunique()
            == min(100, len(group))
        )
        assert list(group_sample.tau) == list(
            (group.p0 - group.p1).loc[group_sample.member_id]
        )
        assert list(group_sample.risk_cutoff) == pytest.approx(
            [group.p0.mean()] * len(group_sample)
        )
        assert abs(group_sample.member_id.mean() - np.mean(group.index)) < 100
