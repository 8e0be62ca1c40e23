"""Test model training against brute-force references and known synthetic effects."""

import json
from dataclasses import replace

import numpy as np
import pytest

from staylift.errors import InputError
from staylift.frames import checkpointed
from staylift.models import blocks, importance, network
from staylift.models.crossfit import CrossFit
from staylift.models.data import FitSpec, TrainingData, sigmoid
from staylift.models.importance import (
    AVERAGE_PRECISION,
    ROC_AUC,
    gain_importance,
    permutation_importance,
)
from staylift.models.learners import LEARNERS, UpliftFitSpec, fit_on_all_members
from staylift.models.logistic import train_logistic
from staylift.models.trees import Forest
from staylift.settings import DEFAULTS, NetworkSettings, with_overrides
from tests import cohorts
from tests.support import compute_pairwise_auc, rows

MEMBERS = cohorts.make_synthetic_members(3000)
NUMERIC_FEATURES = MEMBERS[["benefit", "constant", "noise", "risk"]].to_numpy()
PLAN_INDICATORS = [
    MEMBERS.plan.fillna("NA") == plan for plan in ("NA", "basic", "plus")
]
DESIGN_MATRIX = np.column_stack([NUMERIC_FEATURES, *PLAN_INDICATORS])
CHURNED = MEMBERS.churn.to_numpy() == 1

SMALL_MODEL_SETTINGS = with_overrides(
    DEFAULTS.models,
    {
        "folds": 3,
        "boosted": {"trees": 75},
        "two_head": {"width": 32, "epochs": 8, "rate": 0.01},
    },
)


@pytest.fixture(scope="module")
def table(spark):
    return checkpointed(spark.createDataFrame(MEMBERS))


@pytest.fixture(scope="module")
def data(table):
    return TrainingData.of(table)


@pytest.mark.parametrize("balanced", [True, False])
def test_logistic_learner_matches_gradient_descent(data, balanced):
    settings = with_overrides(
        SMALL_MODEL_SETTINGS, {"logistic": {"balanced": balanced}}
    )
    predicted = fit_on_all_members(data, "logistic", settings).predict(DESIGN_MATRIX)
    scales = np.where(np.ptp(NUMERIC_FEATURES, axis=0), NUMERIC_FEATURES.std(axis=0), 1)
    scaled = (NUMERIC_FEATURES - NUMERIC_FEATURES.mean(axis=0)) / scales
    inputs = np.column_stack(
        [scaled, DESIGN_MATRIX[:, 4:], np.ones(len(DESIGN_MATRIX))]
    )
    for arm in (0, 1):
        x = inputs[MEMBERS.outreach == arm]
        y = CHURNED[MEMBERS.outreach == arm]
        row_weights = 0.5 / np.where(y, y.mean(), 1 - y.mean()) if balanced else 1
        weights = np.zeros(x.shape[1])
        for _ in range(5000):
            errors = 0.7 * row_weights * (sigmoid(x @ weights) - y)
            weights -= 4 * (errors @ x + np.append(weights[:-1], 0)) / len(y)
        assert predicted[:, arm] == pytest.approx(sigmoid(inputs @ weights), rel=1e-5)


def test_wide_logistic_model_reaches_same_optimum_with_partial_hessian(
    table, monkeypatch
):
    wide_data = TrainingData.of(
        table.selectExpr("*", "string(member_id % 60) AS branch")
    )
    fits = [FitSpec("churn", wide_data.columns(), "churn = 1", "true", scale_by="true")]
    (full_model,) = train_logistic(wide_data, fits, SMALL_MODEL_SETTINGS.logistic)

    original_total, sizes = blocks.Blocks.total, []

    def spy_total(self, *args):
        sums = original_total(self, *args)
        sizes.extend(map(len, sums.values()))
        return sums

    monkeypatch.setattr(blocks.Blocks, "total", spy_total)
    (partial_model,) = train_logistic(
        wide_data, fits, replace(SMALL_MODEL_SETTINGS.logistic, hessian_values=700)
    )
    assert partial_model.weights == pytest.approx(full_model.weights, abs=1e-4)
    assert max(sizes) <= 1 + len(full_model.weights) + 700


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    settings = NetworkSettings(width=4, dropout=0.0)
    members = blocks.Block(
        inputs=rng.normal(size=(9, 3)),
        arm=rng.integers(0, 2, 9),
        churned=rng.random(9) < 0.5,
        weight=rng.uniform(1, 3, 9),
    )
    parameters = rng.normal(size=4 * 4 + 5 * 4 + 5 * 2)
    loss_diffs = [
        network.summed_loss(parameters + delta, members, 4)
        - network.summed_loss(parameters - delta, members, 4)
        for delta in 1e-6 * np.eye(len(parameters))
    ]
    gradient = network.loss_gradient(parameters, members, settings, rng)
    assert gradient == pytest.approx(np.array(loss_diffs) / (2e-6 * 9), abs=1e-6)


def test_all_learners_recover_synthetic_effect_out_of_fold(data):
    feature_sets = {1: ["noise"], 5: data.space.names}
    predictions = (
        CrossFit(data, SMALL_MODEL_SETTINGS)
        .grid(feature_sets, list(LEARNERS))
        .toPandas()
    )
    assert len(predictions) == 6 * len(MEMBERS) and predictions.notna().all(axis=None)
    distinct_counts = predictions.groupby(["member_id", "k_features"])[
        ["fold", "e_hat"]
    ].nunique()
    assert (distinct_counts == 1).all(axis=None)
    for (k_features, _), group in predictions.sort_values("member_id").groupby(
        ["k_features", "model"]
    ):
        control = group[group.outreach == 0]
        scores = (
            np.corrcoef(group.tau, MEMBERS.benefit)[0, 1],
            2 * compute_pairwise_auc(control.p0, control.churn) - 1,
            2 * compute_pairwise_auc(group.e_hat, group.outreach) - 1,
        )
        assert min(scores) > 0.4 if k_features == 5 else max(np.abs(scores)) < 0.12


@pytest.mark.parametrize("name", LEARNERS)
def test_model_is_independent_of_excluded_rows_and_partitioning(data, table, name):
    is_excluded = "member_id % 5 = 0"
    modified_df = table.repartition(5, "risk").selectExpr(
        "* EXCEPT (churn, risk, plan)",
        f"if({is_excluded}, 1 - churn, churn) AS churn",
        f"if({is_excluded}, 1000 * noise, risk) AS risk",
        f"if({is_excluded}, 'plus', plan) AS plan",
    )
    settings = with_overrides(
        SMALL_MODEL_SETTINGS, {"boosted": {"trees": 25}, "two_head": {"epochs": 2}}
    )
    fit = UpliftFitSpec(data.columns(), f"NOT {is_excluded}", "member_id % 7 = 0", 1)
    expected, actual = (
        LEARNERS[name](training_data, [fit], settings)[0].predict(DESIGN_MATRIX)
        for training_data in (data, TrainingData.of(modified_df))
    )
    assert np.array_equal(expected, actual)


def test_category_unique_to_one_fold_does_not_leak_into_its_models(data, table):
    def predict_out_of_fold(training_data: TrainingData):
        predictions = (
            CrossFit(training_data, SMALL_MODEL_SETTINGS)
            .grid({0: training_data.space.names}, list(LEARNERS))
            .toPandas()
        )
        return predictions.sort_values(["member_id", "model"]).set_index("member_id")

    is_first_member = f"member_id = {cohorts.FIRST_MEMBER_ID}"
    modified_df = table.selectExpr(
        "* EXCEPT (plan)",
        f"if({is_first_member}, 'new', plan) AS plan",
        f"int({is_first_member}) AS own_title",
    )
    before = predict_out_of_fold(data)
    after = predict_out_of_fold(TrainingData.of(modified_df))
    same_fold = before.fold == before.fold.iloc[0]
    differs = before.tau != after.tau
    assert (
        not differs[same_fold].drop(cohorts.FIRST_MEMBER_ID).any()
        and differs[~same_fold].any()
    )


def test_network_depends_on_replica_size_but_not_block_size(data, monkeypatch):
    def fit_and_predict(replica_members: int) -> np.ndarray:
        overrides = {"two_head": {"epochs": 2, "replica_members": replica_members}}
        return fit_on_all_members(
            data, "two_head", with_overrides(SMALL_MODEL_SETTINGS, overrides)
        ).predict(DESIGN_MATRIX)

    three_replica_predictions = fit_and_predict(1000)
    monkeypatch.setattr(blocks, "BLOCK_VALUES", 2000)
    assert np.array_equal(three_replica_predictions, fit_and_predict(1000))
    assert not np.allclose(three_replica_predictions, fit_and_predict(3000))


def test_multi_stage_aggregation_over_many_blocks(data, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_VALUES", 2000)
    monkeypatch.setattr(blocks, "FAN_IN", 3)

    def compute_block_stats(block):
        yield (0,), block.design[block.where["churn = 1"]].sum(axis=0)
        yield (1, block.index), np.array([block.design.size])

    with blocks.cache_member_blocks(
        data, [FitSpec("sums", (), "churn = 1", "true")]
    ) as cached_blocks:
        sums = cached_blocks.total(compute_block_stats)
        negated_sums = cached_blocks.total(
            compute_block_stats, lambda key, total: -total
        )
    assert sums[(0,)] == pytest.approx(DESIGN_MATRIX[CHURNED].sum(axis=0))
    assert np.array_equal(negated_sums[(0,)], -sums.pop((0,)))
    assert len(sums) == 11 and max(sums.values()) < 1.2 * 2000


@pytest.mark.parametrize(("block_values", "count"), [(7000, 3), (1250, 17)])
def test_each_task_emits_one_partial_sum_regardless_of_block_count(
    data, monkeypatch, block_values, count
):
    monkeypatch.setattr(blocks, "BLOCK_VALUES", block_values)
    original_gather = blocks.Blocks._gather
    shuffle_row_counts = []

    def spy_gather(self, sums, parts):
        shuffle_row_counts.append(sums.count())
        return original_gather(self, sums, parts)

    def split_by_arm(block):
        return [
            blocks.Block(arm=arm, design=block.design[block.arm == arm])
            for arm in (0, 1)
        ]

    monkeypatch.setattr(blocks.Blocks, "_gather", spy_gather)
    with blocks.cache_member_blocks(
        data, [FitSpec("sums", (), "true", "true")]
    ) as cached_blocks:
        cached_blocks.cores = 4
        with cached_blocks.derive(split_by_arm, per_block=2) as arm_blocks:
            sums = arm_blocks.total(
                lambda block: [((block.arm,), block.design.sum(axis=0))],
                lambda _, total: total,
            )
    assert cached_blocks.count == count and shuffle_row_counts == [4]
    for arm in (0, 1):
        assert sums[(arm,)] == pytest.approx(
            DESIGN_MATRIX[MEMBERS.outreach == arm].sum(axis=0)
        )


@pytest.mark.parametrize("name", ["logistic", "boosted"])
@pytest.mark.parametrize(
    ("kept", "complaint"),
    [
        ("outreach = 0", "no training members"),
        ("outreach = 0 OR churn = 0", "one class"),
    ],
)
def test_empty_or_single_class_arm_raises_input_error(data, name, kept, complaint):
    with pytest.raises(InputError, match=f"the contacted arm.*{complaint}"):
        fit_on_all_members(
            replace(data, rows=data.rows.where(kept)), name, SMALL_MODEL_SETTINGS
        )


def make_stump_forest(*splits: tuple[int, float, float]) -> Forest:
    """Build a forest of stumps, each adding its gain to the log-odds above its threshold."""
    columns, thresholds, gains = (np.array(values)[:, None] for values in zip(*splits))
    return Forest(
        columns, thresholds.astype("f4"), gains, gains * np.float32([0, 1]), 0.0
    )


def test_feature_importances_of_known_model(data):
    model = make_stump_forest((3, -0.5, 2.0), (3, 0.5, 2.0), (6, 0.5, 1.0))
    gains = gain_importance(model, data.space)
    assert gains == {"benefit": 0, "constant": 0, "noise": 0, "risk": 0.8, "plan": 0.2}
    importances = {
        row[1]: row[3:]
        for row in rows(permutation_importance(model, data, "churn", 6, 1))
    }
    assert [importances[name] for name in ("benefit", "constant", "noise")] == [
        (0, 0)
    ] * 3

    rng = np.random.default_rng(0)
    baseline = compute_pairwise_auc(model.predict(DESIGN_MATRIX)[:, 0], CHURNED)
    for name, columns in (("risk", [3]), ("plan", [4, 5, 6])):
        permuted, aucs = DESIGN_MATRIX.copy(), []
        for _ in range(20):
            permuted[:, columns] = rng.permutation(permuted[:, columns])
            aucs.append(compute_pairwise_auc(model.predict(permuted)[:, 0], CHURNED))
        assert importances[name][0] == pytest.approx(
            baseline - np.mean(aucs), abs=2 * np.std(aucs)
        )
        assert 0 < importances[name][1] < 3 * np.std(aucs)

    non_churners = replace(data, rows=data.rows.where("churn = 0"))
    undefined_df = permutation_importance(model, non_churners, "churn", 1, 1).drop(
        "metric", "feature"
    )
    assert set(rows(undefined_df)) == {(None, None, None)}


def test_banded_metrics_are_exact_and_skip_unused_features(data, monkeypatch):
    monkeypatch.setattr(importance, "GROUP_MEMBERS", 1000)
    monkeypatch.setattr(importance, "BAND_MEMBERS", 400)
    model = make_stump_forest(
        *(
            (column, threshold, 0.25)
            for column in (2, 3)
            for threshold in np.linspace(-2, 2, 9)
        )
    )
    metrics_df = importance.shuffled_metrics(
        model, data, "churn", 1, 1, [ROC_AUC, AVERAGE_PRECISION]
    )
    actual = {(row.metric, row.feature): row.value for row in metrics_df.collect()}
    scores = model.predict(DESIGN_MATRIX)[:, 0]
    precision = np.mean([CHURNED[scores >= score].mean() for score in scores[CHURNED]])
    assert actual["roc_auc", -1] == pytest.approx(
        compute_pairwise_auc(scores, CHURNED), rel=1e-12
    )
    assert actual["average_precision", -1] == pytest.approx(precision, rel=1e-12)
    assert {feature for _, feature in actual} == {-1, 2, 3}


@pytest.mark.parametrize("name", LEARNERS)
def test_uplift_models_are_evaluated_on_observed_treatment_arm(data, name):
    model = fit_on_all_members(data, name, SMALL_MODEL_SETTINGS)
    importances = (
        permutation_importance(model, data, "churn", 2, 1)
        .toPandas()
        .set_index("feature")
    )
    observed_arm_scores = model.predict(DESIGN_MATRIX)[
        np.arange(len(DESIGN_MATRIX)), MEMBERS.outreach
    ]
    assert importances.baseline.to_numpy() == pytest.approx(
        compute_pairwise_auc(observed_arm_scores, CHURNED)
    )
    assert (
        importances.perm_mean.idxmax() == "risk"
        and importances.perm_mean["constant"] == 0
    )
