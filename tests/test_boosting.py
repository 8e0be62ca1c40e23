"""Test gradient boosting against brute force, sequential boosting and MLlib."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from staylift.frames import checkpointed
from staylift.models import blocks, boosting
from staylift.models.boosting import train_boosted
from staylift.models.data import FitSpec, TrainingData, log_losses, sigmoid
from staylift.models.learners import fit_on_all_members
from staylift.models.quantiles import exact_quantiles
from staylift.models.tree_tables import node_table
from staylift.models.trees import to_column_major
from staylift.settings import DEFAULTS, BoostingSettings, with_overrides
from tests.test_models import CHURNED, DESIGN_MATRIX, MEMBERS, SMALL_MODEL_SETTINGS

EVEN_ID_MASK = MEMBERS.member_id.to_numpy() % 2 == 0


@pytest.fixture(scope="module")
def data(spark):
    return TrainingData.of(checkpointed(spark.createDataFrame(MEMBERS)))


def test_first_symmetric_tree_matches_brute_force_split_search(spark):
    discretised = MEMBERS[["member_id", "churn", "outreach"]].join(
        MEMBERS[["noise", "risk"]].round()
    )
    values = discretised[["noise", "risk"]].clip(-1, 1).to_numpy()
    discretised[["noise", "risk"]] = values
    settings = BoostingSettings(trees=1, depth=2, rate=0.001, l2=2.0)
    spec = FitSpec("a tree", (0, 1), "churn = 1", "true")
    (forest,) = train_boosted(
        TrainingData.of(spark.createDataFrame(discretised)), [spec], settings
    )

    prior = sigmoid(np.float64(forest.base_margin))

    def compute_node_sums(node_ids):
        hessians = np.bincount(node_ids, None, 4) * prior * (1 - prior)
        return np.bincount(node_ids, prior - CHURNED, 4), hessians + settings.l2

    def compute_gain(node_ids):
        gradients, hessians = compute_node_sums(node_ids)
        return np.sum(gradients**2 / hessians)

    node_ids = np.zeros(len(values), int)
    for level in range(2):
        candidates = {
            (c, t): 2 * node_ids + (values[:, c] > t) for c in (0, 1) for t in (-1, 0)
        }
        best_split = max(candidates, key=lambda split: compute_gain(candidates[split]))
        assert (forest.columns[0, level], forest.thresholds[0, level]) == best_split
        node_ids = candidates[best_split]
    assert forest.leaves[0] == pytest.approx(
        -0.001 * np.divide(*compute_node_sums(node_ids)), rel=1e-5
    )


def test_early_stopping_truncates_forest_at_best_iteration(data):
    spec = FitSpec(
        "churn", data.columns(), "churn = 1", "member_id % 2 = 0", "member_id % 2 = 1"
    )
    settings = BoostingSettings(trees=80, depth=3, rate=0.3, l2=1.0, wave_size=10)
    (full_forest,) = train_boosted(data, [spec], settings)
    values = to_column_major(DESIGN_MATRIX[~EVEN_ID_MASK])
    losses = [
        log_losses(
            full_forest.base_margin + full_forest.margins(values, slice(size)),
            CHURNED[~EVEN_ID_MASK],
        ).sum()
        for size in range(1, 81)
    ]
    for patience in (20, 30):
        (stopped_forest,) = train_boosted(
            data, [spec], replace(settings, trees=3000, patience=patience)
        )
        num_trained = next(
            n for n in range(1, 81) if n - 1 - np.argmin(losses[:n]) == patience
        )
        assert stopped_forest.size == num_trained - patience
        assert np.array_equal(
            stopped_forest.leaves, full_forest.leaves[: stopped_forest.size]
        )


def test_thresholds_are_exact_quantiles_of_filtered_rows(data, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_VALUES", 2000)
    with blocks.cache_member_blocks(
        data, [FitSpec("quantiles", (), "true", "churn = 1")]
    ) as cached:
        actual = exact_quantiles(
            cached, {"churn = 1": CHURNED.sum()}, DESIGN_MATRIX.shape[1], 32
        )
    ranks = np.linspace(0, CHURNED.sum() - 1, 32).astype(int)
    assert np.array_equal(
        actual["churn = 1"], np.sort(to_column_major(DESIGN_MATRIX[CHURNED]))[:, ranks]
    )


@pytest.mark.parametrize("symmetric", [True, False])
def test_forest_is_independent_of_block_count(data, monkeypatch, symmetric):
    settings = replace(
        SMALL_MODEL_SETTINGS.boosted,
        trees=120,
        depth=3,
        symmetric=symmetric,
        patience=200,
    )
    spec = FitSpec(
        "churn", data.columns(), "churn = 1", "member_id % 5 > 0", "member_id % 5 = 0"
    )
    forests = []
    for num_blocks in (1, 2, 3, 16):
        monkeypatch.setattr(blocks, "BLOCK_VALUES", DESIGN_MATRIX.size / num_blocks)
        forests += train_boosted(data, [spec], settings)
    assert all(all(map(np.array_equal, forest, forests[0])) for forest in forests)


def test_margin_caching_limits_tree_replay_without_changing_forest(data, monkeypatch):
    settings = BoostingSettings(
        trees=60, depth=2, rate=0.1, l2=1.0, patience=100, wave_size=5
    )
    spec = FitSpec(
        "churn", data.columns(), "churn = 1", "member_id % 2 = 0", "member_id % 2 = 1"
    )
    (replayed,) = train_boosted(data, [spec], settings)
    original_step = boosting._ForestTrainer.step
    steps = []
    monkeypatch.setattr(
        boosting._ForestTrainer,
        "step",
        lambda self: steps.append(original_step(self)) or steps[-1],
    )
    monkeypatch.setattr(boosting, "_REPLAYED_TREES", 10)
    (cached,) = train_boosted(data, [spec], settings)
    assert all(map(np.array_equal, cached, replayed))
    assert max(len(step.values) for step in steps) == 10 + 4 * settings.wave_size


def test_row_subsampling_is_independent_per_tree():
    row_seeds, salts = np.split(
        np.random.default_rng(0).integers(0, 2**64, 20_002, np.uint64), [-2]
    )
    members = blocks.Block(
        draw=row_seeds, margins=np.zeros(20_000), positive=np.ones(20_000, bool)
    )
    first, second = (
        boosting._sampled_packed_gradients(members, salt | 1, 0.9) != 0
        for salt in salts
    )
    assert (first.mean(), (first & second).mean()) == pytest.approx(
        (0.9, 0.81), abs=0.01
    )


def compute_reference_log_odds(
    values, positive, is_train, settings: BoostingSettings
) -> np.ndarray:
    """Boost non-symmetric trees sequentially on the training rows and return all rows' log-odds."""
    rng = np.random.default_rng(0)
    num_bins = settings.max_bins
    edges = np.quantile(values[is_train], np.linspace(0, 1, num_bins)[:-1], axis=0)
    binned = (values[:, None] > edges).sum(axis=1)
    margins = np.full(
        len(values), np.log(positive[is_train].mean() / (1 - positive[is_train].mean()))
    )

    def sum_derivatives(cell_ids, size):
        return np.array(
            [np.bincount(cell_ids[sample], weights, size) for weights in derivatives]
        )

    def compute_gain(totals):
        return totals[0] ** 2 / (totals[1] + settings.l2)

    for _ in range(settings.trees):
        sample = np.flatnonzero(
            is_train & (rng.random(len(values)) < settings.row_share)
        )
        predicted, node_ids = sigmoid(margins[sample]), np.zeros(len(values), int)
        derivatives = predicted - positive[sample], predicted * (1 - predicted)
        for size in 2 ** np.arange(settings.depth):
            histograms = [
                sum_derivatives(node_ids * num_bins + b, size * num_bins).reshape(
                    2, size, num_bins
                )
                for b in binned.T
            ]
            left = np.stack(histograms, axis=2).cumsum(axis=-1)
            best = (
                (compute_gain(left) + compute_gain(left[..., -1:] - left))
                .reshape(size, -1)
                .argmax(1)
            )
            node_ids = 2 * node_ids + (
                binned[np.arange(len(node_ids)), best[node_ids] // num_bins]
                > best[node_ids] % num_bins
            )
        gradients, hessians = sum_derivatives(node_ids, 2**settings.depth)
        margins -= (settings.rate * gradients / (hessians + settings.l2))[node_ids]
    return margins


@pytest.mark.parametrize(
    "log_odds",
    [lambda x, y: 3 * np.sin(9 * x), lambda x, y: 5 * x * y],
    ids=["wavy", "product"],
)
def test_wave_boosting_log_loss_is_close_to_sequential_boosting(spark, log_odds):
    rng = np.random.default_rng(1)
    settings = replace(DEFAULTS.models.boosted, column_share=1.0)
    values = rng.uniform(-1, 1, (40_000, 4))
    is_train = np.arange(40_000) < 20_000
    positive = rng.random(40_000) < sigmoid(log_odds(*values.T[:2]))
    labels = {
        "member_id": np.arange(40_000),
        "churn": positive.astype("int32"),
        "outreach": 0,
    }
    members = pd.DataFrame(values, columns=list("abcd")).assign(**labels)
    train_df = spark.createDataFrame(members[is_train])
    spec = FitSpec("churn", (0, 1, 2, 3), "churn = 1", "true")
    (forest,) = train_boosted(TrainingData.of(checkpointed(train_df)), [spec], settings)
    wave_margins = forest.base_margin + forest.margins(to_column_major(values))
    sequential_margins = compute_reference_log_odds(
        values, positive, is_train, settings
    )
    assert (
        log_losses(wave_margins, positive) - log_losses(sequential_margins, positive)
    )[~is_train].mean() < 0.003


@pytest.mark.parametrize("symmetric", [True, False])
def test_node_table_traversal_matches_model_predictions(data, symmetric):
    overrides = {
        "boosted": {"trees": 12, "symmetric": symmetric, "min_leaf_weight": 15.0}
    }
    model = fit_on_all_members(
        data, "boosted", with_overrides(SMALL_MODEL_SETTINGS, overrides)
    )
    nodes = {row[:3]: row for row in node_table(model, data).collect()}
    members = MEMBERS.fillna({"plan": "NA"})
    margins = np.zeros((len(MEMBERS), 2))
    stack = [(key, np.ones(len(members), bool)) for key in nodes if key[2] == 1]
    assert len(stack) == 2 * 13
    while stack:
        (arm, tree, node_id), in_node = stack.pop()
        node = nodes.pop((arm, tree, node_id))
        assert node.n_members == (in_node & (members.outreach == arm)).sum()
        if node.feature is None:
            margins[in_node, arm] += node.leaf_value
            continue
        values = members[node.feature]
        left = (
            values <= node.threshold
            if node.categories is None
            else values.isin(node.categories)
        )
        stack += [
            ((arm, tree, 2 * node_id + side), in_node & (left != side))
            for side in (0, 1)
        ]
    assert not nodes and sigmoid(margins) == pytest.approx(model.predict(DESIGN_MATRIX))
