"""Out-of-fold predictions: every member is scored by models that were not trained on them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from staylift.functions.numeric import clip_probability
from staylift.functions.sql import literal, inline_rows
from staylift.models.blocks import run_trainers
from staylift.models.data import (
    FitSpec,
    Model,
    OutOfFoldModel,
    TrainingData,
    with_predictions,
)
from staylift.models.learners import UpliftFitSpec, Learner, learner
from staylift.models.logistic import train_logistic
from staylift.operators.sampling import inner_validation_condition, with_folds
from staylift.settings import PROPENSITY_CLIP_EPS, ModelSettings

_ColumnSets = Sequence[tuple[int, ...]]


class CrossFit:
    """Cross-fitting over stratified folds shared by all learners."""

    def __init__(self, data: TrainingData, settings: ModelSettings) -> None:
        num_columns = len(data.space.column_features)
        self.data = data.with_rows(
            with_folds(data.rows, settings.folds, settings.seed, num_columns)
        )
        self._settings = settings
        self._folds = range(1, settings.folds + 1)

    def propensity(self) -> DataFrame:
        """Return each member's `fold` and outreach propensity `e_hat`, using all features."""
        (oof_model,) = self._propensity_models([self.data.columns()])
        return with_predictions(self.data.rows, {("e_hat",): oof_model}).selectExpr(
            "member_id",
            "outreach",
            "propensity_fold AS fold",
            f"{clip_probability('e_hat', PROPENSITY_CLIP_EPS)} AS e_hat",
        )

    def uplift(self, learner_name: str) -> DataFrame:
        """Return each member's `fold`, `p0`, `p1` and `tau` for one learner, using all features."""
        (oof_model,) = self._outcome_models(
            learner(learner_name), [self.data.columns()]
        )
        return with_predictions(self.data.rows, {("p0", "p1"): oof_model}).selectExpr(
            "member_id",
            "churn",
            "outreach",
            "outcome_fold AS fold",
            "p0",
            "p1",
            "p0 - p1 AS tau",
        )

    def grid(
        self, budgets: Mapping[int, Sequence[str]], learners: Sequence[str]
    ) -> DataFrame:
        """Predict propensity and uplift, with one row per member, feature budget and learner.

        `budgets` maps each value of `k_features` to its features. Each learner trains on all
        budgets and folds at once, and a single pass scores every model.
        """
        column_sets = [self.data.columns(features) for features in budgets.values()]
        propensity_models, *outcome_models = run_trainers(
            self.data,
            partial(self._propensity_models, column_sets),
            *(
                partial(self._outcome_models, learner(name), column_sets)
                for name in learners
            ),
        )
        models, grid_rows = {}, []
        for index, budget in enumerate(budgets):
            models[(f"e_{budget}",)] = propensity_models[index]
            for name, learner_models in zip(learners, outcome_models):
                p0, p1 = (f"p{arm}_{len(grid_rows)}" for arm in (0, 1))
                models[p0, p1] = learner_models[index]
                e_hat = clip_probability(f"e_{budget}", PROPENSITY_CLIP_EPS)
                config = {"k_features": str(budget), "model": literal(name)}
                grid_rows.append({**config, "e_hat": e_hat, "p0": p0, "p1": p1})
        return (
            with_predictions(self.data.rows, models)
            .selectExpr("*", inline_rows(grid_rows))
            .selectExpr(
                *(
                    "member_id",
                    "k_features",
                    "model",
                    "churn",
                    "outreach",
                    "outcome_fold AS fold",
                ),
                *("e_hat", "p0", "p1", "p0 - p1 AS tau"),
            )
        )

    def _propensity_models(self, column_sets: _ColumnSets) -> list[OutOfFoldModel]:
        train_conditions = [f"propensity_fold != {fold}" for fold in self._folds]
        fits = [
            FitSpec(
                "the propensity model",
                columns,
                "outreach = 1",
                train=condition,
                scale_by=condition,
            )
            for columns in column_sets
            for condition in train_conditions
        ]
        models = train_logistic(self.data, fits, self._settings.propensity)
        return self._by_column_set("propensity_fold", models)

    def _outcome_models(
        self, train: Learner, column_sets: _ColumnSets
    ) -> list[OutOfFoldModel]:
        settings = self._settings
        fits = [
            UpliftFitSpec(
                columns,
                members=f"outcome_fold != {fold}",
                spare=inner_validation_condition(
                    fold, settings.folds, settings.two_head.validation_share
                ),
                seed=settings.seed * settings.folds + fold,
            )
            for columns in column_sets
            for fold in self._folds
        ]
        return self._by_column_set("outcome_fold", train(self.data, fits, settings))

    def _by_column_set(
        self, fold_column: str, models: Sequence[Model]
    ) -> list[OutOfFoldModel]:
        num_folds = len(self._folds)
        return [
            OutOfFoldModel(fold_column, models[i : i + num_folds])
            for i in range(0, len(models), num_folds)
        ]
