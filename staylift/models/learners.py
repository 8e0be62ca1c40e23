"""Uplift learners that predict each member's churn probability without and with outreach."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from staylift.models.boosting import train_boosted
from staylift.models.data import FitSpec, Model, TrainingData
from staylift.models.logistic import train_logistic
from staylift.models.network import train_two_head
from staylift.operators.sampling import OUTCOME_STRATUM, with_holdout
from staylift.settings import ModelSettings

ARMS = ("uncontacted", "contacted")


class UpliftFitSpec(NamedTuple):
    """Specification of one uplift model, trained on rows matching the SQL predicate `members`.

    Learners with early stopping hold out the rows that also match `spare` as a validation set.
    """

    columns: tuple[int, ...]
    members: str
    spare: str
    seed: int


class ArmModels(NamedTuple):
    """A T-learner: one churn model per outreach arm."""

    uncontacted: Model
    contacted: Model

    @property
    def used_columns(self) -> set[int]:
        return self.uncontacted.used_columns | self.contacted.used_columns

    def predict(self, design: np.ndarray) -> np.ndarray:
        return np.hstack([model.predict(design) for model in self])


Learner = Callable[
    [TrainingData, Sequence[UpliftFitSpec], ModelSettings], Sequence[Model]
]


def logistic_learner(
    data: TrainingData, assignments: Sequence[UpliftFitSpec], settings: ModelSettings
) -> list[ArmModels]:
    """Train one logistic regression per arm, with feature scaling shared across both arms."""
    return _pair_arm_models(
        train_logistic(data, _build_arm_fits(assignments), settings.logistic)
    )


def boosted_learner(
    data: TrainingData, assignments: Sequence[UpliftFitSpec], settings: ModelSettings
) -> list[ArmModels]:
    """Train one gradient-boosted tree ensemble per arm."""
    return _pair_arm_models(
        train_boosted(data, _build_arm_fits(assignments), settings.boosted)
    )


def two_head_learner(
    data: TrainingData, assignments: Sequence[UpliftFitSpec], settings: ModelSettings
) -> Sequence[Model]:
    """Train one network for both arms so that they share a learned representation."""
    fits = [
        FitSpec(
            "the two-head network",
            columns,
            positive="churn = 1",
            train=f"({member_filter}) AND NOT ({holdout_filter})",
            validate=f"({member_filter}) AND ({holdout_filter})",
            scale_by=member_filter,
            seed=seed,
        )
        for columns, member_filter, holdout_filter, seed in assignments
    ]
    return train_two_head(data, fits, settings.two_head)


LEARNERS: dict[str, Learner] = {
    "logistic": logistic_learner,
    "boosted": boosted_learner,
    "two_head": two_head_learner,
}


def learner(name: str) -> Learner:
    """Look up a learner by name, raising `ValueError` if it is unknown."""
    if name not in LEARNERS:
        raise ValueError(
            f"Unknown learner {name!r}; choose from {', '.join(LEARNERS)}."
        )
    return LEARNERS[name]


def fit_on_all_members(
    data: TrainingData, learner_name: str, settings: ModelSettings
) -> Model:
    """Fit the named learner on all members and features. The model outputs `p0` and `p1`."""
    train_fn = learner(learner_name)
    if train_fn is two_head_learner:
        holdout_fraction = settings.two_head.validation_share
        split_df = with_holdout(
            data.rows, OUTCOME_STRATUM, holdout_fraction, settings.seed, "spare"
        )
        data = data.with_rows(split_df)
    return train_fn(
        data, [UpliftFitSpec(data.columns(), "true", "spare", settings.seed)], settings
    )[0]


def _build_arm_fits(assignments: Sequence[UpliftFitSpec]) -> list[FitSpec]:
    return [
        FitSpec(
            f"the churn model of the {arm_name} arm",
            columns,
            positive="churn = 1",
            train=f"({member_filter}) AND outreach = {arm}",
            scale_by=member_filter,
            seed=2 * seed + arm,
        )
        for columns, member_filter, _, seed in assignments
        for arm, arm_name in enumerate(ARMS)
    ]


def _pair_arm_models(models: Sequence[Model]) -> list[ArmModels]:
    return [ArmModels(*pair) for pair in zip(models[::2], models[1::2])]
