"""Early-stopped boosted classifiers that explain churn, outreach and benefit from outreach."""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staylift.functions.numeric import clip_probability
from staylift.models.boosting import train_boosted
from staylift.models.data import FitSpec, TrainingData, with_predictions
from staylift.models.trees import Forest
from staylift.operators.policies import with_savings
from staylift.operators.sampling import OUTCOME_STRATUM, with_holdout
from staylift.settings import OUTCOME_CLIP_EPS, PROPENSITY_CLIP_EPS, ModelSettings


class Target(NamedTuple):
    """A label to predict and the SQL condition that selects the rows to fit on."""

    label: str
    among: str = "true"


# Available targets, keyed by prediction column name.
TARGETS = {
    "p_churn": Target("churn"),
    "e_hat": Target("outreach"),
    "mu0": Target("churn", among="outreach = 0"),
    "mu1": Target("churn", among="outreach = 1"),
}

# Targets used in the doubly robust savings estimate, and their probability clipping epsilons.
SAVING_TARGETS = {
    "e_hat": PROPENSITY_CLIP_EPS,
    "mu0": OUTCOME_CLIP_EPS,
    "mu1": OUTCOME_CLIP_EPS,
}


class HoldoutModels(NamedTuple):
    """Classifiers trained without the `held_out` rows, which are used only for early stopping."""

    data: TrainingData
    models: dict[str, Forest]

    @classmethod
    def fit(
        cls, data: TrainingData, settings: ModelSettings, *targets: str
    ) -> HoldoutModels:
        """Create a stratified holdout set and fit the named `TARGETS` together."""
        data = data.with_rows(
            with_holdout(
                data.rows, OUTCOME_STRATUM, settings.holdout_share, settings.seed
            )
        )
        fits = []
        for target in targets:
            label, condition = TARGETS[target]
            fits.append(
                FitSpec(
                    f"the classifier for {target}",
                    data.columns(),
                    positive=f"{label} = 1",
                    train=f"{condition} AND NOT held_out",
                    validate=f"{condition} AND held_out",
                    seed=settings.seed,
                )
            )
        forests = train_boosted(data, fits, settings.classifier, need_both=False)
        return cls(data, dict(zip(targets, forests)))

    @property
    def holdout(self) -> TrainingData:
        return replace(self.data, rows=self.data.rows.filter("held_out"))

    def predict(self, df: DataFrame, keep_design: bool = False) -> DataFrame:
        """Add a prediction column for each target."""
        models_by_output = {(target,): model for target, model in self.models.items()}
        return with_predictions(df, models_by_output, keep_design)

    def savings(self) -> TrainingData:
        """Predict `SAVING_TARGETS` on the holdout set and derive `tau_saved` and `proxy_label`."""
        clipped_cols = {
            target: expr(clip_probability(target, eps))
            for target, eps in SAVING_TARGETS.items()
        }
        scored_df = self.predict(self.holdout.rows, keep_design=True).withColumns(
            clipped_cols
        )
        return self.data.with_rows(with_savings(scored_df, "mu0", "mu1"))


class UpliftProxy(NamedTuple):
    """A classifier for estimated benefit from outreach, early-stopped on the `validates` rows."""

    data: TrainingData
    model: Forest

    @classmethod
    def fit(
        cls, savings: TrainingData, settings: ModelSettings, split: bool = True
    ) -> UpliftProxy:
        """Fit on `HoldoutModels.savings`. If `split` is false, train and validate on all rows."""
        if split:
            validation_share = settings.proxy_validation_share
            data = savings.with_rows(
                with_holdout(
                    savings.rows,
                    "proxy_label",
                    validation_share,
                    settings.seed,
                    "validates",
                )
            )
        else:
            data = replace(
                savings, rows=savings.rows.selectExpr("*", "true AS validates")
            )
        fit = FitSpec(
            "the uplift proxy",
            data.columns(),
            positive="proxy_label = 1",
            train="NOT validates" if split else "true",
            validate="validates",
            seed=settings.seed,
        )
        return cls(
            data, train_boosted(data, [fit], settings.classifier, need_both=False)[0]
        )

    @property
    def validation(self) -> TrainingData:
        return replace(self.data, rows=self.data.rows.filter("validates"))

    def predictions(self) -> DataFrame:
        """Return all training and validation rows with the `p_proxy` prediction."""
        return with_predictions(self.data.rows, {("p_proxy",): self.model})
