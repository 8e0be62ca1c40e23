"""Scores and weights computed from each member's predictions.

The expressions read the columns `p0` and `p1` (churn probability without and with outreach),
`e_hat` (propensity score), `churn` and `outreach`. Positive uplift means reduced churn.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from staylift.functions.numeric import clip_probability
from staylift.functions.randomness import keyed_normal
from staylift.functions.sql import literal
from staylift.settings import OUTCOME_CLIP_EPS, PROPENSITY_CLIP_EPS, SCORE_CLIP_EPS

_RISK = clip_probability("p0", SCORE_CLIP_EPS)
_PROPENSITY = clip_probability("e_hat", PROPENSITY_CLIP_EPS)

# Inverse propensity weight for the member's observed treatment arm.
ARM_WEIGHT = f"(1 / if(outreach = 1, {_PROPENSITY}, 1 - {_PROPENSITY}))"


class Variant(NamedTuple):
    """A named targeting score expression. `alpha` is None for baselines."""

    name: str
    alpha: float | None
    score: str


def risk_weighted_uplift(alpha: float) -> str:
    """Weight uplift by churn risk to the power `alpha`, favouring members likely to churn."""
    weight = _RISK if alpha == 1 else f"pow({_RISK}, {literal(float(alpha))})"
    return f"((p0 - p1) * {weight})"


def random_score(seed: int) -> str:
    """Sample a standard normal baseline score per member, feature budget and model."""
    return keyed_normal(
        seed, "baseline", "bigint(k_features)", "model", "bigint(member_id)"
    )


def uplift_variants(alphas: Iterable[float]) -> list[Variant]:
    """Return the unweighted uplift variant, followed by one risk-weighted variant per alpha."""
    weighted = (
        Variant(f"CHURN_INTENSITY={alpha}", alpha, risk_weighted_uplift(alpha))
        for alpha in map(float, alphas)
    )
    return [Variant("BASE", 0.0, "(p0 - p1)"), *weighted]


def all_variants(
    alphas: Iterable[float], random_seed: int | None = None
) -> list[Variant]:
    """Return the uplift variants, the risk-only baseline and, given a seed, the random baseline."""
    variants = [*uplift_variants(alphas), Variant("RISK_p0", None, _RISK)]
    if random_seed is not None:
        variants.append(Variant("RAND", None, random_score(random_seed)))
    return variants


def doubly_robust_uplift(control_prediction: str, treated_prediction: str) -> str:
    """Correct predicted uplift with the observed arm's inverse-propensity-weighted residual."""
    mu0 = clip_probability(control_prediction, OUTCOME_CLIP_EPS)
    mu1 = clip_probability(treated_prediction, OUTCOME_CLIP_EPS)
    correction = f"if(outreach = 1, ({mu1} - churn) / {_PROPENSITY}, (churn - {mu0}) / (1 - {_PROPENSITY}))"
    return f"({mu0} - {mu1} + {correction})"
