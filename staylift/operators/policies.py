"""Targeting policy comparison. A policy is a feature budget, a model and a score variant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from staylift.errors import InputError
from staylift.frames import null_safe_join, prepare_lookup_table
from staylift.functions.scores import Variant, doubly_robust_uplift
from staylift.functions.sql import exprs, literal, partition_by, quote, inline_rows
from staylift.operators.sampling import sample_per_group
from staylift.operators.uplift import curve_areas, qini_curves
from staylift.settings import PolicySettings

CONFIG = ("k_features", "model")
POLICY = (*CONFIG, "variant")

# Round AUQC to nine decimals so that floating-point summation order cannot decide the ranking.
_LEADERBOARD_ORDER = "round(auqc, 9) DESC, k_features, model, variant"


def with_variant_scores(
    predictions: DataFrame, variants: Sequence[Variant]
) -> DataFrame:
    """Explode each prediction into one row per variant, adding `variant`, `alpha` and `score`."""
    scores = inline_rows(
        {
            "variant": literal(variant.name),
            "alpha": _alpha_literal(variant),
            "score": variant.score,
        }
        for variant in variants
    )
    return predictions.selectExpr("*", scores)


def with_savings(
    predictions: DataFrame, control_risk: str = "p0", treated_risk: str = "p1"
) -> DataFrame:
    """Add the doubly robust uplift `tau_saved`, and `proxy_label` to flag positive uplift."""
    uplift = doubly_robust_uplift(control_risk, treated_risk)
    return predictions.selectExpr("*", f"{uplift} AS tau_saved").selectExpr(
        "*", "int(tau_saved > 0) AS proxy_label"
    )


def savings_summary(savings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each group's mean `tau_saved` and the fraction of members where it is positive."""
    return savings.groupBy(*map(quote, by)).agg(
        *exprs("avg(tau_saved) AS mean_tau_saved", "avg(proxy_label) AS positive_share")
    )


def break_even_counts(
    scored_df: DataFrame, by: Sequence[str], ratios: Sequence[float]
) -> DataFrame:
    """Count the members whose score exceeds each ratio of contact cost to member value.

    Class-balanced models overestimate probabilities, so their counts are only indicative; fit
    with `balanced=False` for scores that are calibrated differences in churn probability.
    """
    thresholds = {
        f"above{index}": literal(float(ratio)) for index, ratio in enumerate(ratios)
    }
    counts = scored_df.groupBy(*map(quote, by)).agg(
        *exprs(
            *(
                f"count_if(score > {ratio}) AS {name}"
                for name, ratio in thresholds.items()
            )
        )
    )
    per_ratio = (
        {"cost_ratio": ratio, "n_members": name} for name, ratio in thresholds.items()
    )
    return counts.selectExpr(*map(quote, by), inline_rows(per_ratio))


def policy_curves(scored_df: DataFrame, settings: PolicySettings) -> DataFrame:
    """Compute each policy's Qini curve, with running counts of scores above 0 and `score_guard`."""
    counts = {
        "n_positive": "bigint(score > 0)",
        "n_guarded": f"bigint(score > {literal(float(settings.score_guard))})",
    }
    return qini_curves(
        scored_df, POLICY, settings.curve_bins, settings.min_arm_weight, counts
    )


def leaderboard(curves: DataFrame, settings: PolicySettings) -> DataFrame:
    """Aggregate `policy_curves` to one row per policy, with key metrics and `position` by AUQC."""
    metrics = {}
    for percent in settings.headline_percents:
        point, remainder = divmod(percent * settings.curve_bins, 100)
        if remainder:
            raise ValueError(
                f"A curve of {settings.curve_bins} bins has no point at {percent}%."
            )
        for name in ("uplift", "saved"):
            metrics[f"{name}_{percent}"] = f"max({name}) FILTER (WHERE bin = {point})"
    metrics |= {name: f"max({name})" for name in ("n_positive", "n_guarded")}
    areas = curve_areas(
        curves, POLICY, *(f"{sql} AS {name}" for name, sql in metrics.items())
    )
    return areas.selectExpr(
        *POLICY,
        "auqc",
        "overall_uplift",
        *metrics,
        f"row_number() OVER (ORDER BY {_LEADERBOARD_ORDER}) AS position",
    )


def get_top_policies(leaderboard_df: DataFrame, count: int) -> list[Row]:
    """Collect the top `count` rows of a leaderboard."""
    top_policies = leaderboard_df.orderBy("position").take(count)
    if not top_policies:
        raise InputError(
            "There is no policy to choose, because there are no predictions."
        )
    return top_policies


def policy_filter(policy: Row, columns: Sequence[str]) -> str:
    """Build a SQL predicate for rows that match a leaderboard row on `columns`."""
    return " AND ".join(f"{column} = {literal(policy[column])}" for column in columns)


def best_per_model(leaderboard_df: DataFrame) -> DataFrame:
    """Return the highest-AUQC policy for each model, including baselines."""
    return _best_per_group(leaderboard_df, ["model"]).select(
        "model", "k_features", "variant", "auqc"
    )


def best_budget_per_alpha(
    leaderboard_df: DataFrame, variants: Sequence[Variant]
) -> DataFrame:
    """Return the highest-AUQC feature budget for each model and churn risk exponent `alpha`."""
    cases = " ".join(
        f"WHEN {literal(variant.name)} THEN {_alpha_literal(variant)}"
        for variant in variants
    )
    alpha_df = leaderboard_df.selectExpr("*", f"CASE variant {cases} END AS alpha")
    best_df = _best_per_group(alpha_df.filter("alpha IS NOT NULL"), ["model", "alpha"])
    return best_df.select("model", "alpha", "k_features", "auqc")


def top_break_even_counts(
    leaderboard_df: DataFrame, counts: DataFrame, top: int = 6
) -> DataFrame:
    """Return the `break_even_counts` of the `top` highest-ranked policies."""
    return null_safe_join(
        leaderboard_df.filter(f"position <= {top}"), counts, POLICY
    ).select("position", "cost_ratio", *POLICY, "auqc", "n_members")


def risk_uplift_quadrants(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate members by whether risk exceeds the group mean and whether uplift is positive."""
    return (
        _with_risk_cutoff(predictions, predictions, by)
        .groupBy(
            *map(quote, by),
            *exprs("p0 > risk_cutoff AS high_risk", "p0 - p1 > 0 AS helped"),
        )
        .agg(
            *exprs(
                "max(risk_cutoff) AS risk_cutoff",
                "count(*) AS n_members",
                "count(*) / max(group_size) AS share",
                "avg(p0) AS mean_p0",
                "avg(p0 - p1) AS mean_tau",
            )
        )
    )


def risk_uplift_sample(
    predictions: DataFrame, by: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample points for a risk-versus-uplift scatter plot, with the full group's mean risk."""
    sample = sample_per_group(predictions, by, size, seed)
    return _with_risk_cutoff(sample, predictions, by).selectExpr(
        *map(quote, by), "member_id", "p0", "p0 - p1 AS tau", "risk_cutoff"
    )


def _with_risk_cutoff(
    df: DataFrame, predictions: DataFrame, by: Sequence[str]
) -> DataFrame:
    # Clamp the mean: for identical values it can round just below them, flagging all as high risk.
    mean = "least(greatest(avg(p0), min(p0)), max(p0))"
    cutoffs = predictions.groupBy(*map(quote, by)).agg(
        *exprs(f"{mean} AS risk_cutoff", "count(*) AS group_size")
    )
    return null_safe_join(df, prepare_lookup_table(cutoffs), by)


def _best_per_group(leaderboard_df: DataFrame, by: Sequence[str]) -> DataFrame:
    rank_expr = f"row_number() OVER ({partition_by(by)} ORDER BY {_LEADERBOARD_ORDER})"
    return leaderboard_df.selectExpr("*", f"{rank_expr} AS place").filter("place = 1")


def _alpha_literal(variant: Variant) -> str:
    return "double(NULL)" if variant.alpha is None else literal(variant.alpha)
