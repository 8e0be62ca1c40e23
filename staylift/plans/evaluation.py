"""Jobs that evaluate stored predictions and the policies built on them, without refitting.

They read `past_predictions` and treat each (`k_features`, `model`) pair as one stored model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staylift.frames import checkpointed, spread
from staylift.functions import scores
from staylift.functions.sql import inline_rows
from staylift.operators import metrics, policies, targeting, uplift
from staylift.operators.policies import CONFIG, POLICY
from staylift.settings import DEFAULTS, Settings
from staylift.sources.run_folder import RunFolder
from staylift.sources.tables import PREDICTIONS, read_table

# The 70th percentile is the cutoff for a top-30% list.
SCREENING_PERCENTS = (1, 5, 50, 70, 95, 99)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of each stored model's churn and propensity predictions."""
    return _prediction_metrics(spark, data_dir).drop("average_precision")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact average precision of each stored model's predictions."""
    return _prediction_metrics(spark, data_dir).drop("auc")


def score_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact summary statistics of predicted risk, uplift and priority score per model."""
    scored = read_priority_scores(spark, data_dir, settings)
    measures = targeting.score_measures(scored, *CONFIG, "member_id")
    return metrics.describe_values(measures, [*CONFIG, "measure"], ["member_id"])


def score_quantiles_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate risk, uplift and priority score quantiles in one pass, for very large cohorts."""
    measures = targeting.score_measures(
        read_priority_scores(spark, data_dir, settings), *CONFIG
    )
    return metrics.estimate_quantiles(
        measures, [*CONFIG, "measure"], SCREENING_PERCENTS
    )


def doubly_robust_savings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute doubly robust uplift by correcting each member's prediction with their outcome.

    Also reports each stored model's mean saving and the share of members with a positive saving.
    """
    savings = policies.with_savings(read_table(spark, data_dir, PREDICTIONS))
    summary = policies.savings_summary(savings, CONFIG).orderBy(*CONFIG)
    RunFolder(spark, out_dir, "doubly_robust_savings").report_table("savings", summary)
    return savings.selectExpr("member_id", *CONFIG, "tau_saved", "proxy_label")


def score_variants(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each prediction under every targeting policy, from pure uplift to pure risk."""
    scored = read_policy_scores(spark, data_dir, settings)
    return scored.selectExpr("member_id", *POLICY, "alpha", "score")


def random_baseline(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each prediction a reproducible random score, as a baseline for other policies."""
    return _with_random_score(spark, data_dir, settings).selectExpr(
        "member_id", *CONFIG, "score"
    )


def ipw_uplift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate overall uplift, using inverse propensity weighting to correct for selection bias."""
    predictions = read_table(spark, data_dir, PREDICTIONS)
    return uplift.overall_uplift(predictions, CONFIG, settings.policies.min_arm_weight)


def campaign_outcome_validation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare predicted and observed churn and uplift by decile for each stored model."""
    predictions = read_table(spark, data_dir, PREDICTIONS)
    return uplift.uplift_by_decile(
        predictions, CONFIG, settings.policies.min_arm_weight
    )


def break_even_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count members above break-even for each policy and ratio of contact cost to member value."""
    scored = read_policy_scores(spark, data_dir, settings)
    return policies.break_even_counts(scored, POLICY, settings.policies.cost_ratios)


def risk_uplift_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each stored model's members into quadrants by churn risk and sign of uplift."""
    return policies.risk_uplift_quadrants(
        read_table(spark, data_dir, PREDICTIONS), CONFIG
    )


def risk_uplift_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Draw an unbiased sample of each model's members for a risk-versus-uplift scatter plot."""
    predictions = read_table(spark, data_dir, PREDICTIONS)
    sample_size = settings.policies.scatter_size
    seed = settings.models.seed
    return policies.risk_uplift_sample(predictions, CONFIG, sample_size, seed)


def qini_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each model's Qini curve of members saved, with the random targeting baseline."""
    scored = read_model_scores(spark, data_dir, settings.outreach.top_n_policy.alpha)
    bins = settings.policies.curve_bins
    min_weight = settings.policies.min_arm_weight
    return uplift.qini_curves(scored, CONFIG, bins, min_weight).drop("uplift")


def uplift_at_k_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report uplift, members saved and supporting counts, by default for the top 10% to 50%."""
    scored = read_model_scores(spark, data_dir, settings.outreach.top_n_policy.alpha)
    percents = settings.policies.report_percents
    min_weight = settings.policies.min_arm_weight
    return uplift.uplift_at_percents(scored, CONFIG, percents, min_weight)


def auqc_by_policy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each policy's AUQC: the area between its Qini curve and the random baseline."""
    areas = _compute_auqc(
        read_policy_scores(spark, data_dir, settings), POLICY, settings
    )
    return areas.selectExpr(*POLICY, "auqc", "auqc_raw", "overall_uplift")


def auqc_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Approximate `auqc_by_policy` with bounded error, to avoid sorting very large cohorts."""
    scored = read_policy_scores(spark, data_dir, settings)
    bins = settings.policies.curve_bins
    min_weight = settings.policies.min_arm_weight
    curves = uplift.estimated_qini_curves(scored, POLICY, bins, min_weight)
    return uplift.curve_areas(curves, POLICY)


def random_policy_auqc(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the AUQC of each model's random baseline, as a noise floor for comparing policies."""
    return _compute_auqc(
        _with_random_score(spark, data_dir, settings), CONFIG, settings
    )


def policy_leaderboard(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Rank all policies across the stored models and write the result to `leaderboard.csv`."""
    leaderboard = checkpointed(read_leaderboard(spark, data_dir, settings))
    RunFolder(spark, out_dir, "policy_leaderboard").csv(
        "leaderboard", leaderboard, ["position"]
    )
    return leaderboard


def best_policy_per_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the best feature count and score variant for each model family."""
    return policies.best_per_model(auqc_by_policy(spark, data_dir, settings))


def best_k_per_alpha(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the best feature count and its AUQC for each model and risk exponent `alpha`."""
    variants = scores.uplift_variants(settings.policies.alphas)
    predictions = spread(read_table(spark, data_dir, PREDICTIONS), "member_id")
    scored = policies.with_variant_scores(predictions, variants)
    areas = _compute_auqc(scored, POLICY, settings)
    return policies.best_budget_per_alpha(areas, variants)


def top_policy_thresholds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the members to contact at each cost-to-value ratio for the top six policies."""
    return policies.top_break_even_counts(
        read_leaderboard(spark, data_dir, settings),
        break_even_counts(spark, data_dir, settings),
    )


def read_model_scores(spark: SparkSession, data_dir: str, alpha: float) -> DataFrame:
    """Read the stored predictions and add the risk-weighted uplift for `alpha` as `score`."""
    predictions = read_table(spark, data_dir, PREDICTIONS)
    return predictions.selectExpr("*", f"{scores.risk_weighted_uplift(alpha)} AS score")


def read_priority_scores(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Read the stored predictions and add the priority scores used for top-N contact lists."""
    score_expr = scores.risk_weighted_uplift(settings.outreach.top_n_policy.alpha)
    return targeting.with_priority_scores(
        read_table(spark, data_dir, PREDICTIONS), score_expr
    )


def read_policy_scores(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Read the stored predictions and expand each into one row per score variant."""
    predictions = spread(read_table(spark, data_dir, PREDICTIONS), "member_id")
    return policies.with_variant_scores(
        predictions, scores.all_variants(settings.policies.alphas)
    )


def read_leaderboard(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Build the policy leaderboard from the stored predictions without writing it."""
    scored = read_policy_scores(spark, data_dir, settings)
    curves = policies.policy_curves(scored, settings.policies)
    return policies.leaderboard(curves, settings.policies)


def _compute_auqc(
    scored: DataFrame, by: Sequence[str], settings: Settings
) -> DataFrame:
    bins = settings.policies.curve_bins
    min_weight = settings.policies.min_arm_weight
    return uplift.curve_areas(uplift.qini_curves(scored, by, bins, min_weight), by)


def _with_random_score(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    score_expr = scores.random_score(settings.models.seed)
    return read_table(spark, data_dir, PREDICTIONS).selectExpr(
        "*", f"{score_expr} AS score"
    )


def _prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics for `p0`, `p1` and `e_hat`.

    A churn prediction can only be evaluated in its own arm, so other rows get a null label.
    """
    churn_rows = [
        {
            "prediction": f"'p{arm}'",
            "value": f"if(outreach = {arm}, p{arm}, 0D)",
            "label": f"if(outreach = {arm}, churn, NULL)",
        }
        for arm in (0, 1)
    ]
    propensity_row = {"prediction": "'e_hat'", "value": "e_hat", "label": "outreach"}
    predictions = read_table(spark, data_dir, PREDICTIONS)
    unpivoted = predictions.selectExpr(
        *CONFIG, inline_rows([*churn_rows, propensity_row])
    )
    return metrics.classification_metrics(
        unpivoted, [*CONFIG, "prediction"], "value", "label"
    )
