"""Build the member feature table from tenure, app, web, claim and cross-channel features."""

from __future__ import annotations

from pyspark.sql import DataFrame

from staylift.features.app import with_app_features
from staylift.features.claims import with_claim_features
from staylift.features.titles import Vocabulary
from staylift.features.web import (
    expand_title_features,
    build_vocabulary,
    web_mode,
    with_web_aggregates,
)
from staylift.frames import checkpointed
from staylift.functions.numeric import safe_ratio
from staylift.functions.times import whole_days_until
from staylift.settings import FeatureSettings
from staylift.sources.tables import Cohort


def with_tenure(members: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Add tenure in days at the observation window's start and end; 0 for a later or null signup."""
    tenure_at_start = whole_days_until("signup_date", settings.window_start)
    tenure_at_end = whole_days_until("signup_date", settings.window_end)
    return members.selectExpr(
        "*",
        f"greatest({tenure_at_start}, 0) AS tenure_days_at_obs_start",
        f"greatest({tenure_at_end}, 0) AS days_since_signup",
    )


def with_disengagement_flags(df: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Flag members with no app or web activity, and those with no recent activity."""
    return df.selectExpr(
        "*",
        "int(total_digital_interactions = 0) AS digital_nonuser",
        f"int(days_since_last_digital >= {settings.disengaged_after_days}) AS recently_disengaged",
    )


def with_cross_channel(df: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Add cross-channel engagement to a DataFrame with tenure, app, web and claim features.

    `rfm_norm` is activity per day of tenure, discounted by days since the last digital interaction.
    """
    engagement = df.selectExpr(
        "*",
        "total_app_sessions + total_web_visits AS total_digital_interactions",
        "has_app_usage + has_web_usage + has_any_claims AS channels_used",
        "least(days_since_last_app_session, days_since_last_web_visit) AS days_since_last_digital",
    )
    rfm = safe_ratio(
        "total_digital_interactions + total_claims",
        "greatest(tenure_days_at_obs_start, 1) * (1 + days_since_last_digital)",
    )
    return with_disengagement_flags(engagement, settings).selectExpr(
        "*", f"{rfm} AS rfm_norm"
    )


def with_risk_uplift_proxy(df: DataFrame) -> DataFrame:
    """Add a proxy for outreach uplift: comorbidity score times the share of health page visits."""
    return df.selectExpr(
        "*", "comorbidity_score * web_health_ratio AS risk_uplift_proxy"
    )


def build_compact_features(
    cohort: Cohort[DataFrame],
    settings: FeatureSettings,
    vocabulary: Vocabulary,
    repeated_keys: bool = False,
) -> DataFrame:
    """Like `build_member_features`, but with a `web_title_counts` array for all per-title features."""
    members = cohort.members
    spine = members.select("member_id").distinct() if repeated_keys else members
    features = with_claim_features(spine, cohort.claims, settings)
    features = with_app_features(features, cohort.app, settings)
    features = with_web_aggregates(features, cohort.web, settings, vocabulary)
    if repeated_keys:
        # Checkpointing makes this a plain shuffle join, so Spark can split skewed partitions.
        features = members.join(checkpointed(features), "member_id")
    return with_risk_uplift_proxy(
        with_cross_channel(with_tenure(features, settings), settings)
    )


def build_member_features(
    cohort: Cohort[DataFrame],
    settings: FeatureSettings,
    vocabulary: Vocabulary | None = None,
    repeated_keys: bool = False,
) -> DataFrame:
    """Return each row of `cohort.members` with its original columns and all features.

    Args:
        vocabulary: the titles to build features for. Pass the training vocabulary when scoring;
            by default it is built from this cohort's web log.
        repeated_keys: whether many member rows may share a join key. Affects performance only.
    """
    mode = web_mode(settings.web_mode)
    if vocabulary is None:
        vocabulary = build_vocabulary(cohort.web, settings)
    features = build_compact_features(cohort, settings, vocabulary, repeated_keys)
    return expand_title_features(features, vocabulary, mode)
