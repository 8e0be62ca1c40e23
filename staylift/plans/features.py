"""Jobs that build member features, either one feature group at a time or as a full table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staylift.features import app, claims, members, titles, web
from staylift.features.model_input import (
    FeatureSpace,
    build_model_input,
    aggregate_by_position,
)
from staylift.frames import checkpointed, run_concurrently, create_small_df
from staylift.functions.sql import exprs
from staylift.plans.ingest import read_aligned_scoring
from staylift.settings import DEFAULTS, Settings
from staylift.sources.run_folder import RunFolder
from staylift.sources.tables import (
    SCORING,
    TRAINING,
    Table,
    read_clean_table,
    read_table,
    read_training,
)


def member_tenure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each member's tenure in days at the start and end of the observation window."""
    members_df = read_table(spark, data_dir, TRAINING.members)
    return members.with_tenure(members_df, settings.features).select(
        "member_id", "tenure_days_at_obs_start", "days_since_signup"
    )


def claims_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resubmitted claims so that each diagnosis is counted once."""
    return claims.deduplicate_claims(read_table(spark, data_dir, TRAINING.claims))


def claims_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each member's claim volume, diversity, recency and counts per lookback window."""
    return _claim_features(spark, data_dir, settings).selectExpr(
        "member_id",
        "total_claims",
        "unique_icd_count",
        "first_claim_date",
        "last_claim_date",
        "active_claim_days",
        "has_any_claims",
        "days_since_first_claim",
        "days_since_last_claim",
        *claims.lookback_columns(settings.features),
    )


def priority_conditions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag each member's priority diagnoses and assign the corresponding clinical cohort."""
    flag_cols = claims.priority_flag_columns(settings.features)
    return _claim_features(spark, data_dir, settings).selectExpr(
        "member_id", *flag_cols, "comorbidity_score", "clinical_cohort"
    )


def claims_severity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each member's claim counts per condition group and their weighted sum."""
    condition_cols = (group.column for group in settings.features.condition_groups)
    return _claim_features(spark, data_dir, settings).selectExpr(
        "member_id", *condition_cols, "claims_severity"
    )


def code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """List observed diagnosis codes with their families and claim counts, to help spot typos."""
    return claims.build_code_catalogue(read_table(spark, data_dir, TRAINING.claims))


def code_family_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct broad and narrow ICD code families in each member's claims."""
    return _claim_features(spark, data_dir, DEFAULTS).select(
        "member_id", "unique_icd_family1", "unique_icd_family3"
    )


def app_engagement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute app usage per member: volume, active days, night sessions, intensity and recency."""
    member_ids, sessions = _members_and(spark, data_dir, TRAINING.app)
    return app.with_app_features(member_ids, sessions, settings.features).selectExpr(
        "member_id",
        "total_app_sessions",
        "app_active_days",
        "has_app_usage",
        "app_night_sessions",
        "sessions_per_active_day",
        "days_since_last_app_session",
        "app_visits_per_day",
        "app_sessions_per_day",
    )


def app_period_shift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each member's change in app usage after the first week of the observation window."""
    member_ids, sessions = _members_and(spark, data_dir, TRAINING.app)
    return app.with_app_features(member_ids, sessions, settings.features).selectExpr(
        "member_id",
        "app_early_sessions",
        "app_late_sessions",
        "app_active_both_periods",
        "app_late_minus_early",
    )


def web_engagement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute web usage per member: volume, active days, distinct titles and recency."""
    member_ids, visits = _members_and(spark, data_dir, TRAINING.web)
    engagement = web.with_content_features(
        member_ids, visits, settings.features, and_activity=True
    )
    return engagement.selectExpr(
        "member_id",
        "total_web_visits",
        "web_active_days",
        "unique_titles_visited",
        "has_web_usage",
        "days_since_last_web_visit",
        "web_visits_per_day",
        "web_sessions_per_day",
    )


def url_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each visited URL with its visit count, domain, path depth and length."""
    visits = read_table(spark, data_dir, TRAINING.web)
    return web.with_url_structure(
        visits.groupBy("url").agg(*exprs("count(*) AS visits"))
    )


def web_url_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's distinct URL and domain counts, and mean path depth and length."""
    return web.with_url_profile(*_members_and(spark, data_dir, TRAINING.web))


def distinct_urls_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each member's distinct URL count in bounded memory, regardless of visit volume."""
    return web.with_url_estimate(*_members_and(spark, data_dir, TRAINING.web))


def health_visit_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute health and other visits per member, and the early-to-late change in health visits."""
    member_ids, visits = _members_and(spark, data_dir, TRAINING.web)
    return web.with_content_features(member_ids, visits, settings.features).selectExpr(
        "member_id",
        "web_health_visits",
        "web_other_visits",
        "web_health_ratio",
        "web_other_ratio",
        "web_health_early",
        "web_health_late",
        "web_health_late_minus_early",
    )


def topic_engagement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each member's visits per wellness topic."""
    member_ids, visits = _members_and(spark, data_dir, TRAINING.web)
    return web.with_content_features(member_ids, visits, settings.features).selectExpr(
        "member_id", *web.topic_columns(settings.features), "topic_engagement"
    )


def title_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the page titles used as features, each with a sanitized, unique column name."""
    return titles.build_vocabulary_table(read_table(spark, data_dir, TRAINING.web))


def title_counts_and_ratios(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute each member's visit counts and ratios per page title.

    Writes `title_features` with one column per count and ratio, and returns them as two arrays.
    """
    member_ids, visits = _members_and(spark, data_dir, TRAINING.web)
    vocabulary = web.build_vocabulary(
        visits, replace(settings.features, web_mode="counts")
    )
    content_features = web.with_content_features(
        member_ids, visits, settings.features, vocabulary
    )
    counts = checkpointed(content_features.select("member_id", "web_title_counts"))
    wide_df = web.expand_title_features(
        counts, vocabulary, web.WebMode(counts=True, ratios=True)
    )
    RunFolder(spark, out_dir, "title_counts_and_ratios").table(
        "title_features", wide_df
    )
    return web.with_title_ratios(counts)


def title_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's visit concentration across titles: entropy, top shares and Gini."""
    return titles.with_title_concentration(*_members_and(spark, data_dir, TRAINING.web))


def scoring_title_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify titles that are missing from the scoring cohort or unseen in training."""
    return titles.compare_title_coverage(
        read_table(spark, data_dir, TRAINING.web),
        read_clean_table(spark, data_dir, SCORING.web),
    )


def web_feature_modes(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
    modes: Sequence[str] = tuple(web.WEB_MODES),
) -> DataFrame:
    """List the web features produced by each mode, with their means and non-zero counts.

    Aggregates the web log once and writes `web_features/<mode>` for each mode.
    """
    web_modes = {name: web.web_mode(name) for name in modes}
    run = RunFolder(spark, out_dir, "web_feature_modes")
    member_ids, visits = _members_and(spark, data_dir, TRAINING.web)
    widest_mode = max(web_modes, key=web_modes.get)
    vocabulary = web.build_vocabulary(
        visits, replace(settings.features, web_mode=widest_mode)
    )
    agg_df = run.table(
        "web_aggregates",
        web.with_web_aggregates(member_ids, visits, settings.features, vocabulary),
    )
    tables = {
        name: web.expand_title_features(agg_df, vocabulary, mode)
        for name, mode in web_modes.items()
    }
    run_concurrently(
        spark, *(partial(run.table, f"web_features/{n}", t) for n, t in tables.items())
    )

    all_features = web.expand_title_features(
        agg_df, vocabulary, web.WebMode(True, True, True)
    )
    feature_space = FeatureSpace.of(all_features)
    stats = aggregate_by_position(
        build_model_input(all_features, feature_space),
        "count_if(value != 0) AS n_nonzero",
        "avg(value) AS mean_value",
    )
    positions = {
        feature: position for position, feature in enumerate(feature_space.numeric)
    }
    mode_features = create_small_df(
        spark,
        [
            (mode, f, positions[f])
            for mode, table in tables.items()
            for f in table.columns[1:]
        ],
        "web_mode string, feature string, position int",
    )
    return (
        mode_features.join(stats, "position", "left")
        .drop("position")
        .fillna(0, ["n_nonzero"])
    )


def cross_channel_engagement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each member's activity across app, web and claims, with disengagement flags."""
    cohort = read_training(spark, data_dir)
    df = members.with_tenure(cohort.members, settings.features)
    df = claims.with_claim_features(df, cohort.claims, settings.features)
    df = app.with_app_features(df, cohort.app, settings.features)
    df = web.with_web_activity(df, cohort.web, settings.features)
    return members.with_cross_channel(df, settings.features).selectExpr(
        "member_id",
        "total_digital_interactions",
        "channels_used",
        "days_since_last_digital",
        "digital_nonuser",
        "recently_disengaged",
        "rfm_norm",
    )


def risk_uplift_proxy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a proxy score combining each member's priority conditions and health visit ratio."""
    visits = read_table(spark, data_dir, TRAINING.web)
    claim_features = _claim_features(spark, data_dir, settings)
    df = web.with_content_features(claim_features, visits, settings.features)
    return members.with_risk_uplift_proxy(df).selectExpr(
        "member_id", "comorbidity_score", "web_health_ratio", "risk_uplift_proxy"
    )


def member_feature_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build all features for the training cohort, with per-title visit counts as one array."""
    cohort = read_training(spark, data_dir)
    vocabulary = web.build_vocabulary(cohort.web, settings.features)
    df = members.build_compact_features(cohort, settings.features, vocabulary)
    return web.with_vocabulary_concentration(df, vocabulary)


def scoring_feature_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build `member_feature_table` for the scoring cohort, using the training title vocabulary.

    Returns one row per input member row with a valid key, so duplicate members are preserved.
    """
    vocabulary = web.build_vocabulary(
        read_table(spark, data_dir, TRAINING.web), settings.features
    )
    cohort = read_aligned_scoring(spark, data_dir)
    df = members.build_compact_features(
        cohort, settings.features, vocabulary, repeated_keys=True
    )
    return web.with_vocabulary_concentration(df, vocabulary)


def _members_and(
    spark: SparkSession, data_dir: str, log: Table
) -> tuple[DataFrame, DataFrame]:
    member_ids = read_table(spark, data_dir, TRAINING.members).select("member_id")
    return member_ids, read_table(spark, data_dir, log)


def _claim_features(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    member_ids, raw_claims = _members_and(spark, data_dir, TRAINING.claims)
    return claims.with_claim_features(member_ids, raw_claims, settings.features)
