"""Jobs that prepare model input: typed features, scaling, encoding, splits and weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylift.features import model_input
from staylift.features.members import build_member_features
from staylift.features.model_input import FeatureSpace, Scaler, build_model_input
from staylift.features.web import build_vocabulary
from staylift.frames import checkpointed, run_concurrently, create_small_df
from staylift.operators import sampling
from staylift.plans.ingest import read_aligned_scoring
from staylift.settings import DEFAULTS, Settings
from staylift.sources.run_folder import RunFolder
from staylift.sources.tables import (
    SCORING,
    TRAINING,
    read_clean_table,
    read_table,
    read_training,
)


def model_frame(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the training model input, with labels separated, dates dropped and nulls filled.

    Writes `feature_kinds`, which lists the `numeric_values` entries and the categorical features.
    """
    train_features = build_member_features(
        read_training(spark, data_dir), settings.features
    )
    space = FeatureSpace.of(train_features)
    kinds = {
        name: "categorical" if name in space.categories else "numeric"
        for name in space.names
    }
    RunFolder(spark, out_dir, "model_frame").document("feature_kinds", lambda: kinds)
    return build_model_input(train_features, space)


def standardize_features(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Standardize both cohorts' numeric features using training statistics only.

    Writes `scaled_train` and `scaled_scoring`. Returns each feature's mean, scale and min/max
    z-scores, which show where the scoring cohort falls outside the training range.
    """
    cohort = read_training(spark, data_dir)
    vocabulary = build_vocabulary(cohort.web, settings.features)
    train_features = build_member_features(cohort, settings.features, vocabulary)
    space = FeatureSpace.of(train_features)
    run = RunFolder(spark, out_dir, "standardize_features")

    def build_scoring_input() -> DataFrame:
        scoring_cohort = read_aligned_scoring(spark, data_dir)
        features = build_member_features(
            scoring_cohort, settings.features, vocabulary, repeated_keys=True
        )
        return build_model_input(features, space)

    train_df, scoring_df = run_concurrently(
        spark,
        lambda: checkpointed(build_model_input(train_features, space)),
        build_scoring_input,
    )
    scaler = Scaler.fit(train_df, space)
    summary = create_small_df(
        spark,
        zip(range(len(space.numeric)), space.numeric, scaler.means, scaler.scales),
        "position int, feature string, mean double, scale double",
    )
    for name, df in (("train", train_df), ("scoring", scoring_df)):
        scaled_df = run.table(f"scaled_{name}", scaler.transform(df))
        z_score_ranges = model_input.aggregate_by_position(
            scaled_df, f"min(value) AS {name}_min_z", f"max(value) AS {name}_max_z"
        )
        summary = summary.join(z_score_ranges, "position", "left")
    return summary.drop("position")


def one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode `plan_tier` for both cohorts using the categories seen in training."""
    train_members = read_table(spark, data_dir, TRAINING.members)
    scoring_members = read_clean_table(spark, data_dir, SCORING.members)
    categories = model_input.collect_categories(train_members, ["plan_tier"])[
        "plan_tier"
    ]
    category_expr = f"{model_input.category('plan_tier')} AS category"
    return (
        train_members.selectExpr("'train' AS cohort", "member_id", category_expr)
        .unionByName(
            scoring_members.selectExpr(
                "'scoring' AS cohort", "member_id", category_expr
            )
        )
        .selectExpr(
            "*", f"{model_input.indicators('category', categories)} AS indicators"
        )
    )


def stratified_holdout(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the models' reproducible train/holdout split, stratified by churn and outreach."""
    train_members = read_table(spark, data_dir, TRAINING.members)
    fraction = settings.models.holdout_share
    seed = settings.models.seed
    return sampling.with_holdout(
        train_members, sampling.OUTCOME_STRATUM, fraction, seed
    ).selectExpr(
        "member_id",
        f"{sampling.OUTCOME_STRATUM} AS stratum",
        "if(held_out, 'holdout', 'train') AS split",
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign reproducible stratified folds for cross-fitting the propensity and outcome models."""
    train_members = read_table(spark, data_dir, TRAINING.members)
    return sampling.with_folds(
        train_members, settings.models.folds, settings.models.seed
    ).selectExpr("member_id", "churn", "outreach", "propensity_fold", "outcome_fold")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's balanced class weight for the propensity, per-arm and neural models."""
    return sampling.with_class_weights(
        read_table(spark, data_dir, TRAINING.members)
    ).selectExpr("member_id", "propensity_weight", "arm_weight", "net_weight")
