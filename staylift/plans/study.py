"""Persisted pipeline stages shared by the modelling jobs."""

from __future__ import annotations

from dataclasses import asdict
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from staylift import filesystem
from staylift.errors import InputError, MissingInputError
from staylift.features.members import build_member_features
from staylift.features.titles import Vocabulary
from staylift.features.web import build_vocabulary
from staylift.frames import checkpointed, run_concurrently, create_small_df
from staylift.functions.scores import Variant, all_variants
from staylift.functions.sql import literal, inline_rows
from staylift.models.crossfit import CrossFit
from staylift.models.data import TrainingData
from staylift.models.holdout import TARGETS, HoldoutModels, UpliftProxy
from staylift.models.importance import gain_importance, permutation_importance
from staylift.models.trees import Forest
from staylift.operators import policies, rankings
from staylift.operators.metrics import classification_metrics
from staylift.operators.quality import label_rates
from staylift.plans.ingest import read_aligned_scoring
from staylift.settings import PolicySettings, Settings
from staylift.sources.run_folder import RunFolder
from staylift.sources.tables import TRAINING, Cohort

# Features are ranked by their importance for churn, outreach propensity and uplift.
IMPORTANCE_VIEWS = ("churn", "prop", "uplift")


class Study:
    """Modelling pipeline from the raw training tables to a policy leaderboard.

    Each stage is computed lazily and saved to the run folder for reuse by downstream stages and
    restarted runs. If `ranking_dir` points to a Parquet table with `feature` and `rank_mean`
    columns, that precomputed ranking is used instead of fitting models to rank features.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings,
        out_dir: str | None = None,
        ranking_dir: str | None = None,
    ) -> None:
        self.spark = spark
        self._given_ranking = (
            None if ranking_dir is None else _read_ranking(spark, ranking_dir)
        )
        self.run = RunFolder(spark, out_dir, "study")
        self.data_dir = data_dir
        self.settings = settings

    @cached_property
    def cohort(self) -> Cohort[DataFrame]:
        return self.run.inputs(self.data_dir, TRAINING)

    @cached_property
    def vocabulary(self) -> Vocabulary:
        vocabulary_fields = self.run.document(
            "vocabulary",
            lambda: asdict(build_vocabulary(self.cohort.web, self.settings.features)),
        )
        return Vocabulary(**vocabulary_fields)

    @cached_property
    def features(self) -> DataFrame:
        return self.run.stage(
            "member_features",
            lambda: build_member_features(
                self.cohort, self.settings.features, self.vocabulary
            ),
        )

    @cached_property
    def newcomers(self) -> Cohort[DataFrame]:
        """The cleaned scoring cohort with aligned join keys."""
        return read_aligned_scoring(self.spark, self.data_dir, self.run)

    @cached_property
    def scoring_features(self) -> DataFrame:
        return store_scoring_features(
            self.run, self.newcomers, self.settings, self.vocabulary
        )

    @cached_property
    def data(self) -> TrainingData:
        return TrainingData.of(self.features)

    @cached_property
    def variants(self) -> dict[str, Variant]:
        """The scoring variants evaluated by the search, keyed by name."""
        variants = all_variants(
            self.settings.policies.alphas, self.settings.models.seed
        )
        return {variant.name: variant for variant in variants}

    @cached_property
    def ranking(self) -> DataFrame:
        """Features ranked by permutation importance (ROC AUC drop) across `IMPORTANCE_VIEWS`."""
        if self._given_ranking is not None:
            return self._given_ranking
        ranking = self.run.stage("feature_ranking", self._rank_by_shuffling)
        self.run.report("top_features", rankings.select_top_features(ranking, 30))
        for view in IMPORTANCE_VIEWS:
            self.run.report(
                f"top_features_{view}",
                rankings.select_top_features(ranking, 20, f"rank_{view}"),
            )
        return ranking

    @cached_property
    def quick_ranking(self) -> DataFrame:
        """Features ranked by gain importance across `IMPORTANCE_VIEWS`."""
        ranking = self.run.stage("feature_ranking_quick", self._rank_by_gain)
        self.run.report("top_features_quick", rankings.select_top_features(ranking, 15))
        return ranking

    def best_features(self, ranking: DataFrame, count: int) -> list[str]:
        """Return the top-ranked features, falling back to column order if none are ranked."""
        feature_names = set(self.data.space.names)
        ordered_names = [
            name for name in self.features.columns if name in feature_names
        ]
        return rankings.best_features(ranking, ordered_names, count)

    def search(self, ranking: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Cross-fit every learner on every feature budget and compare all policies.

        Returns the out-of-fold predictions and the leaderboard from `compare_policies`.
        """
        run = self.run
        model_settings = self.settings.models
        top_features = self.best_features(ranking, max(model_settings.feature_budgets))
        feature_sets = {
            budget: top_features[:budget] for budget in model_settings.feature_budgets
        }
        predictions = run.stage(
            "past_predictions",
            lambda: CrossFit(self.data, model_settings).grid(
                feature_sets, model_settings.learners
            ),
        )
        return predictions, self.compare_policies(predictions, len(top_features))

    def compare_policies(self, predictions: DataFrame, n_features: int) -> DataFrame:
        """Write the leaderboard, curves and break-even counts for out-of-fold predictions."""
        run = self.run
        policy_settings = self.settings.policies
        scored_df = policies.with_variant_scores(
            predictions, list(self.variants.values())
        )
        counts = policies.break_even_counts(
            scored_df, policies.POLICY, policy_settings.cost_ratios
        )
        curves, _ = run_concurrently(
            self.spark,
            partial(
                run.stage,
                "policy_curves",
                lambda: policies.policy_curves(scored_df, policy_settings),
            ),
            partial(run.table, "break_even_counts", counts),
        )
        leaderboard = run.table(
            "leaderboard",
            _build_search_leaderboard(curves, policy_settings, n_features),
        )
        run.csv("leaderboard", leaderboard, ["position"])
        run.report("winner", leaderboard.filter("position = 1"))
        run.report("best_per_model", policies.best_per_model(leaderboard))
        return leaderboard

    def _rank_by_shuffling(self) -> DataFrame:
        settings = self.settings.models
        fitted = HoldoutModels.fit(self.data, settings, *TARGETS)

        def compute_importance(
            model: Forest, data: TrainingData, label: str, n_repeats: int
        ) -> DataFrame:
            return checkpointed(
                permutation_importance(model, data, label, n_repeats, settings.seed)
            )

        def compute_holdout_importance(target: str) -> DataFrame:
            label = TARGETS[target].label
            return compute_importance(
                fitted.models[target], fitted.holdout, label, settings.shuffles
            )

        def compute_uplift_importance() -> DataFrame:
            proxy = UpliftProxy.fit(fitted.savings(), settings)
            args = (
                proxy.model,
                proxy.validation,
                "proxy_label",
                settings.proxy_shuffles,
            )
            tasks = partial(compute_importance, *args), partial(
                self._report_validation, fitted, proxy
            )
            return run_concurrently(self.spark, *tasks)[0]

        tasks = (
            partial(compute_holdout_importance, "p_churn"),
            partial(compute_holdout_importance, "e_hat"),
            compute_uplift_importance,
        )
        views = zip(IMPORTANCE_VIEWS, run_concurrently(self.spark, *tasks))
        importances = rankings.join_importance_views(
            {f"perm_{name}": view for name, view in views}, "perm_mean"
        )
        ranks = {
            f"rank_{view}": rankings.average_rank(f"perm_{view}")
            for view in IMPORTANCE_VIEWS
        }
        return rankings.with_mean_rank(importances, ranks)

    def _rank_by_gain(self) -> DataFrame:
        fitted = HoldoutModels.fit(self.data, self.settings.models, *TARGETS)
        proxy = UpliftProxy.fit(fitted.savings(), self.settings.models, split=False)
        space = self.data.space
        forests = (fitted.models["p_churn"], fitted.models["e_hat"], proxy.model)
        gains = [gain_importance(forest, space) for forest in forests]
        importances = create_small_df(
            self.spark,
            [(name, *(view[name] for view in gains)) for name in space.names],
            ", ".join(
                [
                    "feature string",
                    *(f"gain_{view} double" for view in IMPORTANCE_VIEWS),
                ]
            ),
        )
        ranks = {
            f"rank_{view}": rankings.ordinal_rank(f"gain_{view}")
            for view in IMPORTANCE_VIEWS
        }
        return rankings.with_mean_rank(importances, ranks)

    def _report_validation(self, fitted: HoldoutModels, proxy: UpliftProxy) -> None:
        """Report label rates per split and validation metrics for the feature ranking models."""
        self.run.report("label_rates", label_rates(fitted.data.rows, "held_out"))
        unpivot_expr = inline_rows(
            {"model": literal(model), "score": score, "label": label}
            for model, score, label in (
                ("churn", "p_churn", "churn"),
                ("outreach", "e_hat", "outreach"),
                ("proxy", "p_proxy", "if(validates, proxy_label, NULL)"),
            )
        )
        metrics = classification_metrics(
            proxy.predictions().selectExpr(unpivot_expr), ["model"], "score", "label"
        )
        self.run.report("validation_metrics", metrics)


def store_scoring_features(
    run: RunFolder,
    cohort: Cohort[DataFrame],
    settings: Settings,
    vocabulary: Vocabulary,
) -> DataFrame:
    """Save and return the scoring features, with a `row_id` to distinguish duplicate members."""

    def build() -> DataFrame:
        features = build_member_features(
            cohort, settings.features, vocabulary, repeated_keys=True
        )
        return features.selectExpr("monotonically_increasing_id() AS row_id", "*")

    return run.stage("scoring_features", build)


def _read_ranking(spark: SparkSession, path: str) -> DataFrame:
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"There is no feature ranking at {path}.")
    ranking = spark.read.parquet(filesystem.join(path))
    if missing := sorted({"feature", "rank_mean"} - set(ranking.columns)):
        raise InputError(
            f"The feature ranking at {path} has no column {', '.join(missing)}."
        )
    return ranking


def _build_search_leaderboard(
    curves: DataFrame, settings: PolicySettings, n_features: int
) -> DataFrame:
    """Build the leaderboard and add `n_used`, the feature budget capped at `n_features`."""
    # Policies with the same budget share weights, so their overall uplift differs only by
    # floating-point summation order.
    overall_uplift = expr("max(overall_uplift) OVER (PARTITION BY k_features)")
    leaderboard = policies.leaderboard(curves, settings).withColumn(
        "overall_uplift", overall_uplift
    )
    metric_columns = leaderboard.drop(*policies.POLICY).columns
    return leaderboard.selectExpr(
        *policies.POLICY, f"least(k_features, {n_features}) AS n_used", *metric_columns
    )
