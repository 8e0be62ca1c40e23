"""Library configuration, defined as frozen dataclasses that are passed to jobs."""

from __future__ import annotations

from dataclasses import dataclass, is_dataclass, replace
from datetime import datetime, timedelta
from typing import Any, NamedTuple, TypeVar

# Epsilons for clipping each type of probability to [eps, 1 - eps].
PROPENSITY_CLIP_EPS = 1e-3
OUTCOME_CLIP_EPS = 1e-5
SCORE_CLIP_EPS = 1e-6

# Placeholder category for null string attributes.
MISSING_CATEGORY = "NA"

# Keywords that classify a page title as health content. Matched as substrings, not whole words.
HEALTH_KEYWORDS = tuple(
    "diet nutrition fiber meal exercise movement cardio strength sleep insomnia stress meditation "
    "resilience diabetes hypertension blood cholesterol hba1c healthy weight".split()
)


class Topic(NamedTuple):
    """A wellness topic and the page title keywords that identify it."""

    name: str
    keywords: tuple[str, ...]


# The five wellness topics used to categorize page titles.
TOPICS = (
    Topic(
        "cardiometab",
        (
            "diabetes",
            "hba1c",
            "hypertension",
            "blood",
            "cholesterol",
            "cardio",
            "heart",
        ),
    ),
    Topic(
        "nutrition",
        ("diet", "nutrition", "fiber", "meal", "protein", "carb", "calorie"),
    ),
    Topic(
        "movement",
        ("exercise", "movement", "strength", "workout", "training", "walk", "run"),
    ),
    Topic("sleep", ("sleep", "insomnia", "bedtime")),
    Topic(
        "resilience",
        ("stress", "meditation", "resilience", "mindfulness", "anxiety", "relax"),
    ),
)


class ConditionGroup(NamedTuple):
    """A group of ICD codes, matched by prefix with dots removed, and its weight per claim."""

    column: str
    prefixes: tuple[str, ...]
    weight: float


# ICD-10 groups used in the severity score, in descending order of weight.
CONDITION_GROUPS = (
    ConditionGroup("icd_e11_diabetes", ("E11",), 2.0),
    ConditionGroup("icd_i10_htn", ("I10",), 1.5),
    ConditionGroup("icd_m54_back_pain", ("M54",), 1.0),
    ConditionGroup("icd_k21_gerd", ("K21",), 0.7),
    ConditionGroup("icd_z713_diet", ("Z713",), 0.5),
)


@dataclass(frozen=True)
class FeatureSettings:
    """Settings for building features from event logs.

    The observation window is the reference for recency, rates and the early/late split. It does
    not filter events: callers must drop out-of-window events first to exclude them. `titles` lists
    the page titles that get per-title features, and defaults to all titles.
    """

    window_start: datetime = datetime(2025, 7, 1)
    window_end: datetime = datetime(2025, 7, 16)
    early_days: int = 7
    missing_recency_days: int = 999
    disengaged_after_days: int = 11
    night_hours: tuple[int, ...] = (22, 23, 0, 1, 2, 3, 4, 5)
    lookback_days: tuple[int, ...] = (30, 90, 365)
    priority_codes: tuple[str, ...] = ("E11.9", "I10", "Z71.3")
    condition_groups: tuple[ConditionGroup, ...] = CONDITION_GROUPS
    health_keywords: tuple[str, ...] = HEALTH_KEYWORDS
    topics: tuple[Topic, ...] = TOPICS
    web_mode: str = "counts+conc"
    titles: tuple[str, ...] = ()

    @property
    def window_days(self) -> int:
        return max(1, (self.window_end - self.window_start).days)

    @property
    def late_from(self) -> datetime:
        return self.window_start + timedelta(days=self.early_days)

    def without_dates(self) -> FeatureSettings:
        """Return a copy with the window shifted to a fixed start, for comparing across cohorts."""
        duration = self.window_end - self.window_start
        return replace(
            self, window_start=datetime.min, window_end=datetime.min + duration
        )


@dataclass(frozen=True)
class PolicySettings:
    """Settings for scoring, comparing and costing targeting policies."""

    alphas: tuple[float, ...] = (0.2, 0.6, 1.0, 1.2, 1.5)
    min_arm_weight: float = 30.0
    curve_bins: int = 100
    report_percents: tuple[int, ...] = (10, 20, 30, 40, 50)
    headline_percents: tuple[int, ...] = (10, 30)
    score_guard: float = 0.005
    cost_ratios: tuple[float, ...] = (0.0, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2)
    sizing_bins: int = 200
    smoothing_bins: int = 9
    member_values: tuple[int, ...] = (50, 100, 150)
    contact_costs: tuple[int, ...] = (2, 4, 6)
    price_scenarios: tuple[tuple[int, int], ...] = ((50, 6), (100, 4), (150, 2))
    scatter_size: int = 5000

    @property
    def price_grid(self) -> list[tuple[int, int]]:
        return [
            (value, cost) for value in self.member_values for cost in self.contact_costs
        ]


@dataclass(frozen=True)
class LogisticSettings:
    """Hyperparameters for L2-regularized logistic regression.

    The objective is `loss_weight` times the summed log-loss, plus half the sum of squared
    coefficients. `hessian_values` caps the Hessian entries a task accumulates per model. A model
    with more than `sqrt(hessian_values)` inputs reaches the same optimum but needs more passes.
    """

    loss_weight: float
    balanced: bool = True
    tolerance: float = 1e-6
    max_steps: int = 1000
    hessian_values: int = 500_000


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient-boosted trees with a log-loss objective.

    `patience` enables early stopping: after that many consecutive trees fail to improve the
    validation loss, the model is truncated to the best iteration. `wave_size` is the number of
    trees started per pass over the data; see `staylift.models.boosting`. A `symmetric` tree uses
    the same split across each level. Otherwise each node selects its own split, subject to both
    children having a Hessian sum of at least `min_leaf_weight`.
    """

    trees: int
    depth: int
    rate: float
    l2: float
    row_share: float = 1.0
    column_share: float = 1.0
    patience: int | None = None
    max_bins: int = 32
    wave_size: int = 50
    symmetric: bool = True
    min_leaf_weight: float = 1.0


@dataclass(frozen=True)
class NetworkSettings:
    """Two-head network and AdamW settings. Trains one replica per `replica_members` members."""

    width: int = 256
    dropout: float = 0.25
    epochs: int = 40
    rate: float = 8e-4
    weight_decay: float = 1e-4
    batch_size: int = 256
    max_gradient_norm: float = 1.0
    patience: int = 8
    validation_share: float = 0.2
    balanced: bool = True
    replica_members: int = 10_000


@dataclass(frozen=True)
class ModelSettings:
    """Settings for the models to train and their data splits."""

    seed: int = 42
    folds: int = 5
    holdout_share: float = 0.2
    proxy_validation_share: float = 0.35
    shuffles: int = 5
    proxy_shuffles: int = 10
    feature_budgets: tuple[int, ...] = (20, 40, 60, 80, 100)
    learners: tuple[str, ...] = ("logistic", "boosted", "two_head")
    recheck_seeds: tuple[int, ...] = (819, 820, 821)
    propensity: LogisticSettings = LogisticSettings(loss_weight=1.0)
    logistic: LogisticSettings = LogisticSettings(loss_weight=0.7)
    boosted: BoostingSettings = BoostingSettings(
        trees=350,
        depth=4,
        rate=0.05,
        l2=2.0,
        row_share=0.9,
        column_share=0.9,
        symmetric=False,
    )
    two_head: NetworkSettings = NetworkSettings()
    classifier: BoostingSettings = BoostingSettings(
        trees=3000, depth=6, rate=0.03, l2=3.0, patience=200, wave_size=25
    )


@dataclass(frozen=True)
class ListSettings:
    """Model and scoring settings for one type of contact list."""

    learner: str
    k_features: int
    alpha: float


@dataclass(frozen=True)
class OutreachSettings:
    """Settings for the two contact lists: the top N members and a top fraction of the cohort."""

    top_n: int = 1550
    top_n_policy: ListSettings = ListSettings("logistic", k_features=60, alpha=1.5)
    top_share: float = 0.3
    top_share_policy: ListSettings = ListSettings("boosted", k_features=80, alpha=1.0)
    top_labelled: int = 1000


@dataclass(frozen=True)
class Settings:
    """Top-level settings for a study. Derive variants with `with_overrides`."""

    features: FeatureSettings = FeatureSettings()
    policies: PolicySettings = PolicySettings()
    models: ModelSettings = ModelSettings()
    outreach: OutreachSettings = OutreachSettings()


DEFAULTS = Settings()

S = TypeVar("S")


def with_overrides(settings: S, overrides: Any) -> S:
    """Return a copy of `settings` with JSON-like overrides, e.g. `{"models": {"folds": 3}}`.

    Pass datetimes as ISO strings, and topics and condition groups as lists of field values.
    """
    if is_dataclass(settings):
        if unknown := sorted(set(overrides) - set(vars(settings))):
            raise ValueError(
                f"{type(settings).__name__} has no setting {', '.join(unknown)}."
            )
        changes = {
            name: with_overrides(getattr(settings, name), value)
            for name, value in overrides.items()
        }
        return replace(settings, **changes)
    if isinstance(settings, Topic | ConditionGroup):
        return settings._make(map(with_overrides, settings, overrides))
    if isinstance(settings, tuple):
        return tuple(
            with_overrides(next(iter(settings), None), item) for item in overrides
        )
    if isinstance(settings, datetime) and isinstance(overrides, str):
        return datetime.fromisoformat(overrides)
    return overrides
