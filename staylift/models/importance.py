"""Gain and permutation feature importance for fitted models."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from staylift.features.model_input import FeatureSpace
from staylift.functions.randomness import keyed_uniform
from staylift.functions.sql import array_of, exprs, literal
from staylift.models.data import (
    Model,
    TrainingData,
    design_matrix,
    split_into_chunks,
    sigmoid,
)
from staylift.models.learners import ArmModels
from staylift.models.trees import Forest, to_column_major

# Each shuffle randomly assigns members to groups of about this size and permutes within each group.
GROUP_MEMBERS = 20_000

# Approximate number of members sorted together in one score band. Does not affect the result.
BAND_MEMBERS = 2_000_000

# Sentinel feature index for the baseline (unshuffled) scores.
_UNSHUFFLED = -1

# Each row covers one score band: its distinct scores, the class counts at each score,
# and the class counts in all higher bands.
_BAND_FIELDS = {"feature": pa.int32(), "shuffle": pa.int32(), "band": pa.int32()}
_COUNT_FIELDS = {
    "scores": pa.list_(pa.float64()),
    "positives": pa.list_(pa.int32()),
    "negatives": pa.list_(pa.int32()),
}
_COUNT_ABOVE_FIELDS = {"positives_above": pa.int64(), "negatives_above": pa.int64()}
_SCORE_COUNTS_SCHEMA = pa.schema(_BAND_FIELDS | _COUNT_FIELDS | _COUNT_ABOVE_FIELDS)


class Metric(NamedTuple):
    """A metric computed as a sum over distinct scores, divided by a function of the class sizes.

    `terms` takes the positive and negative counts at each score, then the cumulative counts at or
    above it (true and false positives). `divisor` is a SQL expression over the `positives` and
    `negatives` totals; the metric is null when it evaluates to 0.
    """

    name: str
    terms: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    divisor: str


ROC_AUC = Metric(
    "roc_auc", lambda pos, neg, tp, _: neg * (tp - pos / 2), "positives * negatives"
)
AVERAGE_PRECISION = Metric(
    "average_precision", lambda pos, _, tp, fp: pos * tp / (tp + fp), "positives"
)


def gain_importance(model: Forest, space: FeatureSpace) -> dict[str, float]:
    """Return each feature's fraction of the total split gain, or all zeros without any splits."""
    column_features = space.column_features
    column_gains = np.bincount(
        model.columns.ravel(), model.gains.ravel(), len(column_features)
    )
    importances = dict.fromkeys(space.names, 0.0)
    for feature, gain in zip(column_features, column_gains / (column_gains.sum() or 1)):
        importances[feature] += float(gain)
    return importances


def permutation_importance(
    model: Model,
    data: TrainingData,
    label: str,
    n_shuffles: int,
    seed: int,
    metrics: Sequence[Metric] = (ROC_AUC,),
) -> DataFrame:
    """Compute the drop in each metric when a feature is permuted across the members of `data`.

    Returns one row per `metric` and `feature`, with the unshuffled `baseline` and the mean and
    population standard deviation of the drop as `perm_mean` and `perm_std`. All three are null if
    the metric is undefined. Uplift models are evaluated on each member's observed arm. Features
    that the model does not use are never permuted and have an importance of exactly 0.
    """
    # Decimal sums are exact, so tied importances stay tied and share a rank on every run.
    mean_sql = "double(avg(cast(loss AS decimal(16, 14))))"
    feature_names = array_of(map(literal, data.space.names))
    return (
        shuffled_metrics(model, data, label, n_shuffles, seed, metrics)
        .groupBy("metric", "shuffle")
        .agg(
            *exprs(
                "map_from_entries(collect_list(struct(feature, value))) AS by_feature"
            )
        )
        .selectExpr("*", f"by_feature[{_UNSHUFFLED}] AS baseline")
        .selectExpr("*", f"posexplode({feature_names}) AS (number, feature)")
        .selectExpr("*", "baseline - coalesce(by_feature[number], baseline) AS loss")
        .groupBy("metric", "feature")
        .agg(
            *exprs(
                "max(baseline) AS baseline",
                f"{mean_sql} AS perm_mean",
                "stddev_pop(loss) AS perm_std",
            )
        )
    )


def shuffled_metrics(
    model: Model,
    data: TrainingData,
    label: str,
    n_shuffles: int,
    seed: int,
    metrics: Sequence[Metric],
) -> DataFrame:
    """Compute the exact `value` per `metric`, `shuffle` and permuted `feature` index.

    Feature index -1 is the unshuffled baseline. Each shuffle reassigns members to random groups, so
    any member can receive any other member's value. Scores from all groups are then aggregated by
    score band, and the partial results are summed across bands.
    """
    n_members = data.rows.count()
    used_columns = model.used_columns
    n_groups, n_bands = (
        max(1, math.ceil(n_members / size)) for size in (GROUP_MEMBERS, BAND_MEMBERS)
    )
    feature_indices = {name: idx for idx, name in enumerate(data.space.names)}
    feature_columns: dict[int, list[int]] = {_UNSHUFFLED: []}
    for column, name in enumerate(data.space.column_features):
        if column in used_columns:
            feature_columns.setdefault(feature_indices[name], []).append(column)
    count_scores = partial(
        _count_shuffled_scores,
        model,
        feature_columns,
        _band_edges(model, data, n_bands),
        seed,
    )
    uniform_sql = keyed_uniform(seed, "shuffle", "shuffle", "bigint(member_id)")
    divisor_cases = " ".join(
        f"WHEN {literal(metric.name)} THEN {metric.divisor}" for metric in metrics
    )
    return (
        data.rows.selectExpr(
            "member_id", "outreach", "design", f"{label} = 1 AS positive"
        )
        .selectExpr("*", f"explode(sequence(0, {n_shuffles - 1})) AS shuffle")
        .selectExpr("*", f"int({uniform_sql} * {n_groups}) AS group")
        .repartitionById(n_shuffles * n_groups, expr(f"shuffle * {n_groups} + group"))
        .sortWithinPartitions("member_id")
        .mapInArrow(count_scores, from_arrow_schema(_SCORE_COUNTS_SCHEMA))
        .groupBy(*_BAND_FIELDS)
        .applyInArrow(
            lambda score_counts: _aggregate_band(score_counts, metrics),
            "feature int, shuffle int, metric string, "
            "part double, positives double, negatives double",
        )
        .groupBy("metric", "feature", "shuffle")
        .agg(
            *exprs(
                *(
                    f"sum({name}) AS {name}"
                    for name in ("part", "positives", "negatives")
                )
            )
        )
        .selectExpr("*", f"try_divide(part, CASE metric {divisor_cases} END) AS value")
    )


def _band_edges(model: Model, data: TrainingData, n_bands: int) -> np.ndarray:
    """Return approximate score quantiles as band edges. They affect skew, but not the result."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "score": _select_observed_arm(
                        model.predict(design_matrix(batch)), batch
                    )
                }
            )

    probabilities = [band / n_bands for band in range(1, n_bands)]
    scores_df = data.rows.select("outreach", "design").mapInArrow(
        score_batches, "score double"
    )
    return np.array(
        scores_df.approxQuantile("score", probabilities, 0.25 / n_bands)
        if probabilities
        else []
    )


def _select_observed_arm(
    outputs: np.ndarray, members: pa.Table | pa.RecordBatch
) -> np.ndarray:
    """Return each member's prediction for their observed arm, or the model's only output."""
    return np.where(
        members.column("outreach").to_numpy(), outputs[:, -1], outputs[:, 0]
    )


def _count_shuffled_scores(
    model: Model,
    feature_columns: dict[int, list[int]],
    band_edges: np.ndarray,
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a `_SCORE_COUNTS_SCHEMA` batch per feature for one (shuffle, group) partition."""
    if not (batches := list(batches)):
        return
    members = pa.Table.from_batches(batches)
    shuffle = members.column("shuffle")[0].as_py()
    group = members.column("group")[0].as_py()
    is_positive = members.column("positive").to_numpy()
    rescore = _make_rescorer(model, design_matrix(members))
    bands = np.arange(len(band_edges) + 1)

    for feature, columns in feature_columns.items():
        rng = np.random.default_rng([seed, shuffle, group, feature + 1])
        donors = rng.permutation(len(members))
        score_counts = _count_by_score(
            _select_observed_arm(rescore(columns, donors), members),
            is_positive,
            ~is_positive,
        )
        offsets = np.array(
            [0, *np.searchsorted(score_counts[0], band_edges), len(score_counts[0])]
        )
        keys = [np.full(len(bands), feature), np.full(len(bands), shuffle), bands]
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values) for values in score_counts
        ]
        counts_above = [
            counts.sum() - np.append(0, np.cumsum(counts))[offsets[1:]]
            for counts in score_counts[1:]
        ]
        yield pa.record_batch(
            keys + list_arrays + counts_above, names=_SCORE_COUNTS_SCHEMA.names
        ).cast(_SCORE_COUNTS_SCHEMA)


def _make_rescorer(
    model: Model, design: np.ndarray
) -> Callable[[list[int], np.ndarray], np.ndarray]:
    """Return a function that predicts with `columns` permuted: row i reads from row `donors[i]`."""
    if isinstance(model, ArmModels):
        rescorers = [_make_rescorer(arm_model, design) for arm_model in model]
        return lambda *args: np.hstack([rescore(*args) for rescore in rescorers])
    if isinstance(model, Forest):
        model, values = model.on_bins(to_column_major(design))
        return partial(_rescore_trees, model, values, *model.margins_by_column(values))
    return partial(_rescore_members, model, design, model.predict(design))


def _rescore_trees(
    model: Forest,
    values: np.ndarray,
    margins: np.ndarray,
    shares: np.ndarray,
    columns: list[int],
    donors: np.ndarray,
) -> np.ndarray:
    """Rescore a forest with `columns` permuted. Only trees that split on these columns and rows
    whose bins changed are re-evaluated, since no other output can change."""
    tree_mask = np.isin(model.columns, columns).any(axis=1)
    original = values[columns]
    margins = margins.copy()
    changed_rows = np.flatnonzero((original != original[:, donors]).any(axis=0))
    row_values = values.take(changed_rows, axis=1)
    # Summing the per-column margins in `shares` would double-count trees that split on two columns.
    old_margins = (
        shares[columns[0], changed_rows]
        if len(columns) == 1
        else model.margins(row_values, tree_mask)
    )
    row_values[columns] = original[:, donors[changed_rows]]
    margins[changed_rows] += model.margins(row_values, tree_mask) - old_margins
    return sigmoid(model.base_margin + margins)[:, None]


def _rescore_members(
    model: Model,
    design: np.ndarray,
    outputs: np.ndarray,
    columns: list[int],
    donors: np.ndarray,
) -> np.ndarray:
    """Recompute predictions only for rows whose values change when `columns` are permuted."""
    original = design[:, columns]
    outputs = outputs.copy()
    for chunk in split_into_chunks(
        np.flatnonzero((original != original[donors]).any(axis=1))
    ):
        if len(chunk):
            shuffled = design[chunk]
            shuffled[:, columns] = original[donors[chunk]]
            outputs[chunk] = model.predict(shuffled)
    return outputs


def _aggregate_band(score_counts: pa.Table, metrics: Sequence[Metric]) -> pa.Table:
    """Return one row per metric with the band's partial sum (`part`) and class counts."""
    flattened = (
        pc.list_flatten(score_counts.column(name)).to_numpy() for name in _COUNT_FIELDS
    )
    class_counts = [
        counts[::-1].astype(float) for counts in _count_by_score(*flattened)[1:]
    ]
    cumulative = [
        pc.sum(score_counts[name]).as_py() + np.cumsum(counts)
        for name, counts in zip(_COUNT_ABOVE_FIELDS, class_counts)
    ]
    keys = {name: score_counts[name][0].as_py() for name in ("feature", "shuffle")}
    return pa.table(
        {
            name: pa.array([value] * len(metrics), pa.int32())
            for name, value in keys.items()
        }
        | {
            "metric": [metric.name for metric in metrics],
            "part": [
                metric.terms(*class_counts, *cumulative).sum() for metric in metrics
            ],
            "positives": [class_counts[0].sum()] * len(metrics),
            "negatives": [class_counts[1].sum()] * len(metrics),
        }
    )


def _count_by_score(
    scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    return (
        unique_scores,
        np.bincount(inverse, positives),
        np.bincount(inverse, negatives),
    )
