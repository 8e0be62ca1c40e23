"""Feature ranking and rank aggregation. These tables have one row per feature."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from staylift.frames import union_all
from staylift.functions.sql import array_of, literal, partition_by, sum_of


def average_rank(importance: str, by: Sequence[str] = ()) -> str:
    """Build a 1-based descending rank expression that averages ties and preserves nulls."""
    window = f"OVER ({partition_by(by)} ORDER BY {importance} DESC NULLS LAST)"
    return f"if({importance} IS NULL, NULL, (rank() {window} + count({importance}) {window}) / 2)"


def ordinal_rank(importance: str) -> str:
    """Build a 0-based descending rank expression that breaks ties by feature name."""
    return f"row_number() OVER (ORDER BY {importance} DESC NULLS LAST, feature) - 1"


def join_importance_views(views: Mapping[str, DataFrame], column: str) -> DataFrame:
    """Pivot to one row per `feature` in any view, with each view's `column` named after it."""
    stacked_df = union_all(
        view.selectExpr("feature", f"{literal(name)} AS view", column)
        for name, view in views.items()
    )
    return stacked_df.groupBy("feature").pivot("view", list(views)).max(column)


def with_mean_rank(importances: DataFrame, ranks: Mapping[str, str]) -> DataFrame:
    """Add a column per rank expression, plus `rank_mean`, the mean of the non-null ranks."""
    rank_sum = sum_of(f"coalesce({name}, 0)" for name in ranks)
    non_null_count = sum_of(f"int({name} IS NOT NULL)" for name in ranks)
    ranked_df = importances.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in ranks.items())
    )
    return ranked_df.selectExpr(
        "*", f"try_divide({rank_sum}, {non_null_count}) AS rank_mean"
    )


def select_top_features(
    ranking: DataFrame, count: int, by: str = "rank_mean"
) -> DataFrame:
    """Return the top `count` features by ascending rank, nulls last, breaking ties by name."""
    return ranking.orderBy(ranking[by].asc_nulls_last(), "feature").limit(count)


def best_features(
    ranking: DataFrame, available: Sequence[str], count: int
) -> list[str]:
    """Return the names of up to `count` top-ranked features from `available`.

    The ranking may come from another dataset. If it contains none of the available features, fall
    back to their input order.
    """
    matched_df = ranking.filter(
        f"array_contains({array_of(map(literal, available))}, feature)"
    )
    return [
        row.feature for row in select_top_features(matched_df, count).collect()
    ] or list(available[:count])
