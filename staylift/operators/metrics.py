"""Exact ranking metrics and quantiles for many groups at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staylift.frames import checkpointed
from staylift.functions.sql import array_of, exprs, literal, quote
from staylift.operators.ordering import FINE_GRID, Ordering

SUMMARY_PERCENTILES = (0, 1, 5, 50, 95, 99, 100)

# Maximum rank error of an approximate quantile, as a fraction of the group's row count.
QUANTILE_RANK_ERROR = 0.0005


def classification_metrics(
    df: DataFrame, by: Sequence[str], score: str, label: str
) -> DataFrame:
    """Compute `n`, `n_positive`, ROC `auc` and `average_precision` per group, without binning.

    Rows with a null label are not counted, but their group still appears in the result. Tied scores
    get half credit in the AUC and share one threshold for precision. Undefined metrics are null.
    """
    thresholds = df.groupBy(*map(quote, by), *exprs(f"{score} AS threshold")).agg(
        *exprs(
            f"count_if({label} = 1) AS positives", f"count_if({label} = 0) AS negatives"
        )
    )
    cumulative_df = Ordering(
        checkpointed(thresholds),
        by,
        ["-threshold"],
        {"true_alarms": "positives", "false_alarms": "negatives"},
    ).ranked()
    concordant_pairs = "sum(negatives * (true_alarms - positives / 2))"
    precision = "try_divide(true_alarms, true_alarms + false_alarms)"
    return cumulative_df.groupBy(*map(quote, by)).agg(
        *exprs(
            "coalesce(sum(positives + negatives), 0) AS n",
            "coalesce(sum(positives), 0) AS n_positive",
            f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives)) AS auc",
            f"try_divide(sum(positives * {precision}), sum(positives)) AS average_precision",
        )
    )


def describe_values(
    df: DataFrame, by: Sequence[str], row_key: Sequence[str]
) -> DataFrame:
    """Summarize `value` per group: count, exact interpolated quantiles, mean, std and positives.

    `row_key` uniquely identifies rows within a group, so heavily repeated values can be split
    across cells.
    """
    position = "point / 100 * (group_rows - 1)"
    ordering = Ordering(df, by, ["value", *row_key], grid=FINE_GRID)
    adjacent_ranks = ordering.locate(
        100, f"1 + floor({position})", f"1 + ceil({position})"
    )
    fraction = f"max({position} - floor({position}))"
    quantiles = (
        ordering.resolve(adjacent_ranks.filter(f"point IN {SUMMARY_PERCENTILES}"))
        .groupBy(*map(quote, by), "point")
        .agg(*exprs(f"min(value) + (max(value) - min(value)) * {fraction} AS quantile"))
    )
    # `value` is null in quantile rows and `point` in data rows, so one aggregation handles both.
    return (
        df.select(*map(quote, by), "value")
        .unionByName(quantiles, allowMissingColumns=True)
        .groupBy(*map(quote, by))
        .agg(
            *exprs(
                "count(value) AS n",
                *(
                    f"max(quantile) FILTER (WHERE point = {percent}) AS q{percent:02d}"
                    for percent in SUMMARY_PERCENTILES
                ),
                "avg(value) AS mean",
                "stddev_pop(value) AS std",
                "count_if(value > 0) AS n_positive",
                "try_divide(count_if(value > 0), count(value)) AS share_positive",
            )
        )
    )


def estimate_quantiles(
    df: DataFrame, by: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Compute the count and approximate quantile of `value` per group and `pct` in one pass."""
    fractions = array_of(literal(percent / 100) for percent in percents)
    sketch = f"percentile_approx(value, {fractions}, {round(1 / QUANTILE_RANK_ERROR)})"
    return (
        df.groupBy(*map(quote, by))
        .agg(*exprs("count(value) AS n", f"{sketch} AS estimates"))
        .selectExpr("*", f"posexplode({array_of(map(str, percents))}) AS (point, pct)")
        .selectExpr(*map(quote, by), "pct", "n", "estimates[point] AS value")
    )
