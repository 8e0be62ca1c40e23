"""Uplift metrics: the churn reduction from outreach, overall and among top-scored members.

Outreach was not randomized, so each member is weighted by the inverse probability of their arm
(inverse propensity weighting, IPW). Operators take a DataFrame with `member_id`, `churn`,
`outreach`, `e_hat` and `score`, and a list `by` of grouping columns, so that a single query plan
can evaluate any number of policies.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from staylift.functions.scores import ARM_WEIGHT
from staylift.functions.sql import exprs, literal, partition_by, quote
from staylift.operators.ordering import FINE_GRID, Ordering

SCORE_DESC_KEYS = ("-score", "member_id")

# Per-row contributions to each arm's total weight and weighted churn count.
WEIGHT_SUMS = {
    "n0_eff": f"if(outreach = 0, {ARM_WEIGHT}, 0D)",
    "n1_eff": f"if(outreach = 1, {ARM_WEIGHT}, 0D)",
    "churned0": f"if(outreach = 0 AND churn = 1, {ARM_WEIGHT}, 0D)",
    "churned1": f"if(outreach = 1 AND churn = 1, {ARM_WEIGHT}, 0D)",
}

# Per-row contributions to the unweighted counts by outreach (t) and churn (y).
OUTCOME_COUNTS = {
    f"n_t{t}y{y}": f"bigint(outreach = {t} AND churn = {y})"
    for t in (0, 1)
    for y in (0, 1)
}

# Maximum error at any point of an estimated curve, as a fraction of the member count.
CURVE_ERROR = 0.002


def sum_exprs(exprs_by_name: Mapping[str, str]) -> list[str]:
    """Build a `sum(expression) AS name` aggregate for each named expression."""
    return [f"sum({expr}) AS {name}" for name, expr in exprs_by_name.items()]


def with_uplift(totals: DataFrame, min_arm_weight: float) -> DataFrame:
    """Derive `uplift` and members `saved` from `n` and the `WEIGHT_SUMS` columns.

    Both are 0 if either arm's weight is below `min_arm_weight`, as its churn rate is unreliable.
    """
    has_min_weight = f"least(n0_eff, n1_eff) >= {literal(float(min_arm_weight))}"
    churn_rate_diff = (
        "coalesce(try_divide(churned0, n0_eff) - try_divide(churned1, n1_eff), 0D)"
    )
    return (
        totals.selectExpr("*", f"if({has_min_weight}, {churn_rate_diff}, 0D) AS uplift")
        .selectExpr("*", "uplift * n AS saved")
        .drop("churned0", "churned1")
    )


def overall_uplift(
    df: DataFrame, by: Sequence[str], min_arm_weight: float
) -> DataFrame:
    """Compute IPW uplift and outcome counts per group. Supports streaming DataFrames."""
    totals = df.groupBy(*map(quote, by)).agg(
        *exprs("count(*) AS n", *sum_exprs(WEIGHT_SUMS | OUTCOME_COUNTS))
    )
    return with_uplift(totals, min_arm_weight).selectExpr(
        *map(quote, by), "n", "n0_eff", "n1_eff", "uplift", "saved", *OUTCOME_COUNTS
    )


def observed_outcomes(members: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute counts, label rates and the unweighted churn difference between arms per group."""
    counts = members.groupBy(*map(quote, by)).agg(
        *exprs(
            "count(*) AS n_members",
            *sum_exprs(OUTCOME_COUNTS),
            "avg(churn) AS churn_rate",
            "avg(outreach) AS outreach_rate",
        )
    )
    return counts.selectExpr(
        "*",
        "try_divide(n_t0y1, n_t0y0 + n_t0y1) - try_divide(n_t1y1, n_t1y0 + n_t1y1) AS raw_uplift",
    )


def uplift_at_percents(
    scored: DataFrame, by: Sequence[str], percents: Sequence[int], min_arm_weight: float
) -> DataFrame:
    """Compute uplift, members saved and supporting counts for each group's top `k_pct` percent."""
    ordering = Ordering(
        scored, by, SCORE_DESC_KEYS, WEIGHT_SUMS | OUTCOME_COUNTS, FINE_GRID
    )
    points = ordering.locate(100, _target_count_expr("point / 100"))
    cutoffs = ordering.resolve(
        points.filter(f"point IN ({', '.join(map(str, percents))})")
    )
    return with_uplift(
        cutoffs.withColumnRenamed("rank", "n"), min_arm_weight
    ).selectExpr(
        *map(quote, by),
        "point AS k_pct",
        *("n", "uplift", "saved", "n0_eff", "n1_eff"),
        *OUTCOME_COUNTS,
    )


def uplift_by_decile(
    predictions: DataFrame, by: Sequence[str], min_arm_weight: float
) -> DataFrame:
    """Compare mean `p0`, `p1` and uplift with weighted outcomes per predicted uplift decile.

    Deciles are not cumulative. An arm without members has a null churn rate.
    """
    predicted = {
        "predicted_p0": "p0",
        "predicted_p1": "p1",
        "predicted_uplift": "p0 - p1",
    }
    scored = predictions.withColumn("score", *exprs("p0 - p1"))
    deciles = Ordering(
        scored, by, SCORE_DESC_KEYS, predicted | WEIGHT_SUMS, FINE_GRID
    ).slices(10)
    decile_stats = deciles.selectExpr(
        *map(quote, by),
        "slice + 1 AS decile",
        "n",
        *(f"{name} / n AS {name}" for name in predicted),
        *WEIGHT_SUMS,
        *(f"try_divide(churned{arm}, n{arm}_eff) AS observed_p{arm}" for arm in (0, 1)),
    )
    observed = with_uplift(decile_stats, min_arm_weight).drop("saved")
    return observed.withColumnRenamed("uplift", "observed_uplift")


def qini_curves(
    scored: DataFrame,
    by: Sequence[str],
    bins: int,
    min_arm_weight: float,
    tallies: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute members `saved` by contacting each group's top `n`, and the `saved_random` baseline.

    Returns `bins + 1` rows per group, for fractions `x` from 0 to 1, even if several share an `n`.
    `tallies` maps column names to extra expressions to sum over the top `n` in the same scan.
    """
    tallies = dict(tallies or {})
    ordering = Ordering(scored, by, SCORE_DESC_KEYS, WEIGHT_SUMS | tallies, FINE_GRID)
    cutoffs = ordering.resolve(
        ordering.locate(bins, _target_count_expr(_share_expr(bins)))
    )
    return _build_curves(cutoffs, by, bins, min_arm_weight, *tallies)


def estimated_qini_curves(
    scored: DataFrame, by: Sequence[str], bins: int, min_arm_weight: float
) -> DataFrame:
    """Approximate `qini_curves` to within `CURVE_ERROR`, using cell totals instead of sorted rows.

    Including part of a cell changes an arm's churn rate by at most the cell's weight divided by
    the cumulative weight before it. Where that bound is small enough, the point is linearly
    interpolated; otherwise, mostly in small groups, it is computed exactly. The last point of the
    curve is always exact.
    """
    ordering = Ordering(scored, by, SCORE_DESC_KEYS, WEIGHT_SUMS, FINE_GRID)
    error_bound = " + ".join(
        f"try_divide(n{arm}_eff_within, n{arm}_eff_before)" for arm in (0, 1)
    )
    points = ordering.locate(bins, _target_count_expr(_share_expr(bins))).selectExpr(
        "*",
        "(rank - rows_before) / cell_rows AS part",
        f"least(n0_eff_before, n1_eff_before) >= {literal(float(min_arm_weight))} "
        f"AND rank * ({error_bound}) <= {literal(CURVE_ERROR)} * group_rows AS is_light",
    )
    can_interpolate = "part = 1 OR is_light IS TRUE"
    point_cols = [*map(quote, by), "point", "rank", "group_rows"]
    interpolated = points.filter(can_interpolate).selectExpr(
        *point_cols,
        *(f"{name}_before + part * {name}_within AS {name}" for name in WEIGHT_SUMS),
    )
    exact = ordering.resolve(points.filter(f"NOT ({can_interpolate})"))
    cutoffs = interpolated.union(exact.selectExpr(*point_cols, *WEIGHT_SUMS))
    return _build_curves(cutoffs, by, bins, min_arm_weight)


def curve_areas(curves: DataFrame, by: Sequence[str], *extra_aggs: str) -> DataFrame:
    """Compute the area between each curve and the random baseline using the trapezoidal rule.

    `auqc` is `auqc_raw` normalized by the members saved by contacting everyone. `extra_aggs` are
    additional aggregate expressions over the curve's columns, passed through unchanged.
    """
    window = f"OVER ({partition_by(by)} ORDER BY bin)"
    width = f"(coalesce(lead(x) {window}, x) - coalesce(lag(x) {window}, x)) / 2"
    return (
        curves.selectExpr("*", f"{width} AS width")
        .groupBy(*map(quote, by))
        .agg(
            *exprs(
                "max(n) AS n_members",
                "max_by(uplift, bin) AS overall_uplift",
                "sum((saved - saved_random) * width) AS auqc_raw",
                *extra_aggs,
            )
        )
        .selectExpr(
            "*", "auqc_raw / greatest(1e-9D, abs(overall_uplift * n_members)) AS auqc"
        )
    )


def _share_expr(bins: int) -> str:
    # Multiply by the step size: dividing by `bins` could change how exact halves are rounded.
    return f"if(point = {bins}, 1D, point * {literal(1 / bins)})"


def _target_count_expr(share: str) -> str:
    return f"greatest(1, rint({share} * group_rows))"


def _build_curves(
    cutoffs: DataFrame,
    by: Sequence[str],
    bins: int,
    min_arm_weight: float,
    *extra_cols: str,
) -> DataFrame:
    full_frame = (
        "ORDER BY point ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return with_uplift(
        cutoffs.withColumnRenamed("rank", "n"), min_arm_weight
    ).selectExpr(
        *map(quote, by),
        "point AS bin",
        f"{_share_expr(bins)} AS x",
        *("n", "uplift", "saved"),
        f"last(saved) OVER ({partition_by(by)} {full_frame}) * {_share_expr(bins)} AS saved_random",
        *extra_cols,
    )
