"""Deterministic stratified splits, folds, exact-size samples and class weights.

Members are sorted by a keyed hash, so results depend only on the seed and the member keys, never
on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from staylift.frames import collect_bounded
from staylift.functions.randomness import keyed_uniform
from staylift.functions.sql import array_of, exprs, literal, inline_rows
from staylift.operators.ordering import FINE_GRID, Ordering

# Encodes the four (churn, outreach) combinations as 0 to 3.
OUTCOME_STRATUM = "int(2 * churn + outreach)"

# Never broadcast a members table whose arrays hold more than this many values in total (32 MB).
MAX_BROADCAST_VALUES = 4_000_000


def shuffle_within_strata(
    members: DataFrame, strata: Mapping[str, str], seed: int
) -> DataFrame:
    """Assign each member a random position within their stratum, for each stratification.

    `strata` maps a name to an integer expression. The result has `member_id` and, per name,
    `<name>_place` (0-based) and `<name>_size`. Stratifications are shuffled independently.
    """
    draws = inline_rows(
        {
            "scheme": literal(name),
            "stratum": f"int({stratum})",
            "draw": keyed_uniform(seed, name, "bigint(member_id)"),
        }
        for name, stratum in strata.items()
    )
    ordering = Ordering(
        members.selectExpr("member_id", draws),
        ["scheme", "stratum"],
        ["draw", "member_id"],
    )
    pivot_exprs = (
        f"max({value}) FILTER (WHERE scheme = {literal(name)}) AS {name}_{suffix}"
        for name in strata
        for suffix, value in (("place", "rank - 1"), ("size", "group_rows"))
    )
    return ordering.ranked().groupBy("member_id").agg(*exprs(*pivot_exprs))


def with_holdout(
    members: DataFrame,
    stratum: str,
    fraction: float,
    seed: int,
    column: str = "held_out",
) -> DataFrame:
    """Flag `fraction` of each stratum as holdout, rounded to the nearest whole member."""
    stratified_df = members.selectExpr("*", f"{stratum} AS _stratum")
    random_key = keyed_uniform(seed, column, "bigint(member_id)")
    return (
        Ordering(stratified_df, ["_stratum"], [random_key, "member_id"])
        .ranked()
        .selectExpr(
            "*", f"rank <= rint(group_rows * {literal(float(fraction))}) AS {column}"
        )
        .drop("_stratum", "rank", "group_rows")
    )


def with_folds(
    members: DataFrame, n_folds: int, seed: int, array_length: int = 0
) -> DataFrame:
    """Assign `propensity_fold`, stratified by outreach, and `outcome_fold`, by both labels.

    Folds are 1-based and differ in size by at most one member per stratum. `outcome_place` is added
    for `inner_validation_condition`. `array_length` is the number of array elements per member.
    """
    positions = shuffle_within_strata(
        members, {"propensity": "outreach", "outcome": OUTCOME_STRATUM}, seed
    )
    assignments = positions.selectExpr(
        "member_id",
        f"int(propensity_place % {n_folds}) + 1 AS propensity_fold",
        f"int(outcome_place % {n_folds}) + 1 AS outcome_fold",
        "outcome_place",
    )
    if array_length and members.count() * array_length > MAX_BROADCAST_VALUES:
        # Force a sort-merge join: Spark sizes an array as one value and could broadcast gigabytes.
        assignments = assignments.hint("merge")
    return members.join(assignments, "member_id")


def inner_validation_condition(fold: int, n_folds: int, fraction: float) -> str:
    """Build a predicate selecting a stratified `fraction` of the members outside an outcome fold.

    Folds are assigned round-robin, so positions among the remaining members need no re-ranking.
    """
    excluded_before = f"(outcome_place + {n_folds - fold}) DIV {n_folds}"
    return systematic_sample_condition(f"(outcome_place - {excluded_before})", fraction)


def systematic_sample_condition(position: str, fraction: float) -> str:
    """Build a predicate selecting an evenly spaced `fraction` of 0-based positions."""
    step = literal(float(fraction))
    return f"floor(({position} + 1) * {step}) > floor({position} * {step})"


def sample_per_group(
    df: DataFrame, by: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample up to `size` members per group, uniformly and without replacement."""
    random_key = keyed_uniform(seed, "sample", *by, "bigint(member_id)")
    sampled_df = Ordering(df, by, [random_key, "member_id"], grid=FINE_GRID).head(size)
    return sampled_df.drop("rank", "group_rows")


def with_class_weights(members: DataFrame) -> DataFrame:
    """Add sample weights that correct for class imbalance.

    `propensity_weight` balances the two arms, and `arm_weight` balances churners and non-churners
    within an arm. `net_weight` scales churners to match the total weight of non-churners.
    """
    groups = members.groupBy("outreach", "churn").count()
    sizes = {
        (t, y): n
        for t, y, n in collect_bounded(groups, 4, "combinations of 0/1 labels")
    }

    def count(arms: Sequence[int], outcomes: Sequence[int]) -> int:
        return max(1, sum(sizes.get((t, y), 0) for t in arms for y in outcomes))

    labels = (0, 1)
    weight_fns = {
        "propensity_weight": lambda t, y: count(labels, labels)
        / (2 * count([t], labels)),
        "arm_weight": lambda t, y: count([t], labels) / (2 * count([t], [y])),
        "net_weight": lambda t, y: (
            count(labels, [0]) / count(labels, [1]) if y else 1.0
        ),
    }
    lookups = (
        f"{array_of(literal(fn(t, y)) for y in labels for t in labels)}[{OUTCOME_STRATUM}] AS {name}"
        for name, fn in weight_fns.items()
    )
    return members.selectExpr("*", *lookups)
