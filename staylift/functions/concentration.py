"""Concentration metrics for the distribution of a member's visits over a title vocabulary."""

from __future__ import annotations

import math

from staylift.functions.numeric import safe_ratio
from staylift.functions.sql import literal


def concentration_measures(
    runs: str, total: str, vocabulary_size: int
) -> dict[str, str]:
    """Return expressions for entropy, top shares and the Gini coefficient, keyed by metric name.

    `runs` holds run-length encoded visit counts as an ascending array of `(visits, titles)`, where
    `titles` is the number of titles with that visit count. `total` is the total number of visits.
    Unvisited titles are omitted and accounted for through `vocabulary_size`. All metrics are 0 for
    a member with no visits.
    """
    share = f"(run.visits / {total})"
    entropy = (
        f"aggregate({runs}, 0D, (sum, run) -> sum - run.titles * {share} * ln({share}))"
    )
    top1 = safe_ratio(f"try_element_at({runs}, -1).visits", total)
    top3 = safe_ratio(
        _weighted_sum_desc(runs, "greatest(0, least(run.titles, 3 - seen.titles))"),
        total,
    )
    gini_sum = _weighted_sum_desc(
        runs, f"run.titles * ({vocabulary_size} - 2 * seen.titles - run.titles)"
    )
    return {
        "entropy": f"coalesce({entropy}, 0D)",
        "entropy_norm": safe_ratio(entropy, literal(math.log(max(1, vocabulary_size)))),
        "top1_share": top1,
        "top3_share": top3 if vocabulary_size >= 3 else top1,
        "gini": safe_ratio(gini_sum, f"{literal(float(vocabulary_size))} * {total}"),
    }


def _weighted_sum_desc(runs: str, weight: str) -> str:
    """Sum `visits * weight` in descending visit order; `seen.titles` counts preceding titles."""
    return (
        f"aggregate(reverse({runs}), named_struct('titles', 0L, 'sum', 0D), "
        "(seen, run) -> named_struct("
        f"'titles', seen.titles + run.titles, 'sum', seen.sum + double(run.visits) * {weight}), "
        "seen -> seen.sum)"
    )
