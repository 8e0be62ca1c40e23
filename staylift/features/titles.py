"""Page title vocabulary and the distribution of member visits across titles.

Titles are matched exactly, and a null title is treated as an empty string.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from staylift.frames import checkpointed
from staylift.functions.concentration import concentration_measures
from staylift.functions.sql import exprs, quote
from staylift.functions.text import title_slug
from staylift.operators.ordering import Ordering


@dataclass(frozen=True)
class Vocabulary:
    """The titles used for per-title features, fixed at training time and reused for scoring."""

    titles: Sequence[str]
    slugs: Sequence[str]

    @classmethod
    def of(cls, web_events: DataFrame) -> Vocabulary:
        """Build a vocabulary of all titles visited by any member, in code point order.

        Each title becomes a column. If that makes the table too wide, select a subset with the
        `titles` setting, or use the `agg_only` web mode or this module's long-format tables.
        """
        return cls.chosen(_select_member_visits(web_events))

    @classmethod
    def chosen(cls, titles: DataFrame) -> Vocabulary:
        """Build a vocabulary from the distinct values of `title`, in code point order."""
        slugs = (
            titles.select("title")
            .distinct()
            .selectExpr("*", f"{title_slug('title')} AS slug")
        )
        rows = sorted(slugs.collect())
        return cls([row.title for row in rows], [row.slug for row in rows])

    def column_names(self, metric: str) -> list[str]:
        """Return a case-insensitively unique column name per title, e.g. `web_title_cnt__Sleep`."""
        slug_counts: Counter[str] = Counter()
        names = []
        for slug in self.slugs:
            slug_counts[slug.lower()] += 1
            occurrence = slug_counts[slug.lower()]
            names.append(
                f"web_title_{metric}{occurrence if occurrence > 1 else ''}__{slug}"
            )
        return names


def build_vocabulary_table(web_events: DataFrame) -> DataFrame:
    """Return each title's position, slug, column name and visit count, for any vocabulary size."""
    visit_counts = (
        _select_member_visits(web_events)
        .groupBy("title")
        .agg(*exprs("count(*) AS visits"))
    )
    # Ids increase monotonically after a global sort, giving each title a numeric sort key.
    sorted_titles = checkpointed(
        visit_counts.orderBy("title").selectExpr(
            "*",
            f"{title_slug('title')} AS slug",
            "monotonically_increasing_id() AS place",
        )
    )
    rank_groups = sorted_titles.selectExpr(
        "*", "explode(array(NULL, lower(slug))) AS shared_slug"
    )
    return (
        Ordering(rank_groups, ["shared_slug"], ["place"])
        .ranked()
        .groupBy("title", "slug", "visits")
        .agg(
            *exprs(
                "int(max(rank) FILTER (WHERE shared_slug IS NULL)) AS position",
                "max(rank) FILTER (WHERE shared_slug IS NOT NULL) AS copy",
            )
        )
        .selectExpr(
            "title",
            "position",
            "slug",
            "concat('web_title_cnt', if(copy > 1, string(copy), ''), '__', slug) AS column_name",
            "visits",
        )
    )


def compare_title_coverage(
    training_events: DataFrame, scoring_events: DataFrame
) -> DataFrame:
    """Count visits per title in both cohorts and flag titles that are missing or extra in scoring."""
    training = _select_member_visits(training_events).selectExpr(
        "title", "true AS in_training"
    )
    scoring = _select_member_visits(scoring_events).selectExpr(
        "title", "false AS in_training"
    )
    return (
        training.unionByName(scoring)
        .groupBy("title")
        .agg(
            *exprs(
                "count_if(in_training) AS train_visits",
                "count_if(NOT in_training) AS scoring_visits",
            )
        )
        .selectExpr(
            "*",
            "CASE WHEN scoring_visits = 0 THEN 'missing' WHEN train_visits = 0 THEN 'extra' "
            "ELSE 'both' END AS status",
        )
    )


def with_title_concentration(members: DataFrame, web_events: DataFrame) -> DataFrame:
    """Add the entropy, top shares and Gini of each member's visits, for any vocabulary size.

    Per-title visit counts are run-length encoded first. A member with S visits has at most
    sqrt(2 S) distinct counts, which bounds the size of the collected array.
    """
    visits = _select_member_visits(web_events)
    vocabulary_size = visits.select("title").distinct().count()
    visit_histograms = (
        visits.groupBy("member_id", "title")
        .agg(*exprs("count(*) AS visits"))
        .groupBy("member_id", "visits")
        .agg(*exprs("count(*) AS titles"))
        .groupBy("member_id")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(visits, titles))) AS _runs",
                "sum(visits * titles) AS _total",
            )
        )
    )
    return members.join(visit_histograms, "member_id", "left").selectExpr(
        *map(quote, members.columns),
        *concentration_columns("_runs", "_total", vocabulary_size),
    )


def concentration_columns(
    runs_col: str, total_col: str, vocabulary_size: int
) -> list[str]:
    """Return the `concentration_measures` expressions aliased to their feature names."""
    measures = concentration_measures(runs_col, total_col, vocabulary_size)
    return [f"{sql} AS web_title_{name}" for name, sql in measures.items()]


def _select_member_visits(web_events: DataFrame) -> DataFrame:
    visits = web_events.filter("member_id IS NOT NULL")
    return visits.selectExpr("member_id", "coalesce(title, '') AS title")
