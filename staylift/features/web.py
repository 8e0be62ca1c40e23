"""Web usage features: page content, URLs, activity and recency per member."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staylift.features.activity import (
    ACTIVE_DAYS_IN_PERIOD,
    PERIOD,
    aggregate_member_activity,
)
from staylift.features.titles import Vocabulary, concentration_columns
from staylift.frames import broadcast_if_small, create_small_df
from staylift.functions.numeric import safe_ratio
from staylift.functions.sql import exprs, literal, quote, sum_of
from staylift.functions.text import (
    contains_keyword,
    path_depth,
    url_domain,
    url_origin,
    url_path,
)
from staylift.functions.times import recency_days
from staylift.settings import FeatureSettings

# 2^14 HyperLogLog registers: about 0.8% standard error, and nearly exact at low cardinality.
URL_SKETCH_BITS = 14

# A title's index and visit count are packed into one long, with this many low bits for the count.
_VISIT_BITS = 43


class WebMode(NamedTuple):
    """Selects the per-title features to build in addition to the web aggregates."""

    counts: bool = False
    ratios: bool = False
    concentration: bool = False


WEB_MODES = {
    "agg_only": WebMode(),
    "counts": WebMode(counts=True),
    "ratios": WebMode(ratios=True),
    "counts+conc": WebMode(counts=True, concentration=True),
}


def web_mode(name: str) -> WebMode:
    """Look up a web mode by name, raising `ValueError` if it is unknown."""
    if name not in WEB_MODES:
        raise ValueError(
            f"Unknown web mode {name!r}; choose one of {', '.join(WEB_MODES)}."
        )
    return WEB_MODES[name]


def build_vocabulary(web_events: DataFrame, settings: FeatureSettings) -> Vocabulary:
    """Build the vocabulary from `settings.titles` if set, else all titles; empty for `agg_only`."""
    if not any(web_mode(settings.web_mode)):
        return Vocabulary((), ())
    if settings.titles:
        titles = create_small_df(
            web_events.sparkSession, zip(settings.titles), "title string"
        )
        return Vocabulary.chosen(titles)
    return Vocabulary.of(web_events)


def topic_columns(settings: FeatureSettings) -> dict[str, tuple[str, ...]]:
    """Map each topic's visit count column name to its keywords."""
    return {f"web_{topic.name}_visits": topic.keywords for topic in settings.topics}


def with_web_aggregates(
    members: DataFrame,
    web_events: DataFrame,
    settings: FeatureSettings,
    vocabulary: Vocabulary,
) -> DataFrame:
    """Add the features common to all modes, plus `web_title_counts` for `expand_title_features`."""
    members = with_url_profile(members, web_events)
    return with_content_features(
        members, web_events, settings, vocabulary, and_activity=True
    )


def with_web_activity(
    members: DataFrame, web_events: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Add visit and active day counts, their daily rates, and recency."""
    activity = aggregate_member_activity(web_events, {"_visits": "count(*)"}, "_days")
    return members.join(activity, "member_id", "left").selectExpr(
        *map(quote, members.columns), *_activity_columns(settings)
    )


def with_url_structure(visits: DataFrame) -> DataFrame:
    """Add each `url`'s domain, path depth and length; a null URL is treated as an empty string."""
    return (
        visits.selectExpr("*", "coalesce(url, '') AS _address")
        .selectExpr("*", f"{url_origin('_address')} AS _origin")
        .selectExpr("*", f"{url_path('_address', '_origin')} AS _path")
        .selectExpr(
            *map(quote, visits.columns),
            f"{url_domain('_origin')} AS url_domain",
            f"{path_depth('_path')} AS url_depth",
            "length(_address) AS url_len",
        )
    )


def with_url_profile(members: DataFrame, web_events: DataFrame) -> DataFrame:
    """Add distinct URL and domain counts, mean path depth and mean URL length.

    Null URLs are excluded from the distinct URL count but treated as empty strings in the others.
    """
    profile = (
        with_url_structure(
            web_events.groupBy("member_id", "url").agg(*exprs("count(*) AS visits"))
        )
        .groupBy("member_id")
        .agg(
            *exprs(
                "count(url) AS unique_urls_visited",
                "count(DISTINCT url_domain) AS unique_domains",
                "sum(visits * url_depth) / sum(visits) AS avg_url_depth",
                "sum(visits * url_len) / sum(visits) AS avg_url_len",
            )
        )
    )
    return _join_with_zeros(members, profile)


def with_url_estimate(members: DataFrame, web_events: DataFrame) -> DataFrame:
    """Add total visits and approximate distinct URLs, shuffling one small HLL sketch per member."""
    # Hash the URLs first: the sketch skips empty strings, which must count as a distinct URL.
    sketch = f"hll_sketch_agg(if(url IS NULL, NULL, xxhash64(url)), {URL_SKETCH_BITS})"
    estimates = web_events.groupBy("member_id").agg(
        *exprs(
            "count(*) AS total_web_visits",
            f"hll_sketch_estimate({sketch}) AS unique_urls_estimate",
        )
    )
    return _join_with_zeros(members, estimates)


def with_content_features(
    members: DataFrame,
    web_events: DataFrame,
    settings: FeatureSettings,
    vocabulary: Vocabulary | None = None,
    and_activity: bool = False,
) -> DataFrame:
    """Add page title features: diversity, health-related visits and their trend, and topic counts.

    A visit counts towards every topic it matches. Given a vocabulary, this also adds the
    `web_title_counts` array of visits per title, which excludes out-of-vocabulary titles.
    `and_activity` adds the columns of `with_web_activity`, reusing the same scan and shuffles.
    """
    topics = topic_columns(settings)
    keywords_by_flag = {"is_health": settings.health_keywords}
    keywords_by_flag |= {f"is_{name}": keywords for name, keywords in topics.items()}
    count_exprs = {
        "unique_titles_visited": "count(*)",
        "web_health_visits": "sum(if(is_health, visits, 0))",
        "web_other_visits": "sum(if(is_health, 0, visits))",
        "web_health_early": "sum(if(is_health, early_visits, 0))",
        "web_health_late": "sum(if(is_health, late_visits, 0))",
        **{name: f"sum(if(is_{name}, visits, 0))" for name in topics},
    }
    title_filter = "FILTER (WHERE title IS NOT NULL)"
    agg_exprs = [f"{sql} {title_filter} AS {name}" for name, sql in count_exprs.items()]
    select_exprs = [f"coalesce({name}, 0) AS {name}" for name in count_exprs]
    titles = vocabulary.titles if vocabulary else ()
    if vocabulary:
        # The list is bounded: each member has at most one entry per vocabulary title.
        packed_entries = (
            f"collect_list(shiftleft(bigint(slot), {_VISIT_BITS}) + visits)"
        )
        agg_exprs.append(f"sort_array({packed_entries}) AS _visited")
        select_exprs.append(
            f"{_sparse_to_dense('_visited', len(titles))} AS web_title_counts"
        )
    if and_activity:
        agg_exprs += [
            f"sum(visits) {title_filter} AS _visits",
            "sum(days) FILTER (WHERE title IS NULL) AS _days",
            "max(last_event) AS last_event",
        ]
        select_exprs = _activity_columns(settings) + select_exprs
    visits = _with_keyword_flags(
        _count_visits_per_title(web_events, settings, and_activity),
        keywords_by_flag,
        titles,
    )
    total_visits = "web_health_visits + web_other_visits"
    return (
        members.join(
            visits.groupBy("member_id").agg(*exprs(*agg_exprs)), "member_id", "left"
        )
        .selectExpr(*map(quote, members.columns), *select_exprs)
        .selectExpr(
            "*",
            f"{safe_ratio('web_health_visits', total_visits)} AS web_health_ratio",
            f"{safe_ratio('web_other_visits', total_visits)} AS web_other_ratio",
            "web_health_late - web_health_early AS web_health_late_minus_early",
            f"bigint({sum_of(topics)}) AS topic_engagement",
        )
    )


def with_vocabulary_concentration(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the entropy, top shares and Gini of `web_title_counts`."""
    nonzero_counts = "sort_array(array_remove(web_title_counts, 0L))"
    runs = f"transform({nonzero_counts}, visits -> named_struct('visits', visits, 'titles', 1L))"
    return (
        _with_title_total(df)
        .withColumn("_runs", expr(runs))
        .selectExpr(
            *map(quote, df.columns),
            *concentration_columns("_runs", "_total", len(vocabulary.titles)),
        )
    )


def with_title_ratios(df: DataFrame) -> DataFrame:
    """Add `web_title_ratios`, each title's share of the visits in `web_title_counts`."""
    ratios = (
        "transform(web_title_counts, n -> n / greatest(_total, 1)) AS web_title_ratios"
    )
    return _with_title_total(df).selectExpr("* EXCEPT (_total)", ratios)


def expand_title_features(
    df: DataFrame, vocabulary: Vocabulary, mode: WebMode
) -> DataFrame:
    """Replace `web_title_counts` with one column for each per-title feature enabled by `mode`."""
    if mode.concentration:
        df = with_vocabulary_concentration(df, vocabulary)
    select_exprs = [quote(name) for name in df.columns if name != "web_title_counts"]
    if mode.counts:
        names = vocabulary.column_names("cnt")
        select_exprs += [
            f"web_title_counts[{index}] AS {name}" for index, name in enumerate(names)
        ]
    if mode.ratios:
        df = _with_title_total(df)
        select_exprs += [
            f"web_title_counts[{index}] / greatest(_total, 1) AS {name}"
            for index, name in enumerate(vocabulary.column_names("ratio"))
        ]
    return df.selectExpr(*select_exprs)


def _activity_columns(settings: FeatureSettings) -> list[str]:
    return [
        "coalesce(_visits, 0) AS total_web_visits",
        "coalesce(_days, 0) AS web_active_days",
        "int(_visits IS NOT NULL) AS has_web_usage",
        f"{recency_days('last_event', settings)} AS days_since_last_web_visit",
        f"coalesce(_days, 0) / {settings.window_days} AS web_visits_per_day",
        f"coalesce(_visits, 0) / {settings.window_days} AS web_sessions_per_day",
    ]


def _count_visits_per_title(
    web_events: DataFrame, settings: FeatureSettings, include_periods: bool
) -> DataFrame:
    """Aggregate by member and title, and optionally also by member and period with a null title."""
    visits = web_events.selectExpr(
        "member_id", "event_ts", "coalesce(title, '') AS title", f"{PERIOD} AS period"
    )
    keys = ["member_id", "title"]
    grouping_sets = visits.groupingSets(
        [keys, ["member_id", "period"]], *keys, "period"
    )
    return (grouping_sets if include_periods else visits.groupBy(*keys)).agg(
        *exprs(
            "count(*) AS visits",
            f"count_if(event_ts < {literal(settings.late_from)}) AS early_visits",
            f"count_if(event_ts >= {literal(settings.late_from)}) AS late_visits",
            f"{ACTIVE_DAYS_IN_PERIOD} AS days",
            "max(event_ts) AS last_event",
        )
    )


def _sparse_to_dense(entries: str, size: int) -> str:
    """Return SQL that unpacks sorted (index, count) entries into `size` counts; null gives zeros."""
    prev_entry = f"coalesce(get({entries}, place - 1), -1L)"
    gap = f"int(shiftright(entry, {_VISIT_BITS}) - shiftright({prev_entry}, {_VISIT_BITS})) - 1"
    pad_entry = f"(entry, place) -> concat(array_repeat(0L, {gap}), array(entry % {1 << _VISIT_BITS}))"
    dense_prefix = f"coalesce(flatten(transform({entries}, {pad_entry})), array())"
    return f"slice(concat({dense_prefix}, array_repeat(0L, {size})), 1, {size})"


def _with_keyword_flags(
    visits: DataFrame,
    keywords_by_flag: Mapping[str, Sequence[str]],
    known_titles: Sequence[str],
) -> DataFrame:
    """Add a flag per keyword list and the vocabulary index (`slot`) of each known title.

    Flags for known titles are precomputed in a lookup table; only other titles are matched per row.
    """
    match_exprs = {
        name: contains_keyword("lowered", keywords)
        for name, keywords in keywords_by_flag.items()
    }
    title_lookup = (
        create_small_df(
            visits.sparkSession, enumerate(known_titles), "slot int, title string"
        )
        .selectExpr("*", "lower(title) AS lowered")
        .selectExpr(
            "slot",
            "title",
            *(f"{sql} AS known_{name}" for name, sql in match_exprs.items()),
        )
    )
    return (
        visits.join(
            broadcast_if_small(title_lookup, len(known_titles)), "title", "left"
        )
        .selectExpr("*", "if(slot IS NULL, lower(title), NULL) AS lowered")
        .selectExpr(
            "*",
            *(f"coalesce(known_{n}, {sql}) AS {n}" for n, sql in match_exprs.items()),
        )
    )


def _with_title_total(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", "aggregate(web_title_counts, 0L, (sum, n) -> sum + n) AS _total"
    )


def _join_with_zeros(members: DataFrame, metrics: DataFrame) -> DataFrame:
    metric_cols = [name for name in metrics.columns if name != "member_id"]
    return members.join(metrics, "member_id", "left").fillna(0, metric_cols)
