"""Streaming aggregations for per-member engagement and campaign uplift.

Spark partially aggregates map-side before the shuffle, so hot keys stay cheap. Only keys updated
in a micro-batch are written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staylift.features.app import session_count_exprs
from staylift.features.members import with_disengagement_flags
from staylift.filesystem import PathLike
from staylift.functions.sql import exprs
from staylift.functions.text import contains_keyword
from staylift.functions.times import recency_days
from staylift.operators.policies import CONFIG
from staylift.operators.uplift import OUTCOME_COUNTS, overall_uplift
from staylift.settings import DEFAULTS, Settings
from staylift.sources.versioned import KeyedTable
from staylift.streaming.runner import StreamingTable


def live_app_engagement(
    sessions: DataFrame, folder: PathLike, settings: Settings = DEFAULTS
) -> StreamingTable:
    """Track app session counts, active days and last session time for each member in the stream."""
    count_exprs = session_count_exprs(settings.features)
    totals = (
        sessions.filter("member_id IS NOT NULL")
        .groupBy("member_id")
        .agg(
            *exprs(
                *(f"{sql} AS {name}" for name, sql in count_exprs.items()),
                # Streaming has no exact distinct count. This set grows per day, not per event.
                "bigint(size(collect_set(date(event_ts)))) AS app_active_days",
                "max(event_ts) AS last_session_ts",
            )
        )
        .selectExpr(
            "member_id",
            "total_app_sessions",
            "app_active_days",
            "app_night_sessions",
            "app_early_sessions",
            "app_late_sessions",
            "last_session_ts",
        )
    )
    return _build_upsert_table(totals, folder, ["member_id"])


def live_health_visits(
    visits: DataFrame,
    members: DataFrame,
    folder: PathLike,
    settings: Settings = DEFAULTS,
) -> StreamingTable:
    """Track the health content visit ratio for each visitor in the static `members` table."""
    is_health = contains_keyword("lowered", settings.features.health_keywords)
    totals = (
        visits.filter("member_id IS NOT NULL")
        .selectExpr("member_id", "lower(title) AS lowered")
        .groupBy("member_id")
        .agg(
            *exprs(
                "count(*) AS total_web_visits",
                f"count_if({is_health}) AS web_health_visits",
            )
        )
        .selectExpr("*", "web_health_visits / total_web_visits AS web_health_ratio")
    )
    table = _build_upsert_table(totals, folder, ["member_id"])
    return table._replace(read=lambda: table.read().join(members, "member_id", "semi"))


def live_disengagement(
    sessions: DataFrame,
    visits: DataFrame,
    members: DataFrame,
    folder: PathLike,
    settings: Settings = DEFAULTS,
) -> StreamingTable:
    """Flag members of the static `members` table who are inactive in both app and web streams.

    Totals are stored for every key and joined to `members` at read time. Members without events
    therefore count as non-users, and members added later keep their earlier events.
    """

    def with_flags(totals: DataFrame) -> DataFrame:
        recency = recency_days("last_digital_ts", settings.features)
        return with_disengagement_flags(
            totals.selectExpr("*", f"{recency} AS days_since_last_digital"),
            settings.features,
        )

    events = sessions.select("member_id", "event_ts").union(
        visits.select("member_id", "event_ts")
    )
    totals = (
        events.filter("member_id IS NOT NULL")
        .groupBy("member_id")
        .agg(
            *exprs(
                "count(*) AS total_digital_interactions",
                "max(event_ts) AS last_digital_ts",
            )
        )
    )
    table = _build_upsert_table(totals, folder, ["member_id"])

    def read() -> DataFrame:
        member_totals = members.select("member_id").join(
            table.read(), "member_id", "left"
        )
        return with_flags(member_totals.fillna(0, ["total_digital_interactions"]))

    return table._replace(read=read)


def live_ipw_uplift(
    outcomes: DataFrame, folder: PathLike, settings: Settings = DEFAULTS
) -> StreamingTable:
    """Track a campaign's inverse propensity weighted uplift per stored model as outcomes arrive."""
    estimates = overall_uplift(outcomes, CONFIG, settings.policies.min_arm_weight)
    return _build_upsert_table(estimates.drop(*OUTCOME_COUNTS), folder, CONFIG)


def _build_upsert_table(
    totals: DataFrame, folder: PathLike, keys: Sequence[str]
) -> StreamingTable:
    """Build a streaming table that upserts the updated totals from each micro-batch."""
    table = KeyedTable(totals.sparkSession, folder, totals.schema, keys)
    return StreamingTable(totals, folder, table.upsert, table.read)
