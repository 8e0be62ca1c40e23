"""App usage features: session volume, timing and recency per member."""

from __future__ import annotations

from pyspark.sql import DataFrame

from staylift.features.activity import aggregate_member_activity
from staylift.functions.numeric import safe_ratio
from staylift.functions.sql import array_of, literal, quote
from staylift.functions.times import recency_days
from staylift.settings import FeatureSettings


def session_count_exprs(settings: FeatureSettings) -> dict[str, str]:
    """Return session count expressions by column name. Null timestamps count only in the total."""
    is_night = (
        f"array_contains({array_of(map(str, settings.night_hours))}, hour(event_ts))"
    )
    return {
        "total_app_sessions": "count(*)",
        "app_night_sessions": f"count_if({is_night})",
        "app_early_sessions": f"count_if(event_ts < {literal(settings.late_from)})",
        "app_late_sessions": f"count_if(event_ts >= {literal(settings.late_from)})",
    }


def with_app_features(
    members: DataFrame, app_events: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Add app volume, intensity, recency and the early-to-late trend in the observation window."""
    count_exprs = session_count_exprs(settings)
    totals = aggregate_member_activity(app_events, count_exprs, "app_active_days")
    return (
        members.join(totals, "member_id", "left")
        .selectExpr(
            *map(quote, members.columns),
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in (*count_exprs, "app_active_days")
            ),
            f"{recency_days('last_event', settings)} AS days_since_last_app_session",
        )
        .selectExpr(
            "*",
            "int(total_app_sessions > 0) AS has_app_usage",
            f"{safe_ratio('total_app_sessions', 'app_active_days')} AS sessions_per_active_day",
            f"app_active_days / {settings.window_days} AS app_visits_per_day",
            f"total_app_sessions / {settings.window_days} AS app_sessions_per_day",
            "int(app_early_sessions > 0 AND app_late_sessions > 0) AS app_active_both_periods",
            "app_late_sessions - app_early_sessions AS app_late_minus_early",
        )
    )
