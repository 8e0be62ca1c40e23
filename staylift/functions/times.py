"""Day differences between TIMESTAMP_NTZ values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from staylift.functions.sql import literal
from staylift.settings import FeatureSettings


def whole_days_until(timestamp: str, anchor: datetime) -> str:
    """Count the 24-hour periods from `timestamp` to `anchor`, rounded down.

    An hour before the anchor gives 0 and an hour after it gives -1, unlike `datediff` or
    `timestampdiff`. The timestamp is shifted back by the offset that puts the anchor just before
    midnight, so that a calendar-day difference gives the count.
    """
    since_midnight = anchor - datetime.combine(anchor.date(), time.min)
    offset_micros = since_midnight // timedelta(microseconds=1) + 1
    shifted_date = f"date({timestamp} - INTERVAL {offset_micros} MICROSECONDS)"
    return f"bigint(datediff({literal(anchor.date())}, {shifted_date}) - 1)"


def recency_days(timestamp: str, settings: FeatureSettings) -> str:
    """Count whole days from `timestamp` to the window end; null gives `missing_recency_days`."""
    days = whole_days_until(timestamp, settings.window_end)
    return f"coalesce({days}, {settings.missing_recency_days}L)"
