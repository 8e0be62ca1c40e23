"""Aggregations shared by the app and web logs: event counts, active days and last event time."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from staylift.functions.sql import exprs

# Active days are stored as one bitmap per 64-day period. A distinct count shuffles a row per
# member and day twice; grouping by period leaves about one row per member after the first shuffle.
_EPOCH_DAY = "unix_date(date(event_ts))"
PERIOD = f"shiftright({_EPOCH_DAY}, 6)"
ACTIVE_DAYS_IN_PERIOD = f"bit_count(bit_or(shiftleft(1L, {_EPOCH_DAY} & 63)))"


def aggregate_member_activity(
    events: DataFrame, count_exprs: Mapping[str, str], active_days_col: str
) -> DataFrame:
    """Aggregate `count_exprs`, distinct days (as `active_days_col`) and `last_event` per member."""
    period_totals = events.groupBy("member_id", *exprs(PERIOD)).agg(
        *exprs(
            *(f"{sql} AS {name}" for name, sql in count_exprs.items()),
            f"{ACTIVE_DAYS_IN_PERIOD} AS {active_days_col}",
            "max(event_ts) AS last_event",
        )
    )
    sum_exprs = (f"sum({name}) AS {name}" for name in (*count_exprs, active_days_col))
    return period_totals.groupBy("member_id").agg(
        *exprs(*sum_exprs, "max(last_event) AS last_event")
    )
