"""Lenient parsing of key and timestamp strings. Invalid values become null instead of raising."""

from __future__ import annotations

from staylift.functions.sql import literal

_KEY_PATTERN = r"\A *([+-]?[0-9]{1,18})(?:\.[0-9]+)? *\z"
_TIMESTAMP_PATTERN = (
    r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})? *\z"
)


def parse_key(text: str) -> str:
    """Parse an optionally signed integer of up to 18 digits, truncating decimals such as `12.7`."""
    return f"try_cast(regexp_extract({text}, {literal(_KEY_PATTERN)}, 1) AS bigint)"


def parse_time(text: str) -> str:
    """Parse a valid `yyyy-MM-dd`, optionally followed by a space or `T` and a valid `HH:mm:ss`.

    The regex validates the format, since the cast alone also accepts bare years, time zones and
    fractional seconds. The cast rejects dates and times that do not exist.
    """
    return f"if({text} RLIKE {literal(_TIMESTAMP_PATTERN)}, try_cast({text} AS timestamp_ntz), NULL)"
