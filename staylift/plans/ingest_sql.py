"""DuckDB SQL equivalents of the `ingest` jobs, over views named after the input tables."""


def parse_key_sql(column: str = "member_id") -> str:
    """Return SQL that parses a string key as BIGINT, or null if invalid."""
    trimmed = f"trim({column}, ' ')"
    return f"""CASE WHEN regexp_full_match({trimmed}, '[+-]?[0-9]{{1,18}}([.][0-9]+)?')
        THEN try_cast(split_part({trimmed}, '.', 1) AS BIGINT) END"""


def parse_timestamp_sql(column: str) -> str:
    """Return SQL that parses a string column as TIMESTAMP, or null if invalid."""
    trimmed = f"trim({column}, ' ')"
    pattern = (
        "[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
    )
    return f"""CASE WHEN regexp_full_match({trimmed}, '{pattern}') AND {trimmed} >= '0001'
        THEN try_cast({trimmed} AS TIMESTAMP) END"""


def clean_table_sql(table: str, time_column: str) -> str:
    """Return SQL that parses a scoring table's key and timestamp, dropping invalid-key rows."""
    return f"""(
    SELECT * REPLACE ({parse_key_sql()} AS member_id, {parse_timestamp_sql(time_column)} AS {time_column})
    FROM {table} WHERE {parse_key_sql()} IS NOT NULL)"""


SCORING_EVENTS = f"""
SELECT 'scoring_app_usage' AS table_name, member_id, event_ts
FROM {clean_table_sql("scoring_app_usage", "event_ts")}
UNION ALL SELECT 'scoring_web_visits', member_id, event_ts
FROM {clean_table_sql("scoring_web_visits", "event_ts")}
UNION ALL SELECT 'scoring_claims', member_id, diagnosis_date
FROM {clean_table_sql("scoring_claims", "diagnosis_date")}
"""

CLEAN_SCORING_EVENTS = f"""
SELECT *, event_ts::DATE AS event_date, hour(event_ts)::INT AS event_hour FROM ({SCORING_EVENTS})
"""

SCORING_KEY_SHIFT = f"""
WITH members AS (SELECT DISTINCT member_id FROM {clean_table_sql("scoring_members", "signup_date")}),
log_keys AS (SELECT DISTINCT table_name, member_id FROM ({SCORING_EVENTS})),
anchors AS (
    SELECT unnest([min(member_id), max(member_id), 1]) AS anchor FROM log_keys GROUP BY table_name
),
deltas AS (
    SELECT 0::BIGINT AS delta
    UNION SELECT (SELECT min(member_id) FROM members) - anchor FROM anchors
),
matches AS (
    SELECT delta, table_name FROM deltas, log_keys
    WHERE member_id + delta IN (SELECT member_id FROM members)
)
SELECT delta,
    count(*) FILTER (table_name = 'scoring_app_usage') AS app_overlap,
    count(*) FILTER (table_name = 'scoring_web_visits') AS web_overlap,
    count(*) FILTER (table_name = 'scoring_claims') AS claims_overlap,
    count(table_name) AS total_overlap,
    row_number() OVER (ORDER BY count(table_name) DESC, delta) = 1 AS chosen
FROM deltas LEFT JOIN matches USING (delta) GROUP BY delta
"""
