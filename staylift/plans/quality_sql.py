"""DuckDB SQL equivalents of the `quality` jobs, using the default settings."""

from staylift.plans.features_sql import CROSS_CHANNEL_ENGAGEMENT, PRIORITY_CONDITIONS
from staylift.plans.ingest_sql import parse_key_sql, parse_timestamp_sql
from staylift.sources.tables import SCORING, TRAINING

OUTCOME_COUNTS = """
    count(*) FILTER (outreach = 0 AND churn = 0) AS n_t0y0,
    count(*) FILTER (outreach = 0 AND churn = 1) AS n_t0y1,
    count(*) FILTER (outreach = 1 AND churn = 0) AS n_t1y0,
    count(*) FILTER (outreach = 1 AND churn = 1) AS n_t1y1"""

LABEL_RATES = """
SELECT CASE WHEN tier IS NULL THEN 'all' ELSE 'plan_tier' END AS scope,
    coalesce(tier, 'all') AS segment,
    count(*) AS n_members, avg(churn) AS churn_rate, avg(outreach) AS outreach_rate
FROM (SELECT *, coalesce(plan_tier, 'NA') AS tier FROM churn_labels) GROUP BY ROLLUP (tier)
"""

LOG_KEY_COVERAGE = " UNION ALL ".join(f"""
SELECT '{log.name}' AS table_name, (SELECT count(*) FROM churn_labels) AS n_members,
    count(DISTINCT e.member_id) AS log_keys, count(DISTINCT m.member_id) AS matched_members,
    log_keys - matched_members AS orphan_keys
FROM {log.name} e LEFT JOIN churn_labels m ON m.member_id = e.member_id
""" for log in TRAINING.logs.values())

MEMBER_KEY_AUDIT = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, count(*) AS n_rows, count(DISTINCT {key}) AS unique_keys,
    n_rows - count({key}) AS missing_keys, n_rows - unique_keys AS duplicate_keys,
    (SELECT count(*) FROM (
        SELECT member_id FROM churn_labels INTERSECT SELECT {parse_key_sql()} FROM scoring_members
    )) AS shared_keys
FROM {table}
"""
    for table, key in (
        ("churn_labels", "member_id"),
        ("scoring_members", parse_key_sql()),
    )
)

DATETIME_AUDIT = " UNION ALL ".join(f"""
SELECT '{table.name}' AS table_name, '{table.time_column}' AS column_name, count(*) AS n_rows,
    n_rows - count({parse_timestamp_sql(table.time_column) if table in SCORING else table.time_column})
        AS n_bad,
    100 * n_bad / nullif(n_rows, 0) AS pct_bad
FROM {table.name}
""" for table in (*TRAINING, *SCORING))

_NULL_SHARES = " UNION ALL ".join(
    f"""
SELECT '{cohort}' AS cohort, '{table.name}' AS table_name, '{column}' AS column_name,
    count(*) FILTER ({column} IS NULL) AS n_null, n_null / count(*) AS null_share
FROM {table.name}
"""
    for cohort, tables in (("train", TRAINING), ("scoring", SCORING))
    for table in tables
    for column in table.types
)

MISSINGNESS_REPORT = f"""
SELECT cohort,
    (row_number() OVER (PARTITION BY cohort ORDER BY null_share DESC, table_name, column_name))::INT
        AS position,
    table_name, column_name, n_null, null_share
FROM ({_NULL_SHARES}) WHERE n_null > 0 QUALIFY position <= 12
"""

COHORT_OUTCOMES = f"""
SELECT clinical_cohort, recently_disengaged, count(*) AS n_members, {OUTCOME_COUNTS},
    avg(churn) AS churn_rate, avg(outreach) AS outreach_rate,
    avg(churn) FILTER (outreach = 0) - avg(churn) FILTER (outreach = 1) AS raw_uplift
FROM churn_labels
JOIN ({PRIORITY_CONDITIONS}) conditions USING (member_id)
JOIN ({CROSS_CHANNEL_ENGAGEMENT}) engagement USING (member_id)
GROUP BY clinical_cohort, recently_disengaged
"""
