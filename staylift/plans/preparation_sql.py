"""DuckDB SQL equivalents of the deterministic `preparation` jobs, using the default settings."""

from staylift.plans.features_sql import (
    MEMBER_FEATURE_TABLE,
    SCORING_FEATURE_TABLE,
    TITLE_VOCABULARY,
)
from staylift.plans.ingest_sql import clean_table_sql


def _unpivot_numeric_features(table: str) -> str:
    """Return SQL that unpivots a feature table to one row per input row and numeric feature."""
    excluded_columns = (
        "'member_id', 'churn', 'outreach', 'plan_tier', 'web_title_counts', "
        "'signup_date', 'first_claim_date', 'last_claim_date'"
    )
    return f"""(
    SELECT member_id, feature, value FROM (
        UNPIVOT (
            SELECT member_id, coalesce(COLUMNS(lambda c: c NOT IN ({excluded_columns}))::DOUBLE, 0) AS '\\0'
            FROM {table}
        ) ON COLUMNS(* EXCLUDE (member_id)) INTO NAME feature VALUE value
    )
    UNION ALL
    SELECT member_id, column_name, web_title_counts[position] FROM {table}, ({TITLE_VOCABULARY}))"""


MODEL_FRAME = f"""
WITH labelled AS MATERIALIZED ({MEMBER_FEATURE_TABLE})
SELECT member_id, churn, outreach, coalesce(plan_tier, 'NA') AS plan_tier,
    list(value ORDER BY feature) AS numeric_values
FROM churn_labels JOIN {_unpivot_numeric_features("labelled")} USING (member_id) GROUP BY ALL
"""

STANDARDIZE_FEATURES = f"""
WITH labelled AS MATERIALIZED ({MEMBER_FEATURE_TABLE}),
to_score AS MATERIALIZED ({SCORING_FEATURE_TABLE}),
train AS (
    SELECT feature, avg(value) AS mean, min(value) AS low, max(value) AS high,
        CASE WHEN low = high THEN 1 ELSE stddev_pop(value) END AS scale
    FROM {_unpivot_numeric_features("labelled")} GROUP BY feature
),
scoring AS (
    SELECT feature, min(value) AS low, max(value) AS high
    FROM {_unpivot_numeric_features("to_score")} GROUP BY feature
)
SELECT feature, mean, scale,
    (train.low - mean) / scale AS train_min_z, (train.high - mean) / scale AS train_max_z,
    (scoring.low - mean) / scale AS scoring_min_z, (scoring.high - mean) / scale AS scoring_max_z
FROM train LEFT JOIN scoring USING (feature)
"""

ONE_HOT_ENCODING = f"""
WITH plans AS (
    SELECT 'train' AS cohort, member_id, coalesce(plan_tier, 'NA') AS category FROM churn_labels
    UNION ALL SELECT 'scoring', member_id, coalesce(plan_tier, 'NA')
    FROM {clean_table_sql("scoring_members", "signup_date")}
),
known AS (SELECT list_sort(list(DISTINCT category)) AS names FROM plans WHERE cohort = 'train')
SELECT cohort, member_id, category,
    list_transform(names, lambda name: (name = category)::INT) AS indicators
FROM plans, known
"""

CLASS_WEIGHTS = """
SELECT member_id,
    count(*) OVER () / (2 * count(*) OVER (PARTITION BY outreach)) AS propensity_weight,
    count(*) OVER (PARTITION BY outreach) / (2 * count(*) OVER (PARTITION BY outreach, churn))
        AS arm_weight,
    CASE WHEN churn = 0 THEN 1
        ELSE greatest(1, sum(1 - churn) OVER ()) / greatest(1, sum(churn) OVER ()) END AS net_weight
FROM churn_labels
"""
