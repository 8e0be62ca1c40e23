"""DuckDB SQL reference queries for the exact `evaluation` jobs, using the default settings."""

from staylift.plans.quality_sql import OUTCOME_COUNTS


def clip_sql(probability: str, epsilon: str) -> str:
    """Build a SQL expression that clips a probability to [epsilon, 1 - epsilon]."""
    return f"least(greatest({probability}, {epsilon}::DOUBLE), 1 - {epsilon}::DOUBLE)"


_RISK = clip_sql("p0", "1e-6")
_PROPENSITY = clip_sql("e_hat", "1e-3")

# Stored predictions with an inverse propensity weight for the observed arm and 0 for the other.
WEIGHTED_PREDICTIONS = f"""(
    SELECT *, (1 - outreach) / (1 - {_PROPENSITY}) AS w0, outreach / {_PROPENSITY} AS w1
    FROM past_predictions)"""

POLICY_SCORES = f"""(
    SELECT * REPLACE (alpha::DOUBLE AS alpha),
        coalesce((p0 - p1) * pow({_RISK}, alpha::DOUBLE), {_RISK}) AS score
    FROM {WEIGHTED_PREDICTIONS}, (
        VALUES ('BASE', 0), ('CHURN_INTENSITY=0.2', 0.2), ('CHURN_INTENSITY=0.6', 0.6),
            ('CHURN_INTENSITY=1.0', 1.0), ('CHURN_INTENSITY=1.2', 1.2),
            ('CHURN_INTENSITY=1.5', 1.5), ('RISK_p0', NULL)
    ) AS variants(variant, alpha))"""

DEFAULT_SCORES = f"(SELECT * FROM {POLICY_SCORES} WHERE alpha = 1.5)"

PRIORITY_SCORES = f"""(
    SELECT *, p0 - p1 AS tau, greatest(0, (p0 - p1) * pow(p0, 1.5)) AS score
    FROM (SELECT * REPLACE ({_RISK} AS p0, {clip_sql("p1", "1e-6")} AS p1) FROM past_predictions))"""

_UPLIFT = (
    "CASE WHEN least(n0_eff, n1_eff) < 30 THEN 0 ELSE y0 / n0_eff - y1 / n1_eff END"
)


def _cutoff_totals_sql(scores: str, points: str) -> str:
    """Build SQL that sums each policy's top-scored rows at each `bin` and share `x` in `points`."""
    return f"""(
    WITH prefixes AS (
        SELECT k_features, model, variant, count(*) OVER best AS n,
            sum(w0) OVER best AS n0_eff, sum(w0 * churn) OVER best AS y0,
            sum(w1) OVER best AS n1_eff, sum(w1 * churn) OVER best AS y1,
            (sum((1 - outreach) * (1 - churn)) OVER best)::BIGINT AS n_t0y0,
            (sum((1 - outreach) * churn) OVER best)::BIGINT AS n_t0y1,
            (sum(outreach * (1 - churn)) OVER best)::BIGINT AS n_t1y0,
            (sum(outreach * churn) OVER best)::BIGINT AS n_t1y1
        FROM {scores}
        WINDOW best AS (PARTITION BY k_features, model, variant ORDER BY score DESC, member_id)
    ),
    wanted AS (
        SELECT k_features, model, variant, bin, x,
            greatest(1, round_even(x * members, 0))::BIGINT AS n
        FROM (SELECT k_features, model, variant, max(n) AS members FROM prefixes GROUP BY ALL),
            ({points})
    )
    SELECT *, {_UPLIFT} AS uplift, uplift * n AS saved
    FROM wanted JOIN prefixes USING (k_features, model, variant, n))"""


def qini_curves_sql(scores: str, bins: int) -> str:
    """Build SQL for each policy's Qini curve of members saved, with the random baseline."""
    points = f"SELECT range::INT AS bin, range * (1::DOUBLE / {bins}) AS x FROM range({bins + 1})"
    return f"""(
    SELECT *, arg_max(saved, bin) OVER (PARTITION BY k_features, model, variant) * x AS saved_random
    FROM {_cutoff_totals_sql(scores, points)})"""


_THRESHOLD_COUNTS = """(
    WITH labelled AS (
        SELECT k_features, model, 'p0' AS prediction, p0 AS value,
            CASE WHEN outreach = 0 THEN churn END AS label FROM past_predictions
        UNION ALL SELECT k_features, model, 'p1', p1, CASE WHEN outreach = 1 THEN churn END
        FROM past_predictions
        UNION ALL SELECT k_features, model, 'e_hat', e_hat, outreach FROM past_predictions
    )
    SELECT *, count(label) OVER at_or_above AS flagged, sum(label) OVER at_or_above AS hits,
        count(label) OVER (PARTITION BY k_features, model, prediction, value) AS tied
    FROM labelled
    WINDOW at_or_above AS (PARTITION BY k_features, model, prediction ORDER BY value DESC))"""

# Computed from the rank sum of the positives (Mann-Whitney U), ranked in descending order.
ROC_AUC = f"""
SELECT k_features, model, prediction, count(label) AS n, count(*) FILTER (label = 1) AS n_positive,
    1 - (sum(flagged - (tied - 1) / 2) FILTER (label = 1) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * (n - n_positive), 0) AS auc
FROM {_THRESHOLD_COUNTS} GROUP BY k_features, model, prediction
"""

AVERAGE_PRECISION = f"""
SELECT k_features, model, prediction, count(label) AS n, count(*) FILTER (label = 1) AS n_positive,
    avg(hits / flagged) FILTER (label = 1) AS average_precision
FROM {_THRESHOLD_COUNTS} GROUP BY k_features, model, prediction
"""

SCORE_MEASURES = f"""
UNPIVOT (SELECT k_features, model, p0, p1, tau, score FROM {PRIORITY_SCORES})
ON p0, p1, tau, score INTO NAME measure VALUE value
"""

SCORE_DISTRIBUTION = f"""
SELECT k_features, model, measure, count(*) AS n, min(value) AS q00,
    quantile_cont(value, 0.01) AS q01, quantile_cont(value, 0.05) AS q05,
    quantile_cont(value, 0.50) AS q50, quantile_cont(value, 0.95) AS q95,
    quantile_cont(value, 0.99) AS q99, max(value) AS q100,
    avg(value) AS mean, stddev_pop(value) AS std,
    count(*) FILTER (value > 0) AS n_positive, n_positive / n AS share_positive
FROM ({SCORE_MEASURES}) GROUP BY k_features, model, measure
"""

DOUBLY_ROBUST_SAVINGS = f"""
SELECT member_id, k_features, model,
    mu0 - mu1 - w1 * (churn - mu1) + w0 * (churn - mu0) AS tau_saved,
    (tau_saved > 0)::INT AS proxy_label
FROM (SELECT *, {clip_sql("p0", "1e-5")} AS mu0, {clip_sql("p1", "1e-5")} AS mu1 FROM {WEIGHTED_PREDICTIONS})
"""

SCORE_VARIANTS = (
    f"SELECT member_id, k_features, model, variant, alpha, score FROM {POLICY_SCORES}"
)

IPW_UPLIFT = f"""
SELECT k_features, model, n, n0_eff, n1_eff, {_UPLIFT} AS uplift, uplift * n AS saved,
    n_t0y0, n_t0y1, n_t1y0, n_t1y1
FROM (
    SELECT k_features, model, count(*) AS n, sum(w0) AS n0_eff, sum(w1) AS n1_eff,
        sum(w0 * churn) AS y0, sum(w1 * churn) AS y1, {OUTCOME_COUNTS}
    FROM {WEIGHTED_PREDICTIONS} GROUP BY k_features, model
)
"""

BREAK_EVEN_COUNTS = f"""
SELECT k_features, model, variant, cost_ratio, count(*) FILTER (score > cost_ratio) AS n_members
FROM {POLICY_SCORES},
    (SELECT unnest([0, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2]::DOUBLE[]) AS cost_ratio)
GROUP BY ALL
"""

RISK_UPLIFT_QUADRANTS = """
SELECT k_features, model, p0 > risk_cutoff AS high_risk, p0 > p1 AS helped, risk_cutoff,
    count(*) AS n_members, count(*) / max(members) AS share,
    avg(p0) AS mean_p0, avg(p0 - p1) AS mean_tau
FROM past_predictions JOIN (
    SELECT k_features, model, avg(p0) AS risk_cutoff, count(*) AS members
    FROM past_predictions GROUP BY ALL
) USING (k_features, model)
GROUP BY ALL
"""

QINI_CURVE = f"""
SELECT k_features, model, bin, x, n, saved, saved_random FROM {qini_curves_sql(DEFAULT_SCORES, 100)}
"""

UPLIFT_AT_K_REPORT = f"""
SELECT k_features, model, bin AS k_pct, n, uplift, saved, n0_eff, n1_eff,
    n_t0y0, n_t0y1, n_t1y0, n_t1y1
FROM {_cutoff_totals_sql(DEFAULT_SCORES, "SELECT range::INT AS bin, range / 100 AS x FROM range(10, 51, 10)")}
"""

_POLICY_AUQC = f"""(
    SELECT k_features, model, variant,
        sum((saved - saved_random) * if(bin IN (0, 100), 0.005, 0.01)) AS auqc_raw,
        auqc_raw / greatest(1e-9, abs(arg_max(saved, bin))) AS auqc,
        arg_max(uplift, bin) AS overall_uplift,
        max(uplift) FILTER (bin = 10) AS uplift_10, max(saved) FILTER (bin = 10) AS saved_10,
        max(uplift) FILTER (bin = 30) AS uplift_30, max(saved) FILTER (bin = 30) AS saved_30
    FROM {qini_curves_sql(POLICY_SCORES, 100)} GROUP BY k_features, model, variant)"""

_LEADERBOARD_ORDER = "ORDER BY round(auqc, 9) DESC, k_features, model, variant"

AUQC_BY_POLICY = f"SELECT k_features, model, variant, auqc, auqc_raw, overall_uplift FROM {_POLICY_AUQC}"

POLICY_LEADERBOARD = f"""
SELECT * EXCLUDE (auqc_raw), (row_number() OVER ({_LEADERBOARD_ORDER}))::INT AS position
FROM {_POLICY_AUQC} JOIN (
    SELECT k_features, model, variant,
        count(*) FILTER (score > 0) AS n_positive, count(*) FILTER (score > 0.005) AS n_guarded
    FROM {POLICY_SCORES} GROUP BY ALL
) USING (k_features, model, variant)
"""

BEST_POLICY_PER_MODEL = f"""
SELECT model, k_features, variant, auqc FROM {_POLICY_AUQC}
QUALIFY row_number() OVER (PARTITION BY model {_LEADERBOARD_ORDER}) = 1
"""

BEST_K_PER_ALPHA = f"""
SELECT model, coalesce(try_cast(split_part(variant, '=', 2) AS DOUBLE), 0) AS alpha,
    k_features, auqc
FROM {_POLICY_AUQC} WHERE variant != 'RISK_p0'
QUALIFY row_number() OVER (PARTITION BY model, variant {_LEADERBOARD_ORDER}) = 1
"""

TOP_POLICY_THRESHOLDS = f"""
SELECT position, cost_ratio, k_features, model, variant, auqc, n_members
FROM ({POLICY_LEADERBOARD}) JOIN ({BREAK_EVEN_COUNTS}) USING (k_features, model, variant)
WHERE position <= 6
"""

CAMPAIGN_OUTCOME_VALIDATION = f"""
WITH ranked AS (
    SELECT *, (1 + 10 * (row_number() OVER (config ORDER BY p0 - p1 DESC, member_id) - 1)
        // count(*) OVER config)::INT AS decile
    FROM {WEIGHTED_PREDICTIONS} WINDOW config AS (PARTITION BY k_features, model)
)
SELECT k_features, model, decile, count(*) AS n, avg(p0) AS predicted_p0, avg(p1) AS predicted_p1,
    avg(p0 - p1) AS predicted_uplift, sum(w0) AS n0_eff, sum(w1) AS n1_eff,
    sum(w0 * churn) / nullif(n0_eff, 0) AS observed_p0,
    sum(w1 * churn) / nullif(n1_eff, 0) AS observed_p1,
    if(least(n0_eff, n1_eff) < 30, 0, observed_p0 - observed_p1) AS observed_uplift
FROM ranked GROUP BY k_features, model, decile
"""
