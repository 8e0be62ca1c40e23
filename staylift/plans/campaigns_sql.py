"""DuckDB SQL reference queries for the `campaigns` jobs, using the default settings."""

from staylift.plans.evaluation_sql import (
    DEFAULT_SCORES,
    POLICY_LEADERBOARD,
    POLICY_SCORES,
    PRIORITY_SCORES,
    qini_curves_sql,
)

_RANK = (
    "row_number() OVER (PARTITION BY k_features, model ORDER BY score DESC, member_id)"
)


def _smoothed_curve_sql(scores: str) -> str:
    return f"""(
    WITH net AS MATERIALIZED (
        SELECT *, saved - saved_random AS net_saved FROM {qini_curves_sql(scores, 200)}
    ),
    averaged AS (
        SELECT k_features, model, centre AS bin, avg(net_saved) AS smoothed
        FROM net JOIN (
            SELECT centre, least(200, greatest(0, centre + step)) AS bin
            FROM range(201) AS centres(centre), range(-4, 5) AS steps(step)
        ) USING (bin)
        GROUP BY ALL
    )
    SELECT net.*, smoothed,
        max(smoothed) OVER (PARTITION BY k_features, model ORDER BY bin) AS running_max
    FROM net JOIN averaged USING (k_features, model, bin))"""


def _knee_points_sql(scores: str) -> str:
    return f"""(
    SELECT * FROM (
        SELECT *, (running_max - min(running_max) OVER curve)
            / greatest(1e-12, max(running_max) OVER curve - min(running_max) OVER curve) AS y
        FROM {_smoothed_curve_sql(scores)} WINDOW curve AS (PARTITION BY k_features, model)
    )
    QUALIFY row_number() OVER (PARTITION BY k_features, model ORDER BY y - x DESC, bin) = 1)"""


def _roi_sql(scores: str) -> str:
    return f"""(
    SELECT ltv, cost, k_features, model, variant, bin, x, n, saved, net_saved,
        (n * cost)::DOUBLE AS spend, saved * ltv - spend AS profit, profit / spend AS roi
    FROM {_knee_points_sql(scores)},
        (VALUES (50), (100), (150)) AS member_values(ltv), (VALUES (2), (4), (6)) AS costs(cost))"""


MARGINAL_SCORE_CURVE = f"""
SELECT k_features, model, {_RANK} AS n, member_id, score FROM {DEFAULT_SCORES}
"""

SMOOTHED_NET_CURVE = f"""
SELECT k_features, model, bin, x, net_saved, smoothed, running_max FROM {_smoothed_curve_sql(DEFAULT_SCORES)}
"""

KNEE_POINT = f"SELECT k_features, model, bin, x, n, saved, net_saved FROM {_knee_points_sql(DEFAULT_SCORES)}"

ROI_GRID = f"SELECT * EXCLUDE (variant) FROM {_roi_sql(DEFAULT_SCORES)}"

PROFIT_CURVE = f"""
WITH sizes AS (SELECT k_features, model, {_RANK} AS n_contacted FROM {DEFAULT_SCORES}),
points AS (
    SELECT k_features, model, covered, arg_min(saved, bin) AS saved FROM (
        SELECT *, floor(x * max(n) OVER (PARTITION BY k_features, model))::BIGINT AS covered
        FROM {qini_curves_sql(DEFAULT_SCORES, 200)}
    ) GROUP BY ALL
)
SELECT s.k_features, s.model, ltv, cost, n_contacted, saved,
    saved * ltv - n_contacted * cost AS profit
FROM sizes s
ASOF JOIN points p ON s.k_features = p.k_features AND s.model = p.model AND n_contacted <= covered,
    (VALUES (50, 6), (100, 4), (150, 2)) AS prices(ltv, cost)
"""

_WINNER_SCORES = f"""(
    SELECT * FROM {POLICY_SCORES}
    SEMI JOIN (SELECT * FROM ({POLICY_LEADERBOARD}) WHERE position = 1)
    USING (k_features, model, variant))"""

CAMPAIGN_SIZING = f"SELECT * EXCLUDE (bin) FROM {_roi_sql(_WINNER_SCORES)}"

STORED_TOP_N_LIST = f"""
SELECT k_features, model, {_RANK} AS rank, member_id, score AS prioritization_score
FROM {PRIORITY_SCORES} QUALIFY rank <= 1550
"""

STORED_TOP_PERCENT_LIST = f"""
SELECT k_features, model, member_id, score AS uplift_score, {_RANK} AS rank,
    10 * rank <= 3 * count(*) OVER (PARTITION BY k_features, model) AS recommended_outreach
FROM {POLICY_SCORES} WHERE alpha = 1
"""
