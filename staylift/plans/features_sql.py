"""DuckDB SQL equivalents of the `features` jobs, using the default settings."""

from staylift.plans.ingest_sql import SCORING_KEY_SHIFT, clean_table_sql


def days_until(timestamp: str, end_date: str = "2025-07-16") -> str:
    """Return SQL for 24-hour periods from `timestamp` to the start of `end_date`, rounded down."""
    return f"floor(date_diff('microsecond', {timestamp}, TIMESTAMP '{end_date}') / 86400e6)::BIGINT"


def recency(timestamp: str) -> str:
    """Return SQL for whole days from `timestamp` to the observation window end, or 999 if null."""
    return f"coalesce({days_until(timestamp)}, 999)"


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)::DOUBLE"


def _join_members_to_log(log_table: str) -> str:
    """Return SQL clauses that left join members to a log (aliased `e`) and group by member."""
    return f"""FROM churn_labels m LEFT JOIN {log_table} e ON m.member_id = e.member_id
GROUP BY m.member_id"""


def _title_matches(keywords: str) -> str:
    return f"regexp_matches(lower(title), '{keywords}')"


IS_HEALTH_VISIT = _title_matches(
    "diet|nutrition|fiber|meal|exercise|movement|cardio|strength|sleep|insomnia|stress|meditation|"
    "resilience|diabetes|hypertension|blood|cholesterol|hba1c|healthy|weight"
)

MEMBER_TENURE = f"""
SELECT member_id,
    greatest({days_until("signup_date", "2025-07-01")}, 0) AS tenure_days_at_obs_start,
    greatest({days_until("signup_date")}, 0) AS days_since_signup
FROM churn_labels
"""

CLAIMS_DEDUP = "SELECT DISTINCT member_id, icd_code, diagnosis_date FROM claims"

CLAIMS_SUMMARY = f"""
SELECT m.member_id,
    count(e.member_id) AS total_claims,
    count(DISTINCT icd_code) AS unique_icd_count,
    min(diagnosis_date) AS first_claim_date,
    max(diagnosis_date) AS last_claim_date,
    count(DISTINCT diagnosis_date) AS active_claim_days,
    (total_claims > 0)::INT AS has_any_claims,
    {recency("first_claim_date")} AS days_since_first_claim,
    {recency("last_claim_date")} AS days_since_last_claim,
    count(*) FILTER (diagnosis_date >= DATE '2025-07-16' - 30) AS claims_last_30d,
    count(*) FILTER (diagnosis_date >= DATE '2025-07-16' - 90) AS claims_last_90d,
    count(*) FILTER (diagnosis_date >= DATE '2025-07-16' - 365) AS claims_last_365d
{_join_members_to_log(f"({CLAIMS_DEDUP})")}
"""

PRIORITY_CONDITIONS = f"""
SELECT m.member_id,
    (count(*) FILTER (icd_code = 'E11.9') > 0)::INT AS has_e11_9,
    (count(*) FILTER (icd_code = 'I10') > 0)::INT AS has_i10,
    (count(*) FILTER (icd_code = 'Z71.3') > 0)::INT AS has_z71_3,
    has_e11_9 + has_i10 + has_z71_3 AS comorbidity_score,
    least(comorbidity_score, 2) AS clinical_cohort
{_join_members_to_log("claims")}
"""

CLAIMS_SEVERITY = f"""
SELECT m.member_id,
    count(*) FILTER (replace(icd_code, '.', '') LIKE 'E11%') AS icd_e11_diabetes,
    count(*) FILTER (replace(icd_code, '.', '') LIKE 'I10%') AS icd_i10_htn,
    count(*) FILTER (replace(icd_code, '.', '') LIKE 'M54%') AS icd_m54_back_pain,
    count(*) FILTER (replace(icd_code, '.', '') LIKE 'K21%') AS icd_k21_gerd,
    count(*) FILTER (replace(icd_code, '.', '') LIKE 'Z713%') AS icd_z713_diet,
    (2.0 * icd_e11_diabetes + 1.5 * icd_i10_htn + icd_m54_back_pain + 0.7 * icd_k21_gerd
        + 0.5 * icd_z713_diet)::DOUBLE AS claims_severity
{_join_members_to_log(f"({CLAIMS_DEDUP})")}
"""

CODE_FAMILIES = f"""
SELECT icd_code, replace(icd_code, '.', '') AS dotless_code, icd_code[:1] AS broad_family,
    dotless_code[:3] AS narrow_family, count(*) AS n_claims
FROM ({CLAIMS_DEDUP}) WHERE icd_code IS NOT NULL GROUP BY icd_code
"""

CODE_FAMILY_DIVERSITY = f"""
SELECT m.member_id,
    count(DISTINCT icd_code[:1]) AS unique_icd_family1,
    count(DISTINCT replace(icd_code, '.', '')[:3]) AS unique_icd_family3
{_join_members_to_log("claims")}
"""

APP_ENGAGEMENT = f"""
SELECT m.member_id,
    count(e.member_id) AS total_app_sessions,
    count(DISTINCT event_ts::DATE) AS app_active_days,
    (total_app_sessions > 0)::INT AS has_app_usage,
    count(*) FILTER (hour(event_ts) NOT BETWEEN 6 AND 21) AS app_night_sessions,
    {_safe_divide("total_app_sessions", "app_active_days")} AS sessions_per_active_day,
    {recency("max(event_ts)")} AS days_since_last_app_session,
    app_active_days / 15 AS app_visits_per_day,
    total_app_sessions / 15 AS app_sessions_per_day
{_join_members_to_log("app_usage")}
"""

APP_PERIOD_SHIFT = f"""
SELECT m.member_id,
    count(*) FILTER (event_ts < DATE '2025-07-08') AS app_early_sessions,
    count(*) FILTER (event_ts >= DATE '2025-07-08') AS app_late_sessions,
    (least(app_early_sessions, app_late_sessions) > 0)::INT AS app_active_both_periods,
    app_late_sessions - app_early_sessions AS app_late_minus_early
{_join_members_to_log("app_usage")}
"""

WEB_ENGAGEMENT = f"""
SELECT m.member_id,
    count(e.member_id) AS total_web_visits,
    count(DISTINCT event_ts::DATE) AS web_active_days,
    count(DISTINCT coalesce(title, '')) FILTER (e.member_id IS NOT NULL) AS unique_titles_visited,
    (total_web_visits > 0)::INT AS has_web_usage,
    {recency("max(event_ts)")} AS days_since_last_web_visit,
    web_active_days / 15 AS web_visits_per_day,
    total_web_visits / 15 AS web_sessions_per_day
{_join_members_to_log("web_visits")}
"""

_PARSED_VISITS = """(
    SELECT member_id, url, coalesce(url, '') AS address,
        split_part(split_part(address, '#', 1), '?', 1) AS located,
        regexp_replace(located, '^[A-Za-z][A-Za-z0-9+.-]*:', '') AS rest,
        if(rest LIKE '//%', split_part(rest, '/', 3), '') AS host,
        trim(if(rest LIKE '//%', substr(rest, 3 + length(host)), rest), '/') AS path,
        lower(host) AS url_domain,
        if(path = '', 0, len(split(path, '/')))::INT AS url_depth,
        length(address)::INT AS url_len
    FROM web_visits)"""

URL_STRUCTURE = f"""
SELECT url, count(*) AS visits, url_domain, url_depth, url_len FROM {_PARSED_VISITS} GROUP BY ALL
"""

WEB_URL_PROFILE = f"""
SELECT m.member_id,
    count(DISTINCT url) AS unique_urls_visited,
    count(DISTINCT url_domain) AS unique_domains,
    coalesce(avg(url_depth), 0) AS avg_url_depth,
    coalesce(avg(url_len), 0) AS avg_url_len
{_join_members_to_log(_PARSED_VISITS)}
"""

HEALTH_VISIT_SPLIT = f"""
SELECT m.member_id,
    count(*) FILTER (health) AS web_health_visits,
    count(e.member_id) - web_health_visits AS web_other_visits,
    {_safe_divide("web_health_visits", "count(e.member_id)")} AS web_health_ratio,
    {_safe_divide("web_other_visits", "count(e.member_id)")} AS web_other_ratio,
    count(*) FILTER (health AND event_ts < DATE '2025-07-08') AS web_health_early,
    count(*) FILTER (health AND event_ts >= DATE '2025-07-08') AS web_health_late,
    web_health_late - web_health_early AS web_health_late_minus_early
{_join_members_to_log(f"(SELECT *, {IS_HEALTH_VISIT} AS health FROM web_visits)")}
"""

TOPIC_ENGAGEMENT = f"""
SELECT m.member_id,
    count(*) FILTER ({_title_matches("diabetes|hba1c|hypertension|blood|cholesterol|cardio|heart")})
        AS web_cardiometab_visits,
    count(*) FILTER ({_title_matches("diet|nutrition|fiber|meal|protein|carb|calorie")})
        AS web_nutrition_visits,
    count(*) FILTER ({_title_matches("exercise|movement|strength|workout|training|walk|run")})
        AS web_movement_visits,
    count(*) FILTER ({_title_matches("sleep|insomnia|bedtime")}) AS web_sleep_visits,
    count(*) FILTER ({_title_matches("stress|meditation|resilience|mindfulness|anxiety|relax")})
        AS web_resilience_visits,
    web_cardiometab_visits + web_nutrition_visits + web_movement_visits + web_sleep_visits
        + web_resilience_visits AS topic_engagement
{_join_members_to_log("web_visits")}
"""

_TITLE_VISITS = """(
    SELECT member_id, coalesce(title, '') AS title, count(*) AS visits
    FROM web_visits WHERE member_id IS NOT NULL GROUP BY ALL)"""

_WORD = r"[^\pZ\x09-\x0D\x85]+"

TITLE_VOCABULARY = f"""
WITH slugs AS (
    SELECT title, sum(visits)::BIGINT AS visits,
        array_to_string(regexp_extract_all(title, '{_WORD}'), '_') AS words,
        regexp_replace(coalesce(words, ''), '[^A-Za-z0-9_]', '', 'g') AS slug
    FROM {_TITLE_VISITS} GROUP BY title
)
SELECT title, (row_number() OVER (ORDER BY title))::INT AS position, slug,
    concat('web_title_cnt', nullif(row_number() OVER (PARTITION BY lower(slug) ORDER BY title), 1),
        '__', slug) AS column_name,
    visits
FROM slugs
"""


def _title_matrix(vocabulary: str) -> str:
    """Return SQL with one row per member and title.

    Columns are the visit count `c`, the member's total `s`, the vocabulary size `v` and the
    title's ascending rank `j` by visit count within the member.
    """
    return f"""(
    SELECT member_id, title, coalesce(visits, 0) AS c,
        sum(c) OVER (PARTITION BY member_id) AS s,
        count(*) OVER (PARTITION BY member_id) AS v,
        row_number() OVER (PARTITION BY member_id ORDER BY c) AS j
    FROM (SELECT member_id, title FROM churn_labels, (SELECT DISTINCT title FROM {vocabulary}))
    LEFT JOIN {_TITLE_VISITS} USING (member_id, title))"""


def _title_counts(vocabulary: str) -> str:
    return f"""
SELECT member_id, list(c ORDER BY title)[:count(title)] AS web_title_counts,
    list({_safe_divide("c", "s")} ORDER BY title)[:count(title)] AS web_title_ratios
FROM churn_labels LEFT JOIN {_title_matrix(vocabulary)} USING (member_id) GROUP BY member_id
"""


def _title_concentration(vocabulary: str) -> str:
    return f"""
SELECT member_id,
    sum(CASE WHEN c > 0 THEN c / s * ln(s / c) ELSE 0 END) AS web_title_entropy,
    {_safe_divide("web_title_entropy", "ln(max(v))")} AS web_title_entropy_norm,
    {_safe_divide("max(c)", "max(s)")} AS web_title_top1_share,
    {_safe_divide("sum(c) FILTER (j = v OR v >= 3 AND j > v - 3)", "max(s)")} AS web_title_top3_share,
    {_safe_divide("2 * sum(j * c) - max((v + 1) * s)", "max(v * s)")} AS web_title_gini
FROM churn_labels LEFT JOIN {_title_matrix(vocabulary)} USING (member_id) GROUP BY member_id
"""


TITLE_COUNTS_AND_RATIOS = _title_counts(_TITLE_VISITS)

TITLE_CONCENTRATION = _title_concentration(_TITLE_VISITS)

SCORING_TITLE_ALIGNMENT = f"""
WITH training AS (SELECT title, sum(visits)::BIGINT AS n FROM {_TITLE_VISITS} GROUP BY title),
scoring AS (
    SELECT coalesce(title, '') AS title, count(*) AS n
    FROM {clean_table_sql("scoring_web_visits", "event_ts")} GROUP BY ALL
)
SELECT title, coalesce(training.n, 0) AS train_visits, coalesce(scoring.n, 0) AS scoring_visits,
    CASE WHEN scoring.n IS NULL THEN 'missing' WHEN training.n IS NULL THEN 'extra' ELSE 'both' END
        AS status
FROM training FULL JOIN scoring USING (title)
"""

_CROSS_CHANNEL_COLUMNS = f"""
    total_app_sessions + total_web_visits AS total_digital_interactions,
    has_app_usage + has_web_usage + has_any_claims AS channels_used,
    least(days_since_last_app_session, days_since_last_web_visit) AS days_since_last_digital,
    (total_digital_interactions = 0)::INT AS digital_nonuser,
    (days_since_last_digital >= 11)::INT AS recently_disengaged,
    {_safe_divide("total_digital_interactions + total_claims", "1 + days_since_last_digital")}
        / greatest(tenure_days_at_obs_start, 1) AS rfm_norm"""


def _join_on_member_id(*queries: str) -> str:
    first, *others = (
        f"({query}) AS part{index}" for index, query in enumerate(queries)
    )
    return " ".join([first, *(f"JOIN {other} USING (member_id)" for other in others)])


CROSS_CHANNEL_ENGAGEMENT = f"""
SELECT member_id, {_CROSS_CHANNEL_COLUMNS}
FROM {_join_on_member_id(MEMBER_TENURE, CLAIMS_SUMMARY, APP_ENGAGEMENT, WEB_ENGAGEMENT)}
"""

RISK_UPLIFT_PROXY = f"""
SELECT member_id, comorbidity_score, web_health_ratio,
    comorbidity_score * web_health_ratio AS risk_uplift_proxy
FROM {_join_on_member_id(PRIORITY_CONDITIONS, HEALTH_VISIT_SPLIT)}
"""


def _feature_table(members_table: str, vocabulary: str) -> str:
    with_tenure = f"""
    SELECT *, greatest({days_until("signup_date", "2025-07-01")}, 0) AS tenure_days_at_obs_start,
        greatest({days_until("signup_date")}, 0) AS days_since_signup
    FROM {members_table}"""
    joined_features = _join_on_member_id(
        with_tenure,
        CLAIMS_SUMMARY,
        PRIORITY_CONDITIONS,
        CLAIMS_SEVERITY,
        CODE_FAMILY_DIVERSITY,
        APP_ENGAGEMENT,
        APP_PERIOD_SHIFT,
        WEB_ENGAGEMENT,
        WEB_URL_PROFILE,
        HEALTH_VISIT_SPLIT,
        TOPIC_ENGAGEMENT,
        f"SELECT member_id, web_title_counts FROM ({_title_counts(vocabulary)})",
        _title_concentration(vocabulary),
    )
    return f"""
SELECT *, {_CROSS_CHANNEL_COLUMNS}, comorbidity_score * web_health_ratio AS risk_uplift_proxy
FROM {joined_features}
"""


MEMBER_FEATURE_TABLE = _feature_table("churn_labels", _TITLE_VISITS)

# The inner CTEs shadow the training tables, so the scoring cohort can reuse the same feature SQL.
SCORING_FEATURE_TABLE = f"""
WITH training_titles AS MATERIALIZED {_TITLE_VISITS},
member_rows AS MATERIALIZED {clean_table_sql("scoring_members", "signup_date")},
shift AS MATERIALIZED (SELECT delta FROM ({SCORING_KEY_SHIFT}) WHERE chosen)
SELECT * FROM (
    WITH churn_labels AS (SELECT DISTINCT member_id FROM member_rows),
    app_usage AS (
        SELECT member_id + delta AS member_id, event_ts
        FROM {clean_table_sql("scoring_app_usage", "event_ts")}, shift
    ),
    web_visits AS (
        SELECT member_id + delta AS member_id, event_ts, title, url
        FROM {clean_table_sql("scoring_web_visits", "event_ts")}, shift
    ),
    claims AS (
        SELECT member_id + delta AS member_id, icd_code, diagnosis_date
        FROM {clean_table_sql("scoring_claims", "diagnosis_date")}, shift
    )
    {_feature_table("member_rows", "training_titles")}
)
"""
