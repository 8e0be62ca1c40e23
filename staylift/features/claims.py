"""Member health features derived from medical claims."""

from __future__ import annotations

import re
from datetime import timedelta

from pyspark.sql import DataFrame

from staylift.functions.sql import any_of, exprs, literal, quote, sum_of
from staylift.functions.text import broad_code_family, dotless_code, narrow_code_family
from staylift.functions.times import recency_days
from staylift.settings import FeatureSettings

CLAIM_DEDUP_KEYS = ("member_id", "icd_code", "diagnosis_date")

# Members with at least this many priority conditions fall into the last clinical cohort.
LAST_CLINICAL_COHORT = 2


def deduplicate_claims(claims: DataFrame) -> DataFrame:
    """Return the distinct combinations of `CLAIM_DEDUP_KEYS`, treating nulls as equal."""
    return claims.select(*CLAIM_DEDUP_KEYS).distinct()


def build_code_catalogue(claims: DataFrame) -> DataFrame:
    """Return each non-null ICD code with its dotless form, families and distinct claim count."""
    return (
        deduplicate_claims(claims.filter("icd_code IS NOT NULL"))
        .groupBy("icd_code")
        .agg(*exprs("count(*) AS n_claims"))
        .selectExpr(
            "icd_code",
            f"{dotless_code('icd_code')} AS dotless_code",
            f"{broad_code_family('icd_code')} AS broad_family",
            f"{narrow_code_family('icd_code')} AS narrow_family",
            "n_claims",
        )
    )


def priority_flag_columns(settings: FeatureSettings) -> dict[str, str]:
    """Map flag column names to priority ICD codes, e.g. `has_e11_9` to `E11.9`."""
    return {
        "has_" + re.sub(r"\W", "_", code.lower()): code
        for code in settings.priority_codes
    }


def lookback_columns(settings: FeatureSettings) -> dict[str, int]:
    """Map claim count column names to their lookback windows in days."""
    return {f"claims_last_{days}d": days for days in settings.lookback_days}


def with_claim_features(
    members: DataFrame, claims: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Add claim volume, diversity, recency, priority condition and severity features.

    Each distinct count would shuffle every claim again. Instead, dates are counted by flagging one
    claim per member and date, and families are derived from the member's set of ICD codes, whose
    size is bounded by the code system.
    """
    volume_exprs = _volume_agg_exprs(settings)
    diversity_exprs = _diversity_agg_exprs()
    row_number = (
        "row_number() OVER (PARTITION BY member_id, diagnosis_date ORDER BY icd_code)"
    )
    flagged_claims = deduplicate_claims(claims).selectExpr(
        "*", f"{row_number} = 1 AS _first_of_date"
    )
    totals = flagged_claims.groupBy("member_id").agg(
        *exprs(
            *(f"{sql} AS {name}" for name, sql in volume_exprs.items()),
            *(f"bigint({sql}) AS {name}" for name, sql in diversity_exprs.items()),
            "min(diagnosis_date) AS first_claim_date",
            "max(diagnosis_date) AS last_claim_date",
        )
    )
    condition_count = sum_of(priority_flag_columns(settings))
    severity = sum_of(
        f"{literal(float(group.weight))} * {group.column}"
        for group in settings.condition_groups
    )
    return (
        members.join(totals, "member_id", "left")
        .selectExpr(
            *map(quote, members.columns),
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in (*volume_exprs, *diversity_exprs)
            ),
            "first_claim_date",
            "last_claim_date",
        )
        .selectExpr(
            "*",
            "int(total_claims > 0) AS has_any_claims",
            f"{recency_days('first_claim_date', settings)} AS days_since_first_claim",
            f"{recency_days('last_claim_date', settings)} AS days_since_last_claim",
            f"{condition_count} AS comorbidity_score",
            f"least({condition_count}, {LAST_CLINICAL_COHORT}) AS clinical_cohort",
            f"double({severity}) AS claims_severity",
        )
    )


def _volume_agg_exprs(settings: FeatureSettings) -> dict[str, str]:
    agg_exprs = {"total_claims": "count(*)"}
    for name, days in lookback_columns(settings).items():
        lookback_start = settings.window_end - timedelta(days=days)
        agg_exprs[name] = f"count_if(diagnosis_date >= {literal(lookback_start)})"
    for name, code in priority_flag_columns(settings).items():
        agg_exprs[name] = f"max(int(icd_code <=> {literal(code)}))"
    for group in settings.condition_groups:
        prefix_matches = (
            f"startswith({dotless_code('icd_code')}, {literal(p)})"
            for p in group.prefixes
        )
        agg_exprs[group.column] = f"count_if({any_of(prefix_matches)})"
    return agg_exprs


def _diversity_agg_exprs() -> dict[str, str]:
    codes = "collect_set(icd_code)"

    def count_distinct_families(family_expr: str) -> str:
        return f"size(array_distinct(transform({codes}, code -> {family_expr})))"

    return {
        "unique_icd_count": f"size({codes})",
        "active_claim_days": "count_if(_first_of_date AND diagnosis_date IS NOT NULL)",
        "unique_icd_family1": count_distinct_families(broad_code_family("code")),
        "unique_icd_family3": count_distinct_families(narrow_code_family("code")),
    }
