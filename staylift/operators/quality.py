"""Data quality reports. Each scans a table once and aggregates it to one or a few rows."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from staylift.frames import union_all
from staylift.functions.parsing import parse_time
from staylift.functions.sql import exprs, literal, quote, inline_rows, sum_of
from staylift.settings import MISSING_CATEGORY

log = logging.getLogger(__name__)


def label_rates(members: DataFrame, segment: str) -> DataFrame:
    """Compute member count, churn rate and outreach rate, overall and by the `segment` column."""
    value = f"coalesce(string({quote(segment)}), {literal(MISSING_CATEGORY)})"
    rates = (
        "count(*) AS n_members",
        "avg(churn) AS churn_rate",
        "avg(outreach) AS outreach_rate",
    )
    overall_df = members.selectExpr("'all' AS scope", "'all' AS segment", *rates)
    segments = members.groupBy(
        *exprs(f"{literal(segment)} AS scope", f"{value} AS segment")
    )
    return overall_df.unionByName(segments.agg(*exprs(*rates)))


def table_profile(table: DataFrame, name: str, time_column: str) -> DataFrame:
    """Profile a typed table in one row: row count, key and timestamp stats, and text length."""
    string_columns = [
        quote(column) for column, dtype in table.dtypes if dtype == "string"
    ]
    total_chars = sum_of(
        f"coalesce(sum(length({column})), 0)" for column in string_columns
    )
    return table.selectExpr(
        f"{literal(name)} AS table_name",
        "count(*) AS n_rows",
        "count(DISTINCT member_id) AS n_members",
        "min(member_id) AS min_key",
        "max(member_id) AS max_key",
        f"count_if({time_column} IS NULL) AS null_times",
        f"min({time_column}) AS first_time",
        f"max({time_column}) AS last_time",
        f"bigint({total_chars}) AS text_chars",
    )


def time_audit(table: DataFrame, name: str, time_column: str) -> DataFrame:
    """Count null or unparseable timestamps in one row; `n_bad` is null if the column is missing."""
    dtype = dict(table.dtypes).get(time_column)
    if dtype is None:
        log.warning("%s has no time column %s", name, time_column)
        n_bad = "bigint(NULL)"
    else:
        n_bad = f"count_if({parse_time(time_column) if dtype == 'string' else time_column} IS NULL)"
    return table.selectExpr(
        f"{literal(name)} AS table_name",
        f"{literal(time_column)} AS column_name",
        "count(*) AS n_rows",
        f"{n_bad} AS n_bad",
        f"try_divide(100 * {n_bad}, count(*)) AS pct_bad",
    )


def null_shares(table: DataFrame, name: str) -> DataFrame:
    """Return one row per column with its null count and null rate."""
    null_stats = inline_rows(
        {
            "table_name": literal(name),
            "column_name": literal(column),
            "n_null": f"count(*) - count({quote(column)})",
            "null_share": f"try_divide(count(*) - count({quote(column)}), count(*))",
        }
        for column in table.columns
    )
    return table.selectExpr(null_stats)


def top_null_columns(
    cohorts: Mapping[str, Mapping[str, DataFrame]], top: int = 12
) -> DataFrame:
    """Return the `top` columns by null rate per cohort, excluding columns with no nulls."""
    null_rates = union_all(
        null_shares(table, name).selectExpr(f"{literal(cohort)} AS cohort", "*")
        for cohort, tables in cohorts.items()
        for name, table in tables.items()
    )
    window = "PARTITION BY cohort ORDER BY null_share DESC, table_name, column_name"
    return (
        null_rates.filter("n_null > 0")
        .selectExpr(
            "cohort", f"row_number() OVER ({window}) AS position", "* EXCEPT (cohort)"
        )
        .filter(f"position <= {top}")
    )
