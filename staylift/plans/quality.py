"""Jobs that run data quality checks on the input tables before model training."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staylift.features.members import build_compact_features
from staylift.features.titles import Vocabulary
from staylift.frames import run_concurrently, union_all
from staylift.operators import keys, quality, uplift
from staylift.settings import DEFAULTS, Settings
from staylift.sources.tables import (
    SCORING,
    TRAINING,
    Table,
    parse_text_columns,
    read_as_stored,
    read_table,
    read_training,
)


def label_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training cohort's churn and outreach rates, overall and by plan tier."""
    return quality.label_rates(
        read_table(spark, data_dir, TRAINING.members), "plan_tier"
    )


def log_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matched members and orphan keys in each log."""
    cohort = read_training(spark, data_dir)
    logs = {table.name: cohort.logs[name] for name, table in TRAINING.logs.items()}
    return keys.key_coverage(cohort.members, logs)


def member_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count member keys that are missing, duplicated or present in both cohorts."""
    train_members = read_table(spark, data_dir, TRAINING.members)
    scoring_members = parse_text_columns(
        read_table(spark, data_dir, SCORING.members), SCORING.members
    )
    return keys.key_audit(
        {TRAINING.members.name: train_members, SCORING.members.name: scoring_members}
    )


def datetime_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null or unparseable timestamps in each member and log table."""
    tables = (*TRAINING, *SCORING)
    raw_dfs = _read_tables_by_name(spark, data_dir, *tables)
    return union_all(
        quality.time_audit(raw_dfs[t.name], t.name, t.time_column) for t in tables
    )


def missingness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cohort's input columns with the highest null rates, before imputation."""
    return quality.top_null_columns(
        {
            "train": _read_tables_by_name(spark, data_dir, *TRAINING),
            "scoring": _read_tables_by_name(spark, data_dir, *SCORING),
        }
    )


def cohort_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare observed churn with and without outreach, by clinical cohort and disengagement."""
    features = build_compact_features(
        read_training(spark, data_dir), settings.features, Vocabulary((), ())
    )
    return uplift.observed_outcomes(
        features, ["clinical_cohort", "recently_disengaged"]
    )


def _read_tables_by_name(
    spark: SparkSession, data_dir: str, *tables: Table
) -> dict[str, DataFrame]:
    dfs = run_concurrently(
        spark, *(partial(read_as_stored, spark, data_dir, t) for t in tables)
    )
    return {table.name: df for table, df in zip(tables, dfs)}
