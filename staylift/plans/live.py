"""Jobs that incrementally update a stored table with data received since the last run.

New Parquet files land in `<data_dir>/<table name>/`; `churn_labels` is read from `data_dir`.
`out_dir` holds the table and its checkpoint, so it must be the same on every call. To run
continuously, call `start` on the live tables in `staylift.streaming` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylift import filesystem
from staylift.settings import DEFAULTS, Settings
from staylift.sources.tables import PREDICTIONS, SCORING, TRAINING, Table, read_table
from staylift.streaming import engagement, ingest
from staylift.streaming.claims_refresh import ClaimFeatureTable
from staylift.streaming.runner import read_stream


def follow_app_engagement(
    spark: SparkSession, data_dir: str, out_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally update each member's app session count, active days and latest session."""
    sessions = _read_table_stream(spark, data_dir, TRAINING.app)
    return engagement.live_app_engagement(sessions, out_dir, settings).catch_up()


def follow_health_visits(
    spark: SparkSession, data_dir: str, out_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally update each known member's share of health-related web visits."""
    visits = _read_table_stream(spark, data_dir, TRAINING.web)
    members = read_table(spark, data_dir, TRAINING.members)
    return engagement.live_health_visits(visits, members, out_dir, settings).catch_up()


def follow_disengagement(
    spark: SparkSession, data_dir: str, out_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally flag members who are inactive on both app and web."""
    sessions, visits = (
        _read_table_stream(spark, data_dir, log) for log in (TRAINING.app, TRAINING.web)
    )
    members = read_table(spark, data_dir, TRAINING.members)
    return engagement.live_disengagement(
        sessions, visits, members, out_dir, settings
    ).catch_up()


def follow_distinct_claims(
    spark: SparkSession, data_dir: str, out_dir: str
) -> DataFrame:
    """Deduplicate incoming claims and append each to the output table exactly once."""
    claims = _read_table_stream(spark, data_dir, TRAINING.claims)
    return ingest.live_distinct_claims(claims, out_dir).catch_up()


def follow_scoring_visits(
    spark: SparkSession, data_dir: str, out_dir: str
) -> DataFrame:
    """Parse the scoring cohort's incoming web visits and quarantine rows without a valid key."""
    visits = _read_table_stream(spark, data_dir, SCORING.web)
    return ingest.live_clean_rows(visits, SCORING.web, out_dir).catch_up()


def follow_ipw_uplift(
    spark: SparkSession, data_dir: str, out_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update a campaign's inverse propensity weighted (IPW) uplift as outcomes arrive."""
    outcomes = _read_table_stream(spark, data_dir, PREDICTIONS)
    return engagement.live_ipw_uplift(outcomes, out_dir, settings).catch_up()


def merge_claims_delivery(
    spark: SparkSession, data_dir: str, out_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge one batch of `claims` into the stored claim feature table."""
    table = ClaimFeatureTable(
        read_table(spark, data_dir, TRAINING.members), out_dir, settings
    )
    table.merge(read_table(spark, data_dir, TRAINING.claims))
    return table.read()


def _read_table_stream(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_stream(spark, filesystem.join(data_dir, table.name), table)
