"""Jobs that ingest raw files into typed, cleaned tables with aligned join keys."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession

from staylift.frames import run_concurrently, create_small_df, union_all
from staylift.functions.sql import exprs, literal
from staylift.operators.keys import candidate_shifts, shift_log_keys
from staylift.operators.quality import table_profile
from staylift.sources.run_folder import RunFolder
from staylift.sources.tables import (
    SCORING,
    TRAINING,
    Cohort,
    Table,
    clean_table,
    csv_only,
    parse_text_columns,
    read_clean_table,
    read_cohort,
    read_scoring,
)

log = logging.getLogger(__name__)


def ingest_training_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the four training CSV files into typed tables and return a profile of each.

    No rows are dropped. The output directory can be used as `data_dir` for other jobs.
    """
    cohort = read_cohort(spark, data_dir, csv_only(TRAINING))
    run = RunFolder(spark, out_dir, "ingest_training_files")

    def load(table: Table, df: DataFrame) -> DataFrame:
        return table_profile(run.table(table.name, df), table.name, table.time_column)

    profiles = run_concurrently(
        spark, *(partial(load, *pair) for pair in zip(TRAINING, cohort))
    )
    return union_all(profiles).drop("min_key", "max_key")


def ingest_scoring_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load and profile the four scoring CSV files, reporting rows read, dropped and kept.

    Rows without a valid key are dropped and invalid timestamps become null. Keys are not shifted.
    """
    cohort = read_cohort(spark, data_dir, csv_only(SCORING))
    run = RunFolder(spark, out_dir, "ingest_scoring_files")

    def load(table: Table, raw_df: DataFrame) -> DataFrame:
        # Count input rows during the write to avoid parsing the files twice.
        observation = Observation()
        parsed_df = parse_text_columns(raw_df, table).observe(
            observation, *exprs("count(*) AS rows")
        )
        valid_df = run.table(table.name, parsed_df.filter("member_id IS NOT NULL"))
        return table_profile(valid_df, table.name, table.time_column).selectExpr(
            "table_name",
            f"{observation.get['rows']}L AS rows_read",
            f"{observation.get['rows']}L - n_rows AS rows_dropped",
            "n_rows AS rows_kept",
            "* EXCEPT (table_name, n_rows, text_chars)",
        )

    return union_all(
        run_concurrently(
            spark, *(partial(load, *pair) for pair in zip(SCORING, cohort))
        )
    )


def clean_scoring_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three cleaned scoring logs and add each event's date and hour."""
    events = union_all(
        read_clean_table(spark, data_dir, table).selectExpr(
            f"{literal(table.name)} AS table_name",
            "member_id",
            f"{table.time_column} AS event_ts",
        )
        for table in SCORING.logs.values()
    )
    return events.selectExpr(
        "*", "date(event_ts) AS event_date", "hour(event_ts) AS event_hour"
    )


def scoring_key_shift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect the constant join key offset between the scoring logs and the member table.

    Writes the three aligned logs and returns each candidate shift with its matched member counts.
    """
    cohort = read_scoring(spark, data_dir)
    shifts = candidate_shifts(cohort)
    aligned_logs = shift_log_keys(cohort, shifts[0].delta).logs
    run = RunFolder(spark, out_dir, "scoring_key_shift")
    run_concurrently(
        spark,
        *(
            partial(run.table, table.name, aligned_logs[name])
            for name, table in SCORING.logs.items()
        ),
    )
    return create_small_df(
        spark,
        [(*shift, shift.total_overlap, shift is shifts[0]) for shift in shifts],
        "delta bigint, app_overlap bigint, web_overlap bigint, claims_overlap bigint, "
        "total_overlap bigint, chosen boolean",
    )


def read_aligned_scoring(
    spark: SparkSession, data_dir: str, run: RunFolder | None = None
) -> Cohort[DataFrame]:
    """Read and clean the scoring cohort, shifting log keys to best match the member table.

    The shift is logged and, if `run` is provided, saved there as `key_shift`.
    """
    raw_cohort = (
        run.inputs(data_dir, SCORING) if run else read_cohort(spark, data_dir, SCORING)
    )
    cohort = Cohort(*map(clean_table, raw_cohort, SCORING))

    def find_best_shift() -> dict[str, int]:
        return candidate_shifts(cohort)[0]._asdict()

    shift = run.document("key_shift", find_best_shift) if run else find_best_shift()
    log.info("Aligning the scoring logs with their members: %s", shift)
    return shift_log_keys(cohort, shift["delta"])
