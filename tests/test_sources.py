"""Tests for reading, validating and writing tables, using synthetic files and data errors."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from staylift import filesystem
from staylift.errors import InputError, MissingInputError
from staylift.frames import create_small_df
from staylift.operators.keys import candidate_shifts
from staylift.plans import ingest, ingest_sql, quality
from staylift.sources.csv_files import LINE_BREAKS_SETTING, read_csv, write_csv
from staylift.sources.run_folder import RunFolder
from staylift.sources.tables import SCORING, TRAINING, Cohort, read_table
from staylift.sources.versioned import KeyedTable
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    configured,
    get_physical_plan,
    rows,
)


def export_tables_to_csv(spark, data_dir, tables, out_dir) -> dict[str, list[tuple]]:
    """Write the tables as CSV with their columns reversed, and return their rows."""
    exported = {}
    for table in tables:
        df = read_table(spark, data_dir, table)
        write_csv(df.select(*df.columns[::-1]), f"{out_dir}/{table.name}.csv")
        exported[table.name] = rows(df)
    return exported


def test_training_tables_round_trip_through_csv(spark, odd_dir, tmp_path):
    exported = export_tables_to_csv(spark, odd_dir, TRAINING, tmp_path)
    report = ingest.ingest_training_files(spark, tmp_path, tmp_path / "typed")
    assert_rows_equal(
        report.select("table_name", "n_rows"),
        [(n, len(r)) for n, r in exported.items()],
    )
    for table in TRAINING:
        expected = [
            tuple(None if v == "" else v for v in row) for row in exported[table.name]
        ]
        assert_rows_equal(read_table(spark, tmp_path / "typed", table), expected)


def test_ingest_prefers_csv_over_stale_parquet(spark, odd_dir, tmp_path):
    exported = export_tables_to_csv(spark, odd_dir, TRAINING, tmp_path)
    read_table(spark, odd_dir, TRAINING.claims).limit(1).write.parquet(
        f"{tmp_path}/claims.parquet"
    )
    report = ingest.ingest_training_files(spark, tmp_path).filter(
        "table_name = 'claims'"
    )
    assert report.first().n_rows == len(exported["claims"]) > 1


def test_run_parses_each_csv_file_once(spark, odd_dir, tmp_path):
    exported = export_tables_to_csv(spark, odd_dir, TRAINING, tmp_path)
    run = RunFolder(spark)
    for _ in range(2):
        for table, df in zip(TRAINING, run.inputs(tmp_path, TRAINING)):
            assert "FileScan parquet" in get_physical_plan(df)
            assert df.count() == len(exported[table.name])


def test_csv_is_splittable_when_multiline_is_disabled(spark, tmp_path):
    lines = (f'{n},2025-07-01,"page, {n}",/{n}\n' for n in range(5000))
    (tmp_path / "web_visits.csv").write_text(
        "member_id,event_ts,title,url\n" + "".join(lines)
    )
    expected = rows(read_table(spark, tmp_path, TRAINING.web))
    options = {LINE_BREAKS_SETTING: "false", "spark.sql.files.maxPartitionBytes": "16k"}
    with configured(spark, options):
        split_df = read_table(spark, tmp_path, TRAINING.web)
        assert split_df.rdd.getNumPartitions() > 8 and rows(split_df) == expected


def test_scoring_files_are_cleaned_and_row_counts_reconcile(spark, odd_dir, tmp_path):
    exported = export_tables_to_csv(spark, odd_dir, SCORING, tmp_path)
    report_df = ingest.ingest_scoring_files(spark, tmp_path, tmp_path / "typed")
    report = {row.table_name: row for row in report_df.collect()}
    for table in SCORING:
        stored_df = spark.read.parquet(f"{tmp_path}/typed/{table.name}.parquet")
        cleaned_sql = ingest_sql.clean_table_sql(table.name, table.time_column)
        expected_sql = f"SELECT member_id, {table.time_column} FROM {cleaned_sql}"
        assert_matches_sql(
            stored_df.select("member_id", table.time_column), odd_dir, expected_sql
        )
        counts = report[table.name]
        assert counts.rows_read == len(exported[table.name])
        assert (
            counts.rows_read - counts.rows_dropped
            == counts.rows_kept
            == stored_df.count()
        )


def test_read_table_accepts_aliases_and_missing_optional_columns(spark, tmp_path):
    (tmp_path / "test_members.csv").write_text(
        "signup_date,member_id,age\n2025-01-01,7,40\n"
    )
    (tmp_path / "web_visits.csv").write_bytes(
        b"\xef\xbb\xbfmember_id,timestamp,title\r\n"
        b'7,2025-07-01 10:00:00,"a, ""b"""\r\n8,2025-07-02,\r\n'
    )
    members = read_table(spark, tmp_path, SCORING.members)
    assert rows(members) == [("7", "2025-01-01", None, None, 40)]
    assert rows(read_table(spark, tmp_path, TRAINING.web)) == [
        (7, datetime(2025, 7, 1, 10), 'a, "b"', None),
        (8, datetime(2025, 7, 2), None, None),
    ]


def test_missing_files_missing_columns_and_malformed_values_raise(spark, tmp_path):
    with pytest.raises(MissingInputError, match="scoring_members.csv"):
        ingest.ingest_scoring_files(spark, tmp_path)
    (tmp_path / "scoring_app_usage.csv").write_text("id,event_ts\n1,2025-07-01\n")
    with pytest.raises(InputError, match="scoring_app_usage has no column member_id"):
        read_table(spark, tmp_path, SCORING.app)
    (tmp_path / "app_usage.csv").write_text("member_id,event_ts\n1,yesterday\n")
    with pytest.raises((Py4JJavaError, PySparkException), match="yesterday"):
        read_table(spark, tmp_path, TRAINING.app).collect()


def test_datetime_audit_logs_missing_time_column(spark, odd_dir, tmp_path, caplog):
    for source in Path(odd_dir).iterdir():
        if source.name != "claims.parquet":
            (tmp_path / source.name).symlink_to(source)
    (tmp_path / "claims.csv").write_text("member_id,icd_code\n1,I10\n")
    audit = quality.datetime_audit(spark, tmp_path).filter("table_name = 'claims'")
    assert rows(audit) == [("claims", "diagnosis_date", 1, None, None)]
    assert "claims has no time column" in caplog.text


def test_key_shift_candidates_and_failures(spark):
    def make_cohort(*keys_by_table):
        return Cohort(
            *(
                create_small_df(spark, zip(keys), "member_id long")
                for keys in keys_by_table
            )
        )

    shifts = candidate_shifts(make_cohort([101, 102, 103], [1, 2, 3, 3], [2], []))
    assert [(s.delta, s.total_overlap) for s in shifts] == [
        (100, 4),
        (99, 3),
        (98, 1),
        (0, 0),
    ]
    with pytest.raises(InputError, match="No shift"):
        candidate_shifts(make_cohort([101], [], [], []))
    with pytest.raises(InputError, match="no members"):
        candidate_shifts(make_cohort([], [1], [], []))


def test_logs_are_written_with_shifted_keys(spark, odd_dir, tmp_path):
    delta = (
        ingest.scoring_key_shift(spark, odd_dir, tmp_path)
        .filter("chosen")
        .first()
        .delta
    )
    for table in SCORING.logs.values():
        cleaned_sql = ingest_sql.clean_table_sql(table.name, table.time_column)
        shifted_sql = (
            f"SELECT * REPLACE (member_id + {delta} AS member_id) FROM {cleaned_sql}"
        )
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/{table.name}.parquet"), odd_dir, shifted_sql
        )


def test_outputs_are_written_atomically_and_never_overwritten(spark, tmp_path):
    def interrupted_write(staging_path: str) -> None:
        spark.range(9).write.parquet(staging_path)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        filesystem.write_atomically(
            spark, f"{tmp_path}/numbers.parquet", interrupted_write
        )
    run = RunFolder(spark, tmp_path)
    assert run.table("numbers", spark.range(2)).count() == 2
    with pytest.raises(FileExistsError):
        run.table("numbers", spark.range(5))
    assert run.resume({"data": "a"}).stage("numbers", pytest.fail).count() == 2
    with pytest.raises(InputError, match="other inputs"):
        RunFolder(spark, tmp_path).resume({"data": "b"})


def test_shared_dir_holds_temp_files_and_is_required_on_clusters(spark):
    assert spark.conf.get(filesystem.CHECKPOINT_SETTING) in RunFolder(spark).root
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=filesystem.CHECKPOINT_SETTING):
        filesystem.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_keyed_table_keeps_latest_row_across_snapshots_and_replays(spark, tmp_path):
    schema = "key int, value string"
    table = KeyedTable(
        spark, tmp_path, StructType.fromDDL(schema), ["key"], snapshot_every=2
    )
    assert rows(table.read()) == []
    changes = [
        (1, [(1, "a"), (2, "a"), (None, "a")]),
        (2, [(2, "b")]),
        (2, [(2, "again")]),
    ]
    for version, changed_rows in [*changes, (3, [(None, "c"), (3, "c")])]:
        table.upsert(create_small_df(spark, changed_rows, schema), version)
    assert_rows_equal(table.read(), [(1, "a"), (2, "b"), (None, "c"), (3, "c")])
    assert_rows_equal(table.read(as_of=1), changes[0][1])
    assert not [path for path in table.read().inputFiles() if "version=1" in path]


def test_large_multiline_partition_is_read_back_from_csv_in_parallel(spark, tmp_path):
    visits = spark.range(0, 500_001, 1, 1).selectExpr("id", "'two\\nlines' AS title")
    write_csv(visits, path := str(tmp_path / "visits.csv"))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        result_df = read_csv(spark, path, {"id": "bigint"})
        assert result_df.rdd.getNumPartitions() == 3
        agg_exprs = ("count(*)", "bit_xor(xxhash64(id, title))")
        assert (
            result_df.selectExpr(*agg_exprs).first()
            == visits.selectExpr(*agg_exprs).first()
        )
