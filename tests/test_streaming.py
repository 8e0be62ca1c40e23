"""Tests that streaming tables match batch results regardless of batching, failures and restarts."""

import pytest

from staylift.frames import create_small_df
from staylift.plans import evaluation_sql, features_sql, ingest_sql, live
from staylift.sources.tables import TRAINING, read_table
from staylift.streaming import engagement, ingest
from staylift.streaming.claims_refresh import ClaimFeatureTable
from staylift.streaming.runner import read_stream
from tests import cohorts
from tests.support import assert_matches_sql, rows

TABLES = cohorts.make_edge_case_tables()


def write_input_batch(
    data_dir, table_names, delivery: int, deliveries: int = 2
) -> None:
    for name in table_names:
        batch_rows = TABLES[name][delivery::deliveries]
        cohorts.write_table(data_dir / name / f"{delivery}.parquet", name, batch_rows)


def run_streaming_job(spark, job, data_dir, *table_names):
    """Run the job after each of two input batches and return the final output DataFrame."""
    cohorts.write_tables(data_dir, {"churn_labels": TABLES["churn_labels"]})
    for delivery in (1, 0):
        write_input_batch(data_dir, table_names, delivery)
        result_df = job(spark, str(data_dir), str(data_dir / "out"))
    return result_df


def build_join_sql(left: str, right: str) -> str:
    return f"({left}) JOIN ({right}) USING (member_id)"


def build_select_sql(df, source: str) -> str:
    return f"SELECT {', '.join(df.columns)} FROM {source}"


def test_app_engagement(spark, odd_dir, tmp_path):
    result_df = run_streaming_job(
        spark, live.follow_app_engagement, tmp_path, "app_usage"
    )
    last_session_sql = (
        "SELECT member_id, max(event_ts) AS last_session_ts FROM app_usage GROUP BY 1"
    )
    last_session_df = result_df.select("member_id", "last_session_ts")
    assert_matches_sql(
        last_session_df, odd_dir, f"{last_session_sql} HAVING member_id IS NOT NULL"
    )
    known_df = result_df.filter("member_id > 0").drop("last_session_ts")
    batch_sql = build_join_sql(
        features_sql.APP_ENGAGEMENT, features_sql.APP_PERIOD_SHIFT
    )
    assert_matches_sql(
        known_df,
        odd_dir,
        build_select_sql(known_df, f"{batch_sql} WHERE has_app_usage = 1"),
    )


def test_health_visits(spark, odd_dir, tmp_path):
    result_df = run_streaming_job(
        spark, live.follow_health_visits, tmp_path, "web_visits"
    )
    batch_sql = build_join_sql(
        features_sql.WEB_ENGAGEMENT, features_sql.HEALTH_VISIT_SPLIT
    )
    assert_matches_sql(
        result_df,
        odd_dir,
        build_select_sql(result_df, f"{batch_sql} WHERE has_web_usage = 1"),
    )


def test_disengagement(spark, odd_dir, tmp_path):
    result_df = run_streaming_job(
        spark, live.follow_disengagement, tmp_path, "app_usage", "web_visits"
    )
    flags_df = result_df.drop("last_digital_ts")
    batch_sql = f"({features_sql.CROSS_CHANNEL_ENGAGEMENT})"
    assert_matches_sql(flags_df, odd_dir, build_select_sql(flags_df, batch_sql))


def test_distinct_claims(spark, odd_dir, tmp_path):
    result_df = run_streaming_job(
        spark, live.follow_distinct_claims, tmp_path, "claims"
    )
    assert_matches_sql(result_df, odd_dir, features_sql.CLAIMS_DEDUP)


def test_resubmitted_claims_are_deduplicated_before_state_store(spark, tmp_path):
    claims = TABLES["claims"]
    for delivery in range(2):
        skewed_claims = claims + claims[:1] * 30_000
        cohorts.write_table(
            tmp_path / "claims" / f"{delivery}.parquet", "claims", skewed_claims
        )
    stream_df = read_stream(spark, tmp_path / "claims", TRAINING.claims, 1)
    table = ingest.live_distinct_claims(stream_df, tmp_path / "out")
    (query := table.start(availableNow=True)).awaitTermination()
    assert table.read().count() == len(set(claims))
    state_metrics = [progress.stateOperators[0] for progress in query.recentProgress]
    assert [metrics.numRowsUpdated for metrics in state_metrics] == [
        len(set(claims)),
        0,
    ]
    assert state_metrics[0].customMetrics["numDroppedDuplicateRows"] < 10


def test_visits_are_split_into_clean_and_quarantined(spark, odd_dir, tmp_path):
    result_df = run_streaming_job(
        spark, live.follow_scoring_visits, tmp_path, "scoring_web_visits"
    )
    cleaned_sql = ingest_sql.clean_table_sql("scoring_web_visits", "event_ts")
    assert_matches_sql(result_df, odd_dir, f"FROM {cleaned_sql}")
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/quarantine").drop("version")
    invalid_key_sql = (
        f"FROM scoring_web_visits WHERE {ingest_sql.parse_key_sql()} IS NULL"
    )
    assert_matches_sql(quarantined_df, odd_dir, invalid_key_sql)


def test_ipw_uplift(spark, odd_dir, tmp_path):
    result_df = run_streaming_job(
        spark, live.follow_ipw_uplift, tmp_path, "past_predictions"
    )
    assert_matches_sql(
        result_df,
        odd_dir,
        build_select_sql(result_df, f"({evaluation_sql.IPW_UPLIFT})"),
    )


@pytest.mark.parametrize("after_storing", [False, True])
@pytest.mark.parametrize(
    ("live_table", "source", "figure", "expected"),
    [
        (
            ingest.live_distinct_claims,
            TRAINING.claims,
            "count(*)",
            len(set(TABLES["claims"])),
        ),
        (
            engagement.live_app_engagement,
            TRAINING.app,
            "sum(total_app_sessions)",
            sum(member_id is not None for member_id, _ in TABLES["app_usage"]),
        ),
    ],
    ids=["appended", "upserted"],
)
def test_failed_batch_is_applied_exactly_once_after_restart(
    spark, tmp_path, live_table, source, figure, expected, after_storing
):
    for delivery in range(3):
        write_input_batch(tmp_path, [source.name], delivery, deliveries=3)
    table = live_table(
        read_stream(spark, tmp_path / source.name, source, 1), tmp_path / "out"
    )

    def fail_in_second_batch(batch_df, version):
        if version == 1 or after_storing:
            table.store(batch_df, version)
        if version == 2:
            raise OSError("made-up outage")

    with pytest.raises(Exception, match="made-up outage"):
        table._replace(store=fail_in_second_batch).catch_up()
    assert table.catch_up().selectExpr(figure).first()[0] == expected


def test_claim_features_handle_redelivery_and_interrupted_merge(
    spark, odd_dir, tmp_path
):
    first_batch, second_batch, third_batch = (
        create_small_df(spark, TABLES["claims"][start::3], TRAINING.claims.schema)
        for start in range(3)
    )
    table = ClaimFeatureTable(read_table(spark, odd_dir, TRAINING.members), tmp_path)
    table.merge(first_batch)
    assert table.read().count() == len(TABLES["churn_labels"])
    table.record(second_batch)
    table.merge(third_batch)
    batch_sql = build_join_sql(
        features_sql.CLAIMS_SUMMARY, features_sql.PRIORITY_CONDITIONS
    )
    assert_matches_sql(table.read(), odd_dir, build_select_sql(table.read(), batch_sql))

    rows_before = rows(table.read())
    assert rows(live.merge_claims_delivery(spark, odd_dir, tmp_path)) == rows_before
    assert (
        spark.read.parquet(f"{tmp_path}/features/changes")
        .filter("version > 3")
        .isEmpty()
    )


def test_claims_are_backfilled_for_late_arriving_members(spark, odd_dir, tmp_path):
    members, claims = (
        read_table(spark, odd_dir, t) for t in (TRAINING.members, TRAINING.claims)
    )
    ClaimFeatureTable(members.filter("member_id % 2 = 0"), tmp_path).merge(claims)
    table = ClaimFeatureTable(members, tmp_path)
    table.merge(claims.limit(0))
    batch_sql = build_join_sql(
        features_sql.CLAIMS_SUMMARY, features_sql.PRIORITY_CONDITIONS
    )
    assert_matches_sql(table.read(), odd_dir, build_select_sql(table.read(), batch_sql))


def test_events_are_backfilled_for_late_arriving_members(spark, odd_dir, tmp_path):
    write_input_batch(tmp_path, ["app_usage", "web_visits"], 0, deliveries=1)
    for members in (TABLES["churn_labels"][::2], TABLES["churn_labels"]):
        cohorts.write_tables(tmp_path, {"churn_labels": members})
        result_df = live.follow_disengagement(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    flags_df = result_df.drop("last_digital_ts")
    batch_sql = f"({features_sql.CROSS_CHANNEL_ENGAGEMENT})"
    assert_matches_sql(flags_df, odd_dir, build_select_sql(flags_df, batch_sql))
