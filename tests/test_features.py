"""Test feature behaviour not covered by the SQL definitions. All members are synthetic."""

from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest

from staylift.features import web
from staylift.features.activity import aggregate_member_activity
from staylift.features.members import build_member_features
from staylift.features.model_input import FeatureSpace, build_model_input
from staylift.features.titles import Vocabulary
from staylift.frames import create_small_df
from staylift.plans import features, features_sql
from staylift.settings import DEFAULTS, with_overrides
from staylift.sources.tables import TRAINING, read_table, read_training
from tests import cohorts
from tests.support import assert_rows_equal, run_duckdb_query


@pytest.fixture(scope="module")
def one_member(spark, tmp_path_factory):
    """Create a single-member cohort with three app sessions, four claims and no web visits."""
    sessions = [
        datetime(2025, 7, 2, 23, 30),
        datetime(2025, 7, 8),
        datetime(2025, 7, 15, 23),
    ]
    tables = {
        "churn_labels": [(1, datetime(2025, 6, 21), 0, 1, None, None)],
        "app_usage": [(1, ts) for ts in sessions],
        "web_visits": [],
        "claims": [(1, "E11.9", datetime(2025, 7, 10))] * 2
        + [(1, "I10", datetime(2025, 5, 1)), (1, "M54.5", datetime(2024, 1, 1))],
    }
    return read_training(
        spark, cohorts.write_tables(tmp_path_factory.mktemp("one"), tables)
    )


def test_member_features_match_hand_computed_values(one_member):
    expected = {
        "tenure_days_at_obs_start": 10,
        "days_since_signup": 25,
        "total_claims": 3,
        "claims_last_30d": 1,
        "claims_last_365d": 2,
        "comorbidity_score": 2,
        "claims_severity": 4.5,
        "days_since_last_claim": 6,
        "app_night_sessions": 3,
        "app_late_minus_early": 1,
        "days_since_last_app_session": 0,
        "days_since_last_web_visit": 999,
        "web_title_gini": 0,
        "channels_used": 2,
        "rfm_norm": 0.6,
    }
    (row,) = build_member_features(one_member, DEFAULTS.features).collect()
    assert {name: row[name] for name in expected} == expected


def test_settings_change_windows_codes_and_columns(one_member):
    overrides = {
        "window_start": "2025-06-25",
        "window_end": "2025-07-25",
        "lookback_days": [15],
        "priority_codes": ["M54.5"],
        "condition_groups": [["metabolic", ["E1", "I1"], 3]],
        "topics": [],
        "night_hours": [],
        "web_mode": "agg_only",
    }
    (row,) = build_member_features(
        one_member, with_overrides(DEFAULTS.features, overrides)
    ).collect()
    assert (row.tenure_days_at_obs_start, row.app_sessions_per_day) == (4, 0.1)
    assert (row.claims_last_15d, row.has_m54_5, row.metabolic, row.claims_severity) == (
        1,
        1,
        2,
        6,
    )
    assert (row.topic_engagement, row.app_night_sessions) == (0, 0)
    assert not [name for name in row.asDict() if name.startswith("web_title")]


def test_active_day_count_is_exact_over_long_date_range(spark):
    events_df = spark.range(-700, 700).selectExpr(
        "1 AS member_id",
        "TIMESTAMP_NTZ '1970-01-01' + id * INTERVAL 12 HOURS AS event_ts",
    )
    activity_df = aggregate_member_activity(events_df, {"events": "count(*)"}, "days")
    assert_rows_equal(activity_df, [(1, 1400, 700, datetime(1970, 12, 16, 12))])


def test_web_mode_tables_match_expected_shape_and_summary_stats(
    spark, odd_dir, tmp_path
):
    summary = features.web_feature_modes(spark, odd_dir, out_dir=tmp_path).toPandas()
    vocabulary = run_duckdb_query(
        odd_dir, f"FROM ({features_sql.TITLE_VOCABULARY}) ORDER BY position"
    )
    count_cols = vocabulary.column("column_name").to_pylist()
    ratio_cols = [name.replace("cnt", "ratio", 1) for name in count_cols]
    expected = run_duckdb_query(odd_dir, features_sql.TITLE_COUNTS_AND_RATIOS).sort_by(
        "member_id"
    )
    num_titles = len(count_cols)
    widths = {
        "agg_only": 0,
        "counts": num_titles,
        "ratios": num_titles,
        "counts+conc": num_titles + 5,
    }
    for mode, width in widths.items():
        table = spark.read.parquet(f"{tmp_path}/web_features/{mode}.parquet").toPandas()
        table = table.set_index("member_id").sort_index()
        stats = summary[summary.web_mode == mode].set_index("feature")
        assert (
            table.shape == (expected.num_rows, 24 + width) and len(stats) == 24 + width
        )
        assert stats.n_nonzero.to_dict() == (table != 0).sum().to_dict()
        assert stats.mean_value.to_dict() == pytest.approx(table.mean().to_dict())
        if mode == "ratios":
            assert np.allclose(
                table[ratio_cols], expected.column("web_title_ratios").to_pylist()
            )


def test_unknown_web_mode_is_rejected(spark, odd_dir, one_member):
    with pytest.raises(ValueError, match="web mode"):
        build_member_features(one_member, replace(DEFAULTS.features, web_mode="all"))
    with pytest.raises(ValueError, match="web mode"):
        features.web_feature_modes(spark, odd_dir, modes=["all"])


def test_settings_select_title_features(spark, odd_dir):
    def get_title_counts(**overrides) -> np.ndarray:
        settings = replace(DEFAULTS, features=replace(DEFAULTS.features, **overrides))
        df = features.member_feature_table(spark, odd_dir, settings).orderBy(
            "member_id"
        )
        return np.array([row[0] for row in df.select("web_title_counts").collect()])

    titles = Vocabulary.of(read_table(spark, odd_dir, TRAINING.web)).titles
    assert np.array_equal(
        get_title_counts(titles=(titles[4], titles[2])), get_title_counts()[:, [2, 4]]
    )
    assert get_title_counts(web_mode="agg_only").size == 0


def test_distinct_url_estimates_are_accurate_at_low_and_high_cardinality(spark):
    url_counts = {1: 200_000, 2: 3_000, 3: 40}
    edge_case_visits = [(4, ""), (4, None), (5, None), (None, "/")]
    visits_df = create_small_df(spark, edge_case_visits, "member_id int, url string")
    for member_id, num_urls in url_counts.items():
        visits_df = visits_df.union(
            spark.range(400_000).selectExpr(str(member_id), f"string(id % {num_urls})")
        )
    members_df = spark.range(1, 7).toDF("member_id")
    actual = {
        row[0]: row[1:]
        for row in web.with_url_estimate(members_df, visits_df).collect()
    }
    assert [actual[member_id] for member_id in (4, 5, 6)] == [(2, 1), (1, 0), (0, 0)]
    for member_id, num_urls in url_counts.items():
        assert actual[member_id] == (400_000, pytest.approx(num_urls, rel=0.03))


def test_inputs_are_aligned_to_training_feature_space(spark):
    training_df = create_small_df(
        spark,
        [
            (1, 0, 1, datetime(2025, 1, 1), 2.5, True, "b", "x"),
            (2, 1, 0, None, None, None, None, "x"),
        ],
        "member_id long, churn int, outreach int, seen timestamp_ntz, "
        "`the.size` double, flag boolean, plan string, region string",
    )
    space = FeatureSpace.of(training_df)
    assert space == FeatureSpace(
        ["flag", "the.size"], {"plan": ["NA", "b"], "region": ["x"]}
    )
    assert_rows_equal(
        build_model_input(training_df, space),
        [(1, 0, 1, "b", "x", [1, 2.5]), (2, 1, 0, "NA", "x", [0, 0])],
    )
    scoring_df = create_small_df(
        spark,
        [(float("nan"), "unseen", 9), (1.0, None, 9)],
        "`the.size` double, plan string, extra int",
    )
    design_rows = space.align(scoring_df).selectExpr(space.design_row()).collect()
    assert [row[0] for row in design_rows] == [[0, 0, 0, 0, 0], [0, 1, 1, 0, 0]]
