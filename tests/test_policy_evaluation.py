"""Test curves, metrics and rankings on worked examples, and estimates against exact results."""

import numpy as np
import pytest
from staylift.frames import create_small_df
from staylift.operators import metrics, rankings, uplift
from staylift.operators.policies import CONFIG
from staylift.plans import evaluation, evaluation_sql
from tests.support import assert_rows_equal, run_duckdb_query

SHARES = np.arange(101) * 0.01


@pytest.fixture(scope="module")
def eight_members(spark):
    """Return eight members in descending score order, each with a propensity of 0.5."""
    outcomes = [(1, 0), (0, 1), (1, 0), (0, 1), (1, 0), (0, 0), (1, 1), (0, 0)]
    return create_small_df(
        spark,
        [
            (member_id, t, y, 0.5, -float(member_id))
            for member_id, (t, y) in enumerate(outcomes)
        ],
        "member_id long, outreach int, churn int, e_hat double, score double",
    )


@pytest.fixture(scope="module")
def curve(eight_members):
    return uplift.qini_curves(eight_members, [], bins=4, min_arm_weight=1).checkpoint()


def test_qini_curve_and_area(curve):
    points = [(1, 0.0, 0.0), (2, 2.0, 0.5), (4, 4.0, 1.0), (6, 4.0, 1.5), (8, 2.0, 2.0)]
    assert_rows_equal(curve.select("n", "saved", "saved_random"), points)
    assert_rows_equal(uplift.curve_areas(curve, []), [(8, 0.25, 1.75, 0.875)])


def test_qini_curve_depends_only_on_score_order(eight_members, curve):
    transformed_df = eight_members.selectExpr(
        "* EXCEPT (score)", "exp(50 * score) AS score"
    )
    assert_rows_equal(uplift.qini_curves(transformed_df, [], 4, 1), curve.collect())


def test_min_arm_weight_threshold_is_inclusive(eight_members):
    assert uplift.overall_uplift(eight_members, [], 8).first().uplift == 0.25
    assert uplift.overall_uplift(eight_members, [], 8.001).first().uplift == 0


def test_classification_metrics(spark):
    scored_df = create_small_df(
        spark, [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "y int, p double"
    )
    assert_rows_equal(
        metrics.classification_metrics(scored_df, [], "p", "y"), [(4, 2, 0.75, 5 / 6)]
    )
    single_class_df = metrics.classification_metrics(scored_df, ["y"], "p", "y")
    assert_rows_equal(single_class_df, [(0, 2, 0, None, None), (1, 2, 2, None, 1.0)])


def test_estimated_qini_curve_is_within_error_bound(spark):
    num_members = 60_000
    scored_df = spark.range(num_members).selectExpr(
        "id AS member_id",
        "if(id % 10 = 0, 0.5D, 4 * rand(1)) AS score",
        "if(id % 5000 = 1, 0D, 0.2D + 0.6D * rand(2)) AS e_hat",
        "int(rand(3) < 0.5) AS outreach",
        "int(rand(4) < 0.4 - outreach * score / 12) AS churn",
    )
    exact, estimated = (
        curve_fn(scored_df, [], 100, 30).orderBy("bin").toPandas()
        for curve_fn in (uplift.qini_curves, uplift.estimated_qini_curves)
    )
    errors = (exact.saved - estimated.saved).abs()
    assert list(exact.n) == list(estimated.n)
    assert (errors > 1e-6).sum() > 30
    assert errors.max() <= uplift.CURVE_ERROR * num_members and errors.iloc[-1] < 1e-6


def test_estimated_auqc_on_edge_case_data(spark, odd_dir):
    exact = run_duckdb_query(odd_dir, evaluation_sql.AUQC_BY_POLICY).to_pandas()
    estimated = evaluation.auqc_approx(spark, odd_dir).toPandas()
    merged = exact.merge(estimated, on=["k_features", "model", "variant"], how="outer")
    assert (
        (merged.auqc_raw_x - merged.auqc_raw_y).abs()
        <= uplift.CURVE_ERROR * merged.n_members
    ).all()
    assert list(merged.overall_uplift_y) == pytest.approx(list(merged.overall_uplift_x))


def test_random_policy_auqc_matches_pandas_reference(spark, odd_dir):
    members = run_duckdb_query(
        odd_dir, f"FROM {evaluation_sql.WEIGHTED_PREDICTIONS}"
    ).to_pandas()
    scored = members.merge(evaluation.random_baseline(spark, odd_dir).toPandas())
    expected = []
    for config, ranked in scored.sort_values("score", ascending=False).groupby(
        [*CONFIG]
    ):
        saved = []
        for share in SHARES:
            top = ranked.head(max(1, round(share * len(ranked))))
            has_min_weight = min(top.w0.sum(), top.w1.sum()) >= 30
            rates = [
                np.average(top.churn, weights=w) if has_min_weight else 0
                for w in (top.w0, top.w1)
            ]
            saved.append((rates[0] - rates[1]) * len(top))
        area = np.trapezoid(saved - saved[-1] * SHARES, SHARES)
        expected.append((int(config[0]), config[1], float(area)))
    assert_rows_equal(
        evaluation.random_policy_auqc(spark, odd_dir).select(*CONFIG, "auqc_raw"),
        expected,
    )


@pytest.mark.parametrize("folder", ["larger_dir", "odd_dir"])
def test_estimated_quantiles_are_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    measures = run_duckdb_query(data_dir, evaluation_sql.SCORE_MEASURES).to_pandas()
    groups = measures.groupby(["k_features", "model", "measure"]).value
    estimates = evaluation.score_quantiles_approx(spark, data_dir).collect()
    assert len(estimates) == groups.ngroups * len(evaluation.SCREENING_PERCENTS)
    for k_features, model, measure, percent, n, value in estimates:
        values = groups.get_group((k_features, model, measure))
        tolerance = metrics.QUANTILE_RANK_ERROR * n + 1
        assert n == len(values)
        # Spark's and DuckDB's `pow` may differ in the last digit.
        lower_rank = np.sum(values < value - 1e-15)
        upper_rank = np.sum(values <= value + 1e-15)
        assert lower_rank - tolerance <= n * percent / 100 <= upper_rank + tolerance


def test_consensus_of_feature_rankings(spark):
    def make_importance_df(*importances):
        return create_small_df(
            spark, zip("abcde", importances), "feature string, value double"
        )

    views = {
        "first": make_importance_df(0.3, 0.1, 0.1, 0.0, None),
        "second": make_importance_df(0.0, 0.2, 0.5),
    }
    ranks = {f"rank_{name}": rankings.average_rank(name) for name in views}
    ranking_df = rankings.with_mean_rank(
        rankings.join_importance_views(views, "value"), ranks
    )
    assert_rows_equal(
        ranking_df.selectExpr(
            "feature", "rank_first", "rank_mean", rankings.ordinal_rank("first")
        ),
        [
            ("a", 1.0, 2.0, 0),
            ("b", 2.5, 2.25, 1),
            ("c", 2.5, 1.75, 2),
            ("d", 4.0, 4.0, 3),
        ]
        + [("e", None, None, 4)],
    )
    assert rankings.best_features(ranking_df, ["e", "b", "c"], 9) == ["c", "b", "e"]
    assert rankings.best_features(ranking_df, ["z", "y"], 1) == ["z"]
