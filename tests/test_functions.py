"""Test row-level SQL expressions against hand-computed values. All inputs are synthetic."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from staylift.frames import create_small_df
from staylift.functions import scores, text
from staylift.functions.concentration import concentration_measures
from staylift.functions.numeric import clip_probability, safe_ratio
from staylift.functions.parsing import parse_key, parse_time
from staylift.functions.sql import literal, quote
from staylift.functions.times import whole_days_until
from tests import cohorts

URL_ORIGIN = text.url_origin("v")
PATH_DEPTH = text.path_depth(text.url_path("v", URL_ORIGIN))


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a SQL expression over the given values of column `v`."""

    def evaluate_expression(
        expression: str, values: list, dtype: str = "string"
    ) -> list:
        df = create_small_df(spark, [(value,) for value in values], f"v {dtype}")
        return df.selectExpr(expression).toArrow().column(0).to_pylist()

    return evaluate_expression


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash\\", "${env:HOME}", "a\nb", "🥗", 1e-300, -3]
)
def test_literals_round_trip(evaluate, value):
    assert evaluate(literal(value), [None]) == [value]


def test_quote_escapes_special_characters_in_identifiers(spark):
    name = "a.b `c`"
    assert spark.range(1).toDF(name).selectExpr(quote(name)).columns == [name]


def test_safe_ratio_is_zero_where_undefined(evaluate):
    assert evaluate(safe_ratio("3", "v"), [2, 0, None], "int") == [1.5, 0, 0]


def test_clip_probability_preserves_null(evaluate):
    clipped = evaluate(clip_probability("v", 0.25), [0.0, 0.5, 1.0, None], "double")
    assert clipped == [0.25, 0.5, 0.75, None]


@pytest.mark.parametrize("anchor", [datetime(2025, 7, 16), datetime(2025, 7, 3, 6)])
def test_whole_days_until_floors_elapsed_days(evaluate, anchor):
    expected = [ts and (anchor - ts) // timedelta(days=1) for ts in cohorts.TIMESTAMPS]
    assert (
        evaluate(whole_days_until("v", anchor), cohorts.TIMESTAMPS, "timestamp_ntz")
        == expected
    )


def test_keys_are_parsed_leniently(evaluate):
    valid_keys = {
        "12": 12,
        " +0012 ": 12,
        "12.7": 12,
        "-1.9": -1,
        "0": 0,
        "9" * 18: 10**18 - 1,
    }
    assert evaluate(parse_key("v"), list(valid_keys)) == list(valid_keys.values())
    assert set(evaluate(parse_key("v"), cohorts.BAD_KEYS)) == {None}


def test_parse_time_accepts_only_valid_timestamps_in_supported_formats(evaluate):
    valid = cohorts.TIMESTAMP_STRINGS[:5]
    invalid = cohorts.TIMESTAMP_STRINGS[5:]
    assert evaluate(parse_time("v"), valid) == [
        datetime.fromisoformat(t.strip()) for t in valid
    ]
    assert set(evaluate(parse_time("v"), invalid)) == {None}


def test_extracts_url_domain_and_path_depth(evaluate):
    urls = [
        "https://U:p@Ex.test:80/a//b/?x=1#f",
        "ex.test/a/b",
        "//Host",
        "http://h?p=/a",
        "",
    ]
    assert evaluate(text.url_domain(URL_ORIGIN), urls) == [
        "u:p@ex.test:80",
        "",
        "host",
        "h",
        "",
    ]
    assert evaluate(PATH_DEPTH, urls) == [3, 3, 0, 0, 0]


def test_long_strings_are_not_truncated(evaluate):
    assert evaluate(PATH_DEPTH, ["//h" + "/a" * 100_000]) == [100_000]
    assert evaluate(text.title_slug("v"), ["a" + " " * 200_000 + "b"]) == ["a_b"]


def test_keywords_match_as_literal_substrings(evaluate):
    matches = evaluate(
        text.contains_keyword("v", ["Run", "a.c"]), ["brunch", "abc", "a.c"]
    )
    assert matches == [True, False, True]
    assert evaluate(text.contains_keyword("v", []), ["anything"]) == [False]


def test_title_slug_normalises_whitespace_and_drops_special_characters(evaluate):
    titles = [" Two \t words\n", "café & bar", "_kept_", "夜"]
    assert evaluate(text.title_slug("v"), titles) == [
        "Two_words",
        "caf__bar",
        "_kept_",
        "",
    ]


@pytest.mark.parametrize(
    ("runs", "vocabulary_size", "expected"),
    [
        ([(1, 1), (3, 1)], 4, [0.562335, 0.405639, 0.75, 1, 0.625]),
        ([(1, 1), (3, 1)], 2, [0.562335, 0.811278, 0.75, 0.75, 0.25]),
        ([(2, 5)], 5, [1.609438, 1, 0.2, 0.6, 0]),
        ([(4, 1)], 1, [0, 0, 1, 1, 0]),
        ([], 0, [0, 0, 0, 0, 0]),
    ],
)
def test_concentration_measures(evaluate, runs, vocabulary_size, expected):
    total = sum(visits * titles for visits, titles in runs)
    measures = ", ".join(
        concentration_measures("v", str(total), vocabulary_size).values()
    )
    (actual,) = evaluate(
        f"array({measures})", [runs], "array<struct<visits: long, titles: long>>"
    )
    assert actual == pytest.approx(expected, abs=1e-6)


def test_doubly_robust_uplift(spark):
    outcomes = [(t, y, 0.4, 0.3, 0.5) for t in (0, 1) for y in (0, 1)]
    schema = "outreach int, churn int, a double, b double, e_hat double"
    df = create_small_df(spark, outcomes, schema)
    uplifts = [
        row[0] for row in df.selectExpr(scores.doubly_robust_uplift("a", "b")).collect()
    ]
    assert uplifts == pytest.approx([-0.7, 1.3, 0.7, -1.3])


def test_random_scores_are_standard_normal_and_independent(spark):
    num_members = 40_000

    def sample_scores(
        k_features: int, model: str, seed: int, num_partitions: int
    ) -> np.ndarray:
        members_df = spark.range(0, num_members, 1, num_partitions).selectExpr(
            "id AS member_id", f"{k_features} AS k_features", f"'{model}' AS model"
        )
        return (
            members_df.selectExpr(scores.random_score(seed))
            .toArrow()
            .column(0)
            .to_numpy()
        )

    baseline = sample_scores(20, "a", 42, 1)
    tolerance = 5 / num_members**0.5
    assert np.array_equal(baseline, sample_scores(20, "a", 42, 7))
    stats = [baseline.mean(), baseline.std(), np.mean(np.abs(baseline) < 1)]
    assert stats == pytest.approx([0, 1, 0.683], abs=tolerance)
    others = (
        sample_scores(40, "a", 42, 1),
        sample_scores(20, "b", 42, 1),
        sample_scores(20, "a", 43, 1),
        range(num_members),
    )
    for other in others:
        assert abs(np.corrcoef(baseline, other)[0, 1]) < tolerance
