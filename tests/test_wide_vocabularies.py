"""Tests that every title and category becomes a feature, even with over 10,000 distinct values."""

from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from staylift.plans import features, preparation
from tests import cohorts

VOCABULARY_SIZE = 10_001
DAY = datetime(2025, 7, 2)


@pytest.fixture(scope="module")
def titled_dir(tmp_path_factory):
    """Write tables where members 1 and 2 visit alternating titles once and member 3 has no visits."""
    visits = [(1 + n % 2, DAY, f"page {n:05}", None) for n in range(VOCABULARY_SIZE)]
    tables = {name: [] for name in cohorts.make_edge_case_tables()} | {
        "churn_labels": [
            (member_id, DAY, 0, 0, "basic", True) for member_id in (1, 2, 3)
        ],
        "scoring_members": [
            (str(member_id), None, "basic", True) for member_id in (1, 2, 3)
        ],
        "web_visits": visits,
        "scoring_web_visits": [
            (str(member_id), None, title, None) for member_id, _, title, _ in visits
        ],
    }
    return cohorts.write_tables(tmp_path_factory.mktemp("titled"), tables)


def assert_counts_complete(df) -> None:
    actual = dict(df.select("member_id", "web_title_counts").collect())
    assert actual == {
        m: [int(1 + n % 2 == m) for n in range(VOCABULARY_SIZE)] for m in (1, 2, 3)
    }


@pytest.mark.parametrize(
    "job", [features.member_feature_table, features.scoring_feature_table]
)
def test_feature_tables_include_every_title(spark, titled_dir, job):
    assert_counts_complete(job(spark, titled_dir))


def test_wide_table_has_two_columns_per_title(spark, titled_dir, tmp_path):
    assert_counts_complete(
        features.title_counts_and_ratios(spark, titled_dir, out_dir=tmp_path)
    )
    wide_table = pq.read_table(tmp_path / "title_features.parquet").sort_by("member_id")
    assert wide_table.shape == (3, 1 + 2 * VOCABULARY_SIZE)
    assert wide_table["web_title_ratio__page_10000"].to_pylist() == [1 / 5001, 0, 0]


def test_one_hot_encoding_includes_every_category(spark, tmp_path):
    tables = {
        "churn_labels": [
            (n, DAY, 0, 0, f"plan {n:05}", True) for n in range(VOCABULARY_SIZE)
        ],
        "scoring_members": [("0", None, "unseen", True)],
    }
    encoded_df = preparation.one_hot_encoding(
        spark, cohorts.write_tables(tmp_path, tables)
    )
    assert encoded_df.count() == VOCABULARY_SIZE + 1
    for row in encoded_df.filter("member_id % 1000 = 0").collect():
        expected = [row.member_id] if row.cohort == "train" else []
        assert (
            len(row.indicators) == VOCABULARY_SIZE
            and np.flatnonzero(row.indicators).tolist() == expected
        )
