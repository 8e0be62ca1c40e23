"""Test that distinct claim counts per member do not duplicate each claim for every aggregate."""

from datetime import datetime

from staylift.features.claims import with_claim_features
from staylift.frames import create_small_df
from staylift.settings import DEFAULTS
from tests.support import get_physical_plan


def test_counts_distinct_codes_dates_and_families_without_expand(spark):
    # These claims are synthetic.
    early = datetime(2025, 1, 1)
    late = datetime(2025, 2, 1)
    rows = [(1, code, early) for code in ("E11.9", "E11.9", "E11.0", ".E11", "", None)]
    rows += [(1, "I10", None), (1, None, late), (2, None, None), (None, "I10", late)]
    claims_df = create_small_df(
        spark, rows, "member_id long, icd_code string, diagnosis_date timestamp_ntz"
    )
    features_df = with_claim_features(
        spark.range(1, 4).toDF("member_id"), claims_df, DEFAULTS.features
    )
    assert "Expand" not in get_physical_plan(features_df)
    counts_df = features_df.select(
        *("member_id", "total_claims", "active_claim_days"),
        *("unique_icd_count", "unique_icd_family1", "unique_icd_family3"),
    )
    assert {dtype for _, dtype in counts_df.dtypes} == {"bigint"}
    assert sorted(counts_df.collect()) == [
        (1, 7, 2, 5, 4, 3),
        (2, 1, 0, 0, 0, 0),
        (3, 0, 0, 0, 0, 0),
    ]
