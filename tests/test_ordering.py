"""Test cell-based ranks and running sums against an in-memory sort."""

import random
from itertools import accumulate

import pytest

from staylift import frames
from staylift.frames import create_small_df
from staylift.operators.ordering import Ordering
from tests.support import assert_rows_equal

CELL_ROWS = 25


@pytest.fixture(scope="module")
def values():
    """Return rows with tied scores (a third), near-ties and keys spanning the 64-bit range."""
    rng = random.Random(3)
    scores = (
        [0.0] * 300
        + [0.5 + step * 2e-16 for step in range(200)]
        + [1e300, -1e300, -0.0]
    )
    scores += [rng.gauss(0, 1) for _ in range(400)]
    keys = [2**63 - 1, -(2**63), *(2**62 + step for step in range(len(scores) - 2))]
    groups = ["big", "big", "big", "small", None]
    return [(rng.choice(groups), *row, rng.randrange(9)) for row in zip(scores, keys)]


@pytest.fixture(scope="module")
def table(spark, values):
    return create_small_df(
        spark, values, "label string, score double, key long, weight long"
    )


@pytest.fixture(scope="module")
def ordering(table):
    return Ordering(
        table, ["label"], ["-score", "key"], {"total": "weight"}, cell_rows=CELL_ROWS
    )


@pytest.fixture(scope="module")
def expected(values):
    ranked = []
    for label in {row[0] for row in values}:
        group = sorted(
            (row for row in values if row[0] == label), key=lambda r: (-r[1], r[2])
        )
        totals = accumulate(row[3] for row in group)
        for rank, (row, total) in enumerate(zip(group, totals), start=1):
            ranked.append((*row, rank, len(group), total))
    return ranked


def test_ranks_and_running_sums(ordering, expected):
    assert_rows_equal(ordering.ranked(), expected)


def test_ties_and_dense_ranges_are_split_into_bounded_cells(ordering):
    assert ordering.cells.selectExpr("max(cell_rows)").first()[0] <= CELL_ROWS


def test_head(ordering, expected):
    assert_rows_equal(ordering.head(200), [row for row in expected if row[4] <= 200])


@pytest.mark.parametrize("steps", [3, 1000])
def test_resolves_rows_at_evenly_spaced_ranks(ordering, expected, steps):
    expected_rows = [
        (*row, point)
        for row in expected
        for point in range(steps + 1)
        if row[4] == max(1, point * row[5] // steps)
    ]
    located_df = ordering.locate(steps, f"greatest(1, point * group_rows DIV {steps})")
    assert_rows_equal(ordering.resolve(located_df), expected_rows)


def test_ranks_match_when_cells_exceed_broadcast_threshold(
    table, expected, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    shuffle_ordering = Ordering(
        table, ["label"], ["-score", "key"], {"total": "weight"}, cell_rows=150
    )
    assert_rows_equal(shuffle_ordering.ranked(), expected)


def test_duplicate_rows_get_consecutive_ranks(spark):
    duplicates_df = spark.range(60).selectExpr("1D AS score")
    ranked_df = Ordering(duplicates_df, [], ["score"], cell_rows=10).ranked()
    assert_rows_equal(ranked_df, [(1.0, rank, 60) for rank in range(1, 61)])


def test_empty_input(table):
    assert Ordering(table.limit(0), ["label"], ["score"]).ranked().count() == 0
