"""Test top-k search and embedding near-duplicate detection against brute-force results."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from staylift.frames import create_small_df
from staylift.llm import embedding_dedup
from staylift.llm.block_search import BlockIndex, quantise, top_k_search
from staylift.llm.embedding_dedup import find_near_duplicate_vectors, quantise_to_int8
from tests.llm.corpora import find_component_min_ids, add_conflicting_columns
from tests.support import assert_rows_equal

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_VECTORS = [None, [1.0, None], [math.nan] * 8, [math.inf] * 8, [-math.inf] * 8]


def make_embedding_rows() -> list[tuple]:
    """Build clusters with cosine similarities around 0.98, exact duplicates and edge cases."""
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 8)) / 3
    vectors = centres[rng.integers(0, 12, 240)] + rng.normal(size=(240, 8)) * 0.06
    rows = [(n, vector, n % 2) for n, vector in enumerate(vectors.tolist())]
    dup = rows[0][1]
    rows += [(n, dup, 0) for n in range(300, 400)] + [
        rows[20],
        (None, dup, 0),
        (-20, dup, None),
    ]
    edge_cases = [
        *INVALID_VECTORS,
        [],
        [0.0] * 8,
        [0.0] * 8,
        dup[:5],
        dup[:5],
        [1e-200 * x for x in dup],
    ]
    return rows + [(1000 + 20 * n, vector, 0) for n, vector in enumerate(edge_cases)]


def is_finite(vector: list | None) -> bool:
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )


def search(spark, rows: list[tuple], k: int, **sizes):
    df = add_conflicting_columns(create_small_df(spark, rows, EMBEDDINGS_SCHEMA))
    vectors_df = df.withColumn("weights", quantise(col("embedding"), 64))
    return top_k_search(vectors_df, col("vec_id") % 20 == 0, k, **sizes)


@pytest.mark.parametrize(
    ("k", "sizes"),
    [(7, {"block_size": 4, "shard_size": 100, "batch_size": 10}), (1000, {})],
)
def test_top_k_search_matches_brute_force(spark, k, sizes):
    rows = [
        (vec_id, [math.floor(64 * x) for x in vector])
        for vec_id, vector, _ in make_embedding_rows()
        if vec_id is not None and is_finite(vector)
    ]
    expected = []
    for i, (query_id, query) in enumerate(rows):
        others = rows[:i] + rows[i + 1 :] if query_id % 20 == 0 else []
        top_k = sorted(
            (-sum(a * b for a, b in zip(query, other)), n) for n, other in others
        )[:k]
        expected += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(top_k, 1)
        ]
    assert_rows_equal(search(spark, make_embedding_rows(), k, **sizes), expected)


def test_large_scores_are_exact_and_saturate_at_int64_limits(spark):
    large = 2**30 + 1
    rows = [(0, [large / 64], 0), (1, [large / 64], 0), (2, [1e30], 0), (3, [-1e30], 0)]
    expected = [(0, 1, 2, 2**63 - 1), (0, 2, 1, large**2), (0, 3, 3, -(2**63))]
    assert_rows_equal(search(spark, rows, 5), expected)


@pytest.mark.parametrize("weight", [-128, 128, 4097])
def test_scores_are_exact_at_narrow_dtype_boundaries(spark, weight):
    rows = [(0, [weight / 64], 0), (1, [weight / 64], 0), (2, [-1 / 64], 0)]
    assert_rows_equal(
        search(spark, rows, 2), [(0, 1, 1, weight**2), (0, 2, 2, -weight)]
    )


def test_search_prunes_most_blocks_for_sparse_vectors():
    rng = np.random.default_rng(0)
    weights = rng.integers(-60, 60, (8000, 300)).astype(float)
    weights *= rng.random(weights.shape) < 0.01
    index = BlockIndex(weights, block_size=16)
    documents, _ = index.search(weights[:50], 10)
    assert np.array_equal(
        documents, np.argsort(-weights[:50] @ weights.T, kind="stable")[:, :10]
    )
    assert index.scored < 0.1 * 50 * index.blocks


@pytest.mark.parametrize("tile_size", [40, 1000])
def test_near_duplicates_match_all_pairs_comparison(spark, tile_size, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_SQUARE", 16)
    ids, vectors, labels = zip(*make_embedding_rows())
    normed = [
        np.divide(v, math.hypot(*v)) if is_finite(v) and any(v) else () for v in vectors
    ]

    def is_near_duplicate(a: int, b: int) -> bool:
        same_label = labels[a] is not None and labels[a] == labels[b]
        return (
            same_label
            and len(normed[a]) == len(normed[b]) > 0
            and normed[a] @ normed[b] >= 0.98
        )

    group_ids = find_component_min_ids(ids, is_near_duplicate)
    indices = range(len(ids))
    link_counts = [
        sum(is_near_duplicate(a, b) for b in indices if b != a) for a in indices
    ]
    is_canonical = [
        vec_id is not None and vec_id == group_id
        for vec_id, group_id in zip(ids, group_ids)
    ]
    df = add_conflicting_columns(
        create_small_df(spark, make_embedding_rows(), EMBEDDINGS_SCHEMA)
    )
    expected = zip(ids, map(int, link_counts), group_ids, is_canonical)
    assert_rows_equal(find_near_duplicate_vectors(df, tile_size=tile_size), expected)


def test_int8_quantisation_error_bound_holds_and_is_small():
    vectors = np.random.default_rng(0).standard_cauchy((300, 64))
    codes, scales, errors = quantise_to_int8(pa.array(vectors.tolist())).flatten()
    decoded = (
        np.array([np.frombuffer(c, np.int8) for c in codes.to_pylist()]) * np.c_[scales]
    )
    normed = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    errors = errors.to_numpy()
    bound = np.outer(1 + errors, 1 + errors) - 1
    assert (
        np.abs(normed @ normed.T - decoded @ decoded.T) <= bound
    ).all() and bound.max() < 0.05


def test_empty_input_returns_empty_results(spark):
    assert search(spark, [], 3).isEmpty()
    assert find_near_duplicate_vectors(
        create_small_df(spark, [], EMBEDDINGS_SCHEMA)
    ).isEmpty()
