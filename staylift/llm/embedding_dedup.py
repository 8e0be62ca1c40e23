"""Exact near-duplicate detection for embeddings using tiled int8 matrix multiplication.

Each unit vector is quantised to int8 codes and a scale, with a quantisation error of norm e. By
Cauchy-Schwarz, the dot product of two quantised vectors is within e1 + e2 + e1 * e2 of their cosine
similarity. Pairs that fall below the threshold by more than this bound can be safely pruned.

Each label's distinct vectors are hash-partitioned into bounded tiles, and each tile pair is one
unit of work. Only the quantised vectors are checkpointed and shuffled to all their tile pairs.
Full-precision vectors are reread for the candidate rows. Each tile pair returns one row per matched
vector rather than one per matching pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    first,
    monotonically_increasing_id,
    size,
)

from staylift.frames import broadcast_if_small, checkpointed, prepare_lookup_table
from staylift.llm.arrays import (
    to_byte_buffer,
    to_padded_matrix,
    sizes_to_offsets,
    from_byte_buffer,
)
from staylift.llm.components import join_checkpointed, union_pairs, with_components

_TILE_PAIR_KEYS = ("label", "width", "low", "high")

# Smaller tiles do not justify the task overhead.
_MIN_TILE_SIZE = 128

# Block size for multiplying tiles, and the number of candidate pairs verified per batch.
_SQUARE = 1024
_PAIR_BATCH_SIZE = 8192

# Covers all rounding error from evaluating the bound in single precision.
_BOUND_TOLERANCE = 1e-5


def find_near_duplicate_vectors(
    embeddings_df: DataFrame, threshold: float = 0.98, tile_size: int = 32_768
) -> DataFrame:
    """Match rows with the same `label` and an `embedding` cosine similarity >= `threshold`.

    Returns one row per input row with `vec_id`, `n_links` (the number of other rows it matches),
    `component_id` (the smallest ID in its connected component) and `kept` (whether `vec_id` equals
    `component_id`).

    A row has no matches if its label is null, or its vector is null, empty, all zeros or contains
    a null or non-finite value. Vectors of different dimensions never match. Duplicate rows match
    each other, a null ID is never kept, other columns are ignored, and empty input gives an empty
    result. `tile_size` bounds the number of vectors per tile and does not affect the result. The
    input is scanned three times and must not change between scans.
    """
    if not -1 <= threshold <= 1 or tile_size < 1:
        raise ValueError("Need a threshold of -1 to 1 and a positive tile size.")
    is_valid_expr = (
        "label IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    )
    content_hash_expr = (
        "struct(xxhash64(label, embedding) AS a, xxhash64(1, embedding, label) AS b)"
    )
    hashed_df = embeddings_df.selectExpr(
        "vec_id",
        "label",
        "embedding",
        f"if({is_valid_expr}, {content_hash_expr}, NULL) AS content",
    )
    vectors_df = hashed_df.filter("content IS NOT NULL")
    # Checkpoint the node IDs before using them so that task retries cannot change them.
    nodes_df = checkpointed(
        vectors_df.withColumn("quantised", _quantise_column(col("embedding")))
        .groupBy("content", "label", size("embedding").alias("width"))
        .agg(first("quantised").alias("quantised"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    candidates_df = checkpointed(_find_candidates(nodes_df, threshold, tile_size))
    matches_df = checkpointed(
        _verify_candidates(candidates_df, nodes_df, vectors_df, threshold)
    )
    match_counts_df = matches_df.groupBy("node").agg(
        F.sum("partners").alias("partners")
    )
    degrees_df = nodes_df.join(match_counts_df, "node", "left").selectExpr(
        "content", "node", "copies - 1 + coalesce(partners, 0) AS n_links"
    )
    row_keys_df = checkpointed(hashed_df.select("vec_id", "content"))
    components_df = with_components(
        join_checkpointed(
            row_keys_df.filter("content IS NOT NULL"), degrees_df, "content"
        ).drop("content"),
        matches_df.filter("node != root").select("node", "root"),
        "vec_id",
    )
    invalid_df = row_keys_df.filter("content IS NULL").selectExpr(
        "vec_id", "0L", "vec_id"
    )
    return (
        components_df.select("vec_id", "n_links", "component_id")
        .union(invalid_df)
        .withColumn("kept", expr("(vec_id = component_id) IS TRUE"))
    )


def quantise_to_int8(vectors: pa.Array) -> pa.StructArray:
    """L2-normalise non-zero vectors and quantise to int8 `codes`, a `scale` and an `error` norm."""
    sizes = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    offsets = sizes_to_offsets(sizes)

    def compute_norms(flat_values: np.ndarray) -> np.ndarray:
        return np.sqrt(np.add.reduceat(flat_values * flat_values, offsets[:-1]))

    scaled = (
        values
        / np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), sizes)
        * 127
    )
    codes = np.rint(scaled)
    scales = 1 / compute_norms(scaled)
    packed = from_byte_buffer(codes.astype(np.int8), offsets).cast(pa.binary())
    errors = scales * compute_norms(scaled - codes)
    return pa.StructArray.from_arrays(
        [packed, scales, errors], ["codes", "scale", "error"]
    )


def _quantise_column(vector: Column) -> Column:
    @arrow_udf("struct<codes: binary, scale: double, error: double>")
    def quantise_udf(vectors: pa.Array) -> pa.Array:
        return quantise_to_int8(vectors)

    return quantise_udf(vector.cast("array<double>"))


def _find_candidates(
    nodes_df: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Return one row per tile pair and candidate `node`, using only the quantised vectors."""
    tile_pairs_df = (
        nodes_df.select("label", "width", "node", "quantised")
        .join(_compute_tiles_per_label(nodes_df, tile_size), ["label", "width"])
        .selectExpr("*", "pmod(xxhash64(node), tiles) AS tile")
        .selectExpr("*", "explode(sequence(0L, tiles - 1)) AS other")
        .selectExpr(
            "label",
            "width",
            "least(tile, other) AS low",
            "greatest(tile, other) AS high",
            "tile > other AS second",
            "node",
            "quantised",
        )
    )
    return tile_pairs_df.groupBy(*_TILE_PAIR_KEYS).applyInArrow(
        lambda rows: _screen_tile_pair(rows, threshold),
        tile_pairs_df.drop("quantised").schema,
    )


def _verify_candidates(
    candidates_df: DataFrame,
    nodes_df: DataFrame,
    vectors_df: DataFrame,
    threshold: float,
) -> DataFrame:
    """Return the match count (`partners`) and local `root` of each matched `node` per tile pair."""
    candidate_nodes_df = nodes_df.select("node", "content", "copies").join(
        candidates_df, "node", "left_semi"
    )
    full_vectors_df = vectors_df.select("content", "embedding").join(
        prepare_lookup_table(candidate_nodes_df), "content"
    )
    return (
        candidates_df.join(
            full_vectors_df.drop("content").dropDuplicates(["node"]), "node"
        )
        .groupBy(*_TILE_PAIR_KEYS)
        .applyInArrow(
            lambda rows: _verify_tile_pair(rows, threshold),
            "node long, root long, partners long",
        )
    )


def _compute_tiles_per_label(nodes_df: DataFrame, max_tile_size: int) -> DataFrame:
    """Compute the number of `tiles` per label, targeting one tile pair per shuffle partition."""
    counts_df = checkpointed(nodes_df.groupBy("label", "width").count())
    num_groups, num_pairs = counts_df.selectExpr(
        "count(*)", "coalesce(sum(pow(count, 2)), 0) / 2"
    ).first()
    num_partitions = int(nodes_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_size = min(
        max_tile_size, max(_MIN_TILE_SIZE, math.isqrt(int(num_pairs / num_partitions)))
    )
    tile_counts_df = counts_df.selectExpr(
        "label", "width", f"ceil(count / {tile_size}) AS tiles"
    )
    return broadcast_if_small(tile_counts_df, num_groups)


def _screen_tile_pair(rows: pa.Table, threshold: float) -> pa.Table:
    """Filter a tile pair to the rows that appear in at least one candidate pair."""
    is_candidate = np.zeros(len(rows), bool)
    for left, right in _iter_candidate_pairs(rows, threshold):
        is_candidate[left] = is_candidate[right] = True
    return rows.drop_columns("quantised").filter(is_candidate)


def _verify_tile_pair(rows: pa.Table, threshold: float) -> pa.Table:
    """Verify candidate pairs in double precision and aggregate the matches by node."""
    rows = rows.sort_by("node")
    nodes = rows["node"].to_numpy()
    copy_counts = rows["copies"].to_numpy()
    embeddings = rows["embedding"].combine_chunks().cast(pa.list_(pa.float64()))
    rows = rows.append_column("quantised", quantise_to_int8(embeddings))
    vectors = to_padded_matrix(embeddings)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    roots = np.arange(len(rows))
    match_counts = np.zeros(len(rows), np.int64)
    for left, right in _iter_candidate_pairs(rows, threshold):
        dot_products = np.einsum("ij,ij->i", vectors[left], vectors[right])
        is_match = (
            dot_products / np.sqrt(squared_norms[left] * squared_norms[right])
            >= threshold
        )
        left, right = left[is_match], right[is_match]
        np.add.at(match_counts, left, copy_counts[right])
        np.add.at(match_counts, right, copy_counts[left])
        union_pairs(roots, left, right)
    summary = pa.table({"node": nodes, "root": nodes[roots], "partners": match_counts})
    return summary.filter(match_counts > 0)


def _iter_candidate_pairs(
    rows: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of unique row index pairs in a tile pair that the int8 bound cannot prune."""
    codes, scales, errors = rows["quantised"].combine_chunks().flatten()
    codes = np.frombuffer(to_byte_buffer(codes)[0], np.int8).reshape(len(rows), -1)
    # Floating-point multiplication is fastest, and is exact while all sums fit in the significand.
    dtype = np.float32 if codes.shape[1] * 127**2 < 2**24 else np.float64
    scales = scales.to_numpy().astype(dtype)
    norm_bounds = (1 + errors.to_numpy()).astype(dtype)
    cutoff = 1 + threshold - _BOUND_TOLERANCE

    is_same_tile = rows["low"][0] == rows["high"][0]
    in_second_tile = rows["second"].to_numpy()
    tiles = np.flatnonzero(~in_second_tile), np.flatnonzero(
        ~in_second_tile if is_same_tile else in_second_tile
    )
    blocks = (
        [tile[start : start + _SQUARE] for start in range(0, len(tile), _SQUARE)]
        for tile in tiles
    )
    for a, b in product(*blocks):
        if is_same_tile and a[0] > b[0]:
            continue
        dot_products = codes[a].astype(dtype) @ codes[b].astype(dtype).T
        dot_products *= scales[b]
        row_mask = (
            dot_products.max(axis=1) * scales[a] + norm_bounds[a] * norm_bounds[b].max()
            >= cutoff
        )
        a = a[row_mask]
        pair_mask = (
            dot_products[row_mask] * scales[a, None]
            + norm_bounds[a, None] * norm_bounds[b]
            >= cutoff
        )
        left, right = np.nonzero(
            pair_mask & (a[:, None] < b) if is_same_tile else pair_mask
        )
        for start in range(0, len(left), _PAIR_BATCH_SIZE):
            yield a[left[start : start + _PAIR_BATCH_SIZE]], b[
                right[start : start + _PAIR_BATCH_SIZE]
            ]
