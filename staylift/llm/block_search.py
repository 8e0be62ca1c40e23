"""Exact top-k inner-product search over integer vectors, with block-max pruning.

Each (dimension, sign) pair is a *term*. A shard orders its documents and splits them into blocks,
storing per-term maxima and a forward index for each block. The dot product of a query with these
maxima is an upper bound on every score in the block. A query visits blocks in descending order of
this bound, and stops once it falls below the current k-th best score.

Spark pairs every shard with every query batch, both of bounded size, and merges the top-k results.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    transform,
    when,
)

from staylift.frames import checkpointed
from staylift.llm.arrays import to_padded_matrix

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1

# Integer types that weights can be downcast to for the shuffle, keyed by bits excluding the sign.
_INT_TYPES_BY_BITS = {7: "tinyint", 15: "smallint", 31: "int", 63: "bigint"}

# Approximate limits on the block bounds and unmerged candidates that a task holds in memory.
_MAX_BOUNDS_PER_BATCH = 2_000_000
_MAX_CANDIDATES_PER_BATCH = 1_000_000


def quantise(vector: Column, scale: float) -> Column:
    """Quantise each component x to floor(`scale` * x), or null if it is null or not finite."""
    doubles = vector.cast("array<double>")
    return transform(doubles, lambda x: when(F.abs(x) < math.inf, floor(x * scale)))


def top_k_search(
    vectors_df: DataFrame,
    is_query: Column,
    k: int,
    block_size: int = 64,
    shard_size: int = 131_072,
    batch_size: int = 65_536,
) -> DataFrame:
    """For each row matching `is_query`, find the `k` other rows with the highest inner product.

    Reads `vec_id` and the integer array `weights`, and returns `query_id`, `rank` (1-based),
    `vec_id` and `score`. Ties go to the smaller id. If there are fewer than `k` other rows, all are
    returned. Rows with a null id, array or component are dropped. Rows with duplicate ids are
    separate queries and can match each other. Missing trailing components count as 0, and scores
    saturate at the range of a long. The three size parameters affect only speed and memory.
    """
    if min(k, block_size, shard_size, batch_size) < 1:
        raise ValueError("k and all sizes must be positive.")
    # Checkpoint the generated row ids before using them, so that a task retry cannot change them.
    df = checkpointed(
        vectors_df.select(
            col("vec_id").cast("long"),
            col("weights").cast("array<long>"),
            coalesce(is_query, lit(False)).alias("asks"),
        )
        .filter("vec_id IS NOT NULL AND forall(weights, weight -> weight IS NOT NULL)")
        .withColumn("row", monotonically_increasing_id())
    )
    magnitude = "coalesce(max(greatest(array_max(weights), ~array_min(weights))), 0)"
    num_rows, num_queries, max_magnitude = df.selectExpr(
        "count(*)", "count_if(asks)", magnitude
    ).first()
    weight_type = next(
        dtype for bits, dtype in _INT_TYPES_BY_BITS.items() if max_magnitude < 2**bits
    )
    df = df.withColumn("weights", col("weights").cast(f"array<{weight_type}>"))
    # Each side is replicated once per bucket of the other, so split the parallelism between them.
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_shards = max(math.ceil(num_rows / shard_size), math.isqrt(num_cores))
    num_batches = max(
        math.ceil(num_queries / batch_size), math.ceil(num_cores / num_shards)
    )

    def bucket_and_replicate(
        side_df: DataFrame,
        bucket_col: str,
        buckets: int,
        replica_col: str,
        replicas: int,
    ) -> DataFrame:
        return side_df.withColumn(
            bucket_col, expr(f"int(pmod(xxhash64(row), {buckets}))")
        ).selectExpr("*", f"explode(sequence(0, {replicas - 1})) AS {replica_col}")

    docs_df = bucket_and_replicate(
        df.withColumn("asks", lit(False)), "shard", num_shards, "batch", num_batches
    )
    queries_df = bucket_and_replicate(
        df.filter("asks"), "batch", num_batches, "shard", num_shards
    )
    search = partial(_search_shard, k, block_size)
    rank = (
        "row_number() OVER (PARTITION BY query_row ORDER BY score DESC, vec_id) AS rank"
    )
    return (
        docs_df.unionByName(queries_df)
        .groupBy("shard", "batch")
        .applyInArrow(
            lambda table: search(table),
            "query_row long, query_id long, vec_id long, score long",
        )
        .selectExpr("query_id", rank, "vec_id", "score")
        .filter(f"rank <= {k}")
    )


class BlockIndex:
    """Block-max index over one shard.

    Documents are identified by their row index in `weights`, and ties go to the lower index.
    `scored` counts the (query, block) pairs that could not be pruned.
    """

    def __init__(self, weights: np.ndarray, block_size: int) -> None:
        terms = _split_by_sign(weights)
        # Sorting by dominant term puts similar documents in the same block, which tightens bounds.
        doc_order = np.argsort(terms.argmax(axis=1), kind="stable")
        block_starts = np.arange(0, len(doc_order), block_size)
        self._members = np.split(doc_order, block_starts[1:])
        self._forward = [
            np.ascontiguousarray(weights[members].T) for members in self._members
        ]
        self._maxima = np.maximum.reduceat(terms[doc_order], block_starts).T
        self._earliest = np.minimum.reduceat(doc_order, block_starts)
        self.blocks, self.scored = len(block_starts), 0

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top `k` documents and scores; `k` must not exceed the shard size.

        Queries are processed in lockstep, doubling the number of blocks on each iteration, so that
        queries visiting the same block share one matrix multiplication.
        """
        bounds = _clip_to_int64(_split_by_sign(queries) @ self._maxima)
        block_order = np.argsort(bounds, axis=1)[:, ::-1]
        top_k = _TopKBuffer(len(queries), k)
        active = np.arange(len(queries))
        visited = 0
        while len(active) and visited < self.blocks:
            blocks = block_order[active, visited : 2 * visited + 1]
            upper_bounds = bounds[active[:, None], blocks]
            is_candidate = top_k.would_enter(
                active[:, None], upper_bounds, self._earliest[blocks]
            )
            query_pos, block_pos = np.nonzero(is_candidate)
            self._score(queries, active[query_pos], blocks[query_pos, block_pos], top_k)
            active = active[upper_bounds[:, -1] >= top_k.scores[active, -1]]
            visited = 2 * visited + 1
        return top_k.documents, top_k.scores

    def _score(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        blocks: np.ndarray,
        top_k: _TopKBuffer,
    ) -> None:
        self.scored += len(blocks)
        by_block = np.argsort(blocks)
        unique_blocks, starts = np.unique(blocks[by_block], return_index=True)
        for block, block_query_idx in zip(
            unique_blocks, np.split(query_idx[by_block], starts[1:])
        ):
            scores = _clip_to_int64(
                queries.take(block_query_idx, axis=0) @ self._forward[block]
            )
            top_k.offer(block_query_idx, scores, self._members[block])
        top_k.merge()


class _TopKBuffer:
    """Running top-k documents for a batch of queries, in descending score order."""

    def __init__(self, num_queries: int, k: int) -> None:
        self.scores = np.full((num_queries, k), _LOWEST)
        self.documents = np.full((num_queries, k), _HIGHEST)
        self._offered: list[tuple[np.ndarray, ...]] = []
        self._waiting = 0

    def would_enter(
        self, query_idx: np.ndarray, scores: np.ndarray, docs: np.ndarray
    ) -> np.ndarray:
        kth_score = self.scores[query_idx, -1]
        kth_doc = self.documents[query_idx, -1]
        return (scores > kth_score) | (scores == kth_score) & (docs < kth_doc)

    def offer(
        self, query_idx: np.ndarray, scores: np.ndarray, docs: np.ndarray
    ) -> None:
        """Buffer candidates at or above their query's k-th best score. `merge` breaks ties."""
        flat_idx = np.flatnonzero(
            scores >= self.scores[query_idx, -1:].astype(scores.dtype)
        )
        rows, columns = np.divmod(flat_idx, len(docs))
        candidates = (
            query_idx[rows],
            scores.take(flat_idx).astype(np.int64),
            docs[columns],
        )
        self._offered.append(candidates)
        self._waiting += len(rows)
        if self._waiting > _MAX_CANDIDATES_PER_BATCH:
            self.merge()

    def merge(self) -> None:
        all_queries = np.arange(len(self.scores))
        k = self.scores.shape[1]
        current = (
            np.repeat(all_queries, k),
            self.scores.ravel(),
            self.documents.ravel(),
        )
        query_idx, scores, docs = map(np.concatenate, zip(current, *self._offered))
        keep_mask = self.would_enter(query_idx, scores, docs)
        keep_mask[: self.scores.size] = True
        query_idx = query_idx[keep_mask]
        scores = scores[keep_mask]
        docs = docs[keep_mask]
        order = np.lexsort((docs, ~scores, query_idx))
        top_k_idx = order[
            np.searchsorted(query_idx[order], all_queries)[:, None] + np.arange(k)
        ]
        self.scores, self.documents = scores[top_k_idx], docs[top_k_idx]
        self._offered, self._waiting = [], 0


def _search_shard(k: int, block_size: int, table: pa.Table) -> pa.Table:
    """Return the top-k candidates for one query batch within one shard."""
    table = table.sort_by([("asks", "ascending"), ("vec_id", "ascending")])
    num_docs = len(table) - pc.sum(table["asks"]).as_py()
    vec_ids = table["vec_id"].to_numpy()
    row_ids = table["row"].to_numpy()
    results = [np.empty((3, 0), np.int64)]
    if 0 < num_docs < len(table):
        weights = _cast_to_exact_dtype(to_padded_matrix(table["weights"]))
        index = BlockIndex(weights[:num_docs], block_size)
        step = max(1, _MAX_BOUNDS_PER_BATCH // max(index.blocks, k))
        for start in range(num_docs, len(table), step):
            # Fetch k + 1 results because a query may match its own row.
            docs, scores = index.search(
                weights[start : start + step], min(k + 1, num_docs)
            )
            query_idx, rank = np.nonzero(
                row_ids[docs] != row_ids[start : start + step, None]
            )
            results.append(
                np.vstack(
                    [start + query_idx, docs[query_idx, rank], scores[query_idx, rank]]
                )
            )
    query, doc, score = np.hstack(results)
    return pa.table(
        {
            "query_row": row_ids[query],
            "query_id": vec_ids[query],
            "vec_id": vec_ids[doc],
            "score": score,
        }
    )


def _cast_to_exact_dtype(weights: np.ndarray) -> np.ndarray:
    """Cast to the fastest dtype that keeps dot products exact, falling back to Python integers."""
    weights = weights if weights.size else np.zeros((len(weights), 1), np.int64)
    extremes = np.array([weights.min(axis=0), weights.max(axis=0)], np.float64)
    score_bound = np.square(extremes).max(axis=0).sum()
    if score_bound < 2**24:
        return weights.astype(np.float32)
    return weights.astype(np.float64 if score_bound < 2**52 else object)


def _split_by_sign(weights: np.ndarray) -> np.ndarray:
    """Split each dimension into its positive and negative parts, stacked horizontally."""
    return np.maximum(np.hstack([weights, -weights]), 0)


def _clip_to_int64(sums: np.ndarray) -> np.ndarray:
    return (
        np.clip(sums, _LOWEST, _HIGHEST).astype(np.int64)
        if sums.dtype == object
        else sums
    )
