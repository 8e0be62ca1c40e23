"""Connected components for grouping near-duplicate pairs into clusters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from staylift.frames import checkpointed

# Each edge points from a node to one with a smaller ID.
EDGE_SCHEMA = "node long, root long"

# Approximate number of edges a task contracts at a time.
_LINKS_AT_ONCE = 2_000_000


def join_checkpointed(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join `rows` to a lookup table with one row per key, allowing for skewed join keys.

    The lookup table is checkpointed first, so both sides reach the join through a plain shuffle.
    Adaptive query execution can then split a hot key across tasks, which it cannot do when an
    aggregate feeds the join directly.
    """
    return rows.join(checkpointed(lookup_df), key, "left")


def with_roots(rows: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add `root`, the smallest node in the component of each row's `node`, and checkpoint."""
    roots_df = find_component_roots(edges_df)
    # Spark would optimise away a join with an empty table, losing skew handling for hot nodes.
    if roots_df.isEmpty():
        rooted_df = rows.withColumn("root", col("node"))
    else:
        rooted_df = rows.join(roots_df, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
    return checkpointed(rooted_df)


def with_components(rows: DataFrame, edges_df: DataFrame, id_column: str) -> DataFrame:
    """Add the `root` and `component_id` of the connected component containing each row's `node`.

    `root` is the smallest node ID in the component, and `component_id` is its smallest row ID.
    """
    rooted_df = with_roots(rows, edges_df)
    multi_row_components_df = (
        rooted_df.groupBy("root")
        .agg(F.min(id_column).alias("component_id"), count("*").alias("members"))
        .filter("members > 1")
        .drop("members")
    )
    return join_checkpointed(rooted_df, multi_row_components_df, "root").withColumn(
        "component_id", coalesce("component_id", id_column)
    )


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each non-root node to its `root`, the smallest node in its connected component.

    Two steps alternate until every component is a star: edge contraction within each partition,
    then pointer jumping, which redirects each edge to its target's smallest neighbour. Neither
    step adds edges, and pointer jumping halves path lengths, so the number of iterations is
    logarithmic in component size.
    """
    while True:
        partitioned_df = edges_df.repartition("node").sortWithinPartitions("node")
        edges_df = checkpointed(partitioned_df.mapInArrow(_contract_edges, EDGE_SCHEMA))
        endpoints_df = edges_df.selectExpr(
            "stack(2, node, root, root, bigint(NULL)) AS (root, parent)"
        )
        unconverged_df = checkpointed(
            endpoints_df.groupBy("root")
            .agg(F.min("parent").alias("parent"), count("*").alias("degree"))
            .filter("parent IS NOT NULL AND degree > 1")
        )
        if not unconverged_df.count():
            return edges_df
        edges_df = edges_df.join(unconverged_df, "root", "left").selectExpr(
            "node", "coalesce(parent, root) AS root"
        )


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find on index pairs in place. `roots` maps each index to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce node pairs to one edge from each non-root node to its root, sorted by node."""
    nodes, endpoint_indices = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    union_pairs(roots, endpoint_indices[: len(left)], endpoint_indices[len(left) :])
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def contract_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        return build_star_edges(
            *(column.to_numpy() for column in pa.Table.from_batches(buffer).columns)
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _LINKS_AT_ONCE:
            # Carry over the last node, as it may have more edges in the next batch.
            contracted = contract_buffer(buffer)
            buffer = [contracted[-1:]]
            yield contracted[:-1]
    if buffer:
        yield contract_buffer(buffer)
