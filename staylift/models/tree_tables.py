"""Export a boosted uplift model as a node table for external auditing and scoring."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staylift.features.model_input import FeatureSpace
from staylift.frames import create_small_df
from staylift.functions.sql import exprs
from staylift.models.data import TrainingData, design_matrix
from staylift.models.learners import ArmModels
from staylift.models.trees import Forest, to_column_major, traverse_trees, level_slice

_NODE_SCHEMA = (
    "outreach int, tree int, node int, feature string, threshold double, "
    "categories array<string>, leaf_value double, first_leaf int, leaves int"
)


def node_table(model: ArmModels, data: TrainingData) -> DataFrame:
    """Return one row per arm, `tree` and `node`.

    `n_members` counts the arm's members in `data` that reach the node. Tree 0 is a single leaf with
    the base log-odds, and a member's leaf values sum to their log-odds of churn. Traversal starts
    at node 1 and moves from node i to node 2i if the `feature` value is at most `threshold` or is
    in `categories`, and to node 2i + 1 otherwise.
    """
    node_rows = (
        (arm, *node)
        for arm, forest in enumerate(model)
        for node in _iter_node_rows(forest, data.space)
    )
    leaf_counts_df = (
        data.rows.select("outreach", "design")
        .mapInArrow(
            lambda batches: _count_leaves(model, batches),
            "outreach long, tree long, leaf long, members long",
        )
        .groupBy("outreach", "tree", "leaf")
        .agg(*exprs("sum(members) AS members"))
        .groupBy("outreach", "tree")
        .agg(
            *exprs("sort_array(collect_list(struct(leaf, members))).members AS by_leaf")
        )
    )
    node_count_sql = (
        "aggregate(slice(by_leaf, first_leaf + 1, leaves), 0L, (total, n) -> total + n)"
    )
    return (
        create_small_df(data.rows.sparkSession, node_rows, _NODE_SCHEMA)
        .join(leaf_counts_df, ["outreach", "tree"])
        .selectExpr(
            "* EXCEPT (by_leaf, first_leaf, leaves)", f"{node_count_sql} AS n_members"
        )
    )


def _iter_node_rows(forest: Forest, space: FeatureSpace) -> Iterator[tuple]:
    """Yield one row per node in the forest, including the range of leaves in its subtree."""
    features = space.column_features
    depth = forest.depth
    categories = [None] * len(space.numeric) + sum(
        map(list, space.categories.values()), []
    )

    def walk_subtree(
        tree: int, node: int, level: int, position: int
    ) -> Iterator[tuple]:
        leaf_range = position << (depth - level), 1 << (depth - level)
        if level == depth:
            yield tree, node, None, None, None, float(
                forest.leaves[tree, position]
            ), *leaf_range
            return
        split_idx = level_slice(level, forest.symmetric).start + (
            0 if forest.symmetric else position
        )
        column = forest.columns[tree, split_idx]
        threshold = forest.thresholds[tree, split_idx]
        if np.isinf(threshold):
            yield from walk_subtree(tree, node, level + 1, 2 * position)
            return
        feature = features[column]
        if categories[column] is None:
            yield tree, node, feature, _threshold_to_double(
                threshold
            ), None, None, *leaf_range
        else:
            left_categories = [
                name for name in space.categories[feature] if name != categories[column]
            ]
            yield tree, node, feature, None, left_categories, None, *leaf_range
        for side in (0, 1):
            yield from walk_subtree(
                tree, 2 * node + side, level + 1, 2 * position + side
            )

    yield 0, 1, None, None, None, forest.base_margin, 0, 1
    for tree in range(forest.size):
        yield from ((tree + 1, *rest) for _, *rest in walk_subtree(tree, 1, 0, 0))


def _threshold_to_double(threshold: np.float32) -> float:
    """Return the largest double that is at most `threshold` after the trees' float32 rounding."""
    midpoint = (
        float(threshold) + float(np.nextafter(threshold, np.float32(np.inf)))
    ) / 2
    return (
        midpoint
        if np.float32(midpoint) == threshold
        else float(np.nextafter(midpoint, -np.inf))
    )


def _count_leaves(
    model: ArmModels, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, model[0].size + 1, model[0].leaves.shape[1]), np.int64)
    for batch in batches:
        for arm, forest in enumerate(model):
            values = to_column_major(
                design_matrix(batch)[batch["outreach"].to_numpy() == arm]
            )
            counts[arm, 0, 0] += values.shape[1]
            splits = forest.columns, forest.thresholds
            for tree, leaf_indices in enumerate(
                traverse_trees(values, *splits, forest.depth, forest.symmetric), 1
            ):
                counts[arm, tree] += np.bincount(
                    leaf_indices, minlength=counts.shape[2]
                )
    indices = np.indices(counts.shape).reshape(3, -1)
    yield pa.record_batch(
        [*indices, counts.ravel()], names=["outreach", "tree", "leaf", "members"]
    )
