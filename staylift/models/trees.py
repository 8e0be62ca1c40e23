"""Array-backed decision trees and histogram utilities for split finding.

Each tree is stored as a row of splits in level order plus 2^depth leaf values. In a *symmetric*
tree all nodes at a level share one split; in a regular tree each node has its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from staylift.models.data import sigmoid

# Maximum (tree, member) pairs per traversal batch. A batch always holds at least one tree.
_MAX_PAIRS_PER_BATCH = 2**16


class Forest(NamedTuple):
    """A boosted tree classifier. The first three arrays have shape (n_trees, n_splits).

    A split with an infinite threshold is a no-op: every member goes to the left child.
    """

    columns: np.ndarray
    thresholds: np.ndarray
    gains: np.ndarray
    leaves: np.ndarray
    base_margin: float
    symmetric: bool = True

    @property
    def size(self) -> int:
        return len(self.leaves)

    @property
    def depth(self) -> int:
        return self.leaves.shape[1].bit_length() - 1

    @property
    def used_columns(self) -> set[int]:
        return set(self.columns[np.isfinite(self.thresholds)].tolist())

    def predict(self, design: np.ndarray) -> np.ndarray:
        return sigmoid(self.base_margin + self.margins(to_column_major(design)))[
            :, None
        ]

    def margins(
        self, values: np.ndarray, trees: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Sum the selected trees' log-odds contributions for `values` from `to_column_major`."""
        total = np.zeros(values.shape[1])
        splits = (self.columns[trees], self.thresholds[trees])
        leaf_ids = traverse_trees(values, *splits, self.depth, self.symmetric)
        for leaf_values, leaf in zip(self.leaves[trees].astype(float), leaf_ids):
            total += leaf_values.take(leaf, mode="wrap")
        return total

    def margins_by_column(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute total `margins` and, per column, those of trees splitting on it, in one pass."""
        total = np.zeros(values.shape[1])
        column_margins = np.zeros(values.shape)
        leaf_ids = traverse_trees(
            values, self.columns, self.thresholds, self.depth, self.symmetric
        )
        for columns, leaf_values, leaf in zip(
            self.columns, self.leaves.astype(float), leaf_ids
        ):
            contribution = leaf_values.take(leaf, mode="wrap")
            total += contribution
            for column in set(columns.tolist()):
                column_margins[column] += contribution
        return total, column_margins

    def on_bins(self, values: np.ndarray) -> tuple[Forest, np.ndarray]:
        """Return the forest and values quantized to bin indices (the number of a column's
        thresholds exceeded). Indices usually fit in one byte, which speeds up traversal.
        """
        edges = {
            c: np.unique(self.thresholds[self.columns == c])
            for c in np.unique(self.columns)
        }
        dtype = np.min_scalar_type(max(map(len, edges.values()), default=0))
        bins = np.zeros(self.thresholds.shape, dtype)
        binned = np.zeros(values.shape, dtype)
        for column, thresholds in edges.items():
            mask = self.columns == column
            bins[mask] = _count_exceeded_thresholds(thresholds, self.thresholds[mask])
            binned[column] = _count_exceeded_thresholds(thresholds, values[column])
        return self._replace(thresholds=bins), binned


def to_column_major(design: np.ndarray) -> np.ndarray:
    """Transpose the design matrix to the contiguous float32 layout used for tree traversal."""
    return np.ascontiguousarray(design.T, dtype=np.float32)


def level_slice(level: int, symmetric: bool) -> slice:
    """Return the slice of a tree's row that holds the splits at `level`."""
    return (
        slice(level, level + 1)
        if symmetric
        else slice(2**level - 1, 2 ** (level + 1) - 1)
    )


def traverse_trees(
    values: np.ndarray,
    columns: np.ndarray,
    thresholds: np.ndarray,
    levels: int,
    symmetric: bool,
) -> Iterator[np.ndarray]:
    """Yield, for each tree, the index of the node each member reaches at depth `levels`."""
    batch_size = max(1, _MAX_PAIRS_PER_BATCH // max(1, values.shape[1]))
    dtype = np.min_scalar_type(2**levels - 1)
    for start in range(0, len(columns), batch_size):
        trees = slice(start, start + batch_size)
        node_ids = np.zeros((len(columns[trees]), values.shape[1]), dtype)
        # A scalar index returns a view of the column, whereas fancy indexing copies it.
        tree_index = start if batch_size == 1 else trees
        for level in range(levels):
            go_right = None
            for node, split in enumerate(
                range(columns.shape[1])[level_slice(level, symmetric)]
            ):
                exceeds = (
                    values[columns[tree_index, split]] > thresholds[trees, split, None]
                )
                if level and not symmetric:
                    exceeds &= node_ids == node
                go_right = (
                    np.logical_or(go_right, exceeds, out=go_right) if node else exceeds
                )
            node_ids += node_ids
            node_ids += go_right.view(np.uint8)
        yield from node_ids


class Splits:
    """Candidate thresholds for the given design matrix `columns`, flattened and indexed by *slot*.

    A value's bin is the number of its column's thresholds that it exceeds. Histograms omit bin 0,
    where most counts fall, and derive it from one extra slot that holds the node total.
    """

    def __init__(
        self, columns: Sequence[int], thresholds: Sequence[np.ndarray]
    ) -> None:
        self.columns = np.array(columns)
        self.thresholds = np.concatenate(thresholds)
        self.starts = np.cumsum([0, *map(len, thresholds)])
        self.slot_columns = np.repeat(np.arange(len(thresholds)), np.diff(self.starts))

    def bins(self, values: np.ndarray) -> np.ndarray:
        binned = np.empty(values.shape, np.uint8)
        for column, thresholds in enumerate(
            np.split(self.thresholds, self.starts[1:-1])
        ):
            binned[column] = _count_exceeded_thresholds(thresholds, values[column])
        return binned

    def sides(self, histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the left (<= threshold) and right (> threshold) sums for each node and slot."""
        prefix = np.zeros_like(histogram)
        np.cumsum(histogram[:, :-1], axis=1, out=prefix[:, 1:])
        right_sums = (
            prefix.take(self.starts[self.slot_columns + 1], axis=1) - prefix[:, :-1]
        )
        return histogram[:, -1:] - right_sums, right_sums


def _count_exceeded_thresholds(
    thresholds: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Count the thresholds each value exceeds. With so few, a linear scan beats binary search."""
    counts = np.zeros(len(values), np.min_scalar_type(len(thresholds)))
    for threshold in thresholds:
        counts += (values > threshold).view(np.uint8)
    return counts
