"""Hamming-distance self-join of 64-bit fingerprints using a hierarchical index in Gray-code order.

Adjacent fingerprints in Gray-code order share many bits. Each index node covers a contiguous range
of that order and stores the bits common to the whole range as a `mask` and a `pattern`. The search
traverses pairs of nodes top-down. At each level it adds the differences in the newly shared bits to
the pair's distance, and prunes the pair and its descendants once the maximum distance is exceeded.

The levels above a *page* of fingerprints are DataFrames, traversed with joins. The levels within a
page are built and traversed locally by the task that receives a candidate page pair. Pages are
split by row count, so their size is bounded regardless of how many fingerprints are similar.

Two fingerprints within k bits of each other match exactly in at least one of k + 1 segments. The
index is built once per segment, with the bits rotated so that this segment comes first, and
requires an exact match on it. Each page is then compared only with its neighbours, so the work
scales with the input size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from staylift.frames import checkpointed
from staylift.functions.sql import exprs
from staylift.llm.components import EDGE_SCHEMA, build_star_edges

_PAGE_SCHEMA = (
    "rotation long, part long, page long, mask long, pattern long, codes array<long>"
)

# Number of node pairs a task expands at a time.
_PAIR_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class GrayIndex:
    """A Hamming-distance index. `page_size` and `fan_out` set its shape but not the result."""

    max_distance: int
    page_size: int = 4096
    fan_out: int = 128

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < 64 or self.page_size < 1 or self.fan_out < 2:
            raise ValueError(
                "Need a distance of 0 to 63, pages of 1 or more and a fan-out over 1."
            )

    @property
    def _segment(self) -> int:
        return 64 // (self.max_distance + 1)

    def links(self, fingerprints_df: DataFrame) -> DataFrame:
        """Return edges with the same connected components as all pairs within `max_distance`.

        The `fingerprint` values must be distinct. The input must also be materialised, because
        sorting scans it twice.
        """
        pages_df = checkpointed(
            self._in_gray_order(fingerprints_df).mapInArrow(
                self._paginate, _PAGE_SCHEMA
            )
        )
        num_partitions, stride = pages_df.selectExpr(
            "max(part) + 1", "max(page) + 1"
        ).first()
        pages_df = pages_df.withColumn("position", expr(f"part * {stride or 1} + page"))
        pairs_df = self._close_nodes(
            pages_df, num_partitions * stride if num_partitions else 0
        )
        return (
            _join_pair_attributes(pairs_df, pages_df, "codes")
            .select("rotation", "lefts", "rights", expr("left = right AS same"))
            .mapInArrow(self._link_pages, EDGE_SCHEMA)
        )

    def _in_gray_order(self, fingerprints_df: DataFrame) -> DataFrame:
        max_rotation = self.max_distance * self._segment
        ranked_df = (
            fingerprints_df.selectExpr(
                "fingerprint",
                f"explode(sequence(0, {max_rotation}, {self._segment})) AS rotation",
            )
            .selectExpr(
                "rotation",
                "(fingerprint << rotation) | (fingerprint >>> (64 - rotation)) AS code",
            )
            .withColumn("rank", col("code"))
        )
        # The Gray rank is the prefix XOR of the code's bits, starting from the most significant.
        for shift in (1, 2, 4, 8, 16, 32):
            ranked_df = ranked_df.withColumn("rank", expr(f"rank ^ (rank >>> {shift})"))
        sort_keys = ("rotation", "rank")
        return (
            ranked_df.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .drop("rank")
        )

    def _paginate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        page_ids = count()
        for batch in batches:
            rotations, codes = (column.to_numpy() for column in batch.columns)
            for rotation in np.unique(rotations).tolist():
                rotation_codes = codes[rotations == rotation]
                for page in np.array_split(
                    rotation_codes, math.ceil(len(rotation_codes) / self.page_size)
                ):
                    and_bits = np.bitwise_and.reduce(page)
                    or_bits = np.bitwise_or.reduce(page)
                    page_key = {
                        "rotation": [rotation],
                        "part": [partition_id],
                        "page": [next(page_ids)],
                    }
                    page_data = {
                        "mask": [~(and_bits ^ or_bits)],
                        "pattern": [and_bits],
                        "codes": [page],
                    }
                    yield pa.record_batch(page_key | page_data)

    def _close_nodes(self, nodes_df: DataFrame, num_positions: int) -> DataFrame:
        """Find candidate node pairs at one level by expanding and pruning the parent level's pairs."""
        parents_df = nodes_df.groupBy(
            "rotation", expr(f"position DIV {self.fan_out}").alias("position")
        ).agg(
            *exprs(
                "bit_and(mask) & ~(bit_and(pattern) ^ bit_or(pattern)) AS mask",
                "bit_and(pattern) AS pattern",
                "collect_list(struct(position, mask, pattern)) AS children",
            )
        )
        if num_positions <= self.fan_out:
            parent_pairs_df = parents_df.selectExpr(
                "rotation",
                "children AS lefts",
                "children AS rights",
                "0L AS seen",
                "0 AS distance",
            )
        else:
            parents_df = checkpointed(parents_df)
            parent_pairs_df = self._close_nodes(
                parents_df, math.ceil(num_positions / self.fan_out)
            )
            parent_pairs_df = _join_pair_attributes(
                parent_pairs_df, parents_df, "children"
            )
        new_diff_bits = "((a.pattern ^ b.pattern) & a.mask & b.mask & ~seen)"
        return (
            parent_pairs_df.selectExpr(
                "rotation", "seen", "distance", "rights", "explode(lefts) AS a"
            )
            .selectExpr("rotation", "seen", "distance", "a", "explode(rights) AS b")
            .filter(
                f"a.position <= b.position AND {new_diff_bits} >>> {64 - self._segment} = 0"
            )
            .selectExpr(
                "rotation",
                "a.position AS left",
                "b.position AS right",
                "a.mask & b.mask AS seen",
                f"distance + bit_count({new_diff_bits}) AS distance",
            )
            .filter(f"distance <= {self.max_distance}")
        )

    def _link_pages(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rotation, left_page, right_page, is_same_page in zip(*batch.columns):
                left, right = (
                    page.values.to_numpy().view(np.uint64)
                    for page in (left_page, right_page)
                )
                if matches := list(
                    self._close_codes(left, right, is_same_page.as_py())
                ):
                    codes = np.hstack(matches)
                    shift = rotation.as_py()
                    yield build_star_edges(
                        *((codes >> shift) | (codes << (-shift % 64))).view(np.int64)
                    )

    def _close_codes(
        self, left: np.ndarray, right: np.ndarray, is_same_page: bool
    ) -> Iterator[np.ndarray]:
        """Yield matching code pairs from two pages by traversing and pruning their binary trees."""
        height = (max(len(left), len(right)) - 1).bit_length()
        left_tree = _build_tree_levels(left, height)
        right_tree = _build_tree_levels(right, height)
        zero = np.zeros(1, np.int64)
        stack = [(height, zero, zero, np.zeros(1, np.uint64), zero)]
        while stack:
            level, a, b, seen_mask, distance = stack.pop()
            (masks_a, patterns_a), (masks_b, patterns_b) = (
                left_tree[level],
                right_tree[level],
            )
            shared_mask = masks_a[a] & masks_b[b]
            new_diff_bits = (patterns_a[a] ^ patterns_b[b]) & shared_mask & ~seen_mask
            distance = distance + np.bitwise_count(new_diff_bits)
            is_candidate = (distance <= self.max_distance) & (
                new_diff_bits >> (64 - self._segment) == 0
            )
            if level == 0:
                is_candidate &= distance > 0
                yield np.vstack([left[a[is_candidate]], right[b[is_candidate]]])
                continue
            candidate_indices = np.flatnonzero(is_candidate)
            for start in range(0, len(candidate_indices), _PAIR_BATCH_SIZE):
                parent = np.repeat(
                    candidate_indices[start : start + _PAIR_BATCH_SIZE], 4
                )
                offset_a, offset_b = np.divmod(np.arange(len(parent)) % 4, 2)
                child_a = 2 * a[parent] + offset_a
                child_b = 2 * b[parent] + offset_b
                is_valid = (child_a << (level - 1) < len(left)) & (
                    child_b << (level - 1) < len(right)
                )
                if is_same_page:
                    is_valid &= child_a <= child_b
                parent = parent[is_valid]
                stack.append(
                    (
                        level - 1,
                        child_a[is_valid],
                        child_b[is_valid],
                        shared_mask[parent],
                        distance[parent],
                    )
                )


def _build_tree_levels(
    codes: np.ndarray, height: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the masks and patterns for each level of a page's binary tree, from leaves to root."""
    and_bits, or_bits, levels = codes, codes, []
    for _ in range(height + 1):
        levels.append((~(and_bits ^ or_bits), and_bits))
        offsets = np.arange(0, len(and_bits), 2)
        and_bits = np.bitwise_and.reduceat(and_bits, offsets)
        or_bits = np.bitwise_or.reduceat(or_bits, offsets)
    return levels


def _join_pair_attributes(
    pairs_df: DataFrame, nodes_df: DataFrame, column: str
) -> DataFrame:
    """Join `column` from the `left` and `right` nodes onto each pair as `lefts` and `rights`."""
    for side in ("left", "right"):
        attributes_df = nodes_df.selectExpr(
            "rotation", f"position AS {side}", f"{column} AS {side}s"
        )
        pairs_df = pairs_df.join(attributes_df.hint("merge"), ["rotation", side])
    return pairs_df
