"""Gradient and Hessian histograms per tree node and candidate threshold.

Accumulating a row into a table costs the same however many columns a cell represents. So columns
are bundled into *groups* with few distinct bin combinations, each row is accumulated once per group
instead of once per column, and the per-combination sums are then marginalized to per-bin sums. The
grouping affects performance only: every row contributes to every column.

Gradients and Hessians are quantized to integers, so each gradient pair is packed into one int64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import islice

import numpy as np

# A group's column indices, their bins (one column per combination) and each row's combination code.
ColumnGroup = tuple[np.ndarray, np.ndarray, np.ndarray]

# Each row's gradient pair and node index for one tree.
_Tree = tuple[np.ndarray, np.ndarray]

# Gradient pairs use fixed-point units of 2^-22. A gradient is at most 2^22 units, a Hessian 2^20.
GRADIENT_BITS = 22

# The low bits of a cell hold its Hessian sum. Capping the rows per cell prevents overflow.
_HESSIAN_BITS = 30
_MAX_CELL_ROWS = 2 ** (_HESSIAN_BITS - (GRADIENT_BITS - 2)) - 1

# Lower and upper bounds for the limit on bin combinations per group.
_COMBINATIONS = 128, 2048

# Shallow trees share a table of up to this many nodes, marginalized by a single matrix product.
_NODE_BATCH_SIZE = 32

# Maximum number of gradient pairs (64 MB) across the trees that share a table.
_SLOPES_AT_ONCE = 2**23

# Rows processed at a time, so that each chunk fits in the CPU cache.
_RUN_MEMBERS = 2**14


def column_groups(binned: np.ndarray, level_size: int) -> list[ColumnGroup]:
    """Group the columns of binned data, for levels of up to `level_size` nodes.

    Each group starts with the remaining column that has the most bins, and greedily adds those
    that increase its cardinality least. Its table stays several times smaller than the row count,
    because marginalizing it also has a cost.
    """
    limit = int(np.clip(binned.shape[1] // (32 + 3 * level_size), *_COMBINATIONS))
    num_bins = binned.max(axis=1, initial=1).astype(int) + 1
    sample_slice = slice(None, None, max(1, binned.shape[1] // (2 * limit)))
    sample = binned[:, sample_slice].copy()
    remaining = np.argsort(-num_bins, kind="stable")
    groups = []
    while len(remaining):
        columns, bins = [], np.zeros((0, 1), np.uint8)
        codes = np.zeros(binned.shape[1], np.intp)
        candidates = remaining
        while len(candidates):
            column, candidates = candidates[0], candidates[1:]
            cells = codes * num_bins[column] + binned[column]
            is_present = np.bincount(cells) > 0
            if columns and is_present.sum() > limit:
                continue
            prev_codes, column_bins = np.divmod(
                np.flatnonzero(is_present), num_bins[column]
            )
            columns.append(column)
            bins = np.vstack([bins[:, prev_codes], column_bins.astype(np.uint8)])
            codes = (np.cumsum(is_present) - 1).take(cells)
            growth = _cardinality_growth(codes[sample_slice], sample[candidates])
            order = np.argsort(
                np.log(growth) / np.log(num_bins[candidates]), kind="stable"
            )
            candidates = candidates[order[growth[order] * len(column_bins) <= limit]]
        groups.append(
            (np.array(columns), *_split_large_cells(bins, codes.astype(np.uint16)))
        )
        remaining = remaining[~np.isin(remaining, columns)]
    return groups


def _split_large_cells(
    bins: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replicate combinations with over `_MAX_CELL_ROWS` rows and assign their rows round-robin.

    Adjacent rows then also rarely share a cell, avoiding data dependencies between additions.
    """
    counts = np.bincount(codes)
    copies = -(-counts // _MAX_CELL_ROWS)
    starts = np.cumsum(copies) - copies
    offsets = np.arange(len(codes)) % copies.repeat(counts)
    new_codes = np.empty(len(codes), np.min_scalar_type(copies.sum()))
    new_codes[np.argsort(codes, kind="stable")] = starts.repeat(counts) + offsets
    return bins.repeat(copies, axis=1), new_codes


def _cardinality_growth(codes: np.ndarray, binned: np.ndarray) -> np.ndarray:
    """Return the factor by which each column would multiply these rows' distinct combinations."""
    num_codes = int(codes.max(initial=0)) + 1
    seen = np.zeros((len(binned), num_codes * (int(binned.max(initial=0)) + 1)), bool)
    cells = binned * np.intp(num_codes)
    cells += codes
    cells += seen.shape[1] * np.arange(len(binned))[:, None]
    seen.ravel()[cells] = True
    return np.maximum(seen.sum(axis=1), 1) / max(
        1, np.count_nonzero(np.bincount(codes))
    )


class Histograms:
    """Builds histograms per node and `Splits` slot from the output of `column_groups`."""

    def __init__(self, groups: Sequence[ColumnGroup], slot_starts: np.ndarray) -> None:
        self._width = slot_starts[-1] + 1
        self._groups = []
        for columns, bins, codes in groups:
            slots = np.concatenate(
                [np.arange(*slot_starts[c : c + 2]) for c in columns]
            )
            slot_columns = np.repeat(
                np.arange(len(columns)), np.diff(slot_starts)[columns]
            )
            indicator = (
                bins[slot_columns]
                == (slots - slot_starts[columns[slot_columns]] + 1)[:, None]
            )
            if not self._groups:
                slots = np.append(slots, slot_starts[-1])
                indicator = np.vstack([indicator, np.ones(indicator.shape[1], bool)])
            self._groups.append((slots, indicator.astype(float).T, codes))
        self._stride = max(1, *(bins.shape[1] for _, bins, _ in groups))

    def of(self, trees: Iterable[_Tree], level_size: int) -> np.ndarray:
        """Return complex sums by tree, node and slot, from each tree's gradient pairs and nodes.

        Pairs may be complex or already `packed`. Like the sums, they are fixed-point values with
        `GRADIENT_BITS` fractional bits.
        """
        trees, index_dtype, histograms = (
            iter(trees),
            np.min_scalar_type(level_size * self._stride),
            [],
        )
        while batch := [
            (_ensure_packed(grad_pairs), node_ids.astype(index_dtype) * self._stride)
            for grad_pairs, node_ids in islice(trees, self._at_once(level_size))
        ]:
            histograms.extend(self._sums(_accumulate_by_node, batch, level_size))
        return np.array(histograms)

    def at_roots(
        self, grad_pairs: np.ndarray, excluded: Iterable[np.ndarray]
    ) -> np.ndarray:
        """Like `of`, for unsplit trees with the same gradient pairs, given each one's excluded rows.

        All rows are summed once, then each tree's excluded rows are subtracted from the total.
        """
        (total,) = self.of([(grad_pairs, np.zeros(len(grad_pairs), np.uint8))], 1)
        excluded, histograms = iter(excluded), []
        while batch := [
            (grad_pairs[idx], idx) for idx in islice(excluded, self._at_once(1))
        ]:
            histograms.extend(total - self._sums(_accumulate_selected_rows, batch, 1))
        return np.array(histograms)

    def _at_once(self, level_size: int) -> int:
        num_rows = max(1, len(self._groups[0][2]))
        return max(1, min(_NODE_BATCH_SIZE // level_size, _SLOPES_AT_ONCE // num_rows))

    def _sums(
        self, accumulate: Callable, trees: Sequence[_Tree], level_size: int
    ) -> np.ndarray:
        """Fill a table per column group with `accumulate` and marginalize it to per-slot sums."""
        num_nodes = len(trees) * level_size
        stride = self._stride
        table = np.empty((num_nodes, stride), np.int64)
        unpacked = np.empty((2 * num_nodes, stride))
        sums = np.empty((2 * num_nodes, self._width))
        for slots, indicator, codes in self._groups:
            table.view(np.uint8).fill(0)
            accumulate(table.reshape(len(trees), -1), trees, codes)
            np.right_shift(table, _HESSIAN_BITS, out=unpacked[:num_nodes])
            np.bitwise_and(table, 2**_HESSIAN_BITS - 1, out=unpacked[num_nodes:])
            sums[:, slots] = unpacked[:, : len(indicator)] @ indicator
        histograms = np.empty((len(trees), level_size, self._width), complex)
        histograms.real, histograms.imag = sums.reshape(2, *histograms.shape)
        return histograms


def packed(gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
    """Pack each row's quantized gradient and Hessian into one int64."""
    grad_pairs = gradients * 2**_HESSIAN_BITS
    grad_pairs += hessians
    return grad_pairs.astype(np.int64)


def chunk_slices(members: int) -> list[slice]:
    """Return consecutive row slices small enough to fit in the CPU cache."""
    return [
        slice(start, start + _RUN_MEMBERS) for start in range(0, members, _RUN_MEMBERS)
    ]


def _ensure_packed(grad_pairs: np.ndarray) -> np.ndarray:
    return (
        packed(grad_pairs.real, grad_pairs.imag)
        if np.iscomplexobj(grad_pairs)
        else grad_pairs
    )


def _accumulate_by_node(
    tables: np.ndarray, trees: Sequence[_Tree], codes: np.ndarray
) -> None:
    for table, (grad_pairs, offsets) in zip(tables, trees):
        for chunk in chunk_slices(len(codes)):
            np.add.at(
                table,
                (offsets[chunk] + codes[chunk]).astype(np.intp),
                grad_pairs[chunk],
            )


def _accumulate_selected_rows(
    tables: np.ndarray, trees: Sequence[_Tree], codes: np.ndarray
) -> None:
    """Accumulate selected rows for unsplit trees, each given as gradient pairs and row indices."""
    for table, (grad_pairs, indices) in zip(tables, trees):
        np.add.at(table, codes.take(indices).astype(np.intp), grad_pairs)
