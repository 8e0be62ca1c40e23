"""Feature standardisation using per-fit statistics."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from staylift.models.blocks import Block, Blocks, Key
from staylift.models.data import FitSpec


class Scaling(NamedTuple):
    """Selects a fit's columns from `design` and scales each as `(value - shift) * factor`."""

    columns: np.ndarray
    shift: np.ndarray
    factor: np.ndarray

    def apply(self, design: np.ndarray) -> np.ndarray:
        inputs = design.take(self.columns, axis=1)
        inputs -= self.shift
        inputs *= self.factor
        return inputs


def fit_scalings(
    blocks: Blocks, fits: Sequence[FitSpec], n_numeric: int
) -> list[Scaling]:
    """Compute each fit's scaling from the rows matching its `scale_by` condition.

    The first `n_numeric` columns of `design` are converted to z-scores using the population
    standard deviation, or only centred if constant. One-hot columns are left unscaled. Columns that
    are 0 in all matching rows, such as a category or title seen only in other rows, are dropped.
    """
    conditions = list(dict.fromkeys(fit.scale_by for fit in fits))

    def compute_moments(
        centres: Sequence[np.ndarray | float], power: int
    ) -> list[np.ndarray]:
        def sum_block(block: Block) -> Iterator[tuple[Key, np.ndarray]]:
            for idx, condition in enumerate(conditions):
                values = block.design[block.where[condition]]
                values -= centres[idx]
                values **= power
                yield (idx,), np.append(values.sum(axis=0), len(values))

        totals = blocks.total(sum_block)
        return [
            totals[(idx,)][:-1] / totals[(idx,)][-1] for idx in range(len(conditions))
        ]

    means = compute_moments([0.0] * len(conditions), power=1)
    variances = compute_moments(means, power=2)
    scalings = []
    for fit in fits:
        columns, idx = np.array(fit.columns, dtype=int), conditions.index(fit.scale_by)
        columns = columns[(means[idx][columns] != 0) | (variances[idx][columns] > 0)]
        mean = means[idx][columns]
        std = np.sqrt(variances[idx][columns])
        # Rounding error in the mean can give a constant column a tiny non-zero standard deviation.
        scale = np.where(std > 1e-11 * np.abs(mean), std, 1.0)
        is_numeric = columns < n_numeric
        scalings.append(
            Scaling(
                columns,
                np.where(is_numeric, mean, 0.0),
                np.where(is_numeric, 1 / scale, 1.0),
            )
        )
    return scalings
