"""Exact per-feature quantiles over all training members, without a global sort."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np

from staylift.models.blocks import Block, Blocks, Key
from staylift.models.trees import to_column_major

_SIGN_BIT = np.uint32(1 << 31)

# Up to this many counts (4 MB) are collected directly to the driver, which saves a stage.
_MAX_COLLECTED_COUNTS = 500_000


def exact_quantiles(
    blocks: Blocks, sizes: Mapping[str, int], n_columns: int, n_quantiles: int
) -> dict[str, np.ndarray]:
    """Compute `n_quantiles` evenly spaced order statistics per column for each filter condition.

    Uses radix selection on float32 values encoded as order-preserving four-byte keys. Each of four
    passes determines one byte of every quantile by counting the rows below each candidate byte.
    Unless there are few counts, they stay on the executors and only the chosen bytes are collected.
    """
    ranks = [
        np.tile(np.linspace(0, size - 1, n_quantiles).astype(int), n_columns)
        for size in sizes.values()
    ]
    # Prefix each key with its column index so that one sorted array serves all columns.
    quantile_keys = [np.repeat(np.arange(n_columns), n_quantiles) << 32 for _ in sizes]
    for shift in (24, 16, 8, 0):
        unique_prefixes, prefix_indices = zip(
            *(np.unique(prefixes, return_inverse=True) for prefixes in quantile_keys)
        )
        count_below = partial(_count_below, dict(zip(sizes, unique_prefixes)), shift)
        select_bytes = partial(_select_next_bytes, prefix_indices, ranks)
        if 255 * blocks.count * sum(map(len, unique_prefixes)) > _MAX_COLLECTED_COUNTS:
            next_bytes = blocks.total(count_below, select_bytes)
        else:
            next_bytes = {
                key: select_bytes(key, counts)
                for key, counts in blocks.total(count_below).items()
            }
        for condition_idx, prefixes in enumerate(quantile_keys):
            prefixes += next_bytes[(condition_idx,)].astype(int) << shift
    return {
        condition: _keys_to_floats(keys).reshape(n_columns, n_quantiles)
        for condition, keys in zip(sizes, quantile_keys)
    }


def _count_below(
    stems: dict[str, np.ndarray], shift: int, block: Block
) -> Iterator[tuple[Key, np.ndarray]]:
    bits = to_column_major(block.design).view(np.uint32)
    keys = np.where(bits & _SIGN_BIT, ~bits, bits | _SIGN_BIT)
    for condition_idx, (condition, prefixes) in enumerate(stems.items()):
        sorted_keys = np.sort(keys.compress(block.where[condition], axis=1))
        flat_keys = (sorted_keys + (np.arange(len(keys))[:, None] << 32)).ravel()
        bounds = prefixes[:, None] + (np.arange(1, 256) << shift)
        counts = (
            np.searchsorted(flat_keys, bounds)
            - (prefixes[:, None] >> 32) * sorted_keys.shape[1]
        )
        yield (condition_idx,), counts.astype(np.min_scalar_type(sorted_keys.shape[1]))


def _select_next_bytes(
    places: Sequence[np.ndarray],
    ranks: Sequence[np.ndarray],
    key: Key,
    below: np.ndarray,
) -> np.ndarray:
    """For each quantile, select the largest next byte with no more rows below it than its rank."""
    (condition_idx,) = key
    return (below[places[condition_idx]] <= ranks[condition_idx][:, None]).sum(
        axis=1, dtype=np.uint8
    )


def _keys_to_floats(keys: np.ndarray) -> np.ndarray:
    keys = keys.astype(np.uint32)
    return np.where(keys & _SIGN_BIT, keys ^ _SIGN_BIT, ~keys).view(np.float32)
