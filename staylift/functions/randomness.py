"""Deterministic random numbers derived from a seed and a row's keys.

`rand(seed)` depends on partitioning, so a retried task may produce different values. These values
are stable across retries, repartitioning and changes in row order.
"""

from __future__ import annotations

from staylift.functions.sql import literal


def keyed_uniform(seed: int, salt: str, *keys: str) -> str:
    """Sample uniformly from the open interval (0, 1); different salts give independent samples."""
    bits = (
        f"shiftrightunsigned(xxhash64({seed}L, {literal(salt)}, {', '.join(keys)}), 12)"
    )
    return f"(({bits} + 0.5D) / {literal(2.0**52)})"


def keyed_normal(seed: int, salt: str, *keys: str) -> str:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = keyed_uniform(seed, f"{salt} radius", *keys)
    angle = keyed_uniform(seed, f"{salt} angle", *keys)
    return f"(sqrt(-2 * ln({radius})) * cos(2 * pi() * {angle}))"
