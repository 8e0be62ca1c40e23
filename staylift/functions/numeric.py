"""Arithmetic that behaves the same with and without ANSI mode."""

from __future__ import annotations

from staylift.functions.sql import literal


def safe_ratio(numerator: str, denominator: str) -> str:
    """Divide, returning 0 when the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def clip_probability(probability: str, eps: float) -> str:
    """Clip a probability to [eps, 1 - eps], preserving nulls."""
    low, high = literal(eps), literal(1 - eps)
    return (
        f"CASE WHEN {probability} < {low} THEN {low} "
        f"WHEN {probability} > {high} THEN {high} ELSE {probability} END"
    )
