"""A grouping genetic algorithm for bin packing, distributed on Spark using the island model.

Each gene in a plan is a whole bin. Items of equal length are interchangeable, so a plan stores each
distinct bin once, as its item lengths and a count. Plan size therefore depends on the bin capacity
rather than the number of items. One plan can cover an entire corpus, avoiding the wasted space of
packing each partition separately.
"""

from __future__ import annotations

import random
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

# Maps each distinct bin to its count. A bin is a tuple of item lengths in descending order.
Plan = Counter[tuple[int, ...]]

_POPULATION_SCHEMA = pa.schema(
    {
        "island": pa.int32(),
        "size": pa.int64(),
        "looseness": pa.float64(),
        "bins": pa.list_(pa.list_(pa.int32())),
        "uses": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class EvolutionSettings:
    """Search parameters. Per epoch, an island produces `children` offspring and `elite` migrants."""

    islands: int = 8
    population: int = 6
    epochs: int = 3
    children: int = 20
    elite: int = 1
    seed: int = 42


class _Individual(NamedTuple):
    """A plan and its fitness, ranked by fewer bins, then fuller bins, which free up a bin sooner."""

    size: int
    looseness: float
    plan: Plan


def evolve_plan(
    spark: SparkSession,
    items: Mapping[int, int],
    capacity: int,
    evolution: EvolutionSettings,
) -> Plan:
    """Return the best packing plan found for `items`, a mapping of item length to count.

    Each island runs as one task, and elites migrate to the next island in the shuffle between
    epochs. The initial population includes the best-fit decreasing plan, so elitism guarantees a
    result at least as good. The result is deterministic for a given seed, regardless of the
    cluster or task retries.
    """
    if not items:
        return Plan()
    population_df = spark.range(evolution.islands, numPartitions=evolution.islands)
    for epoch in range(evolution.epochs):
        if epoch:
            population_df = population_df.repartitionById(evolution.islands, "island")
        population_df = population_df.mapInArrow(
            partial(
                _run_island_epoch,
                dict(sorted(items.items())),
                capacity,
                evolution,
                epoch,
            ),
            from_arrow_schema(_POPULATION_SCHEMA),
        )
    best = population_df.orderBy("size", "looseness", "bins", "uses").first()
    return _plan_from_bins(best.bins, best.uses)


def pack_best_fit(plan: Plan, items: Mapping[int, int], capacity: int) -> Plan:
    """Return `plan` extended with `items` using best-fit decreasing, opening bins as needed."""
    bins_by_free_space: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_bins(lengths: tuple[int, ...], count: int) -> None:
        free_space = capacity - sum(lengths)
        if not bins_by_free_space[free_space]:
            insort(free_spaces, free_space)
        bins_by_free_space[free_space].append((lengths, count))

    for lengths, count in plan.items():
        if count:
            add_bins(lengths, count)
    for length, remaining in sorted(items.items(), reverse=True):
        while remaining:
            lengths, count = (), remaining
            if (best_fit_index := bisect_left(free_spaces, length)) < len(free_spaces):
                lengths, count = bins_by_free_space[free_spaces[best_fit_index]].pop()
                if not bins_by_free_space[free_spaces[best_fit_index]]:
                    del free_spaces[best_fit_index]
            items_per_bin = min((capacity - sum(lengths)) // length, remaining)
            num_filled = min(count, remaining // items_per_bin)
            add_bins(
                tuple(sorted(lengths + (length,) * items_per_bin, reverse=True)),
                num_filled,
            )
            if lengths and count > num_filled:
                add_bins(lengths, count - num_filled)
            remaining -= num_filled * items_per_bin
    packed_plan = Plan()
    for free_space in free_spaces:
        for lengths, count in bins_by_free_space[free_space]:
            packed_plan[lengths] += count
    return packed_plan


def crossover(recipient: Plan, donor: Plan, capacity: int, rng: random.Random) -> Plan:
    """Create a child plan by inserting some of the fullest bins of `donor` into `recipient`.

    This duplicates the items in those bins, so the recipient's least-filled bins containing them
    are removed. A few more bins are removed as a mutation. All displaced items are then reinserted
    using best-fit decreasing.
    """
    ranked_bins = sorted(donor, key=lambda lengths: (-sum(lengths), rng.random()))
    new_bins = [
        lengths
        for lengths in ranked_bins[: len(ranked_bins) // 2 + 1]
        if lengths not in recipient
    ]
    selected_bins = rng.sample(
        new_bins, min(len(new_bins), round((len(new_bins) + 1) ** rng.random()))
    )
    child = Plan({lengths: donor[lengths] for lengths in selected_bins})

    # A negative count means the child has too many items of that length.
    displaced: Counter[int] = Counter()
    for lengths, count in child.items():
        for length in lengths:
            displaced[length] -= count
    num_mutations = round(len(recipient) ** (rng.random() / 2))
    for rank, lengths in enumerate(sorted(recipient, key=sum)):
        num_removed = recipient[lengths]
        if rank >= num_mutations and rng.random() * len(recipient) >= num_mutations:
            duplicated = (length for length in set(lengths) if displaced[length] < 0)
            surplus = (
                -(displaced[length] // lengths.count(length)) for length in duplicated
            )
            num_removed = min(num_removed, max(surplus, default=0))
        child[lengths] += recipient[lengths] - num_removed
        for length in lengths if num_removed else ():
            displaced[length] += num_removed
    return pack_best_fit(child, displaced, capacity)


def _random_initial_plan(
    items: Mapping[int, int], capacity: int, rng: random.Random
) -> Plan:
    """Build a random plan: fill bins exactly with two or three items, then best-fit the rest."""
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(items)] = list(items.values())
    weights = np.random.default_rng(rng.getrandbits(64)).uniform(0.5, 1, capacity + 1)
    plan = Plan()
    for length in sorted(items, reverse=True):
        free_space = capacity - length
        while remaining[length]:
            available = remaining[: free_space + 1].copy()
            if length <= free_space:
                available[length] -= 1
            pair_counts = np.minimum(available, available[::-1])
            if free_space % 2 == 0:
                pair_counts[free_space // 2] //= 2
            if not available[free_space] and not pair_counts.any():
                break
            second = (
                free_space
                if available[free_space]
                else int((pair_counts * weights[: free_space + 1]).argmax())
            )
            lengths = tuple(
                sorted(
                    filter(None, (length, second, free_space - second)), reverse=True
                )
            )
            count = int(min(remaining[n] // lengths.count(n) for n in lengths))
            plan[lengths] += count
            np.subtract.at(remaining, list(lengths), count)
    return pack_best_fit(plan, dict(enumerate(remaining.tolist())), capacity)


def _run_island_epoch(
    items: dict[int, int],
    capacity: int,
    evolution: EvolutionSettings,
    epoch: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Evolve an island for one epoch. Yield its population and elite copies for the next island."""
    island = TaskContext.get().partitionId()
    rng = random.Random(f"{evolution.seed} {island} {epoch}")
    input_rows = [row for batch in batches for row in batch.to_pylist()]
    if epoch:
        plans = [
            _plan_from_bins(*genes)
            for genes in sorted((r["bins"], r["uses"]) for r in input_rows)
        ]
    else:
        plans = [
            _random_initial_plan(items, capacity, rng)
            for _ in range(evolution.population - 1)
        ]
        plans.append(pack_best_fit(Plan(), items, capacity))

    def select_fittest(individuals: list[_Individual]) -> list[_Individual]:
        by_fitness = {individual[:2]: individual for individual in individuals}
        return [
            by_fitness[fitness]
            for fitness in sorted(by_fitness)[: evolution.population]
        ]

    population = select_fittest([_evaluate_fitness(plan, capacity) for plan in plans])
    for _ in range(evolution.children):
        recipient = population[min(rng.choices(range(len(population)), k=2))]
        child = crossover(recipient.plan, rng.choice(population).plan, capacity, rng)
        population = select_fittest([*population, _evaluate_fitness(child, capacity)])

    next_island = (island + 1) % evolution.islands
    for target_island, individuals in (
        (island, population),
        (next_island, population[: evolution.elite]),
    ):
        for size, looseness, plan in individuals:
            row = [
                [target_island],
                [size],
                [looseness],
                [list(plan)],
                [list(plan.values())],
            ]
            yield pa.record_batch(row, schema=_POPULATION_SCHEMA)


def _evaluate_fitness(plan: Plan, capacity: int) -> _Individual:
    sum_squared_loads = sum(
        sum(lengths) ** 2 * count for lengths, count in plan.items()
    )
    return _Individual(
        plan.total(), 1 - sum_squared_loads / (plan.total() * capacity**2), plan
    )


def _plan_from_bins(bins: list[list[int]], counts: list[int]) -> Plan:
    return Plan(dict(zip(map(tuple, bins), counts)))
