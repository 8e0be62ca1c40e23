"""Histogram-based gradient boosting, with histograms aggregated by Spark over all rows.

Growing trees sequentially takes one pass over the data per level, about 18,000 for 3,000 trees of
depth 6. Here trees are grown in pipelined batches called *waves*. Each pass starts a wave, adds a
level to every growing wave, computes leaf values for the oldest and evaluates the one before it on
the validation set. That takes `trees / wave_size + depth` passes, for any number of models.

Leaf values within a wave are still computed sequentially: the pass also aggregates the overlaps
between the trees' leaves, which determine how each tree changes the gradients of the next. Splits,
however, are chosen before some earlier trees are complete, and two corrections compensate:

* Every incomplete tree has provisional node values from its splits so far, and a tree's
  gradients are computed after applying all preceding trees.
* Each split will consume a fraction `rate` of a column's signal, so that column is discounted for
  subsequent trees in the same pass.

The trained forest does not depend on how rows are partitioned into blocks or tasks. Thresholds are
exact quantiles, row sampling is keyed by tree and member, and each row's contribution to a sum is
quantized to fixed point, which makes the sums exact in any order.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np

from staylift.models.blocks import (
    Block,
    Blocks,
    Key,
    compute_class_sizes,
    cache_member_blocks,
)
from staylift.models.data import FitSpec, TrainingData, log_losses, sigmoid
from staylift.models.histograms import (
    GRADIENT_BITS,
    Histograms,
    column_groups,
    chunk_slices,
    packed,
)
from staylift.models.quantiles import exact_quantiles
from staylift.models.trees import (
    Forest,
    Splits,
    to_column_major,
    traverse_trees,
    level_slice,
)
from staylift.settings import BoostingSettings

# Sentinel for an unsplit node: no bin exceeds it, so all rows go to the same child.
_NO_SPLIT = 255

# Gains below this are rounding noise.
_MIN_GAIN = 1e-6

# Sums are integer multiples of this, which doubles add exactly for up to a few billion rows.
_GRADIENT_RESOLUTION = 2.0**-GRADIENT_BITS

# Completed trees are added to the cached margins once this many have accumulated.
_REPLAYED_TREES = 400

# A model's binned blocks are merged until they hold this many one-byte values.
_PIECE_VALUES = 20_000_000

# Maximum block count at which all binned rows can be replicated to each of a model's tasks.
_LANE_BLOCKS = 12

# Bit width of a cell index in the leaf overlap table that several trees share.
_OVERLAP_BITS = 12

# A node's split, the value deltas of its two children, and its fraction of the total weight.
_SPLIT_DTYPE = np.dtype(
    [
        ("column", "i4"),
        ("bin", "u1"),
        ("gain", "f8"),
        ("moves", "f8", 2),
        ("share", "f8"),
    ]
)


def train_boosted(
    data: TrainingData,
    fits: Sequence[FitSpec],
    settings: BoostingSettings,
    need_both: bool = True,
) -> list[Forest]:
    """Train one forest per fit. Without `need_both`, a single-class fit gives a constant model."""
    if not 2 <= settings.max_bins <= _NO_SPLIT or settings.l2 <= 0:
        raise ValueError(f"Boosting needs 2 to {_NO_SPLIT} bins and a positive l2.")
    with cache_member_blocks(data, fits) as blocks:
        return train_boosted_on_blocks(
            blocks, fits, compute_class_sizes(blocks, fits, need_both), settings
        )


def train_boosted_on_blocks(
    blocks: Blocks,
    fits: Sequence[FitSpec],
    class_sizes: Sequence[np.ndarray],
    settings: BoostingSettings,
) -> list[Forest]:
    """Train like `train_boosted`, given the member blocks and each fit's class sizes."""
    splits = _compute_candidate_splits(blocks, fits, class_sizes, settings.max_bins)
    trainers = [
        _ForestTrainer(fit.seed, *args, settings)
        for fit, *args in zip(fits, class_sizes, splits)
    ]
    num_bundles, lanes = _plan_task_layout(blocks, len(fits), settings.depth)
    base_margins = [trainer.base_margin for trainer in trainers]
    bin_members = partial(
        _bin_members, fits, splits, base_margins, lanes, settings.depth
    )
    merge = partial(_merge_blocks, 2 ** (settings.depth - 1))
    with blocks.derive(bin_members, len(fits) * lanes, merge, num_bundles) as binned:
        while steps := {
            i: trainer.step() for i, trainer in enumerate(trainers) if trainer.busy
        }:
            column_masks = {
                fit_idx: trainers[fit_idx].usable_columns() for fit_idx in steps
            }
            stats = binned.total(
                partial(_compute_block_stats, steps, settings),
                partial(_finalize_stats, splits, column_masks, settings),
            )
            num_completed = max(step.waves[-1].start for step in steps.values())
            if num_completed >= _REPLAYED_TREES:
                binned.update(partial(_update_margins, steps, settings))
            for fit_idx in steps:
                trainers[fit_idx].advance(
                    {age: stats[i, age] for i, age in stats if i == fit_idx}
                )
                trainers[fit_idx].cached += (
                    num_completed if num_completed >= _REPLAYED_TREES else 0
                )
    return [trainer.forest() for trainer in trainers]


class _BoostingStep(NamedTuple):
    """One model's trees that are not yet in the cached margins, with each wave's slice by age.

    A wave's age is the number of passes since it started. Below age `depth` it gets that level's
    splits, at `depth` it gets its leaf values, and at `depth + 1` it is validated.
    """

    columns: np.ndarray
    bins: np.ndarray
    values: np.ndarray
    salts: np.ndarray
    waves: list[slice]


class _ForestTrainer:
    """Training state for one model. Holds the trees but no training data."""

    def __init__(
        self,
        seed: int,
        class_sizes: np.ndarray,
        splits: Splits,
        settings: BoostingSettings,
    ) -> None:
        self.busy, self.cached = True, 0
        self.base_margin = float(
            np.log((class_sizes[1] + 0.5) / (class_sizes[0] + 0.5))
        )
        self._seed = seed
        self._splits = splits
        self._settings = settings
        shape = (settings.trees, level_slice(settings.depth, settings.symmetric).start)
        self._columns = np.zeros(shape, np.int32)
        self._bins = np.full(shape, _NO_SPLIT, np.uint8)
        self._gains = np.zeros(shape)
        self._values = np.zeros((settings.trees, 2**settings.depth), np.float32)
        self._salts = (
            np.random.default_rng(seed).integers(0, 2**64, settings.trees, np.uint64)
            | 1
        )
        self._passes = 0
        self._kept = settings.trees
        self._best_loss = np.inf

    def step(self) -> _BoostingStep:
        waves = [self._wave(age) for age in range(self._settings.depth + 2)]
        uncached = slice(self.cached, waves[0].stop)
        return _BoostingStep(
            *(
                array[uncached]
                for array in (self._columns, self._bins, self._values, self._salts)
            ),
            [
                slice(wave.start - self.cached, wave.stop - self.cached)
                for wave in waves
            ],
        )

    def usable_columns(self) -> list[np.ndarray]:
        """Return the per-tree column sampling masks of each growing wave, indexed by age."""
        num_columns = len(self._splits.columns)
        masks = []
        for wave in map(self._wave, range(self._settings.depth)):
            rng = np.random.default_rng([self._seed, wave.start, 1])
            draws = rng.random((wave.stop - wave.start, num_columns))
            masks.append(
                draws.argsort(axis=1)
                < max(1, round(self._settings.column_share * num_columns))
            )
        return masks

    def advance(self, results: dict[int, np.ndarray]) -> None:
        """Update the training state with the results of one pass, keyed by wave age."""
        settings = self._settings
        remaining_signal = np.ones(len(self._splits.columns))
        for age in sorted(results, reverse=True):
            wave = self._wave(age)
            if age > settings.depth:
                self._keep_best(range(wave.start, wave.stop), results[age])
            elif age == settings.depth:
                self._values[wave] = results[age]
            else:
                for tree, node_splits in enumerate(results[age], wave.start):
                    self._deepen(tree, age, node_splits, remaining_signal)
        last_wave = self._wave(settings.depth + bool(settings.patience))
        self.busy = self.busy and last_wave.stop < settings.trees
        self._passes += 1

    def forest(self) -> Forest:
        columns = self._columns[: self._kept]
        bins = self._bins[: self._kept]
        slots = np.where(bins == _NO_SPLIT, -1, self._splits.starts[columns] + bins)
        return Forest(
            self._splits.columns[columns],
            np.append(self._splits.thresholds, np.float32(np.inf))[slots],
            self._gains[: self._kept],
            self._values[: self._kept],
            self.base_margin,
            self._settings.symmetric,
        )

    def _wave(self, age: int) -> slice:
        """Return the slice of trees started `age` passes ago, which may be empty."""
        wave_size = self._settings.wave_size
        num_trees = self._settings.trees
        start = (self._passes - age) * wave_size
        return slice(
            min(max(start, 0), num_trees), min(max(start + wave_size, 0), num_trees)
        )

    def _deepen(
        self,
        tree: int,
        level: int,
        node_splits: np.ndarray,
        remaining_signal: np.ndarray,
    ) -> None:
        """Add a level of `_SPLIT_DTYPE` splits to a tree and set provisional child values."""
        nodes = level_slice(level, self._settings.symmetric)
        columns = node_splits["column"]
        for table, field in (
            (self._columns, "column"),
            (self._bins, "bin"),
            (self._gains, "gain"),
        ):
            table[tree, nodes] = node_splits[field][: nodes.stop - nodes.start]
        deltas = node_splits["moves"] * remaining_signal[columns, None]
        self._values[tree, : deltas.size] = (
            self._values[tree, : len(deltas), None] + deltas
        ).ravel()
        np.multiply.at(
            remaining_signal, columns, 1 - self._settings.rate * node_splits["share"]
        )

    def _keep_best(self, trees: range, losses: np.ndarray) -> None:
        for tree, loss in zip(trees, losses):
            if loss < self._best_loss:
                self._kept, self._best_loss = tree + 1, loss
            elif tree + 1 - self._kept >= self._settings.patience:
                self.busy = False
                return


def _plan_task_layout(blocks: Blocks, num_models: int, depth: int) -> tuple[int, int]:
    """Return the number of bundles (row partitions) and lanes (groups of levels) per model.

    Each model has several tasks, so that cores stay busy when other models are smaller or done.
    Every bundle builds and shuffles its own histograms, whereas lanes add none. So with few
    models and a medium-sized cohort, the work is parallelized across lanes only.
    """
    cores = blocks.cores
    num_bundles = max(
        1, min(math.ceil(blocks.count / 3), cores, 4 * cores // num_models)
    )
    if num_bundles > 1 and blocks.count <= _LANE_BLOCKS and 2 * num_models <= cores:
        return 1, max(1, min(depth, 2 * cores // num_models))
    # If cores are still idle, split the levels for the same rows across several tasks.
    return num_bundles, max(1, min(depth, cores // (num_models * num_bundles)))


def _assign_ages_to_lane(lane: int, lanes: int, depth: int) -> set[int]:
    """Return the wave ages a lane aggregates, assigned in snake order by descending cost."""
    ages_by_cost = [*range(depth - 1, 0, -1), depth, depth + 1, 0]
    offsets = (lane, 2 * lanes - 1 - lane)
    return {
        age for rank, age in enumerate(ages_by_cost) if rank % (2 * lanes) in offsets
    }


def _compute_candidate_splits(
    blocks: Blocks,
    fits: Sequence[FitSpec],
    class_sizes: Sequence[np.ndarray],
    max_bins: int,
) -> list[Splits]:
    """Compute candidate thresholds at the quantiles of each fit's training rows.

    Columns that are constant in those rows, such as a category that only occurs elsewhere, are
    dropped, so they do not affect the random draws for column sampling either.
    """
    row_counts = {fit.train: int(sizes.sum()) for fit, sizes in zip(fits, class_sizes)}
    num_columns = 1 + max(column for fit in fits for column in fit.columns)
    quantiles = exact_quantiles(blocks, row_counts, num_columns, max_bins)
    splits = []
    for fit in fits:
        thresholds = {
            column: np.unique(values[values < values[-1]])
            for column, values in zip(
                fit.columns, quantiles[fit.train][list(fit.columns)]
            )
            if values[0] < values[-1]
        } or {fit.columns[0]: np.float32([np.inf])}
        splits.append(Splits(list(thresholds), list(thresholds.values())))
    return splits


def _bin_members(
    fits: Sequence[FitSpec],
    splits: Sequence[Splits],
    bases: Sequence[float],
    lanes: int,
    depth: int,
    block: Block,
) -> Iterator[Block]:
    """Yield a block per fit and lane, with its rows and columns binned to one byte per value."""
    values = to_column_major(block.design)

    def bin_rows(fit_idx: int, mask: np.ndarray) -> Block:
        indices = np.flatnonzero(mask)
        return Block(
            binned=splits[fit_idx].bins(
                values[splits[fit_idx].columns].take(indices, axis=1)
            ),
            positive=block.where[fits[fit_idx].positive][indices],
            draw=block.draw[indices],
            margins=np.full(len(indices), bases[fit_idx]),
        )

    for fit_idx, (fit, fit_splits) in enumerate(zip(fits, splits)):
        train = bin_rows(fit_idx, block.where[fit.train])
        for lane in range(lanes):
            ages = _assign_ages_to_lane(lane, lanes, depth)
            validation = bin_rows(
                fit_idx, block.where[fit.validate] & (depth + 1 in ages)
            )
            yield Block(
                fit=fit_idx,
                slot_starts=fit_splits.starts,
                ages=ages,
                train=train,
                validation=validation,
            )


def _merge_blocks(level_size: int, pieces: Iterable[Block]) -> Iterator[Block]:
    """Merge one model's blocks into fewer, larger ones and compute their column `groups`."""

    def concat(parts: list[Block]) -> Block:
        fields = vars(parts[0])
        return Block(
            **{name: np.hstack([vars(part)[name] for part in parts]) for name in fields}
        )

    def merge_batch(batch: list[Block]) -> Block:
        train = concat([p.train for p in batch])
        validation = concat([p.validation for p in batch])
        groups = column_groups(train.binned, level_size)
        return Block(
            **vars(batch[0])
            | {"train": train, "validation": validation, "groups": groups}
        )

    # Buffer each full batch, so a small remainder can be merged in and needs no separate tables.
    full_batch, batch, num_values = [], [], 0
    for piece in pieces:
        batch.append(piece)
        num_values += piece.train.binned.size + piece.validation.binned.size
        if full_batch and 2 * num_values >= _PIECE_VALUES:
            yield merge_batch(full_batch)
            full_batch = []
        if num_values >= _PIECE_VALUES:
            full_batch, batch, num_values = batch, [], 0
    if full_batch or batch:
        yield merge_batch(full_batch + batch)


def _update_margins(
    steps: dict[int, _BoostingStep], settings: BoostingSettings, piece: Block
) -> Block:
    """Add the trees preceding the oldest wave to a block's margins."""
    if step := steps.get(piece.fit):
        for members in (piece.train, piece.validation):
            for _ in _apply_trees(
                step, slice(step.waves[-1].start), settings.depth, members, settings
            ):
                pass
    return piece


def _compute_block_stats(
    steps: dict[int, _BoostingStep], settings: BoostingSettings, piece: Block
) -> Iterator[tuple[Key, np.ndarray]]:
    """Yield one pass's partial aggregates for the waves in a block's lane, keyed by fit and age."""
    if not (step := steps.get(piece.fit)):
        return
    depth = settings.depth
    train = piece.train
    validation = piece.validation
    _update_margins(steps, settings, piece)
    histograms = Histograms(piece.groups, piece.slot_starts)
    for age in range(depth + 1, min(piece.ages) - 1, -1):
        wave, key = step.waves[age], (piece.fit, age)
        is_assigned = age in piece.ages and wave.start < wave.stop
        node_ids = _apply_trees(step, wave, min(age, depth), train, settings)
        if is_assigned and 0 == age < depth:
            # New trees have no values yet, so all of them start from the same margins.
            excluded = (
                _out_of_sample_indices(train, salt, settings.row_share)
                for salt in step.salts[wave]
            )
            yield key, histograms.at_roots(_packed_gradients(train), excluded)
        elif is_assigned and age < depth:
            grad_pairs = (
                _sampled_packed_gradients(train, salt, settings.row_share)
                for salt in step.salts[wave]
            )
            yield key, histograms.of(zip(grad_pairs, node_ids), 2**age)
        elif is_assigned and age == depth:
            initial_pairs = _compute_gradients(train)
            grad_pairs = (
                _apply_row_sample(initial_pairs.copy(), train, salt, settings.row_share)
                for salt in step.salts[wave]
            )
            yield key, _leaf_sums(grad_pairs, list(node_ids), depth)
        elif is_assigned and settings.patience:
            losses = [
                _quantize(log_losses(validation.margins, validation.positive)).sum()
                for _ in _apply_trees(step, wave, depth, validation, settings)
            ]
            yield key, np.array(losses)
        # Exhaust the generator: waves assigned to other lanes must still update the margins.
        for _ in node_ids:
            pass


def _apply_trees(
    step: _BoostingStep,
    trees: slice,
    levels: int,
    members: Block,
    settings: BoostingSettings,
) -> Iterator[np.ndarray]:
    """Add each tree's values to the margins in turn, yielding the node index of every row."""
    split_rules = step.columns[trees], step.bins[trees]
    nodes_by_tree = traverse_trees(
        members.binned, *split_rules, levels, settings.symmetric
    )
    for node_ids, values in zip(nodes_by_tree, step.values[trees].astype(float)):
        members.margins += values.take(node_ids, mode="wrap")
        yield node_ids


def _sampled_packed_gradients(
    members: Block, salt: np.uint64, row_share: float
) -> np.ndarray:
    """Return each row's `packed` gradient and Hessian, or 0 outside the tree's row sample."""
    return _apply_row_sample(_packed_gradients(members), members, salt, row_share)


def _packed_gradients(members: Block) -> np.ndarray:
    grad_pairs = np.empty(len(members.margins), np.int64)
    for chunk in chunk_slices(len(grad_pairs)):
        grad_pairs[chunk] = packed(
            *_derivatives(members.margins[chunk], members.positive[chunk])
        )
    return grad_pairs


def _compute_gradients(members: Block) -> np.ndarray:
    """Return gradients and Hessians as real and imaginary parts, so one addition sums both."""
    gradients, hessians = _derivatives(members.margins, members.positive)
    return gradients + 1j * hessians


def _derivatives(
    margins: np.ndarray, positive: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-loss gradients and Hessians, in units of `_GRADIENT_RESOLUTION`."""
    probs = sigmoid(margins)
    gradients = _quantize(probs - positive)
    probs *= 1 - probs
    return gradients, _quantize(probs)


def _apply_row_sample(
    grad_pairs: np.ndarray, members: Block, salt: np.uint64, row_share: float
) -> np.ndarray:
    """Zero the gradients and Hessians outside a tree's row sample, in place."""
    grad_pairs[_out_of_sample_indices(members, salt, row_share)] = 0
    return grad_pairs


def _out_of_sample_indices(
    members: Block, salt: np.uint64, row_share: float
) -> np.ndarray:
    """Return the indices of the rows outside a tree's row sample.

    Sampling uses a multiply-shift hash of the member's random draw and the tree's odd salt.
    """
    if row_share >= 1:
        return np.empty(0, np.intp)
    return np.flatnonzero(members.draw * salt >= math.ceil(row_share * 2**32) << 32)


def _quantize(values: np.ndarray) -> np.ndarray:
    """Convert each value to the nearest whole number of `_GRADIENT_RESOLUTION` units, in place."""
    values *= 1 / _GRADIENT_RESOLUTION
    return np.rint(values, out=values)


def _leaf_sums(
    grad_pairs: Iterable[np.ndarray], leaves_by_tree: list[np.ndarray], depth: int
) -> np.ndarray:
    """Return rows of per-leaf sums: for each tree, its gradients, its Hessians, and those
    Hessians broken down by each leaf of each earlier tree in the wave."""
    num_leaves = 2**depth
    trees_per_table = max(1, _OVERLAP_BITS // max(1, depth) - 1)
    rows = []
    joint_codes = []
    num_cells = num_leaves ** (trees_per_table + 1)
    for tree, (pairs, leaf_ids) in enumerate(zip(grad_pairs, leaves_by_tree)):
        hessians, leaf_ids = pairs.imag.copy(), leaf_ids.astype(
            np.min_scalar_type(num_cells)
        )
        rows += [
            np.bincount(leaf_ids, pairs.real, num_leaves),
            np.bincount(leaf_ids, hessians, num_leaves),
        ]
        if joint_codes:
            tables = np.array(
                [
                    np.bincount(codes + leaf_ids, hessians, num_cells)
                    for codes in joint_codes
                ]
            )
            overlaps = [
                tables.reshape(
                    len(joint_codes), -1, num_leaves, num_leaves**pos, num_leaves
                ).sum(axis=(1, 3))
                for pos in range(trees_per_table)
            ]
            rows.append(np.stack(overlaps, axis=1).ravel()[: tree * num_leaves**2])
        if tree % trees_per_table == 0:
            joint_codes.append(np.zeros_like(leaf_ids))
        joint_codes[-1] += leaf_ids * num_leaves ** (1 + tree % trees_per_table)
    return np.concatenate(rows, dtype=float).reshape(-1, num_leaves)


def _finalize_stats(
    splits: Sequence[Splits],
    usable: dict[int, list[np.ndarray]],
    settings: BoostingSettings,
    key: Key,
    total: np.ndarray,
) -> np.ndarray:
    (fit_idx, age), total = key, total * _GRADIENT_RESOLUTION
    if age < settings.depth:
        return _choose_splits(total, splits[fit_idx], usable[fit_idx][age], settings)
    return _sequential_leaf_values(total, settings) if age == settings.depth else total


def _sequential_leaf_values(rows: np.ndarray, settings: BoostingSettings) -> np.ndarray:
    """Compute each tree's leaf values from `_leaf_sums` and the values of the preceding trees."""
    values = np.empty(0)
    while len(rows):
        (gradients, hessians), overlaps, rows = np.split(rows, [2, 2 + len(values)])
        gradients = gradients + (values[:, None] * overlaps).sum(axis=0)
        values = np.append(values, _leaf_values(gradients + 1j * hessians, settings))
    return values.reshape(-1, 2**settings.depth)


def _leaf_values(sums: np.ndarray, settings: BoostingSettings) -> np.ndarray:
    return -settings.rate * sums.real / (sums.imag + settings.l2)


def _choose_splits(
    histograms: np.ndarray,
    splits: Splits,
    usable: np.ndarray,
    settings: BoostingSettings,
) -> np.ndarray:
    """Return the best split (`_SPLIT_DTYPE`) per node of one level, for each tree in a wave."""

    def score(sums: np.ndarray) -> np.ndarray:
        node_scores = sums.real**2 / (sums.imag + settings.l2)
        return (
            node_scores.sum(axis=0, keepdims=True)
            if settings.symmetric
            else node_scores
        )

    node_ids = np.arange(histograms.shape[1])
    split_ids = node_ids * (not settings.symmetric)
    remaining_signal = np.ones((split_ids[-1] + 1, len(splits.columns)))
    best_splits = np.empty(histograms.shape[:2], _SPLIT_DTYPE)
    for histogram, column_mask, node_splits in zip(histograms, usable, best_splits):
        parent_sums, child_sums = histogram[:, -1:], splits.sides(histogram)
        gains = (score(child_sums[0]) + score(child_sums[1]) - score(parent_sums)) / 2
        gains *= (column_mask * remaining_signal**2).take(splits.slot_columns, axis=1)
        if not settings.symmetric:
            gains *= (
                np.minimum(child_sums[0].imag, child_sums[1].imag)
                >= settings.min_leaf_weight
            )
        slot = gains.argmax(axis=1)[split_ids]
        gain = gains[split_ids, slot]
        column = splits.slot_columns[slot]
        is_split = gain > _MIN_GAIN
        remaining_signal[split_ids[is_split], column[is_split]] *= 1 - settings.rate

        child_values = _leaf_values(
            np.column_stack([side[node_ids, slot] for side in child_sums]), settings
        )
        node_splits["column"], node_splits["gain"] = column * is_split, gain * is_split
        node_splits["bin"] = np.where(is_split, slot - splits.starts[column], _NO_SPLIT)
        node_splits["moves"] = (
            child_values - _leaf_values(parent_sums, settings)
        ) * is_split[:, None]
        node_splits["share"] = (
            parent_sums.imag[:, 0] / (parent_sums.imag.sum() or 1) * is_split
        )
    return best_splits
