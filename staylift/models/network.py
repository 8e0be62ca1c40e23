"""A neural network with a shared two-layer trunk and one churn head per outreach arm.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010). There is one replica per
`replica_members` members, rounded up, regardless of the cohort, features or cluster. In each
epoch, every replica starts from the shared state and runs AdamW on its own shard. Spark then
averages the resulting states, weighted by member count. The same pass computes the previous
epoch's validation loss.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np

from staylift.models.blocks import Block, Key, compute_class_sizes, cache_member_blocks
from staylift.models.data import (
    FitSpec,
    TrainingData,
    split_into_chunks,
    log_losses,
    sigmoid,
)
from staylift.models.scaling import Scaling, fit_scalings
from staylift.settings import NetworkSettings

# Adam defaults: decay rates for the two moments, and an epsilon to avoid division by zero.
_BETA1, _BETA2, _EPSILON = 0.9, 0.999, 1e-8

# A network's replicas are spread across cores, but each task aggregates about this many or more.
_REPLICAS_PER_BUNDLE = 8

# Keys for the quantities aggregated in each pass.
_STATE, _STEPS, _VALIDATION_LOSS = range(3)


class TwoHeadNetwork(NamedTuple):
    """Predicts churn without and with outreach. `parameters` is a flat vector of all layers."""

    scaling: Scaling
    width: int
    parameters: np.ndarray

    @property
    def used_columns(self) -> set[int]:
        return set(self.scaling.columns.tolist())

    def predict(self, design: np.ndarray) -> np.ndarray:
        layers = _unpack_layers(
            self.parameters.astype(float), len(self.scaling.columns), self.width
        )
        margins = [
            _forward(layers, self.scaling.apply(chunk))[-1]
            for chunk in split_into_chunks(design)
        ]
        # Round off floating-point noise that depends on a row's position in the matrix product.
        return sigmoid(np.concatenate(margins)).astype(np.float32).astype(float)


def train_two_head(
    data: TrainingData, fits: Sequence[FitSpec], settings: NetworkSettings
) -> list[TwoHeadNetwork]:
    """Train one network per fit, keeping the checkpoint with the lowest validation loss."""
    with cache_member_blocks(data, fits, settings.replica_members) as blocks:
        class_sizes = compute_class_sizes(blocks, fits, need_both=False)
        scalings = fit_scalings(blocks, fits, len(data.space.numeric))
        pos_weights = [
            max(1, n_neg) / max(1, n_pos) if settings.balanced else 1.0
            for n_neg, n_pos in class_sizes
        ]
        states = {
            fit_idx: _initial_state(
                fit.seed, len(scalings[fit_idx].columns), settings.width
            )
            for fit_idx, fit in enumerate(fits)
        }
        best = [
            _BestCheckpoint(np.inf, 0, state.values[0]) for state in states.values()
        ]
        scale = partial(_scale_members, fits, scalings, pos_weights)
        average = partial(_average_replicas, [sizes.sum() for sizes in class_sizes])
        n_bundles = min(math.ceil(blocks.count / _REPLICAS_PER_BUNDLE), blocks.cores)

        def should_continue(fit_idx: int) -> bool:
            last_epoch = min(settings.epochs, best[fit_idx].epoch + settings.patience)
            return states[fit_idx].epoch < last_epoch

        with blocks.derive(scale, len(fits), min_bundles=n_bundles) as scaled_blocks:
            while states:
                # A network about to stop early is only validated, and resumes if it has improved.
                training = set(filter(should_continue, states))
                totals = scaled_blocks.total(
                    partial(_run_epoch, states, training, settings), average
                )
                next_states = {}
                for fit_idx, state in states.items():
                    loss = totals[fit_idx, _VALIDATION_LOSS][0]
                    if state.epoch > 0 and loss < best[fit_idx].loss:
                        best[fit_idx] = _BestCheckpoint(
                            loss, state.epoch, state.values[0]
                        )
                    if fit_idx in training:
                        steps = float(totals[fit_idx, _STEPS][0])
                        next_states[fit_idx] = _TrainingState(
                            totals[fit_idx, _STATE], steps, state.epoch + 1
                        )
                    elif should_continue(fit_idx):
                        next_states[fit_idx] = state
                states = next_states
    return [
        TwoHeadNetwork(s, settings.width, checkpoint.parameters)
        for s, checkpoint in zip(scalings, best)
    ]


def loss_gradient(
    parameters: np.ndarray,
    members: Block,
    settings: NetworkSettings,
    rng: np.random.Generator,
) -> np.ndarray:
    """Compute the gradient of the mean weighted log-loss, using each member's observed-arm head."""
    shape = (members.inputs.shape[1], settings.width)
    layers = _unpack_layers(parameters, *shape)
    *layer_inputs, margins = _forward(layers, members.inputs, settings.dropout, rng)
    observed_idx = np.arange(len(margins)), members.arm
    deltas = np.zeros_like(margins)
    deltas[observed_idx] = members.weight * (
        sigmoid(margins[observed_idx]) - members.churned
    )
    deltas /= len(deltas)

    gradient = np.empty_like(parameters)
    for layer_idx, (weight_grad, bias_grad) in reversed(
        list(enumerate(_unpack_layers(gradient, *shape)))
    ):
        np.matmul(layer_inputs[layer_idx].T, deltas, out=weight_grad)
        bias_grad[:] = deltas.sum(axis=0)
        if layer_idx > 0:
            deltas = (deltas / (1 - settings.dropout)) @ layers[layer_idx][0].T
            deltas *= layer_inputs[layer_idx] > 0
    return gradient


def summed_loss(parameters: np.ndarray, members: Block, width: int) -> float:
    """Return the total weighted log-loss over `members`, with dropout disabled."""
    margins = _forward(
        _unpack_layers(parameters, members.inputs.shape[1], width), members.inputs
    )[-1]
    observed_margins = margins[np.arange(len(margins)), members.arm].astype(float)
    return members.weight @ log_losses(observed_margins, members.churned)


class _TrainingState(NamedTuple):
    """`values` stacks the parameters and Adam's two moments; `steps` is the mean step count."""

    values: np.ndarray
    steps: float
    epoch: int = 0


class _BestCheckpoint(NamedTuple):
    loss: float
    epoch: int
    parameters: np.ndarray


def _layer_shapes(n_inputs: int, width: int) -> list[tuple[int, int]]:
    return [(n_inputs, width), (width, width), (width, 2)]


def _unpack_layers(
    parameters: np.ndarray, n_inputs: int, width: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each layer's weights and biases as views into the flat parameter vector."""
    layers, offset = [], 0
    for fan_in, fan_out in _layer_shapes(n_inputs, width):
        layer = parameters[offset : offset + (fan_in + 1) * fan_out].reshape(
            fan_in + 1, fan_out
        )
        layers.append((layer[:-1], layer[-1]))
        offset += layer.size
    return layers


def _forward(
    layers: list[tuple[np.ndarray, np.ndarray]],
    inputs: np.ndarray,
    dropout: float = 0.0,
    rng: np.random.Generator | None = None,
) -> list[np.ndarray]:
    """Run a forward pass and return each layer's input, followed by the two heads' log-odds."""
    activations = [inputs]
    for weights, biases in layers[:-1]:
        hidden = activations[-1] @ weights
        hidden += biases
        mask = hidden > 0
        if dropout:
            mask &= rng.random(hidden.shape, np.float32) >= dropout
            hidden /= 1 - dropout
        hidden *= mask
        activations.append(hidden)
    return [*activations, activations[-1] @ layers[-1][0] + layers[-1][1]]


def _initial_state(seed: int, n_inputs: int, width: int) -> _TrainingState:
    rng = np.random.default_rng(seed)
    parameters = np.concatenate(
        [
            rng.uniform(-1, 1, (fan_in + 1) * fan_out) / np.sqrt(max(1, fan_in))
            for fan_in, fan_out in _layer_shapes(n_inputs, width)
        ]
    )
    return _TrainingState(np.outer([1, 0, 0], parameters).astype(np.float32), 0.0)


def _average_replicas(
    members: Sequence[float], key: Key, total: np.ndarray
) -> np.ndarray:
    """Divide a weighted sum of states or steps by the fit's member count. Losses remain sums."""
    fit_idx, quantity = key
    if quantity == _VALIDATION_LOSS:
        return total
    mean = total.astype(float) / members[fit_idx]
    return mean.astype(np.float32) if quantity == _STATE else mean


def _scale_members(
    fits: Sequence[FitSpec],
    scalings: Sequence[Scaling],
    boosts: Sequence[float],
    block: Block,
) -> Iterator[Block]:
    """Yield each fit's scaled training and validation sets, weighting churners by `boosts`."""
    for fit_idx, fit in enumerate(fits):
        churned = block.where[fit.positive]
        train, validation = (
            Block(
                inputs=scalings[fit_idx].apply(block.design[mask]).astype(np.float32),
                arm=block.arm[mask],
                churned=churned[mask],
                weight=np.where(churned[mask], boosts[fit_idx], 1.0),
            )
            for mask in (block.where[fit.train], block.where[fit.validate])
        )
        yield Block(
            fit=fit_idx,
            seeds=[fit.seed, block.index],
            train=train,
            validation=validation,
        )


def _run_epoch(
    states: dict[int, _TrainingState],
    training: set[int],
    settings: NetworkSettings,
    piece: Block,
) -> Iterator[tuple[Key, np.ndarray]]:
    """Compute a shard's validation loss, then train for one epoch if its fit is in `training`."""
    if piece.fit not in states:
        return
    values, steps, epoch = states[piece.fit]
    loss = summed_loss(values[0], piece.validation, settings.width)
    yield (piece.fit, _VALIDATION_LOSS), np.array([loss])
    if piece.fit not in training:
        return

    values = values.copy()
    rng = np.random.default_rng([*piece.seeds, epoch + 1])
    indices = rng.permutation(len(piece.train.arm))
    for start in range(0, len(indices), settings.batch_size):
        batch_indices = indices[start : start + settings.batch_size]
        batch = Block(
            **{
                name: column[batch_indices]
                for name, column in vars(piece.train).items()
            }
        )
        steps += 1
        _adamw_step(
            values, loss_gradient(values[0], batch, settings, rng), steps, settings
        )
    yield (piece.fit, _STATE), values * len(indices)
    yield (piece.fit, _STEPS), np.array([steps * len(indices)])


def _adamw_step(
    values: np.ndarray, gradient: np.ndarray, step: float, settings: NetworkSettings
) -> None:
    """Clip the gradient norm and apply one AdamW update in place (Loshchilov and Hutter, 2019)."""
    parameters, first_moment, second_moment = values
    norm = float(np.linalg.norm(gradient))
    if norm > settings.max_gradient_norm:
        gradient *= settings.max_gradient_norm / norm
    first_moment += (1 - _BETA1) * (gradient - first_moment)
    second_moment += (1 - _BETA2) * (gradient * gradient - second_moment)
    denominator = np.sqrt(second_moment / (1 - _BETA2**step)) + _EPSILON
    parameters *= 1 - settings.rate * settings.weight_decay
    parameters -= settings.rate / (1 - _BETA1**step) * first_moment / denominator
