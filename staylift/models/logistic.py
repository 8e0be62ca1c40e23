"""L2-regularised logistic regression fitted with Newton's method.

The features are few and strongly collinear, so first-order solvers need hundreds of passes over the
data. Newton's method converges in about ten, and all models share those passes.

The Hessian grows quadratically with the number of inputs, so a block-diagonal approximation caps
the number of entries aggregated. A single block covers a model with on the order of a hundred
inputs. Curvature outside the blocks is estimated from earlier gradients, as in L-BFGS. The
approximation does not change the optimum.
"""

from __future__ import annotations

from collections import deque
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
from staylift.settings import LogisticSettings

# Number of past steps L-BFGS keeps to estimate curvature outside the Hessian's diagonal blocks.
_HISTORY_SIZE = 100


class LogisticModel(NamedTuple):
    """A logistic model. `weights` holds one coefficient per scaled input, then the intercept."""

    scaling: Scaling
    weights: np.ndarray

    @property
    def used_columns(self) -> set[int]:
        return set(self.scaling.columns.tolist())

    def predict(self, design: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, a row-wise sum gives bit-identical results for identical rows.
        margins = (self.scaling.apply(design) * self.weights[:-1]).sum(
            axis=1
        ) + self.weights[-1]
        return sigmoid(margins)[:, None]


def train_logistic(
    data: TrainingData, fits: Sequence[FitSpec], settings: LogisticSettings
) -> list[LogisticModel]:
    """Train one model per fit to convergence."""
    with cache_member_blocks(data, fits) as blocks:
        class_sizes = compute_class_sizes(blocks, fits)
        scalings = fit_scalings(blocks, fits, len(data.space.numeric))
        class_weights = [
            settings.loss_weight
            * (sizes.sum() / (2 * sizes) if settings.balanced else np.ones(2))
            for sizes in class_sizes
        ]
        solvers = [
            _NewtonSearch(len(scaling.columns), settings) for scaling in scalings
        ]
        for _ in range(settings.max_steps):
            trials = {
                fit_idx: (
                    fits[fit_idx],
                    LogisticModel(scalings[fit_idx], solver.trial),
                    weights,
                )
                for fit_idx, (solver, weights) in enumerate(zip(solvers, class_weights))
                if not solver.converged
            }
            if not trials:
                return [
                    LogisticModel(s, solver.trial)
                    for s, solver in zip(scalings, solvers)
                ]
            for (fit_idx,), totals in blocks.total(
                partial(_derivatives, trials, settings)
            ).items():
                solvers[fit_idx].advance(totals)
    raise RuntimeError(
        f"Logistic regression did not converge in {settings.max_steps} steps."
    )


def _squares(n_inputs: int, settings: LogisticSettings) -> list[slice]:
    """Return the slice of inputs covered by each diagonal block of the Hessian."""
    block_size = max(1, settings.hessian_values // n_inputs)
    return [
        slice(start, min(start + block_size, n_inputs))
        for start in range(0, n_inputs, block_size)
    ]


def _derivatives(
    trials: dict[int, tuple[FitSpec, LogisticModel, np.ndarray]],
    settings: LogisticSettings,
    block: Block,
) -> Iterator[tuple[Key, np.ndarray]]:
    """Yield each trial's weighted log-loss, gradient and Hessian blocks as one flat array."""
    for fit_idx, (fit, model, class_weights) in trials.items():
        labels = block.where[fit.positive]
        partial_sums = (
            _chunk_derivatives(
                model, class_weights, block.design[chunk], labels[chunk], settings
            )
            for chunk in split_into_chunks(np.flatnonzero(block.where[fit.train]))
        )
        yield (fit_idx,), sum(partial_sums)


def _chunk_derivatives(
    model: LogisticModel,
    class_weights: np.ndarray,
    design: np.ndarray,
    labels: np.ndarray,
    settings: LogisticSettings,
) -> np.ndarray:
    inputs = np.column_stack([model.scaling.apply(design), np.ones(len(labels))])
    sample_weights = np.where(labels, class_weights[1], class_weights[0])
    margins = inputs @ model.weights
    probabilities = sigmoid(margins)
    loss = sample_weights @ log_losses(margins, labels)
    gradient = (sample_weights * (probabilities - labels)) @ inputs
    inputs *= np.sqrt(sample_weights * probabilities * (1 - probabilities))[:, None]
    column_blocks = (
        inputs[:, block_slice] for block_slice in _squares(len(gradient), settings)
    )
    return np.concatenate(
        [[loss], gradient, *((x.T @ x).ravel() for x in column_blocks)]
    )


class _NewtonSearch:
    """Newton solver for one model. Backtracks by halving any step that increases the loss."""

    def __init__(self, coefficients: int, settings: LogisticSettings) -> None:
        self.trial = np.zeros(coefficients + 1)
        self.converged = False
        self._accepted = self.trial
        self._accepted_loss = np.inf
        self._penalty = np.append(np.ones(coefficients), 0.0)
        self._tolerance = settings.tolerance
        self._squares = _squares(coefficients + 1, settings)
        self._gradient = np.zeros(coefficients + 1)
        # L-BFGS history of (weight delta, gradient delta) pairs. Not needed with a full Hessian.
        self._moves = deque(maxlen=_HISTORY_SIZE if len(self._squares) > 1 else 0)

    def advance(self, totals: np.ndarray) -> None:
        """Update `trial`, given `_derivatives` at its current value summed over all members."""
        n_weights = len(self.trial)
        loss = totals[0] + self._penalty @ self.trial**2 / 2
        if loss > self._accepted_loss * (1 + 1e-12):
            self.trial = (self.trial + self._accepted) / 2
            return
        gradient = totals[1 : n_weights + 1] + self._penalty * self.trial
        weight_delta = self.trial - self._accepted
        grad_delta = gradient - self._gradient
        if weight_delta @ grad_delta > 0:
            self._moves.append((weight_delta, grad_delta))
        step = self._step(gradient, totals[n_weights + 1 :])
        self._accepted, self._accepted_loss, self._gradient = self.trial, loss, gradient
        self.trial = self.trial - step
        self.converged = np.abs(step).max() < self._tolerance

    def _step(self, gradient: np.ndarray, hessian_blocks: np.ndarray) -> np.ndarray:
        """Run the L-BFGS two-loop recursion, using the diagonal blocks as the initial Hessian."""
        step, alphas = gradient.copy(), []
        for weight_delta, grad_delta in reversed(self._moves):
            alphas.append(weight_delta @ step / (weight_delta @ grad_delta))
            step -= alphas[-1] * grad_delta
        for block_slice in self._squares:
            penalty = np.diag(self._penalty[block_slice])
            hessian, hessian_blocks = np.split(hessian_blocks, [penalty.size])
            step[block_slice] = np.linalg.solve(
                hessian.reshape(penalty.shape) + penalty, step[block_slice]
            )
        for weight_delta, grad_delta in self._moves:
            step += (
                alphas.pop() - grad_delta @ step / (weight_delta @ grad_delta)
            ) * weight_delta
        return step
