"""Training configuration: optimiser, batch size and run length."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

DEFAULT_LANES = 8
MIN_BATCHES_PER_LANE = 2
# Target ratio of updates per epoch to the number of lanes, for large tables.
UPDATES_PER_LANE = 16


@dataclass(frozen=True)
class GradientDescent:
    """Plain gradient descent with learning rate ``rate``."""

    rate: float

    slots = 1

    def step(self, state: np.ndarray, gradient: np.ndarray, step_number: int) -> None:
        """Apply update ``step_number`` (1-based) in place; ``state[:, 0]`` holds the weights."""
        state[:, 0] -= self.rate * gradient


@dataclass(frozen=True)
class Adam:
    """Adam with bias-corrected moments (Kingma and Ba 2015)."""

    rate: float = 0.001
    betas: tuple[float, float] = (0.9, 0.999)
    epsilon: float = 1e-8

    slots = 3

    def step(self, state: np.ndarray, gradient: np.ndarray, step_number: int) -> None:
        """Apply update ``step_number`` (1-based) in place; each row holds weights and two moments."""
        weights = state[:, 0]
        exp_avg = state[:, 1]
        exp_avg_sq = state[:, 2]
        beta1, beta2 = self.betas
        scratch = np.subtract(gradient, exp_avg, dtype=state.dtype)
        exp_avg += np.multiply(scratch, 1 - beta1, out=scratch)
        np.subtract(np.square(gradient, out=scratch), exp_avg_sq, out=scratch)
        exp_avg_sq += np.multiply(scratch, 1 - beta2, out=scratch)
        # Fold both bias corrections into scalars to avoid extra passes over the arrays.
        correction = math.sqrt(1 - beta2**step_number)
        np.sqrt(np.abs(exp_avg_sq, out=scratch), out=scratch)
        np.divide(
            exp_avg,
            np.add(scratch, self.epsilon * correction, out=scratch),
            out=scratch,
        )
        weights -= np.multiply(
            scratch, self.rate * correction / (1 - beta1**step_number), out=scratch
        )


@dataclass(frozen=True)
class Schedule:
    """Configuration for a training run.

    Without a ``batch_size``, every update uses the exact gradient of the whole table in double
    precision, and an epoch is one update. With one, the examples are partitioned across ``lanes``
    logical workers. Each makes its own mini-batch updates, and the lanes are averaged every
    ``sync_every`` updates (local SGD; Stich 2019). A single lane is equivalent to serial training.

    An epoch visits every example once. The run length is set either by ``epochs`` or by
    ``min_updates``, which is rounded up to whole epochs. ``max_norm`` clips each mini-batch
    gradient. With ``ramp``, the mini-batch learning rate warms up over the first tenth of the run
    and decays over the second half, so the lanes do not diverge at the start or drift apart before
    the final averaging. Explicit settings are either used or rejected, never overridden.
    """

    optimizer: GradientDescent | Adam
    epochs: int | None = None
    batch_size: int | None = None
    min_updates: int = 0
    sync_every: int = 50
    lanes: int | None = None
    max_norm: float | None = None
    ramp: bool = True
    seed: int = 0

    def __post_init__(self):
        if min(self.epochs or 0, self.min_updates, self.seed) < 0:
            raise ValueError("epochs, min_updates and seed must not be negative")
        if self.epochs is not None and self.min_updates:
            raise ValueError("give either epochs or min_updates")
        sizes = (self.batch_size, self.sync_every, self.lanes)
        if any(size is not None and size < 1 for size in sizes):
            raise ValueError("batch_size, sync_every and lanes must be positive")

    def epochs_for(self, updates_per_epoch: int) -> int:
        """Return the number of epochs to run."""
        if self.epochs is not None:
            return self.epochs
        return max(1, math.ceil(self.min_updates / updates_per_epoch))

    def lanes_for(self, n_examples: int) -> int:
        """Return the lane count. By default, lanes and updates per epoch scale equally with table size."""
        n_batches = n_examples // (self.batch_size or 1)
        target_lanes = max(DEFAULT_LANES, math.isqrt(n_batches // UPDATES_PER_LANE))
        return self.lanes or max(
            1, min(target_lanes, n_batches // MIN_BATCHES_PER_LANE)
        )

    def optimizer_at(self, update: int, total_updates: int) -> GradientDescent | Adam:
        """Return the optimiser with the learning rate for mini-batch ``update`` (0-based)."""
        scale = min(
            1, 10 * (update + 1) / total_updates, 2 * (1 - update / total_updates)
        )
        return replace(
            self.optimizer, rate=self.optimizer.rate * (scale if self.ramp else 1)
        )
