"""Per-lane computation for one training pass, and model updates from the aggregated results.

A lane is a logical data-parallel worker. Layer state has shape ``(rows, slots, ...)``: slot 0 holds
the weights and the remaining slots hold the optimiser's moments. Results are additive and applied
row by row, so a layer can be stored either in a single array or in a table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gradframe import arrow
from gradframe.kernels.layers import Gradient, SparseGradient, Weights
from gradframe.models.network import Evaluation, Network
from gradframe.training.lanes import POSITION_COLUMN, Blocks, Epoch
from gradframe.training.schedule import Schedule
from gradframe.training.summation import Sums, dense_rows

State = dict[str, np.ndarray]

# Key in the sums for the loss and total example weight of each update in the pass.
METRICS_KEY = "_tally"
# Layer key for hidden states carried between windows. Each row ends in a flag set to 1 once written.
CARRIED_STATE_KEY = "_carried"
# Layers with rows at least this wide get dense updates, which are faster with contiguous slots.
WIDE_ROW_THRESHOLD = 64


def get_weights(state: State) -> Weights:
    """Return a view of each layer's weights."""
    return {name: layer[:, 0] for name, layer in state.items()}


def _to_row_gradients(gradient: Gradient) -> dict[str, SparseGradient]:
    return {
        name: (
            grad
            if isinstance(grad, SparseGradient)
            else SparseGradient(slice(None), grad)
        )
        for name, grad in gradient.items()
    }


def _norm(values: np.ndarray) -> float:
    """Compute the Euclidean norm, scaling first to avoid overflow when squaring."""
    max_abs = np.abs(values).max(initial=np.finfo(values.dtype).tiny)
    return float(max_abs) * float(np.linalg.norm(values / max_abs))


@dataclass(frozen=True)
class TrainingPass:
    """Base class for a pass in which a lane copies each layer, updates it per batch and reports results."""

    network: Network
    schedule: Schedule
    epoch: Epoch
    updates: range

    learns = True

    def batches(
        self, lane: int, blocks: Blocks
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        """Yield the lane's ``(update, batch)`` pairs in processing order."""
        raise NotImplementedError

    def begin(self, layer: np.ndarray) -> np.ndarray:
        """Create a working copy of the given layer rows, with the weights in slot 0."""
        raise NotImplementedError

    def step(
        self, local_layer: np.ndarray, gradient: np.ndarray, update: int, weight: float
    ) -> None:
        """Apply or accumulate, in place, a gradient summed over examples of total ``weight``."""
        raise NotImplementedError

    def report(self, local_layer: np.ndarray, layer: np.ndarray) -> np.ndarray:
        """Return the per-row values to sum across lanes."""
        raise NotImplementedError

    def apply(self, layer: np.ndarray, sums: np.ndarray, tally: np.ndarray) -> None:
        """Update the given layer rows in place from their summed reports."""
        raise NotImplementedError

    def evaluate(
        self,
        weights: Weights,
        updated_masks: dict[str, np.ndarray],
        batch: pa.RecordBatch,
        rng: np.random.Generator,
    ) -> Evaluation:
        """Compute the batch loss, flagging rows modified by the evaluation in ``updated_masks``."""
        return self.network.evaluate(weights, batch, rng)

    def run(self, state: State, lane: int, blocks: Blocks) -> Sums:
        """Run one lane and return its metrics, plus reports for only the rows it updated."""
        rng = np.random.default_rng([self.schedule.seed, lane, self.updates.start, 1])
        local_state = {name: self.begin(layer) for name, layer in state.items()}
        updated_masks = {
            name: np.zeros(len(layer), bool) for name, layer in state.items()
        }
        weights = get_weights(local_state)
        metrics = np.zeros((len(self.updates), 2))
        for update, batch in self.batches(lane, blocks):
            loss, weight, gradient_fn = self.evaluate(
                weights, updated_masks, batch, rng
            )
            metrics[update - self.updates.start] += loss, weight
            if not (weight and self.learns):
                continue
            gradients = _to_row_gradients(gradient_fn())
            if self.schedule.max_norm:
                norm = math.hypot(*(_norm(grad.values) for grad in gradients.values()))
                weight = max(weight, norm / self.schedule.max_norm)
            for name, (index, values) in gradients.items():
                rows = local_state[name][index]
                self.step(rows, values, update, weight)
                local_state[name][index], updated_masks[name][index] = rows, True
            if self.schedule.batch_size:
                self.network.constrain(weights)
        sums = {METRICS_KEY: dense_rows(metrics)}
        for name, mask in updated_masks.items():
            if len(index := np.flatnonzero(mask)):
                sums[name] = SparseGradient(
                    index, self.report(local_state[name][index], state[name][index])
                )
        return sums


@dataclass(frozen=True)
class FullBatchPass(TrainingPass):
    """Make one update from the exact gradient of the mean loss, or only evaluate the loss."""

    learns: bool = True

    def batches(self, lane, blocks):
        for examples in blocks.values():
            for batch in arrow.split_batch(examples, self.network.slice_values):
                yield self.updates.start, batch

    def begin(self, layer):
        return np.stack([layer[:, 0], np.zeros_like(layer[:, 0])], axis=1)

    def step(self, local_layer, gradient, update, weight):
        local_layer[:, 1] += gradient

    def report(self, local_layer, layer):
        return local_layer[:, 1].reshape(len(local_layer), -1)

    def apply(self, layer, sums, tally):
        gradient = sums.reshape(layer[:, 0].shape) / tally[0, 1]
        self.schedule.optimizer.step(layer, gradient, self.updates.stop)


@dataclass(frozen=True)
class LocalUpdatePass(TrainingPass):
    """Run the mini-batch ``updates`` independently in each lane, then average the deltas.

    Each row is averaged only over the lanes that updated it. Otherwise, embeddings of rare words
    would train more slowly as the number of lanes grows.
    """

    total_updates: int

    def batches(self, lane, blocks):
        return self.epoch.batches(blocks, self.updates, [self.schedule.seed, lane])

    def begin(self, layer):
        if layer[:1, 0].size < WIDE_ROW_THRESHOLD:
            return layer.copy()
        return layer.swapaxes(0, 1).copy().swapaxes(0, 1)

    def step(self, local_layer, gradient, update, weight):
        optimizer = self.schedule.optimizer_at(update, self.total_updates)
        optimizer.step(local_layer, gradient * (1 / weight), update + 1)

    def report(self, local_layer, layer):
        deltas = (local_layer - layer).reshape(len(layer), -1)
        return np.hstack([deltas, np.ones_like(deltas[:, :1])])

    def apply(self, layer, sums, tally):
        layer += (sums[:, :-1] / sums[:, -1:]).reshape(layer.shape)


@dataclass(frozen=True)
class StatefulUpdatePass(LocalUpdatePass):
    """Local updates over tracks of consecutive windows (stateful truncated backpropagation through time).

    Each track has two rows in the ``CARRIED_STATE_KEY`` layer: the preceding track's final state
    from the previous epoch, and the state after its own latest window. Only one lane writes each
    row, so averaging preserves its value.
    """

    @staticmethod
    def nothing_carried(n_tracks: int, width: int) -> np.ndarray:
        """Return the initial, all-zero ``CARRIED_STATE_KEY`` layer."""
        return np.zeros((2 * n_tracks + 1, width + 1))

    def batches(self, lane, blocks):
        for update in self.updates:
            offset = update % self.epoch.updates
            if (examples := blocks.get(offset // self.epoch.per_block)) is not None:
                if (
                    mask := arrow.flatten_values(examples[POSITION_COLUMN])
                    % self.epoch.updates
                    == offset
                ).any():
                    yield update, examples.filter(mask)

    def evaluate(self, weights, updated_masks, batch, rng):
        track, offset = np.divmod(
            arrow.flatten_values(batch[POSITION_COLUMN]), self.epoch.updates
        )
        carried_states = weights[CARRIED_STATE_KEY][2 * track + (offset > 0)]
        use_carried = arrow.flatten_values(batch["continues"]) & (
            carried_states[:, -1] > 0
        )
        default_states = arrow.matrix(batch["start"], carried_states.dtype)
        initial_states = np.where(
            use_carried[:, None], carried_states[:, :-1], default_states
        )
        batch = batch.drop_columns("start").append_column(
            "start", arrow.to_arrow(initial_states)
        )
        evaluation, final_states = self.network.advance(weights, batch, rng)
        rows = 2 * track + 1 + (offset == self.epoch.updates - 1)
        weights[CARRIED_STATE_KEY][rows] = np.column_stack(
            [final_states, np.ones(len(rows))]
        )
        updated_masks[CARRIED_STATE_KEY][rows] = True
        return evaluation
