"""Train a model on a DataFrame."""

from __future__ import annotations

import hashlib
import logging
import math
import time
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradframe.arrow import dataframe_from_rows
from gradframe.kernels.layers import EMBED
from gradframe.models.network import Model
from gradframe.runtime import broadcast_limit
from gradframe.sources.folders import HadoopPath
from gradframe.sources.snapshots import SnapshotTable
from gradframe.training.exchange import STATE_SCHEMA, BroadcastExchange, JoinExchange
from gradframe.training.lanes import carries_state, assign_lanes
from gradframe.training.passes import (
    CARRIED_STATE_KEY,
    StatefulUpdatePass,
    LocalUpdatePass,
    TrainingPass,
    FullBatchPass,
)
from gradframe.training.schedule import Schedule
from gradframe.training.sharded_softmax import ShardedSoftmaxExchange
from gradframe.training.token_pieces import PieceExchange

LOG_SCHEMA = (
    "run_id bigint, epoch int, step bigint, total_steps bigint, n_examples double, loss double, "
    "elapsed_s double"
)
# Value of the ``layer`` column that marks the training history rows in a snapshot.
HISTORY = "_history"

logger = logging.getLogger(__name__)


class _Update(NamedTuple):
    total_loss: float
    n_examples: float
    elapsed_s: float = 0.0

    @property
    def loss(self) -> float | None:
        return self.total_loss / self.n_examples if self.n_examples else None


class Trainer:
    """Context manager for a training run that can be paused, inspected, checkpointed and resumed.

    ``examples`` must contain the network's input and target columns, and a unique ``key``.
    """

    def __init__(
        self, examples: DataFrame, key: Sequence[str], model: Model, schedule: Schedule
    ):
        self._spark = examples.sparkSession
        self._network = model.network
        self._schedule = schedule
        self._started = time.monotonic()
        self._history: list[_Update] = []
        if self._network.scores_every_token and schedule.max_norm:
            raise ValueError(
                "the gradient of a softmax over the vocabulary cannot be clipped"
            )
        self._key, self._lanes = key, assign_lanes(
            examples, key, self._network, schedule
        )
        self.per_epoch = self._lanes.epoch.updates
        self.total_updates = schedule.epochs_for(self.per_epoch) * self.per_epoch
        self._local_updates = LocalUpdatePass
        if carries_state(self._network, schedule):
            self._local_updates, n_streams = (
                StatefulUpdatePass,
                self._lanes.count * schedule.batch_size,
            )
            initial_state = StatefulUpdatePass.nothing_carried(
                n_streams, self._network.state_width
            )
            model = replace(
                model, weights={**model.weights, CARRIED_STATE_KEY: initial_state}
            )
        exchange_cls = self._exchange_for(model)
        dtype = (
            self._network.mini_batch_precision if schedule.batch_size else np.float64
        )
        self._exchange = exchange_cls(
            self._lanes, model, schedule.optimizer.slots, dtype
        )

    def _exchange_for(self, model: Model) -> type[BroadcastExchange]:
        in_memory = model.vectors is None
        if self._network.scores_every_token:
            return BroadcastExchange if in_memory else ShardedSoftmaxExchange
        if self._schedule.batch_size or not self._network.token_columns:
            return BroadcastExchange if in_memory else JoinExchange
        # Each full-batch update would broadcast all embeddings and collect all their gradients.
        max_bytes_per_update = broadcast_limit(self._spark) / max(self.total_updates, 1)
        can_broadcast = (
            in_memory and model.weights[EMBED].nbytes <= max_bytes_per_update
        )
        return BroadcastExchange if can_broadcast else PieceExchange

    def __enter__(self) -> Trainer:
        return self

    def __exit__(self, *_) -> None:
        self._exchange.close()

    @property
    def updates(self) -> int:
        """The number of completed updates."""
        return len(self._history)

    @property
    def model(self) -> Model:
        """The model as of the latest update."""
        model = self._exchange.model()
        model.weights.pop(CARRIED_STATE_KEY, None)
        return model

    def refresh(self, examples: DataFrame) -> None:
        """Replace the examples when their inputs depend on the model. Keys must stay the same."""
        self._exchange.close()
        self._lanes = assign_lanes(examples, self._key, self._network, self._schedule)
        self._exchange.open(self._lanes)

    def _tally(
        self, pass_cls: type[TrainingPass], n_updates: int, **options
    ) -> np.ndarray:
        """Run a pass for the next ``n_updates``; return total loss and example count per update."""
        if not self._lanes.n_examples:
            return np.zeros((n_updates, 2))
        steps = range(self.updates, self.updates + n_updates)
        training_pass = pass_cls(
            self._network, self._schedule, self._lanes.epoch, steps, **options
        )
        return self._exchange.run(training_pass)

    def advance(self, until: int | None = None) -> None:
        """Train up to a total of ``until`` updates, by default to the end of the schedule."""
        schedule = self._schedule
        until = self.total_updates if until is None else min(until, self.total_updates)
        while self.updates < until:
            if schedule.batch_size:
                n_updates = min(schedule.sync_every, until - self.updates)
                metrics = self._tally(
                    self._local_updates, n_updates, total_updates=self.total_updates
                )
            else:
                metrics = self._tally(FullBatchPass, 1)
            elapsed = time.monotonic() - self._started
            self._history += [_Update(*totals, elapsed) for totals in metrics.tolist()]
            progress = (
                self.updates,
                self.total_updates,
                elapsed,
                _Update(*metrics.sum(axis=0)).loss,
            )
            logger.info("update %d of %d after %.1f s: mean loss %s", *progress)

    def pauses(self, every: int) -> Iterator[int]:
        """Train to completion, yielding the update count at each multiple of ``every``, from 0."""
        first_step = math.ceil(self.updates / every) * every
        for step in range(first_step, self.total_updates + 1, every):
            self.advance(step)
            yield step
        self.advance()

    def mean_loss(self) -> float | None:
        """Return the current model's mean loss over all examples, or None if there are none."""
        [totals] = self._tally(FullBatchPass, 1, learns=False).tolist()
        return _Update(*totals).loss

    def log(self, run_id: int = 0) -> DataFrame:
        """Return one row per update, with the mean loss of its examples before that update."""
        rows = []
        for index, update in enumerate(self._history):
            step_fields = run_id, index // self.per_epoch, index + 1, self.total_updates
            rows.append(
                (*step_fields, update.n_examples, update.loss, update.elapsed_s)
            )
        return dataframe_from_rows(self._spark, rows, LOG_SCHEMA)

    def loss_by_update(self) -> DataFrame:
        """Return the exact ``loss`` after 0, 1, 2, ... ``updates`` of a full-batch schedule."""
        losses = [update.loss for update in self._history] + [self.mean_loss()]
        return dataframe_from_rows(
            self._spark, list(enumerate(losses)), "updates int, loss double"
        )

    def save(self, path: str) -> None:
        """Write weights, optimiser state and log as one snapshot, versioned by update count."""
        history = [
            (HISTORY, index, list(update)) for index, update in enumerate(self._history)
        ]
        state_df = self._exchange.snapshot().union(
            dataframe_from_rows(self._spark, history, STATE_SCHEMA)
        )
        SnapshotTable(self._spark, path, STATE_SCHEMA).write(state_df, self.updates)

    def resume(self, path: str) -> None:
        """Resume from the latest complete snapshot under ``path``, if one exists."""
        checkpoints = SnapshotTable(self._spark, path, STATE_SCHEMA)
        if checkpoints.latest_version() is None:
            return
        snapshot_df = checkpoints.read()
        self._exchange.restore(snapshot_df)
        history = (
            snapshot_df.filter(F.col("layer") == HISTORY)
            .select("row_no", "state")
            .collect()
        )
        self._history = [_Update(*update) for _, update in sorted(history)]
        self._started -= self._history[-1].elapsed_s if self._history else 0


class FitResult(NamedTuple):
    """A trained model and its training log."""

    model: Model
    log: DataFrame


class CheckpointConfig(NamedTuple):
    """Checkpoint directory and interval, in seconds, for long training runs."""

    path: str
    every_s: float


def _row_digest(df: DataFrame) -> str:
    """Return a digest of the rows that is independent of row order and partitioning."""
    return str(df.agg(F.sum(F.xxhash64("*").cast("decimal(38, 0)"))).first()[0])


def _fingerprint(
    examples: DataFrame, key: Sequence[str], model: Model, schedule: Schedule
) -> str:
    """Hash the examples, schedule, network type and initial weights to identify a run."""
    network = model.network
    training_df = examples.select(*key, *network.inputs, *network.targets)
    table_digests = [
        _row_digest(df) for df in (training_df, model.vectors) if df is not None
    ]
    digest = hashlib.sha256(
        repr((type(network).__name__, schedule, table_digests)).encode()
    )
    for name in sorted(model.weights):
        digest.update(name.encode() + model.weights[name].tobytes())
    return digest.hexdigest()


def fit_model(
    examples: DataFrame,
    key: Sequence[str],
    model: Model,
    schedule: Schedule,
    checkpoint: CheckpointConfig | None = None,
) -> FitResult:
    """Continue training ``model`` on all examples until ``schedule`` completes.

    With ``checkpoint``, an interrupted run resumes from its latest checkpoint and gives the same
    result as an uninterrupted run. Checkpoints for different examples, initial weights or schedules
    are neither read nor modified. A run that ends before its first checkpoint writes nothing.
    """
    get_run_dir = cache(
        lambda: f"{checkpoint.path}/{_fingerprint(examples, key, model, schedule)}"
    )
    with Trainer(examples, key, model, schedule) as trainer:
        if checkpoint:
            if HadoopPath(examples.sparkSession, checkpoint.path).exists():
                trainer.resume(get_run_dir())
            start_step, next_checkpoint_at = (
                trainer.updates,
                time.monotonic() + checkpoint.every_s,
            )
            # Pausing between syncs would add a parameter averaging step and change the result.
            for step in trainer.pauses(
                schedule.sync_every if schedule.batch_size else 1
            ):
                if step > start_step and time.monotonic() >= next_checkpoint_at:
                    trainer.save(get_run_dir())
                    next_checkpoint_at = time.monotonic() + checkpoint.every_s
        trainer.advance()
        return FitResult(trainer.model, trainer.log())


def loss_per_epoch(log_df: DataFrame) -> DataFrame:
    """Aggregate a training log into the example count, total loss and mean loss per epoch."""
    total_loss = F.sum(F.col("loss") * F.col("n_examples"))
    return log_df.groupBy("epoch").agg(
        F.sum("n_examples").alias("n_examples"),
        total_loss.alias("total_loss"),
        F.try_divide(total_loss, F.sum("n_examples")).alias("mean_loss"),
    )
