"""Run a recurrence over one record batch of sorted steps, skipping late-arriving steps."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa

from gradframe import arrow

# States within this tolerance differ only by floating-point noise.
STATE_TOLERANCE = 1e-13
SPECULATIVE_PASSES = 4
SEGMENT_STEPS = 256


class Recurrence(Protocol):
    """A state machine over numeric steps."""

    start: np.ndarray

    def unroll(
        self, x: np.ndarray, lengths: np.ndarray, start: np.ndarray
    ) -> np.ndarray:
        """Return the state after each row of ``x``, which concatenates sequences of ``lengths``."""


@dataclass(frozen=True)
class ScanProgress:
    """A sequence's highest processed step and the state after that step."""

    last_step: int
    state: np.ndarray


def states_close(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return whether two states, or each pair of rows, are equal within ``STATE_TOLERANCE``."""
    return np.isclose(left, right, rtol=0, atol=STATE_TOLERANCE, equal_nan=True).all(
        axis=-1
    )


def _unroll_in_segments(
    recurrence: Recurrence, x: np.ndarray, lengths: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Vectorize ``recurrence.unroll`` over segments of long sequences by fixed-point iteration."""
    position = np.arange(len(x)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    offsets = np.flatnonzero(position % SEGMENT_STEPS == 0)
    segment_lengths = np.diff(offsets, append=len(x))
    initial_states = np.repeat(start, -(-lengths // SEGMENT_STEPS), axis=0)
    states = np.empty((len(x), start.shape[1]))
    stale = np.ones(len(offsets), bool)
    for _ in range(SPECULATIVE_PASSES):
        rows = np.repeat(stale, segment_lengths)
        states[rows] = recurrence.unroll(
            x[rows], segment_lengths[stale], initial_states[stale]
        )
        boundary_states = states[offsets - 1]
        stale = (position[offsets] > 0) & ~states_close(boundary_states, initial_states)
        if not stale.any():
            return states
        initial_states[stale] = boundary_states[stale]
    return recurrence.unroll(x, lengths, start)


def scan_slab(
    batch: pa.RecordBatch,
    offsets: np.ndarray,
    recurrence: Recurrence,
    progress: ScanProgress | None,
) -> tuple[np.ndarray, np.ndarray, ScanProgress]:
    """Return each row's late flag and state, and the progress of the batch's last sequence.

    ``offsets`` holds the first row index of each sequence. The first sequence resumes from
    ``progress``, if given. Any sequence may begin with a checkpoint row, which holds an already
    processed step and the ``_state`` after it.
    """
    seq_idx = np.repeat(np.arange(len(offsets)), np.diff(offsets, append=len(batch)))
    start = np.tile(recurrence.start, (len(offsets), 1))
    watermark = np.ma.masked_all(len(offsets), np.int64)
    if "_state" in batch.schema.names:
        has_state = batch["_state"].is_valid().to_numpy(zero_copy_only=False)[offsets]
        if has_state.any():
            stored = batch.take(offsets[has_state])
            start[has_state] = arrow.matrix(stored["_state"])
            watermark[has_state] = arrow.flatten_values(stored["step"])
    if progress is not None:
        start[0] = progress.state
        watermark[0] = max([progress.last_step, *watermark[:1].compressed()])

    step = arrow.flatten_values(batch["step"])
    running_max = pd.Series(step).groupby(seq_idx).cummax().to_numpy()
    is_late = step <= np.roll(running_max, 1)
    is_late[offsets] = False
    is_late |= (watermark[seq_idx] >= step).filled(False)

    states = start[seq_idx]
    if not is_late.all():
        lengths = np.bincount(seq_idx[~is_late], minlength=len(offsets))
        x = arrow.matrix(batch["x"].filter(~is_late))
        states[~is_late] = _unroll_in_segments(recurrence, x, lengths, start)
    last_state_idx = np.flatnonzero(~is_late).max(initial=offsets[-1])
    return (
        is_late,
        states,
        ScanProgress(
            max([running_max[-1], *watermark[-1:].compressed()]), states[last_state_idx]
        ),
    )
