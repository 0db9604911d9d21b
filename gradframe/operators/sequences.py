"""Apply a recurrence to keyed sequences of any length, splitting long sequences across tasks.

A recurrence is sequential, but a single sequence may make up much of a table. The steps are
therefore range-partitioned evenly regardless of key, and the state at each partition boundary is
found by fixed-point iteration: each partition runs from a speculative entry state, passes its exit
state to the next, and is recomputed if its entry state was wrong. A recurrent network's dependence
on its initial state decays within a few hundred steps, so this usually converges in two passes.
Correctness does not rely on that: without such decay the partitions are processed sequentially,
which is slower but equally exact. Only one state per partition is collected to the driver.

Inputs have the columns ``seq_id``, ``step`` and ``x``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradframe import arrow
from gradframe.functions.arrays import array_literal
from gradframe.kernels.scan import (
    SPECULATIVE_PASSES,
    ScanProgress,
    Recurrence,
    states_close,
    scan_slab,
)
from gradframe.operators.numbering import (
    ROW_BITS,
    ROW_ID_COLUMN,
    partition_id,
    sort_into_partitions,
)
from gradframe.runtime import task_count

STATE_SCHEMA = "seq_id bigint, n_steps bigint, last_step bigint, state array<double>"

SLAB_BYTES = 4 << 20


@dataclass(frozen=True)
class _PartitionBoundary:
    """A sequence that continues into the next partition: its first row id here and last step."""

    next_part: int
    first_slot: int
    last_step: int

    @property
    def fills_part(self) -> bool:
        return self.first_slot % (1 << ROW_BITS) == 0


def _scan_partition(
    batches: Iterator[pa.RecordBatch],
    recurrence: Recurrence,
    cuts: Mapping[int, _PartitionBoundary],
    entries: Mapping[int, ScanProgress],
) -> Iterator[tuple[int, pa.RecordBatch, list[np.ndarray], ScanProgress]]:
    """Scan in bounded-size batches, yielding (partition id, batch, new columns, progress)."""
    arrow.enable_memory_reuse()
    coalesced_batches = arrow.coalesce_batches(batches, SLAB_BYTES)
    carry = None
    for i, (batch, next_batch) in enumerate(pairwise(chain(coalesced_batches, [None]))):
        pid = batch[ROW_ID_COLUMN][0].as_py() >> ROW_BITS
        if i == 0:
            carry = entries.get(pid)
        if next_batch is None:
            sequence_continues = pid in cuts
        else:
            sequence_continues = next_batch["seq_id"][0] == batch["seq_id"][-1]
        seq_ids = batch["seq_id"].to_numpy(zero_copy_only=False)
        is_last = np.append(seq_ids[1:] != seq_ids[:-1], not sequence_continues)
        start_offsets = np.append(0, np.flatnonzero(is_last[:-1]) + 1)
        is_late, states, progress = scan_slab(batch, start_offsets, recurrence, carry)
        yield pid, batch, [is_late, states, is_last], progress
        carry = progress if sequence_continues else None


def _find_partition_boundaries(parts: DataFrame) -> dict[int, _PartitionBoundary]:
    """Find the boundaries that split a sequence, in order, from one summary row per partition."""
    summaries = parts.groupBy(partition_id().alias("part")).agg(
        F.min("seq_id").alias("first_key"),
        F.max("seq_id").alias("last_key"),
        (
            -F.max(F.struct("seq_id", (-F.col(ROW_ID_COLUMN)).alias("slot")))["slot"]
        ).alias("first_slot"),
        F.max(F.struct("seq_id", "step"))["step"].alias("last_step"),
    )
    cuts, max_steps = {}, {}
    for row, next_row in pairwise(sorted(summaries.collect())):
        if row.last_key == next_row.first_key:
            max_steps[row.last_key] = max(
                row.last_step, max_steps.get(row.last_key, row.last_step)
            )
            cuts[row.part] = _PartitionBoundary(
                next_row.part, row.first_slot, max_steps[row.last_key]
            )
    return cuts


def _exit_states(
    parts: DataFrame,
    recurrence: Recurrence,
    cuts: Mapping[int, _PartitionBoundary],
    entries: Mapping[int, ScanProgress],
) -> dict[int, np.ndarray | None]:
    """Scan only the last sequence of each partition in ``cuts`` and return its exit state.

    None means the entry state is unchanged, because all of the sequence's rows there are late.
    """
    first_row_ids = [
        cuts[pid].first_slot if pid in cuts else None for pid in range(max(cuts) + 1)
    ]
    tails_df = parts.where(
        F.col(ROW_ID_COLUMN)
        >= F.get(array_literal(first_row_ids, "bigint"), partition_id())
    )
    tail_entries = {
        pid: entries[pid] for pid in cuts.keys() & entries if cuts[pid].fills_part
    }

    def compute_exit_state(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        exit_record, advanced = None, False
        for pid, _, (is_late, _, _), progress in _scan_partition(
            batches, recurrence, {}, tail_entries
        ):
            advanced = advanced or pid not in tail_entries or not is_late.all()
            exit_record = {
                "part": [pid],
                "moved": [advanced],
                "state": [progress.state],
            }
        if exit_record:
            yield pa.record_batch(exit_record)

    exit_rows = tails_df.mapInArrow(
        compute_exit_state, "part bigint, moved boolean, state array<double>"
    ).collect()
    return {
        pid: np.array(state) if advanced else None for pid, advanced, state in exit_rows
    }


def _resolve_entry_states(
    parts: DataFrame, recurrence: Recurrence, cuts: Mapping[int, _PartitionBoundary]
) -> dict[int, ScanProgress]:
    """Compute the converged progress of each split sequence on entry to its next partition."""
    entries = {
        boundary.next_part: ScanProgress(boundary.last_step, recurrence.start)
        for boundary in cuts.values()
    }
    exit_states, stale, n_passes = {}, set(cuts), 0
    while stale:
        # After the speculative passes, a partition is blocked until its predecessor is resolved.
        blocked = (
            {cuts[pid].next_part for pid in stale}
            if n_passes >= SPECULATIVE_PASSES
            else set()
        )
        ready = {pid: cuts[pid] for pid in stale - blocked}
        exit_states |= _exit_states(parts, recurrence, ready, entries)
        stale -= ready.keys()
        for pid, boundary in cuts.items():
            state = entries[pid].state if exit_states[pid] is None else exit_states[pid]
            next_pid = boundary.next_part
            depends_on_entry = (
                exit_states.get(next_pid) is not None and cuts[next_pid].fills_part
            )
            if depends_on_entry and not states_close(state, entries[next_pid].state):
                stale.add(next_pid)
            entries[next_pid] = ScanProgress(boundary.last_step, state)
        n_passes += 1
    return entries


def sort_sequences(
    steps: DataFrame, order: Sequence[str] = ("step",), stored: DataFrame | None = None
) -> DataFrame:
    """Partition and sort steps for :func:`scan_sequences`, resuming from ``stored`` if given.

    To avoid a join, each stored final state is unioned in as a row that sorts before its steps.
    """
    if stored is not None:
        state_rows = stored.selectExpr("seq_id", "last_step AS step", "state AS _state")
        steps = steps.unionByName(state_rows, allowMissingColumns=True)
        order = [F.isnull("_state"), *order]
    return sort_into_partitions(
        steps, ["seq_id", *order], task_count(steps.sparkSession)
    )


def scan_sequences(parts: DataFrame, recurrence: Recurrence) -> DataFrame:
    """Replace ``x`` with the ``state`` after each row, and add ``is_late`` and ``is_last``.

    A row is late if its sequence has already processed the same or a later step, either in this
    DataFrame or in the stored state. A late row has a null state and doesn't advance its sequence.
    """
    cuts = _find_partition_boundaries(parts)
    entries = _resolve_entry_states(parts, recurrence, cuts)
    passthrough_schema = parts.drop(ROW_ID_COLUMN, "x", "_state").schema
    added_schema = StructType.fromDDL(
        "is_late boolean, state array<double>, is_last boolean"
    )
    schema = StructType(passthrough_schema.fields + added_schema.fields)
    passthrough_cols = passthrough_schema.names
    arrow_schema = to_arrow_schema(schema)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, batch, new_cols, _ in _scan_partition(
            batches, recurrence, cuts, entries
        ):
            output = arrow.record_batch(
                [*(batch[name] for name in passthrough_cols), *new_cols], arrow_schema
            )
            yield (
                output.filter(batch["_state"].is_null())
                if "_state" in batch.schema.names
                else output
            )

    scanned_df = parts.mapInArrow(scan_batches, schema)
    return scanned_df.withColumn("state", F.when(~F.col("is_late"), F.col("state")))


def final_states(scanned_df: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Return the final state of each sequence that advanced, adding ``stored`` step counts."""
    by_sequence = scanned_df.where(~F.col("is_late")).groupBy("seq_id")
    progress = by_sequence.agg(
        F.count("*").alias("n_steps"),
        F.max("step").alias("last_step"),
        F.max_by("state", "step").alias("state"),
    )
    if stored is None:
        return progress
    prior_counts = stored.select("seq_id", F.col("n_steps").alias("_earlier"))
    n_steps = F.col("n_steps") + F.zeroifnull("_earlier")
    return (
        progress.join(prior_counts, "seq_id", "left")
        .withColumn("n_steps", n_steps)
        .drop("_earlier")
    )
