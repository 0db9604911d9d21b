"""Sparsely updated weights and optimiser state for a vocabulary too large for a single process.

Rows are hash-partitioned once and stay on their executors. Lookups and updates are co-partitioned
with them, and changed rows are checkpointed incrementally alongside the base table. An update
therefore never shuffles or rewrites rows that training has not touched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradframe import arrow
from gradframe.kernels.layers import SparseGradient
from gradframe.operators.increments import find_compaction_start, get_latest_records
from gradframe.runtime import CheckpointManager, task_count
from gradframe.training.summation import add

ROW_SCHEMA = "row_no bigint, state binary"
SLAB_BYTES = 16 << 20

# Callback that updates rows in place from their summed reports.
Update = Callable[[np.ndarray, np.ndarray], None]


class RowFormat(NamedTuple):
    """Binary layout of a token's state: its weights followed by each optimiser moment."""

    slots: int
    width: int
    dtype: type

    @property
    def size(self) -> int:
        """Size of one serialised state in bytes."""
        return self.slots * self.width * np.dtype(self.dtype).itemsize

    def unpack(self, states: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Decode binary states into an array of shape ``(rows, slots, width)``."""
        return (
            arrow.flatten_values(states)
            .view(self.dtype)
            .reshape(-1, self.slots, self.width)
        )


def _group_by_source(reports: pa.RecordBatch, dtype: type) -> Iterator[SparseGradient]:
    if len(reports):
        ids = arrow.flatten_values(reports["row_no"])
        sources = arrow.flatten_values(reports["source"])
        values = (
            arrow.flatten_values(reports["data"]).view(dtype).reshape(len(reports), -1)
        )
        order = np.argsort(sources, kind="stable")
        for indices in np.split(order, np.flatnonzero(np.diff(sources[order])) + 1):
            yield SparseGradient(ids[indices], values[indices])


def _apply_reports(
    batches: Iterable[pa.RecordBatch], form: RowFormat, update: Update
) -> Iterator[pa.RecordBatch]:
    """Update each token from a streaming sum of its reports, which must precede its state row."""
    pending = []
    for batch in arrow.coalesce_batches(batches, SLAB_BYTES):
        pending += _group_by_source(
            batch.filter(batch["source"].is_valid()), form.dtype
        )
        if not pending:
            continue
        state_rows, (ids, sums) = batch.filter(batch["source"].is_null()), add(pending)
        has_state = np.isin(ids, arrow.flatten_values(state_rows["row_no"]))
        pending = [SparseGradient(ids[~has_state], sums[~has_state])]
        if has_state.any():
            layer = form.unpack(state_rows["data"])[
                np.isin(arrow.flatten_values(state_rows["row_no"]), ids)
            ]
            update(layer, sums[has_state])
            if not np.isfinite(layer).all():
                raise FloatingPointError("token vectors diverged; lower the rate")
            yield pa.record_batch(
                {"row_no": ids[has_state], "state": arrow.to_binary_array(layer)}
            )


class TokenTable:
    """Distributed token state built from ``row_no`` and a ``state`` array; missing moments are zero."""

    def __init__(self, rows: DataFrame, form: RowFormat):
        def pack(batch: pa.RecordBatch) -> list[pa.Array]:
            return [arrow.to_binary_array(arrow.matrix(batch["state"], form.dtype))]

        self.form = form
        self.partitions = task_count(rows.sparkSession)
        self._pinned = CheckpointManager()
        self._first = self.colocate(
            arrow.add_columns(rows, pack, "state binary", ["state"])
        )
        self.n_rows = self._first.persist().count()
        self._changes: list[DataFrame] = []
        self._sizes: list[int] = []

    def close(self) -> None:
        """Unpersist the cached rows; the table remains readable from its checkpoints."""
        self._first.unpersist()

    def colocate(self, df: DataFrame) -> DataFrame:
        """Co-partition ``df`` with this table by ``row_no`` and checkpoint it until :meth:`tidy`."""
        return self._pinned.pin(df.repartition(self.partitions, "row_no"))

    def tidy(self) -> None:
        """Free the disk space used by checkpoints that are not part of the current table."""
        self._pinned.keep_only(self._first, *self._changes)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest ``state`` of all rows, or of those in ``keys_df`` along with its other columns."""
        if keys_df is not None:
            keys_df = keys_df.repartition(self.partitions, "row_no").hint(
                "shuffle_hash"
            )
        latest_df = get_latest_records(
            [self._first, *self._changes], ["row_no"], keys_df
        )
        return latest_df.withColumn(
            "state", F.expr(f"rpad(state, {self.form.size}, x'00')")
        )

    def numbers(self, slots: int) -> DataFrame:
        """Return each token's ``row_no`` and its first ``slots`` slots as a flat ``state`` array."""
        form = self.form

        def unpack(batch: pa.RecordBatch) -> list[np.ndarray]:
            return [
                arrow.flatten_values(batch["state"])
                .view(form.dtype)
                .reshape(len(batch), -1)
            ]

        self._pinned.hand_out()
        state_prefix = F.substring("state", 1, form._replace(slots=slots).size)
        tokens_df = self.read().withColumn("state", state_prefix)
        return arrow.add_columns(tokens_df, unpack, "state array<double>", ["state"])

    def update(
        self, current_df: DataFrame, reports_df: DataFrame, update: Update
    ) -> None:
        """Update the rows of ``current_df`` for which any ``source`` has ``data`` in ``reports_df``."""
        state_df = current_df.selectExpr(
            "row_no", "bigint(NULL) AS source", "state AS data"
        )
        combined_df = (
            reports_df.select(state_df.columns)
            .union(state_df)
            .repartition(self.partitions, "row_no")
        )
        sorted_df = combined_df.sortWithinPartitions(
            "row_no", F.asc_nulls_last("source")
        )
        apply_fn = partial(_apply_reports, form=self.form, update=update)
        self._append(sorted_df.mapInArrow(apply_fn, ROW_SCHEMA))
        self.tidy()
        if (compaction_start := find_compaction_start(self._sizes)) < len(
            self._sizes
        ) - 1:
            compacted_df = get_latest_records(
                self._changes[compaction_start:], ["row_no"]
            )
            del self._changes[compaction_start:], self._sizes[compaction_start:]
            self._append(compacted_df)

    def _append(self, rows: DataFrame) -> None:
        rows = self.colocate(rows)
        if (row_count := rows.count()) == self.n_rows:
            self.close()
            self._first, self._changes, self._sizes = rows, [], []
        else:
            self._changes.append(rows)
            self._sizes.append(row_count)
