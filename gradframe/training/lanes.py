"""Randomly shard examples into lanes and serialise them once into blocks for repeated passes.

A lane is the shard that one task trains on between model averaging steps. It can be any length,
since a pass reads only the blocks that its updates use. The lane count grows with the dataset but
the task count does not: each task runs its lanes sequentially and emits a single sum for them all.

Windows that carry state over to the next window are not assigned randomly. They are split, in
order, into tracks with one window per update of an epoch. A lane holds adjacent tracks, and its
batch is the next window of each. A long sequence therefore spans many tracks, while short sequences
share a track.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradframe.arrow import enable_memory_reuse
from gradframe.functions.random import random_bits
from gradframe.models.network import Network
from gradframe.operators.numbering import number_rows
from gradframe.runtime import cached, pin, row_bytes, task_count
from gradframe.training.schedule import DEFAULT_LANES, Schedule

Blocks = dict[int, pa.RecordBatch]

POSITION_COLUMN = "_position"
BLOCK_EXAMPLES = 1024
# Schedules that need more bytes than this in one task between averaging steps are rejected.
LANE_BYTES = 1 << 30


@dataclass(frozen=True)
class Epoch:
    """The number of ``updates`` needed to visit every example once, and the number per block."""

    updates: int
    per_block: int

    def blocks(self, updates: range) -> Column:
        """Return a predicate on ``block`` matching the blocks used by these consecutive updates."""
        if len(updates) >= self.updates:
            return F.lit(True)
        first = updates[0] % self.updates
        last = updates[-1] % self.updates
        lower_filter = F.col("block") >= first // self.per_block
        upper_filter = F.col("block") <= last // self.per_block
        return (
            lower_filter & upper_filter
            if first <= last
            else lower_filter | upper_filter
        )

    def batches(
        self, blocks: Blocks, updates: range, seed: Sequence[int]
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        """Yield ``(update, batch)`` for each non-empty batch, reshuffling each block every epoch."""

        def get_epoch_and_block(update: int) -> tuple[int, int]:
            return update // self.updates, update % self.updates // self.per_block

        for (epoch, block_id), block_updates in groupby(updates, get_epoch_and_block):
            examples = blocks.get(block_id, ())
            permutation = np.random.default_rng([*seed, epoch, block_id]).permutation(
                len(examples)
            )
            n_batches = min(self.per_block, self.updates - block_id * self.per_block)
            for update in block_updates:
                if len(
                    indices := permutation[
                        update % self.updates % self.per_block :: n_batches
                    ]
                ):
                    yield update, examples.take(indices)


@dataclass(frozen=True)
class Lanes:
    """A materialised ``lane``, ``block``, ``examples`` table, with each lane in one partition."""

    table: DataFrame
    count: int
    tasks: int
    n_examples: int
    epoch: Epoch


def _pack_block(key: tuple[pa.Scalar, pa.Scalar], examples: pa.Table) -> pa.Table:
    sorted_examples = examples.sort_by("_ticket").drop_columns(
        ["lane", "block", "_ticket"]
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="lz4")
    with pa.ipc.new_stream(sink, sorted_examples.schema, options=options) as stream:
        stream.write_table(sorted_examples.combine_chunks())
    packed = [sink.getvalue().to_pybytes()]
    return pa.table(
        {"lane": pa.array(key[:1]), "block": pa.array(key[1:]), "examples": packed}
    )


def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Blocks]]:
    """Deserialise a task's blocks, yielding ``(lane, blocks)`` one lane at a time."""
    enable_memory_reuse()
    rows = (row for batch in batches for row in batch.to_pylist())
    for lane, lane_rows in groupby(rows, lambda row: row["lane"]):
        yield lane, {
            r["block"]: pa.ipc.open_stream(r["examples"]).read_next_batch()
            for r in lane_rows
        }


def carries_state(network: Network, schedule: Schedule) -> bool:
    """Return whether state carries across batches, which requires assigning examples to tracks."""
    return bool(network.state_width and schedule.batch_size)


def aggregation_task_count(spark: SparkSession) -> int:
    """Return the task count for passes where each task's output is model-sized for any input."""
    return min(
        task_count(spark), max(spark.sparkContext.defaultParallelism, DEFAULT_LANES)
    )


def assign_lanes(
    examples: DataFrame, key: Sequence[str], network: Network, schedule: Schedule
) -> Lanes:
    """Assign lanes by hashing the unique ``key``, avoiding skew from repeated labels or values.

    The assignment depends on the examples and the schedule, never on the cluster or its
    configuration, so the same seed trains the same model on any cluster.
    """
    key_hash = random_bits(schedule.seed, "lane", *key).alias("_ticket")
    columns = [*network.inputs, *network.targets]
    is_stateful = carries_state(network, schedule)
    if is_stateful:
        examples = number_rows(examples, key, POSITION_COLUMN)
        columns = [*columns, POSITION_COLUMN]
    with cached(examples.select(*columns, key_hash)) as df:
        n_examples, total_bytes = df.agg(
            F.count("*"), F.zeroifnull(F.sum(row_bytes(df)))
        ).first()
        if schedule.batch_size:
            n_lanes = schedule.lanes_for(n_examples)
            n_updates = max(1, math.ceil(n_examples / (n_lanes * schedule.batch_size)))
            epoch = Epoch(n_updates, math.ceil(BLOCK_EXAMPLES / schedule.batch_size))
        else:
            n_lanes = schedule.lanes or max(
                DEFAULT_LANES, math.ceil(n_examples / BLOCK_EXAMPLES)
            )
            epoch = Epoch(1, 1)
        if (
            total_bytes / n_lanes * min(schedule.sync_every / epoch.updates, 1)
            > LANE_BYTES
        ):
            raise ValueError(
                "a lane's examples don't fit a task; lower sync_every or add lanes"
            )
        n_tasks = min(n_lanes, aggregation_task_count(examples.sparkSession))
        lane, update = F.pmod("_ticket", n_lanes), F.pmod(
            F.xxhash64("_ticket"), epoch.updates
        )
        if is_stateful:
            n_tracks = max(1, math.ceil(n_examples / epoch.updates))
            lane = F.expr(
                f"({POSITION_COLUMN} div {epoch.updates}) * {n_lanes} div {n_tracks}"
            )
            update = F.col(POSITION_COLUMN) % epoch.updates
        assignments = {"lane": lane, "block": F.floor(update / epoch.per_block)}
        assigned = df.withColumns(
            {name: column.cast("int") for name, column in assignments.items()}
        )
        by_block = assigned.repartitionById(n_tasks, "lane").groupBy("lane", "block")
        table = by_block.applyInArrow(
            _pack_block, "lane int, block int, examples binary"
        )
        return Lanes(pin(table), n_lanes, n_tasks, n_examples, epoch)
