"""Exact softmax training for a vocabulary too large for a single task.

The vocabulary is sharded across a gang: the concurrently scheduled tasks of a barrier stage. Each
task keeps its shard in memory between lane averaging steps, with one working copy per lane. For
each mini-batch, tasks all-gather only their partial log-sum-exp and expected output weights, which
is a few values per example regardless of vocabulary size. The rest of the network is small and is
recomputed by every task, so one exchange per update serves all lanes.

The computation is equivalent to a lane holding the full vocabulary in memory. Nothing is written
before averaging, and if an executor is lost, Spark reruns the stage from the last averaged state.
"""

from __future__ import annotations

import base64
import math
import pickle
from collections.abc import Generator, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark import BarrierTaskContext, Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradframe import arrow
from gradframe.kernels.layers import EMBED, SparseGradient
from gradframe.kernels.losses import softmax
from gradframe.training.exchange import REPORT_SCHEMA, JoinExchange, report_rows
from gradframe.training.lanes import Blocks, unpack
from gradframe.training.passes import METRICS_KEY, TrainingPass, State, get_weights
from gradframe.training.summation import dense_rows
from gradframe.training.token_table import RowFormat

SHARD_COUNT_SETTING = "spark.gradframe.softmaxShards"
# All-gather traffic grows quadratically with gang size, so extra cores run additional gangs.
DEFAULT_SHARD_COUNT = 16
WORDS_PER_SHARD = 1 << 13
# Per-task memory budget, which limits how many lanes run concurrently.
WORKING_BYTES = 1 << 30

# Yields this shard's message, receives the messages of all shards, and returns a report per layer.
LaneRun = Generator[tuple, Sequence[tuple], dict[str, np.ndarray]]


def _run_lane(
    work: TrainingPass, state: State, ids: np.ndarray, lane: int, blocks: Blocks
) -> LaneRun:
    """Run one lane on the vocabulary shard containing the token ``ids``."""
    network = work.network
    dimensions = work.network.dimensions
    batches = list(work.batches(lane, blocks))
    metrics = np.zeros((len(work.updates), 2))
    if not batches:
        return {}
    input_ids = np.unique(
        np.concatenate([arrow.flatten_values(batch["context"]) for _, batch in batches])
    )
    _, shard_rows, input_rows = np.intersect1d(
        ids, input_ids, assume_unique=True, return_indices=True
    )
    gathered = yield input_rows, state[EMBED][shard_rows, :, :dimensions]
    positions, vectors = map(np.concatenate, zip(*gathered))
    inputs = work.begin(vectors[np.argsort(positions)])
    local_state = {name: work.begin(layer) for name, layer in state.items()}
    weights = get_weights(local_state)
    output_weights = weights[EMBED][:, dimensions:]

    for update, batch in batches:
        context = input_ids.searchsorted(arrow.flatten_values(batch["context"]))
        features = inputs[context, 0].reshape(len(batch), -1)
        target_ids = arrow.flatten_values(batch["target"])
        hidden, encoder_backward = network.encode(weights, features)
        grad_logits, local_lse = softmax(hidden @ output_weights.T)
        local_examples = np.flatnonzero(np.isin(target_ids, ids))
        target_rows = ids.searchsorted(target_ids[local_examples])
        gathered = (
            yield local_lse,
            grad_logits @ output_weights if work.learns else None,
            local_examples,
            output_weights[target_rows],
        )
        shard_lses, expected_weights, positions, target_weights = zip(*gathered)
        global_lse = np.logaddexp.reduce(shard_lses)
        target_weights = np.concatenate(target_weights)[
            np.argsort(np.concatenate(positions))
        ]
        loss = (global_lse - np.vecdot(hidden, target_weights)).sum(dtype=np.float64)
        metrics[update - work.updates.start] += loss, len(batch)
        if not work.learns:
            continue

        gradient = {EMBED: np.zeros_like(weights[EMBED])}
        grad_inputs = np.zeros_like(inputs[:, 0])
        grad_hidden = (
            np.einsum("sn,snu->nu", np.exp(shard_lses - global_lse), expected_weights)
            - target_weights
        )
        grad_features = encoder_backward(grad_hidden[:, :-1], gradient)
        np.add.at(grad_inputs, context, grad_features.reshape(-1, dimensions))
        grad_logits *= np.exp(local_lse - global_lse)[:, None]
        grad_logits[local_examples, target_rows] -= 1
        gradient[EMBED][shard_rows, :dimensions] = grad_inputs[input_rows]
        np.matmul(grad_logits.T, hidden, out=gradient[EMBED][:, dimensions:])
        work.step(inputs, grad_inputs, update, len(batch))
        while gradient:
            name, values = gradient.popitem()
            work.step(local_state[name], values, update, len(batch))
    updated_layers = list(local_state) if work.learns else []
    return {
        METRICS_KEY: metrics,
        **{
            name: work.report(local_state.pop(name), state[name])
            for name in updated_layers
        },
    }


def _all_gather(messages: list[tuple]) -> list[list[tuple]]:
    """Gather the messages from every task in the barrier stage, in shard order."""
    context = BarrierTaskContext.get()
    if len(context.getTaskInfos()) == 1:
        return [messages]
    gathered = context.allGather(base64.b64encode(pickle.dumps(messages)).decode())
    return [pickle.loads(base64.b64decode(payload)) for payload in gathered]


def _run_in_lockstep(runs: Sequence[LaneRun]) -> Iterator[dict[str, np.ndarray]]:
    """Advance the lanes in lockstep, sharing one all-gather per step, and yield their reports."""
    pending = [(run, None) for run in runs]
    while pending:
        messages = {}
        for run, reply in pending:
            try:
                messages[run] = run.send(reply)
            except StopIteration as exc:
                yield exc.value
        pending = (
            list(zip(messages, zip(*_all_gather(list(messages.values())))))
            if messages
            else []
        )


def _run_shard(
    batches: Iterable[pa.RecordBatch],
    work: TrainingPass,
    shared: Broadcast,
    form: RowFormat,
    gang: int,
    lanes_at_once: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Run the gang's lanes on one shard. Token rows must precede the example blocks in the input."""
    batches, ids, layer, examples = iter(batches), [], [], []
    for batch in batches:
        token_rows = batch.slice(0, batch["lane"].null_count)
        ids.append(arrow.flatten_values(token_rows["row_no"]).copy())
        layer.append(form.unpack(token_rows["state"]))
        if len(token_rows) < len(batch):
            examples = chain([batch.slice(len(token_rows))], batches)
            break
    ids, layer, totals = np.concatenate(ids), np.concatenate(layer), {}
    state = {**shared.value, EMBED: layer}
    for lanes in batched(unpack(examples), lanes_at_once):
        for report in _run_in_lockstep(
            [_run_lane(work, state, ids, *lane) for lane in lanes]
        ):
            totals |= {
                name: totals.get(name, 0) + values for name, values in report.items()
            }
    sums = {EMBED: SparseGradient(ids, totals.pop(EMBED))} if EMBED in totals else {}
    if BarrierTaskContext.get().partitionId() == 0:
        sums |= {name: dense_rows(values) for name, values in totals.items()}
    yield from report_rows(gang, sums, schema)


class ShardedSoftmaxExchange(JoinExchange):
    """Parameter exchange for a word prediction model whose token rows are stored in a table."""

    def _rows_for(self, work):
        return self.table.read()

    def _gang_size(self) -> int:
        spark = self.examples.sparkSession
        default_shards = min(DEFAULT_SHARD_COUNT, spark.sparkContext.defaultParallelism)
        max_shards = math.ceil(self.table.n_rows / WORDS_PER_SHARD)
        return min(
            int(spark.conf.get(SHARD_COUNT_SETTING, str(default_shards))), max_shards
        )

    def _lanes_at_once(self, work: TrainingPass, n_shards: int) -> int:
        form = self.table.form
        logits_per_word = work.schedule.batch_size or self.network.slice_values
        bytes_per_word = (max(form.slots, 2) * form.width + logits_per_word) * np.dtype(
            form.dtype
        ).itemsize
        if max_lanes := WORKING_BYTES // (
            bytes_per_word * math.ceil(self.table.n_rows / n_shards)
        ):
            return max_lanes
        raise ValueError(
            f"a shard of the vocabulary doesn't fit a task; raise {SHARD_COUNT_SETTING}"
        )

    def _reports(self, work, shared, tokens_df):
        n_shards = self._gang_size()
        n_cores = tokens_df.sparkSession.sparkContext.defaultParallelism
        n_gangs = max(1, min(self.lanes.count, n_cores // n_shards))
        sharded_df = tokens_df.withColumn(
            "shard", (F.col("row_no") % n_shards).cast("int")
        )
        all_shard_ids = F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
        shard_fn = partial(
            _run_shard,
            work=work,
            shared=shared,
            form=self.table.form,
            lanes_at_once=self._lanes_at_once(work, n_shards),
            schema=arrow.arrow_schema(REPORT_SCHEMA),
        )

        def build_gang_reports(gang: int) -> DataFrame:
            blocks_df = self._examples_for(work).filter(F.col("lane") % n_gangs == gang)
            combined_df = sharded_df.unionByName(
                blocks_df.withColumn("shard", all_shard_ids), True
            )
            partitioned_df = combined_df.repartitionById(n_shards, "shard")
            sorted_df = partitioned_df.sortWithinPartitions("lane", "block", "row_no")
            reports_df = sorted_df.mapInArrow(
                partial(shard_fn, gang=gang), REPORT_SCHEMA, barrier=True
            )
            return reports_df.repartition(self.table.partitions, "row_no")

        return reduce(
            lambda acc, df: acc.union(df), map(build_gang_reports, range(n_gangs))
        )
