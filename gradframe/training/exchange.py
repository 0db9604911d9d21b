"""Distribute model state to the lanes by broadcast or join, and aggregate their results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradframe import arrow
from gradframe.kernels.layers import EMBED, SparseGradient
from gradframe.models.network import Model, Network, with_local_ids
from gradframe.operators.joins import group_round_robin
from gradframe.runtime import task_count
from gradframe.training.lanes import Blocks, Lanes, unpack
from gradframe.training.passes import METRICS_KEY, TrainingPass, State, get_weights
from gradframe.training.summation import PIECE_SCHEMA, Sums, to_pieces, total
from gradframe.training.token_table import RowFormat, TokenTable

STATE_SCHEMA = "layer string, row_no bigint, state array<double>"
# A row with a null name holds one source's partial sum for a single token.
REPORT_SCHEMA = f"{PIECE_SCHEMA}, row_no bigint"
REPORTS_PER_BATCH = 4096
METRICS_BYTES = 1 << 16


def token_ids(network: Network, blocks: Blocks) -> np.ndarray:
    """Return the distinct in-vocabulary token IDs in ``blocks``, in ascending order."""
    columns = (
        batch[name] for batch in blocks.values() for name in network.token_columns
    )
    ids = np.unique(
        np.concatenate([arrow.flatten_values(column) for column in columns])
    )
    return ids[ids >= 0].astype(np.int64)


def _run_on_rows(
    work: TrainingPass, state: State, ids: np.ndarray, lane: int, blocks: Blocks
) -> Sums:
    """Run a lane with a state whose embedding layer contains only the rows in ``ids``."""
    columns = work.network.token_columns
    sums = work.run(
        state,
        lane,
        {
            block_id: with_local_ids(batch, columns, ids)
            for block_id, batch in blocks.items()
        },
    )
    if EMBED in sums:
        sums[EMBED] = SparseGradient(ids[sums[EMBED].index], sums[EMBED].values)
    return sums


def _run_lane(
    work: TrainingPass,
    state: State,
    loaded_ids: np.ndarray | None,
    lane: int,
    blocks: Blocks,
) -> Sums:
    """Run a lane, copying only the embedding rows in ``loaded_ids`` that it can use."""
    if not work.network.token_columns or work.network.scores_every_token:
        return work.run(state, lane, blocks)
    ids = token_ids(work.network, blocks)
    lane_embeddings = state[EMBED][loaded_ids.searchsorted(ids)]
    return _run_on_rows(work, {**state, EMBED: lane_embeddings}, ids, lane, blocks)


def sum_lanes(
    work: TrainingPass,
    state: State,
    packed: Iterable[pa.RecordBatch],
    loaded_ids: np.ndarray | None = None,
) -> Sums:
    """Run the lanes and sum their results. ``state`` may hold only the ``loaded_ids`` embeddings."""
    row_ids = {
        name: np.arange(len(rows))
        for name, rows in {**state, METRICS_KEY: work.updates}.items()
    }
    if loaded_ids is not None:
        row_ids[EMBED] = loaded_ids
    sums, update_masks = {}, {}
    for lane, blocks in unpack(packed):
        for name, rows in _run_lane(
            work, state, row_ids.get(EMBED), lane, blocks
        ).items():
            if name not in sums:
                sums[name] = np.zeros(
                    (len(row_ids[name]), rows.values.shape[1]), rows.values.dtype
                )
                update_masks[name] = np.zeros(len(row_ids[name]), bool)
            positions = row_ids[name].searchsorted(rows.index)
            sums[name][positions] += rows.values
            update_masks[name][positions] = True
    return {
        name: SparseGradient(row_ids[name][mask], sums[name][mask])
        for name, mask in update_masks.items()
    }


class BroadcastExchange:
    """Exchange for models with only bounded-size weights: one broadcast and one sum per pass."""

    def __init__(self, lanes: Lanes, model: Model, slots: int, dtype: type):
        self.network = model.network
        self.slots = slots
        self.dtype = dtype
        self.open(lanes)
        self.state: State = {}
        for name, weights in model.weights.items():
            self.state[name] = np.zeros(
                (len(weights), slots, *weights.shape[1:]), dtype
            )
            self.state[name][:, 0] = weights

    def open(self, lanes: Lanes) -> None:
        """Cache ``lanes`` and use them for subsequent passes."""
        self.lanes, self.examples = lanes, lanes.table.persist()

    def _examples_for(self, work: TrainingPass) -> DataFrame:
        return self.examples.filter(work.epoch.blocks(work.updates))

    def close(self) -> None:
        """Unpersist the cached examples."""
        self.examples.unpersist()

    @contextmanager
    def _shared_state(self) -> Iterator[Broadcast]:
        broadcast_state = self.examples.sparkSession.sparkContext.broadcast(self.state)
        try:
            yield broadcast_state
        finally:
            broadcast_state.destroy()

    def _absorb(
        self, work: TrainingPass, partial_sums: DataFrame, n_sources: int
    ) -> np.ndarray:
        size_bytes = METRICS_BYTES + sum(layer.nbytes for layer in self.state.values())
        sums = total(partial_sums, n_sources, size_bytes)
        metrics = (
            sums.pop(METRICS_KEY).values if sums else np.zeros((len(work.updates), 2))
        )
        for name, (index, layer_sum) in sums.items():
            rows = self.state[name][index]
            work.apply(rows, layer_sum, metrics)
            if not np.isfinite(rows).all():
                raise FloatingPointError(
                    f"{name} diverged; lower the rate or set max_norm"
                )
            self.state[name][index] = rows
        if sums and not work.schedule.batch_size:
            self.network.constrain(get_weights(self.state))
        return metrics

    def run(self, work: TrainingPass) -> np.ndarray:
        """Run a pass and return its metrics. Failed tasks are retried from the broadcast state."""
        with self._shared_state() as broadcast_state:

            def sum_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                if sums := sum_lanes(work, broadcast_state.value, batches):
                    partition_id = TaskContext.get().partitionId()
                    yield pa.RecordBatch.from_pylist(to_pieces(partition_id, sums))

            partial_sums = self._examples_for(work).mapInArrow(
                sum_partition, PIECE_SCHEMA
            )
            return self._absorb(work, partial_sums, self.lanes.tasks)

    def model(self) -> Model:
        """Return the model with its current weights."""
        weights = get_weights(self.state)
        return Model(
            self.network, {name: weights[name].astype(np.float64) for name in weights}
        )

    def snapshot(self) -> DataFrame:
        """Return the weights and optimiser state at full precision as ``STATE_SCHEMA`` rows."""
        layer_names = [name for name, layer in self.state.items() for _ in layer]
        row_ids = [
            row_no for layer in self.state.values() for row_no in range(len(layer))
        ]
        states = [row.ravel() for layer in self.state.values() for row in layer]
        # With optimiser moments, a model near the broadcast limit is too large to send to one task.
        return arrow.dataframe_from_columns(
            self.examples.sparkSession, [layer_names, row_ids, states], STATE_SCHEMA
        )

    def restore(self, snapshot: DataFrame) -> None:
        """Restore the state from a :meth:`snapshot` of the same model."""
        saved_state = (
            snapshot.filter(F.col("layer").isin(*self.state))
            .toArrow()
            .sort_by("row_no")
        )
        for name, layer in self.state.items():
            rows = saved_state.filter(pc.field("layer") == name)[
                "state"
            ].combine_chunks()
            layer[:] = arrow.flatten_values(rows).reshape(layer.shape)


def report_rows(source: int, sums: Sums, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Serialise sums as ``REPORT_SCHEMA`` rows: pieces of bounded layers, then a row per token."""
    pieces = to_pieces(
        source, {name: rows for name, rows in sums.items() if name != EMBED}
    )
    yield pa.RecordBatch.from_pylist(
        [{**piece, "row_no": -1 - source} for piece in pieces], schema
    )
    ids, values = sums.get(EMBED, ((), None))
    for start in range(0, len(ids), REPORTS_PER_BATCH):
        batch_slice = slice(start, start + REPORTS_PER_BATCH)
        columns = {
            "row_no": ids[batch_slice],
            "data": arrow.to_binary_array(values[batch_slice]),
        }
        columns["source"], nulls = np.full(len(ids[batch_slice]), source), pa.nulls(
            len(ids[batch_slice])
        )
        yield arrow.record_batch(
            [columns.get(name, nulls) for name in schema.names], schema
        )


class JoinExchange(BroadcastExchange):
    """Exchange for embeddings too large to broadcast, which stay in a :class:`TokenTable`.

    Each lane is joined to the rows for its own tokens and returns updates for only those rows.
    A token appears in the join and the aggregation once per lane, regardless of its frequency.
    """

    def __init__(self, lanes: Lanes, model: Model, slots: int, dtype: type):
        super().__init__(lanes, model, slots, dtype)
        rows = model.vectors.selectExpr("token_id AS row_no", "vector AS state")
        self.table = TokenTable(
            rows, RowFormat(slots, self.network.vector_width, dtype)
        )

    def close(self):
        super().close()
        self.table.close()

    def _rows_for(self, work: TrainingPass) -> DataFrame:
        """Return the token table rows needed for a pass, each with the ``lanes`` that use it."""

        def list_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for lane, blocks in unpack(batches):
                ids = token_ids(work.network, blocks)
                yield pa.record_batch(
                    {"lane": np.full(len(ids), lane, np.int32), "row_no": ids}
                )

        requests = self._examples_for(work).mapInArrow(
            list_tokens, "lane int, row_no bigint"
        )
        by_token = requests.repartition(self.table.partitions, "row_no").groupBy(
            "row_no"
        )
        requested_tokens = by_token.agg(F.collect_list("lane").alias("lanes"))
        return self.table.colocate(self.table.read(requested_tokens))

    def _reports(
        self, work: TrainingPass, shared: Broadcast, rows: DataFrame
    ) -> DataFrame:
        """Run each lane on its embedding ``rows`` and return the sums as ``REPORT_SCHEMA`` rows."""
        row_format = self.table.form
        schema = arrow.arrow_schema(REPORT_SCHEMA)
        n_tasks = min(self.lanes.count, task_count(rows.sparkSession))

        def compute_lane_sums(packed: pa.Table, token_rows: pa.Table) -> pa.Table:
            [(lane, blocks)], token_rows = unpack(
                packed.to_batches()
            ), token_rows.sort_by("row_no")
            state = {**shared.value, EMBED: row_format.unpack(token_rows["state"])}
            sums = _run_on_rows(
                work, state, token_rows["row_no"].to_numpy(), lane, blocks
            )
            return pa.Table.from_batches(report_rows(lane, sums, schema), schema)

        replicated_rows = rows.select(
            F.explode("lanes").alias("asker"), "row_no", "state"
        )
        by_lane = group_round_robin(self._examples_for(work), "lane", n_tasks)
        cogrouped = by_lane.cogroup(
            group_round_robin(replicated_rows, "asker", n_tasks)
        )
        return cogrouped.applyInArrow(compute_lane_sums, REPORT_SCHEMA)

    def run(self, work):
        rows = self._rows_for(work)
        with self._shared_state() as broadcast_state:
            reports = self.table.colocate(self._reports(work, broadcast_state, rows))
        partial_sums = reports.filter("name IS NOT NULL").drop("row_no")
        metrics = self._absorb(work, partial_sums, self.lanes.count)
        if work.learns:
            self.table.update(
                rows, reports.filter("name IS NULL"), partial(work.apply, tally=metrics)
            )
        self.table.tidy()
        return metrics

    def model(self):
        vectors = self.table.numbers(slots=1).toDF("token_id", "vector")
        return Model(self.network, super().model().weights, vectors)

    def snapshot(self):
        rows = self.table.numbers(self.slots).withColumn("layer", F.lit(EMBED))
        return super().snapshot().unionByName(rows)

    def restore(self, snapshot):
        super().restore(snapshot)
        self.table.close()
        rows = snapshot.filter(F.col("layer") == EMBED).drop("layer")
        self.table = TokenTable(rows, self.table.form)
