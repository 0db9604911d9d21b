"""Full-batch updates of token vectors stored on the executors.

Each update reads every example and updates all of their tokens, so lanes are assigned to a few
groups with fixed partitions and each group's required tokens are computed once. The vectors are
packed into pieces (chunks of consecutive tokens). During an update, each piece sends every group
its requested rows and receives one summed gradient back, so a token is shuffled once per group
regardless of how many lanes use it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradframe import arrow
from gradframe.kernels.layers import EMBED
from gradframe.models.network import Model, Network
from gradframe.operators.joins import GROUP_BYTES, group_round_robin
from gradframe.runtime import (
    CheckpointManager,
    no_broadcast,
    pin,
    checkpoint_partitioned,
)
from gradframe.training.exchange import BroadcastExchange, sum_lanes, token_ids
from gradframe.training.lanes import Lanes, aggregation_task_count, unpack
from gradframe.training.passes import METRICS_KEY, TrainingPass
from gradframe.training.summation import (
    PIECE_SCHEMA,
    add,
    piece_ranges,
    decode_piece,
    rows_per_piece,
    to_pieces,
)
from gradframe.training.token_table import RowFormat

STORED_SCHEMA = "piece bigint, rows binary, data binary"
REQUEST_SCHEMA = "asker int, piece bigint, rows binary"
RESPONSE_SCHEMA = f"{REQUEST_SCHEMA}, data binary"
# Rows with a null name are stored pieces; the rest are sums for the fixed-size layers.
STEP_SCHEMA = f"{PIECE_SCHEMA}, requests array<struct<asker int, rows binary>>"
ARRAY_STATE_SCHEMA = "row_no bigint, state array<double>"


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _decode_stored_piece(piece: dict, form: RowFormat) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise a stored piece into its token IDs and states."""
    states = np.frombuffer(piece["data"], form.dtype).reshape(
        -1, form.slots, form.width
    )
    return np.frombuffer(piece["rows"], np.int64), states


def _pack_pieces(tokens_df: DataFrame, form: RowFormat, n_tasks: int) -> DataFrame:
    """Pack ``row_no`` and the ``state`` array column into pieces, zero-filling missing moments."""

    def pack(group: pa.Table) -> pa.Table:
        group, states = group.sort_by("row_no"), np.zeros(
            (len(group), form.slots * form.width)
        )
        input_states = arrow.matrix(group["state"].combine_chunks())
        states[:, : input_states.shape[1]] = input_states
        ids = group["row_no"].to_numpy().tobytes()
        data = states.astype(form.dtype).tobytes()
        return pa.table(
            {"piece": [group["piece"][0].as_py()], "rows": [ids], "data": [data]}
        )

    keyed_df = tokens_df.withColumn(
        "piece", F.expr(f"int(row_no div {rows_per_piece(form.width)})")
    )
    return group_round_robin(keyed_df, "piece", n_tasks).applyInArrow(
        pack, STORED_SCHEMA
    )


def _build_requests(grouped_df: DataFrame, network: Network, n_tasks: int) -> DataFrame:
    """List the token ``rows`` that each lane group needs from each piece."""
    schema = arrow.arrow_schema(REQUEST_SCHEMA)

    def build_group_requests(examples: pa.Table) -> pa.Table:
        ids_by_lane = [
            token_ids(network, blocks) for _, blocks in unpack(examples.to_batches())
        ]
        ids = np.unique(np.concatenate(ids_by_lane))
        group_id = examples["group"][0].as_py()
        ranges = piece_ranges(ids, network.vector_width)
        rows = [
            {"asker": group_id, "piece": piece_id, "rows": ids[row_slice].tobytes()}
            for piece_id, row_slice in ranges
        ]
        return pa.Table.from_pylist(rows, schema)

    return pin(
        group_round_robin(grouped_df, "group", n_tasks).applyInArrow(
            build_group_requests, REQUEST_SCHEMA
        )
    )


def _serve_requests(
    batches: Iterable[pa.RecordBatch], form: RowFormat, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for piece in _iter_rows(batches):
        ids, layer = _decode_stored_piece(piece, form)
        for request in piece["requests"] or ():
            weights = layer[
                ids.searchsorted(np.frombuffer(request["rows"], np.int64)), 0
            ]
            response = {**request, "piece": piece["piece"], "data": weights.tobytes()}
            yield pa.RecordBatch.from_pylist([response], schema)


def _update_pieces(
    batches: Iterable[pa.RecordBatch],
    work: TrainingPass,
    form: RowFormat,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Update each piece from a streaming sum of its reports, which arrive in source order."""
    arrow.enable_memory_reuse()
    for piece_id, piece_rows in groupby(_iter_rows(batches), lambda row: row["piece"]):
        stored, sums = [], {}
        for row in piece_rows:
            if (name := row["name"]) is None:
                stored.append(row)
            else:
                sums[name] = (
                    add([sums[name], decode_piece(row)])
                    if name in sums
                    else decode_piece(row)
                )
        if EMBED in sums:
            (ids, layer), (index, gradient) = _decode_stored_piece(
                stored[0], form
            ), sums.pop(EMBED)
            layer = layer.copy()
            positions = ids.searchsorted(index)
            work.apply(rows := layer[positions], gradient, sums[METRICS_KEY].values)
            if not np.isfinite(rows).all():
                raise FloatingPointError("token vectors diverged; lower the rate")
            layer[positions] = rows
            stored[0]["data"] = layer.tobytes()
        if piece_id:
            sums.pop(METRICS_KEY, None)
        yield pa.RecordBatch.from_pylist(stored + to_pieces(0, sums), schema)


class PieceExchange(BroadcastExchange):
    """Parameter exchange for full-batch token vector updates; only other layers go through the driver."""

    def __init__(self, lanes: Lanes, model: Model, slots: int, dtype: type):
        spark = lanes.table.sparkSession
        self._in_memory = model.vectors is None
        self.form = RowFormat(slots, model.network.vector_width, dtype)
        self.tasks = aggregation_task_count(spark)
        self._pinned = CheckpointManager()
        tokens_df = model.vector_table(spark).selectExpr(
            "token_id AS row_no", "vector AS state"
        )
        self.pieces = _pack_pieces(tokens_df, self.form, self.tasks)
        super().__init__(lanes, Model(model.network, model.fixed_weights), slots, dtype)

    def open(self, lanes):
        """Partition the lanes into the fewest groups whose examples and token rows fit in a task."""
        total_bytes = lanes.table.agg(F.sum(F.octet_length("examples"))).first()[0] or 1
        self.groups = self.tasks * math.ceil(total_bytes / GROUP_BYTES / self.tasks)
        while True:
            grouped_df = lanes.table.withColumn("group", F.col("lane") % self.groups)
            self.requests = _build_requests(grouped_df, self.network, self.tasks)
            # A token ID has the same byte size as one vector element.
            vector_bytes = (F.sum(F.octet_length("rows")) * self.form.width).alias(
                "held"
            )
            max_bytes = (
                self.requests.groupBy("asker")
                .agg(vector_bytes)
                .agg(F.max("held"))
                .first()[0]
            )
            if (max_bytes or 0) <= GROUP_BYTES or self.groups >= lanes.count:
                break
            self.groups *= math.ceil(max_bytes / GROUP_BYTES)
        partitioned_df = grouped_df.repartitionById(
            self.tasks, "group"
        ).sortWithinPartitions("group")
        super().open(replace(lanes, table=checkpoint_partitioned(partitioned_df)))
        self._store(self.pieces)

    def _store(self, pieces_df: DataFrame) -> None:
        requests_col = F.collect_list(F.struct("asker", "rows")).alias("requests")
        requests_df = no_broadcast(self.requests.groupBy("piece").agg(requests_col))
        joined_df = pieces_df.drop("requests").join(requests_df, "piece", "left")
        self.pieces = self._pinned.pin(joined_df.coalesce(self.tasks))
        self._pinned.keep_only(self.pieces)
        self.n_pieces = 1 + (self.pieces.agg(F.max("piece")).first()[0] or 0)

    def _reports(self, work: TrainingPass, shared: Broadcast) -> DataFrame:
        """Compute each group's reports as pieces, replicating its metrics to every piece."""
        form = self.form._replace(slots=1)
        schema = arrow.arrow_schema(PIECE_SCHEMA)
        piece_ids = range(self.n_pieces)

        def compute_group_reports(examples: pa.Table, responses: pa.Table) -> pa.Table:
            group_id = examples["group"][0].as_py()
            responses = responses.sort_by("piece")
            ids = arrow.flatten_values(responses["rows"]).view(np.int64)
            state = {**shared.value, EMBED: form.unpack(responses["data"])}
            sums = sum_lanes(work, state, examples.sort_by("lane").to_batches(), ids)
            [metrics_row] = to_pieces(group_id, {METRICS_KEY: sums.pop(METRICS_KEY)})
            metrics_rows = [
                {**metrics_row, "piece": piece_id} for piece_id in piece_ids
            ]
            return pa.Table.from_pylist(
                metrics_rows + to_pieces(group_id, sums), schema
            )

        serve_fn = partial(
            _serve_requests, form=self.form, schema=arrow.arrow_schema(RESPONSE_SCHEMA)
        )
        responses = group_round_robin(
            self.pieces.mapInArrow(serve_fn, RESPONSE_SCHEMA), "asker", self.tasks
        )
        return (
            self.examples.groupBy("group")
            .cogroup(responses)
            .applyInArrow(compute_group_reports, PIECE_SCHEMA)
        )

    def run(self, work):
        with self._shared_state() as shared:
            reports_df = self._reports(work, shared)
            if not work.learns:
                return self._absorb(work, reports_df, self.groups)
            combined_df = reports_df.unionByName(self.pieces, allowMissingColumns=True)
            partitioned_df = combined_df.repartitionById(
                min(self.tasks, self.n_pieces), F.expr("int(piece)")
            )
            update_fn = partial(
                _update_pieces,
                work=work,
                form=self.form,
                schema=arrow.arrow_schema(STEP_SCHEMA),
            )
            sorted_df = partitioned_df.sortWithinPartitions("piece", "source")
            updated_df = self._pinned.pin(sorted_df.mapInArrow(update_fn, STEP_SCHEMA))
        self.pieces = updated_df.filter("name IS NULL").drop("name", "source", "dtype")
        self._pinned.keep_only(updated_df)
        return self._absorb(
            work, updated_df.filter("name IS NOT NULL").drop("requests"), 1
        )

    def _numbers(self, slots: int) -> DataFrame:
        """Return each token's ``row_no`` and its first ``slots`` slots as a flat ``state`` array."""
        form = self.form
        schema = arrow.arrow_schema(ARRAY_STATE_SCHEMA)

        def unpack_pieces(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for ids, layer in (
                _decode_stored_piece(piece, form) for piece in _iter_rows(batches)
            ):
                yield arrow.record_batch(
                    [ids, layer[:, :slots].reshape(len(ids), -1)], schema
                )

        self._pinned.hand_out()
        return self.pieces.select("rows", "data").mapInArrow(
            unpack_pieces, ARRAY_STATE_SCHEMA
        )

    def model(self):
        """Return the current model, with token vectors in memory or in a table as originally supplied."""
        weights = super().model().weights
        if not self._in_memory:
            return Model(
                self.network, weights, self._numbers(slots=1).toDF("token_id", "vector")
            )
        states = self.pieces.select("piece", "data").toArrow().sort_by("piece")["data"]
        return Model(
            self.network, {**weights, EMBED: self.form.unpack(states)[:, 0].copy()}
        )

    def snapshot(self):
        tokens_df = self._numbers(self.slots).withColumn("layer", F.lit(EMBED))
        return super().snapshot().unionByName(tokens_df)

    def restore(self, snapshot):
        super().restore(snapshot)
        tokens_df = snapshot.filter(F.col("layer") == EMBED).drop("layer")
        self._store(_pack_pieces(tokens_df, self.form, self.tasks))
