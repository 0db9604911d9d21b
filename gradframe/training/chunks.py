"""Stateful training in chunks: process one chunk of every sequence, then update the model once.

Each chunk starts from the previous chunk's final state, and gradients propagate through all of its
steps but no further (truncated backpropagation through time; Williams and Peng 1990).

A long chunk is split into parts that run in separate tasks. Each part starts from estimates of its
initial state and upstream gradient, and adjacent parts exchange results until these converge. A
recurrence with fading memory converges in three passes. Others need more but are equally exact.
"""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradframe import arrow
from gradframe.functions.arrays import collect_in_order, finite_or_null
from gradframe.kernels.scan import STATE_TOLERANCE
from gradframe.models.network import Model
from gradframe.operators.joins import lookup
from gradframe.operators.numbering import number_rows
from gradframe.runtime import no_broadcast, pin, repartition_by_key, new_scratch_path
from gradframe.sources.tables import write_table
from gradframe.training.schedule import Adam, GradientDescent

PART_STEPS = 1 << 12
SLICE_VALUES = 1 << 17
PART_KEY = ("seq_id", "part")
# The first row of a slice holds the whole slice's ``sums``: the target count, then the gradient.
PART_RESULT_SCHEMA = (
    "squared_error double, h array<double>, at_start array<double>, sums array<double>"
)
CHUNK_SCHEMA = (
    "seq_id bigint, chunk int, n_steps bigint, squared_error double, h array<double>"
)
PENDING_SCHEMA = "seq_id bigint, next_chunk int, last_step bigint, h array<double>"


class ChunkFit(NamedTuple):
    """The trained model, each chunk's error and final state, and each sequence's final state."""

    model: Model
    chunks: DataFrame
    final_states: DataFrame


def _parts(steps: DataFrame, n_chunks: int) -> DataFrame:
    """Write the steps as bounded arrays, partitioned by chunk so that each is read only once.

    ``next_chunk`` is the chunk of the following step, and ``n_parts`` is the chunk's part count.
    """
    target = F.nvl(finite_or_null("target"), F.lit(np.nan)).alias("target")
    values = F.struct(F.col("x")[0].alias("input"), target).alias("values")
    numbered = number_rows(
        steps.select("seq_id", "step", values), ["step"], "i", by=["seq_id"]
    )
    sequence_lengths = pin(numbered.groupBy("seq_id").agg(F.count("*").alias("n")))
    chunk_start, chunk_end = (
        f"((chunk + {offset}) * n + {n_chunks - 1}) div {n_chunks}" for offset in (0, 1)
    )
    parts = (
        lookup(numbered, sequence_lengths, ["seq_id"], ["i"], "inner")
        .withColumn("chunk", F.expr(f"int({n_chunks} * i div n)"))
        .groupBy(
            "seq_id", "chunk", F.expr(f"(i - {chunk_start}) div {PART_STEPS} AS part")
        )
        .agg(
            F.expr(
                f"max(({chunk_end} - {chunk_start} - 1) div {PART_STEPS} + 1) AS n_parts"
            ),
            F.expr(f"int(max({n_chunks} * (i + 1) div n)) AS next_chunk"),
            F.max("step").alias("last_step"),
            F.count("*").alias("n_steps"),
            collect_in_order("values", "i").alias("values"),
        )
        .withColumns(
            {"inputs": F.col("values.input"), "targets": F.col("values.target")}
        )
    )
    return write_table(
        parts.drop("values"), new_scratch_path(steps.sparkSession, "chunks"), ["chunk"]
    )


def _unroll(model: Model, batch: pa.RecordBatch) -> list[arrow.Values]:
    unrolled = model.network.unroll(model.weights, batch)
    gradient, initial_state_gradient = unrolled.backward(arrow.matrix(batch["at_end"]))
    sums = np.hstack(
        [unrolled.n_judged, *(gradient[name].ravel() for name in model.weights)]
    )
    return [
        unrolled.errors,
        unrolled.final_states,
        initial_state_gradient,
        [sums] + [None] * (len(batch) - 1),
    ]


def _run(parts: DataFrame, model: Model) -> DataFrame:
    repartitioned = repartition_by_key(parts, PART_KEY).sortWithinPartitions(*PART_KEY)
    unroll = partial(_unroll, model)
    return pin(
        arrow.add_columns(
            repartitioned,
            unroll,
            PART_RESULT_SCHEMA,
            ["inputs", "targets"],
            SLICE_VALUES,
        )
    )


def _arrays_differ(left: str, right: str) -> Column:
    def exceeds_tolerance(x: Column, y: Column) -> Column:
        return F.abs(x - y) > STATE_TOLERANCE * F.greatest(F.abs(x), F.lit(1.0))

    return F.array_contains(F.zip_with(left, right, exceeds_tolerance), True)


def _rerun_stale_parts(
    results: DataFrame, parts: DataFrame, model: Model, max_parts: int
) -> DataFrame:
    """Rerun parts until their boundary states and gradients match those of adjacent parts."""
    step_arrays = parts.filter("n_parts > 1").select(*PART_KEY, "inputs", "targets")
    # Changes propagate at least one part per pass, first forwards and then backwards.
    for _ in range(2 * (max_parts - 1)):
        multipart = results.filter("n_parts > 1")
        states = multipart.selectExpr("seq_id", "part + 1 AS part", "h AS handed_on")
        gradients = multipart.selectExpr(
            "seq_id", "part - 1 AS part", "at_start AS handed_back"
        )
        joined = multipart.join(no_broadcast(states), list(PART_KEY), "left").join(
            no_broadcast(gradients), list(PART_KEY), "left"
        )
        boundary_updates = {
            "start": F.nvl("handed_on", "start"),
            "at_end": F.nvl("handed_back", "at_end"),
        }
        stale = joined.filter(
            _arrays_differ("handed_on", "start")
            | _arrays_differ("handed_back", "at_end")
        )
        columns_to_drop = (
            "handed_on",
            "handed_back",
            *arrow.arrow_schema(PART_RESULT_SCHEMA).names,
        )
        stale = pin(stale.withColumns(boundary_updates).drop(*columns_to_drop))
        if stale.isEmpty():
            break
        # Gradients are summed per slice, so all parts must be rerun, not just the stale ones.
        part_inputs = (
            results.drop(*columns_to_drop)
            .join(no_broadcast(stale), list(PART_KEY), "anti")
            .unionByName(stale)
        )
        results = _run(
            part_inputs.join(no_broadcast(step_arrays), list(PART_KEY)), model
        )
    return results


def _process_chunk(
    parts: DataFrame, pending_states: DataFrame, model: Model, max_parts: int
) -> DataFrame:
    """Compute the per-part results of one chunk, resuming each sequence from ``pending_states``."""
    zeros = F.array_repeat(F.lit(0.0), model.network.state_width)
    initial_states = pending_states.selectExpr("seq_id", "0L AS part", "h AS start")
    part_inputs = parts.join(no_broadcast(initial_states), list(PART_KEY), "left")
    part_inputs = part_inputs.withColumns(
        {"start": F.coalesce("start", zeros), "at_end": zeros}
    )
    single_part_results = _run(part_inputs.filter("n_parts = 1"), model)
    if max_parts == 1:
        return single_part_results
    estimated_results = _run(part_inputs.filter("n_parts > 1"), model)
    return single_part_results.unionByName(
        _rerun_stale_parts(estimated_results, parts, model, max_parts)
    )


def _sum_gradients(results: DataFrame) -> np.ndarray:
    totals = (
        results.select(F.posexplode("sums"))
        .groupBy("pos")
        .agg(F.sum("col").alias("total"))
    )
    return totals.toArrow().sort_by("pos")["total"].to_numpy()


def fit_in_chunks(
    steps: DataFrame, model: Model, n_chunks: int, optimizer: GradientDescent | Adam
) -> ChunkFit:
    """Train a step regressor on ``seq_id``, ``step`` (unique per sequence), ``x`` and ``target``.

    Each sequence is split evenly into ``n_chunks``; short sequences may have empty chunks. Each
    update takes an optimiser step on the mean squared error over that chunk's finite targets across
    all sequences, and is skipped if there are none. States are never recomputed with later weights.
    """
    if n_chunks < 1:
        raise ValueError("there has to be at least one chunk")
    spark = steps.sparkSession
    parts = _parts(steps, n_chunks)
    shapes = {name: values.shape for name, values in model.weights.items()}
    end_offsets = np.cumsum([values.size for values in model.weights.values()])
    state = np.zeros((1, optimizer.slots, end_offsets[-1]))
    n_updates = 0
    state[0, 0] = np.hstack([values.ravel() for values in model.weights.values()])
    pending_states = arrow.dataframe_from_rows(spark, [], PENDING_SCHEMA)
    chunk_results = []

    for chunk, max_parts in sorted(
        parts.groupBy("chunk").agg(F.max("n_parts")).collect()
    ):
        chunk_parts = parts.filter(F.col("chunk") == chunk)
        resumes_later = F.col("next_chunk") > chunk
        results = _process_chunk(
            chunk_parts, pending_states.filter(~resumes_later), model, max_parts
        )
        pending_states = pending_states.union(
            results.select(pending_states.columns)
        ).filter(resumes_later)
        pending_states = pin(pending_states.hint("rebalance"))
        chunk_results.append(
            results.select("part", *arrow.arrow_schema(CHUNK_SCHEMA).names)
        )
        if (sums := _sum_gradients(results))[0]:
            optimizer.step(state, sums[None, 1:] / sums[0], n_updates := n_updates + 1)
            layers = zip(shapes, np.split(state[0, 0].copy(), end_offsets))
            model = Model(
                model.network,
                {name: values.reshape(shapes[name]) for name, values in layers},
            )

    empty_df = arrow.dataframe_from_rows(spark, [], f"part bigint, {CHUNK_SCHEMA}")
    by_chunk = reduce(lambda acc, df: acc.union(df), chunk_results, empty_df).groupBy(
        "seq_id", "chunk"
    )
    totals = (F.sum(name).alias(name) for name in ("n_steps", "squared_error"))
    final_states = pending_states.selectExpr("seq_id", "last_step", "h AS state")
    return ChunkFit(
        model, by_chunk.agg(*totals, F.max_by("h", "part").alias("h")), final_states
    )
