"""Mix data sources according to target weights that vary during training.

A schedule is a piecewise linear curve, defined by a source's weight at evenly spaced points from
the start to the end of training. Its integral determines the source's share, and its cumulative
integral is the demand for the source's words over time. A document is read when that demand reaches
its offset. Everything uses native Spark expressions, and no step loads a whole source into one task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradframe.functions.arrays import array_literal, let
from gradframe.llm.stages import checkpoint, text_or_empty
from gradframe.llm.words import SPACED_WORD
from gradframe.operators.numbering import number_rows
from gradframe.runtime import no_broadcast, task_count

Schedules = Mapping[str | None, Sequence[float]] | Sequence[Sequence[float]]

# Three sources start with equal weights and diverge; their overall ratio is 3:1:2.
DIVERGING_SCHEDULES = ((2, 3, 4), (2, 0.75, 0.5), (2, 2, 2))
CELLS_PER_TASK = 16
PLAN_COLUMNS = ("source_size", "target", "taken", "reads")
PER_READ_COLUMNS = ("position", "epoch", "taken")


def with_sizes(docs: DataFrame) -> DataFrame:
    """Set ``size`` to the number of words in ``text``, or 0 if it is null."""
    word_count = F.regexp_count(text_or_empty(), F.lit(SPACED_WORD))
    return docs.withColumn("size", word_count.cast("bigint"))


def _cumulative_integrals(rates: np.ndarray) -> np.ndarray:
    """Compute the cumulative integral of each curve using the trapezoidal rule."""
    areas = (rates[..., 1:] + rates[..., :-1]) / 2
    return np.concatenate(
        [np.zeros_like(rates[..., :1]), np.cumsum(areas, axis=-1)], axis=-1
    )


def _normalize_schedules(schedules: Schedules) -> tuple[np.ndarray, np.ndarray]:
    """Return each schedule's area and its curve scaled to unit area, appending an all-zero schedule."""
    raw_curves = schedules.values() if isinstance(schedules, Mapping) else schedules
    curves = np.array(list(raw_curves), float)
    if curves.ndim != 2 or curves.shape[1] < 2 or not (curves >= 0).all():
        raise ValueError(
            "every schedule needs two or more weights, none of them negative"
        )
    curves = np.vstack([curves, np.zeros_like(curves[0])])
    areas = _cumulative_integrals(curves)[:, -1]
    return areas, curves / np.where(areas > 0, areas, 1)[:, None]


def _with_schedule(sources: DataFrame, schedules: Schedules) -> DataFrame:
    """Add each source's ``schedule`` index, or ``len(schedules)`` if it has no schedule."""
    name = F.col("source")["name"]
    if isinstance(schedules, Mapping):
        names = array_literal(
            [{"name": name} for name in schedules], "struct<name string>"
        )
        index = F.pmod(F.array_position(names, F.col("source")) - 1, len(schedules) + 1)
        return checkpoint(sources.withColumn("schedule", index.cast("int")))
    ranked = number_rows(sources, [name.asc_nulls_last()], "schedule")
    return ranked.withColumn(
        "schedule", (F.col("schedule") % len(schedules)).cast("int")
    )


def _allocate_budget(
    sources: DataFrame, weights: np.ndarray, budget: float, max_epochs: int
) -> Column:
    """Allocate the budget by weight, redistributing any excess until no source exceeds its cap."""
    weight = array_literal(weights.tolist(), "double")[F.col("schedule")]
    cap = F.col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        by_state = sources.groupBy("schedule", (weight * scale > cap).alias("capped"))
        groups = by_state.agg(
            F.count("*").alias("n"), F.sum("source_size").alias("size")
        ).collect()
        remaining_budget = math.fsum(
            g.size * (budget - max_epochs * g.capped) for g in groups
        )
        uncapped_weight = math.fsum(
            g.n * weights[g.schedule] for g in groups if not g.capped
        )
        if not uncapped_weight or remaining_budget / uncapped_weight <= scale:
            return F.least(weight * scale, cap)
        scale = remaining_budget / uncapped_weight


def _global_position(share: Column, rates: np.ndarray, quotas: np.ndarray) -> Column:
    """Return the words read across all sources when the row's source reaches ``share`` of its quota.

    ``rates`` are the schedules scaled to unit area, and ``quotas`` are the word totals per schedule.
    """
    rate = array_literal(rates.tolist(), "array<double>")[F.col("schedule")]
    demand = array_literal(_cumulative_integrals(rates).tolist(), "array<double>")[
        F.col("schedule")
    ]
    total_rate = array_literal((quotas @ rates).tolist(), "double")
    total_demand = array_literal(
        _cumulative_integrals(quotas @ rates).tolist(), "double"
    )

    def interpolate_position(segment: Column) -> Column:
        remaining = share - demand[segment]
        slope = rate[segment + 1] - rate[segment]
        final_rate = F.sqrt(
            F.greatest(
                rate[segment] * rate[segment] + 2 * slope * remaining, F.lit(0.0)
            )
        )
        total_slope = total_rate[segment + 1] - total_rate[segment]
        return let(
            F.zeroifnull(F.try_divide(2 * remaining, rate[segment] + final_rate)),
            lambda time: total_demand[segment]
            + time * (total_rate[segment] + total_slope * time / 2),
        )

    breakpoints = F.slice(demand, 2, rates.shape[1] - 2)
    return F.floor(
        let(F.size(F.filter(breakpoints, lambda x: x < share)), interpolate_position)
    )


def plan_mix(
    docs: DataFrame,
    schedules: Schedules = DIVERGING_SCHEDULES,
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Plan how much of each document is read and when, from ``doc_id``, ``source`` and ``size``.

    ``schedules`` is either a mapping by source name, where unlisted sources get no budget, or a
    list assigned round-robin to the sources in code point order. The total word budget is ``budget``
    times the corpus size, with each source capped at ``max_epochs`` times its own size. Each source
    is read repeatedly in a seeded order and stops at the word that reaches its target.

    Adds ``source_size``, ``target`` (per source), ``taken`` and ``reads``, a list of ``(position,
    epoch, taken)``. Existing columns with those names are replaced; all others are preserved. A null
    source is treated as its own source and sorts last. Rows with a null or zero size are never read.
    Null ids and duplicate rows are treated like any other row. Empty input returns an empty result.
    """
    weights, rates = _normalize_schedules(schedules)
    # A cell is a range partition of one source's read order, so its width does not affect the result.
    cell_bits = (CELLS_PER_TASK * task_count(docs.sparkSession)).bit_length()
    rows = docs.drop(*PLAN_COLUMNS).select(
        F.struct(F.col("source").cast("string").alias("name")).alias("source"),
        F.xxhash64(F.lit(seed), "doc_id", "size").alias("turn"),
        F.zeroifnull("size").alias("size"),
        F.struct("*").alias("row"),
    )
    rows = rows.withColumn("cell", F.shiftright("turn", 64 - cell_bits))
    cells = checkpoint(rows.groupBy("source", "cell").agg(F.sum("size").alias("words")))

    sources = cells.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = _with_schedule(sources, schedules)
    sources = sources.withColumn(
        "target", _allocate_budget(sources, weights, budget, max_epochs)
    )
    sources = sources.withColumn("quota", F.round("target").cast("bigint"))
    totals = dict(sources.groupBy("schedule").sum("quota").collect())
    quotas = np.array([totals.get(i, 0) for i in range(len(rates))], float)

    cumulative_words = F.sum("words").over(Window.partitionBy("source").orderBy("cell"))
    cells = cells.withColumn("before", cumulative_words - F.col("words")).join(
        no_broadcast(sources), "source"
    )
    cell_window = Window.partitionBy("source", "cell").orderBy("turn")
    cumulative_size = F.sum("size").over(
        cell_window.rowsBetween(Window.unboundedPreceding, 0)
    )

    def plan_read(epoch: Column) -> Column:
        start = epoch * F.col("source_size") + F.col("before")
        words_read = F.least(F.col("size"), F.col("quota") - start)
        position = _global_position(
            (start + words_read / 2) / F.col("quota"), rates, quotas
        )
        fields = (
            position.alias("position"),
            epoch.alias("epoch"),
            words_read.alias("taken"),
        )
        return F.when(words_read > 0, F.struct(*fields))

    total_words_read = F.aggregate(
        "reads", F.lit(0).cast("bigint"), lambda acc, x: acc + x["taken"]
    )
    return (
        rows.join(no_broadcast(cells), ["source", "cell"])
        .withColumn("before", F.col("before") + cumulative_size - F.col("size"))
        .withColumn(
            "reads",
            F.array_compact(
                F.transform(array_literal(range(max_epochs), "int"), plan_read)
            ),
        )
        .select(
            "row.*", "source_size", "target", total_words_read.alias("taken"), "reads"
        )
    )


def build_training_order(plan: DataFrame) -> DataFrame:
    """Explode the output of :func:`plan_mix` into one row per read, globally sorted by ``position``.

    The per-read ``position``, ``epoch`` and ``taken`` replace existing columns with those names.
    ``taken`` is less than ``size`` only in the last read of a source.
    """
    reads = plan.drop(*PER_READ_COLUMNS).select("*", F.inline_outer("reads"))
    valid_reads = reads.filter("taken IS NOT NULL").drop(
        "source_size", "target", "reads"
    )
    return valid_reads.orderBy("position", "doc_id", "epoch")
