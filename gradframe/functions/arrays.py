"""Helpers for building array column expressions."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal, sent to Spark as a single JSON string and constant-folded."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` uses it inside an array lambda."""
    return F.transform(F.array(value), body)[0]


def indices(count: Column) -> Column:
    """Return the indices 0 to ``count - 1``.

    A count of 0 gives an empty array, where ``sequence`` would give a descending one.
    """
    return F.slice(F.sequence(F.lit(0), count), 1, count)


def is_finite(value: ColumnOrName) -> Column:
    """Check that a number is not null, NaN or infinite. Never returns null."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), to_column(value))


def all_finite(values: ColumnOrName, length: int | Column | None = None) -> Column:
    """Check that an array is non-empty, has only finite values and matches ``length`` if given.

    Never returns null.
    """
    # array_contains returns null if the array has a null but no NaN, so it also catches nulls
    # without an interpreted lambda.
    is_valid = (
        ~F.array_contains(values, math.nan)
        & (F.array_max(values) < math.inf)
        & (F.array_min(values) > -math.inf)
    )
    if length is not None:
        is_valid = (F.array_size(values) == length) & is_valid
    return F.coalesce(is_valid, F.lit(False))


def sliding_windows(items: ColumnOrName, width: int) -> Column:
    """Return each window of ``width`` elements as a struct with fields ``0`` to ``width - 1``."""
    count = F.greatest(F.array_size(items) - (width - 1), F.lit(0))
    return F.arrays_zip(*(F.slice(items, offset + 1, count) for offset in range(width)))


def value_counts(items: ColumnOrName) -> Column:
    """Count each distinct array element, returning structs of ``value`` and its count ``n``."""

    def encode_runs(ordered: Column, starts: Column) -> Column:
        ends = F.array_append(F.slice(starts, 2, F.size(starts)), F.size(ordered))
        return F.zip_with(
            starts,
            F.slice(ends, 1, F.size(starts)).cast("array<bigint>"),
            lambda start, end: F.struct(
                ordered[start].alias("value"), (end - start).alias("n")
            ),
        )

    def count_sorted_values(ordered: Column) -> Column:
        def is_run_start(i: Column) -> Column:
            return (i == 0) | ~ordered[i].eqNullSafe(ordered[i - 1])

        return let(
            F.filter(indices(F.size(ordered)), is_run_start),
            lambda starts: encode_runs(ordered, starts),
        )

    return let(F.sort_array(items), count_sorted_values)


def collect_in_order(value: ColumnOrName, order: ColumnOrName) -> Column:
    """Collect a bounded group's values, including nulls, into an array sorted by ``order``."""
    entry = F.struct(to_column(order).alias("order"), to_column(value).alias("value"))
    return F.sort_array(F.collect_list(entry))["value"]
