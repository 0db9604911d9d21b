"""Distributed row numbering, plus batching and positional joins built on it.

``row_number`` over a whole table or a skewed group runs in a single task. These operators instead
range-partition the rows evenly, number them within each partition, and combine only the counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradframe.functions.arrays import ColumnOrName, array_literal
from gradframe.functions.random import random_bits
from gradframe.runtime import fits_broadcast, no_broadcast, pin

ROW_ID_COLUMN = "_slot"
# monotonically_increasing_id puts the row offset in the low 33 bits and the partition id above.
ROW_BITS = 33


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add row ids that are consecutive within each partition, and materialise the result."""
    return pin(df.withColumn(ROW_ID_COLUMN, F.monotonically_increasing_id()))


def partition_id() -> Column:
    """Extract the partition id from the row id."""
    return F.shiftright(ROW_ID_COLUMN, ROW_BITS).cast("int")


def sort_into_partitions(
    df: DataFrame, order: Sequence[ColumnOrName], n_partitions: int | None = None
) -> DataFrame:
    """Range-partition, sort and materialise with row ids; by default Spark sizes the partitions."""
    partitioned_df = (
        df.repartitionByRange(n_partitions, *order)
        if n_partitions
        else df.repartitionByRange(*order)
    )
    return with_row_ids(partitioned_df.sortWithinPartitions(*order))


def number_runs(
    indexed_df: DataFrame,
    by: Sequence[str],
    run: Column,
    output_col: str,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Number the rows of each group from 0.

    Each group must consist of runs of consecutive row ids, ordered by ``run``. ``counted`` is an
    optional DataFrame with the same groups and row ids that is cheaper to scan for the counts.
    """
    run_keys = {"_group": F.struct(*by), "_run": run}
    rows = indexed_df.withColumns(run_keys)
    runs = (counted or indexed_df).withColumns(run_keys)
    run_sizes = runs.groupBy(*run_keys).agg(
        F.count("*").alias("n"), F.min(ROW_ID_COLUMN).alias("first")
    )
    running_count = F.sum("n").over(Window.partitionBy("_group").orderBy("_run"))
    offsets = pin(
        run_sizes.select(
            "_group",
            "_run",
            (running_count - F.col("n") - F.col("first")).alias("_shift"),
        )
    )
    offsets = F.broadcast(offsets) if fits_broadcast(offsets) else no_broadcast(offsets)
    # A run is no larger than one partition, so this join is not skewed even when it shuffles.
    joined_df = rows.join(offsets, ["_group", "_run"])
    return joined_df.select(
        *indexed_df.drop(ROW_ID_COLUMN).columns,
        (F.col(ROW_ID_COLUMN) + F.col("_shift")).alias(output_col),
    )


def with_exclusive_cumsum(
    df: DataFrame,
    value: Column,
    output_col: str,
    by: Sequence[str],
    run: str,
    order: str,
) -> DataFrame:
    """Add the exclusive cumulative sum of ``value`` within each group, for groups of any size.

    Each group must consist of runs of bounded size, with rows ordered by ``run`` and ``order``.
    Only the run totals are combined. ``df`` is read twice, so materialise it first if expensive.
    """

    def sum_preceding(
        column: ColumnOrName, partition_by: Sequence[ColumnOrName], order_by: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(F.sum(column).over(window))

    totals = df.groupBy(*by, run).agg(F.sum(value).alias("_total"))
    offsets = totals.select(*by, run, sum_preceding("_total", by, run).alias("_offset"))
    joined_df = df.withColumn(output_col, sum_preceding(value, [*by, run], order)).join(
        no_broadcast(offsets), [*by, run]
    )
    return joined_df.withColumn(output_col, F.col(output_col) + F.col("_offset")).drop(
        "_offset"
    )


def _number_all_rows(indexed_df: DataFrame, output_col: str) -> tuple[DataFrame, int]:
    sizes = dict(indexed_df.groupBy(partition_id()).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(pid, 0) for pid in range(max(sizes, default=0) + 1)),
    ]
    local_index = F.col(ROW_ID_COLUMN).bitwiseAND((1 << ROW_BITS) - 1)
    numbered_df = indexed_df.withColumn(
        output_col, array_literal(offsets, "bigint")[partition_id()] + local_index
    )
    return numbered_df.drop(ROW_ID_COLUMN), offsets[-1]


def number_rows(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    output_col: str = "position",
    by: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Add consecutive row numbers from ``start`` per ``by`` group. ``order`` must be unique."""
    indexed_df = sort_into_partitions(df, [*by, *order])
    if by:
        numbered_df = number_runs(indexed_df, by, partition_id(), output_col)
    else:
        numbered_df, _ = _number_all_rows(indexed_df, output_col)
    return numbered_df.withColumn(output_col, F.col(output_col) + start)


def _assign_batches(numbered_df: DataFrame, size: int) -> DataFrame:
    if size < 1:
        raise ValueError("a batch holds at least one row")
    return numbered_df.withColumns(
        {
            "batch_id": F.expr(f"position div {size}"),
            "slot": F.expr(f"int(position % {size})"),
        }
    )


def ordered_batches(df: DataFrame, order: Sequence[str], size: int) -> DataFrame:
    """Add zero-based ``position``, ``batch_id`` and ``slot``, keeping any final partial batch."""
    return _assign_batches(number_rows(df, order), size)


def shuffle_batches(
    df: DataFrame, key: Sequence[str], size: int, epochs: int = 1, seed: int = 0
) -> DataFrame:
    """Repeat the rows for each ``epoch`` and batch them in a new random order per epoch."""
    repeated_df = df.withColumn("epoch", F.explode(array_literal(range(epochs), "int")))
    order = [random_bits(seed, "shuffle", "epoch", *key), *key]
    return _assign_batches(number_rows(repeated_df, order, by=["epoch"]), size)


def flatten_batches(batches: DataFrame, array_col: str, output_col: str) -> DataFrame:
    """Explode ``array_col`` into one row per element with its ``slot``, keeping null elements."""
    return batches.select(
        *batches.drop(array_col).columns,
        F.posexplode(array_col).alias("slot", output_col),
    )


def zip_by_position(
    left: DataFrame,
    left_order: Sequence[str],
    right: DataFrame,
    right_order: Sequence[str],
) -> DataFrame:
    """Join two DataFrames with no common key by row position. Raise if the row counts differ."""
    left, n_left = _number_all_rows(sort_into_partitions(left, left_order), "position")
    right, n_right = _number_all_rows(
        sort_into_partitions(right, right_order), "position"
    )
    if n_left != n_right:
        raise ValueError(f"cannot pair {n_left} rows with {n_right} rows")
    return left.join(right, "position")
