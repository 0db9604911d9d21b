"""Lookup joins that handle skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from gradframe import arrow
from gradframe.runtime import (
    fits_broadcast,
    no_broadcast,
    pin,
    checkpoint_partitioned,
    row_bytes,
    task_count,
)

# A lookup table: a DataFrame of any size, or an in-memory Arrow table already known to be small.
Dictionary = DataFrame | pa.Table

GROUP_BYTES = 128 << 20


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    key: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has few rows per value of the join key ``on``.

    The lookup table is broadcast if its measured size allows. Otherwise ``rows`` is salted by its
    own ``key``, and each lookup entry is replicated only to the salts that reference it. Hot keys
    are spread across all tasks, while rare keys are not replicated.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(on), how)
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*key), task_count(rows.sparkSession))
    )
    replicated_df = (
        salted_df.select(*on, "_salt").distinct().join(no_broadcast(table), list(on))
    )
    return salted_df.join(no_broadcast(replicated_df), [*on, "_salt"], how).drop(
        "_salt"
    )


def join_one_to_one(rows: DataFrame, table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Inner join on a ``key`` that is unique in both tables, partitioned evenly across tasks.

    ``table`` grows with ``rows``, so it is never broadcast through the driver.
    """
    return rows.repartition(task_count(rows.sparkSession), *key).join(
        no_broadcast(table), list(key)
    )


def group_round_robin(df: DataFrame, group_col: str, n_partitions: int) -> GroupedData:
    """Group by a zero-based id column, assigning the groups to partitions round-robin."""
    return df.repartitionById(n_partitions, group_col).groupBy(group_col)


def add_from_dictionary(
    df: DataFrame,
    key: Sequence[str],
    array_col: str,
    dictionary: Dictionary,
    kernel_factory: Callable[[pa.Table], arrow.Kernel],
    ddl: str,
    drop: Collection[str] = (),
    slice_values: int = arrow.MAX_SLICE_VALUES,
) -> DataFrame:
    """Add columns like ``arrow.add_columns``, with a kernel that looks up ``array_col`` elements.

    The dictionary's first column is the lookup key. A small dictionary is broadcast, which avoids
    a shuffle. Otherwise the rows are hashed by their unique ``key`` into groups of bounded size,
    and each group is cogrouped with only the entries it references. Each row's array stays intact,
    and even a hot lookup key enters the join only once per group.
    """
    spark = df.sparkSession
    extension = arrow.SchemaExtension(df.schema, ddl, drop, slice_values)
    if isinstance(dictionary, DataFrame) and fits_broadcast(dictionary):
        dictionary = dictionary.toArrow()
    if isinstance(dictionary, pa.Table):
        broadcast = spark.sparkContext.broadcast(dictionary.combine_chunks())
        return df.mapInArrow(
            lambda batches: extension.apply(kernel_factory(broadcast.value), batches),
            extension.schema,
        )

    def apply_kernel(rows: pa.Table, entries: pa.Table) -> pa.Table:
        batches = extension.apply(kernel_factory(entries), rows.to_batches())
        return pa.Table.from_batches(batches, extension.arrow_schema)

    df = pin(df)
    n_tasks = task_count(spark)
    join_key = dictionary.columns[0]
    avg_entry_bytes = dictionary.agg(F.avg(row_bytes(dictionary))).first()[0]
    max_bytes = F.sum(
        row_bytes(df) + F.zeroifnull(F.array_size(array_col)) * avg_entry_bytes
    )
    groups_per_task = math.ceil(
        (df.agg(max_bytes).first()[0] or 1) / GROUP_BYTES / n_tasks
    )
    group_id = F.pmod(F.xxhash64(*key), groups_per_task * n_tasks).cast("int")
    # Co-locate each group in one partition so its lookup keys are deduplicated without a shuffle.
    rows = checkpoint_partitioned(
        df.withColumn("_group", group_id).repartitionById(n_tasks, "_group")
    )
    lookup_keys = F.explode(F.array_distinct(array_col)).alias(join_key)
    keys_df = rows.select(F.col("_group").alias("_asker"), lookup_keys).distinct()
    entries = group_round_robin(
        keys_df.join(no_broadcast(dictionary), join_key), "_asker", n_tasks
    )
    return (
        rows.groupBy("_group")
        .cogroup(entries)
        .applyInArrow(apply_kernel, extension.schema)
    )
