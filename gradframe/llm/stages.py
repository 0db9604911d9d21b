"""Shared DataFrame transformations and column expressions for the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradframe import arrow
from gradframe.llm.ragged import run_offsets
from gradframe.runtime import (
    get_checkpoint_path,
    fits_broadcast,
    no_broadcast,
    pin,
    releasing_shuffles,
)
from gradframe.sources.files import split_bytes
from gradframe.sources.folders import HadoopPath

# Takes a batch of complete groups and the row offsets that delimit them.
GroupKernel = Callable[[pa.RecordBatch, np.ndarray], Sequence[arrow.Values]]


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and release its upstream shuffle files.

    Small checkpoint partitions are coalesced on read, as Spark does for small files.
    """
    spark = df.sparkSession
    with releasing_shuffles(df) as source_df:
        checkpointed_df = pin(source_df)
    checkpoint_path = HadoopPath(spark, get_checkpoint_path(checkpointed_df))
    num_splits = math.ceil(checkpoint_path.size() / split_bytes(spark))
    return checkpointed_df.coalesce(
        max(num_splits, spark.sparkContext.defaultParallelism)
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, the format that kernels expect."""
    return text_or_empty().cast("binary").alias("text")


def row_fingerprint() -> Column:
    """Return a non-null key that distinguishes documents even if ids are null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _filter_by_keys(
    docs: DataFrame, join_key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    keyed_docs = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    keys = checkpoint(keys_df.toDF("key"))
    keys = F.broadcast(keys) if fits_broadcast(keys) else no_broadcast(keys)
    return keyed_docs.join(keys, "key", how).select("row.*")


def anti_join(docs: DataFrame, join_key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``join_key`` is not in the single-column ``keys_df``.

    The documents are shuffled only if the measured size of ``keys_df`` is too large to broadcast.
    """
    return _filter_by_keys(docs, join_key, keys_df, "anti")


def semi_join(docs: DataFrame, join_key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose ``join_key`` is in ``keys_df``; the complement of :func:`anti_join`."""
    return _filter_by_keys(docs, join_key, keys_df, "semi")


def _rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    arrow.enable_memory_reuse()
    for batch in arrow.coalesce_batches(batches, 4 * size):
        yield from arrow.split_batch(batch, size)


def map_slices(
    df: DataFrame, kernel: arrow.Kernel, ddl: str, size: int = arrow.MAX_SLICE_VALUES
) -> DataFrame:
    """Apply ``kernel`` to Arrow batch slices of about ``size`` bytes or list elements."""
    schema = arrow.arrow_schema(ddl)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            arrow.record_batch(kernel(batch), schema)
            for batch in _rebatch(batches, size)
        )

    return df.mapInArrow(process_partition, ddl)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: GroupKernel,
    ddl: str,
    tasks: int | None = None,
) -> DataFrame:
    """Repartition by the numeric ``keys`` and apply ``kernel`` to batches of complete groups.

    Group sizes must be bounded. Batching avoids the per-group round trip of ``applyInArrow``.
    """
    schema = arrow.arrow_schema(ddl)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_group = None
        for batch in _rebatch(batches, arrow.MAX_SLICE_VALUES):
            batch = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            offsets = run_offsets(*(arrow.flatten_values(batch[key]) for key in keys))[
                :-1
            ]
            if offsets[-1]:
                yield arrow.record_batch(
                    kernel(batch.slice(0, offsets[-1]), offsets), schema
                )
            pending_group = batch.slice(offsets[-1])
        if pending_group is not None:
            yield arrow.record_batch(
                kernel(pending_group, np.array([0, len(pending_group)])), schema
            )

    partitioned_df = df.repartition(tasks, *keys) if tasks else df.repartition(*keys)
    return partitioned_df.sortWithinPartitions(*keys).mapInArrow(process_partition, ddl)
