"""Helpers for reading file streams and starting streaming queries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gradframe.runtime import SHUFFLE_PARTITIONS_SETTING, task_count
from gradframe.sources.tables import SCHEMAS

BATCH_BYTES_SETTING = "spark.gradframe.streamBatchBytes"
BATCH_BYTES_PER_CORE = 64 << 20

# Duplicates and corrections may arrive arbitrarily late, so state never expires. It is kept on disk.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed(
    spark: SparkSession, path: str, table: str, ordered: bool = False
) -> DataFrame:
    """Stream the files under ``path`` with a standard table's schema, oldest first.

    A backlog is processed in micro-batches of bounded size. With ``ordered`` it is processed as one
    micro-batch instead, since splitting a delivery between files may not respect the row order.
    """
    reader = spark.readStream.options(recursiveFileLookup=True)
    if not ordered:
        default_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        reader.option(
            "maxBytesPerTrigger",
            spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes)),
        )
    return reader.schema(SCHEMAS[table]).parquet(path)


def deduplicate_within_batches(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows by ``key`` within each Arrow batch, without a shuffle.

    Stateful operators have no map-side combine, so without this every duplicate of a hot key would
    be shuffled to the same task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream.mapInArrow(deduplicate, stream.schema)


def start(
    spark: SparkSession, writer: DataStreamWriter, output: str, keep_running: bool
) -> StreamingQuery:
    """Start a query checkpointed under ``output``. Session settings override ``STATE_SETTINGS``."""
    writer = writer.option("checkpointLocation", f"{output}/checkpoint")
    defaults = {**STATE_SETTINGS, SHUFFLE_PARTITIONS_SETTING: task_count(spark)}
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    # A query copies the session's settings on start, so they can be restored right afterwards.
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        return (writer if keep_running else writer.trigger(availableNow=True)).start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
