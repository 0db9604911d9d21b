"""Streaming jobs that maintain loss curves and confusion counts.

Running aggregates are kept in Spark's state store. Micro-batch n upserts the changed rows into the
previous table version to produce version n, so replaying a micro-batch is idempotent.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from gradframe.functions.arrays import finite_or_null
from gradframe.operators.logs import BLOCK_STEPS, last_step, with_blocks
from gradframe.operators.metrics import confusion_counts, judged_scores
from gradframe.runtime import cached
from gradframe.sources.snapshots import KeyedTable
from gradframe.streaming.feeds import read_feed, start, deduplicate_within_batches

LOSS_ENTRY_DTYPE = np.dtype([("step", "<i8"), ("entry_id", "<i8"), ("loss", "<f8")])
BLOCK_KEY = ("run_id", "block")
CURVE_SCHEMA = "run_id bigint, block bigint, last_step bigint, mean_loss double"
CELL_KEY = ("run_id", "task", "actual", "predicted")
COUNT_SCHEMA = "run_id bigint, task string, actual bigint, predicted bigint, n bigint"


def _loss_curve_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/curve", CURVE_SCHEMA, BLOCK_KEY)


def _confusion_counts_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/counts", COUNT_SCHEMA, CELL_KEY)


def _update_block(
    key: tuple, entries: Iterator[pd.DataFrame], state: GroupState, every: int
) -> Iterator[pd.DataFrame]:
    """Keep the latest entry per step and emit the block's mean loss, or null if any is missing."""
    # PySpark's own state serialiser would repeat this pandas warning for every task.
    warnings.filterwarnings(
        "ignore", "The behavior of DataFrame concatenation", FutureWarning
    )
    latest_entries = np.frombuffer(
        state.get[0] if state.exists else b"", LOSS_ENTRY_DTYPE
    )
    for pdf in entries:
        new_entries = np.rec.fromarrays(
            [pdf[name] for name in LOSS_ENTRY_DTYPE.names], dtype=LOSS_ENTRY_DTYPE
        )
        merged = np.concatenate([latest_entries, new_entries])
        newest_first = merged[np.argsort(merged["entry_id"])[::-1]]
        latest_entries = newest_first[
            np.unique(newest_first["step"], return_index=True)[1]
        ]
    state.update((latest_entries.tobytes(),))
    mean_loss = (
        latest_entries["loss"].mean() if len(latest_entries) == every else np.nan
    )
    yield pd.DataFrame([(*key, mean_loss)], columns=[*BLOCK_KEY, "mean_loss"])


def start_loss_curve(
    spark: SparkSession,
    feed: str,
    output: str,
    every: int = BLOCK_STEPS,
    keep_running: bool = False,
) -> StreamingQuery:
    """Maintain the mean loss per block of steps. A newer entry updates or retracts its block.

    State is keyed by block, so it is bounded per key and a long run is spread over all tasks.
    """
    entries = with_blocks(read_feed(spark, feed, "training_log"), every).select(
        *BLOCK_KEY, "step", "entry_id", finite_or_null("loss").alias("loss")
    )
    by_block = deduplicate_within_batches(entries, "entry_id").groupBy(*BLOCK_KEY)
    block_losses = by_block.applyInPandasWithState(
        partial(_update_block, every=every),
        outputStructType="run_id bigint, block bigint, mean_loss double",
        stateStructType="entries binary",
        outputMode="update",
        timeoutConf="NoTimeout",
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.select(*BLOCK_KEY, last_step(every), "mean_loss")
        ) as changes:
            _loss_curve_table(batch_df.sparkSession, output).upsert(
                changes, batch_id, "mean_loss IS NOT NULL"
            )

    writer = block_losses.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return start(spark, writer, output, keep_running)


def read_loss_curve(spark: SparkSession, output: str) -> DataFrame:
    """Read the current loss curve, which contains only complete blocks."""
    return _loss_curve_table(spark, output).read()


def start_confusion_counts(
    spark: SparkSession, feed: str, output: str, keep_running: bool = False
) -> StreamingQuery:
    """Maintain each run's confusion matrix counts, deduplicating rows by ``score_id``."""
    scores = judged_scores(read_feed(spark, feed, "class_scores"))
    deduplicated = deduplicate_within_batches(scores, "score_id").dropDuplicates(
        ["score_id"]
    )
    counts = confusion_counts(deduplicated, ["run_id", "task"])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as changes:
            _confusion_counts_table(batch_df.sparkSession, output).upsert(
                changes, batch_id
            )

    writer = counts.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return start(spark, writer, output, keep_running)


def read_confusion_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the current confusion counts."""
    return _confusion_counts_table(spark, output).read()
