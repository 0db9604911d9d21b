"""Reproducible splitting, shuffling and batching of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradframe.operators import numbering, sampling
from gradframe.operators.readings import ARRIVAL_ORDER
from gradframe.sources.tables import read_table


def _read_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_sentences")


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Hold out exactly 20% of the sentences, rounded up."""
    sentences = _read_sentences(spark, data_dir).select("doc_id", "label")
    return sampling.holdout_split(sentences, ["doc_id"], seed=seed)


def holdout_split_approx(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Hold out about 20% of the sentences, keeping split assignments stable as the table grows."""
    sentences = _read_sentences(spark, data_dir).select("doc_id", "label")
    return sampling.holdout_split(sentences, ["doc_id"], seed=seed, exact=False)


def shuffle_batches(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Assign the training sentences to batches of five, reshuffling for each of two epochs."""
    train_df = (
        _read_sentences(spark, data_dir)
        .filter(F.col("split") == "train")
        .select("doc_id")
    )
    batches = numbering.shuffle_batches(
        train_df, ["doc_id"], size=5, epochs=2, seed=seed
    )
    return batches.select("epoch", "doc_id", "position", "batch_id")


def ordered_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the readings from 1 in arrival order and assign them to batches of ten."""
    readings = (
        read_table(spark, data_dir, "sequence_steps").select(*ARRIVAL_ORDER).distinct()
    )
    batches = numbering.ordered_batches(readings, ARRIVAL_ORDER, size=10)
    return batches.select(
        "reading_id", (F.col("position") + 1).alias("row_id"), "batch_id", "slot"
    )


READING_BATCHES_SQL = """
SELECT reading_id, row_number() OVER (ORDER BY arrived_at, reading_id) AS row_id,
       (row_id - 1) // 10 AS batch_id, ((row_id - 1) % 10)::INT AS slot
FROM (SELECT DISTINCT reading_id, arrived_at FROM sequence_steps)
"""
