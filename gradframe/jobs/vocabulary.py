"""Jobs that maintain an append-only vocabulary table with stable token ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradframe.functions.text import words
from gradframe.operators.vocabulary import new_tokens
from gradframe.sources.snapshots import SnapshotTable

SCHEMA = "token string, token_id bigint, origin string"


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Read ``token``, ``token_id`` and ``origin``. The result is empty if nothing is stored yet."""
    return SnapshotTable(spark, path, SCHEMA).read()


def init_vocabulary(vocabulary: DataFrame, path: str, origin: str = "saved") -> None:
    """Initialize the table from an existing vocabulary, such as a saved model's."""
    table = SnapshotTable(vocabulary.sparkSession, path, SCHEMA)
    if table.latest_version() is not None:
        raise ValueError(f"{path} already holds a vocabulary")
    table.write(vocabulary.select("token", "token_id", F.lit(origin).alias("origin")))


def merge_vocabulary(texts: DataFrame, origin: str, path: str) -> DataFrame:
    """Append new tokens from ``text``, assigning ids in first-seen order, and return the table."""
    table = SnapshotTable(texts.sparkSession, path, SCHEMA)
    stored = table.read()
    added = new_tokens(
        stored, texts.select("doc_id", words("text").alias("tokens")), ["doc_id"]
    )
    table.write(stored.unionByName(added.withColumn("origin", F.lit(origin))))
    return table.read()
