"""Keyed tables stored as a list of increments, so write cost scales with the size of the change."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of equally sized increments that triggers a compaction.
MERGE_FACTOR = 8


def find_compaction_start(row_counts: Sequence[int]) -> int:
    """Return the index from which to compact increments, given their row counts, oldest first.

    An increment is compacted only once the newer ones total several times its size. This keeps
    both the number of increments and the write amplification logarithmic.
    """
    newer_row_count = sum(row_counts)
    for i, row_count in enumerate(row_counts):
        newer_row_count -= row_count
        if newer_row_count >= (MERGE_FACTOR - 1) * row_count:
            return i
    return len(row_counts) - 1


def get_latest_records(
    increments: Sequence[DataFrame],
    key: Sequence[str],
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Return the latest record per key across increments, inner joined to ``keys_df`` if given."""
    versioned_dfs = (
        df.withColumn("_increment", F.lit(i)) for i, df in enumerate(increments)
    )
    combined_df = reduce(lambda acc, df: acc.unionByName(df), versioned_dfs)
    if keys_df is not None:
        combined_df = combined_df.join(keys_df, list(key))
    if len(increments) == 1:
        return combined_df.drop("_increment")
    values = F.struct(*combined_df.drop(*key, "_increment").columns)
    latest_df = combined_df.groupBy(*key).agg(
        F.max_by(values, "_increment").alias("_row")
    )
    return latest_df.select(*key, "_row.*")
