"""Row and column selection, and dataset shape checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradframe.functions.tensors import assemble_features


def split_features_label(df: DataFrame, key: Sequence[str], label: str) -> DataFrame:
    """Keep the key and label, and assemble the remaining columns, in order, into ``features``."""
    feature_cols = df.drop(*key, label).columns
    return df.select(*key, label, assemble_features(*feature_cols).alias("features"))


def lookup_rows(df: DataFrame, column: str, value: object) -> DataFrame:
    """Return the rows where ``column`` equals ``value``; the filter is pushed down to the scan."""
    return df.filter(F.col(column) == F.lit(value))


def head_rows(
    df: DataFrame, order: Sequence[str], n: int = 5, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows overall or per group, with a one-based ``rank``.

    Spark applies the per-group limit in each task before the shuffle, so a large group costs no
    more than a small one.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def dataset_shape(df: DataFrame, expected_lengths: Mapping[str, int]) -> DataFrame:
    """Profile each array column: row and null counts, min and max length, and length mismatches."""
    summaries = [
        F.struct(
            F.lit(name).alias("tensor"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(name)).alias("n_null"),
            F.min(F.array_size(name)).alias("min_length"),
            F.max(F.array_size(name)).alias("max_length"),
            F.count_if(F.array_size(name) != length).alias("n_wrong_length"),
        )
        for name, length in expected_lengths.items()
    ]
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))
