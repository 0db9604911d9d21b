"""Class counts, category indexes, and label encoding and decoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradframe.functions.tensors import one_hot
from gradframe.operators.joins import lookup
from gradframe.operators.numbering import number_rows

MAX_CLASSES = 10_000


def count_rows_per_class(
    df: DataFrame, label: str, condition: Column | None = None
) -> dict:
    """Return the row count for each non-null label, sorted by label.

    If ``condition`` is given, only matching rows are counted; classes with no match get 0.
    The number of classes sets the size of a model's output layer, so a column with more than
    ``MAX_CLASSES`` distinct values raises ``ValueError`` instead of being collected in full.
    """
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    counts_df = df.filter(F.isnotnull(label)).groupBy(label).agg(count_expr)
    class_counts = counts_df.orderBy(label).take(MAX_CLASSES + 1)
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"{label} has more than {MAX_CLASSES} classes")
    return dict(class_counts)


def build_category_index(df: DataFrame, label: str, *agg_exprs: Column) -> DataFrame:
    """Return one row per class with ``agg_exprs``, ``<label>_id`` in sort order and ``one_hot``."""
    classes = df.groupBy(label).agg(*(agg_exprs or [F.count("*").alias("n")]))
    index = number_rows(classes, [label], f"{label}_id")
    return index.withColumn("one_hot", one_hot(f"{label}_id", index.count()))


def encode_labels(
    df: DataFrame, key: Sequence[str], label: str, index: DataFrame
) -> DataFrame:
    """Add ``<label>_id`` by looking up ``<label>`` in ``index``; null for unknown labels."""
    return lookup(df, index.select(label, f"{label}_id"), [label], key)


def decode_labels(
    df: DataFrame, key: Sequence[str], label: str, index: DataFrame
) -> DataFrame:
    """Add ``<label>`` by looking up ``<label>_id`` in ``index``; null for unknown ids."""
    return lookup(df, index.select(label, f"{label}_id"), [f"{label}_id"], key)
