"""Validation and deduplication of readings, which may be invalid, duplicated or remeasured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradframe.functions.arrays import all_finite

ARRIVAL_ORDER = ("arrived_at", "reading_id")
READING_WIDTH = 3


def find_invalid_readings(readings: DataFrame, width: int) -> DataFrame:
    """Return the readings whose ``x`` is not ``width`` finite numbers, each with a ``reason``."""
    reason = (
        F.when(F.isnull("x"), "missing")
        .when(F.array_size("x") != width, "wrong_length")
        .otherwise("not_finite")
    )
    invalid_df = readings.filter(~all_finite("x", width)).dropDuplicates(["reading_id"])
    return invalid_df.withColumn("reason", reason)


def deduplicate_readings(readings: DataFrame, width: int) -> DataFrame:
    """Return the first valid reading to arrive for each ``(seq_id, step)``."""
    values = F.struct(*readings.drop("seq_id", "step", *ARRIVAL_ORDER).columns)
    return (
        readings.filter(all_finite("x", width))
        .groupBy("seq_id", "step")
        .agg(F.min_by(values, F.struct(*ARRIVAL_ORDER)).alias("first"))
        .select("seq_id", "step", "first.*")
    )
