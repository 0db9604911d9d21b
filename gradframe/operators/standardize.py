"""Standardisation by mean and population variance, globally or within groups such as batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradframe.kernels.layers import EPSILON
from gradframe.operators.joins import lookup
from gradframe.runtime import pin


def _mean(value: Column) -> Column:
    """Average the integer and fractional parts separately.

    The integer parts sum exactly, which limits precision loss over many rows.
    """
    return F.avg(F.rint(value)) + F.avg(value - F.rint(value))


def explode_channels(df: DataFrame, channel_cols: Sequence[str]) -> DataFrame:
    """Unpivot ``channel_cols`` into rows with a zero-based ``channel`` and its ``values``."""
    return df.select(
        *df.drop(*channel_cols).columns,
        F.posexplode(F.array(*channel_cols)).alias("channel", "values"),
    )


def channel_moments(channels: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``channel_mean`` and ``channel_variance`` over all rows and pixels per channel."""
    pixels = channels.select(*by, "channel", F.explode("values").alias("value"))
    return pixels.groupBy(*by, "channel").agg(
        _mean(F.col("value")).alias("channel_mean"),
        F.var_pop("value").alias("channel_variance"),
    )


def standardize_channels(
    channels: DataFrame,
    key: Sequence[str],
    by: Sequence[str] = (),
    scale: float = 1.0,
    shift: float = 0.0,
) -> DataFrame:
    """Add channel moments and ``scaled`` values to the output of :func:`explode_channels`."""
    factor = scale / F.sqrt(F.col("channel_variance") + EPSILON)
    moments = pin(channel_moments(channels, by).withColumn("_factor", factor))
    scaled = F.transform(
        "values", lambda x: (x - F.col("channel_mean")) * F.col("_factor") + shift
    )
    joined_df = lookup(channels, moments, [*by, "channel"], key)
    return joined_df.withColumn("scaled", scaled).drop("_factor")


def standardize_features(
    df: DataFrame,
    key: Sequence[str],
    features_col: str,
    width: int,
    by: Sequence[str] = (),
    scale: float = 1.0,
    shift: float = 0.0,
) -> DataFrame:
    """Add ``scaled``, standardising each of the ``width`` features by its own mean and variance."""
    features = [F.col(features_col)[i] for i in range(width)]
    moments = F.struct(
        F.array(*map(_mean, features)).alias("mean"),
        F.array(*(scale / F.sqrt(F.var_pop(x) + EPSILON) for x in features)).alias(
            "factor"
        ),
    ).alias("_moments")
    if by:
        joined_df = lookup(df, pin(df.groupBy(*by).agg(moments)), by, key)
    else:
        joined_df = df.withColumn("_moments", df.agg(moments).scalar())
    mean = F.col("_moments.mean")
    factor = F.col("_moments.factor")
    scaled = ((x - mean[i]) * factor[i] + shift for i, x in enumerate(features))
    return joined_df.select(*df.columns, F.array(*scaled).alias("scaled"))
