"""Feature extraction using individual pretrained layers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradframe import arrow
from gradframe.functions.arrays import all_finite
from gradframe.kernels.layers import ImageInput, Weights, bias_key
from gradframe.models.images import build_conv_layers
from gradframe.models.network import FeedForward, Model


def conv_features(
    df: DataFrame,
    image_col: str,
    shape: tuple[int, int, int],
    weights: Weights,
    layer: str,
    padding: int = 0,
    divisor: float = 1.0,
) -> DataFrame:
    """Replace a flattened image column with ``features`` from convolution, ReLU and pooling."""
    filters = weights[layer]
    biases = weights[bias_key(layer)]
    kernel_size = round((filters.shape[1] / shape[0]) ** 0.5)
    layers, _ = build_conv_layers(shape, [len(filters)], kernel_size, padding)
    network = FeedForward([ImageInput(shape, divisor), *layers], features=image_col)
    model = Model(network, {"conv1": filters, bias_key("conv1"): biases})
    return model.transform(df).withColumnRenamed("scores", "features")


def linear_project(
    df: DataFrame, vector_col: str, weights: Weights, layer: str
) -> DataFrame:
    """Replace ``vector_col`` with its linear projection, ``projected``.

    The result is null unless the vector is finite and matches the layer's input dimension.
    """
    broadcast_weights = df.sparkSession.sparkContext.broadcast(
        (weights[layer], weights[bias_key(layer)])
    )
    input_dim = weights[layer].shape[1]

    def project(batch: pa.RecordBatch) -> list[np.ndarray]:
        matrix, biases = broadcast_weights.value
        return [arrow.matrix(batch[vector_col]) @ matrix.T + biases]

    checked_df = df.withColumn("_sound", all_finite(vector_col, input_dim))
    zero_vector = F.array_repeat(F.lit(0).cast("float"), input_dim)
    checked_df = checked_df.withColumn(
        vector_col, F.when(F.col("_sound"), F.col(vector_col)).otherwise(zero_vector)
    )
    projected_df = arrow.add_columns(
        checked_df, project, "projected array<double>", [vector_col]
    )
    projected_df = projected_df.withColumn(
        "projected", F.when(F.col("_sound"), F.col("projected"))
    )
    return projected_df.drop("_sound")
