"""Parameter tables that persist models between jobs, with one row per unit of each layer.

The columns are ``model``, ``layer``, ``row_no`` (0-based), ``row_name`` (the token or class that
the row represents, if any), ``weights`` and ``bias`` (null for layers without a bias).
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradframe import arrow
from gradframe.kernels.layers import Weights, bias_key
from gradframe.models.network import MAX_WEIGHT_BYTES, Model, Network
from gradframe.operators.joins import Dictionary
from gradframe.operators.vocabulary import Vocabulary
from gradframe.runtime import broadcast_limit, row_bytes
from gradframe.sources.folders import HadoopPath, replacing_within
from gradframe.sources.tables import SCHEMAS, read_with_schema

_LAYER_ERROR_SQL = """
CASE WHEN max(copies) > 1 THEN 'repeated rows'
     WHEN min(row_no) <> 0 OR max(row_no) <> count(*) - 1 THEN 'missing rows'
     WHEN min(width) <> max(width) OR count(width) < count(*) THEN 'uneven widths' END AS fault
"""


def _layer_sizes(parameters: DataFrame) -> DataFrame:
    """Return each layer's ``width``, ``bytes`` and validation error (``fault``, null if valid)."""
    unit_stats = parameters.groupBy("model", "layer", "row_no").agg(
        F.expr("count(*) AS copies"),
        F.expr("max(array_size(weights)) AS width"),
        F.sum(row_bytes(parameters)).alias("bytes"),
    )
    agg_exprs = (_LAYER_ERROR_SQL, "max(width) AS width", "sum(bytes) AS bytes")
    return unit_stats.groupBy("model", "layer").agg(*map(F.expr, agg_exprs))


def _raise_on_invalid_layers(layers: Collection) -> None:
    for layer in layers:
        if layer.fault:
            raise ValueError(
                f"layer {layer.layer} of model {layer.model} has {layer.fault}"
            )


def save_parameters(parameters: DataFrame, path: str) -> None:
    """Write to ``path`` partitioned by model, overwriting only the models in ``parameters``."""
    with replacing_within(HadoopPath(parameters.sparkSession, path)) as staging_path:
        parameters.write.parquet(str(staging_path), partitionBy="model")


def load_parameters(spark: SparkSession, path: str) -> DataFrame:
    """Load all models under ``path``; raise on duplicate rows, missing rows or mismatched widths."""
    parameters = read_with_schema(spark, path, "model_weights")
    _raise_on_invalid_layers(
        _layer_sizes(parameters).filter(F.isnotnull("fault")).take(1)
    )
    return parameters


def describe_layers(parameters: DataFrame) -> DataFrame:
    """Return each layer's shape, and the count and L2 norm of its weights and biases."""
    values = F.array_compact(F.array_append("weights", F.col("bias"))).cast(
        "array<double>"
    )
    sum_of_squares = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x)
    return parameters.groupBy("model", "layer").agg(
        F.count("*").alias("n_rows"),
        F.max(F.array_size("weights")).alias("width"),
        (F.sum(F.array_size("weights")) + F.count("bias")).alias("n_parameters"),
        F.sqrt(F.sum(sum_of_squares)).alias("l2_norm"),
    )


def parameter_table(
    spark: SparkSession, name: str, weights: Weights, **row_names: Sequence[str | None]
) -> DataFrame:
    """Build the parameter table of model ``name`` from in-memory weights and per-layer row names."""
    rows = []
    for layer in (layer for layer, values in weights.items() if values.ndim == 2):
        nulls = [None] * len(weights[layer])
        units = zip(
            row_names.get(layer, nulls),
            weights[layer],
            weights.get(bias_key(layer), nulls),
        )
        rows += [(name, layer, row_no, *unit) for row_no, unit in enumerate(units)]
    return arrow.dataframe_from_rows(spark, rows, SCHEMAS["model_weights"])


def token_layer(name: str, layer: str, vectors: DataFrame) -> DataFrame:
    """Convert ``token``, ``token_id``, ``vector`` and optional ``bias`` to a layer's parameter rows."""
    bias = F.col("bias") if "bias" in vectors.columns else F.lit(None)
    return vectors.select(
        F.lit(name).alias("model"),
        F.lit(layer).alias("layer"),
        F.col("token_id").cast("int").alias("row_no"),
        F.col("token").alias("row_name"),
        F.col("vector").cast("array<float>").alias("weights"),
        bias.cast("float").alias("bias"),
    )


def with_unknown_row(vectors: DataFrame, unknown_vector: np.ndarray) -> DataFrame:
    """Increment all token ids and insert the embedding for unknown tokens at id 0."""
    schema = "token string, token_id bigint, vector array<double>"
    unknown_row = arrow.dataframe_from_rows(
        vectors.sparkSession, [(None, 0, unknown_vector)], schema
    )
    return unknown_row.unionByName(
        vectors.withColumn("token_id", F.col("token_id") + 1)
    )


@dataclass(frozen=True)
class SavedModel:
    """One model from a parameter table, with layers within the size limits loaded into memory."""

    rows: DataFrame
    widths: dict[str, int]
    weights: Weights
    row_names: dict[str, list[str | None]]

    @classmethod
    def load(
        cls, parameters: DataFrame, name: str, growing: Collection[str] = ()
    ) -> SavedModel:
        """Validate and load a model; ``growing`` layers stay distributed above the broadcast limit."""
        model_rows = parameters.filter(F.col("model") == name)
        layers = _layer_sizes(model_rows).collect()
        if not layers:
            raise ValueError(f"there is no model {name}")
        _raise_on_invalid_layers(layers)
        sizes = {layer.layer: layer.bytes for layer in layers}
        if sum(sizes.get(layer, 0) for layer in growing) > broadcast_limit(
            parameters.sparkSession
        ):
            sizes = {
                layer: size for layer, size in sizes.items() if layer not in growing
            }
        if sum(sizes.values()) > MAX_WEIGHT_BYTES:
            raise ValueError(f"model {name} is too large to send to every task")

        collected = (
            model_rows.filter(F.col("layer").isin(*sizes)).toArrow().sort_by("row_no")
        )
        weights, row_names = {}, {}
        for layer in sorted(sizes):
            units = collected.filter(pc.field("layer") == layer)
            row_names[layer] = units["row_name"].to_pylist()
            weights[layer] = arrow.matrix(units["weights"].combine_chunks())
            if units["bias"].null_count < len(units):
                weights[bias_key(layer)] = (
                    units["bias"].fill_null(0).to_numpy().astype(np.float64)
                )
        return cls(
            model_rows,
            {layer.layer: layer.width for layer in layers},
            weights,
            row_names,
        )

    def as_model(self, network: Network) -> Model:
        """Build a model for ``network``, checking that each layer exists with the expected shape."""
        weights = network.initial(np.random.default_rng(0))
        for name, expected in weights.items():
            # All-null biases default to 0, but a missing layer is an error.
            weights[name] = self.weights.get(
                name, np.zeros(len(expected) if expected.ndim == 1 else 0)
            )
            if (shape := weights[name].shape) != expected.shape:
                raise ValueError(
                    f"layer {name} has the shape {shape} instead of {expected.shape}"
                )
        return Model(network, weights)

    def layer(self, layer: str) -> DataFrame:
        """Return a layer as ``token``, ``token_id``, ``vector`` and ``bias``, in double precision."""
        return self.rows.filter(F.col("layer") == layer).select(
            F.col("row_name").alias("token"),
            F.col("row_no").cast("bigint").alias("token_id"),
            F.col("weights").cast("array<double>").alias("vector"),
            F.zeroifnull(F.col("bias").cast("double")).alias("bias"),
        )

    def vectors(self, layer: str) -> Dictionary:
        """Return a layer's rows as ``token_id`` and ``vector``."""
        if layer not in self.weights:
            return self.layer(layer).select("token_id", "vector")
        matrix = self.weights[layer]
        return pa.table(
            {"token_id": np.arange(len(matrix)), "vector": arrow.to_arrow(matrix)}
        )

    def vocabulary(self, layer: str) -> Vocabulary:
        """Return a layer's row names as tokens, with their row numbers as token ids."""
        if layer not in self.row_names:
            return self.layer(layer).select("token", "token_id")
        tokens = pa.array(self.row_names[layer], pa.string())
        return pa.table(
            {"token": tokens, "token_id": np.arange(len(tokens))}
        ).drop_null()
