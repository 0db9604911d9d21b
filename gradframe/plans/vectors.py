"""Query plans that assemble, validate, scale and project feature vectors and fit custom models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradframe.functions import scores as S
from gradframe.functions.arrays import all_finite
from gradframe.functions.tensors import ACTIVATIONS, activate
from gradframe.kernels.layers import Dense, Tanh
from gradframe.kernels.losses import weighted_cross_entropy
from gradframe.models import features
from gradframe.models.network import FeedForward
from gradframe.models.parameters import (
    SavedModel,
    describe_layers,
    load_parameters,
    save_parameters,
)
from gradframe.operators import rows, standardize
from gradframe.operators.labels import count_rows_per_class
from gradframe.operators.readings import READING_WIDTH
from gradframe.plans.inputs import all_finite_sql, parameters
from gradframe.runtime import new_scratch_path
from gradframe.sources.band_json import BAND_VALUES, BANDS
from gradframe.sources.tables import read_table, write_table
from gradframe.training.estimator import NetworkEstimator
from gradframe.training.schedule import Adam, Schedule

EMBEDDING_WIDTH = 64


def split_features_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line item into a key, a return flag label and a feature vector of its measures."""
    line_items = read_table(spark, data_dir, "lineitem")
    return rows.split_features_label(
        line_items, ["l_orderkey", "l_linenumber"], "l_returnflag"
    )


LINE_FEATURES_SQL = """
SELECT l_orderkey, l_linenumber, l_returnflag,
       [l_quantity, l_extendedprice, l_discount, l_tax]::FLOAT[] AS features
FROM lineitem
"""


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and lengths of the array inputs, for validation before reshaping."""
    scenes, readings = (
        read_table(spark, data_dir, t) for t in ("radar_scenes", "sequence_steps")
    )
    band_shapes = rows.dataset_shape(scenes, dict.fromkeys(BANDS, BAND_VALUES))
    return band_shapes.union(rows.dataset_shape(readings, {"x": READING_WIDTH}))


TENSOR_SHAPES_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS tensor, count(*) AS n_rows, count(*) - count({name}) AS n_null,
       min(len({name}))::INT AS min_length, max(len({name}))::INT AS max_length,
       count(*) FILTER (len({name}) <> {length}) AS n_wrong_length
FROM {table}
"""
    for table, name, length in [
        ("radar_scenes", "band_1", 5625),
        ("radar_scenes", "band_2", 5625),
        ("sequence_steps", "x", 3),
    ]
)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the three measurements of each valid reading using table-wide statistics."""
    readings = read_table(spark, data_dir, "sequence_steps").filter(
        all_finite("x", READING_WIDTH)
    )
    deduplicated = readings.select("reading_id", "x").dropDuplicates(["reading_id"])
    return standardize.standardize_features(
        deduplicated, ["reading_id"], "x", READING_WIDTH
    ).drop("x")


STANDARD_READINGS_SQL = f"""
SELECT reading_id, list(scaled ORDER BY place) AS scaled
FROM (SELECT reading_id, place,
             (value - avg(value) OVER w) / sqrt(var_pop(value) OVER w + 1e-5) AS scaled
      FROM (SELECT DISTINCT reading_id, generate_subscripts(x, 1) AS place, unnest(x) AS value
            FROM sequence_steps WHERE {all_finite_sql("x", 3)})
      WINDOW w AS (PARTITION BY place))
GROUP BY reading_id
"""


def linear_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a saved affine layer to every embedding and add a column per activation function."""
    weights = SavedModel.load(parameters(spark, data_dir), "digit_deep").weights
    vectors = read_table(spark, data_dir, "embeddings").drop("label")
    projected = features.linear_project(vectors, "embedding", weights, "fc1")
    return projected.withColumns(
        {name: activate("projected", name) for name in ACTIVATIONS}
    )


PROJECTED_EMBEDDINGS_SQL = f"""
SELECT vec_id,
       CASE WHEN {all_finite_sql("embedding", 64)} THEN
            [list_dot_product(u.weights::DOUBLE[], embedding::DOUBLE[]) + u.bias FOR u IN units]
       END AS projected,
       [greatest(z, 0) FOR z IN projected] AS relu,
       [1 / (1 + exp(-z)) FOR z IN projected] AS sigmoid,
       [tanh(z) FOR z IN projected] AS tanh
FROM (SELECT *, (SELECT list(struct_pack(weights, bias := coalesce(bias, 0)) ORDER BY row_no)
                 FROM model_weights WHERE model = 'digit_deep' AND layer = 'fc1') AS units
      FROM embeddings)
"""


def smoothed_cross_entropy(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute cross-entropy with label smoothing of 0.1, as an example of a custom loss."""
    n_classes = scores.shape[1]
    soft_targets = 0.9 * (labels[:, None] == np.arange(n_classes)) + 0.1 / n_classes
    return weighted_cross_entropy(scores, soft_targets.astype(scores.dtype))


def fit_user_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a custom network with a custom loss to the embeddings and score every row.

    Returns ``vec_id``, ``label``, ``predicted`` and ``probability``; the last two are null for
    invalid vectors. The loss log is written to the shared directory.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    is_valid = all_finite("embedding", EMBEDDING_WIDTH)
    labelled = vectors.filter(is_valid & F.isnotnull("label"))
    classes = [str(label) for label in count_rows_per_class(labelled, "label")]
    network = FeedForward(
        [
            Dense("fc1", EMBEDDING_WIDTH, 64, gain=8.0),
            Tanh(),
            Dense("out", 64, len(classes)),
        ],
        loss=smoothed_cross_entropy,
        features="embedding",
        label="class_id",
    )
    schedule = Schedule(Adam(0.02), batch_size=32, min_updates=200)
    examples = labelled.withColumn(
        "class_id", S.class_id(F.col("label").cast("string"), classes)
    )
    model = NetworkEstimator(network, schedule, ["vec_id"]).fit(examples)
    write_table(model.log, new_scratch_path(spark, "training-log"))
    predictions = model.transform(vectors.filter(is_valid)).select(
        "vec_id",
        "label",
        S.class_name(S.argmax("scores"), classes).cast("int").alias("predicted"),
        S.max_probability("scores").alias("probability"),
    )
    invalid_rows = vectors.filter(~is_valid).drop("embedding")
    return predictions.unionByName(invalid_rows, allowMissingColumns=True)


def model_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each model to its own table, reload the models and summarize every layer."""
    models_dir = new_scratch_path(spark, "models")
    save_parameters(parameters(spark, data_dir), models_dir)
    return describe_layers(load_parameters(spark, models_dir))


LAYER_SIZES_SQL = """
SELECT model, layer, count(*) AS n_rows, max(len(weights))::INT AS width,
       (sum(len(weights)) + count(bias))::BIGINT AS n_parameters,
       sqrt(sum(list_sum([w::DOUBLE * w FOR w IN weights || [coalesce(bias, 0)]]))) AS l2_norm
FROM model_weights GROUP BY ALL
"""
