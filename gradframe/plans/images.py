"""Digit image and radar scene queries: tensors, features, inference and preset evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradframe.functions import tensors
from gradframe.jobs.digits import continue_digit_training, evaluate_digit_preset
from gradframe.jobs.radar import continue_radar_training, evaluate_radar_preset
from gradframe.models import features
from gradframe.models.images import (
    DIGIT_SHAPE,
    classify_digits,
    predict_iceberg_probability,
    load_image_model,
)
from gradframe.models.parameters import SavedModel
from gradframe.operators import standardize
from gradframe.operators.numbering import ordered_batches
from gradframe.plans.inputs import (
    PIXEL_LINES_SQL,
    VALID_SCENES_SQL,
    load_digit_images,
    digit_lines,
    parameters,
    radar_scenes,
)
from gradframe.runtime import (
    filter_without_pushdown,
    pin,
    new_scratch_path,
    ensure_parallelism,
)
from gradframe.sources.band_json import (
    BAND_SHAPE,
    BANDS,
    validate_scenes,
    is_valid_scene,
    get_invalid_scenes,
)
from gradframe.sources.idx import parse_idx_rows, image_records
from gradframe.sources.tables import read_table, write_table

SCORING_BATCH = 10


def digit_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each digit's label and its pixels as a 28x28 tensor scaled to [0, 1]."""
    scaled = load_digit_images(spark, data_dir).withColumn(
        "pixels", tensors.scale_pixels("pixels")
    )
    return scaled.withColumn("image", tensors.reshape("pixels", DIGIT_SHAPE[1:])).drop(
        "pixels"
    )


DIGIT_TENSORS_SQL = f"""
SELECT file_name, line_no, label,
       [[(p / 255)::FLOAT FOR p IN pixels[28 * r + 1:28 * r + 28]] FOR r IN range(28)] AS image
FROM ({PIXEL_LINES_SQL}) WHERE status = 'ok'
"""


def conv_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each digit's pooled feature maps with the saved model's first convolutional layer."""
    weights = SavedModel.load(parameters(spark, data_dir), "digit_deep").weights
    images = load_digit_images(spark, data_dir).drop("label")
    return features.conv_features(
        images, "pixels", DIGIT_SHAPE, weights, "conv1", divisor=tensors.PIXEL_MAX
    )


def score_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each digit image with the saved convolutional model."""
    model = load_image_model(parameters(spark, data_dir), "digit_deep")
    return classify_digits(
        load_digit_images(spark, data_dir).withColumnRenamed("label", "actual"), model
    )


def score_digit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each digit image in the IDX files with the saved row-wise LSTM."""
    model = load_image_model(parameters(spark, data_dir), "row_lstm")
    return classify_digits(
        image_records(parse_idx_rows(read_table(spark, data_dir, "idx_files"))), model
    )


def digit_wide_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the digit classifier with 5x5 filters and evaluate it on a 20% holdout set."""
    return evaluate_digit_preset(digit_lines(spark, data_dir), "digit_wide")


def digit_training_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved digit model's loss over six more steps, stopping and resuming at three."""
    args = (
        digit_lines(spark, data_dir),
        parameters(spark, data_dir),
        new_scratch_path(spark, "digits"),
    )
    continue_digit_training(*args, stop_after=3)
    return continue_digit_training(*args)


def _valid_scenes_with_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid scenes, keeping duplicates, for queries whose output is cheaper to deduplicate."""
    return filter_without_pushdown(
        ensure_parallelism(read_table(spark, data_dir, "radar_scenes")),
        is_valid_scene(),
    )


def stack_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack each valid scene into a 2x75x75 tensor; quarantine invalid scenes with a reason."""
    rejected = get_invalid_scenes(
        validate_scenes(read_table(spark, data_dir, "radar_scenes"))
    )
    write_table(rejected, new_scratch_path(spark, "rejected-scenes"))
    stacked = _valid_scenes_with_duplicates(spark, data_dir).select(
        "id",
        F.col("is_iceberg").alias("label"),
        tensors.stack_channels(*BANDS, shape=BAND_SHAPE).alias("image"),
    )
    return stacked.dropDuplicates(["id"])


STACKED_SCENES_SQL = f"""
SELECT id, is_iceberg AS label,
       [[band[75 * r + 1:75 * r + 75]::FLOAT[] FOR r IN range(75)] FOR band IN [band_1, band_2]]
           AS image
FROM ({VALID_SCENES_SQL})
"""


def _explode_scene_channels(scenes: DataFrame, *columns: str) -> DataFrame:
    return standardize.explode_channels(scenes.select("id", *columns, *BANDS), BANDS)


CHANNELS_SQL = f"""
SELECT id, batch_id, unnest([0, 1]) AS channel, unnest([band_1, band_2]) AS band
FROM (SELECT *, (row_number() OVER (ORDER BY id) - 1) // 10 AS batch_id FROM ({VALID_SCENES_SQL}))
"""


def standardize_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each radar band using its mean and variance over all scenes and pixels."""
    channels = pin(_explode_scene_channels(radar_scenes(spark, data_dir)))
    return standardize.standardize_channels(channels, ["id"]).select(
        "id", "channel", "channel_mean", "channel_variance", "scaled"
    )


STANDARD_CHANNELS_SQL = f"""
SELECT id, channel, channel_mean, channel_variance,
       [(x - channel_mean) / sqrt(channel_variance + 1e-5) FOR x IN band] AS scaled
FROM ({CHANNELS_SQL})
JOIN (SELECT channel, favg(x) AS channel_mean, var_pop(x) AS channel_variance
      FROM (SELECT channel, unnest(band) AS x FROM ({CHANNELS_SQL})) GROUP BY ALL) USING (channel)
"""


def standardize_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply batch normalization to each band, using batches of ten scenes ordered by ID."""
    scenes = radar_scenes(spark, data_dir).select("id", *BANDS)
    channels = _explode_scene_channels(
        ordered_batches(scenes, ["id"], SCORING_BATCH), "batch_id"
    )
    standardized = standardize.standardize_channels(channels, ["id"], by=["batch_id"])
    return standardized.select("id", "batch_id", "channel", "scaled")


BATCH_STANDARD_CHANNELS_SQL = f"""
SELECT id, batch_id, channel, [(x - mean) / sqrt(variance + 1e-5) FOR x IN band] AS scaled
FROM ({CHANNELS_SQL})
JOIN (SELECT batch_id, channel, favg(x) AS mean, var_pop(x) AS variance
      FROM (SELECT batch_id, channel, unnest(band) AS x FROM ({CHANNELS_SQL})) GROUP BY ALL)
USING (batch_id, channel)
"""


def max_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each radar band to half resolution with 2x2 max pooling."""
    pooled = tensors.max_pool("values", BAND_SHAPE).alias("pooled")
    channels = _explode_scene_channels(
        _valid_scenes_with_duplicates(spark, data_dir)
    ).select("id", "channel", pooled)
    return channels.dropDuplicates(["id", "channel"])


POOLED_CHANNELS_SQL = f"""
SELECT id, channel,
       [greatest(band[k], band[k + 1], band[k + 75], band[k + 76])
        FOR k IN [cell // 37 * 150 + cell % 37 * 2 + 1 FOR cell IN range(1369)]] AS pooled
FROM ({CHANNELS_SQL})
"""


def score_radar_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each valid scene's iceberg probability with the saved model."""
    model = load_image_model(parameters(spark, data_dir), "radar_deep")
    scenes = _valid_scenes_with_duplicates(spark, data_dir).select(
        "id", "split", *BANDS
    )
    return predict_iceberg_probability(scenes, model).dropDuplicates(["id", "split"])


def radar_wide_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the wide two-convolution radar classifier and evaluate it on a 20% holdout set."""
    return evaluate_radar_preset(
        read_table(spark, data_dir, "radar_scenes"), "radar_wide"
    )


def radar_norm_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the saved radar model's loss and batch norm scales and shifts over ten more steps."""
    scenes = read_table(spark, data_dir, "radar_scenes")
    models = parameters(spark, data_dir)
    return continue_radar_training(scenes, models, new_scratch_path(spark, "radar"))
