"""Jobs that classify two-band radar scenes as icebergs or ships."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradframe.arrow import dataframe_from_rows
from gradframe.kernels.layers import bias_key
from gradframe.models.images import (
    PRESETS,
    predict_iceberg_probability,
    load_image_model,
    stack_radar_bands,
    fit_band_standardization,
)
from gradframe.models.network import Model
from gradframe.models.parameters import parameter_table, save_parameters
from gradframe.operators.metrics import accuracy_and_loss
from gradframe.operators.sampling import holdout_split
from gradframe.runtime import pin
from gradframe.sources.band_json import BANDS, validate_scenes, get_invalid_scenes
from gradframe.sources.submissions import write_probability_csv
from gradframe.sources.tables import write_table
from gradframe.training.schedule import Adam, Schedule
from gradframe.training.trainer import Trainer

VALIDATE_EVERY = 50
FINE_TUNING_SCHEDULE = Schedule(Adam(0.001), epochs=10)
NORM_SCHEMA = (
    "updates int, channel int, channel_mean double, channel_variance double, scale double, "
    "shift double"
)


def _validate_scenes(scenes: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Validate, deduplicate and checkpoint scenes; write ``rejected`` if given ``output_dir``."""
    validated = pin(validate_scenes(scenes))
    if output_dir:
        write_table(get_invalid_scenes(validated), f"{output_dir}/rejected")
    return validated.filter(F.isnull("reason"))


def _filter_training_scenes(scenes: DataFrame) -> DataFrame:
    return scenes.filter((F.col("split") == "train") & F.col("is_iceberg").isin(0, 1))


def _select_labelled_scenes(scenes: DataFrame) -> DataFrame:
    return _filter_training_scenes(scenes).select(
        "id", *BANDS, F.col("is_iceberg").alias("label")
    )


def _build_trainer(labelled: DataFrame, preset: str, schedule: Schedule) -> Trainer:
    train_df = labelled.filter(F.col("role") == "fit")
    images = stack_radar_bands(train_df).withColumn(
        "image", F.col("image").cast("array<float>")
    )
    untrained = Model.untrained(
        labelled.sparkSession, PRESETS[preset].network, seed=schedule.seed
    )
    return Trainer(
        images, ["id"], fit_band_standardization(train_df, untrained), schedule
    )


def _predict_probabilities(scenes: DataFrame, model: Model) -> DataFrame:
    scored = predict_iceberg_probability(scenes, model)
    return scored.select("id", "role", F.col("label").alias("actual"), "probability")


def predict_icebergs(
    scenes: DataFrame,
    output_dir: str,
    preset: str = "radar_deep",
    schedule: Schedule | None = None,
) -> DataFrame:
    """Train on 80% of the labelled scenes, then score all labelled and test scenes.

    Writes ``rejected`` (invalid scenes with a reason), ``training_log``, ``validation_log``
    (holdout accuracy and loss), ``model``, ``predictions`` (all scored scenes) and
    ``probabilities`` (a CSV for the test scenes).
    """
    spark = scenes.sparkSession
    schedule = schedule or PRESETS[preset].schedule
    scenes = _validate_scenes(scenes, output_dir)
    labelled = holdout_split(
        _select_labelled_scenes(scenes), ["id"], seed=schedule.seed
    )
    holdout = stack_radar_bands(labelled.filter(F.col("role") == "holdout")).select(
        "image", "label"
    )

    validation_rows = []
    with _build_trainer(labelled, preset, schedule) as trainer:
        for updates in trainer.pauses(VALIDATE_EVERY):
            metrics = accuracy_and_loss(trainer.model.transform(holdout)).first()
            validation_rows.append((updates, metrics.accuracy, metrics.loss))
        model = trainer.model
        write_table(trainer.log(), f"{output_dir}/training_log")
    validation_log = dataframe_from_rows(
        spark, validation_rows, "updates bigint, accuracy double, loss double"
    )
    write_table(validation_log, f"{output_dir}/validation_log")
    save_parameters(
        parameter_table(spark, preset, model.weights), f"{output_dir}/model"
    )

    test_df = scenes.filter(F.col("split") == "test")
    with_roles = labelled.unionByName(
        test_df.select("id", *BANDS, F.lit("test").alias("role")),
        allowMissingColumns=True,
    )
    predictions = write_table(
        _predict_probabilities(with_roles, model), f"{output_dir}/predictions"
    )
    submission = predictions.withColumnRenamed("probability", "is_iceberg")
    write_probability_csv(
        submission.filter(F.col("role") == "test"), f"{output_dir}/probabilities"
    )
    return predictions


def evaluate_radar_preset(
    scenes: DataFrame, preset: str, schedule: Schedule | None = None
) -> DataFrame:
    """Train on 80% of the labelled scenes and score all of them, keeping each scene's ``role``."""
    schedule = schedule or PRESETS[preset].schedule
    labelled = holdout_split(
        _select_labelled_scenes(_validate_scenes(_filter_training_scenes(scenes))),
        ["id"],
        seed=schedule.seed,
    )
    with _build_trainer(labelled, preset, schedule) as trainer:
        trainer.advance()
        return _predict_probabilities(labelled, trainer.model)


def score_scenes(scenes: DataFrame, model: Model, output_dir: str) -> DataFrame:
    """Score scenes with a trained model. Writes ``rejected`` and the ``probabilities`` CSV."""
    scored = predict_iceberg_probability(
        _validate_scenes(scenes, output_dir).select("id", *BANDS), model
    )
    submission = pin(scored.withColumnRenamed("probability", "is_iceberg"))
    return write_probability_csv(submission, f"{output_dir}/probabilities")


def continue_radar_training(
    scenes: DataFrame,
    parameters: DataFrame,
    output_dir: str,
    preset: str = "radar_deep",
    schedule: Schedule = FINE_TUNING_SCHEDULE,
) -> DataFrame:
    """Fine-tune a saved model on all labelled scenes, refitting the band standardization on them.

    Writes ``rejected`` and ``model``. Returns the normalization parameters and loss for each band
    and update count. The result is empty if there are no training scenes.
    """
    spark = scenes.sparkSession
    train_df = _select_labelled_scenes(_validate_scenes(scenes, output_dir))
    initial_model = fit_band_standardization(
        train_df, load_image_model(parameters, preset)
    )
    norm_rows = []
    with Trainer(
        stack_radar_bands(train_df), ["id"], initial_model, schedule
    ) as trainer:
        for updates in trainer.pauses(1):
            weights = trainer.model.weights
            bands = enumerate(zip(weights["norm"], weights[bias_key("norm")]))
            norm_rows += [
                (updates, channel, *stats, shift) for channel, (stats, shift) in bands
            ]
        save_parameters(parameter_table(spark, preset, weights), f"{output_dir}/model")
        losses = trainer.loss_by_update().filter(F.isnotnull("loss"))
    return dataframe_from_rows(spark, norm_rows, NORM_SCHEMA).join(losses, "updates")
