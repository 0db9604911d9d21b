"""Training and scoring jobs for handwritten digit classification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradframe.models.images import (
    classify_digits,
    predict_digit_probabilities,
    fit_digit_classifier,
    load_image_model,
)
from gradframe.models.network import Model
from gradframe.models.parameters import parameter_table, save_parameters
from gradframe.operators.sampling import holdout_split
from gradframe.runtime import pin, ensure_parallelism
from gradframe.sources.idx import (
    RECORD_KEY,
    IdxFiles,
    get_invalid_files,
    labelled_records,
)
from gradframe.sources.pixel_csv import LINE_KEY, get_valid_images, ingest_pixel_lines
from gradframe.sources.submissions import write_label_csv
from gradframe.sources.tables import write_table
from gradframe.training.schedule import Adam, Schedule
from gradframe.training.trainer import Trainer

FINE_TUNING_SCHEDULE = Schedule(Adam(0.001), epochs=6)


def _predict(images: DataFrame, model: Model) -> DataFrame:
    return (
        classify_digits(images, model)
        .withColumnRenamed("label", "actual")
        .drop("probability")
    )


def _select_training_images(lines: DataFrame) -> DataFrame:
    return get_valid_images(lines.filter(F.col("split") == "train")).drop("split")


def _ingest(lines: DataFrame, output: str) -> DataFrame:
    parsed = ingest_pixel_lines(lines, f"{output}/lines")
    return ensure_parallelism(parsed.filter(F.col("status") == "ok").drop("status"))


def _train_model(
    images: DataFrame,
    key: Sequence[str],
    preset: str,
    schedule: Schedule | None,
    output: str,
) -> Model:
    model, log = fit_digit_classifier(images, key, preset, schedule)
    write_table(log, f"{output}/training_log")
    save_parameters(
        parameter_table(images.sparkSession, preset, model.weights), f"{output}/model"
    )
    return model


def _label(
    images: DataFrame, model: Model, output: str, single_file: bool
) -> DataFrame:
    probabilities = predict_digit_probabilities(images, model).withColumnRenamed(
        "label", "actual"
    )
    predictions = write_table(probabilities, f"{output}/predictions")
    test = predictions.filter(F.col("split") == "test").withColumnRenamed(
        "predicted", "label"
    )
    write_label_csv(test, f"{output}/labels", single_file)
    return predictions


def train_and_score_digits(
    lines: DataFrame,
    output: str,
    preset: str = "digit_deep",
    schedule: Schedule | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Train on the labelled pixel CSV lines and predict the digit for every image.

    Writes the parsed ``lines`` (with invalid ones separated by status), the ``training_log``, the
    ``model``, all ``predictions`` and a ``labels`` CSV for the test images.
    """
    images = _ingest(lines, output)
    model = _train_model(
        images.filter(F.col("split") == "train"), LINE_KEY, preset, schedule, output
    )
    return _label(images, model, output, single_file).drop("probs")


def train_digits(
    lines: DataFrame,
    output: str,
    preset: str = "digit_deep",
    schedule: Schedule | None = None,
) -> Model:
    """Run only the training step of :func:`train_and_score_digits`.

    Writes ``lines``, ``training_log`` and ``model``.
    """
    images = _ingest(lines.filter(F.col("split") == "train"), output)
    return _train_model(images, LINE_KEY, preset, schedule, output)


def score_digits(
    lines: DataFrame, model: Model, output: str, single_file: bool = False
) -> DataFrame:
    """Score images with a trained model. Writes ``lines``, ``predictions`` and ``labels``."""
    return _label(_ingest(lines, output), model, output, single_file)


def evaluate_digit_preset(
    lines: DataFrame, preset: str, schedule: Schedule | None = None, seed: int = 0
) -> DataFrame:
    """Train on 80% of the labelled images and predict all of them, tagged by split ``role``."""
    images = holdout_split(pin(_select_training_images(lines)), LINE_KEY, seed=seed)
    train_images = images.filter(F.col("role") == "fit")
    model, _ = fit_digit_classifier(train_images, LINE_KEY, preset, schedule)
    return _predict(images, model).select(*LINE_KEY, "role", "actual", "predicted")


def classify_digit_rows(
    files: IdxFiles, output: str, schedule: Schedule | None = None
) -> DataFrame:
    """Train the row-wise LSTM on IDX files and predict the digit for every image.

    Writes ``rejected`` files with their reason, the ``training_log``, the ``model`` and the
    ``predictions``.
    """
    write_table(get_invalid_files(files), f"{output}/rejected")
    images = pin(labelled_records(files))
    labelled = images.filter(F.col("label").between(0, 9))
    model = _train_model(labelled, RECORD_KEY, "row_lstm", schedule, output)
    return write_table(_predict(images, model), f"{output}/predictions")


def score_digit_rows(files: IdxFiles, model: Model, output: str) -> DataFrame:
    """Score IDX files with a trained model. Writes ``rejected`` and ``predictions``."""
    write_table(get_invalid_files(files), f"{output}/rejected")
    return write_table(
        _predict(labelled_records(files), model), f"{output}/predictions"
    )


def continue_digit_training(
    lines: DataFrame,
    parameters: DataFrame,
    output: str,
    preset: str = "digit_deep",
    schedule: Schedule = FINE_TUNING_SCHEDULE,
    stop_after: int | None = None,
) -> DataFrame | None:
    """Fine-tune a saved model with full-batch updates, checkpointing to ``state`` after each.

    The job resumes from the last complete checkpoint under ``output``, so it is safe to kill at any
    time. Returns None if stopped early after ``stop_after`` updates. On completion, writes the
    ``model`` and returns the loss by update count.
    """
    initial_model = load_image_model(parameters, preset)
    with Trainer(
        _select_training_images(lines), LINE_KEY, initial_model, schedule
    ) as trainer:
        trainer.resume(f"{output}/state")
        while trainer.updates < trainer.total_updates:
            if stop_after is not None and trainer.updates >= stop_after:
                return None
            trainer.advance(trainer.updates + 1)
            trainer.save(f"{output}/state")
        weights = parameter_table(lines.sparkSession, preset, trainer.model.weights)
        save_parameters(weights, f"{output}/model")
        return trainer.loss_by_update()
