"""Jobs on numeric readings: ``reading_id``, ``arrived_at``, ``seq_id``, ``step``, ``x``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradframe.functions.arrays import finite_or_null
from gradframe.models.network import Model
from gradframe.models.parameters import parameter_table, save_parameters
from gradframe.models.sequences import (
    SCHEDULE,
    Recurrence,
    fit_regressor,
    predict_steps,
)
from gradframe.operators.readings import (
    READING_WIDTH,
    deduplicate_readings,
    find_invalid_readings,
)
from gradframe.operators.sequences import (
    STATE_SCHEMA,
    final_states,
    scan_sequences,
    sort_sequences,
)
from gradframe.runtime import pin
from gradframe.sources.snapshots import KeyedTable, upsert
from gradframe.sources.tables import write_table
from gradframe.training.chunks import fit_in_chunks
from gradframe.training.schedule import Adam, Schedule


def _write_predictions(
    sequences: DataFrame,
    model: Model,
    output_dir: str,
    initial_states: DataFrame | None = None,
) -> DataFrame:
    """Write predictions and final states in one scan, keeping only each sequence's last state."""
    predicted = predict_steps(sequences, model).select(
        "seq_id",
        "step",
        finite_or_null("target").alias("target"),
        "prediction",
        F.when(F.col("is_last"), F.col("state")).alias("final_state"),
    )
    predictions = write_table(predicted, f"{output_dir}/predictions")
    last_steps = predictions.filter(F.isnotnull("final_state")).select(
        "seq_id", "step", "final_state"
    )
    states = last_steps.toDF("seq_id", "last_step", "state")
    if initial_states is not None:
        states = upsert(initial_states.select(states.columns), states, ["seq_id"])
    write_table(states, f"{output_dir}/final_states")
    return predictions


def apply_regressor(
    readings: DataFrame,
    model: Model,
    output_dir: str,
    initial_states: DataFrame | None = None,
    width: int = READING_WIDTH,
) -> DataFrame:
    """Predict at every step of every sequence. Writes ``predictions`` and ``final_states``.

    Pass a previous run's ``final_states`` as ``initial_states`` to resume from it. Steps at or
    before a sequence's last processed step get no prediction, and sequences without new readings
    keep their states.
    """
    sequences = sort_sequences(
        deduplicate_readings(readings, width), stored=initial_states
    )
    return _write_predictions(sequences, model, output_dir, initial_states)


def train_regressor(
    readings: DataFrame,
    output_dir: str,
    schedule: Schedule = SCHEDULE,
    width: int = READING_WIDTH,
) -> DataFrame:
    """Fit ``target`` on the time series of the first measurement, then predict at every step.

    Writes ``rejected`` (invalid readings with a reason), ``training_log``, ``model``,
    ``predictions`` and ``final_states`` (one row per sequence).
    """
    write_table(find_invalid_readings(readings, width), f"{output_dir}/rejected")
    sequences = sort_sequences(deduplicate_readings(readings, width))
    model, log = fit_regressor(sequences, schedule)
    write_table(log, f"{output_dir}/training_log")
    weights = parameter_table(readings.sparkSession, "step_rnn", model.weights)
    save_parameters(weights, f"{output_dir}/model")
    return _write_predictions(sequences, model, output_dir).drop("final_state")


def train_in_chunks(
    readings: DataFrame,
    model: Model,
    output_dir: str,
    n_chunks: int = 10,
    optimizer: Adam = Adam(),
    width: int = READING_WIDTH,
) -> DataFrame:
    """Fine-tune a regressor on sequences split into ``n_chunks``, with one update per chunk index.

    Writes ``rejected`` (invalid readings with a reason), ``model``, ``final_states`` (one row per
    sequence) and ``chunks`` (error and last state per sequence and chunk, before its update).
    """
    write_table(find_invalid_readings(readings, width), f"{output_dir}/rejected")
    result = fit_in_chunks(
        deduplicate_readings(readings, width), model, n_chunks, optimizer
    )
    weights = parameter_table(readings.sparkSession, "step_rnn", result.model.weights)
    save_parameters(weights, f"{output_dir}/model")
    write_table(result.final_states, f"{output_dir}/final_states")
    return write_table(result.chunks, f"{output_dir}/chunks")


def state_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table at ``path`` with each sequence's ``n_steps``, ``last_step`` and ``state``."""
    return KeyedTable(spark, path, STATE_SCHEMA, ["seq_id"])


def update_states(readings: DataFrame, machine: Recurrence, path: str) -> DataFrame:
    """Resume sequences from the state table at ``path``, upsert their states and return the table.

    New sequences are inserted and those without new readings are unchanged. Steps at or before a
    sequence's last processed step are skipped, so reruns are idempotent.
    """
    table = state_table(readings.sparkSession, path)
    stored = None if table.latest_version() is None else table.read(near=readings)
    steps = deduplicate_readings(readings.drop("target"), machine.layer.inputs)
    scanned = scan_sequences(sort_sequences(steps, stored=stored), machine)
    table.upsert(pin(final_states(scanned, stored)))
    return table.read()
