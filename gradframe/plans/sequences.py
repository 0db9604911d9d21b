"""Query plans that apply and train recurrent models on numeric sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradframe.jobs.sequences import (
    update_states,
    apply_regressor,
    train_in_chunks,
    train_regressor,
)
from gradframe.models.sequences import Recurrence, load_regressor
from gradframe.operators.readings import deduplicate_readings
from gradframe.operators.sequences import scan_sequences, sort_sequences
from gradframe.plans.inputs import parameters
from gradframe.runtime import new_scratch_path
from gradframe.sources.tables import read_table


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sequence_steps")


VALID_READINGS_SQL = """
SELECT DISTINCT ON (reading_id) reading_id, arrived_at, seq_id, step, x FROM sequence_steps
WHERE len(x) = 3 AND len([value FOR value IN x IF isfinite(value)]) = 3
"""
DEDUPLICATED_READINGS_SQL = f"""
SELECT DISTINCT ON (seq_id, step) * FROM ({VALID_READINGS_SQL}) ORDER BY arrived_at, reading_id
"""
# Expects one reading per step. Each unit's bias is its last weight, multiplied by a constant 1.
LSTM_STATES_SQL = """
WITH RECURSIVE
steps AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY seq_id ORDER BY step) AS n FROM ({readings})),
saved AS MATERIALIZED (
    SELECT list(weights::DOUBLE[] || [coalesce(bias, 0)] ORDER BY row_no)
               FILTER (layer = 'lstm') AS units,
           list(weights::DOUBLE[] ORDER BY row_no) FILTER (layer = 'start') AS origin
    FROM model_weights WHERE model = 'state_lstm'),
states(seq_id, n, h, c) AS (
    SELECT seq_id, n - 1, origin[1], origin[2] FROM steps, saved WHERE n = 1
    UNION ALL
    SELECT seq_id, n, [gate[9 + k] * tanh(cell[k]) FOR k IN [1, 2, 3]], cell
    FROM (SELECT *, [gate[3 + k] * c[k] + gate[k] * tanh(z[6 + k]) FOR k IN [1, 2, 3]] AS cell
          FROM (SELECT *, [(1 + tanh(value / 2)) / 2 FOR value IN z] AS gate
                FROM (SELECT seq_id, steps.n, c,
                             [list_dot_product(unit, x || h || [1]) FOR unit IN units] AS z
                      FROM states JOIN steps USING (seq_id), saved WHERE steps.n = states.n + 1))))
SELECT reading_id, seq_id, step, h, c FROM steps JOIN states USING (seq_id, n)
"""


def recurrent_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved LSTM's hidden and cell states after each step of every sequence."""
    lstm = Recurrence.load_lstm(parameters(spark, data_dir))
    steps = deduplicate_readings(
        _load_readings(spark, data_dir).drop("target"), lstm.layer.inputs
    )
    states = scan_sequences(sort_sequences(steps), lstm)
    return states.select("seq_id", "step", lstm.hidden(), lstm.cell(), "is_last")


STEP_STATES_SQL = f"""
SELECT seq_id, step, h, c, step = max(step) OVER (PARTITION BY seq_id) AS is_last
FROM ({LSTM_STATES_SQL.format(readings=DEDUPLICATED_READINGS_SQL)})
"""


def recurrent_state_upsert(
    spark: SparkSession, data_dir: str, second_run_from: int = 50
) -> DataFrame:
    """Upsert each sequence's state in two incremental runs and return the state table."""
    lstm = Recurrence.load_lstm(parameters(spark, data_dir))
    readings = _load_readings(spark, data_dir)
    path = new_scratch_path(spark, "states")
    in_first_run = F.col("step") < second_run_from
    update_states(readings.filter(in_first_run), lstm, path)
    states = update_states(readings.filter(~in_first_run), lstm, path)
    return states.select("seq_id", "n_steps", "last_step", lstm.hidden(), lstm.cell())


FINAL_STATES_SQL = f"""
SELECT seq_id, count(*) AS n_steps, max(step) AS last_step, arg_max(h, step) AS h,
       arg_max(c, step) AS c
FROM ({STEP_STATES_SQL}) GROUP BY seq_id
"""


def score_sequence_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved regressor's prediction for each step of every sequence."""
    model = load_regressor(parameters(spark, data_dir))
    output_dir = new_scratch_path(spark, "step-predictions")
    return apply_regressor(_load_readings(spark, data_dir), model, output_dir).drop(
        "target", "final_state"
    )


STEP_PREDICTIONS_SQL = f"""
WITH RECURSIVE
steps AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY seq_id ORDER BY step) AS n
    FROM ({DEDUPLICATED_READINGS_SQL})),
saved AS MATERIALIZED (
    SELECT layer, list(weights::DOUBLE[] || [coalesce(bias, 0)] ORDER BY row_no) AS units
    FROM model_weights WHERE model = 'step_rnn' GROUP BY layer),
states(seq_id, n, h) AS (
    SELECT seq_id, n - 1, [0::DOUBLE FOR unit IN units]
    FROM steps JOIN saved ON layer = 'hidden' WHERE n = 1
    UNION ALL
    SELECT seq_id, steps.n, [tanh(list_dot_product(unit, x[:1] || h || [1])) FOR unit IN units]
    FROM states JOIN steps USING (seq_id) JOIN saved ON layer = 'hidden'
    WHERE steps.n = states.n + 1)
SELECT seq_id, step, list_dot_product(units[1], h || [1]) AS prediction
FROM steps JOIN states USING (seq_id, n) JOIN saved ON layer = 'out'
"""


def sequence_regressor_continue(
    spark: SparkSession, data_dir: str, second_run_from: str = "2025-03-15T00:00:00Z"
) -> DataFrame:
    """Score readings in two runs split by arrival time, resuming from the first run's states."""
    model = load_regressor(parameters(spark, data_dir))
    readings = _load_readings(spark, data_dir)
    in_first_run = F.col("arrived_at") < F.lit(second_run_from).cast("timestamp")
    output_dir = new_scratch_path(spark, "step-predictions")
    first_run = apply_regressor(readings.filter(in_first_run), model, f"{output_dir}/1")
    unscored = readings.filter(~in_first_run).join(
        first_run, ["seq_id", "step"], "left_anti"
    )
    states = spark.read.parquet(f"{output_dir}/1/final_states")
    second_run = apply_regressor(unscored, model, f"{output_dir}/2", states)
    runs = first_run.withColumn("run_no", F.lit(1)).union(
        second_run.withColumn("run_no", F.lit(2))
    )
    return runs.select("seq_id", "step", "run_no", "prediction", "final_state")


def sequence_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the regressor on all sequences and return each step's target and prediction."""
    return train_regressor(
        _load_readings(spark, data_dir), new_scratch_path(spark, "regressor")
    )


def sequence_chunk_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the saved regressor on all sequences in ten chunks and return the errors and states."""
    model = load_regressor(parameters(spark, data_dir))
    return train_in_chunks(
        _load_readings(spark, data_dir),
        model,
        new_scratch_path(spark, "chunk-training"),
    )
