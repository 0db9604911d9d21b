"""Recurrent models over keyed numeric sequences of any length."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradframe import arrow
from gradframe.functions.arrays import array_literal, finite_or_null
from gradframe.kernels.layers import Dense, Gradient, Weights, bias_key
from gradframe.kernels.recurrent import Lstm, Recurrent, TanhRecurrent, last_row_indices
from gradframe.models.network import Evaluation, Model, Network
from gradframe.models.parameters import SavedModel
from gradframe.operators.numbering import ROW_ID_COLUMN, number_runs, partition_id
from gradframe.operators.sequences import scan_sequences
from gradframe.training.schedule import Adam, Schedule
from gradframe.training.trainer import FitResult, Trainer

WINDOW_STEPS = 32

SCHEDULE = Schedule(Adam(0.01), batch_size=16, min_updates=150, max_norm=1.0)


@dataclass(frozen=True)
class Recurrence:
    """A recurrent layer with its weights and initial state; reads the leading features of ``x``."""

    layer: Recurrent
    weights: Weights
    start: np.ndarray

    @classmethod
    def load_lstm(cls, parameters: DataFrame, name: str = "state_lstm") -> Recurrence:
        """Load the ``lstm`` layer and the ``start`` layer, whose two rows are the initial h and c."""
        weights = SavedModel.load(parameters, name).weights
        units = weights["start"].shape[1]
        layer = Lstm("lstm", weights["lstm"].shape[1] - units, units)
        return cls(layer, weights, weights["start"].ravel())

    def unroll(
        self, x: np.ndarray, lengths: np.ndarray, initial_states: np.ndarray
    ) -> np.ndarray:
        """Return the state after each row of ``x``, which concatenates sequences of ``lengths``."""
        return self.layer(
            self.weights, x[:, : self.layer.inputs], lengths, initial_states
        )[0]

    def hidden(self) -> Column:
        """Extract the hidden state ``h`` from the ``state`` column."""
        return F.slice("state", 1, self.layer.units).alias("h")

    def cell(self) -> Column:
        """Extract the LSTM cell state ``c`` from the ``state`` column."""
        return F.slice("state", self.layer.units + 1, self.layer.units).alias("c")


class UnrolledWindows(NamedTuple):
    """The result of a forward pass: each window's sum of squared errors and final state.

    ``backward`` takes the gradient that later steps contribute to the final states. It returns the
    gradients of the total error with respect to the weights and the initial states.
    """

    errors: np.ndarray
    n_judged: int
    final_states: np.ndarray
    backward: Callable[[np.ndarray | float], tuple[Gradient, np.ndarray]]


class StepRegressor(Network):
    """A tanh RNN with one scalar input and one affine output per time step."""

    inputs = ("start", "continues", "inputs")
    targets = ("targets",)
    mini_batch_precision = np.float64
    hidden = TanhRecurrent("hidden", inputs=1, units=32)
    out = Dense("out", 32, 1)
    state_width = hidden.units

    def initial(self, rng):
        return self.hidden.initial(rng) | self.out.initial(rng)

    def unroll(self, weights: Weights, batch: pa.RecordBatch) -> UnrolledWindows:
        """Unroll each window of ``inputs`` from its ``start`` state, ignoring NaN ``targets``."""
        x = arrow.flatten_values(batch["inputs"])[:, None]
        targets = arrow.flatten_values(batch["targets"])
        lengths = arrow.value_lengths(batch["inputs"])
        initial_states = arrow.matrix(batch["start"])
        states, hidden_backward = self.hidden(weights, x, lengths, initial_states)
        outputs, out_backward = self.out(weights, states)
        has_target = ~np.isnan(targets)
        last_idx = last_row_indices(lengths)
        residuals = np.where(has_target, outputs[:, 0] - targets, 0)

        def backward(grad_final_states):
            gradient = {}
            grad_initial_states = np.empty_like(initial_states)
            grad_states = out_backward(2 * residuals[:, None], gradient)
            grad_states[last_idx] += grad_final_states
            hidden_backward(grad_states, gradient, grad_initial_states)
            return gradient, grad_initial_states

        errors = np.add.reduceat(residuals * residuals, last_idx - lengths + 1)
        return UnrolledWindows(
            errors, int(has_target.sum()), states[last_idx], backward
        )

    def advance(self, weights, batch, rng):
        errors, n_targets, final_states, backward = self.unroll(weights, batch)
        return (
            Evaluation(float(errors.sum()), n_targets, lambda: backward(0.0)[0]),
            final_states,
        )

    def evaluate(self, weights, batch, rng):
        return self.advance(weights, batch, rng)[0]


def load_regressor(parameters: DataFrame, name: str = "step_rnn") -> Model:
    """Load a :class:`StepRegressor` model from the ``hidden`` and ``out`` layers."""
    return SavedModel.load(parameters, name).as_model(StepRegressor())


def _compute_hidden_states(sequences: DataFrame, model: Model) -> DataFrame:
    layer = model.network.hidden
    return scan_sequences(
        sequences, Recurrence(layer, model.weights, np.zeros(layer.units))
    )


def build_training_windows(sequences: DataFrame, model: Model) -> DataFrame:
    """Split sorted sequences into short windows, each with its initial state under ``model``.

    With that model, the windows produce the same outputs as the full sequences. Only the gradient
    stops at window boundaries (truncated backpropagation through time). Missing targets are NaN.
    """
    prepared = sequences.withColumns(
        {"_place": F.col(ROW_ID_COLUMN), "_input": F.col("x")[0]}
    )
    scanned = _compute_hidden_states(prepared, model).withColumnRenamed(
        "_place", ROW_ID_COLUMN
    )
    steps = number_runs(
        scanned, ["seq_id"], partition_id(), "position", counted=sequences
    )
    # Duplicate each window's last step into the next window to provide its initial state.
    step_window, next_step_window = (
        F.expr(f"(position + {shift}) div {WINDOW_STEPS}") for shift in (0, 1)
    )
    in_window = F.col("window") == step_window
    target = finite_or_null("target")
    step = F.struct("position", "_input", F.nvl(target, F.lit(np.nan)).alias("target"))
    zero_state = F.array_repeat(F.lit(0.0), model.network.hidden.units)
    return (
        steps.withColumn("window", F.explode(F.sequence(step_window, next_step_window)))
        .groupBy("seq_id", "window")
        .agg(
            F.coalesce(
                F.first(F.when(~in_window, F.col("state")), True), zero_state
            ).alias("start"),
            F.sort_array(F.collect_list(F.when(in_window, step))).alias("steps"),
        )
        .filter(F.size("steps") > 0)
        .selectExpr(
            "seq_id", "window", "start", "steps._input inputs", "steps.target targets"
        )
        .withColumn("continues", F.col("window") > 0)
    )


def fit_regressor(sequences: DataFrame, schedule: Schedule = SCHEDULE) -> FitResult:
    """Train on ``sort_sequences`` output to predict ``target`` from the first feature of ``x``.

    In mini-batch training, each window starts from the previous window's final state, so the states
    track weight updates even within a single epoch. Full-batch updates use states recomputed over
    the full sequences with the current model.
    """
    model = Model.untrained(sequences.sparkSession, StepRegressor(), seed=schedule.seed)
    with Trainer(
        build_training_windows(sequences, model), ["seq_id", "window"], model, schedule
    ) as trainer:
        trainer.advance(None if schedule.batch_size else 1)
        while trainer.updates < trainer.total_updates:
            trainer.refresh(build_training_windows(sequences, trainer.model))
            trainer.advance(trainer.updates + 1)
        return FitResult(trainer.model, trainer.log())


def predict_steps(sequences: DataFrame, model: Model) -> DataFrame:
    """Run ``scan_sequences`` over the full sequences and add a ``prediction`` for each step."""
    layer = model.network.hidden
    weights = model.weights
    dot_product_sql = " + ".join(
        f"state[{unit}] * _out[{unit}]" for unit in range(layer.units)
    )
    return (
        _compute_hidden_states(sequences, model)
        .withColumn("_out", array_literal(weights["out"][0].tolist(), "double"))
        .withColumn(
            "prediction", F.expr(dot_product_sql) + float(weights[bias_key("out")][0])
        )
        .drop("_out")
    )
