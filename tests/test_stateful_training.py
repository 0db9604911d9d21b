"""Tests for stateful RNN training against sequential reference implementations."""

import numpy as np
import pytest

from gradframe.arrow import dataframe_from_rows
from gradframe.models.network import Model
from gradframe.models.sequences import (
    WINDOW_STEPS,
    StepRegressor,
    fit_regressor,
    load_regressor,
    predict_steps,
)
from gradframe.operators.sequences import sort_sequences
from gradframe.plans.inputs import parameters
from gradframe.plans.sequences import sequence_chunk_training
from gradframe.training import chunks
from gradframe.training.schedule import Adam, GradientDescent, Schedule
from tests.support.frames import (
    assert_columns,
    assert_rows,
    read_stored_rows,
    collect_tuples,
)

STEPS_SCHEMA = "seq_id bigint, step bigint, x array<double>, target double"


def make_step_rows(lengths):
    rng = np.random.default_rng(0)
    targets = [None, np.nan, np.inf, *rng.normal(size=12).tolist()]
    return [
        (seq_id, 3 * i, [rng.normal()], targets[rng.integers(len(targets))])
        for seq_id, length in enumerate(lengths)
        for i in range(length)
    ]


def accumulate_gradients(weights, rows, h, gradient):
    """Run a forward and backward pass over ``rows``, starting from hidden state ``h``.

    Accumulate into ``gradient`` in place and return the squared errors and final hidden state.
    """
    tape, grad_h = [], 0
    for _, _, x, target in rows:
        cell_input = np.append(x, h)
        h = np.tanh(weights["hidden"] @ cell_input + weights["hidden.bias"])
        has_valid_target = target is not None and np.isfinite(target)
        output = weights["out"] @ h + weights["out.bias"]
        tape.append((cell_input, h, output - target if has_valid_target else None))
    for cell_input, state, error in reversed(tape):
        if error is not None:
            gradient["out"] += 2 * error * state
            gradient["out.bias"] += 2 * error
            grad_h = grad_h + 2 * error * weights["out"][0]
        grad_preactivation = grad_h * (1 - state**2)
        gradient["hidden"] += np.outer(grad_preactivation, cell_input)
        gradient["hidden.bias"] += grad_preactivation
        grad_h = grad_preactivation @ weights["hidden"][:, 1:]
    return [error.item() ** 2 for _, _, error in tape if error is not None], h


def zeros_like(weights):
    return {name: np.zeros_like(values) for name, values in weights.items()}


def train_chunked_reference(weights, rows, n_chunks):
    first_moment = zeros_like(weights)
    second_moment = zeros_like(weights)
    states = {}
    results = []
    t = 0
    for chunk in range(n_chunks):
        gradient, n_targets = zeros_like(weights), 0
        for seq_id in {row[0] for row in rows}:
            seq_rows = [row for row in rows if row[0] == seq_id]
            if seq_rows := [
                row
                for i, row in enumerate(seq_rows)
                if n_chunks * i // len(seq_rows) == chunk
            ]:
                errors, states[seq_id] = accumulate_gradients(
                    weights, seq_rows, states.get(seq_id, [0] * 32), gradient
                )
                results.append(
                    (seq_id, chunk, len(seq_rows), float(sum(errors)), states[seq_id])
                )
                n_targets += len(errors)
        t += n_targets > 0
        for name in weights if n_targets else ():
            first_moment[name] = (
                0.9 * first_moment[name] + 0.1 * gradient[name] / n_targets
            )
            second_moment[name] = (
                0.999 * second_moment[name] + 0.001 * (gradient[name] / n_targets) ** 2
            )
            step = (
                first_moment[name]
                / (1 - 0.9**t)
                / (np.sqrt(second_moment[name] / (1 - 0.999**t)) + 1e-8)
            )
            weights = weights | {name: weights[name] - 0.001 * step}
    return weights, results, states


@pytest.mark.parametrize(
    ("lengths", "n_chunks", "part_steps"),
    [
        ([1, 2, 3, 7, 40], 5, 4096),
        ([2, 9, 25], 2, 5),
        ([5, 1000], 1, 100),
        ([], 3, 4096),
    ],
    ids=["whole chunks", "parts that remember", "parts that forget", "no steps"],
)
def test_chunk_training_matches_sequential_reference(
    spark, monkeypatch, lengths, n_chunks, part_steps
):
    monkeypatch.setattr(chunks, "PART_STEPS", part_steps)
    rows = make_step_rows(lengths)
    # The third of five chunks has no targets, so it triggers no weight update.
    chunk_ids = [5 * (step // 3) // lengths[seq_id] for seq_id, step, _, _ in rows]
    rows = [
        (*row[:3], None if chunk_id == 2 else row[3])
        for row, chunk_id in zip(rows, chunk_ids)
    ]
    model = Model.untrained(spark, StepRegressor())
    fit = chunks.fit_in_chunks(
        dataframe_from_rows(spark, rows[::-1], STEPS_SCHEMA), model, n_chunks, Adam()
    )
    weights, results, states = train_chunked_reference(model.weights, rows, n_chunks)
    assert_rows(fit.chunks, results)
    assert_rows(
        fit.final_states,
        [(seq_id, 3 * lengths[seq_id] - 3, h) for seq_id, h in states.items()],
    )
    for name, values in weights.items():
        assert fit.model.weights[name] == pytest.approx(values, abs=1e-10)


def test_chunk_query_trains_saved_model_on_earliest_valid_readings(spark, sample_dir):
    earliest = {}
    readings = read_stored_rows(sample_dir, "sequence_steps")
    for row in sorted(readings, key=lambda row: (row["arrived_at"], row["reading_id"])):
        if len(row["x"] or ()) == 3 and np.isfinite(np.array(row["x"], float)).all():
            earliest.setdefault(
                (row["seq_id"], row["step"]), (row["x"][:1], row["target"])
            )
    rows = [(*key, *earliest[key]) for key in sorted(earliest)]
    weights = load_regressor(parameters(spark, sample_dir)).weights
    result_df = sequence_chunk_training(spark, sample_dir)
    assert_columns(result_df, chunks.CHUNK_SCHEMA)
    assert_rows(result_df, train_chunked_reference(weights, rows, 10)[1])


def test_each_window_starts_from_latest_final_state_of_previous_window(spark):
    rows = make_step_rows([70, 1, 96, 60])
    rows = [
        (*row[:3], None) if row[0] == 2 and 96 <= row[1] < 192 else row for row in rows
    ]
    starts = [i for i, row in enumerate(rows) if row[1] % (3 * WINDOW_STEPS) == 0]
    windows = [rows[start:end] for start, end in zip(starts, [*starts[1:], None])]
    weights, final_states, losses = (
        Model.untrained(spark, StepRegressor()).weights,
        {},
        [],
    )

    def run_window(i, gradient):
        has_previous = windows[i][0][1] > 0
        return accumulate_gradients(
            weights,
            windows[i],
            final_states[i - 1] if has_previous else [0] * 32,
            gradient,
        )

    for i in range(9):
        final_states[i] = run_window(i, zeros_like(weights))[1]
    for update in range(9):
        gradient, batch = zeros_like(weights), range(update % 3, 9, 3)
        errors, states = zip(*[run_window(i, gradient) for i in batch])
        final_states, errors = final_states | dict(zip(batch, states)), sum(errors, [])
        weights = {
            name: weights[name] - 0.1 * gradient[name] / len(errors) for name in weights
        }
        losses.append((update + 1, np.mean(errors)))

    schedule = Schedule(
        GradientDescent(0.1), 3, batch_size=3, sync_every=2, lanes=1, ramp=False
    )
    model, log = fit_regressor(
        sort_sequences(dataframe_from_rows(spark, rows, STEPS_SCHEMA)), schedule
    )
    assert_rows(log.select("step", "loss"), losses)
    assert model.weights.keys() == weights.keys()
    assert model.weights["hidden"] == pytest.approx(weights["hidden"], abs=1e-12)


def test_learns_cross_window_dependencies_in_one_or_many_epochs(spark):
    def train_and_evaluate(n_steps, epochs):
        """Return the mean loss of the last 10 updates and the full-sequence MSE after training."""
        noise = "(pmod(xxhash64({}), 1001) / 500 - 1) * sqrt(3)".format
        columns = f"array({noise('id')}) AS x", f"{noise('id - 5')} AS target"
        sorted_df = sort_sequences(
            spark.range(n_steps).selectExpr("0L seq_id", "id step", *columns)
        )
        schedule = Schedule(Adam(0.01), epochs, batch_size=4, lanes=2, max_norm=1.0)
        model, log = fit_regressor(sorted_df, schedule)
        mse_df = predict_steps(sorted_df, model).selectExpr(
            "avg(pow(prediction - target, 2))"
        )
        return np.mean(collect_tuples(log.select("loss"))[-10:]), mse_df.first()[0]

    # With a wrong initial state, five steps per window would be unpredictable (MSE of about 0.15).
    assert max(*train_and_evaluate(76_800, 1), *train_and_evaluate(7680, 10)) < 0.02
