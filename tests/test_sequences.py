"""The partitioned scan matches a sequential scan, even when the recurrent state never decays."""

from dataclasses import dataclass

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradframe.jobs.sequences import update_states
from gradframe.kernels.recurrent import LinearRecurrent
from gradframe.models.network import Model
from gradframe.models.sequences import Recurrence, StepRegressor, build_training_windows
from gradframe.operators import sequences
from gradframe.operators.sequences import STATE_SCHEMA, scan_sequences, sort_sequences
from gradframe.sources.tables import SCHEMAS
from gradframe.training.schedule import Adam, Schedule
from gradframe.training.trainer import Trainer
from tests.support.frames import assert_rows, settings, collect_tuples
from tests.support.odd_tables import at

STEPS_SCHEMA = "seq_id bigint, step bigint, arrival bigint, x array<double>"


def decaying_sum(memory):
    """Build the recurrence ``state = memory * state + x`` with an initial state of 0.5."""
    weights = {"sum": np.array([[1.0, memory]]), "sum.bias": np.zeros(1)}
    return Recurrence(LinearRecurrent("sum", 1, 1), weights, np.array([0.5]))


@dataclass
class ReferenceState:
    state: float = 0.5
    last_step: float = -np.inf


def run_sequential_reference(rows, memory, stored_states=()):
    states = {
        seq_id: ReferenceState(state[0], last_step)
        for seq_id, _, last_step, state in stored_states
    }
    last_arrival = {seq_id: arrival for seq_id, _, arrival, _ in rows}
    for seq_id, step, arrival, [x] in rows:
        current = states.setdefault(seq_id, ReferenceState())
        if not (is_late := step <= current.last_step):
            current.state, current.last_step = memory * current.state + x, step
        yield seq_id, step, arrival, is_late, (
            None if is_late else [current.state]
        ), last_arrival[seq_id] == arrival


def make_step_rows(lengths, step_of=lambda i: 2 * i):
    rng = np.random.default_rng(0)
    return [
        (seq_id, step_of(i), i, [rng.normal()])
        for seq_id, length in enumerate(lengths)
        for i in range(length)
    ]


@pytest.fixture(params=["one slab", "many slabs"])
def slabs(request, spark, monkeypatch):
    if request.param == "many slabs":
        monkeypatch.setattr(sequences, "SLAB_BYTES", 2000)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        yield


@pytest.mark.parametrize("memory", [0.5, 0.99, 1.0])
def test_long_sequences_span_partitions_and_match_reference(spark, memory, slabs):
    rows = make_step_rows([3, 1, 9000, 40, 4000, 1])
    sorted_df = sort_sequences(spark.createDataFrame(rows, STEPS_SCHEMA))
    partition_sizes = [
        size
        for _, size in collect_tuples(sorted_df.groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) < len(rows) / 4
    assert_rows(
        scan_sequences(sorted_df, decaying_sum(memory)),
        run_sequential_reference(rows, memory),
    )


@pytest.fixture
def passes(monkeypatch):
    calls, original = [], sequences._exit_states
    monkeypatch.setattr(
        sequences, "_exit_states", lambda *args: calls.append(1) or original(*args)
    )
    return calls


def test_decaying_recurrence_converges_in_two_passes(spark, passes):
    scan_sequences(
        sort_sequences(spark.createDataFrame(make_step_rows([4000]), STEPS_SCHEMA)),
        decaying_sum(0.5),
    )
    assert len(passes) == 2


def test_already_processed_steps_need_no_state_propagation(spark, passes):
    stored_df = spark.createDataFrame([(0, 3990, 7978, [9.0])], STATE_SCHEMA)
    sorted_df = sort_sequences(
        spark.createDataFrame(make_step_rows([4000]), STEPS_SCHEMA), stored=stored_df
    )
    assert_rows(
        scan_sequences(sorted_df, decaying_sum(1)),
        run_sequential_reference(make_step_rows([4000]), 1, collect_tuples(stored_df)),
    )
    assert len(passes) == 1


@pytest.mark.parametrize(
    "step_of",
    [lambda i: i + 5 * (i % 3), lambda i: 2500 if i == 10 else i, lambda i: i % 400],
    ids=["jitter", "early leap", "restarts"],
)
def test_scan_flags_late_steps_and_resumes_from_stored_states(spark, step_of, slabs):
    rows = make_step_rows([5, 3000, 2, 900], step_of)
    stored_states = [
        (0, 1, 1000, [3.0]),
        (1, 4, 3, [-2.0]),
        (3, 1, 700, [1.0]),
        (9, 1, 0, [0.0]),
    ]
    sorted_df = sort_sequences(
        spark.createDataFrame(rows, STEPS_SCHEMA),
        ["arrival"],
        spark.createDataFrame(stored_states, STATE_SCHEMA),
    )
    assert_rows(
        scan_sequences(sorted_df, decaying_sum(1.0)),
        run_sequential_reference(rows, 1.0, stored_states),
    )


@pytest.mark.parametrize("scale", [1, 1e12])
def test_windowed_loss_matches_full_sequence_loss(spark, scale):
    model = Model.untrained(spark, StepRegressor())
    model.weights["hidden"] = np.column_stack(
        [np.linspace(0, 0.1, 32) / scale, np.eye(32)]
    )
    rows = [(*row[:3], [scale * row[3][0]]) for row in make_step_rows([1, 32, 33, 700])]
    errors, states = [], {}
    for seq_id, step, _, x in rows:
        states[seq_id] = np.tanh(
            model.weights["hidden"] @ [*x, *states.get(seq_id, np.zeros(32))]
        )
        if step % 3:
            errors.append(model.weights["out"] @ states[seq_id] - scale)
    steps = spark.createDataFrame(rows, STEPS_SCHEMA)
    sorted_df = sort_sequences(
        steps.withColumn("target", F.when(steps.step % 3 > 0, float(scale)))
    )
    windows = build_training_windows(sorted_df, model)
    with Trainer(windows, ["seq_id", "window"], model, Schedule(Adam())) as trainer:
        assert trainer.mean_loss() == pytest.approx(
            np.mean(np.square(errors)), rel=1e-10
        )


def test_empty_input_returns_no_rows(spark):
    assert_rows(
        scan_sequences(
            sort_sequences(spark.createDataFrame([], STEPS_SCHEMA)), decaying_sum(1)
        ),
        [],
    )


def test_state_table_upsert_is_idempotent(spark, tmp_path):
    def run_update(*steps):
        rows = [
            (i, seq_id, step, at(i), [1.0], None)
            for i, (seq_id, step) in enumerate(steps)
        ]
        readings = spark.createDataFrame(rows, SCHEMAS["sequence_steps"])
        return update_states(readings, decaying_sum(1.0), str(tmp_path))

    assert_rows(
        run_update((1, 0), (1, 5), (2, 0)), [(1, 2, 5, [2.5]), (2, 1, 0, [1.5])]
    )
    for _ in range(2):
        assert_rows(
            run_update((1, 6), (3, 9)),
            [(1, 3, 6, [3.5]), (2, 1, 0, [1.5]), (3, 1, 9, [1.5])],
        )
