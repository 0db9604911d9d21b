"""Tests for resuming interrupted training runs from checkpoints."""

from dataclasses import replace

import numpy as np
import pytest

from gradframe.kernels.layers import Dense
from gradframe.kernels.losses import squared_error
from gradframe.models.network import FeedForward, Model
from gradframe.training.schedule import Adam, Schedule
from gradframe.training.trainer import CheckpointConfig, Trainer, fit_model


@pytest.fixture
def saved_at(monkeypatch):
    """Record the update count at each checkpoint and simulate an interruption after the first."""
    original_save, update_counts = Trainer.save, []

    def save_and_interrupt_once(trainer, path):
        original_save(trainer, path)
        update_counts.append(trainer.updates)
        if len(update_counts) == 1:
            raise InterruptedError

    monkeypatch.setattr(Trainer, "save", save_and_interrupt_once)
    return update_counts


def test_checkpoints_are_isolated_per_run(spark, tmp_path):
    train_df = spark.range(20).selectExpr(
        "id", "array(id / 10D) AS features", "id / 5D AS label"
    )
    network = FeedForward([Dense("out", 1, 1)], loss=squared_error)
    initial_model = Model.untrained(spark, network)
    schedule = Schedule(Adam(0.1), epochs=1)
    checkpoint_dir = tmp_path / "state"
    fit_model(
        train_df,
        ["id"],
        initial_model,
        schedule,
        CheckpointConfig(str(checkpoint_dir), 600),
    )
    assert not checkpoint_dir.exists()
    runs = [
        (train_df, initial_model, schedule),
        (train_df.withColumn("label", -train_df.label), initial_model, schedule),
        (train_df, Model.untrained(spark, network, seed=1), schedule),
        (train_df, initial_model, replace(schedule, optimizer=Adam(0.2))),
    ]
    results = [
        fit_model(df, ["id"], *args, CheckpointConfig(str(checkpoint_dir), 0))
        for df, *args in [*runs, runs[0]]
    ]
    weights = [result.model.weights["out"].item() for result in results]
    assert (
        len(set(weights)) == len(list(checkpoint_dir.iterdir())) == 4
        and weights[-1] == weights[0]
    )
