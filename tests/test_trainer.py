"""Tests that distributed training matches serial training regardless of task execution."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from gradframe.functions.text import NAME_ALPHABET
from gradframe.kernels.layers import Dense
from gradframe.kernels.losses import squared_error
from gradframe.models.names import NameClassifier, NameGenerator
from gradframe.models.network import FeedForward, Model
from gradframe.models.tagger import Tagger
from gradframe.operators.vocabulary import vocab_first_seen
from gradframe.runtime import BROADCAST_BYTES_SETTING
from gradframe.training import exchange, lanes, summation
from gradframe.training.estimator import NetworkEstimator
from gradframe.training.schedule import Adam, GradientDescent, Schedule
from gradframe.training.trainer import Trainer, fit_model, loss_per_epoch
from tests.support.by_hand import log_softmax
from tests.support.frames import assert_rows, settings, collect_tuples

LINEAR_NETWORK = FeedForward([Dense("out", 2, 1)], squared_error)
X = np.random.default_rng(0).normal(size=(203, 2))
Y = X @ [2.0, -3.0] + 1

SENTENCES = [
    (1, "The fox hid the bone".split(), ["DET", "NN", "V", "DET", "NN"]),
    (2, "Nobody saw this hole".split(), ["NN", "V", "DET", "NN"]),
]


@pytest.fixture
def points(spark):
    rows = list(zip(range(len(X)), X.tolist(), Y.tolist()))
    return spark.createDataFrame(
        rows, "id bigint, features array<double>, label double"
    )


@pytest.fixture
def start(spark):
    return Model.untrained(spark, LINEAR_NETWORK)


def get_linear_coefficients(model):
    return np.append(model.weights["out"], model.weights["out.bias"])


def test_full_batch_adam_matches_reference_implementation(points, start):
    design_matrix = np.column_stack([X, np.ones(len(X))])
    coefficients = get_linear_coefficients(start)
    m, v, expected_losses = 0, 0, []
    for t in range(1, 5):
        error = design_matrix @ coefficients - Y
        expected_losses.append((t, np.mean(error**2)))
        gradient = 2 * design_matrix.T @ error / len(X)
        m = 0.9 * m + 0.1 * gradient
        v = 0.999 * v + 0.001 * gradient**2
        coefficients = coefficients - 0.1 * m / (1 - 0.9**t) / (
            np.sqrt(v / (1 - 0.999**t)) + 1e-8
        )
    model, log_df = fit_model(points, ["id"], start, Schedule(Adam(0.1), epochs=4))
    assert get_linear_coefficients(model) == pytest.approx(coefficients, rel=1e-12)
    assert_rows(log_df.select("step", "loss"), expected_losses)


def test_tree_aggregation_of_many_lanes_matches_direct_sum(
    spark, points, start, monkeypatch
):
    schedule = Schedule(GradientDescent(0.1), epochs=2)
    direct_model = fit_model(points, ["id"], start, schedule).model
    monkeypatch.setattr(lanes, "BLOCK_EXAMPLES", 2)
    monkeypatch.setattr(summation, "COLLECT_BYTES", 1)
    monkeypatch.setattr(summation, "FAN_IN", 3)
    monkeypatch.setattr(summation, "PIECE_VALUES", 1)
    assert lanes.assign_lanes(points, ["id"], LINEAR_NETWORK, schedule).count > 100
    tree_model = fit_model(points, ["id"], start, schedule).model
    assert get_linear_coefficients(tree_model) == pytest.approx(
        get_linear_coefficients(direct_model), rel=1e-12
    )


def test_mini_batches_visit_every_example_once_per_epoch_and_converge(points, start):
    schedule = Schedule(GradientDescent(0.1), epochs=10, batch_size=4, sync_every=25)
    model, log_df = fit_model(points, ["id"], start, schedule)
    assert get_linear_coefficients(model) == pytest.approx([2, -3, 1], abs=0.01)
    assert_rows(
        loss_per_epoch(log_df).select("epoch", "n_examples"),
        [(e, 203.0) for e in range(10)],
    )
    repartitioned_df = points.orderBy(F.desc("label")).repartition(7)
    assert (
        get_linear_coefficients(
            fit_model(repartitioned_df, ["id"], start, schedule).model
        )
        == get_linear_coefficients(model)
    ).all()


@pytest.fixture
def exchanged(monkeypatch):
    """Record the aggregated sums returned by each training pass."""
    recorded, original_total = [], exchange.total

    def total_spy(*args):
        recorded.append(original_total(*args))
        return dict(recorded[-1])

    monkeypatch.setattr(exchange, "total", total_spy)
    return recorded


def test_multi_block_training_follows_schedule_or_raises(spark, monkeypatch, exchanged):
    points_df = spark.range(9000).selectExpr(
        "id", "array(sin(id), 1) AS features", "cos(id) AS label"
    )
    schedule = Schedule(Adam(0.01), epochs=2, batch_size=100, sync_every=20, lanes=2)
    initial_model = Model.untrained(spark, LINEAR_NETWORK)
    model, log_df = fit_model(points_df, ["id"], initial_model, schedule)
    assert (log_df.count(), len(exchanged)) == (90, 5)
    assert_rows(
        loss_per_epoch(log_df).select("epoch", "n_examples"), [(0, 9000.0), (1, 9000.0)]
    )
    lanes_df = lanes.assign_lanes(points_df, ["id"], LINEAR_NETWORK, schedule).table
    block_partitions_df = lanes_df.select(F.spark_partition_id(), "lane", "block")
    assert collect_tuples(block_partitions_df) == [
        (lane, lane, block) for lane in (0, 1) for block in range(5)
    ]

    monkeypatch.setattr(lanes, "LANE_BYTES", 200_000)
    assert (
        get_linear_coefficients(
            fit_model(points_df, ["id"], initial_model, schedule).model
        )
        == get_linear_coefficients(model)
    ).all()
    with pytest.raises(ValueError, match="sync_every"):
        fit_model(points_df, ["id"], initial_model, replace(schedule, sync_every=45))


def test_trained_name_models_are_numerically_stable_on_long_names(spark):
    long_name = "Abracadabra " * 14
    rows = [(1, long_name, "X"), (2, "Bo", "Y"), (3, "Bob" * 50, "Y")]
    names_df = spark.createDataFrame(rows, "id int, name string, category string")
    schedule = Schedule(Adam(0.05), epochs=20, batch_size=3, max_norm=1.0)
    classifier, _ = NameClassifier.fit(names_df, ["id"], schedule)
    generator, _ = NameGenerator.fit(names_df, ["id"], schedule)
    char_ids = [NAME_ALPHABET.index(char) for char in long_name]
    batch = pa.record_batch(
        {"char_ids": [char_ids], "category_id": [1], "weight": [1.0]}
    )
    training_loss = classifier.model.network.evaluate(
        classifier.model.weights, batch, None
    ).loss
    scores = classifier.score(names_df.filter("id = 1")).first().scores
    assert training_loss == pytest.approx(-log_softmax(scores)[1])
    long_names_df = names_df.withColumn("name", F.repeat("name", 100))
    assert all(
        np.abs(row.scores).max() < 1e5
        for row in classifier.score(long_names_df).collect()
    )
    assert all(row.mean_loss < 1e5 for row in generator.losses(long_names_df).collect())


def test_empty_input_leaves_model_unchanged(points, start):
    with Trainer(points.limit(0), ["id"], start, Schedule(Adam(), epochs=1)) as trainer:
        trainer.advance()
        assert_rows(trainer.loss_by_update(), [(0, None), (1, None)])
        assert (
            get_linear_coefficients(trainer.model) == get_linear_coefficients(start)
        ).all()


def test_divergence_raises_error(points, start):
    with pytest.raises(FloatingPointError, match="diverged"):
        fit_model(
            points,
            ["id"],
            start,
            Schedule(GradientDescent(1e6), epochs=3, batch_size=4),
        )


def make_tagged_df(spark, num_copies):
    rows = [
        (sentence_id + 10 * i, *rest)
        for i in range(num_copies)
        for sentence_id, *rest in SENTENCES
    ]
    rows += [(-i, [f"rare{i}"], ["NN"]) for i in range(1, num_copies)]
    return spark.createDataFrame(
        rows, "id bigint, tokens array<string>, tags array<string>"
    )


def flatten_weights(spark, model):
    vectors = [
        vector for _, vector in sorted(collect_tuples(model.vector_table(spark)))
    ]
    return np.concatenate([np.ravel(vectors), model.weights["lstm"].ravel()])


def test_resume_matches_uninterrupted_run_and_skips_incomplete_checkpoints(
    spark, tmp_path, either_way
):
    sentences_df = make_tagged_df(spark, 8)
    schedule = Schedule(Adam(0.05), epochs=3)
    tagger = Tagger.untrained(vocab_first_seen(sentences_df, ["id"]))
    with tagger.trainer(sentences_df, ["id"], schedule) as uninterrupted:
        for updates in (1, 2):
            uninterrupted.advance(updates)
            uninterrupted.save(str(tmp_path))
        uninterrupted.advance()
        weights = flatten_weights(spark, uninterrupted.model)
        losses = collect_tuples(uninterrupted.loss_by_update())
    max(tmp_path.glob("v*/_SUCCESS")).unlink()
    with tagger.trainer(sentences_df, ["id"], schedule) as resumed:
        resumed.resume(str(tmp_path))
        assert resumed.updates == 1
        resumed.advance()
        assert flatten_weights(spark, resumed.model) == pytest.approx(
            weights, rel=1e-10
        )
        assert_rows(resumed.loss_by_update(), losses)


@pytest.mark.parametrize(
    "schedule",
    [
        Schedule(Adam(0.05), epochs=2),
        Schedule(Adam(0.05), epochs=2, batch_size=2, sync_every=3),
    ],
    ids=["whole table", "mini-batches"],
)
def test_joined_and_broadcast_embeddings_train_to_same_weights(spark, schedule):
    sentences_df = make_tagged_df(spark, 12)
    results = []
    vocabulary_df = vocab_first_seen(sentences_df, ["id"])
    for broadcast_threshold in (1 << 20, 1):
        with settings(spark, {BROADCAST_BYTES_SETTING: broadcast_threshold}):
            tagger = Tagger.untrained(vocabulary_df)
            assert (tagger.model.vectors is None) == (broadcast_threshold > 1)
            with tagger.trainer(sentences_df, ["id"], schedule) as trainer:
                trainer.advance()
                results.append(flatten_weights(spark, trainer.model))
    assert results[1] == pytest.approx(
        results[0], abs=1e-5 if schedule.batch_size else 1e-11
    )


def test_tagger_fits_two_sentences_with_serial_sgd(spark):
    sentences_df = make_tagged_df(spark, 1)
    tagger = Tagger.untrained(vocab_first_seen(sentences_df, ["id"]))
    serial_schedule = Schedule(
        GradientDescent(0.1), 300, batch_size=1, sync_every=600, lanes=1, ramp=False
    )
    with tagger.trainer(sentences_df, ["id"], serial_schedule) as trainer:
        trainer.advance()
        tags_df = replace(tagger, model=trainer.model).tag(
            sentences_df, ["id"], F.col("tags")
        )
    assert trainer.updates == 600
    assert all(
        actual == predicted
        for actual, predicted in collect_tuples(tags_df.select("actual", "tag"))
    )


def test_estimator_fits_and_persists_in_mllib_pipeline(points, tmp_path):
    wide_df = points.select(
        "id", "label", *(F.col("features")[i].alias(f"x{i}") for i in (0, 1))
    )
    schedule = Schedule(GradientDescent(0.1), epochs=10, batch_size=4)
    assembler = VectorAssembler(inputCols=["x0", "x1"], outputCol="features")
    Pipeline(
        stages=[assembler, NetworkEstimator(LINEAR_NETWORK, schedule, ["id"])]
    ).save(f"{tmp_path}/plan")
    Pipeline.load(f"{tmp_path}/plan").fit(wide_df).save(f"{tmp_path}/fitted")
    pipeline_model = PipelineModel.load(f"{tmp_path}/fitted")
    for label, scores in collect_tuples(
        pipeline_model.transform(wide_df).select("label", "scores")
    ):
        assert scores == pytest.approx([label], abs=0.05)


@pytest.mark.parametrize(
    "fault",
    [{"epochs": -1}, {"batch_size": 0}, {"lanes": 0}, {"epochs": 1, "min_updates": 9}],
)
def test_schedule_rejects_invalid_arguments(fault):
    with pytest.raises(ValueError):
        Schedule(Adam(), **fault)
