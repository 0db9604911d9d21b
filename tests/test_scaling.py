"""Cluster requirements: efficient query plans, a shared directory, and fault tolerance."""

import re
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from gradframe import runtime
from gradframe.jobs.radar import predict_icebergs
from gradframe.kernels.layers import Dense
from gradframe.kernels.losses import squared_error
from gradframe.models.images import classify_digits, load_image_model
from gradframe.models.network import FeedForward, Model
from gradframe.models.tagger import Tagger
from gradframe.operators.numbering import number_rows
from gradframe.plans import batches, language, logs, names, scores, text
from gradframe.plans.inputs import parameters
from gradframe.sources.pixel_csv import get_valid_images
from gradframe.sources.tables import read_table
from gradframe.training.schedule import Adam, Schedule
from gradframe.training.trainer import Trainer, fit_model
from tests.support.frames import assert_rows, get_query_plan, collect_tuples


@pytest.mark.parametrize(
    "query",
    [
        text.tokenize,
        text.vocab_first_seen,
        text.bag_of_words,
        text.cbow_windows,
        text.char_ngrams,
        names.ascii_fold,
        names.group_lines,
        names.generator_examples,
        batches.shuffle_batches,
        batches.ordered_batches,
        scores.class_probabilities,
        scores.run_accuracy_loss,
        logs.loss_curve,
    ],
    ids=lambda query: query.__name__,
)
def test_preprocessing_avoids_python_udfs_cross_joins_and_single_partitions(
    spark, odd_dir, query
):
    plan = get_query_plan(query(spark, odd_dir))
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_scoring_avoids_shuffle_and_parses_each_line_once(spark, odd_dir):
    weights_df = parameters(spark, odd_dir)
    images = get_valid_images(read_table(spark, odd_dir, "digit_lines"))
    digits_plan = get_query_plan(
        classify_digits(images, load_image_model(weights_df, "digit_deep"))
    )
    tags = Tagger.load(weights_df).tag(
        read_table(spark, odd_dir, "tagged_sentences"), ["sentence_id"]
    )
    assert "Exchange" not in digits_plan + get_query_plan(tags)
    assert digits_plan.count("from_json(") == 1


@pytest.mark.parametrize(
    "query",
    [language.tag_sentences, text.embedding_lookup],
    ids=lambda query: query.__name__,
)
def test_token_encoding_and_inference_share_one_map_in_arrow(spark, odd_dir, query):
    assert get_query_plan(query(spark, odd_dir)).count("MapInArrow") == 1


def test_radar_bands_are_checkpointed_once_before_training(
    spark, odd_dir, tmp_path, monkeypatch
):
    scenes = read_table(spark, odd_dir, "radar_scenes")
    checkpointed = []
    checkpoint = type(scenes).checkpoint
    monkeypatch.setattr(
        type(scenes), "checkpoint", lambda df: checkpointed.append(df) or checkpoint(df)
    )
    predict_icebergs(scenes, str(tmp_path), schedule=Schedule(Adam(), batch_size=5))
    assert sum(bool({"band_1", "image"} & set(df.columns)) for df in checkpointed) == 1


def test_exact_holdout_split_avoids_shuffle_and_prunes_columns(spark, odd_dir):
    plan = get_query_plan(batches.holdout_split(spark, odd_dir))
    assert "Exchange" not in plan and "struct<doc_id:bigint,label:string>" in plan


def test_filters_and_limits_are_pushed_down(spark, odd_dir):
    assert "StringContains(path,Old Tarskan)" in get_query_plan(
        names.lookup_rows(spark, odd_dir)
    )
    assert re.search(
        r"WindowGroupLimit .* 5, Partial",
        get_query_plan(names.head_rows(spark, odd_dir)),
    )


def test_ensure_parallelism_is_noop_with_enough_partitions(spark):
    df = spark.range(0, 1000, 1, spark.sparkContext.defaultParallelism + 1)
    assert runtime.ensure_parallelism(df) is df


def test_size_estimates_do_not_compound_across_checkpoints(spark):
    df = spark.range(3)
    for _ in range(8):
        df = runtime.pin(df.join(df, "id"))
    assert (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        < 1 << 63
    )
    assert_rows(df, [(0,), (1,), (2,)])


def mock_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_dir_is_read_from_session_config():
    session = mock_cluster_session(
        {runtime.CHECKPOINT_DIR_SETTING: "hdfs://cluster/shared/"}
    )
    assert runtime.new_scratch_path(session, "x").startswith("hdfs://cluster/shared/x-")


def test_missing_shared_dir_raises_on_cluster():
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_SETTING):
        runtime.get_shared_dir(mock_cluster_session({}))


def fail_first_attempt():
    if (
        TaskContext.get().attemptNumber() == 0
        and TaskContext.get().partitionId() % 3 == 0
    ):
        raise OSError("this failure is made up for the test")


def test_row_numbering_recovers_from_task_failures(spark):
    def flaky_passthrough(record_batches):
        fail_first_attempt()
        yield from record_batches

    df = spark.range(0, 500, 1, 4).mapInArrow(flaky_passthrough, "id bigint")
    numbered_df = number_rows(df, [F.desc("id")]).mapInArrow(
        flaky_passthrough, "id bigint, position bigint"
    )
    assert_rows(numbered_df, [(i, 499 - i) for i in range(500)])


def test_training_recovers_from_task_failures_and_cache_eviction(spark):
    def flaky_loss(outputs, targets):
        fail_first_attempt()
        return squared_error(outputs, targets)

    train_df = spark.range(200).selectExpr(
        "id", "array(sin(id)) AS features", "cos(id) AS label"
    )
    schedule = Schedule(Adam(0.1), batch_size=4, sync_every=4)
    baseline_model, flaky_model = (
        Model.untrained(spark, FeedForward([Dense("out", 1, 1)], loss))
        for loss in (squared_error, flaky_loss)
    )
    expected, log = fit_model(train_df, ["id"], baseline_model, schedule)
    with Trainer(train_df, ["id"], flaky_model, schedule) as trainer:
        for _ in trainer.pauses(4):
            spark.catalog.clearCache()
        assert np.array_equal(trainer.model.weights["out"], expected.weights["out"])
        assert_rows(
            trainer.log().drop("elapsed_s"), collect_tuples(log.drop("elapsed_s"))
        )
