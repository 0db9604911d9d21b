"""Tests for disk usage, shuffles and driver-side collection in long-running jobs."""

import time
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from gradframe.models.images import PRESETS
from gradframe.models.network import Model
from gradframe.operators.vocabulary import encode_tokens
from gradframe.runtime import BROADCAST_BYTES_SETTING, get_checkpoint_path
from gradframe.sources.contents import read_contents
from gradframe.sources.files import list_files
from gradframe.sources.labeled_lines import read_lines
from gradframe.training.schedule import Schedule
from gradframe.training.trainer import fit_model
from tests.support.frames import get_query_plan, settings, collect_tuples

NO_BROADCAST_CONF = {BROADCAST_BYTES_SETTING: 1}
WORDS, CLASSES = 3000, 96


@pytest.fixture
def texts(spark):
    token_ids_expr = f"transform(sequence(0L, 39L), at -> (id * 7 + at * at * 13) % {WORDS}) AS token_ids"
    return spark.range(600).selectExpr(
        "id", token_ids_expr, f"int(id % {CLASSES}) AS label_id"
    )


@pytest.fixture
def checkpoints(spark, monkeypatch):
    """Record each checkpointed DataFrame and its source so Spark's ContextCleaner frees neither."""
    df_class, recorded = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        recorded.append((original_checkpoint(df), df))
        return recorded[-1][0]

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return recorded


def collect_embeddings(spark, model):
    return np.array(
        [vector for _, vector in sorted(collect_tuples(model.vector_table(spark)))]
    )


def count_existing_checkpoints(checkpoints):
    return sum(
        Path(urlparse(get_checkpoint_path(df)).path).exists() for df, _ in checkpoints
    )


def list_shuffle_files(spark):
    local_dirs = spark._jsc.env().blockManager().diskBlockManager().localDirsString()
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_list_files_avoids_one_task_per_directory(spark, tmp_path, mounted):
    for i in range(100):
        (tmp_path / str(i)).mkdir()
        (tmp_path / str(i) / "names.txt").write_bytes(b"x" * i)
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    assert sorted(
        size for _, size in collect_tuples(list_files(spark, mounted))
    ) == list(range(100))
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert 100 not in {stage.numTasks for stage in stages}


@pytest.fixture
def listings(spark, monkeypatch):
    """Record every path Spark is asked to list, including duplicates."""
    reader_class, listed_paths = type(spark.read), []
    original_load = reader_class.load

    def load_spy(reader, paths, *args, **kwargs):
        listed_paths.extend(paths)
        return original_load(reader, paths, *args, **kwargs)

    monkeypatch.setattr(reader_class, "load", load_spy)
    return listed_paths


def test_read_lines_lists_files_once(spark, tmp_path, mounted, listings):
    contents = ["Ada\nBo", "", "\ufeff", "\ufeffCy\n"]
    for i, content in enumerate(contents):
        (tmp_path / str(i)).mkdir()
        (tmp_path / str(i) / "names.txt").write_bytes(content.encode())
    lines = [
        (path.split("/")[-2], *rest)
        for path, *rest in collect_tuples(read_lines(spark, mounted))
    ]
    bom_lines = [("2", 0, "\ufeff"), ("3", 0, "\ufeffCy")]
    assert sorted(lines) == [("0", 0, "Ada"), ("0", 1, "Bo"), ("1", 0, ""), *bom_lines]
    assert listings == [mounted]


def test_read_lines_avoids_broadcast_for_small_files(
    spark, tmp_path, mounted, checkpoints
):
    # The names are synthetic test data.
    for i in range(40):
        bom = "\ufeff" * (i % 3 == 0)
        trailing_newline = "\n" * (i % 2)
        (tmp_path / str(i)).write_bytes(
            f"{bom}Ada\r\nBo {i}{trailing_newline}".encode()
        )
    lines_df = read_lines(spark, mounted)
    expected = [
        (f"{mounted}/{i}", 0, "\ufeff" * (i % 3 == 0) + "Ada") for i in range(40)
    ]
    expected += [(f"{mounted}/{i}", 1, f"Bo {i}") for i in range(40)]
    assert sorted(collect_tuples(lines_df)) == sorted(expected)
    plans = [
        get_query_plan(lines_df),
        *(get_query_plan(source_df) for _, source_df in checkpoints),
    ]
    assert not any("Broadcast" in plan for plan in plans)


def test_read_contents_assigns_offsets_without_shuffling_large_chunks(
    spark, tmp_path, mounted
):
    content = b"a line of a long file\n" * 20_000
    (tmp_path / "long.txt").write_bytes(content)
    chunks_df = read_contents(spark, mounted, b"\n").chunks.select("at", "data")
    assert b"".join(data for _, data in sorted(collect_tuples(chunks_df))) == content
    assert "Exchange hashpartitioning" not in get_query_plan(chunks_df)


@pytest.fixture
def collected(spark, monkeypatch):
    """Record the size in bytes of each Arrow table collected to the driver."""
    df_class, sizes = type(spark.range(0)), []
    original_to_arrow = df_class.toArrow

    def to_arrow_spy(df):
        sizes.append((table := original_to_arrow(df)).nbytes)
        return table

    monkeypatch.setattr(df_class, "toArrow", to_arrow_spy)
    return sizes


def optimizer_state_bytes(model, schedule):
    return (
        4
        * schedule.optimizer.slots
        * sum(layer.size for layer in model.weights.values())
    )


@pytest.mark.parametrize("preset", PRESETS)
def test_lane_averaging_collects_single_model_to_driver(spark, collected, preset):
    network, default_schedule = PRESETS[preset]
    [input_col], input_size = network.inputs, (
        11_250 if preset.startswith("radar") else 784
    )
    image_expr = (
        f"transform(sequence(1, {input_size}), at -> sin(at * id)) AS {input_col}"
    )
    images_df = spark.range(64).selectExpr("id", image_expr, "id % 2 AS label")
    schedule = Schedule(default_schedule.optimizer, epochs=1, batch_size=8, lanes=8)
    model, _ = fit_model(images_df, ["id"], Model.untrained(spark, network), schedule)
    assert sum(collected) == pytest.approx(
        optimizer_state_bytes(model, schedule), rel=0.1
    )


def test_large_vocabulary_join_does_not_shuffle_duplicate_tokens(spark):
    texts_df = spark.range(200).selectExpr(
        "id", "array('0', string(id % 9), 'other') AS tokens"
    )
    vocabulary_df = spark.range(9).selectExpr("string(id) AS token", "id AS token_id")
    with settings(spark, NO_BROADCAST_CONF):
        encoded_df = encode_tokens(texts_df, ["id"], vocabulary_df)
    # One exchange for each side of the token join, and one to regroup the result by document.
    assert get_query_plan(encoded_df).count("Exchange") == 3
    assert sorted(collect_tuples(encoded_df)) == [
        (i, [0, i % 9, -1]) for i in range(200)
    ]
