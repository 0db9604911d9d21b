"""Tests for streaming queries across restarts, batch replays and duplicate deliveries."""

from functools import partial

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from gradframe.models.images import load_image_model
from gradframe.models.names import NameClassifier
from gradframe.models.sequences import Recurrence
from gradframe.plans import images
from gradframe.plans.inputs import parameters
from gradframe.plans.scores import RUN_CONFUSION_SQL
from gradframe.streaming import monitoring, recurrent, scoring
from gradframe.streaming.feeds import BATCH_BYTES_SETTING
from tests.support import by_hand, odd_tables
from tests.support.frames import (
    assert_matches_sql,
    assert_rows,
    settings,
    collect_tuples,
)


class StreamHarness:
    """Manage a source directory and run the streaming job that reads it."""

    def __init__(self, spark, base_dir, table, start):
        self.spark = spark
        self.table = table
        self.start = start
        self.files = base_dir / "feed"
        self.commits = base_dir / "out/checkpoint/commits"
        self.output = str(base_dir / "out")
        self.files.mkdir()

    def deliver(self, rows, files=1):
        for shard in range(files):
            file_index = len(list(self.files.iterdir()))
            odd_tables.write_rows(
                rows[shard::files], self.table, self.files / f"{file_index}.parquet"
            )
        self.start(self.spark, str(self.files), self.output).awaitTermination()

    def crash_before_last_commit(self):
        """Simulate a crash after the last batch was written but before its checkpoint commit."""
        last_batch_id = max(int(path.name) for path in self.commits.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (self.commits / name).unlink(missing_ok=True)


def make_edge_case_rows(table):
    return getattr(odd_tables, table)(np.random.default_rng(1))


def test_loss_curve_points_are_inserted_updated_and_deleted(spark, tmp_path):
    stream = StreamHarness(
        spark, tmp_path, "training_log", partial(monitoring.start_loss_curve, every=2)
    )

    def deliver_and_read_curve(*entries):
        timestamp = odd_tables.at(0)
        stream.deliver(
            [
                (2**60 + id_offset, 7, 0, step, 9, loss, 0.0, 0, 0, timestamp)
                for id_offset, step, loss in entries
            ]
        )
        return monitoring.read_loss_curve(spark, stream.output)

    assert_rows(
        deliver_and_read_curve((1, 1, 1.0), (5, 2, 3.0), (6, 3, 8.0)), [(7, 0, 2, 2.0)]
    )
    stream.crash_before_last_commit()
    assert_rows(
        deliver_and_read_curve((4, 2, 99.0), (7, 4, 2.0), (8, 1, 5.0)),
        [(7, 0, 2, 4.0), (7, 1, 4, 5.0)],
    )
    assert_rows(deliver_and_read_curve((9, 2, None), (5, 2, 3.0)), [(7, 1, 4, 5.0)])


def test_confusion_counts_ignore_redelivered_rows(spark, odd_dir, tmp_path):
    stream = StreamHarness(
        spark, tmp_path, "class_scores", monitoring.start_confusion_counts
    )
    rows = make_edge_case_rows("class_scores")
    stream.deliver(rows[1::2])
    stream.crash_before_last_commit()
    stream.deliver(rows)
    counts = monitoring.read_confusion_counts(spark, stream.output)
    assert_matches_sql(counts, RUN_CONFUSION_SQL, odd_dir)


@pytest.fixture
def machine(spark, odd_dir):
    return Recurrence.load_lstm(parameters(spark, odd_dir))


@pytest.fixture
def readings_feed(spark, tmp_path, machine):
    start = partial(recurrent.start_recurrent_states, machine=machine)
    return StreamHarness(spark, tmp_path, "sequence_steps", start)


def test_states_persist_across_restarts_and_replays_at_any_batch_size(
    spark, odd_dir, machine, readings_feed
):
    rows = sorted(
        make_edge_case_rows("sequence_steps"), key=lambda row: (row[3], row[0])
    )
    with settings(spark, {BATCH_BYTES_SETTING: 1}):
        readings_feed.deliver(rows[:1])
        readings_feed.deliver(rows[1:300][::-1], files=3)
        readings_feed.crash_before_last_commit()
        readings_feed.deliver(rows[:1] + rows[250:], files=4)
    result_df = recurrent.read_recurrent_states(spark, readings_feed.output)
    assert_rows(
        result_df.withColumn("state", machine.hidden()),
        by_hand.states_on_arrival(odd_dir),
    )


def test_micro_batch_is_incremental_and_rejects_out_of_order_readings(
    readings_feed, tmp_path
):
    def make_reading(reading_id, seq_id):
        return (
            reading_id,
            seq_id,
            reading_id,
            odd_tables.at(reading_id),
            [1.0, 2.0, 3.0],
            None,
        )

    readings_feed.deliver([make_reading(i, i) for i in range(50)])
    readings_feed.deliver([make_reading(60, 7)])
    # Deliberately corrupt the old results so that any batch that reads them fails.
    for old_result in tmp_path.glob("out/results/v0000000000-*/*.parquet"):
        old_result.write_bytes(b"unreadable")
    readings_feed.deliver([make_reading(60, 7), make_reading(70, 7)])
    versions = sorted(tmp_path.glob("out/states/v*"))
    assert [
        readings_feed.spark.read.parquet(str(path)).count() for path in versions
    ] == [50, 1, 1]
    with pytest.raises(
        StreamingQueryException, match="reading 65 .* out of arrival order"
    ):
        readings_feed.deliver([make_reading(65, 8), make_reading(80, 8)])


def test_invalid_lines_are_quarantined_and_valid_lines_are_labelled(
    spark, odd_dir, tmp_path
):
    model = load_image_model(parameters(spark, odd_dir), "digit_deep")
    stream = StreamHarness(
        spark, tmp_path, "digit_lines", partial(scoring.start_digit_labels, model=model)
    )
    rows = make_edge_case_rows("digit_lines")
    stream.deliver(rows[::2])
    stream.crash_before_last_commit()
    stream.deliver(rows[1::2])
    batch_results = collect_tuples(images.score_digits(spark, odd_dir).drop("actual"))
    assert_rows(scoring.read_digit_labels(spark, stream.output), batch_results)
    labelled_keys = {row[:2] for row in batch_results}
    invalid_rows = [
        (*row[:2], row[3])
        for row in rows
        if row[1] > 0 and row[3] and row[:2] not in labelled_keys
    ]
    invalid_rows += [
        (*row[:2], row[3])
        for row in rows
        if row[1] == 0 and not row[3].startswith("label")
    ]
    assert_rows(
        scoring.read_rejected_lines(spark, stream.output).drop("status"), invalid_rows
    )


def test_each_request_is_scored_exactly_once(spark, odd_dir, tmp_path):
    classifier = NameClassifier.load(parameters(spark, odd_dir))
    start = partial(scoring.start_name_answers, classifier=classifier)
    stream = StreamHarness(spark, tmp_path, "name_requests", start)
    rows = [
        (i, odd_tables.at(i), name, None, None)
        for i, name in enumerate(["Zoë", "9", None])
    ]
    stream.deliver(rows[:1])
    stream.crash_before_last_commit()
    stream.deliver(rows * 2)
    class_index, probability = by_hand.best(
        by_hand.Saved(odd_dir, "name_rnn").name_scores("Zoe")
    )
    predictions = sorted(
        collect_tuples(scoring.read_name_predictions(spark, stream.output))
    )
    assert predictions == [
        (0, classifier.categories[class_index], pytest.approx(probability)),
        (1, None, None),
    ]
