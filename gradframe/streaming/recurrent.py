"""Streaming updates of each sequence's recurrent state.

A keyed stateful operator would send all new readings of a sequence to one task. Instead, each
micro-batch runs the parallel scan in ``operators.sequences``, reading one version of a state table
and writing the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gradframe.arrow import dataframe_from_rows
from gradframe.functions.arrays import all_finite
from gradframe.jobs.sequences import state_table
from gradframe.models.sequences import Recurrence
from gradframe.operators.readings import ARRIVAL_ORDER
from gradframe.operators.sequences import final_states, scan_sequences, sort_sequences
from gradframe.runtime import pin
from gradframe.sources.snapshots import SnapshotTable
from gradframe.streaming.feeds import read_feed, start

RESULT_SCHEMA = (
    "reading_id bigint, seq_id bigint, step bigint, arrived_at timestamp, is_late boolean, "
    "state array<double>"
)
# The latest reading in arrival order as of each batch, with its arrival time in microseconds.
HIGH_WATER_MARK_SCHEMA = "arrived bigint, reading_id bigint"


def _filter_new_readings(
    readings: DataFrame, batch_id: int, results: SnapshotTable, output: str
) -> DataFrame:
    """Return the readings past the previous high-water mark and record the new mark.

    All other readings must be duplicates of processed ones. Duplicates share an arrival time, so
    only the results from that time onward are read to check this.
    """
    mark_table = SnapshotTable(
        readings.sparkSession, f"{output}/marks", HIGH_WATER_MARK_SCHEMA
    )
    arrival_key = F.struct(F.unix_micros("arrived_at").alias("arrived"), "reading_id")
    min_arrival, max_arrival = readings.agg(
        F.min(arrival_key), F.max(arrival_key)
    ).first()
    high_water_mark = mark_table.read(before=batch_id).first()
    start_batch_id = batch_id
    if min_arrival and high_water_mark and min_arrival <= high_water_mark:
        while (
            earlier_mark := mark_table.read(before=start_batch_id).first()
        ) and min_arrival <= earlier_mark:
            start_batch_id -= 1
        is_old = arrival_key <= F.struct(
            *(F.lit(value).cast("bigint") for value in high_water_mark)
        )
        processed = results.read_all(before=batch_id, since=start_batch_id)
        if (
            unmatched_row := readings.filter(is_old)
            .join(processed, "reading_id", "left_anti")
            .first()
        ):
            raise ValueError(
                f"reading {unmatched_row.reading_id} was delivered out of arrival order"
            )
        readings = readings.filter(~is_old)
    new_mark_rows = sorted(filter(None, [high_water_mark, max_arrival]))[-1:]
    mark_table.write(
        dataframe_from_rows(
            readings.sparkSession, new_mark_rows, HIGH_WATER_MARK_SCHEMA
        ),
        batch_id,
    )
    return readings


def score_micro_batch(
    batch_df: DataFrame, batch_id: int, machine: Recurrence, output: str
) -> None:
    """Score a micro-batch from the state written by earlier batches. Replays are idempotent."""
    states = state_table(batch_df.sparkSession, f"{output}/states")
    results = SnapshotTable(batch_df.sparkSession, f"{output}/results", RESULT_SCHEMA)
    readings = _filter_new_readings(
        pin(batch_df.dropDuplicates(["reading_id"])), batch_id, results, output
    )
    previous_states = states.read(before=batch_id, near=readings) if batch_id else None
    scanned = scan_sequences(
        sort_sequences(readings, ARRIVAL_ORDER, previous_states), machine
    )
    results.write(scanned.drop("is_last"), batch_id)
    states.upsert(
        pin(final_states(results.read(before=batch_id + 1), previous_states)), batch_id
    )


def start_recurrent_states(
    spark: SparkSession,
    feed: str,
    output: str,
    machine: Recurrence,
    keep_running: bool = False,
) -> StreamingQuery:
    """Score each valid reading exactly once, in arrival order.

    A reading whose sequence has already reached its step is flagged as late and leaves the state
    unchanged. Deliveries must be published atomically and in arrival order; within a delivery,
    files and rows may be in any order. An unseen reading behind the high-water mark fails the job.
    """
    readings = read_feed(spark, feed, "sequence_steps", ordered=True)
    valid_readings = readings.filter(all_finite("x", machine.layer.inputs))
    writer = valid_readings.drop("target").writeStream.foreachBatch(
        lambda batch_df, batch_id: score_micro_batch(
            batch_df, batch_id, machine, output
        )
    )
    return start(spark, writer, output, keep_running)


def read_recurrent_states(spark: SparkSession, output: str) -> DataFrame:
    """Read all scored readings, each with its ``is_late`` flag and resulting ``state``."""
    return (
        SnapshotTable(spark, f"{output}/results", RESULT_SCHEMA)
        .read_all()
        .drop("arrived_at")
    )
