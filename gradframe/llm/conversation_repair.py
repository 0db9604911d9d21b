"""Validate conversations and repair them so that user and assistant turns alternate.

Spark expressions detect faults and apply edits. Only one character per turn is passed to the
aligner in :mod:`gradframe.llm.turn_alignment`. Long conversations are range-sorted and split into
segments. Each segment computes its repair cost between every pair of grammar states. Only those
costs are combined to choose the boundary states, and the segments are then repaired in parallel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradframe import arrow
from gradframe.functions.arrays import collect_in_order, let
from gradframe.llm.stages import semi_join, checkpoint, anti_join
from gradframe.llm.turn_alignment import (
    OTHER_ROLE,
    START,
    UNUSABLE,
    Aligner,
    find_best_path,
    outcome,
)
from gradframe.operators.joins import lookup
from gradframe.operators.numbering import number_rows, with_exclusive_cumsum
from gradframe.runtime import no_broadcast, task_count

SEGMENT_TURNS = 1024
# The turns of a split conversation are numbered in blocks of this many segments.
BLOCK_SEGMENTS = 64
TURN_SORT_COLUMNS = ("turn", "role", "text")
FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")
WHITESPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

OPTIONS_SCHEMA = "options array<struct<after string, last string, cost int>>"
ROUTE_SCHEMA = "conv_id bigint, segment bigint, after string, last string"
EDITS_SCHEMA = (
    "cost bigint, audit string, outcome array<struct<source int, role string>>"
)
DIGEST_SCHEMA = "conv_id bigint, audit string, repaired_sha256 string"


def _validate_turn(turn: Column, is_duplicate: Column) -> Column:
    """Add a ``fault`` field naming the turn's first failed check, or null if it is valid."""
    last_char = F.right(F.rtrim(turn["text"], F.lit(WHITESPACE)), F.lit(1))
    fault = let(
        last_char,
        lambda char: F.when(char == "", "blank")
        .when(is_duplicate, "duplicate")
        .when(~char.isin(*SENTENCE_ENDS), "truncated"),
    )
    return turn.withField("fault", fault)


def _encode_turns() -> Column:
    """Encode a segment's ``turns`` for the aligner, one character per turn."""

    def encode_turn(turn: Column) -> Column:
        initial = F.left(turn["role"], F.lit(1))
        role_code = F.when(initial.isin(*"sua"), initial).otherwise(OTHER_ROLE)
        encoded = F.when(F.isnull(turn["fault"]), role_code)
        return encoded.when(turn["fault"] == "truncated", F.upper(role_code)).otherwise(
            UNUSABLE
        )

    return F.array_join(F.transform("turns", encode_turn), "").alias("spelling")


def _group_as_single_segments(turns: DataFrame) -> DataFrame:
    """Group each bounded-length conversation into a single segment of validated turns."""

    def validate_turns(sorted_turns: Column, dedup_keys: Column) -> Column:
        return F.transform(
            sorted_turns,
            lambda turn, idx: _validate_turn(
                turn, F.array_position(dedup_keys, dedup_keys[idx]) <= idx
            ),
        )

    sorted_turns = F.sort_array(F.collect_list(F.struct(*TURN_SORT_COLUMNS))).alias(
        "turns"
    )
    dedup_keys = F.transform("turns", lambda turn: F.struct(turn["text"], turn["role"]))
    return (
        turns.groupBy("conv_id")
        .agg(sorted_turns)
        .withColumn("turns", let(dedup_keys, partial(validate_turns, F.col("turns"))))
        .withColumns({"segment": F.lit(0).cast("bigint"), "closing": F.lit(True)})
        .withColumns({"before": F.get("turns", -1).dropFields("text", "fault")})
        .withColumns({"after": F.lit(START), "last": F.lit(None).cast("string")})
    )


def _split_into_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Split conversations of any length into segments, with the preceding turn in ``before``."""
    # A unique tiebreaker lets the range sort spread duplicate rows across partitions.
    turns_with_id = checkpoint(
        turns.withColumn("copy", F.monotonically_increasing_id())
    )
    ranked = number_rows(
        turns_with_id, [*TURN_SORT_COLUMNS, "copy"], "rank", by=["conv_id"]
    )
    dedup_key = F.struct("conv_id", "role", F.sha2("text", 256).alias("digest"))
    ranked = ranked.withColumn("said", dedup_key)
    first_ranks = ranked.groupBy("said").agg(
        F.min("rank").alias("first"), F.count("*").alias("n")
    )
    ranked = lookup(
        ranked, checkpoint(first_ranks.filter("n > 1").drop("n")), ["said"], ["rank"]
    )

    turn = _validate_turn(F.struct(*TURN_SORT_COLUMNS), F.col("first") < F.col("rank"))
    turn_segment, next_turn_segment = (
        F.expr(f"(rank + {shift}) div {segment_turns}") for shift in (0, 1)
    )
    prev_turn_segment = F.expr(f"greatest(rank - 1, 0) div {segment_turns}")
    segment = F.col("segment")
    return (
        ranked.withColumn(
            "segment", F.explode(F.sequence(prev_turn_segment, next_turn_segment))
        )
        .groupBy("conv_id", "segment")
        .agg(
            F.array_compact(
                collect_in_order(F.when(segment == turn_segment, turn), "rank")
            ).alias("turns"),
            F.every(segment >= turn_segment).alias("closing"),
            F.max(F.when(segment > turn_segment, F.struct("turn", "role"))).alias(
                "before"
            ),
        )
        .filter(F.size("turns") > 0)
    )


def _group_by_conversation(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[dict]]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    return groupby(rows, lambda row: row["conv_id"])


def _partition_and_sort(segments: DataFrame) -> DataFrame:
    return segments.repartition("conv_id").sortWithinPartitions("conv_id", "segment")


def _list_options(rows: pa.RecordBatch) -> list[list]:
    segment_costs = map(
        Aligner().options, rows["spelling"].to_pylist(), rows["closing"].to_pylist()
    )
    return [
        [
            [
                dict(after=start, last=end, cost=cost)
                for (start, end), cost in costs.items()
            ]
            for costs in segment_costs
        ]
    ]


def _select_routes(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for conv_id, segments in _group_by_conversation(batches):
        options = (
            {(o["after"], o["last"]): o["cost"] for o in s["options"]} for s in segments
        )
        rows = (
            (conv_id, idx, *states)
            for idx, states in enumerate(pairwise(find_best_path(options)))
        )
        for chunk in batched(rows, arrow.MAX_SLICE_VALUES):
            yield arrow.record_batch(list(zip(*chunk)), schema)


def _with_routes(segments: DataFrame) -> DataFrame:
    """Add each segment's optimal start (``after``) and end (``last``) grammar states."""
    encoded = segments.select("conv_id", "segment", "closing", _encode_turns())
    encoded = encoded.repartition(
        task_count(segments.sparkSession), "conv_id", "segment"
    )
    options = arrow.add_columns(
        encoded, _list_options, OPTIONS_SCHEMA, drop=["closing", "spelling"]
    )
    routes = _partition_and_sort(options).mapInArrow(
        partial(_select_routes, arrow.arrow_schema(ROUTE_SCHEMA)), ROUTE_SCHEMA
    )
    key = F.struct("conv_id", "segment").alias("key")
    return segments.select("*", key).join(
        no_broadcast(routes.select(key, "after", "last")), "key"
    )


def _compute_edits(
    schema: pa.Schema, batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]]
) -> Iterator[pa.Array]:
    aligner = Aligner()

    def align_segment(
        encoded_turns: str, is_last: bool, start_state: str, end_state: str | None
    ) -> tuple:
        repairs = aligner.repairs(encoded_turns, is_last, start_state)
        end_state = end_state or min(repairs, key=repairs.get)
        return *repairs[end_state], outcome(
            repairs[end_state].audit, start_state, end_state
        )

    for columns in batches:
        yield pa.array(
            map(align_segment, *(column.to_pylist() for column in columns)),
            pa.struct(schema),
        )


def _repair_segments(segments: DataFrame, split: bool) -> DataFrame:
    schema = arrow.arrow_schema(EDITS_SCHEMA)
    turns = F.col("turns")

    @F.arrow_udf(EDITS_SCHEMA)
    def edits_udf(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        return _compute_edits(schema, batches)

    def get_previous(idx: Column, field: str) -> Column:
        return F.when(idx == 0, F.col("before")[field]).otherwise(
            F.get(turns, idx - 1)[field]
        )

    def count_missing_turns(turn: Column, idx: Column) -> Column:
        prev_number = get_previous(idx, "turn")
        gap = F.try_subtract(turn["turn"] - 1, prev_number)
        return F.when(turn["turn"] > prev_number, gap).otherwise(0)

    def is_illegal_transition(turn: Column, idx: Column) -> Column:
        initials = (
            F.left(role, F.lit(1)) for role in (get_previous(idx, "role"), turn["role"])
        )
        return ~F.concat(*initials).isin(*VALID_ROLE_TRANSITIONS)

    def build_turn(step: Column) -> Column:
        source = F.get(turns, step["source"])
        role = F.coalesce(step["role"], source["role"])
        text = F.coalesce(source["text"], F.lit(""))
        return F.struct(role.alias("role"), text.alias("text"))

    def count_faults(fault_type: str) -> Column:
        matches = F.filter(turns["fault"], lambda fault: fault == fault_type)
        return F.size(matches).cast("bigint").alias(fault_type)

    zero = F.lit(0).cast("bigint")
    return segments.withColumn(
        "edits", edits_udf(_encode_turns(), "closing", "after", "last")
    ).select(
        "conv_id",
        "segment",
        F.lit(split).alias("split"),
        F.aggregate(
            F.transform(turns, count_missing_turns),
            zero,
            lambda acc, x: F.try_add(acc, x),
        ).alias("gaps"),
        *map(count_faults, FAULT_TYPES),
        F.size(F.filter(turns, is_illegal_transition)).cast("bigint").alias("illegal"),
        "edits.cost",
        "edits.audit",
        F.transform("edits.outcome", build_turn).alias("turns"),
    )


def repair_conversations(
    rows: DataFrame, segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Apply minimum-cost edits so each conversation's role initials match ``(s?(ua)+)?``.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``. Only a turn's first fault is counted:
    ``blank``, ``duplicate`` (same role and text as an earlier turn) or ``truncated`` (ends
    mid-sentence). Blank and duplicate turns must be deleted. The edit costs are Keep 0, Rerole to
    user or assistant 3, Insert an empty user or assistant turn 3, and Delete 4. Retaining a
    truncated turn adds 3.

    Returns ``conv_id``, a count per fault type, the ``gaps`` in turn numbers, the number of
    ``illegal`` role transitions, the ``cost``, the ``audit`` string of edit initials (cost ties are
    broken by lowest ASCII order) and the repaired ``turns``. A conversation with more than
    ``segment_turns`` rows is ``split`` into one row per ``segment``. Summing their counts and
    concatenating their audits and turns in order gives exactly the unsplit result.

    Null roles and texts are treated as empty, and texts are never shortened. Null turn numbers sort
    first and create no gap. Ties are broken by role and text, so a repeated row is a duplicate.
    Gap counts that overflow 64 bits are null. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored. Empty input gives empty output.
    """
    if segment_turns < 1:
        raise ValueError("a segment holds at least one turn")
    id_columns = (F.col(name).cast("bigint") for name in ("conv_id", "turn"))
    turns = rows.select(*id_columns, "role", "text").fillna("", ["role", "text"])
    key = F.struct("conv_id").alias("key")
    oversized_keys = checkpoint(
        turns.groupBy(key).count().filter(F.col("count") > segment_turns).select("key")
    )
    if oversized_keys.isEmpty():
        return _repair_segments(_group_as_single_segments(turns), split=False)
    segments = _with_routes(
        checkpoint(
            _split_into_segments(semi_join(turns, key, oversized_keys), segment_turns)
        )
    )
    unsplit_df = _repair_segments(
        _group_as_single_segments(anti_join(turns, key, oversized_keys)), split=False
    )
    return unsplit_df.union(_repair_segments(segments, split=True))


def explode_repaired_turns(repaired: DataFrame) -> DataFrame:
    """Explode :func:`repair_conversations` output to ``conv_id``, ``turn``, ``role`` and ``text``.

    This is the schema used to store and format conversations. Turns are numbered consecutively
    from 0 across segments, which requires a shuffle only for split conversations. A conversation
    whose turns were all deleted has no rows. A null ``conv_id`` is treated like any other id.
    """
    segments = checkpoint(repaired.select("conv_id", "segment", "split", "turns"))
    block = F.expr(f"segment div {BLOCK_SEGMENTS}")
    split_df = segments.filter("split").withColumns(
        {"key": F.struct("conv_id"), "block": block}
    )
    split_df = with_exclusive_cumsum(
        split_df, F.size("turns"), "before", ["key"], "block", "segment"
    )
    unsplit_df = segments.filter("NOT split").selectExpr(
        "conv_id", "0L AS before", "turns"
    )
    with_offsets = unsplit_df.union(split_df.select(unsplit_df.columns))
    turns = with_offsets.select("conv_id", "before", F.posexplode("turns"))
    return turns.select(
        "conv_id", (F.col("before") + F.col("pos")).alias("turn"), "col.*"
    )


def _hash_segments(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash each conversation's segments incrementally, since SHA-256 cannot be parallelized."""
    for conv_id, segments in _group_by_conversation(batches):
        digest = hashlib.sha256()
        audits = []
        separator = ""
        for segment in segments:
            audits.append(segment["audit"])
            if segment["lines"]:
                digest.update(f"{separator}{segment['lines']}".encode())
                separator = "\n"
        yield arrow.record_batch(
            [[conv_id], ["".join(audits)], [digest.hexdigest()]], schema
        )


def build_repair_report(
    repaired: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Report each conversation's ``COUNT_COLUMNS``, ``audit`` and a digest of its repaired turns.

    A ``conv_id`` that is in ``expected`` but has no turns is reported as an empty conversation.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws(":", turn["role"], turn["text"])
    )
    segments = repaired.withColumn("lines", F.array_join(lines, "\n"))
    report = segments.filter("NOT split").select(
        "conv_id",
        *COUNT_COLUMNS,
        "audit",
        F.sha2("lines", 256).alias("repaired_sha256"),
    )
    split_df = segments.filter("split").drop("turns")
    if not split_df.select("conv_id").isEmpty():
        split_df = checkpoint(split_df)
        key = F.struct("conv_id").alias("key")
        texts = _partition_and_sort(
            split_df.select("conv_id", "segment", "audit", "lines")
        )
        digests = texts.mapInArrow(
            partial(_hash_segments, arrow.arrow_schema(DIGEST_SCHEMA)), DIGEST_SCHEMA
        )
        sums = (
            F.when(F.count(c) == F.count("*"), F.try_sum(c)).alias(c)
            for c in COUNT_COLUMNS
        )
        split_report = digests.select("*", key).join(
            no_broadcast(split_df.groupBy(key).agg(*sums)), "key"
        )
        report = report.unionByName(split_report.drop("key"))
    if expected is None:
        return report
    key = F.struct(F.col("conv_id").cast("bigint").alias("conv_id")).alias("key")
    full_report = report.select("*", key).join(
        no_broadcast(expected.select(key).distinct()), "key", "full"
    )
    defaults = dict.fromkeys(COUNT_COLUMNS, 0) | dict(
        audit="", repaired_sha256=hashlib.sha256().hexdigest()
    )
    return full_report.select("key.conv_id", *defaults).fillna(defaults)
