"""Format conversations as training text with a loss mask, and parse them, using Spark expressions.

Consecutive turns with the same role become ``<turn><role>user</role>first<next/>second</turn>``
followed by a newline. ``&`` and ``<`` are escaped in roles and texts to prevent tag injection.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradframe.functions.arrays import indices
from gradframe.llm.spans import pieces, prefix_scan, span
from gradframe.llm.stages import semi_join, checkpoint, anti_join
from gradframe.operators.numbering import number_rows
from gradframe.runtime import no_broadcast

OPEN = "<turn><role>"
ROLE_END = "</role>"
NEXT = "<next/>"
CLOSE = "</turn>\n"
ENTITIES = (("&", "&amp;"), ("<", "&lt;"))
SEGMENT_TURNS = 4096
TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")
# Whether a segment's first run started in an earlier segment, and its last continues in the next.
BOUNDARY_FLAGS = ("resumes", "goes_on")


def _escape(text: Column) -> Column:
    for char, entity in ENTITIES:
        text = F.replace(text, F.lit(char), F.lit(entity))
    return text


def _unescape(text: Column) -> Column:
    for char, entity in reversed(ENTITIES):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def _is_run_start(turns: Column, idx: Column) -> Column:
    return ~turns[idx]["role"].eqNullSafe(F.get(turns, idx - 1)["role"])


def _render(turns: Column, run_starts: Column) -> Column:
    def render_run(start: Column, run_idx: Column) -> Column:
        size = F.coalesce(F.get(run_starts, run_idx + 1), F.size(turns)) - start
        texts = F.array_join(F.slice(turns, start + 1, size)["text"], NEXT)
        header = F.concat(F.lit(OPEN), turns[start]["role"], F.lit(ROLE_END))
        prefix = F.when((start == 0) & F.col("resumes"), NEXT).otherwise(header)
        suffix = F.when(
            (start + size == F.size(turns)) & F.col("goes_on"), ""
        ).otherwise(CLOSE)
        return F.concat(prefix, texts, suffix)

    return F.array_join(F.transform(run_starts, render_run), "")


def _loss_spans(turns: Column, trained_roles: Sequence[str]) -> Column:
    def get_rendered_length(turn: Column, idx: Column) -> Column:
        header_len = F.when(idx > 0, len(CLOSE)).otherwise(0) + len(OPEN + ROLE_END)
        starts_run = _is_run_start(turns, idx) & ((idx > 0) | ~F.col("resumes"))
        markup_len = F.when(starts_run, header_len + F.length(turn["role"])).otherwise(
            len(NEXT)
        )
        return markup_len + F.length(turn["text"])

    def get_loss_span(turn: Column, end: Column) -> Column:
        is_trained = turn["role"].isin([_escape(F.lit(role)) for role in trained_roles])
        return F.when(is_trained, span(end - F.length(turn["text"]), end))

    ends = prefix_scan(F.transform(turns, get_rendered_length), operator.add)
    return F.array_compact(F.zip_with(turns, ends, get_loss_span))


def _with_boundary_flags(ranked: DataFrame, segment_turns: int) -> DataFrame:
    """Add ``BOUNDARY_FLAGS`` to each turn by comparing roles across its segment's boundaries."""
    join_keys = ["key", "segment"]
    segment_pos = F.col("rank") % segment_turns
    first_turns = ranked.filter(segment_pos == 0).select(*join_keys, "role")
    last_turns = ranked.filter(segment_pos == segment_turns - 1).withColumn(
        "segment", F.col("segment") + 1
    )
    resuming = first_turns.join(
        no_broadcast(last_turns), [*join_keys, "role"], "semi"
    ).drop("role")
    continuing = resuming.withColumn("segment", F.col("segment") - 1)
    for flag, segments in zip(BOUNDARY_FLAGS, (resuming, continuing)):
        ranked = ranked.join(
            no_broadcast(segments.withColumn(flag, F.lit(True))), join_keys, "left"
        )
    return ranked.fillna(False, BOUNDARY_FLAGS)


def _assign_segments(df: DataFrame, segment_turns: int) -> DataFrame:
    """Assign each turn its ``segment``, ``BOUNDARY_FLAGS`` and conversation's ``split`` flag."""
    turns = df.select(
        "conv_id", F.isnull("turn").alias("unnumbered"), "turn", "role", "text"
    )
    turns = turns.fillna("", ["role", "text"])
    key = F.struct("conv_id").alias("key")
    oversized_keys = checkpoint(
        turns.groupBy(key).count().filter(F.col("count") > segment_turns).select("key")
    )
    unsplit_columns = {"segment": F.lit(0).cast("bigint"), "split": F.lit(False)}
    unsplit_columns |= dict.fromkeys(BOUNDARY_FLAGS, F.lit(False))
    if oversized_keys.isEmpty():
        return turns.withColumns(unsplit_columns)
    # A unique tiebreaker lets the range sort spread duplicate rows across partitions.
    oversized_turns = checkpoint(
        semi_join(turns, key, oversized_keys).withColumn(
            "copy", F.monotonically_increasing_id()
        )
    )
    ranked = number_rows(
        oversized_turns, [*TURN_SORT_COLUMNS, "copy"], "rank", by=["conv_id"]
    )
    ranked = ranked.withColumns(
        {"key": key, "segment": F.floor(F.col("rank") / segment_turns)}
    )
    split_df = _with_boundary_flags(ranked, segment_turns).withColumn(
        "split", F.lit(True)
    )
    split_df = split_df.select(*turns.columns, *unsplit_columns)
    return (
        anti_join(turns, key, oversized_keys)
        .withColumns(unsplit_columns)
        .unionByName(split_df)
    )


def format_conversations(
    df: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Build a training text per conversation from ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``segment``, ``split``, ``formatted`` and ``loss_spans``. The spans cover
    the text of the trained roles, excluding markup. A conversation with more than ``segment_turns``
    rows is ``split`` into segments of that size, numbered from 0, so no task has to hold an
    unbounded conversation. Gaps and ties in turn numbers do not affect segment boundaries. Runs of
    one role continue across boundaries, so the concatenated text is independent of segment size.

    Null roles and texts are treated as empty, and texts are never truncated. Null turn numbers sort
    last, ties are broken by role and text, and duplicate rows are kept. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored. Empty input gives empty output.
    """
    if segment_turns < 1:
        raise ValueError("a segment holds at least one turn")
    escaped = F.transform(
        F.sort_array(F.collect_list(F.struct(*TURN_SORT_COLUMNS))),
        lambda row: F.struct(
            *(_escape(row[name]).alias(name) for name in ("role", "text"))
        ),
    )
    turns = F.col("turns")
    return (
        _assign_segments(df, segment_turns)
        .groupBy("conv_id", "segment", "split", *BOUNDARY_FLAGS)
        .agg(escaped.alias("turns"))
        .withColumn(
            "runs",
            F.filter(indices(F.size(turns)), lambda idx: _is_run_start(turns, idx)),
        )
        .select(
            "conv_id",
            "segment",
            "split",
            _render(turns, F.col("runs")).alias("formatted"),
            _loss_spans(turns, trained_roles).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a training text back into an array of ``(role, text)`` structs.

    Turns that continue a run from the previous segment have a null role; their actual role is the
    last one named in an earlier segment.
    """

    def parse_run(run: Column) -> Column:
        is_continuation = run.startswith(NEXT)
        role = _unescape(
            F.substr(F.substring_index(run, ROLE_END, 1), F.lit(len(OPEN) + 1))
        )
        role = F.when(~is_continuation, role)
        body = F.when(is_continuation, F.substr(run, F.lit(len(NEXT) + 1)))
        texts = F.split(body.otherwise(F.substring_index(run, ROLE_END, -1)), NEXT)
        return F.transform(
            texts,
            lambda text: F.struct(role.alias("role"), _unescape(text).alias("text")),
        )

    return F.flatten(
        F.transform(F.array_remove(F.split(formatted, CLOSE), ""), parse_run)
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the concatenated, unescaped text covered by the loss mask."""
    return _unescape(F.array_join(pieces(formatted, loss_spans), ""))
