"""Tests for chat formatting. All chat turns defined here are synthetic."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

import pytest

from gradframe.llm.chat import format_conversations
from gradframe.llm.chat_digests import compute_conversation_digests
from tests.llm.support import assert_no_python_udfs, table, with_columns
from tests.support.frames import assert_rows, read_stored_rows, collect_tuples

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def expected_digests(rows):
    rows = sorted(
        (conv_id, turn is None, turn, role or "", text or "")
        for conv_id, turn, role, text in rows
    )
    for conv_id, turns in groupby(rows, key=lambda row: row[0]):
        turns = [row[3:] for row in turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript_digest, loss_digest = (
            hashlib.sha256(t.encode()).hexdigest() for t in (transcript, loss_text)
        )
        yield conv_id, len(turns), transcript_digest, len(loss_text), loss_digest


def test_consecutive_same_role_turns_are_merged_and_masked(spark):
    rows = [(1, 2, "assistant", "b<"), (1, 0, "user", "😀"), (1, 1, "assistant", "a")]
    [(*metadata, formatted, spans)] = collect_tuples(
        format_conversations(table(spark, rows, TURN_SCHEMA))
    )
    assert metadata == [1, 0, False]
    assert formatted == (
        "<turn><role>user</role>😀</turn>\n<turn><role>assistant</role>a<next/>b&lt;</turn>\n"
    )
    assert [formatted[span["start"] : span["end"]] for span in spans] == ["a", "b&lt;"]


def test_sample_and_adversarial_turns_round_trip(spark, sample_dir):
    rng = random.Random(0)
    fragments = ["</turn>\n", "<turn><role>", "</role>", "<next/>"]
    fragments += ["&", "lt;", "&amp;", "\\", "\ufeff", "😀"]
    roles = ["user", "assistant", "assistant", None, "", "</role>"]
    rows = [
        tuple(row.values()) for row in read_stored_rows(sample_dir, "conversations")
    ]
    for _ in range(600):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 5))) or None
        conv_id, turn = -rng.randint(1, 60), rng.choice([None, *range(6)])
        rows.append((conv_id, turn, rng.choice(roles), text))
    rows += rows[-50:] + [(-99, 0, "assistant", "é<" * 500_000)]
    rows += [(-100, turn, roles[turn % 3], f"é{turn}") for turn in range(30_000)]
    turns_df = with_columns(
        table(spark, rows, TURN_SCHEMA),
        "turns",
        "segment",
        "key",
        "row",
        "copy",
        "rank",
    )
    assert_rows(
        compute_conversation_digests(turns_df).drop("formatted_chars"),
        expected_digests(rows),
    )
    assert_no_python_udfs(format_conversations(turns_df))


def test_splits_long_conversation_into_segments(spark):
    rows = [
        (None, turn, ["user", "assistant"][turn % 2], str(turn)) for turn in range(10)
    ]
    turns_df = table(spark, rows, TURN_SCHEMA)
    segments_df = format_conversations(turns_df, segment_turns=4)
    segments = sorted(collect_tuples(segments_df.select("segment", "formatted")))
    assert [segment for segment, _ in segments] == [0, 1, 2]
    assert (
        "".join(text for _, text in segments)
        == format_conversations(turns_df).first().formatted
    )


def test_segment_size_is_bounded_with_sparse_duplicate_or_null_turn_numbers(spark):
    sparse_rows = [(1, turn * 10**12, "user", "hi") for turn in range(4)]
    duplicate_rows = 10 * [(2, 7, "user", "hi")]
    null_turn_rows = 5 * [(3, None, "user", "hi")]
    turns_df = table(spark, sparse_rows + duplicate_rows + null_turn_rows, TURN_SCHEMA)
    segments_df = format_conversations(turns_df, segment_turns=4).drop("loss_spans")
    sizes = [(1, 0, False, 4), (2, 0, True, 4), (2, 1, True, 4), (2, 2, True, 2)]
    sizes += [(3, 0, True, 4), (3, 1, True, 1)]
    open_tag = "<turn><role>user</role>"
    close_tag = "</turn>\n"
    delimiters = [
        (open_tag, close_tag),
        (open_tag, ""),
        ("<next/>", ""),
        ("<next/>", close_tag),
    ]
    delimiters += [(open_tag, ""), ("<next/>", close_tag)]
    expected = [
        (*metadata, prefix + "<next/>".join(n_turns * ["hi"]) + suffix)
        for (*metadata, n_turns), (prefix, suffix) in zip(sizes, delimiters)
    ]
    assert_rows(segments_df, expected)


@pytest.mark.parametrize("segment_turns", [1, 3])
def test_text_and_loss_mask_are_independent_of_segment_size(spark, segment_turns):
    roles = ["user", *7 * ["assistant"], None, "", "user", "user", "assistant"]
    rows = [
        (None, turn, role, f"<{turn}" * (turn % 3)) for turn, role in enumerate(roles)
    ]
    turns_df, text, spans = table(spark, rows, TURN_SCHEMA), "", []
    segments = format_conversations(turns_df, segment_turns=segment_turns).collect()
    for segment in sorted(segments, key=lambda row: row.segment):
        spans += [
            (len(text) + span.start, len(text) + span.end)
            for span in segment.loss_spans
        ]
        text += segment.formatted
    unsegmented = format_conversations(turns_df).first()
    assert text == unsegmented.formatted
    assert spans == [(span.start, span.end) for span in unsegmented.loss_spans]


def test_empty_table(spark):
    assert_rows(compute_conversation_digests(table(spark, [], TURN_SCHEMA)), [])
