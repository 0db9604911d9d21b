"""Compare conversation repair with a brute-force search. All turns defined here are synthetic."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from gradframe.llm import conversation_repair, turn_alignment
from gradframe.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from gradframe.llm.turn_alignment import Aligner, find_best_path
from tests.llm.support import table, with_columns
from tests.support.frames import assert_rows, read_stored_rows, collect_tuples

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES_BY_CODE = {"s": "system", "u": "user", "a": "assistant", "x": "tool", "-": "user"}


def brute_force_repair(turns):
    """Search all edit sequences for ``(role, text, fault)`` turns, by cost, then audit string."""
    queue, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, index, role_codes, repaired = heapq.heappop(queue)
        if index == len(turns) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, audit, repaired
        if (index, role_codes[-1:]) in visited or not re.fullmatch(
            "s?(ua)*u?", role_codes
        ):
            continue
        visited.add((index, role_codes[-1:]))
        edits = [(3, "I", 0, name, "") for name in ("user", "assistant")]
        for role, text, fault in turns[index : index + 1]:
            heapq.heappush(
                queue, (cost + 4, audit + "D", index + 1, role_codes, repaired)
            )
            if fault in (None, "truncated"):
                edits += [(3 * bool(fault), "K", 1, role, text)]
                edits += [
                    (3 + 3 * bool(fault), "R", 1, name, text)
                    for name in ("user", "assistant")
                ]
        for edit_cost, edit, step, role, text in edits:
            next_state = role_codes + (role or "?")[0], (*repaired, f"{role}:{text}")
            heapq.heappush(
                queue, (cost + edit_cost, audit + edit, index + step, *next_state)
            )


def brute_force_report(rows, expected_ids=()):
    for conv_id in {*expected_ids, *(row[0] for row in rows)}:
        conv_rows = [
            (turn, role or "", text or "")
            for key, turn, role, text in rows
            if key == conv_id
        ]
        conv_rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
        turns, seen = [], set()
        for _, role, text in conv_rows:
            last_char = text.rstrip(" \t\n\v\f\r")[-1:]
            fault_flags = {"blank": not last_char, "duplicate": (role, text) in seen}
            fault_flags["truncated"] = last_char not in ".!?"
            turns.append(
                (
                    role,
                    text,
                    next((fault for fault in fault_flags if fault_flags[fault]), None),
                )
            )
            seen.add((role, text))
        turn_numbers, (cost, audit, repaired) = {row[0] for row in conv_rows} - {
            None
        }, brute_force_repair(turns)
        yield (
            conv_id,
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *(
                [t[2] for t in turns].count(fault)
                for fault in ("blank", "duplicate", "truncated")
            ),
            sum(
                a[0][:1] + b[0][:1] not in ("su", "ua", "au")
                for a, b in pairwise(turns)
            ),
            cost,
            audit,
            hashlib.sha256("\n".join(repaired).encode()).hexdigest(),
        )


def repair_from_role_codes(role_codes):
    faults = (
        "blank" if c == "-" else "truncated" if c.isupper() else None
        for c in role_codes
    )
    return brute_force_repair(
        [(ROLES_BY_CODE[c.lower()], "", fault) for c, fault in zip(role_codes, faults)]
    )[:2]


def test_aligner_matches_brute_force_on_all_short_conversations():
    aligner = Aligner()
    for role_codes in (
        "".join(turns) for n in range(5) for turns in product("suaxSUA-", repeat=n)
    ):
        assert min(aligner.repairs(role_codes).values()) == repair_from_role_codes(
            role_codes
        ), role_codes


@pytest.mark.parametrize("block_turns", [1, 3, 16, 99])
def test_repair_is_independent_of_block_size_and_segmentation(monkeypatch, block_turns):
    monkeypatch.setattr(turn_alignment, "BLOCK_TURNS", block_turns)
    rng, aligner = random.Random(0), Aligner()
    for _ in range(60):
        alphabet = rng.sample([*"suaxSUAX-", "ua", "uaua"], rng.randint(1, 5))
        role_codes = "".join(rng.choices(alphabet, k=rng.randint(1, 25)))
        assert min(aligner.repairs(role_codes).values()) == repair_from_role_codes(
            role_codes
        ), role_codes
        offsets = range(0, len(role_codes), 4)
        segments = [
            (role_codes[start : start + 4], start == offsets[-1]) for start in offsets
        ]
        transitions = pairwise(
            find_best_path(aligner.options(*segment) for segment in segments)
        )
        audits = (
            aligner.repairs(*segment, src)[dst].audit
            for segment, (src, dst) in zip(segments, transitions)
        )
        assert "".join(audits) == repair_from_role_codes(role_codes)[1], role_codes


def malformed_rows():
    rng = random.Random(1)
    roles = ["user", "assistant"] * 4 + ["system", "agent", "User", "tool", "", None]
    texts = ["Yes.", "Why?\n", "cut off", "é! ", " \t\x0b", "", None]
    for conv_id in [None, *range(60)]:
        for _ in range(rng.choice([1, 2, 3, 5, 6, 10, 40])):
            turn = rng.choice([None, *range(-3, 30)])
            text = rng.choice([*texts, *(f"Line {rng.random()}." for _ in range(9))])
            yield from [(conv_id, turn, rng.choice(roles), text)] * rng.choice(
                [1, 1, 1, 2]
            )


@pytest.mark.parametrize("segment_turns", [1, 5, 1024])
def test_repairs_malformed_conversations_at_any_segment_size(spark, segment_turns):
    rows = list(malformed_rows())
    turns_df = with_columns(
        table(spark, rows, TURN_SCHEMA), "turns", "segment", "rank", "key", "cost"
    )
    expected_ids_df = table(spark, [(3,), (777,), (777,)], "conv_id int")
    report_df = build_repair_report(
        repair_conversations(turns_df, segment_turns), expected_ids_df
    )
    assert_rows(report_df, brute_force_report(rows, [777]))


def test_sample_matches_brute_force(spark, sample_dir):
    rows = [
        tuple(row.values()) for row in read_stored_rows(sample_dir, "conversations")
    ]
    repaired_df = repair_conversations(
        spark.read.parquet(f"{sample_dir}/conversations.parquet")
    )
    assert_rows(build_repair_report(repaired_df), brute_force_report(rows))


def test_repair_preserves_long_texts_and_nonstandard_roles(spark):
    long_text = "word " * 300_000 + "end."
    turns = [
        ("system", "Brief."),
        ("agent", long_text),
        ("user", "Hi."),
        ("user", " "),
        ("tool", "4!"),
    ]
    turn_numbers = [-(2**63), 1, 2, 3, 2**63 - 1]
    rows = [(1, number, *turn) for number, turn in zip(turn_numbers, turns)]
    [row] = repair_conversations(table(spark, rows, TURN_SCHEMA)).collect()
    assert (row.gaps, row.cost, row.audit) == (None, 10, "KIKKDR")
    expected = [turns[0], ("user", ""), turns[1], turns[2], ("assistant", "4!")]
    assert list(map(tuple, row.turns)) == expected


def test_single_large_conversation_is_repaired_in_bounded_segments(spark):
    rng = random.Random(2)
    roles = [
        ROLES_BY_CODE["ua"[n % 2] if rng.random() < 0.9 else "u"] for n in range(1500)
    ]
    rows = [
        (1, n, role, f"Line {rng.randrange(9000)}.") for n, role in enumerate(roles)
    ]
    rows += [(1, 700, "user", "Again.")] * 500
    repaired_df = repair_conversations(
        table(spark, rows, TURN_SCHEMA), segment_turns=100
    )
    assert collect_tuples(
        repaired_df.agg(F.count("*"), F.max(F.size("turns")) <= 201)
    ) == [(20, True)]
    assert_rows(build_repair_report(repaired_df), brute_force_report(rows))


def test_empty_table(spark):
    assert_rows(
        build_repair_report(repair_conversations(table(spark, [], TURN_SCHEMA))), []
    )
    assert_rows(
        explode_repaired_turns(repair_conversations(table(spark, [], TURN_SCHEMA))), []
    )


def test_repaired_turns_are_numbered_consecutively_across_segments(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "BLOCK_SEGMENTS", 3)
    rows = [*malformed_rows(), (777, 0, "user", " ")]
    turns_df = explode_repaired_turns(
        repair_conversations(table(spark, rows, TURN_SCHEMA), segment_turns=5)
    )
    assert turns_df.dtypes == table(spark, [], TURN_SCHEMA).dtypes
    sorted_rows = sorted(turns_df.collect(), key=lambda row: row.turn)
    for conv_id, *_, digest in brute_force_report(rows):
        conv_rows = [row for row in sorted_rows if row.conv_id == conv_id]
        assert [row.turn for row in conv_rows] == list(range(len(conv_rows)))
        transcript = "\n".join(f"{row.role}:{row.text}" for row in conv_rows)
        assert hashlib.sha256(transcript.encode()).hexdigest() == digest
