"""Test periodic run detection against a brute-force reference. All periodic texts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradframe.llm import periodic_runs
from gradframe.llm.periodic_runs import (
    collapse_periodic_runs,
    drop_periodic_repeats,
    summarize_periodic_runs,
    find_stable_segments,
)
from tests.llm.support import random_words, table, with_columns
from tests.support.frames import assert_rows, get_query_plan, read_stored_rows


def reference_runs(words, min_words=12):
    periods = {}
    word_ids = np.unique(words, return_inverse=True)[1]
    for period in range(len(words) // 2, 0, -1):
        match_mask = (word_ids[period:] == word_ids[:-period]).tobytes()
        for match in re.finditer(b"\x01+", match_mask):
            if (length := len(match[0]) + period) >= max(min_words, 2 * period):
                periods[match.start(), length] = period
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda r: r[::2]
    )


def reference_digests(doc_id, text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    runs = reference_runs(words)
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    runs_csv = "".join("%d,%d,%d\n" % run for run in runs)
    collapsed_text = " ".join(word for i, word in enumerate(words) if i not in dropped)
    return (
        doc_id,
        len(runs),
        *((*longest, 1000 * longest[1] // longest[2]) if runs else [None] * 4),
        *(
            hashlib.sha256(part.encode()).hexdigest()
            for part in (runs_csv, collapsed_text)
        ),
    )


def reference_segments(words, start, end, min_words):
    counts = Counter(words[start:end])
    singleton_pos = next((i for i in range(start, end) if counts[words[i]] == 1), None)
    if singleton_pos is None:
        return [[start, end]] * (end - start >= min_words)
    parts = (start, singleton_pos), (singleton_pos + 1, end)
    return [
        segment
        for part in parts
        for segment in reference_segments(words, *part, min_words)
    ]


@pytest.mark.parametrize("bulk_rounds", [0, 1, 99])
@given(words=st.lists(st.integers(0, 14), max_size=70), min_words=st.integers(2, 12))
@settings(deadline=None)
def test_stable_segments_match_reference(bulk_rounds, words, min_words):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(periodic_runs, "BULK_ROUNDS", bulk_rounds)
        segments = find_stable_segments(
            np.array(words, np.int32), np.array([0, len(words)]), min_words
        )
    assert sorted(segments.tolist()) == reference_segments(
        words, 0, len(words), min_words
    )


def periodic_texts():
    rng, fibonacci = random.Random(0), ["a", "ab"]
    while len(fibonacci[-1]) < 300:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    yield list(fibonacci[-1])
    yield ["ab"[i.bit_count() % 2] for i in range(1100)]
    yield ["Echo", "echo"] * 6
    for _ in range(400):
        words = []
        vocabulary = random_words(rng.choice([1, 2, 3, 6, 40]), 0)
        for _ in range(rng.randint(1, 6)):
            phrase = words[-rng.randint(1, 20) :] + rng.choices(
                vocabulary, k=rng.randint(1, 4)
            )
            words += (phrase * 9)[: rng.randint(1, 4 * len(phrase))]
        yield words


def test_nested_and_overlapping_runs_match_reference(spark):
    rows = list(enumerate(map(" ".join, periodic_texts())))
    digests = summarize_periodic_runs(collapse_periodic_runs(table(spark, rows)))
    assert_rows(digests, [reference_digests(*row) for row in rows])
    low_threshold_rows = collapse_periodic_runs(
        table(spark, rows), min_words=3
    ).collect()
    for row in low_threshold_rows:
        assert list(map(tuple, row.runs)) == reference_runs(
            rows[row.doc_id][1].split(), 3
        )


def test_sample_matches_reference_without_shuffle(spark, sample_dir):
    data_dir = f"{sample_dir}/../sf0.001"
    digests = summarize_periodic_runs(
        collapse_periodic_runs(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    assert "Exchange" not in get_query_plan(digests)
    rows = read_stored_rows(data_dir, "documents")
    assert_rows(
        digests, [reference_digests(row["doc_id"], row["text"]) for row in rows]
    )


def test_edge_case_rows(spark):
    periodic_text = "\tÉ  " + "ha ha\n" * 6 + "end . "
    # Each splitting round exposes only one new singleton word at each end of this text.
    worst_case_text = " ".join(f"w{n + 1} w{n}" for n in range(50_000))
    phrase = " ".join(random_words(40_000, 0))
    rows = [
        (1, periodic_text),
        (1, periodic_text),
        (None, "a " * 11),
        (2, None),
        (3, ""),
        (4, " \n"),
    ]
    rows += [(5, "a " * 100_000), (6, worst_case_text), (7, " ".join([phrase] * 3))]
    result = collapse_periodic_runs(with_columns(table(spark, rows), "runs", "n_words"))
    expected = [(1, 14, [1], "\tÉ  ha\nend . ")] * 2 + [(None, 11, [], "a " * 11)]
    expected += [
        (2, 0, [], None),
        (3, 0, [], ""),
        (4, 0, [], " \n"),
        (5, 100_000, [1], "a "),
    ]
    expected += [(6, 100_000, [], worst_case_text), (7, 120_000, [40_000], phrase)]
    assert_rows(result.select("doc_id", "n_words", "runs.period", "text"), expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_table_and_null_text(spark, rows):
    digests = summarize_periodic_runs(collapse_periodic_runs(table(spark, rows)))
    assert_rows(digests, [reference_digests(*row) for row in rows])


def test_drop_periodic_repeats_preserves_rows_and_schema(spark):
    clean_text = " ".join(random_words(50, 1))
    cases = [(1, "Buy " + "it now " * 9 + "!", "Buy it now !")] * 2 + [
        (None, clean_text, clean_text)
    ]
    cases += [(2, None, None), (3, "", ""), (4, "é " * 100_000, "é ")]
    docs = with_columns(table(spark, [case[:2] for case in cases]), "runs", "a.b")
    cleaned_df = drop_periodic_repeats(docs)
    assert cleaned_df.dtypes == docs.dtypes
    assert_rows(
        cleaned_df,
        [(doc_id, expected, "extra", "extra") for doc_id, _, expected in cases],
    )
    assert_rows(drop_periodic_repeats(table(spark, [])), [])
