from __future__ import annotations

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from gradframe.llm import passages, queries
from gradframe.llm.chaining import MAX_DROP, Anchor, align, score_chains
from gradframe.llm.passages import remove_repeated_passages, find_repeated_passages
from tests.llm.support import (
    replace_random_words,
    random_words,
    spaced_words,
    table,
    with_columns,
)
from tests.support.frames import assert_rows, get_query_plan, read_stored_rows


def test_fenwick_chaining_matches_quadratic_recurrence():
    rng = random.Random(0)
    anchors = sorted(
        Anchor(*(rng.randrange(limit) for limit in (900, 900, 30))) for _ in range(300)
    )
    expected = []
    for doc_pos, source_pos, extent in anchors:
        gains = [
            score
            - 0.1 * (doc_pos - prev.here + source_pos - prev.there - 2 * prev.reach)
            for prev, score in zip(anchors, expected)
            if prev.here + prev.reach < doc_pos and prev.there + prev.reach < source_pos
        ]
        expected.append(extent + 8 + max([0, *gains]))
    assert [score for score, _ in score_chains(anchors, 8, 0.1)] == pytest.approx(
        expected
    )


def test_alignment_tolerates_small_edits_and_stops_at_unrelated_words():
    source = list(range(100))
    text = [
        -1,
        -2,
        *source[10:30],
        -3,
        *source[31:50],
        -4,
        -5,
        *source[50:70],
        *source[71:90],
        -6,
    ]
    assert align(text, source, [Anchor(5, 13, 0)]) == [(2, len(text) - 1, 10, 90, 4)]


def assert_removes_only_repeated_runs(rows, cleaned_df):
    result = {row.doc_id: row for row in cleaned_df.collect()}
    seen_long = set()
    seen_medium = set()
    seen_short = set()
    for doc_id, text in sorted(rows):
        words, actual = spaced_words(text), result[doc_id]
        long_ngrams, medium_ngrams, short_ngrams = (
            [hash(tuple(words[i : i + n])) for i in range(len(words) - n + 1)]
            for n in (50, 8, 4)
        )
        repeated = {
            i + n
            for i, ngram in enumerate(long_ngrams)
            if ngram in seen_long
            for n in range(50)
        }
        removed = {i for start, end in actual.removed_spans for i in range(start, end)}
        assert repeated <= removed
        match_starts = [
            i for i, ngram in enumerate(short_ngrams) if ngram in seen_short
        ]
        assert removed <= {
            i + n for i in match_starts for n in range(-MAX_DROP, 4 + MAX_DROP)
        }
        assert not removed or seen_medium.intersection(medium_ngrams)
        assert spaced_words(actual.text) == [
            w for i, w in enumerate(words) if i not in removed
        ]
        seen_long.update(long_ngrams)
        seen_medium.update(medium_ngrams)
        seen_short.update(short_ngrams)
    assert any(row.removed_words for row in result.values())


def test_sample_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(sample_dir, "documents")
    ]
    cleaned_df = queries.deduplicated_documents(spark, sample_dir)
    assert_removes_only_repeated_runs(rows, cleaned_df)


def test_removes_exact_repeats_despite_earlier_partial_matches(spark):
    rng = random.Random(0)
    lines = [random_words(size, size) for size in (1, 3, 9, 14, 22, 30, 41, 49)]
    lines += [lines[0] * 30, lines[1] * 9]
    texts = [[*random_words(30, 100 + n), *line] for n, line in enumerate(lines)]
    for n in range(300):
        parts = rng.choices([*lines, random_words(2, 200 + n)], k=rng.randint(2, 9))
        texts.append([word for part in parts for word in part])
    rows = list(enumerate(map(" ".join, texts)))
    cleaned_df = remove_repeated_passages(table(spark, rows))
    assert_removes_only_repeated_runs(rows, cleaned_df)


def removed_spans(spark, rows):
    result = (
        remove_repeated_passages(table(spark, rows))
        .filter("removed_words > 0")
        .collect()
    )
    return {row.doc_id: [tuple(span) for span in row.removed_spans] for row in result}


def test_reports_word_counts_and_spans_for_injected_passages(spark):
    passage = random_words(120, 0)
    injected_passages = [
        passage,
        passage[35:85],
        passage[35:84],
        [*passage[:10], *replace_random_words(passage[10:110], 5, 1), *passage[110:]],
        [*passage[:40], *random_words(30, 1), *passage[40:80]],
        passage[::-1],
        2 * random_words(80, 2),
    ]
    rows = [
        (n, " ".join(random_words(100, 10 + n) + injected + random_words(100, 20 + n)))
        for n, injected in enumerate(injected_passages)
    ]
    result = remove_repeated_passages(table(spark, rows)).orderBy("doc_id").collect()
    assert [row.repeated_words for row in result] == [120, 50, 0, 120, 80, 0, 0]
    spans = [[tuple(span) for span in row.removed_spans] for row in result]
    assert spans == [
        [],
        [(100, 150)],
        [],
        [(100, 220)],
        [(100, 140), (170, 210)],
        [],
        [],
    ]


@pytest.mark.parametrize("edit", ["change", "add", "drop"])
def test_fully_removes_passages_with_evenly_spaced_edits(spark, edit):
    # The passages and the edits to their copies are synthetic.
    rows, expected = [], {}
    for n, (size, run_length, _) in enumerate(
        product((50, 60, 80, 100), (4, 5, 7, 9, 11), range(5))
    ):
        words, source, copy = iter(random_words(2 * size, n)), [], []
        while len(copy) < size:
            if copy:
                source += ["old"] * (edit != "add")
                copy += ["new"] * (edit != "drop")
            shared = [next(words) for _ in range(run_length)]
            source, copy = source + shared, copy + shared
        padded_copy = random_words(20, 1000 + n) + copy + random_words(20, 2000 + n)
        rows += [(2 * n, " ".join(source)), (2 * n + 1, " ".join(padded_copy))]
        expected[2 * n + 1] = [(20, 20 + len(copy))]
    assert removed_spans(spark, rows) == expected


def test_removes_fuzzy_repeats_despite_earlier_partial_matches(spark):
    # The passage and the edit to its copy are synthetic.
    passage = random_words(70, 0)
    texts = [
        passage[:49],
        passage[21:],
        passage,
        [*passage[:35], "changed", *passage[36:]],
    ]
    result = remove_repeated_passages(table(spark, enumerate(map(" ".join, texts), 1)))
    expected = [(1, 0, 0), (2, 0, 0), (3, 70, 0), (4, 70, 70)]
    assert_rows(result.select("doc_id", "repeated_words", "removed_words"), expected)


def test_search_continues_past_long_false_positive_regions(spark):
    # The passage and the edit to its copy are synthetic.
    passage = random_words(70, 0)
    texts = [passage[25:] + random_words(20, 1 + n) + passage[:45] for n in range(20)]
    texts += [
        passage[n:] + random_words(20, 100 + n) + passage[: n + 9]
        for n in range(25, 40)
    ]
    texts += [passage, [*passage[:35], "changed", *passage[36:]]]
    ids = [0] * 20 + list(range(1, 18))
    spans = removed_spans(spark, zip(ids, map(" ".join, texts)))
    assert 16 not in spans and spans[17] == [(0, 70)]


def test_chains_segments_when_some_seeds_match_earlier_fragment(spark):
    passage = random_words(80, 0)
    texts = [passage[:40], passage, passage[:40] + random_words(80, 1) + passage[40:]]
    assert removed_spans(spark, enumerate(map(" ".join, texts))) == {
        2: [(0, 40), (120, 160)]
    }


def test_earlier_fragments_do_not_change_spans_removed_from_gapped_copies(spark):
    # The passages and the edits to their copies are synthetic.
    long = random_words(60, 0)
    short = random_words(48, 1)
    gaps = random_words(90, 2), random_words(90, 3)
    gapped = [*long[:20], *gaps[0], *long[20:40], *gaps[1], *long[40:]]
    padded = [
        *short[:12],
        "one",
        *short[12:22],
        "two",
        *short[22:38],
        "three",
        *short[38:],
    ]
    fragments = [
        long[:20],
        long[20:40],
        long[40:],
        gaps[0][40:50],
        short[:32],
        short[16:],
    ]
    rows = list(enumerate(map(" ".join, [*fragments, long, gapped, short, padded])))
    expected = {7: [(0, 20), (110, 130), (220, 240)], 9: [(0, 51)]}
    assert (
        removed_spans(spark, rows)
        == removed_spans(spark, rows[len(fragments) :])
        == expected
    )


def test_fuzzy_periodic_run_matches_longest_earlier_run(spark):
    # The repeated-word runs are synthetic.
    texts = ["a " * 10, "a " * 70, "a " * 35 + "b " + "a " * 34]
    assert removed_spans(spark, enumerate(texts)) == {2: [(0, 70)]}


def test_edge_case_rows(spark):
    text, long_text = (" ".join(random_words(size, size)) for size in (60, 200_000))
    rows = [
        (1, text),
        (1, text),
        (1, "other"),
        (2, f"É {text}\n!"),
        (2, f"É {text}\n!"),
        (2, "x"),
    ]
    rows += [(None, text), (3, None), (4, ""), (5, long_text), (6, long_text)]
    rows += [(7, "a " * 999), (8, "A " * 500)]
    result = remove_repeated_passages(
        with_columns(table(spark, rows), "marks", "text_hash")
    )
    expected = [
        (1, 0, text),
        (1, 0, text),
        (1, 0, "other"),
        (2, 60, "É \n!"),
        (2, 60, "É \n!"),
    ]
    expected += [
        (2, 0, "x"),
        (None, 0, text),
        (3, 0, None),
        (4, 0, ""),
        (5, 0, long_text),
    ]
    expected += [(6, 200_000, ""), (7, 0, "a " * 999), (8, 500, " ")]
    assert_rows(result.select("doc_id", "removed_words", "text"), expected)


def test_periodic_texts_are_covered_by_fewer_matches_than_words(spark):
    texts = [
        " ".join(random_words(period, period) * (6000 // period))
        for period in (1, 2, 3, 60)
    ]
    matches = find_repeated_passages(table(spark, enumerate(2 * texts))).collect()
    assert {(match.doc_id, match.source_id) for match in matches} == {
        (4 + n, n) for n in range(4)
    }
    for doc_id in range(4, 8):
        doc_matches = [match for match in matches if match.doc_id == doc_id]
        assert {
            i for match in doc_matches for i in range(match.start, match.end)
        } == set(range(6000))
        assert len(doc_matches) < 6000 / 2


def test_empty_table(spark):
    assert_rows(remove_repeated_passages(table(spark, [])), [])


def test_skips_excerpts_for_common_phrases_without_missing_passages(spark, monkeypatch):
    # The phrases, the passage and the edit to its copy are synthetic.
    rng = random.Random(0)
    passage = random_words(70, 0)
    phrases = [random_words(9, 1 + n) for n in range(200)]
    texts = [*phrases, passage, [*passage[:35], "changed", *passage[36:]]]
    for n in range(60):
        texts.append(
            [w for phrase in rng.sample(phrases, 8) for w in [*phrase, *[f"x{n}"] * 3]]
        )
    rows = [
        *enumerate(map(" ".join, texts)),
        (200, "same id"),
        (201, "same id"),
        (201, None),
    ]
    fetched_bytes = []
    original_map_groups = passages.map_groups

    def spy_map_groups(df, *args):
        if "words" in df.columns:
            fetched_bytes.append(df.agg(F.sum(F.octet_length("words"))).first()[0] or 0)
        return original_map_groups(df, *args)

    monkeypatch.setattr(passages, "map_groups", spy_map_groups)
    monkeypatch.setattr(passages, "LEAST_ROOM", 150_000)
    assert removed_spans(spark, rows) == {201: [(0, 70)]}
    assert 0 < sum(fetched_bytes) < sum(len(text or "") for _, text in rows) / 2


def test_texts_without_repeats_bypass_final_shuffle(spark, either_way):
    passage, other = (" ".join(random_words(60, seed)) for seed in (0, 1))
    rows = [(1, passage), (2, passage), (2, other), (3, "alone"), (None, passage)]
    result = remove_repeated_passages(table(spark, rows))
    has_broadcast_anti_join = any(
        "BroadcastHashJoin" in s and "Anti" in s
        for s in get_query_plan(result).splitlines()
    )
    assert has_broadcast_anti_join == (either_way == "broadcast")
    assert_rows(result.select("doc_id", "text"), [rows[0], (2, ""), *rows[2:]])
