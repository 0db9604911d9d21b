from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from gradframe.llm import queries
from gradframe.llm.language import LanguageIdentifier, viterbi_decode
from tests.llm.support import table, with_columns
from tests.support.frames import assert_rows, read_stored_rows, collect_tuples

LABELLED_SCHEMA = "lang string, text string"
# Synthetic training sentences.
ENGLISH = (
    "the weather is nice and the children are playing with their friends in the garden"
)
GERMAN = (
    "das Wetter ist schön und die Kinder spielen mit ihren Freunden draußen im Garten"
)
RUSSIAN = "погода хорошая и дети играют в саду"


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        ("en", ENGLISH),
        ("de", GERMAN),
        ("ru", RUSSIAN),
        (None, GERMAN),
        ("xx", None),
    ]
    return LanguageIdentifier.fit(table(spark, rows, LABELLED_SCHEMA))


def test_held_out_accuracy(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_stored_rows(sample_dir, "documents")
    }
    result = queries.document_languages(spark, sample_dir).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in result if row.held_out]
    assert len(result) == len(labels) and 0.2 < len(is_correct) / len(labels) < 0.3
    assert np.mean(is_correct) > 0.97
    assert all(0 <= row.score <= 1 for row in result)


def test_viterbi_path_scores_match_brute_force():
    sizes = [3, 0, 6, 1, 6, 0, 5] * 6
    offsets = np.cumsum([0, *sizes])
    scores = np.random.default_rng(0).normal(size=(offsets[-1], 3))
    scores[::7, 0] = -np.inf
    labels = viterbi_decode(scores, offsets, 0.8)
    for start, size in zip(offsets, sizes):

        def score_path(path):
            n_switches = np.count_nonzero(np.diff(path))
            return sum(scores[start + np.arange(size), list(path)]) - 0.8 * n_switches

        best_score = max(map(score_path, product(range(3), repeat=size)))
        assert score_path(labels[start : start + size]) == pytest.approx(best_score)


def test_detects_spans_in_mixed_language_text(spark, identifier):
    text = f"😀 {ENGLISH}, und {ENGLISH}. {GERMAN.upper()}сад 中文"
    [(_, lang, score, spans)] = collect_tuples(
        identifier.identify(table(spark, [(1, text)]))
    )
    actual = [(span["lang"], text[span["start"] : span["end"]]) for span in spans]
    assert actual == [
        ("en", f"{ENGLISH}, und {ENGLISH}"),
        ("de", GERMAN.upper()),
        ("ru", "сад 中文"),
    ]
    assert lang == "en" and 0.6 < score < 0.7


def test_handles_edge_case_rows(spark, identifier):
    rows = [(1, None), (2, ""), (3, "12 … 😀"), (None, "中文"), (None, ENGLISH)]
    rows += 2 * [(4, RUSSIAN)] + [(5, f"{GERMAN} " * 8000)]
    docs_df = with_columns(table(spark, rows), "score", "lang_pred", "key", "row")
    expected = [(1, "und", 0.0), (2, "und", 0.0), (3, "und", 0.0), (None, "de", 0.0)]
    expected += [(None, "en", 1.0), (4, "ru", 1.0), (4, "ru", 1.0), (5, "de", 1.0)]
    assert_rows(identifier.identify(docs_df).drop("spans"), expected)
    assert_rows(
        identifier.keep_identified(docs_df), [row + 4 * ("extra",) for row in rows[4:]]
    )


def test_empty_training_set_predicts_undetermined(spark):
    untrained = LanguageIdentifier.fit(table(spark, [], LABELLED_SCHEMA))
    assert_rows(untrained.identify(table(spark, [(1, ENGLISH)])), [(1, "und", 0.0, [])])
    assert_rows(untrained.identify(table(spark, [])), [])
