"""Example-based and property-based tests for column expressions."""

import math
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gradframe.arrow import dataframe_from_columns
from gradframe.functions import arrays, scores, tensors, text
from tests.support import by_hand
from tests.support.frames import assert_rows, collect_tuples

HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def evaluate(spark):
    def run(column_fn, dtype, values):
        df = dataframe_from_columns(
            spark, [range(len(values)), values], f"no int, value {dtype}"
        )
        rows = collect_tuples(df.select("no", column_fn("value")))
        return [result for _, result in sorted(rows, key=lambda row: row[0])]

    return run


def test_ascii_fold(evaluate):
    names = ["Ślusàrski", "O'Néàl", "Groß-Łódź9", " a\tb ", "", None]
    expected = ["Slusarski", "O'Neal", "Groodz", " ab ", "", None]
    assert evaluate(text.ascii_fold, "string", names) == expected


def test_ascii_fold_matches_nfd_reference_for_all_code_points(evaluate):
    code_points = [cp for cp in range(sys.maxunicode + 1) if not 0xD800 <= cp <= 0xDFFF]
    texts = [
        "".join(map(chr, code_points[i : i + 500]))
        for i in range(0, len(code_points), 500)
    ]
    actual = evaluate(
        lambda value: text.ascii_fold(value, text.GENERATOR_ALPHABET), "string", texts
    )
    assert actual == [
        by_hand.normalize_to_alphabet(value, by_hand.GENERATOR_LETTERS)
        for value in texts
    ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from(" \t\n\x0b")),
        min_size=20,
    )
)
def test_word_and_character_tokenization(evaluate, texts):
    assert evaluate(text.words, "string", texts) == [
        by_hand.words(value) for value in texts
    ]
    assert evaluate(text.characters, "string", texts) == [
        list(value) for value in texts
    ]


def test_char_tokens_removes_spaces_before_unicode_lowercasing(evaluate):
    texts = ["İ Z", "ΑΣ Α", "ΑΣ", "\U00010400\tA", ""]
    expected = [list(value.replace(" ", "").lower()) for value in texts]
    assert evaluate(text.char_tokens, "string", texts) == expected


def test_character_encoding_and_target_ids(evaluate):
    assert evaluate(text.char_ids, "string", ["Jones", "é-", ""]) == [
        [35, 14, 13, 4, 18],
        [-1, -1],
        [],
    ]
    assert evaluate(text.next_ids, "array<int>", [[35, 14], [3], []]) == [
        [14, 58],
        [58],
        [],
    ]
    assert evaluate(text.letter_code, "string", ["a", "A", "z"]) == [1, 1, 26]


def test_label_from_path(evaluate):
    paths = ["a.b/Old Tarskan.extra.txt", "plain", "a/.txt"]
    assert evaluate(text.label_from_path, "string", paths) == [
        "Old Tarskan",
        "plain",
        "",
    ]


def test_duration_formatting(evaluate):
    seconds = [125.9, 0.0, 3661.0, -0.1, math.nan, math.inf, None]
    expected = ["2m 5s", "0m 0s", "61m 1s", None, None, None, None]
    assert evaluate(text.minutes_and_seconds, "double", seconds) == expected


def test_all_finite(evaluate):
    inputs = [
        [1.0, -1e308],
        [],
        None,
        [None],
        [1.0, None],
        [math.nan],
        [math.inf],
        [0.0, -math.inf],
    ]
    assert evaluate(arrays.all_finite, "array<double>", inputs) == [True] + [False] * 7


@pytest.mark.parametrize(
    "shape", [(12,), (3, 4), (-1, 4), (2, -1), (2, -1, 3), (1, 12, 1)]
)
def test_reshape(evaluate, shape):
    reshaped = evaluate(
        lambda value: tensors.reshape(value, shape), "array<int>", [[*range(12)], None]
    )
    assert reshaped == [np.arange(12).reshape(shape).tolist(), None]


def test_reshape_rejects_incompatible_length(evaluate):
    with pytest.raises(PySparkException, match="cannot reshape 3 values"):
        evaluate(
            lambda value: tensors.reshape(value, (2, -1)), "array<int>", [[1, 2, 3]]
        )


def test_one_hot_select_element_and_max_pool(evaluate):
    encoded = evaluate(
        lambda value: tensors.one_hot(value, 2), "int", [0, 1, -1, 2, None]
    )
    assert encoded == [[1, 0], [0, 1], [0, 0], [0, 0], None]
    last = evaluate(
        lambda value: tensors.select_element(value, -1), "array<int>", [[1, 2], []]
    )
    assert last == [2, None]
    image = [-float(i) for i in range(15)]
    assert evaluate(
        lambda v: tensors.max_pool(v, (3, 5)), "array<double>", [image]
    ) == [[0, -2]]


def test_activations_preserve_nulls_and_stay_finite(evaluate):
    for activation, expected in {
        "relu": [0, 1e6],
        "sigmoid": [0, 1],
        "tanh": [-1, 1],
    }.items():
        actual = evaluate(
            lambda v, act=activation: tensors.activate(v, act),
            "array<double>",
            [[-1e6, 1e6, None]],
        )
        assert actual == [[*expected, None]]


def test_ties_resolve_to_lowest_class_id(evaluate):
    assert evaluate(scores.argmax, "array<double>", [[1.0, 3.0, 3.0], [-0.0, 0.0]]) == [
        1,
        0,
    ]
    [ranked] = evaluate(
        lambda value: scores.top_classes(value, 2), "array<double>", [[1.0, 3.0, 3.0]]
    )
    assert [(entry["rank"], entry["class_id"]) for entry in ranked] == [(1, 1), (2, 2)]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.lists(st.floats(-1e4, 1e4), min_size=1, max_size=6), min_size=20))
def test_softmax_is_numerically_stable(evaluate, logits):
    log_probs = [by_hand.log_softmax(values) for values in logits]
    for fn, expected in [
        (scores.log_softmax, log_probs),
        (scores.softmax, map(np.exp, log_probs)),
        (
            lambda value: scores.cross_entropy(value, F.lit(0)),
            (-row[0] for row in log_probs),
        ),
    ]:
        assert_rows(
            list(enumerate(evaluate(fn, "array<double>", logits))), enumerate(expected)
        )
