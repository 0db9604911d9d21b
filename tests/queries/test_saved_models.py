"""Test saved-model inference against a row-by-row reference implementation."""

import math
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from gradframe.models.names import NameGenerator
from gradframe.plans import images, language, names, sequences
from gradframe.runtime import BROADCAST_BYTES_SETTING
from gradframe.plans.inputs import parameters
from tests.support import by_hand
from tests.support.by_hand import GENERATOR_LETTERS, Saved, best, log_softmax, prompts
from tests.support.frames import (
    assert_columns,
    assert_rows,
    settings,
    read_stored_rows,
    collect_tuples,
)


@pytest.fixture(params=["whole", "in slices"])
def word_model_size(request, spark):
    with settings(
        spark, {BROADCAST_BYTES_SETTING: 400_000} if request.param != "whole" else {}
    ):
        yield


def test_conv_features(spark, data_dir):
    model = Saved(data_dir, "digit_deep")
    result = images.conv_features(spark, data_dir)
    assert_columns(result, "file_name string, line_no bigint, features array<double>")
    assert_rows(
        result,
        [
            (
                file,
                line_no,
                model.convolve("conv1", pixels.reshape(1, 28, 28) / 255).ravel(),
            )
            for file, line_no, _, _, pixels in by_hand.digit_images(data_dir)
        ],
    )


def test_score_digits(spark, data_dir):
    model = Saved(data_dir, "digit_deep")
    result = images.score_digits(spark, data_dir)
    assert_columns(
        result,
        "file_name string, line_no bigint, actual bigint, predicted bigint, probability double",
    )
    assert_rows(
        result,
        [
            (
                file,
                line_no,
                label,
                *best(model.image_scores(pixels.reshape(1, 28, 28) / 255)),
            )
            for file, line_no, _, label, pixels in by_hand.digit_images(data_dir)
        ],
    )


def test_score_digit_rows(spark, data_dir):
    model = Saved(data_dir, "row_lstm")
    result = images.score_digit_rows(spark, data_dir)
    assert_columns(
        result,
        "shard_id bigint, record_no bigint, predicted bigint, probability double",
    )
    assert_rows(
        result,
        [
            (shard, record_no, *best(model.last_scores(pixels.reshape(28, 28) / 255)))
            for shard, record_no, pixels in by_hand.idx_images(data_dir)
        ],
    )


def test_score_radar_scenes(spark, data_dir):
    model = Saved(data_dir, "radar_deep")
    expected = []
    mean, variance, scale = model.w["norm"].T[:, :, None]
    for scene in by_hand.scenes(data_dir):
        bands = np.array([scene["band_1"], scene["band_2"]])
        image = (
            scale * (bands - mean) / np.sqrt(variance + 1e-5) + model.b["norm"][:, None]
        )
        log_probs = log_softmax(model.image_scores(image.reshape(2, 75, 75)))
        expected.append((scene["id"], scene["split"], math.exp(log_probs[1])))
    result = images.score_radar_scenes(spark, data_dir)
    assert_columns(result, "id string, split string, probability double")
    assert_rows(result, expected)


def test_score_next_words(spark, data_dir, word_model_size):
    model, expected = Saved(data_dir, "ngram"), []
    for passage in read_stored_rows(data_dir, "passages"):
        ids = model.token_ids(by_hand.words(passage["text"]))
        for pos in range(2, len(ids)):
            scores = model.word_log_probs(ids[pos - 2 : pos])
            expected.append(
                (passage["doc_id"], pos, ids[pos], scores.argmax(), scores[ids[pos]])
            )
    result = language.score_next_words(spark, data_dir)
    assert_columns(
        result,
        "doc_id bigint, pos int, target_id bigint, predicted_id bigint, log_prob double",
    )
    assert_rows(result, expected)


def test_score_centre_words(spark, data_dir, word_model_size):
    model, expected = Saved(data_dir, "cbow"), []
    for passage in read_stored_rows(data_dir, "passages"):
        ids = model.token_ids(by_hand.words(passage["text"]))
        losses = [
            -model.word_log_probs(ids[pos - 2 : pos] + ids[pos + 1 : pos + 3])[ids[pos]]
            for pos in range(2, len(ids) - 2)
        ]
        mean = np.mean(losses) if losses else None
        expected.append((passage["doc_id"], len(losses), float(sum(losses)), mean))
    result = language.score_centre_words(spark, data_dir)
    assert_columns(
        result, "doc_id bigint, n_examples bigint, total_loss double, mean_loss double"
    )
    assert_rows(result, expected)


def test_score_next_letters(spark, data_dir):
    model = Saved(data_dir, "letter_lstm")
    expected = []
    predict = cache(
        lambda *context: log_softmax(model.last_scores(model.w["embed"][[*context]]))
    )
    for passage in read_stored_rows(data_dir, "passages"):
        ids = [
            ord(char.lower()) - 97
            for char in re.findall("[A-Za-z]", passage["text"] or "")
        ]
        examples = [(predict(a, b), c) for a, b, c in zip(ids, ids[1:], ids[2:])]
        n_correct = sum(int(scores.argmax() == target) for scores, target in examples)
        loss = (
            np.mean([-scores[target] for scores, target in examples])
            if examples
            else None
        )
        expected.append((passage["doc_id"], len(examples), n_correct, loss))
    result = language.score_next_letters(spark, data_dir)
    assert_columns(
        result, "doc_id bigint, n_examples bigint, n_correct bigint, mean_loss double"
    )
    assert_rows(result, expected)


def test_tag_sentences(spark, data_dir, either_way):
    model, expected = Saved(data_dir, "tagger"), []
    for sentence in read_stored_rows(data_dir, "tagged_sentences"):
        tokens = sentence["tokens"] or []
        for pos, (tag, prob) in enumerate(map(best, model.tag_scores(tokens))):
            expected.append(
                (sentence["sentence_id"], pos, tokens[pos], by_hand.TAGS[tag], prob)
            )
    result = language.tag_sentences(spark, data_dir)
    assert_columns(
        result,
        "sentence_id bigint, pos int, token string, tag string, probability double",
    )
    assert_rows(result, expected)


def test_top_categories(spark, data_dir):
    model, expected = Saved(data_dir, "name_rnn"), []
    for request in by_hand.distinct(data_dir, "name_requests", "request_id"):
        if name := by_hand.normalize_to_alphabet(request["name"] or ""):
            scores = log_softmax(model.name_scores(name))
            for rank, idx in enumerate(np.argsort(-scores, kind="stable")[:3], 1):
                expected.append(
                    (request["request_id"], rank, model.names["out"][idx], scores[idx])
                )
    result = names.name_top_categories(spark, data_dir)
    assert_columns(
        result, "request_id bigint, rank int, category string, log_prob double"
    )
    assert_rows(result, expected)


def test_name_confusion_matrix(spark, data_dir):
    model = Saved(data_dir, "name_rnn")
    categories = model.names["out"]
    pairs = [
        (category, categories[model.name_scores(name).argmax()])
        for _, _, category, name in by_hand.names(data_dir)
        if category in categories
    ]
    result = names.name_confusion_matrix(spark, data_dir)
    assert_columns(result, "actual string, predicted string, n bigint, rate double")
    assert_rows(result, by_hand.confusion_matrix(pairs, categories))


def test_name_sequence_loss(spark, data_dir):
    model = Saved(data_dir, "name_writer")
    expected = []
    for path, line_no, category, name in by_hand.names(data_dir, GENERATOR_LETTERS):
        if category in model.names["categories"]:
            targets = [*map(GENERATOR_LETTERS.index, name[1:]), 58]
            steps = zip(model.next_char_scores(category, name), targets)
            total_loss = -sum(log_softmax(scores)[target] for scores, target in steps)
            expected.append((path, line_no, name, total_loss, total_loss / len(name)))
    result = names.name_sequence_loss(spark, data_dir)
    assert_columns(
        result,
        "path string, line_no int, name string, total_loss double, mean_loss double",
    )
    assert_rows(result, expected)


def test_greedy_name_generation(spark, data_dir):
    model = Saved(data_dir, "name_writer")

    @cache
    def greedy_decode(category, name):
        *_, scores = model.next_char_scores(category, name)
        if len(name) == 21 or scores.argmax() == 58:
            return name
        return greedy_decode(category, name + GENERATOR_LETTERS[scores.argmax()])

    result = names.generate_strings(spark, data_dir)
    assert_columns(result, "request_id bigint, pos int, category string, name string")
    prompt_rows = prompts(data_dir, model.names["categories"])
    assert_rows(result, [(*row[:3], greedy_decode(*row[2:])) for row in prompt_rows])


def test_name_variants_are_distinct_and_reproducible(spark, data_dir):
    categories = Saved(data_dir, "name_writer").names["categories"]
    request_counts = Counter(row[2:] for row in prompts(data_dir, categories))
    rows = collect_tuples(names.generate_varied_strings(spark, data_dir))
    variants = defaultdict(dict)
    for category, letter, n_requests, variant, name, _ in rows:
        assert n_requests == request_counts[category, letter]
        assert (
            name[0] == letter
            and len(name) <= 21
            and set(name) <= set(GENERATOR_LETTERS)
        )
        variants[category, letter][name] = variant
    assert variants.keys() == request_counts.keys()
    assert all(
        sorted(group.values()) == [*range(1, len(group) + 1)]
        for group in variants.values()
    )
    assert all(row[5] == 5 - len(variants[row[:2]]) for row in rows)
    assert len(rows) > 4.95 * len(request_counts)
    assert_rows(names.generate_varied_strings(spark, data_dir), rows)


def test_generator_without_dropout_reports_variant_shortfall(spark, odd_dir):
    generator = NameGenerator.load(parameters(spark, odd_dir))
    requests = spark.createDataFrame(
        [(generator.categories[0], "A")], ["category", "start_letters"]
    )
    result = generator.write_varied(generator.prompts(requests), dropout=0, patience=5)
    assert_rows(result.select("variant", "shortfall"), [(1, 4)])


def lstm_states(data_dir):
    model = Saved(data_dir, "state_lstm")
    for seq_id, rows in by_hand.sequences(data_dir).items():
        states = model.lstm([row["x"] for row in rows], model.w["start"])
        yield seq_id, [(row["step"], h, c) for row, (h, c) in zip(rows, states)]


def test_recurrent_states(spark, data_dir):
    result = sequences.recurrent_states(spark, data_dir)
    assert_columns(
        result,
        "seq_id bigint, step bigint, h array<double>, c array<double>, is_last boolean",
    )
    assert_rows(
        result,
        [
            (seq_id, *step, step is steps[-1])
            for seq_id, steps in lstm_states(data_dir)
            for step in steps
        ],
    )


def test_incremental_state_upsert_matches_single_run(spark, data_dir, either_way):
    result = sequences.recurrent_state_upsert(spark, data_dir)
    assert_columns(
        result,
        "seq_id bigint, n_steps bigint, last_step bigint, h array<double>, c array<double>",
    )
    assert_rows(
        result,
        [(seq_id, len(steps), *steps[-1]) for seq_id, steps in lstm_states(data_dir)],
    )


def test_step_predictions(spark, data_dir):
    model, expected = Saved(data_dir, "step_rnn"), []
    for seq_id, rows in by_hand.sequences(data_dir).items():
        h = np.zeros(32)
        for row in rows:
            h = np.tanh(model.apply("hidden", row["x"][:1], h))
            expected.append((seq_id, row["step"], model.apply("out", h)[0]))
    result = sequences.score_sequence_steps(spark, data_dir)
    assert_columns(result, "seq_id bigint, step bigint, prediction double")
    assert_rows(result, expected)


def test_regressor_resumes_from_previous_run_state(spark, data_dir):
    model, expected = Saved(data_dir, "step_rnn"), []
    for seq_id, rows in by_hand.sequences(data_dir).items():
        h, last_step = np.zeros(32), -np.inf
        for run in (1, 2):
            steps = [
                row
                for row in rows
                if 1 + (str(row["arrived_at"]) >= "2025-03-15") == run
            ]
            for row in steps:
                if row["step"] < last_step:
                    expected.append((seq_id, row["step"], run, None, None))
                    continue
                h = np.tanh(model.apply("hidden", row["x"][:1], h))
                last_step = row["step"]
                final_state = h if row is steps[-1] else None
                expected.append(
                    (seq_id, row["step"], run, model.apply("out", h)[0], final_state)
                )
    result = sequences.sequence_regressor_continue(spark, data_dir)
    assert_columns(
        result,
        "seq_id bigint, step bigint, run_no int, prediction double, final_state array<double>",
    )
    assert_rows(result, expected)
