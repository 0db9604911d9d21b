"""Test training queries against reference results for exact methods, else quality thresholds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from gradframe.jobs.tagging import fine_tune_tagger
from gradframe.models.parameters import SavedModel, load_parameters
from gradframe.plans import images, language, sequences, vectors
from gradframe.plans.inputs import parameters
from gradframe.sources.tables import SCHEMAS
from tests.support import by_hand
from tests.support.by_hand import Saved, agreement, entropy, log_softmax
from tests.support.convnet import adam_losses
from tests.support.frames import (
    assert_columns,
    assert_rows,
    read_stored_rows,
    collect_tuples,
)


def load_labelled_sentences(data_dir, split):
    sentences = read_stored_rows(data_dir, "labelled_sentences")
    return [
        row for row in sentences if row["split"] == split and row["label"] is not None
    ]


def reference_gradient_descent(data_dir):
    """Yield (updates, classes, token weights, loss) every 50 updates. Biases use the key ""."""
    train_rows = load_labelled_sentences(data_dir, "train")
    classes = sorted({row["label"] for row in train_rows})
    texts = [["", *by_hand.words(row["text"])] for row in train_rows]
    tokens, ids = np.unique(
        np.array([t for text in texts for t in text], object), return_inverse=True
    )
    text_ids = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    one_hot = np.array(
        [[row["label"] == label for label in classes] for row in train_rows]
    )
    weights = np.zeros((len(tokens), len(classes)))
    for updates in range(101):
        scores = np.zeros(one_hot.shape)
        np.add.at(scores, text_ids, weights[ids])
        log_probs = scores - np.logaddexp.reduce(scores, axis=1, keepdims=True)
        if updates % 50 == 0:
            yield updates, classes, dict(zip(tokens, weights.copy())), -log_probs[
                one_hot
            ].mean()
        np.subtract.at(
            weights, ids, 0.1 * (np.exp(log_probs) - one_hot)[text_ids] / len(texts)
        )


def test_full_batch_gradient_descent(spark, data_dir):
    *_, (_, classes, weights, _) = reference_gradient_descent(data_dir)
    result = language.bow_gradient_descent(spark, data_dir)
    assert_columns(result, "token string, label string, weight double")
    assert_rows(
        result,
        [(token, *pair) for token in weights for pair in zip(classes, weights[token])],
    )


def test_validation_curve(spark, data_dir):
    test = load_labelled_sentences(data_dir, "test")
    expected = []
    for updates, classes, weights, loss in reference_gradient_descent(data_dir):
        scores = [
            sum(weights.get(t, 0) for t in ["", *by_hand.words(row["text"])])
            for row in test
        ]
        n_correct = sum(
            classes[z.argmax()] == row["label"] for z, row in zip(scores, test)
        )
        expected.append((updates, loss, len(test), n_correct, n_correct / len(test)))
    result = language.validation_curve(spark, data_dir)
    assert_columns(
        result,
        "updates int, train_loss double, n_test bigint, n_correct bigint, accuracy double",
    )
    assert_rows(result, expected)


def test_language_confusion_report(spark, data_dir):
    result = language.language_confusion_report(spark, data_dir)
    assert_columns(result, "actual string, predicted string, n bigint, rate double")
    langs = [
        row["lang"]
        for row in read_stored_rows(data_dir, "documents")
        if row["lang"] is not None
    ]
    rows = collect_tuples(result)
    pairs = [(actual, predicted) for actual, predicted, n, _ in rows for _ in range(n)]
    assert_rows(rows, by_hand.confusion_matrix(pairs, set(langs)))
    assert len(pairs) == math.ceil(len(langs) / 5)
    assert len(langs) < 200 or agreement(pairs) >= 0.9


def test_sentence_language_classifier(spark, data_dir):
    result = language.sentence_language_classifier(spark, data_dir)
    assert_columns(
        result, "doc_id bigint, actual string, predicted string, log_prob double"
    )
    rows = collect_tuples(result)
    train_rows = load_labelled_sentences(data_dir, "train")
    test = [
        row
        for row in read_stored_rows(data_dir, "labelled_sentences")
        if row["split"] == "test"
    ]
    assert_rows(
        [row[:2] for row in rows], [(row["doc_id"], row["label"]) for row in test]
    )
    classes = {row["label"] for row in train_rows}
    assert all(
        row[2] in classes and -math.log(len(classes)) <= row[3] <= 0 for row in rows
    )
    assert len(train_rows) < 1000 or agreement(row[1:3] for row in rows) >= 0.85


def word_examples(data_dir, after):
    for passage in read_stored_rows(data_dir, "passages"):
        tokens = by_hand.words(passage["text"])
        for pos in range(2, len(tokens) - after):
            yield passage["doc_id"], pos, tokens[pos], tuple(tokens[pos - 2 : pos])


def test_trigram_model(spark, data_dir):
    result = language.trigram_language_model(spark, data_dir)
    assert_columns(
        result, "doc_id bigint, pos int, target string, predicted string, loss double"
    )
    rows = sorted(collect_tuples(result))
    examples = sorted(word_examples(data_dir, after=0))
    assert [row[:3] for row in rows] == [example[:3] for example in examples]
    predictions = defaultdict(set)
    probs = defaultdict(dict)
    for (*_, target, predicted, loss), (*_, context) in zip(rows, examples):
        predictions[context].add(predicted)
        probs[context][target] = math.exp(-loss)
    assert all(
        len(tokens) == 1 and None not in tokens for tokens in predictions.values()
    )
    assert all(
        0 < sum(target_probs.values()) <= 1 + 1e-9 for target_probs in probs.values()
    )
    target_counts = Counter(row[2] for row in rows)
    assert np.mean([row[4] for row in rows]) < 0.9 * entropy(target_counts.values())
    assert agreement(row[2:4] for row in rows) > max(target_counts.values()) / len(rows)


def test_cbow_embeddings(spark, data_dir):
    result = language.cbow_embeddings(spark, data_dir)
    assert_columns(
        result, "token string, vector array<double>, n_centre bigint, mean_loss double"
    )
    rows = collect_tuples(result)
    centre_counts = Counter(example[2] for example in word_examples(data_dir, after=2))
    vocab = {
        t
        for row in read_stored_rows(data_dir, "passages")
        for t in by_hand.words(row["text"])
    }
    assert_rows(
        [(row[0], row[2]) for row in rows], [(t, centre_counts[t]) for t in vocab]
    )
    assert all(
        by_hand.is_finite_vector(row[1], 10) and (row[2] == 0) == (row[3] is None)
        for row in rows
    )
    assert len({tuple(row[1]) for row in rows}) == len(rows)
    loss = sum(n * mean for _, _, n, mean in rows if n) / centre_counts.total()
    assert loss < 0.9 * entropy(centre_counts.values())


def test_char_language_model(spark, data_dir):
    result = language.char_language_model(spark, data_dir)
    assert_columns(
        result, "context string, target string, n bigint, probability double"
    )
    trigram_counts = Counter()
    target_counts = Counter()
    for passage in read_stored_rows(data_dir, "passages"):
        text = "".join(
            c.lower() for c in passage["text"] or "" if c.isascii() and c.isalpha()
        )
        trigram_counts.update(
            (text[pos - 2 : pos], text[pos]) for pos in range(2, len(text))
        )
        target_counts.update(text[2:])
    rows = sorted(collect_tuples(result))
    assert len({row[:2] for row in rows}) == 26**3
    assert {row[:2]: row[2] for row in rows if row[2]} == trigram_counts
    probs = np.array([row[3] for row in rows]).reshape(676, 26)
    assert probs.min() > 0 and np.allclose(probs.sum(axis=1), 1, rtol=0, atol=1e-12)
    loss = -sum(n * math.log(prob) for *_, n, prob in rows) / trigram_counts.total()
    assert loss <= 0.85 * entropy(target_counts.values())


def test_tagger(spark, data_dir):
    result = language.sequence_tagger(spark, data_dir)
    assert_columns(
        result,
        "sentence_id bigint, pos int, token string, actual string, predicted string",
    )
    rows = collect_tuples(result)
    expected = [
        (
            row["sentence_id"],
            pos,
            token,
            row["tags"][pos] if by_hand.is_trainable(row) else None,
        )
        for row in read_stored_rows(data_dir, "tagged_sentences")
        if row["tokens"] and None not in row["tokens"]
        for pos, token in enumerate(row["tokens"])
    ]
    assert_rows([row[:4] for row in rows], expected)
    assert {row[4] for row in rows} <= set(by_hand.TAGS)
    assert agreement(row[3:] for row in rows) >= 0.93


def assert_loss_decreases_from(result, initial_loss, updates):
    assert_columns(result, "updates int, loss double")
    steps, losses = zip(*sorted(collect_tuples(result)))
    assert steps == tuple(range(updates + 1))
    assert losses[0] == pytest.approx(initial_loss, rel=1e-10)
    assert losses[-1] < losses[0]


def tagging_loss(model, sentences):
    losses = []
    for tokens, tags in sentences:
        steps = zip(model.tag_scores(tokens), tags)
        losses.append(
            np.mean([-log_softmax(z)[by_hand.TAGS.index(tag)] for z, tag in steps])
        )
    return np.mean(losses)


def test_tagger_fine_tuning(spark, data_dir):
    rows = filter(by_hand.is_trainable, read_stored_rows(data_dir, "tagged_sentences"))
    initial_loss = tagging_loss(
        Saved(data_dir, "tagger"), [(r["tokens"], r["tags"]) for r in rows]
    )
    assert_loss_decreases_from(
        language.tagger_fine_tune(spark, data_dir), initial_loss, 5
    )


def test_fine_tuning_matches_numerical_gradient(spark, odd_dir, tmp_path):
    model = Saved(odd_dir, "tagger")
    token_a, token_b = model.names["embed"][1:3]
    sentences = [([token_a, "unseen", token_a], ["DET", "NN", "V"]), ([token_b], ["V"])]
    params = [
        model.w["embed"][:3],
        model.w["lstm"],
        model.w["out"],
        model.b["lstm"],
        model.b["out"],
    ]

    def estimate_grad(param, i):
        original, losses = param[i], []
        for delta in (1e-5, -1e-5):
            param[i] = original + delta
            losses.append(tagging_loss(model, sentences))
        param[i] = original
        return (losses[0] - losses[1]) / 2e-5

    expected = [(0, tagging_loss(model, sentences))]
    for updates in range(1, 6):
        grads = [
            [estimate_grad(param, i) for i in np.ndindex(param.shape)]
            for param in params
        ]
        for param, grad in zip(params, grads):
            param -= 0.1 * np.reshape(grad, param.shape)
        expected.append((updates, tagging_loss(model, sentences)))

    rows = [(sentence_id, *sentence) for sentence_id, sentence in enumerate(sentences)]
    sentences_df = spark.createDataFrame(rows, SCHEMAS["tagged_sentences"])
    assert_rows(
        fine_tune_tagger(sentences_df, parameters(spark, odd_dir), str(tmp_path)),
        expected,
    )
    saved_model = SavedModel.load(load_parameters(spark, f"{tmp_path}/model"), "tagger")
    assert saved_model.row_names == model.names
    assert saved_model.weights["embed"] == pytest.approx(model.w["embed"], abs=1e-6)


def test_resumed_digit_training(spark, data_dir):
    model = Saved(data_dir, "digit_deep")
    losses = [
        -log_softmax(model.image_scores(pixels.reshape(1, 28, 28) / 255))[label]
        for _, _, split, label, pixels in by_hand.digit_images(data_dir)
        if split == "train"
    ]
    assert_loss_decreases_from(
        images.digit_training_resume(spark, data_dir), np.mean(losses), 6
    )


def test_resumed_digit_training_matches_reference_losses(spark, sample_dir):
    small_dir = f"{sample_dir}/../sf0.001"
    examples = [
        (pixels.reshape(1, 28, 28) / 255, label)
        for _, _, split, label, pixels in by_hand.digit_images(small_dir)
        if split == "train"
    ]
    expected = list(adam_losses(Saved(small_dir, "digit_deep"), examples, 6))
    losses = [
        loss
        for _, loss in sorted(
            collect_tuples(images.digit_training_resume(spark, small_dir))
        )
    ]
    assert losses == pytest.approx(expected, rel=1e-7)


def test_radar_scale_and_shift_are_learned(spark, odd_dir):
    scenes = [s for s in by_hand.scenes(odd_dir) if s["split"] == "train"]
    labelled = [s for s in scenes if s["is_iceberg"] in (0, 1)]
    bands = np.array([[s["band_1"], s["band_2"]] for s in labelled]).reshape(
        -1, 2, 75, 75
    )
    model = Saved(odd_dir, "radar_deep")
    model.w["norm"][:, :2] = np.column_stack(
        [bands.mean((0, 2, 3)), bands.var((0, 2, 3))]
    )
    examples = [(image, scene["is_iceberg"]) for image, scene in zip(bands, labelled)]
    expected = [
        (updates, channel, *model.w["norm"][channel], model.b["norm"][channel], loss)
        for updates, loss in enumerate(adam_losses(model, examples, 10))
        for channel in (0, 1)
    ]
    result = images.radar_norm_training(spark, odd_dir)
    assert_columns(
        result,
        "updates int, channel int, channel_mean double, channel_variance double, scale double, "
        "shift double, loss double",
    )
    assert_rows(result, expected)


def test_wide_digit_classifier(spark, data_dir):
    result = images.digit_wide_classifier(spark, data_dir)
    assert_columns(
        result,
        "file_name string, line_no bigint, role string, actual bigint, predicted bigint",
    )
    rows = collect_tuples(result)
    train_images = [
        image for image in by_hand.digit_images(data_dir) if image[2] == "train"
    ]
    assert_rows(
        [(*row[:2], row[3]) for row in rows],
        [(*img[:2], img[3]) for img in train_images],
    )
    assert all(row[4] in range(10) for row in rows)
    holdout = [row[3:] for row in rows if row[2] == "holdout"]
    assert len(holdout) == math.ceil(len(rows) / 5)
    assert len(rows) < 500 or agreement(holdout) >= 0.85


def test_wide_radar_classifier(spark, data_dir):
    result = images.radar_wide_classifier(spark, data_dir)
    assert_columns(result, "id string, role string, actual bigint, probability double")
    rows = collect_tuples(result)
    scenes = [
        s
        for s in by_hand.scenes(data_dir)
        if s["split"] == "train" and s["is_iceberg"] in (0, 1)
    ]
    assert_rows(
        [(row[0], row[2]) for row in rows], [(s["id"], s["is_iceberg"]) for s in scenes]
    )
    assert all(0 <= row[3] <= 1 for row in rows)
    train, holdout = (
        [(r[2], round(r[3])) for r in rows if r[1] == role]
        for role in ("fit", "holdout")
    )
    assert len(holdout) == math.ceil(len(rows) / 5)
    assert len(rows) < 50 or agreement(train) >= 0.8
    assert len(rows) < 300 or agreement(holdout) >= 0.8


def test_sequence_regressor(spark, data_dir):
    result = sequences.sequence_regressor(spark, data_dir)
    assert_columns(
        result, "seq_id bigint, step bigint, target double, prediction double"
    )
    rows = collect_tuples(result)
    expected = [
        (
            seq_id,
            row["step"],
            row["target"] if by_hand.is_finite_vector([row["target"]]) else None,
        )
        for seq_id, steps in by_hand.sequences(data_dir).items()
        for row in steps
    ]
    assert_rows([row[:3] for row in rows], expected)
    assert by_hand.is_finite_vector([row[3] for row in rows])
    targets, predictions = np.array([row[2:] for row in rows if row[2] is not None]).T
    assert (
        len(targets) < 10_000
        or np.mean((targets - predictions) ** 2) < 0.25 * targets.var()
    )


def test_user_defined_model(spark, data_dir):
    result = vectors.fit_user_model(spark, data_dir)
    assert_columns(
        result, "vec_id bigint, label int, predicted int, probability double"
    )
    rows = collect_tuples(result)
    expected = [
        (row["vec_id"], row["label"], by_hand.is_finite_vector(row["embedding"], 64))
        for row in read_stored_rows(data_dir, "embeddings")
    ]
    assert_rows([(*row[:2], row[2] is not None) for row in rows], expected)
    assert agreement(row[1:3] for row in rows if row[2] is not None) >= 0.25
