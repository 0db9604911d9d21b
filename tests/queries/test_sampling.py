"""Test that randomized queries follow the expected distributions and are reproducible by seed."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from gradframe.plans import batches, names, scores, text
from tests.support import by_hand
from tests.support.frames import (
    assert_columns,
    assert_rows,
    read_stored_rows,
    collect_tuples,
)


def assert_binomial(count, n, share):
    assert abs(count - n * share) <= 5 * math.sqrt(n * share * (1 - share))


def assert_balanced(samples, classes):
    counts = Counter(samples)
    assert counts.keys() == set(classes)
    for count in counts.values():
        assert_binomial(count, len(samples), 1 / len(counts))


@pytest.mark.parametrize("query", [batches.holdout_split, batches.holdout_split_approx])
def test_holdout_split(spark, data_dir, query):
    result = query(spark, data_dir)
    assert_columns(result, "doc_id bigint, label string, role string")
    sentences = read_stored_rows(data_dir, "labelled_sentences")
    rows = sorted(collect_tuples(result))
    assert_rows(
        [row[:2] for row in rows], [(s["doc_id"], s["label"]) for s in sentences]
    )
    for group in (
        rows,
        rows[: len(rows) // 2],
        [row for row in rows if row[1] == "MELUAN"],
    ):
        assert_binomial(sum(row[2] == "holdout" for row in group), len(group), 0.2)
    if query is batches.holdout_split:
        assert Counter(row[2] for row in rows)["holdout"] == math.ceil(len(rows) / 5)
    assert sorted(collect_tuples(query(spark, data_dir, seed=1))) != rows


def test_shuffled_batches(spark, data_dir):
    result = batches.shuffle_batches(spark, data_dir)
    assert_columns(result, "epoch int, doc_id bigint, position bigint, batch_id bigint")
    sentences = read_stored_rows(data_dir, "labelled_sentences")
    rows = sorted(collect_tuples(result))
    ids = sorted(s["doc_id"] for s in sentences if s["split"] == "train")
    assert [row[:2] for row in rows] == [
        (epoch, doc_id) for epoch in (0, 1) for doc_id in ids
    ]
    assert all(batch_id == position // 5 for *_, position, batch_id in rows)
    positions = np.array([row[2] for row in rows]).reshape(2, -1)
    assert (np.sort(positions) == np.arange(len(ids))).all()
    correlations = np.corrcoef([*positions, np.arange(len(ids))])[np.triu_indices(3, 1)]
    assert np.abs(correlations).max() <= 5 / math.sqrt(len(ids))


def test_balanced_sample(spark, data_dir):
    result = names.balanced_sample(spark, data_dir)
    assert_columns(
        result, "draw_no bigint, category string, path string, line_no int, name string"
    )
    rows = sorted(collect_tuples(result))
    population = sorted(by_hand.names(data_dir))
    assert [row[0] for row in rows] == list(range(1, 100_001))
    counts = Counter(
        (path, line_no, category, name) for _, category, path, line_no, name in rows
    )
    assert counts.keys() <= set(population)
    class_sizes = Counter(record[2] for record in population)
    assert_balanced([row[1] for row in rows], class_sizes)
    assert_balanced([row[1] for row in rows[:5000]], class_sizes)
    for subset in (
        population[::2],
        population[: len(population) // 3],
        [r for r in population if r[1] == 0],
    ):
        probability = sum(1 / class_sizes[record[2]] for record in subset) / len(
            class_sizes
        )
        assert_binomial(
            sum(counts[record] for record in subset), len(rows), probability
        )
    assert sorted(collect_tuples(names.balanced_sample(spark, data_dir))) == rows


def test_generator_examples(spark, data_dir):
    result = names.generator_examples(spark, data_dir)
    assert_columns(
        result,
        "draw_no bigint, category string, name string, category_one_hot array<int>, "
        "input_ids array<int>, target_ids array<int>",
    )
    alphabet = by_hand.GENERATOR_LETTERS
    rows = sorted(collect_tuples(result))
    population = {record[2:] for record in by_hand.names(data_dir, alphabet)}
    categories = sorted({category for category, _ in population})
    assert [row[0] for row in rows] == list(range(1, 100_001))
    assert_balanced([row[1] for row in rows], categories)
    for _, category, name, one_hot, inputs, targets in rows:
        assert (category, name) in population
        assert one_hot == [int(other == category) for other in categories]
        assert inputs == [alphabet.index(char) for char in name]
        assert targets == [*inputs[1:], 58]


def test_sampled_confusion_matrix(spark, data_dir):
    result = scores.sampled_confusion(spark, data_dir)
    assert_columns(result, "actual bigint, predicted bigint, n bigint, rate double")
    pairs = [
        (row["label"], int(np.argmax(row["scores"])))
        for row in by_hand.distinct(data_dir, "class_scores", "score_id")
        if row["task"] == "name"
        and row["label"] in range(18)
        and by_hand.is_finite_vector(row["scores"], 18)
    ]
    rows = sorted(collect_tuples(result))
    sampled_labels = [actual for actual, _, n, _ in rows for _ in range(n)]
    assert len(sampled_labels) == 10_000
    assert_balanced(sampled_labels, dict(pairs))
    for sampled, exact in zip(
        rows, by_hand.confusion_matrix(pairs, range(18)), strict=True
    ):
        if exact[2] == 0:
            assert sampled == exact
        else:
            assert abs(sampled[3] - exact[3]) <= 2.5 / math.sqrt(
                sampled_labels.count(sampled[0])
            )


def test_dropout(spark, data_dir):
    result = scores.feature_dropout(spark, data_dir)
    assert_columns(
        result,
        "score_id bigint, n_values int, kept array<boolean>, dropped array<double>",
    )
    masks = {score_id: mask for score_id, _, mask, _ in collect_tuples(result)}
    expected = []
    for row in by_hand.distinct(data_dir, "class_scores", "score_id"):
        if by_hand.is_finite_vector(row["scores"]):
            mask = masks[row["score_id"]]
            masked_scores = np.where(mask, row["scores"], 0) / 0.9
            expected.append((row["score_id"], len(mask), mask, masked_scores))
    assert_rows(scores.feature_dropout(spark, data_dir), expected)
    flags = [flag for mask in masks.values() for flag in mask]
    assert_binomial(flags.count(False), len(flags), 0.1)
    assert_binomial(sum(not mask[0] for mask in masks.values()), len(masks), 0.1)
    assert_binomial(
        sum(mask[:2] == [False, False] for mask in masks.values()), len(masks), 0.01
    )


def test_approx_vocab_size(spark, data_dir):
    result = text.approx_vocab_size(spark, data_dir)
    assert_columns(result, "scope string, n_tokens bigint, vocab_size bigint")
    tokens = defaultdict(list)
    for document in read_stored_rows(data_dir, "documents"):
        tokens["all"] += by_hand.words(document["text"])
        if document["lang"] is not None:
            tokens[f"lang:{document['lang']}"] += by_hand.words(document["text"])
    rows = collect_tuples(result)
    assert_rows(
        [row[:2] for row in rows],
        [(scope, len(words)) for scope, words in tokens.items()],
    )
    for scope, _, estimate in rows:
        assert estimate == pytest.approx(len(set(tokens[scope])), rel=0.03)
