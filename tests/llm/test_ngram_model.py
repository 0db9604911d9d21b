from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gradframe.llm import queries
from gradframe.llm.ngram_model import NgramModel
from gradframe.llm.ngram_trie import PROBABILITIES, EliasFano, quantise
from tests.llm.support import spaced_words, table, with_columns
from tests.support.frames import assert_rows, read_stored_rows, collect_tuples


def reference_scores(train_texts, docs, order=3, discount=0.75):
    def tokenise_with_boundaries(text):
        return (" start", *spaced_words(text), " end")

    def quantise_probability(probability):
        return PROBABILITIES[quantise(np.float64(probability))]

    counts = Counter(
        tokens[i : i + size]
        for tokens in map(tokenise_with_boundaries, train_texts)
        for size in range(1, order + 1)
        for i in range(len(tokens) - size + 1)
    )
    continuations = Counter(ngram[:-1] for ngram in counts)
    total = sum(len(tokenise_with_boundaries(text)) - 1 for text in train_texts)
    vocab_size = continuations[()] - 1
    for doc_id, text in docs:
        tokens, n_known, unigram_score, score = (
            tokenise_with_boundaries(text),
            0,
            0.0,
            0.0,
        )
        for end in range(2, len(tokens) + 1):
            count = counts[tokens[end - 1 : end]]
            probability = (
                max(count - discount, 0) + discount * vocab_size / (vocab_size + 1)
            ) / total
            for size in range(2, min(order, end) + 1):
                ngram = tokens[end - size : end]
                if context_count := counts[ngram[:-1]]:
                    probability *= quantise_probability(
                        discount * continuations[ngram[:-1]] / context_count
                    )
                    probability += (
                        quantise_probability((counts[ngram] - discount) / context_count)
                        if counts[ngram]
                        else 0
                    )
            n_known += count > 0
            unigram_score += math.log10(
                (count + 0.5) / (total + 0.5 * (vocab_size + 1))
            )
            score += math.log10(probability)
        yield doc_id, len(tokens) - 1, n_known, unigram_score, score


NUMBERS = st.one_of(
    st.integers(0, 40), st.integers(0, 2**20), st.integers(0, 2**63 - 1)
)


@given(st.lists(NUMBERS, min_size=1), st.lists(NUMBERS))
def test_elias_fano_round_trip_and_successors(values, extra_keys):
    values, search_keys = np.sort(values), np.array(values + extra_keys)
    sequence = EliasFano(EliasFano.encode(values))
    indices, is_match = sequence.successor(search_keys)
    assert sequence[np.arange(len(sequence))].tolist() == values.tolist()
    assert indices.tolist() == np.searchsorted(values, search_keys).tolist()
    assert is_match.tolist() == [key in values for key in search_keys]


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 << 10, 10_000))
    assert 8 * len(EliasFano.encode(values)) < 10_000 * 12.1


def test_sample_matches_reference_scores(spark, sample_dir):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(sample_dir, "documents")
    ]
    train_texts = [
        text for doc_id, text in docs if zlib.crc32(str(doc_id).encode()) % 5 != 1
    ]
    rows = collect_tuples(queries.document_likelihoods(spark, sample_dir))
    assert_rows(
        [(row[0], *row[2:4], *row[5:]) for row in rows],
        reference_scores(train_texts, docs),
    )
    assert {row[4] for row in rows} == {sum(row[2] for row in rows if not row[1])}


@pytest.mark.parametrize("order", [2, 4])
def test_scores_match_reference_with_sharded_contexts_and_edge_case_rows(
    spark, tmp_path, order
):
    rng = random.Random(order)
    phrases = ["of the same old", "of the", "OF", *map(str, range(300))]
    weights = [60, 60, 60, *[1] * 300]
    docs = [(n, " ".join(rng.choices(phrases, weights, k=n))) for n in range(120)]
    train_docs = docs[:90] + 2 * [(None, None), (7, "of the é")]
    docs += train_docs[90:] + [
        (200, ""),
        (201, "never seen"),
        (202, "of the 7 " * 20_000),
    ]
    model_dir = str(tmp_path / "model")
    NgramModel.fit(table(spark, train_docs), model_dir, order, shard_tokens=200)
    model = NgramModel.load(spark, model_dir)
    assert model.layout.shards > 20 and len(model.frequent.keys) > order
    result = model.score(with_columns(table(spark, docs), "group", "score"), passes=2)
    assert_rows(result, reference_scores([text for _, text in train_docs], docs, order))


def test_empty_tables(spark):
    model = NgramModel.fit(table(spark, []))
    assert_rows(
        model.score(table(spark, [(1, "a b")]), passes=1), [(1, 3, 0, 0.0, 0.0)]
    )
    assert_rows(model.score(table(spark, []), passes=1), [])


def test_saves_and_loads_model_on_spark_only_filesystem(spark, mounted):
    docs = [(n, f"of the {n % 7} and the {n % 3}") for n in range(40)]
    NgramModel.fit(table(spark, docs[:30]), f"{mounted}/model")
    result = NgramModel.load(spark, f"{mounted}/model").score(
        table(spark, docs), passes=1
    )
    assert_rows(result, reference_scores([text for _, text in docs[:30]], docs))
