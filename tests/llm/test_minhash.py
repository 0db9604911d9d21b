from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gradframe.llm import queries
from gradframe.llm.minhash import MinHash, drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    replace_random_words,
    random_words,
    reference_components,
    spaced_words,
    table,
    with_columns,
)
from tests.support.frames import assert_columns, assert_rows, read_stored_rows


def brute_force_duplicates(rows):
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in rows:
        words = spaced_words(text)
        starts = range(max(len(words) - 4, 1) if words else 0)
        shingles[doc_id] = {tuple(words[i : i + 5]) for i in starts}
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlap_counts = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlap_counts.items()
        if 100 * n >= 75 * len(shingles[a] | shingles[b])
    ]
    component = reference_components(shingles, edges)
    return [
        (node, len(shingles[node]), component[node], component[node] == node)
        for node in shingles
    ]


def near_duplicate_texts():
    """Return variants of one text, texts sharing a passage, and a chain of cumulative edits."""
    base, passage, chain_words = (random_words(120, seed) for seed in range(3))
    texts = [replace_random_words(base, seed % 7, seed) for seed in range(90)]
    texts += [passage + random_words(10 + 2 * seed, 100 + seed) for seed in range(40)]
    for seed in range(40):
        chain_words = replace_random_words(chain_words, 2, 200 + seed)
        texts.append(chain_words)
    ids = np.random.default_rng(0).permutation(len(texts)) - 20
    return [(int(doc_id), " ".join(words)) for doc_id, words in zip(ids, texts)]


def test_sample_matches_brute_force(spark, sample_dir):
    result = queries.document_duplicates(spark, sample_dir)
    assert_columns(
        result, "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean"
    )
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(sample_dir, "documents")
    ]
    assert_rows(result, brute_force_duplicates(rows))


@pytest.mark.parametrize("block_size", [3, 512])
def test_finds_all_duplicates_regardless_of_block_size(spark, block_size):
    rows = near_duplicate_texts()
    result = find_near_duplicates(table(spark, rows), MinHash(block_size=block_size))
    assert_rows(result, brute_force_duplicates(rows))


def test_similarity_threshold_and_short_blank_and_long_texts(spark):
    words = random_words(104, 1)
    long_words = random_words(600_000, 2)
    other_words = random_words(104, 3)
    texts = [
        words,
        words[:79],
        other_words,
        other_words[:78],
        long_words,
        replace_random_words(long_words, 500, 4),
    ]
    texts = [" ".join(words) for words in texts]
    texts += [None, "", " \t\n", "", "One two", "one\tTWO ", "two one"]
    texts += ["É", "é", "a " * 99, "a " * 5]
    rows = list(enumerate(texts))
    assert_rows(find_near_duplicates(table(spark, rows)), brute_force_duplicates(rows))


def test_null_ids_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (2, "A B"),
        (3, None),
        (4, None),
    ]
    docs = with_columns(
        table(spark, rows), "kept", "row", "component_id", "copy", "a.b"
    )
    expected = [(None, 1, None, True), (3, 0, 3, True), (4, 0, 4, True)]
    assert_rows(
        find_near_duplicates(docs), expected + 2 * [(1, 1, 1, True), (2, 1, 1, False)]
    )
    deduplicated_rows = [(None, "a b"), (1, "a b"), (3, None), (4, None)]
    assert_rows(
        drop_near_duplicates(docs), [row + 5 * ("extra",) for row in deduplicated_rows]
    )


def test_empty_table(spark):
    assert_rows(drop_near_duplicates(table(spark, [])), [])


def test_signature_uses_circular_shifts_of_one_permutation():
    minhash = MinHash(universe_bits=10)
    initial_perm, circulant_perm = minhash.permutations()
    [shingles] = minhash.shingle_sets(
        pa.array([" ".join(random_words(60, 5)).encode()])
    )
    positions = initial_perm[shingles >> 54]
    assert sorted(initial_perm) == sorted(circulant_perm[:1024]) == list(range(1024))
    expected = [
        np.roll(circulant_perm[:1024], -shift)[positions].min() for shift in range(128)
    ]
    assert minhash.signatures([shingles], initial_perm, circulant_perm).tolist() == [
        expected
    ]
