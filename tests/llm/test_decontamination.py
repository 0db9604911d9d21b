from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from gradframe.llm import decontamination, queries
from gradframe.llm.decontamination import decontaminate, find_contamination
from tests.llm.support import (
    replace_random_words,
    random_words,
    plain_words,
    table,
    with_columns,
)
from tests.support.frames import assert_rows, read_stored_rows

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force_overlap(docs, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = plain_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in docs:
        words = plain_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids.update(item_ids)
        yield doc_id, len(words), sorted(matched_positions), sorted(
            matched_ids - {None}
        )


def test_sample_matches_brute_force(spark, sample_dir):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(sample_dir, "documents")
    ]
    items = [tuple(row.values()) for row in read_stored_rows(sample_dir, "benchmark")]
    expected = []
    for doc_id, n_words, positions, item_ids in brute_force_overlap(docs, items):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (doc_id, n_words, len(positions), len(item_ids), digest, bool(positions))
        )
    assert any(row[-1] for row in expected)
    assert_rows(queries.benchmark_overlap(spark, sample_dir), expected)


def test_handles_small_vocabulary_short_items_and_edge_cases(spark, either_way):
    rng = random.Random(1)

    def generate_text(n_words):
        return "".join(rng.choices(["a ", "A,", "é\n", "b_"], k=n_words))

    items = [(n, generate_text(rng.randint(4, 14))) for n in range(40)]
    items += [
        (50, "Solo"),
        (50, "Solo"),
        (51, "two words"),
        (None, "no id"),
        (52, None),
        (53, "!"),
    ]
    docs = [(n, generate_text(rng.randint(0, 200))) for n in range(100)] + items
    docs += [(1, "words two"), (2, "É " * 12), (3, "x " * 600_000 + "two words solo")]
    extra_cols = ("words", "row", "n_words", "shingle")
    result = find_contamination(
        with_columns(table(spark, docs), *extra_cols),
        with_columns(table(spark, items, ITEM_SCHEMA), *extra_cols),
    )
    assert_rows(result, brute_force_overlap(docs, items))


def test_removes_fuzzy_matches_within_max_edits(spark):
    item_words = random_words(10, 0)
    docs = [
        (seed, " ".join(replace_random_words(item_words, seed % 4, seed)))
        for seed in range(40)
    ]
    benchmark_df = table(spark, [(0, " ".join(item_words))], ITEM_SCHEMA)
    assert_rows(
        decontaminate(table(spark, docs), benchmark_df, max_edits=2), docs[3::4]
    )


def test_empty_tables(spark):
    docs_df = table(spark, [(1, "a b")])
    items_df = table(spark, [(1, "a b")], ITEM_SCHEMA)
    assert_rows(
        find_contamination(docs_df, table(spark, [], ITEM_SCHEMA)), [(1, 2, [], [])]
    )
    assert_rows(decontaminate(table(spark, []), items_df), [])


def test_items_with_common_prefix_join_each_document_once(spark, monkeypatch):
    joined_dfs = []
    original_lookup = decontamination.lookup

    def spy_lookup(*args):
        joined_dfs.append(original_lookup(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(decontamination, "lookup", spy_lookup)
    # Synthetic instruction prefix shared by all benchmark items.
    prefix = " ".join(random_words(19, 0))
    questions = [(n, f"{prefix} question{n}") for n in range(100)]
    items_df = table(spark, questions, "item_id int, text string")
    result = decontamination.find_contamination(
        table(spark, [(n, prefix) for n in range(100)]), items_df
    )
    assert_rows(
        result, [(n, 19, list(range(19)), list(range(100))) for n in range(100)]
    )
    assert max(df.count() for df in joined_dfs) == 100 * 100
