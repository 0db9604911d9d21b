from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from gradframe.llm import queries
from gradframe.llm.hyperplanes import HyperplaneLSH, find_near_duplicate_vectors
from tests.llm.support import reference_components, table, with_columns
from tests.support.frames import (
    assert_columns,
    assert_rows,
    read_stored_rows,
    collect_tuples,
)

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_duplicates(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(adjacency[i].sum()) - 1, root, root == i)
        for i, root in components.items()
    ]


def test_sample_matches_brute_force(spark, sample_dir):
    rows = sorted(
        read_stored_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    result = queries.embedding_duplicates(spark, sample_dir)
    assert_columns(
        result, "vec_id bigint, n_links bigint, component_id bigint, kept boolean"
    )
    assert_rows(
        result, brute_force_duplicates(np.array([row["embedding"] for row in rows]))
    )


def test_counts_each_link_once_with_skewed_buckets_and_exact_duplicates(spark):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=32) + 0.3 * rng.normal(size=(150, 32))
    outliers = rng.normal(size=(99, 32))
    vectors = rng.permutation([*cluster, *cluster[:5], *[cluster[0]] * 40, *outliers])
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    result = find_near_duplicate_vectors(vectors_df, recall=1 - 1e-7, block_size=16)
    assert_rows(result, brute_force_duplicates(vectors))


def test_finds_links_within_and_around_dense_clusters(spark):
    rng = np.random.default_rng(3)
    noise_scale = np.repeat([0.02, 0.15, 0.4], [100, 60, 30])[:, None]
    clusters = [
        rng.normal(size=32) + noise_scale * rng.normal(size=(190, 32)) for _ in range(2)
    ]
    vectors = np.vstack([*clusters, clusters[0][::9]])
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    result = find_near_duplicate_vectors(vectors_df, recall=1 - 1e-7, block_size=16)
    assert_rows(result, brute_force_duplicates(vectors))


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng, vectors = np.random.default_rng(2), []
    for pair_index in range(1000):
        base, orthogonal = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
        cosine = 0.9001 if pair_index < 500 else 0.8999
        vectors += [
            base.tolist(),
            (cosine * base + math.sqrt(1 - cosine**2) * orthogonal).tolist(),
        ]
    result = sorted(
        collect_tuples(
            find_near_duplicate_vectors(table(spark, enumerate(vectors), VECTOR_SCHEMA))
        )
    )
    assert sum(row[1] for row in result[:1000]) >= 990
    assert sum(row[1] for row in result[1000:]) == 0


def test_hash_bits_increase_with_vector_count_at_fixed_recall():
    small_lsh, large_lsh = (
        HyperplaneLSH.sized_for(n, 0.9, 0.999, 0) for n in (1000, 10**9)
    )
    assert large_lsh.bits > small_lsh.bits
    for lsh in (small_lsh, large_lsh):
        assert (1 - (1 - math.acos(0.9) / math.pi) ** lsh.bits) ** lsh.tables <= 0.001


def test_sketch_size_is_independent_of_hash_table_count():
    batch = pa.record_batch({"vector": [[1.0, 2.0, 3.0]]})
    for n_vectors in (10**5, 10**7, 10**9):
        lsh = HyperplaneLSH.sized_for(n_vectors, 0.9, 0.999, 0)
        sketches, codes = lsh.sign(batch)
        assert (len(sketches[0].as_py()), codes.shape[1]) == (32, lsh.tables)


def test_counts_pairs_once_when_first_collision_is_outside_sketch(spark, monkeypatch):
    lsh = HyperplaneLSH.sized_for(10**8, 0.9, 1 - 1e-7, 0)
    monkeypatch.setattr(HyperplaneLSH, "sized_for", lambda *_: lsh)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=32) + 0.3 * rng.normal(size=(60, 32))
    result = find_near_duplicate_vectors(
        table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    )
    assert_rows(result, brute_force_duplicates(vectors))


def test_handles_edge_case_vectors_ids_and_column_names(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = list(enumerate(2 * invalid_vectors))
    rows += [(20, [1e300, 1e300]), (21, [1e-300, 1e-300]), (21, [1e-300, 1e-300])]
    rows += [(None, [1.0, 1.0]), (22, [1.0, 1.0, 0.0]), (23, [-1.0, -1.0])]
    vectors_df = with_columns(
        table(spark, rows, VECTOR_SCHEMA), "vector", "copies", "kept"
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 22, 23, None]]
    expected += [(20, 2, 20, True), (21, 2, 20, False), (21, 2, 20, False)]
    assert_rows(find_near_duplicate_vectors(vectors_df), expected)


def test_empty_table(spark):
    assert_rows(find_near_duplicate_vectors(table(spark, [], VECTOR_SCHEMA)), [])


def test_dense_clusters_with_different_dimensions_are_not_merged(spark):
    rng = np.random.default_rng(0)
    rows = [
        (n, (1 + rng.normal(0, 0.01, 8 + 4 * (n % 2))).tolist()) for n in range(120)
    ]
    vectors_df = table(spark, rows, "vec_id bigint, embedding array<float>")
    result = find_near_duplicate_vectors(vectors_df, block_size=16)
    assert_rows(result, [(n, 59, n % 2, n < 2) for n in range(120)])
