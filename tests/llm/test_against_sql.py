"""Check that corpus queries return the same rows and column types as their SQL equivalents."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gradframe.llm import queries
from tests.llm.support import replace_random_words, random_words
from tests.support.frames import assert_matches_sql

CASES = [
    (queries.document_duplicates, queries.DOCUMENT_GROUPS_SQL),
    (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
    (queries.embedding_duplicates, queries.VECTOR_GROUPS_SQL),
]


@pytest.fixture(scope="module")
def corpus_dir(sample_dir, tmp_path_factory):
    """Copy the sample tables, adding near-duplicate chains and edge cases with negative IDs."""
    words = random_words(120, 0)
    texts = [
        words,
        replace_random_words(words, 2, 1),
        replace_random_words(replace_random_words(words, 2, 1), 2, 2),
    ]
    texts = [*map(" ".join, texts), None, "", "Odd pair", "odd\tPAIR"]
    unit_vectors = [[np.cos(angle), np.sin(angle)] for angle in (0, 0, 0.4, 0.8, 1.6)]
    extra_data = {
        "documents": ("text", texts),
        "benchmark": ("text", [" ".join(words[20:45]), "odd, pair", None, "!"]),
        "embeddings": (
            "embedding",
            [*unit_vectors, None, [0, 0], [0, 0], [1, None], [1, np.inf]],
        ),
    }
    output_dir = tmp_path_factory.mktemp("corpus")
    for name, (column, values) in extra_data.items():
        sample = pq.read_table(f"{sample_dir}/{name}.parquet")
        sample = sample.select([sample.column_names[0], column])
        extra_rows = pa.table(
            [-1 - np.arange(len(values)), values], sample.column_names
        )
        combined = pa.concat_tables([sample, extra_rows.cast(sample.schema)])
        pq.write_table(combined, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_sql(spark, corpus_dir, query, sql):
    assert_matches_sql(query(spark, corpus_dir), sql, corpus_dir)
