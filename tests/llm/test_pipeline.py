from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import replace_random_words, random_words, table, with_columns
from tests.support.frames import assert_rows, collect_tuples

ARROW_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
SPARK_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "score",
    "kept",
    "spans",
    "words",
    "turn",
    "cell",
    "a.b",
)


def make_document(doc_id, text, lang="en", source="a"):
    return doc_id, text, lang, source, None if text is None else len(text)


def random_text(n_words, seed):
    return " ".join(random_words(n_words, seed))


EMPTY_DOCS = [make_document(1, None), make_document(2, ""), (None,) * 5]
DUPLICATE_DOC = make_document(3, random_text(40, 3))
NONEMPTY_DOCS = [
    DUPLICATE_DOC,
    make_document(None, random_text(40, 4)),
    make_document(5, random_text(40, 5), lang=None),
    make_document(6, random_text(40, 6), source=None),
    make_document(7, random_text(50_000, 7)),
]
EDGE_CASE_ROWS = [*EMPTY_DOCS, *NONEMPTY_DOCS, DUPLICATE_DOC]
EXPECTED_ROWS_BY_STAGE = {
    corpus_pipeline.keep_known_languages: [*NONEMPTY_DOCS, DUPLICATE_DOC],
    corpus_pipeline.keep_one_per_group: EMPTY_DOCS + NONEMPTY_DOCS,
    corpus_pipeline.drop_benchmark_leaks: EDGE_CASE_ROWS,
    corpus_pipeline.redact_personal_data: EDGE_CASE_ROWS,
}


@pytest.fixture
def odd_documents(spark):
    return with_columns(
        table(spark, EDGE_CASE_ROWS, SPARK_SCHEMA), *CONFLICTING_COLUMNS
    )


def run_pipeline(spark, data_dir, texts, benchmark_items):
    rows = [
        {"doc_id": n, "text": text, "lang": "en", "source": ["a", None][n % 2]}
        for n, text in texts
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, ARROW_SCHEMA), data_dir / "documents.parquet"
    )
    benchmark = pa.table(
        {"item_id": range(len(benchmark_items)), "text": benchmark_items}
    )
    pq.write_table(benchmark, data_dir / "benchmark.parquet")
    return corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean, contaminated, pii_context = (random_words(200, seed) for seed in range(3))
    # The email address is synthetic.
    texts = [
        clean,
        replace_random_words(clean, 1, 0),
        contaminated,
        [*pii_context, "jo@mail.example"],
        ["123"],
    ]
    texts = [*enumerate(map(" ".join, texts)), (0, " ".join(clean)), (5, None)]
    order = run_pipeline(
        spark, tmp_path, texts, [" ".join(contaminated[50:60])]
    ).collect()

    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}") for name in stage_names[:-1]
    ]
    assert all(df.columns == ARROW_SCHEMA.names for df in stage_dfs)
    ids_by_stage = [sorted(row[0] for row in collect_tuples(df)) for df in stage_dfs]
    assert ids_by_stage == [[0, 0, 1, 2, 3], [0, 2, 3], [0, 3], [0, 3]]
    assert {row.text for row in order} == {
        " ".join(clean),
        " ".join([*pii_context, "[EMAIL]"]),
    }
    assert all(row.n_chars == len(row.text) for row in order)
    assert abs(sum(row.taken for row in order) - 1.5 * 401) <= 1


@pytest.mark.parametrize(
    "stage", EXPECTED_ROWS_BY_STAGE, ids=lambda stage: stage.__name__
)
def test_cleaning_stage_handles_edge_case_rows_in_isolation(
    spark, sample_dir, odd_documents, stage
):
    cleaned_df = stage(spark, odd_documents, sample_dir)
    assert cleaned_df.dtypes == odd_documents.dtypes
    assert_rows(
        cleaned_df,
        [
            row + len(CONFLICTING_COLUMNS) * ("extra",)
            for row in EXPECTED_ROWS_BY_STAGE[stage]
        ],
    )


def test_mixing_stage_handles_edge_case_rows_in_isolation(
    spark, sample_dir, odd_documents
):
    docs = with_columns(odd_documents, "size", "position", "taken", "target", "reads")
    mixed_df = corpus_pipeline.mix_sources(spark, docs, sample_dir)
    assert mixed_df.columns == [
        *odd_documents.columns,
        "size",
        "position",
        "epoch",
        "taken",
    ]
    rows = mixed_df.collect()
    assert {row[:5] for row in rows} == set(NONEMPTY_DOCS)
    assert [row.position for row in rows] == sorted(row.position for row in rows)
    assert sum(row.taken for row in rows) == 1.5 * (50_000 + 5 * 40)


def test_empty_corpus(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], ["some item"]).collect() == []
