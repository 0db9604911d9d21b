"""Queries that run the corpus operators with production settings on a folder of standard tables."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradframe.llm.decontamination import find_contamination
from gradframe.llm.hyperplanes import find_near_duplicate_vectors
from gradframe.llm.language import LanguageIdentifier
from gradframe.llm.licenses import scan_licenses
from gradframe.llm.minhash import find_near_duplicates
from gradframe.llm.mixing import plan_mix, with_sizes
from gradframe.llm.ngram_model import NgramModel
from gradframe.llm.passages import remove_repeated_passages
from gradframe.llm.pii import find_personal_data
from gradframe.llm.stages import checkpoint
from gradframe.llm.token_files import read_token_files, write_token_files
from gradframe.llm.words import PLAIN_WORD, SPACED_WORD
from gradframe.runtime import new_scratch_path
from gradframe.sources.files import split_bytes
from gradframe.sources.folders import HadoopPath


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table, repartitioning it across all cores if it is a single small file."""
    path = f"{data_dir}/{table}.parquet"
    df = spark.read.parquet(path)
    if len(df.inputFiles()) == 1 and HadoopPath(spark, path).size() <= split_bytes(
        spark
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def _in_fold(num_folds: int, fold: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _join_distinct(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")


def _word_ngrams_sql(table: str, key: str, word_pattern: str, n: int) -> str:
    """Build SQL for each word's 1-based ``pos`` and the ``run`` of up to ``n`` words it starts."""
    lowercase_sql = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"""
    SELECT {key}, pos, list(word) OVER (
        PARTITION BY text_no ORDER BY pos ROWS BETWEEN CURRENT ROW AND {n - 1} FOLLOWING) AS run
    FROM (SELECT {key}, text_no, unnest(words) AS word, generate_subscripts(words, 1) AS pos
          FROM (SELECT {key}, row_number() OVER () AS text_no,
                       regexp_extract_all({lowercase_sql}, '{word_pattern}') AS words FROM {table}))
    """


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the validated spans."""

    def format_spans(spans_col: str) -> Column:
        parts = F.transform(
            spans_col, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("base", lambda s: s["kind"] == kind)
        return F.size(matching_spans).cast("bigint").alias(f"n_{kind}")

    pii_df = find_personal_data(read(spark, data_dir, "documents"))
    return pii_df.withColumn("base", F.filter("spans", lambda s: s["base"])).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    return find_near_duplicates(read(spark, data_dir, "documents"))


DOCUMENT_GROUPS_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, run FROM ({_word_ngrams_sql("documents", "doc_id", SPACED_WORD, 5)})
    WHERE len(run) = 5 OR pos = 1),
sizes AS (
    SELECT doc_id, count(run) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (run)
    GROUP BY one, other, a.n, b.n HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, using a model fitted with a 25% holdout."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select("doc_id", held_out, "lang_pred", "score", "spans")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(_join_distinct(F.col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = f"""
WITH runs AS ({_word_ngrams_sql("documents", "doc_id", PLAIN_WORD, 10)}),
windows AS (
    SELECT item_id, run AS wording FROM ({_word_ngrams_sql("benchmark", "item_id", PLAIN_WORD, 10)})
    WHERE len(run) = 10 OR pos = 1),
openings AS (
    SELECT doc_id, pos, size, run[1:size] AS wording
    FROM runs JOIN (SELECT DISTINCT len(wording) AS size FROM windows) ON size <= len(run)),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_distinct(list(item_id::VARCHAR)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(pos, pos + size)) AS hit
          FROM openings JOIN windows USING (wording))
    GROUP BY doc_id),
sizes AS (SELECT doc_id, count(*) AS n_words FROM runs GROUP BY doc_id)
SELECT doc_id, coalesce(sizes.n_words, 0) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(list_sort(items), ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN hits USING (doc_id)
"""


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count, cluster and keep flag at cosine similarity >= 0.9."""
    return find_near_duplicate_vectors(read(spark, data_dir, "embeddings"))


VECTOR_GROUPS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
               THEN list_cosine_similarity(a.vector, b.vector) >= 0.9 END),
reach(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT vec_id, other FROM reach JOIN links ON reached = one)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
       min(reached) AS component_id, min(reached) = vec_id AS kept
FROM reach GROUP BY vec_id
"""


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under an n-gram model fitted with a 20% holdout."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(5, 1)
    model = NgramModel.fit(docs.filter(~held_out))
    train_tokens = F.lit(model.tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and its first and last verbatim match positions."""
    licenses_df = scan_licenses(read(spark, data_dir, "documents"))
    return licenses_df.withColumn(
        "base", F.filter("notices", lambda notice: notice["verbatim"])
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").cast("bigint").alias("first_word"),
        F.array_max("base.start").cast("bigint").alias("last_word"),
        _join_distinct(F.col("base.label")).alias("base_labels"),
        _join_distinct(F.col("notices.label")).alias("labels"),
        F.coalesce(F.array_max("notices.containment"), F.lit(0.0)).alias("score"),
    )


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return remove_repeated_passages(read(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the mix samples from each document, ordered by first read."""
    doc_sizes = with_sizes(read(spark, data_dir, "documents")).select(
        "doc_id", "source", "size"
    )
    first_read = F.array_min("reads.position").alias("position")
    plan = plan_mix(checkpoint(doc_sizes))
    plan = plan.select("doc_id", "size", "source_size", "target", "taken", first_read)
    return plan.orderBy(F.col("position").asc_nulls_last(), "doc_id")


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each one's offset, length and checksum.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    path = new_scratch_path(spark, "token-files")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_token_files(docs, path, tokenizer_path, end_id=2)
    return read_token_files(spark, path, packed=True).selectExpr(
        "doc_id",
        "start",
        "octet_length(token_ids) div 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )
