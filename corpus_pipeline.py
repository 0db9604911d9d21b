"""Five-stage pipeline from raw documents to a training order, with each stage saved as Parquet.

Each stage reads the output of the previous one. All stages except the last preserve their input
columns, including extra columns with any name. Texts are never truncated, and all five stages
accept an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradframe.llm.decontamination import decontaminate
from gradframe.llm.language import LanguageIdentifier
from gradframe.llm.minhash import drop_near_duplicates
from gradframe.llm.mixing import plan_mix, build_training_order, with_sizes
from gradframe.llm.pii import redact
from gradframe.llm.queries import read
from gradframe.runtime import new_scratch_path
from gradframe.sources.tables import write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which no known language accounts for at least half of the text.

    The language identifier is fitted on rows with a non-null ``lang``, then classifies every row by
    its text alone. Texts that are null, empty or have no letters are dropped, as are all texts if
    no row has a ``lang``. Null ids and sources are allowed, and duplicate rows get the same result.
    """
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near duplicates.

    Rows with a null id, or a null or blank text, never match as near duplicates. Rows with the same
    id and text are reduced to one. Nulls in other columns have no effect.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or an entire shorter item.

    Only the text is checked: null and empty texts are kept, and duplicate rows get the same result.
    """
    return decontaminate(docs, read(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars``.

    All rows are kept, including duplicates. A null text stays null and has a null ``n_chars``.
    """
    return redact(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the training mix, in training order.

    Adds ``size``, ``position``, ``epoch`` and ``taken``, overwriting columns with those names, and
    drops ``source_size``, ``target`` and ``reads``. Null and blank texts are excluded, a null
    source counts as its own source, and duplicate rows count as separate documents. Ties in
    ``position`` are broken by id and epoch.
    """
    return build_training_order(plan_mix(with_sizes(docs)))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the last stage's output.

    Each stage's table is written under ``output``, which defaults to a new shared scratch path.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs
