"""Build vocabularies, ``(token, token_id)`` tables with dense ids, and encode text with them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradframe import arrow
from gradframe.functions.arrays import value_counts
from gradframe.functions.text import words
from gradframe.operators.joins import Dictionary, add_from_dictionary, lookup
from gradframe.operators.numbering import number_rows

Vocabulary = Dictionary

UNKNOWN = -1
# HyperLogLog sketches with 2^15 registers estimate distinct counts with a standard error of 0.6%.
SKETCH_BITS = 15


def vocabulary_table(spark: SparkSession, vocabulary: Vocabulary) -> DataFrame:
    """Return the vocabulary as a DataFrame of non-null ``token`` and ``token_id``."""
    df = (
        vocabulary
        if isinstance(vocabulary, DataFrame)
        else spark.createDataFrame(vocabulary)
    )
    return df.select("token", F.col("token_id").cast("bigint")).dropna()


def with_tokens(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its ``tokens``."""
    return texts.withColumn("tokens", words("text")).drop("text")


def union_corpora(*corpora: DataFrame) -> DataFrame:
    """Union the corpora, adding a zero-based ``source_no`` that records their input order."""
    combined_df, *other_dfs = (
        df.withColumn("source_no", F.lit(i)) for i, df in enumerate(corpora)
    )
    for corpus in other_dfs:
        combined_df = combined_df.unionByName(corpus)
    return combined_df


def vocab_distinct(df: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Build a vocabulary with token counts ``n``, assigning ids in code point order."""
    occurrences = df.select(F.explode(tokens).alias("token"))
    counts = occurrences.groupBy("token").agg(F.count("*").alias("n"))
    return number_rows(counts, ["token"], "token_id").select("token", "token_id", "n")


def estimate_vocab_size(df: DataFrame, by: str, tokens: str = "tokens") -> DataFrame:
    """Count ``n_tokens`` and estimate ``vocab_size`` for scope ``all`` and each ``<by>:<value>``.

    A single scan builds an HLL sketch per value, and only the sketches are shuffled and merged.
    """
    occurrences = df.select(by, F.explode_outer(tokens).alias("token"))
    sketches = occurrences.groupBy(by).agg(
        F.count("token").alias("n"),
        F.hll_sketch_agg("token", SKETCH_BITS).alias("sketch"),
    )
    scopes = F.array_compact(F.array(F.lit("all"), F.concat(F.lit(f"{by}:"), by)))
    default_total = arrow.dataframe_from_rows(
        df.sparkSession, [("all", 0)], "scope string, n bigint"
    )
    return (
        sketches.withColumn("scope", F.explode(scopes))
        .unionByName(default_total, allowMissingColumns=True)
        .groupBy("scope")
        .agg(
            F.sum("n").alias("n_tokens"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("vocab_size"),
        )
    )


def _first_appearances(df: DataFrame, order: Sequence[str], tokens: str) -> DataFrame:
    occurrences = df.select(*order, F.posexplode(tokens).alias("pos", "token"))
    first_seen_df = occurrences.groupBy("token").agg(
        F.min(F.struct(*order, "pos")).alias("first")
    )
    return first_seen_df.select("token", "first.*")


def vocab_first_seen(
    df: DataFrame, order: Sequence[str], tokens: str = "tokens"
) -> DataFrame:
    """Build a vocabulary with ids in order of first occurrence, by ``order`` and then ``pos``."""
    return number_rows(
        _first_appearances(df, order, tokens), [*order, "pos"], "token_id"
    )


def new_tokens(
    vocabulary: DataFrame, df: DataFrame, order: Sequence[str], tokens: str = "tokens"
) -> DataFrame:
    """Return the tokens missing from ``vocabulary``, assigning the next ids by first occurrence."""
    max_id = vocabulary.agg(F.max("token_id")).first()[0]
    unseen_df = _first_appearances(df, order, tokens).join(
        vocabulary, "token", "left_anti"
    )
    start = 0 if max_id is None else max_id + 1
    return number_rows(unseen_df, [*order, "pos"], "token_id", start=start).select(
        "token", "token_id"
    )


def bag_of_words(
    df: DataFrame, key: Sequence[str], vocabulary: DataFrame, tokens: str = "tokens"
) -> DataFrame:
    """Return sparse term counts: one row per text and known token, with ``token_id`` and ``n``."""
    counts = df.select(*key, F.inline(value_counts(tokens)).alias("token", "n"))
    matched_df = lookup(
        counts, vocabulary.select("token", "token_id"), ["token"], key, "inner"
    )
    return matched_df.select(*key, "token_id", "token", "n")


def add_from_token_ids(
    df: DataFrame,
    key: Sequence[str],
    vocabulary: Vocabulary,
    kernel: Callable[[pa.Array], Sequence[arrow.Values]],
    ddl: str,
    unknown: int | None = UNKNOWN,
    tokens: str = "tokens",
    slice_values: int = arrow.MAX_SLICE_VALUES,
) -> DataFrame:
    """Replace a token array with the ``ddl`` columns that ``kernel`` computes from its ids.

    Tokens are encoded as in :func:`encode_tokens`, but rows are serialised to Python only once.
    """

    def encode_batch(
        vocab_table: pa.Table, batch: pa.RecordBatch
    ) -> Sequence[arrow.Values]:
        flat_tokens = batch[tokens].flatten()
        indices = pc.index_in(flat_tokens, vocab_table["token"])
        if unknown is None and indices.null_count:
            raise ValueError(
                f"unknown token: {flat_tokens.filter(indices.is_null())[0]}"
            )
        ids = vocab_table["token_id"].combine_chunks().take(indices).fill_null(unknown)
        return kernel(arrow.to_list_array(ids, arrow.value_lengths(batch[tokens])))

    if isinstance(vocabulary, DataFrame):
        vocabulary = vocabulary_table(df.sparkSession, vocabulary)
    return add_from_dictionary(
        df,
        key,
        tokens,
        vocabulary,
        lambda vocab_table: partial(encode_batch, vocab_table),
        ddl,
        drop=[tokens],
        slice_values=slice_values,
    )


def encode_tokens(
    df: DataFrame,
    key: Sequence[str],
    vocabulary: Vocabulary,
    unknown: int | None = UNKNOWN,
    tokens: str = "tokens",
) -> DataFrame:
    """Replace a token array with ``token_ids``, preserving order and duplicates.

    A null array becomes an empty array. An out-of-vocabulary token gets the id ``unknown``, or
    fails the job if ``unknown`` is None.
    """
    ddl = "token_ids array<bigint>"
    return add_from_token_ids(
        df, key, vocabulary, lambda ids: [ids], ddl, unknown, tokens
    )


class VectorIndex:
    """A task-local embedding matrix built from rows of a ``(token_id, vector)`` table."""

    def __init__(self, entries: pa.Table, width: int):
        entries = entries.sort_by("token_id")
        self.ids = entries["token_id"].to_numpy()
        self.matrix = arrow.flatten_values(entries["vector"].combine_chunks()).reshape(
            -1, width
        )


def find_id_positions(ids: np.ndarray, token_ids: pa.Array) -> np.ndarray:
    """Map each id in a scalar or list column to its index in sorted ``ids``, or ``UNKNOWN``."""
    flat_ids = pa.array(arrow.flatten_values(token_ids), pa.int64())
    return (
        pc.index_in(flat_ids, pa.array(ids, pa.int64())).fill_null(UNKNOWN).to_numpy()
    )


def _gather_vectors(index: VectorIndex, token_ids: pa.Array) -> pa.Array:
    positions = find_id_positions(index.ids, token_ids)
    width = index.matrix.shape[1]
    vectors = np.zeros((len(positions), width))
    vectors[positions != UNKNOWN] = index.matrix[positions[positions != UNKNOWN]]
    return arrow.to_list_array(vectors.ravel(), arrow.value_lengths(token_ids) * width)


def embedding_lookup(
    df: DataFrame, key: Sequence[str], ids_col: str, vectors: Dictionary, width: int
) -> DataFrame:
    """Add ``features``, the concatenated embeddings of ``ids_col``, with zeros for unknown ids."""

    def make_lookup_kernel(entries: pa.Table) -> arrow.Kernel:
        index = VectorIndex(entries, width)
        return lambda batch: [_gather_vectors(index, batch[ids_col])]

    slice_values = max(1, arrow.MAX_SLICE_VALUES // width)
    return add_from_dictionary(
        df,
        key,
        ids_col,
        vectors,
        make_lookup_kernel,
        "features array<double>",
        slice_values=slice_values,
    )


def embed_tokens(
    df: DataFrame,
    key: Sequence[str],
    vocabulary: Vocabulary,
    vectors: Dictionary,
    width: int,
    unknown: int | None = UNKNOWN,
    tokens: str = "tokens",
) -> DataFrame:
    """Run :func:`encode_tokens` and :func:`embedding_lookup`, in one pass for in-memory vectors."""
    if isinstance(vectors, DataFrame):
        encoded_df = encode_tokens(df, key, vocabulary, unknown, tokens)
        return embedding_lookup(encoded_df, key, "token_ids", vectors, width)
    broadcast = df.sparkSession.sparkContext.broadcast(vectors)
    index: VectorIndex | None = None

    def embed(ids: pa.Array) -> list[pa.Array]:
        nonlocal index
        index = index or VectorIndex(broadcast.value, width)
        return [ids, _gather_vectors(index, ids)]

    ddl = "token_ids array<bigint>, features array<double>"
    slice_values = max(1, arrow.MAX_SLICE_VALUES // width)
    return add_from_token_ids(
        df, key, vocabulary, embed, ddl, unknown, tokens, slice_values
    )
