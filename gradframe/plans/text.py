"""Query plans that tokenize text and build vocabularies and training examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradframe.functions import scores as S
from gradframe.jobs.languages import corpus_vocabulary, train_then_test
from gradframe.jobs.tagging import encode_sentences
from gradframe.jobs.vocabulary import merge_vocabulary, read_vocabulary, init_vocabulary
from gradframe.kernels.layers import EMBED
from gradframe.models.parameters import SavedModel
from gradframe.operators import vocabulary as V
from gradframe.operators import windows
from gradframe.operators.labels import encode_labels
from gradframe.plans.inputs import WORDS_SQL, parameters, read_tokenized
from gradframe.runtime import new_scratch_path, ensure_parallelism
from gradframe.sources.tables import read_table

KEY = ["doc_id"]


def _read_layer_row_ids(
    spark: SparkSession, data_dir: str, layer: str, column: str
) -> DataFrame:
    rows = parameters(spark, data_dir).filter(
        (F.col("model") == "bow") & (F.col("layer") == layer)
    )
    return rows.select("row_name", F.col("row_no").cast("bigint")).toDF(
        column, f"{column}_id"
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's tokens and token count, preserving case and punctuation."""
    documents = read_tokenized(spark, data_dir, "documents")
    return documents.select(
        "doc_id", "tokens", F.array_size("tokens").alias("n_tokens")
    )


DOCUMENT_TOKENS_SQL = f"""
SELECT doc_id, {WORDS_SQL} AS tokens, len(tokens)::INT AS n_tokens FROM documents
"""


def vocab_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dense ID and a count for every distinct token in the documents."""
    return V.vocab_distinct(read_tokenized(spark, data_dir, "documents"))


SORTED_VOCABULARY_SQL = f"""
SELECT token, row_number() OVER (ORDER BY token) - 1 AS token_id, count(*) AS n
FROM (SELECT unnest({WORDS_SQL}) AS token FROM documents) GROUP BY token
"""


def approx_vocab_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a word model's size, per language and overall, without building a vocabulary."""
    return V.estimate_vocab_size(read_tokenized(spark, data_dir, "documents"), "lang")


def vocab_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign token IDs by first occurrence in the training split, then the test split."""
    return corpus_vocabulary(
        ensure_parallelism(read_table(spark, data_dir, "labelled_sentences"))
    ).select(
        "token",
        "token_id",
        S.class_name("source_no", ["train", "test"]).alias("first_split"),
        F.col("doc_id").alias("first_doc_id"),
        F.col("pos").alias("first_pos"),
    )


SENTENCE_WORDS_SQL = f"""
SELECT doc_id, split, (generate_subscripts(tokens, 1) - 1)::INT AS pos, unnest(tokens) AS token
FROM (SELECT *, {WORDS_SQL} AS tokens FROM labelled_sentences)
"""
FIRST_SEEN_VOCABULARY_SQL = f"""
SELECT token, row_number() OVER (ORDER BY split DESC, doc_id, pos) - 1 AS token_id,
       split AS first_split, doc_id AS first_doc_id, pos AS first_pos
FROM (SELECT * FROM ({SENTENCE_WORDS_SQL}) WHERE split IN ('train', 'test')
      QUALIFY row_number() OVER (PARTITION BY token ORDER BY split DESC, doc_id, pos) = 1)
"""


def vocab_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved classifier's vocabulary to a table and merge in each split's new tokens."""
    path = new_scratch_path(spark, "vocabulary")
    init_vocabulary(_read_layer_row_ids(spark, data_dir, "vocab", "token"), path)
    sentences = ensure_parallelism(read_table(spark, data_dir, "labelled_sentences"))
    for split in ("train", "test"):
        merge_vocabulary(sentences.filter(F.col("split") == split), split, path)
    return read_vocabulary(spark, path)


MERGED_VOCABULARY_SQL = f"""
WITH saved AS (SELECT row_name AS token, row_no::BIGINT AS token_id, 'saved' AS origin
               FROM model_weights WHERE model = 'bow' AND layer = 'vocab')
SELECT * FROM saved
UNION ALL
SELECT token, (SELECT max(token_id) FROM saved) + row_number() OVER (ORDER BY token_id), first_split
FROM ({FIRST_SEEN_VOCABULARY_SQL}) ANTI JOIN saved USING (token)
"""


def encode_tokens(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Encode sentences as token and label IDs; ``strict`` rejects tokens unseen in training."""
    sentences = read_tokenized(spark, data_dir, "labelled_sentences")
    vocabulary = V.vocab_first_seen(sentences.filter(F.col("split") == "train"), KEY)
    encoded = V.encode_tokens(
        sentences.drop("split"), KEY, vocabulary, None if strict else V.UNKNOWN
    )
    unknown_ids = F.filter("token_ids", lambda token_id: token_id == V.UNKNOWN)
    classes = _read_layer_row_ids(spark, data_dir, "out", "label")
    return encode_labels(encoded, KEY, "label", classes).select(
        "doc_id", "token_ids", F.array_size(unknown_ids).alias("n_unknown"), "label_id"
    )


ENCODED_SENTENCES_SQL = f"""
WITH known AS (SELECT * FROM ({FIRST_SEEN_VOCABULARY_SQL}) WHERE first_split = 'train'),
encoded AS (SELECT doc_id, list(coalesce(token_id, -1) ORDER BY pos) AS ids,
                   count(*) - count(token_id) AS n
            FROM ({SENTENCE_WORDS_SQL}) LEFT JOIN known USING (token) GROUP BY doc_id)
SELECT doc_id, coalesce(ids, []) AS token_ids, coalesce(n, 0)::INT AS n_unknown,
       row_no::BIGINT AS label_id
FROM labelled_sentences LEFT JOIN encoded USING (doc_id)
LEFT JOIN model_weights ON model = 'bow' AND layer = 'out' AND row_name = label
"""


def encode_tagged_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tagged sentence's status and, if valid, its aligned token and tag IDs."""
    return encode_sentences(
        ensure_parallelism(read_table(spark, data_dir, "tagged_sentences"))
    )


ENCODED_TAGGED_SENTENCES_SQL = """
WITH checked AS (
    SELECT *, [list_position(['DET', 'NN', 'V'], tag)::BIGINT - 1 FOR tag IN tags] AS ids,
           CASE WHEN coalesce(len(tokens), 0) = 0 OR list_count(tokens) < len(tokens)
                THEN 'bad_tokens'
                WHEN tags IS NULL THEN 'untagged'
                WHEN len(tags) <> len(tokens) THEN 'bad_length'
                WHEN list_count(ids) < len(ids) THEN 'bad_tag' ELSE 'ok' END AS status
    FROM tagged_sentences),
words AS (SELECT sentence_id, generate_subscripts(tokens, 1) AS pos, unnest(tokens) AS token
          FROM checked WHERE status = 'ok'),
known AS (SELECT token, row_number() OVER (ORDER BY min([sentence_id, pos])) - 1 AS token_id
          FROM words GROUP BY token),
encoded AS (SELECT sentence_id, list(token_id ORDER BY pos) AS token_ids
            FROM words JOIN known USING (token) GROUP BY sentence_id)
SELECT sentence_id, status, token_ids, CASE WHEN status = 'ok' THEN ids END AS tag_ids
FROM checked LEFT JOIN encoded USING (sentence_id)
"""


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return token counts per sentence as sparse feature rows."""
    sentences = ensure_parallelism(read_table(spark, data_dir, "labelled_sentences"))
    return V.bag_of_words(train_then_test(sentences), KEY, corpus_vocabulary(sentences))


WORD_COUNTS_SQL = f"""
SELECT doc_id, token_id, token, count(*) AS n
FROM ({SENTENCE_WORDS_SQL}) JOIN ({FIRST_SEEN_VOCABULARY_SQL}) USING (token)
WHERE split IN ('train', 'test') GROUP BY ALL
"""


def word_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build next-word examples from the passages, using the two preceding words as context."""
    return windows.word_ngrams(read_tokenized(spark, data_dir, "passages"))


PASSAGE_WORDS_SQL = f"""
SELECT doc_id, (generate_subscripts(tokens, 1) - 1)::INT AS pos, unnest(tokens) AS token
FROM (SELECT doc_id, {WORDS_SQL} AS tokens FROM passages)
"""
WORD_TRIGRAMS_SQL = f"""
SELECT doc_id, pos, [lag(token, 2) OVER w, lag(token) OVER w] AS context, token AS target
FROM ({PASSAGE_WORDS_SQL}) WINDOW w AS (PARTITION BY doc_id ORDER BY pos) QUALIFY pos >= 2
"""


def cbow_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build CBOW examples from the passages, with two context words on each side of the target."""
    return windows.cbow_windows(read_tokenized(spark, data_dir, "passages"))


CENTRE_WORDS_SQL = f"""
SELECT doc_id, pos,
       [lag(token, 2) OVER w, lag(token) OVER w, lead(token) OVER w, lead(token, 2) OVER w]
           AS context,
       token AS target
FROM ({PASSAGE_WORDS_SQL}) WINDOW w AS (PARTITION BY doc_id ORDER BY pos)
QUALIFY list_count(context) = 4
"""


def char_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build next-character examples with numeric codes from the passages, ignoring spaces."""
    return windows.char_ngrams(
        ensure_parallelism(read_table(spark, data_dir, "passages"))
    )


# DuckDB lowercases per character, so it differs from Spark for dotted capital I and final sigma.
CHARACTER_TRIGRAMS_SQL = """
SELECT doc_id, pos, first || second AS context, target,
       [unicode(first) % 32, unicode(second) % 32] AS context_codes
FROM (SELECT *, lag(target, 2) OVER w AS first, lag(target) OVER w AS second
      FROM (SELECT doc_id, (generate_subscripts(chars, 1) - 1)::INT AS pos, unnest(chars) AS target
            FROM (SELECT doc_id, regexp_extract_all(lower(text), '[^ ]') AS chars FROM passages))
      WINDOW w AS (PARTITION BY doc_id ORDER BY pos))
WHERE pos >= 2
"""


def embedding_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up and concatenate the saved trigram model's embeddings for each two-word context."""
    model = SavedModel.load(
        parameters(spark, data_dir), "ngram", growing=[EMBED, "out"]
    )
    contexts = windows.word_ngrams(read_tokenized(spark, data_dir, "passages")).drop(
        "target"
    )
    embedding_args = model.vocabulary(EMBED), model.vectors(EMBED), model.widths[EMBED]
    return V.embed_tokens(
        contexts, [*KEY, "pos"], *embedding_args, unknown=0, tokens="context"
    ).select(
        "doc_id",
        "pos",
        F.col("token_ids").alias("context_ids"),
        F.col("features").cast("array<float>"),
    )


CONTEXT_VECTORS_SQL = f"""
WITH embed AS (SELECT * FROM model_weights WHERE model = 'ngram' AND layer = 'embed'),
ids AS (SELECT doc_id, pos, coalesce(row_no, 0)::BIGINT AS id
        FROM ({PASSAGE_WORDS_SQL}) LEFT JOIN embed ON row_name = token)
SELECT doc_id, pos, [lag(id, 2) OVER w, lag(id) OVER w] AS context_ids,
       lag(weights, 2) OVER w || lag(weights) OVER w AS features
FROM ids JOIN embed ON row_no = id WINDOW w AS (PARTITION BY doc_id ORDER BY pos) QUALIFY pos >= 2
"""
