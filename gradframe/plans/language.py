"""Training and inference for language classifiers, word and character models, and taggers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradframe.jobs import languages, tagging, words
from gradframe.models import letters
from gradframe.models.bag_of_words import TextClassifier
from gradframe.models.tagger import Tagger
from gradframe.models.words import CBOW, TRIGRAM, WordModel
from gradframe.operators.metrics import sequence_loss
from gradframe.plans.inputs import parameters, read_tokenized
from gradframe.plans.text import PASSAGE_WORDS_SQL, SENTENCE_WORDS_SQL
from gradframe.runtime import pin, new_scratch_path, ensure_parallelism
from gradframe.sources.tables import read_table

KEY = ["doc_id"]


def _read_texts(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, table))


def language_confusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bag-of-words language classifier; return its confusion matrix on a 20% holdout."""
    documents = _read_texts(spark, data_dir, "documents").withColumnRenamed(
        "lang", "label"
    )
    return languages.language_confusion(documents)


def sentence_language_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language classifier on the training sentences and classify the test sentences."""
    sentences = _read_texts(spark, data_dir, "labelled_sentences")
    return languages.classify_sentences(
        sentences, new_scratch_path(spark, "sentence-languages")
    )


def bow_gradient_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentence classifier's weights after 100 full-batch gradient descent steps."""
    return languages.descend_whole_table(
        _read_texts(spark, data_dir, "labelled_sentences")
    )


def validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentence classifier's training loss and test accuracy at steps 0, 50 and 100."""
    return languages.track_descent(_read_texts(spark, data_dir, "labelled_sentences"))


def cross_validate_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentence classifier's 5-fold CV loss and correct counts at four learning rates."""
    sentences = _read_texts(spark, data_dir, "labelled_sentences")
    return languages.cross_validate_rates(
        sentences, new_scratch_path(spark, "rate-trials")
    )


def score_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sentence's language with the saved bag-of-words classifier."""
    sentences = read_tokenized(spark, data_dir, "labelled_sentences").select(
        *KEY, "tokens"
    )
    predictions = TextClassifier.load(parameters(spark, data_dir)).classify(
        sentences, KEY
    )
    return predictions.select(
        *KEY, "n_known", "predicted", F.exp("log_prob").alias("probability")
    )


SAVED_CLASSIFIER_SQL = """
vocab AS (SELECT row_name AS token, row_no + 1 AS place FROM model_weights
          WHERE model = 'bow' AND layer = 'vocab'),
classes AS (SELECT row_no, row_name, weights, bias FROM model_weights
            WHERE model = 'bow' AND layer = 'out'),
terms AS (SELECT row_no, generate_subscripts(weights, 1) AS place, unnest(weights)::DOUBLE AS weight
          FROM classes)
"""
SENTENCE_LANGUAGES_SQL = f"""
WITH {SAVED_CLASSIFIER_SQL},
sums AS (SELECT doc_id, row_no, count(*) AS n, sum(weight) AS total
         FROM ({SENTENCE_WORDS_SQL}) JOIN vocab USING (token) JOIN terms USING (place)
         GROUP BY ALL),
scored AS (SELECT doc_id, row_no, row_name, n, coalesce(total, 0) + coalesce(bias, 0) AS score,
                  score - max(score) OVER (PARTITION BY doc_id) AS gap
           FROM (SELECT doc_id, unnest((SELECT list(row_no) FROM classes)) AS row_no
                 FROM labelled_sentences)
           JOIN classes USING (row_no) LEFT JOIN sums USING (doc_id, row_no))
SELECT doc_id, coalesce(max(n), 0)::INT AS n_known,
       first(row_name ORDER BY score DESC, row_no) AS predicted, 1 / sum(exp(gap)) AS probability
FROM scored GROUP BY doc_id
"""


def term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved classifier's per-language weight for each token in the test sentences."""
    test_df = read_tokenized(spark, data_dir, "labelled_sentences").filter(
        F.col("split") == "test"
    )
    classifier = TextClassifier.load(parameters(spark, data_dir))
    return classifier.term_weights(test_df.select(F.explode("tokens").alias("token")))


TERM_WEIGHTS_SQL = f"""
WITH {SAVED_CLASSIFIER_SQL}
SELECT token, row_name AS label, weight
FROM (SELECT token, unnest((SELECT list(row_no) FROM classes)) AS row_no
      FROM (SELECT DISTINCT token FROM ({SENTENCE_WORDS_SQL}) WHERE split = 'test'))
JOIN classes USING (row_no) LEFT JOIN vocab USING (token) LEFT JOIN terms USING (row_no, place)
"""


def trigram_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trigram model on the passages and predict the next word at every position."""
    passages = _read_texts(spark, data_dir, "passages")
    return words.predict_next_words(passages, new_scratch_path(spark, "trigrams"))


def cbow_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train CBOW embeddings for every word in the passages."""
    passages = _read_texts(spark, data_dir, "passages")
    return words.learn_word_vectors(passages, new_scratch_path(spark, "word-vectors"))


def corpus_word_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an embedding model on the full corpus and vocabulary and return its parameter rows."""
    documents = _read_texts(spark, data_dir, "documents")
    return words.train_word_model(
        documents, new_scratch_path(spark, "word-model")
    ).drop("model")


def word_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the saved CBOW model on the passages and return all word embeddings."""
    passages = _read_texts(spark, data_dir, "passages")
    output_path = new_scratch_path(spark, "updated-words")
    return words.update_word_model(passages, parameters(spark, data_dir), output_path)


# Matches the output of word_model_update, excluding the learned embeddings.
EXTENDED_VOCABULARY_SQL = f"""
WITH saved AS (SELECT row_name AS token, row_no::BIGINT AS token_id FROM model_weights
               WHERE model = 'cbow' AND layer = 'embed')
SELECT token, token_id, false AS is_new FROM saved WHERE token IS NOT NULL
UNION ALL
SELECT token, (SELECT max(token_id) FROM saved) + row_number() OVER (ORDER BY token), true
FROM (SELECT DISTINCT token FROM ({PASSAGE_WORDS_SQL})) ANTI JOIN saved USING (token)
"""


def score_next_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved trigram model's next-word predictions and target log-probabilities."""
    model = WordModel.load(parameters(spark, data_dir), "ngram", TRIGRAM)
    return model.score(read_tokenized(spark, data_dir, "passages"), KEY)


# Template parameters: model (model name), context (expression for the context embeddings)
# and after (number of context words following the target).
WORD_SCORES_SQL = f"""
WITH saved AS (SELECT layer, row_no, row_name, weights::DOUBLE[] AS weights,
                      coalesce(bias, 0)::DOUBLE AS bias
               FROM model_weights WHERE model = '{{model}}'),
embed AS (SELECT row_no, row_name, weights AS vector FROM saved WHERE layer = 'embed'),
ids AS (SELECT doc_id, pos, coalesce(row_no, 0)::BIGINT AS target_id
        FROM ({PASSAGE_WORDS_SQL}) LEFT JOIN embed ON row_name = token),
examples AS (SELECT doc_id, pos, target_id, {{context}} AS features
             FROM ids JOIN embed ON row_no = target_id
             WINDOW w AS (PARTITION BY doc_id ORDER BY pos)
             QUALIFY pos >= 2 AND lead(pos, {{after}}) OVER w IS NOT NULL),
hidden AS (SELECT doc_id, pos, target_id,
                  list(greatest(list_dot_product(features, weights) + bias, 0) ORDER BY row_no) AS h
           FROM examples JOIN saved ON layer = 'fc1' GROUP BY ALL),
scores AS (SELECT doc_id, pos, target_id, row_no, list_dot_product(h, weights) + bias AS score
           FROM hidden JOIN saved ON layer = 'out')
SELECT doc_id, pos, target_id, arg_max(row_no, (score, -row_no))::BIGINT AS predicted_id,
       max(score) FILTER (row_no = target_id) - ln(sum(exp(score))) AS log_prob
FROM scores GROUP BY ALL
"""
NEXT_WORDS_SQL = WORD_SCORES_SQL.format(
    model="ngram", context="lag(vector, 2) OVER w || lag(vector) OVER w", after=0
)


def score_centre_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved CBOW model's centre-word prediction loss per passage."""
    model = WordModel.load(parameters(spark, data_dir), "cbow", CBOW)
    scored = model.score(read_tokenized(spark, data_dir, "passages"), KEY)
    losses = scored.select(*KEY, (0.0 - F.col("log_prob")).alias("loss"))
    passage_ids = read_table(spark, data_dir, "passages").select(*KEY)
    return sequence_loss(losses.unionByName(passage_ids, allowMissingColumns=True), KEY)


CENTRE_WORD_SCORES_SQL = WORD_SCORES_SQL.format(
    model="cbow",
    context=" || ".join(f"lead(vector, {offset}) OVER w" for offset in (-2, -1, 1, 2)),
    after=2,
)
PASSAGE_LOSSES_SQL = f"""
SELECT doc_id, count(log_prob) AS n_examples, coalesce(-sum(log_prob), 0) AS total_loss,
       -avg(log_prob) AS mean_loss
FROM passages LEFT JOIN ({CENTRE_WORD_SCORES_SQL}) USING (doc_id) GROUP BY doc_id
"""


def char_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a next-character model on the passages and return its probability for each trigram."""
    counts = pin(
        letters.count_letter_trigrams(_read_texts(spark, data_dir, "passages"))
    )
    return letters.predict_letter_probabilities(
        counts, letters.fit_letter_model(counts).model
    )


def score_next_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved character trigram model on each passage."""
    model = letters.load_letter_model(parameters(spark, data_dir))
    return letters.score_letters(_read_texts(spark, data_dir, "passages"), KEY, model)


def sequence_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a part-of-speech tagger and tag every token, including those in untagged sentences."""
    sentences = _read_texts(spark, data_dir, "tagged_sentences")
    return tagging.train_tagger(sentences, new_scratch_path(spark, "tagger"))


def tagger_fine_tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the saved tagger for five full-batch steps and return the loss history."""
    sentences = _read_texts(spark, data_dir, "tagged_sentences")
    output_path = new_scratch_path(spark, "tuned-tagger")
    return tagging.fine_tune_tagger(sentences, parameters(spark, data_dir), output_path)


def tag_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each token's part-of-speech tag with the saved tagger."""
    sentences = _read_texts(spark, data_dir, "tagged_sentences")
    return (
        Tagger.load(parameters(spark, data_dir))
        .tag(sentences, ["sentence_id"])
        .drop("scores")
    )
