"""A character-level LSTM that predicts a letter from the previous two.

There are only 676 possible contexts, so a corpus of any size is aggregated to trigram counts for
training, and scored by joining it to the model's 676 precomputed predictions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradframe import arrow
from gradframe.functions import scores as S
from gradframe.functions.text import letter_ids
from gradframe.kernels.layers import EMBED, Dense, Embedding
from gradframe.kernels.losses import weighted_cross_entropy
from gradframe.kernels.recurrent import Lstm, last_row_indices
from gradframe.models.network import Evaluation, Model, Network
from gradframe.models.parameters import SavedModel
from gradframe.operators.windows import context_windows
from gradframe.training.schedule import Adam, Schedule
from gradframe.training.trainer import FitResult, fit_model

LETTERS = string.ascii_lowercase
N_LETTERS = len(LETTERS)
N_CONTEXTS = N_LETTERS**2

# One batch holds the counts for every context, so each update uses the exact full-batch gradient.
SCHEDULE = Schedule(
    Adam(0.05), epochs=300, batch_size=N_CONTEXTS, sync_every=300, lanes=1
)


class LetterLstm(Network):
    """A 3-dimensional letter embedding, a 10-unit LSTM and a dense layer on its last output."""

    inputs = ("context",)
    targets = ("counts",)
    lstm = Lstm("lstm", inputs=3, units=10)
    out = Dense("out", 10, N_LETTERS)

    def initial(self, rng):
        embeddings = {EMBED: rng.normal(size=(N_LETTERS, self.lstm.inputs))}
        return embeddings | self.lstm.initial(rng) | self.out.initial(rng)

    def _forward(self, weights, batch):
        lengths = arrow.value_lengths(batch["context"])
        x, embed_backward = Embedding()(weights, arrow.flatten_values(batch["context"]))
        scores, lstm_backward = self.lstm.read_out(
            self.out, weights, x, lengths, last_row_indices(lengths)
        )
        return scores, lambda grad_output, grads: embed_backward(
            lstm_backward(grad_output, grads), grads
        )

    def evaluate(self, weights, batch, rng):
        scores, backward = self._forward(weights, batch)
        counts = arrow.matrix(batch["counts"], scores.dtype)
        evaluation = Evaluation.of(*weighted_cross_entropy(scores, counts), backward)
        return evaluation._replace(weight=float(counts.sum()))

    def predict(self, weights, batch):
        return [self._forward(weights, batch)[0]]


def load_letter_model(parameters_df: DataFrame, name: str = "letter_lstm") -> Model:
    """Load a model from saved ``embed``, ``lstm`` and ``out`` layers, with a-z as rows 0-25."""
    return Model(LetterLstm(), SavedModel.load(parameters_df, name).weights)


def _build_examples(texts_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    windows_df = context_windows(
        texts_df.select(*key_cols, letter_ids("text").alias("ids")), "ids", before=2
    )
    context_id = F.col("context")[0] * N_LETTERS + F.col("context")[1]
    return windows_df.select(*key_cols, context_id.alias("context_id"), "target")


def _with_context(df: DataFrame) -> DataFrame:
    first_letter_id = (F.col("context_id") / N_LETTERS).cast("int")
    return df.withColumn(
        "context", F.array(first_letter_id, F.col("context_id") % N_LETTERS)
    )


def _predict_all_contexts(spark: SparkSession, model: Model) -> DataFrame:
    contexts_df = spark.range(0, N_CONTEXTS, 1, 1).select(
        F.col("id").cast("int").alias("context_id")
    )
    return model.transform(_with_context(contexts_df)).select(
        "context_id",
        S.argmax("scores").alias("predicted"),
        S.log_softmax("scores").alias("log_probs"),
    )


def count_letter_trigrams(texts_df: DataFrame) -> DataFrame:
    """Count ASCII letter trigrams in ``text``, returning ``n`` per ``context_id`` and ``target``."""
    return (
        _build_examples(texts_df, [])
        .groupBy("context_id", "target")
        .agg(F.count("*").alias("n"))
    )


def fit_letter_model(counts_df: DataFrame, schedule: Schedule = SCHEDULE) -> FitResult:
    """Train on :func:`count_letter_trigrams` output, which gives the same loss as raw examples."""
    target_counts_sql = ", ".join(
        f"sum(if(target = {i}, n, 0))" for i in range(N_LETTERS)
    )
    contexts_df = counts_df.groupBy("context_id").agg(
        F.expr(f"array({target_counts_sql})").alias("counts")
    )
    initial_model = Model.untrained(
        counts_df.sparkSession, LetterLstm(), seed=schedule.seed
    )
    return fit_model(
        _with_context(contexts_df), ["context_id"], initial_model, schedule
    )


def predict_letter_probabilities(counts_df: DataFrame, model: Model) -> DataFrame:
    """Return ``context``, ``target``, ``n`` and ``probability`` for every context and letter."""
    log_probs_df = _predict_all_contexts(counts_df.sparkSession, model).select(
        "context_id", F.posexplode("log_probs").alias("target", "log_prob")
    )
    context_letters = F.transform(
        "context", lambda letter_id: S.class_name(letter_id, LETTERS)
    )
    return _with_context(
        log_probs_df.join(counts_df, ["context_id", "target"], "left")
    ).select(
        F.array_join(context_letters, "").alias("context"),
        S.class_name("target", LETTERS).alias("target"),
        F.zeroifnull("n").alias("n"),
        F.exp("log_prob").alias("probability"),
    )


def score_letters(
    texts_df: DataFrame, key_cols: Sequence[str], model: Model
) -> DataFrame:
    """Return ``n_examples``, ``n_correct`` and ``mean_loss`` per text, even if it has no examples."""
    predictions_df = F.broadcast(_predict_all_contexts(texts_df.sparkSession, model))
    scored_df = (
        _build_examples(texts_df, key_cols)
        .join(predictions_df, "context_id", "left")
        .select(
            *key_cols,
            (F.col("predicted") == F.col("target")).alias("correct"),
            S.negative_log_likelihood("log_probs", "target").alias("loss"),
        )
    )
    return (
        scored_df.unionByName(texts_df.select(*key_cols), allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(
            F.count("loss").alias("n_examples"),
            F.count_if("correct").alias("n_correct"),
            F.avg("loss").alias("mean_loss"),
        )
    )
