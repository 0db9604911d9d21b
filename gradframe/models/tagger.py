"""An LSTM part-of-speech tagger. The hidden state is reset to zero for each sentence."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradframe import arrow
from gradframe.functions import scores as S
from gradframe.functions.arrays import array_literal
from gradframe.kernels.layers import EMBED, Dense, Embedding
from gradframe.kernels.losses import cross_entropy
from gradframe.kernels.recurrent import Lstm
from gradframe.models.network import Evaluation, Model, Network
from gradframe.models.parameters import (
    SavedModel,
    parameter_table,
    token_layer,
    with_unknown_row,
)
from gradframe.operators.vocabulary import UNKNOWN, Vocabulary, encode_tokens
from gradframe.training.schedule import Adam, Schedule
from gradframe.training.trainer import Trainer

# Determiner, noun and verb, in id order.
TAGS = ("DET", "NN", "V")

SCHEDULE = Schedule(Adam(0.03), batch_size=32, min_updates=100)


def sentence_status(tags: Sequence[str] = TAGS) -> Column:
    """Validate ``tokens`` and ``tags`` for training; return the first error code, or ``ok``."""
    n_tokens = F.zeroifnull(F.array_size("tokens"))
    return (
        F.when((n_tokens == 0) | F.exists("tokens", F.isnull), "bad_tokens")
        .when(F.isnull("tags"), "untagged")
        .when(F.array_size("tags") != n_tokens, "bad_length")
        .when(
            F.array_size(F.array_except("tags", array_literal(tags, "string"))) > 0,
            "bad_tag",
        )
        .otherwise("ok")
    )


def tag_ids(tags: Sequence[str] = TAGS) -> Column:
    """Map each element of the ``tags`` column to its index in the tag list."""
    return F.transform("tags", lambda tag: S.class_id(tag, tags))


class TaggerLstm(Network):
    """Embedding, LSTM and per-token output layers. The loss weights all sentences equally."""

    inputs = token_columns = ("token_ids",)
    targets = ("tag_ids",)
    outputs = "scores array<array<double>>"
    slice_values = 1 << 17

    def __init__(self, n_tags: int, embedding_dim: int = 6, units: int = 6):
        self.vector_width = embedding_dim
        self.lstm = Lstm("lstm", embedding_dim, units)
        self.out = Dense("out", units, n_tags)

    def initial(self, rng):
        return self.lstm.initial(rng) | self.out.initial(rng)

    def _forward(self, weights, batch):
        lengths = arrow.value_lengths(batch["token_ids"])
        x, embed_backward = Embedding()(
            weights, arrow.flatten_values(batch["token_ids"])
        )
        scores, lstm_backward = self.lstm.read_out(
            self.out, weights, x, lengths, np.arange(len(x))
        )
        return scores, lambda d_scores, grads: embed_backward(
            lstm_backward(d_scores, grads), grads
        )

    def evaluate(self, weights, batch, rng):
        scores, backward = self._forward(weights, batch)
        lengths = arrow.value_lengths(batch["token_ids"])
        losses, d_scores = cross_entropy(scores, arrow.flatten_values(batch["tag_ids"]))
        return Evaluation.of(
            losses, d_scores, backward, np.repeat(1 / lengths, lengths)
        )

    def predict(self, weights, batch):
        return [
            arrow.to_list_array(
                self._forward(weights, batch)[0],
                arrow.value_lengths(batch["token_ids"]),
            )
        ]


@dataclass(frozen=True)
class Tagger:
    """A tagging model with its vocabulary, tag set and out-of-vocabulary token id."""

    model: Model
    vocabulary: Vocabulary
    tags: Sequence[str] = TAGS
    unknown: int = UNKNOWN

    @classmethod
    def untrained(
        cls, vocabulary: DataFrame, tags: Sequence[str] = TAGS, seed: int = 0
    ) -> Tagger:
        """Initialise a tagger. Unknown tokens get a zero embedding and are tagged from context."""
        network = TaggerLstm(len(tags))
        model = Model.untrained(
            vocabulary.sparkSession, network, vocabulary.count(), seed
        )
        return cls(model, vocabulary, tags)

    @classmethod
    def load(cls, parameters: DataFrame, name: str = "tagger") -> Tagger:
        """Load the ``embed``, ``lstm`` and ``out`` layers. Unknown tokens use embedding row 0."""
        saved = SavedModel.load(parameters, name, growing=[EMBED])
        network = TaggerLstm(
            len(saved.weights["out"]), saved.widths[EMBED], saved.widths["out"]
        )
        embeddings = None if EMBED in saved.weights else saved.vectors(EMBED)
        model = Model(network, saved.weights, embeddings)
        return cls(model, saved.vocabulary(EMBED), saved.row_names["out"], unknown=0)

    def parameters(self, spark: SparkSession, name: str = "tagger") -> DataFrame:
        """Export the weights as a parameter table that :meth:`load` can read."""
        embeddings = self.model.named_vectors(spark, self.vocabulary)
        if self.unknown == UNKNOWN:
            embeddings = with_unknown_row(
                embeddings, np.zeros(self.model.network.vector_width)
            )
        fixed_params = parameter_table(
            spark, name, self.model.fixed_weights, out=self.tags
        )
        return fixed_params.union(token_layer(name, EMBED, embeddings))

    def trainer(
        self, sentences: DataFrame, key: Sequence[str], schedule: Schedule
    ) -> Trainer:
        """Create a trainer from the current weights, using the sentences with status ``ok``."""
        valid_df = sentences.filter(sentence_status(self.tags) == "ok")
        tagged_df = valid_df.select(*key, "tokens", tag_ids(self.tags).alias("tag_ids"))
        examples = encode_tokens(tagged_df, key, self.vocabulary, self.unknown)
        return Trainer(examples, key, self.model, schedule)

    def tag(
        self, sentences: DataFrame, key: Sequence[str], actual: Column | None = None
    ) -> DataFrame:
        """Predict a tag for each token.

        Returns one row per token with the key, ``pos``, ``token``, ``scores``, the predicted
        ``tag`` and its ``probability``. ``actual`` is an optional array column that is exploded
        alongside the tokens and passed through under that name.
        """
        array_cols = {"token": F.col("tokens")} | (
            {} if actual is None else {"actual": actual}
        )
        non_empty_df = sentences.filter(F.array_size("tokens") > 0).withColumns(
            array_cols
        )
        scored_df = self.model.transform_tokens(
            non_empty_df.select(*key, "tokens", *array_cols),
            key,
            self.vocabulary,
            self.unknown,
        )
        exploded = F.posexplode(F.arrays_zip(*array_cols, "scores")).alias(
            "pos", "_token"
        )
        tokens = scored_df.select(*key, exploded)
        return tokens.select(*key, "pos", "_token.*").withColumns(
            {
                "tag": S.class_name(S.argmax("scores"), self.tags),
                "probability": S.max_probability("scores"),
            }
        )
