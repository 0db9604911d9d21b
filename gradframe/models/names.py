"""Character-level RNNs for short strings: a name classifier and a name generator.

Both use a linear recurrence (no activation) over one-hot encoded characters.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradframe import arrow
from gradframe.functions import scores as S
from gradframe.functions.arrays import array_literal
from gradframe.functions.random import random_bits
from gradframe.functions.text import (
    EOS_ID,
    NAME_ALPHABET,
    GENERATOR_ALPHABET,
    char_ids,
    characters,
)
from gradframe.kernels.layers import Dense, Weights
from gradframe.kernels.losses import cross_entropy
from gradframe.kernels.recurrent import LinearRecurrent, last_row_indices
from gradframe.models.network import Evaluation, Model, Network, weights_dtype
from gradframe.models.parameters import SavedModel, parameter_table
from gradframe.operators.labels import count_rows_per_class
from gradframe.operators.rows import head_rows
from gradframe.runtime import pin, repartition_by_key
from gradframe.training.schedule import Adam, Schedule
from gradframe.training.trainer import fit_model

UNITS = 128
N_SYMBOLS = EOS_ID + 1
DROPOUT = 0.1
MAX_GENERATED_CHARS = 20
INITIAL_ATTEMPTS_PER_VARIANT = 4

CLASSIFIER_SCHEDULE = Schedule(
    Adam(0.003), batch_size=64, min_updates=300, max_norm=1.0
)
GENERATOR_SCHEDULE = Schedule(Adam(0.003), batch_size=32, min_updates=300, max_norm=1.0)

PROMPT_COLUMNS = ("category", "start_letter")


def _one_hot(ids: np.ndarray, size: int, dtype: np.dtype) -> np.ndarray:
    return (ids[:, None] == np.arange(size)).astype(dtype)


def _shift_rows(rows: np.ndarray, lengths: np.ndarray, offset: int) -> np.ndarray:
    """Lag (``offset`` 1) or lead (-1) the rows within each name, padding with zeros."""
    shifted = np.roll(rows, offset, axis=0)
    shifted[last_row_indices(lengths) - (lengths - 1 if offset == 1 else 0)] = 0
    return shifted


class NameClassifierRnn(Network):
    """Scores a name from its last character and the preceding hidden state."""

    inputs = ("char_ids",)
    targets = ("category_id", "weight")
    slice_values = 1 << 13

    def __init__(self, n_categories: int):
        self.hidden = LinearRecurrent("hidden", len(NAME_ALPHABET), UNITS)
        self.out = Dense("out", len(NAME_ALPHABET) + UNITS, n_categories)

    def initial(self, rng):
        return self.hidden.initial(rng) | self.out.initial(rng)

    def constrain(self, weights):
        self.hidden.contract(weights)

    def _forward(self, weights, batch):
        lengths = arrow.value_lengths(batch["char_ids"])
        last_idx = last_row_indices(lengths)
        has_prev = lengths > 1
        x = _one_hot(
            arrow.flatten_values(batch["char_ids"]),
            self.hidden.inputs,
            weights_dtype(weights),
        )
        states, hidden_backward = self.hidden(weights, x, lengths)
        prev_states = states[last_idx - 1] * has_prev[:, None]
        scores, out_backward = self.out(weights, np.hstack([x[last_idx], prev_states]))

        def backward(grad_output, gradient):
            grad_states = np.zeros_like(states)
            grad_states[last_idx[has_prev] - 1] = out_backward(grad_output, gradient)[
                has_prev, -UNITS:
            ]
            hidden_backward(grad_states, gradient)

        return scores, backward

    def evaluate(self, weights, batch, rng):
        scores, backward = self._forward(weights, batch)
        losses, grad_output = cross_entropy(
            scores, arrow.flatten_values(batch["category_id"])
        )
        return Evaluation.of(
            losses, grad_output, backward, arrow.flatten_values(batch["weight"])
        )

    def predict(self, weights, batch):
        return [self._forward(weights, batch)[0]]


class NameGeneratorRnn(Network):
    """Scores the next character or EOS token, given the category and the preceding characters."""

    inputs = ("category_id", "char_ids")
    targets = ("weight",)
    outputs = "total_loss double"

    def __init__(self, n_categories: int):
        self.n_categories = n_categories
        self.hidden = LinearRecurrent("hidden", n_categories + N_SYMBOLS, UNITS)
        self.middle = Dense("middle", self.hidden.inputs + UNITS, N_SYMBOLS)
        self.out = Dense("out", UNITS + N_SYMBOLS, N_SYMBOLS)
        self.slice_values = max(1 << 8, (1 << 20) // self.middle.inputs)

    def initial(self, rng):
        return (
            self.hidden.initial(rng) | self.middle.initial(rng) | self.out.initial(rng)
        )

    def constrain(self, weights):
        self.hidden.contract(weights)

    def _input(
        self, category_ids: np.ndarray, symbol_ids: np.ndarray, dtype: np.dtype
    ) -> np.ndarray:
        parts = _one_hot(category_ids, self.n_categories, dtype), _one_hot(
            symbol_ids, N_SYMBOLS, dtype
        )
        return np.hstack(parts)

    def _scores(
        self,
        weights: Weights,
        x: np.ndarray,
        prev_states: np.ndarray,
        states: np.ndarray,
    ):
        middle, middle_backward = self.middle(weights, np.hstack([x, prev_states]))
        scores, out_backward = self.out(weights, np.hstack([states, middle]))
        return scores, middle_backward, out_backward

    def _forward(self, weights, batch):
        ids = arrow.flatten_values(batch["char_ids"])
        lengths = arrow.value_lengths(batch["char_ids"])
        category_ids = np.repeat(arrow.flatten_values(batch["category_id"]), lengths)
        x = self._input(category_ids, ids, weights_dtype(weights))
        states, hidden_backward = self.hidden(weights, x, lengths)
        prev_states = _shift_rows(states, lengths, 1)
        scores, middle_backward, out_backward = self._scores(
            weights, x, prev_states, states
        )
        target_ids = np.roll(ids, -1)
        target_ids[last_row_indices(lengths)] = EOS_ID

        def backward(grad_output, gradient):
            grad_states, grad_middle = np.hsplit(
                out_backward(grad_output, gradient), [UNITS]
            )
            grad_prev_states = middle_backward(grad_middle, gradient)[:, -UNITS:]
            hidden_backward(
                grad_states + _shift_rows(grad_prev_states, lengths, -1), gradient
            )

        return scores, target_ids, lengths, backward

    def evaluate(self, weights, batch, rng):
        scores, target_ids, lengths, backward = self._forward(weights, batch)
        keep_mask = (rng.random(scores.shape) >= DROPOUT).astype(scores.dtype) / (
            1 - DROPOUT
        )
        losses, grad_output = cross_entropy(scores * keep_mask, target_ids)
        sample_weights = np.repeat(arrow.flatten_values(batch["weight"]), lengths)
        return Evaluation.of(losses, grad_output * keep_mask, backward, sample_weights)

    def predict(self, weights, batch):
        scores, target_ids, lengths, _ = self._forward(weights, batch)
        return [
            np.add.reduceat(
                cross_entropy(scores, target_ids)[0], np.cumsum(lengths) - lengths
            )
        ]

    def spell(
        self,
        weights: Weights,
        category_ids: np.ndarray,
        start_ids: np.ndarray,
        keep_mask: np.ndarray,
    ) -> list[str]:
        """Greedily decode names until EOS; ``keep_mask[:, step]`` masks each step's scores."""
        generated = [start_ids]
        state = np.zeros((len(start_ids), UNITS))
        for step in range(keep_mask.shape[1]):
            x = self._input(category_ids, generated[-1], state.dtype)
            next_state, _ = self.hidden(weights, x, np.ones(len(x), np.int64), state)
            scores = self._scores(weights, x, state, next_state)[0] * keep_mask[:, step]
            state = next_state
            generated.append(
                np.where(generated[-1] == EOS_ID, EOS_ID, scores.argmax(axis=1))
            )
        sequences = np.column_stack(generated).tolist()
        return [
            "".join(GENERATOR_ALPHABET[i] for i in ids if i != EOS_ID)
            for ids in sequences
        ]


def _build_balanced_examples(
    names: DataFrame, key: Sequence[str], alphabet: str
) -> tuple[DataFrame, list[str]]:
    """Return the encoded names with class-balanced sample weights, and the list of categories."""
    class_counts = count_rows_per_class(names, "category")
    if not class_counts:
        raise ValueError("there is no name to learn from")
    mean_count = sum(class_counts.values()) / len(class_counts)
    class_weights = array_literal(
        [mean_count / count for count in class_counts.values()], "double"
    )
    examples = names.select(
        *key,
        char_ids("name", alphabet).alias("char_ids"),
        S.class_id("category", list(class_counts)).alias("category_id"),
    )
    return examples.withColumn(
        "weight", class_weights[F.col("category_id").cast("int")]
    ), list(class_counts)


@dataclass(frozen=True)
class NameClassifier:
    """Predicts the category of non-empty names normalized to ``NAME_ALPHABET``."""

    model: Model
    categories: Sequence[str]

    @classmethod
    def load(cls, parameters: DataFrame, name: str = "name_rnn") -> NameClassifier:
        """Load the ``hidden`` and ``out`` layers; the row names of ``out`` are the categories."""
        saved = SavedModel.load(parameters, name)
        categories = saved.row_names.get("out", [])
        return cls(saved.as_model(NameClassifierRnn(len(categories))), categories)

    @classmethod
    def fit(
        cls,
        names: DataFrame,
        key: Sequence[str],
        schedule: Schedule = CLASSIFIER_SCHEDULE,
    ) -> tuple[NameClassifier, DataFrame]:
        """Train on ``name`` and ``category``; return the classifier and the training log."""
        examples, categories = _build_balanced_examples(names, key, NAME_ALPHABET)
        network = NameClassifierRnn(len(categories))
        untrained = Model.untrained(names.sparkSession, network, seed=schedule.seed)
        model, log = fit_model(examples, key, untrained, schedule)
        return cls(model, categories), log

    def parameters(self, spark: SparkSession, name: str = "name_rnn") -> DataFrame:
        """Return the parameter table that :meth:`load` reads."""
        return parameter_table(spark, name, self.model.weights, out=self.categories)

    def score(self, names: DataFrame) -> DataFrame:
        """Add ``scores`` for each ``name`` (null for empty names). Supports streaming."""
        is_non_empty = F.col("name") != ""
        ids = F.when(is_non_empty, char_ids("name")).otherwise(F.array(F.lit(-1)))
        scored = self.model.transform(names.withColumn("char_ids", ids))
        return scored.withColumn("scores", F.when(is_non_empty, F.col("scores")))

    def classify(self, names: DataFrame) -> DataFrame:
        """Add the ``predicted`` category and its ``probability``. Supports streaming."""
        prediction_columns = {
            "predicted": S.class_name(S.argmax("scores"), self.categories),
            "probability": S.max_probability("scores"),
        }
        return self.score(names).withColumns(prediction_columns).drop("scores")


@dataclass(frozen=True)
class NameGenerator:
    """Generates and scores names in ``GENERATOR_ALPHABET``, conditioned on a category."""

    model: Model
    categories: Sequence[str]

    @classmethod
    def load(cls, parameters: DataFrame, name: str = "name_writer") -> NameGenerator:
        """Load the ``hidden``, ``middle`` and ``out`` layers and the ``categories`` lookup."""
        saved = SavedModel.load(parameters, name)
        categories = saved.row_names["categories"]
        return cls(Model(NameGeneratorRnn(len(categories)), saved.weights), categories)

    @classmethod
    def fit(
        cls,
        names: DataFrame,
        key: Sequence[str],
        schedule: Schedule = GENERATOR_SCHEDULE,
    ) -> tuple[NameGenerator, DataFrame]:
        """Train on ``name`` and ``category``; the returned log reports loss per character."""
        examples, categories = _build_balanced_examples(names, key, GENERATOR_ALPHABET)
        network = NameGeneratorRnn(len(categories))
        untrained = Model.untrained(names.sparkSession, network, seed=schedule.seed)
        model, log = fit_model(examples, key, untrained, schedule)
        return cls(model, categories), log

    def parameters(self, spark: SparkSession, name: str = "name_writer") -> DataFrame:
        """Return the parameter table that :meth:`load` reads."""
        weights = {
            **self.model.weights,
            "categories": np.empty((len(self.categories), 0)),
        }
        symbols = [*GENERATOR_ALPHABET, None]
        return parameter_table(
            spark, name, weights, categories=self.categories, out=symbols
        )

    def losses(self, names: DataFrame) -> DataFrame:
        """Add ``total_loss`` and per-character ``mean_loss``, dropping unknown categories."""
        labeled = names.withColumn(
            "category_id", S.class_id("category", self.categories)
        )
        labeled = labeled.filter(F.isnotnull("category_id"))
        scored = self.model.transform(
            labeled.withColumn("char_ids", char_ids("name", GENERATOR_ALPHABET))
        )
        return scored.withColumn("mean_loss", F.col("total_loss") / F.length("name"))

    def prompts(self, requests: DataFrame) -> DataFrame:
        """Explode ``start_letters`` into ``pos`` and ``start_letter``, with a ``reason`` if invalid."""
        letters = F.posexplode(characters("start_letters")).alias("pos", "start_letter")
        is_known_category = F.isnotnull(S.class_id("category", self.categories))
        reason = F.when(~is_known_category, "unknown_category").when(
            ~F.contains(F.lit(GENERATOR_ALPHABET), "start_letter"), "unknown_letter"
        )
        prompts = requests.select(*requests.drop("start_letters").columns, letters)
        return prompts.withColumn("reason", reason)

    def _spell(
        self, prompts: DataFrame, dropout: float, max_new_chars: int
    ) -> DataFrame:
        """Add a generated ``name`` to each prompt; its ``_seed`` determines the dropout mask."""
        network = self.model.network
        broadcast_weights = prompts.sparkSession.sparkContext.broadcast(
            self.model.weights
        )
        id_columns = {
            "_category": S.class_id("category", self.categories),
            "_first": char_ids("start_letter", GENERATOR_ALPHABET)[0],
        }

        def decode_batch(batch: pa.RecordBatch) -> list[list[str]]:
            seeds = arrow.flatten_values(batch["_seed"]).astype(np.uint64)
            samples = [
                np.random.default_rng(seed).random((max_new_chars, N_SYMBOLS))
                for seed in seeds
            ]
            category_ids = arrow.flatten_values(batch["_category"])
            start_ids = arrow.flatten_values(batch["_first"])
            return [
                network.spell(
                    broadcast_weights.value,
                    category_ids,
                    start_ids,
                    np.stack(samples) >= dropout,
                )
            ]

        drop_columns = [*id_columns, "_seed"]
        return arrow.add_columns(
            prompts.withColumns(id_columns),
            decode_batch,
            "name string",
            drop_columns,
            1 << 10,
        )

    def write(
        self, prompts: DataFrame, max_new_chars: int = MAX_GENERATED_CHARS
    ) -> DataFrame:
        """Generate a ``name`` for each valid row of :meth:`prompts` using greedy decoding.

        Only distinct prompts are decoded. There is at most one per category and letter, so the
        results are smaller than the model and are joined back with a broadcast join.
        """
        valid = prompts.filter(F.isnull("reason")).drop("reason")
        distinct = (
            valid.select(*PROMPT_COLUMNS).distinct().withColumn("_seed", F.lit(0))
        )
        return valid.join(
            F.broadcast(self._spell(distinct, 0.0, max_new_chars)), list(PROMPT_COLUMNS)
        )

    def _attempts(
        self, prompts: DataFrame, attempt_range: range, dropout: float, seed: int
    ) -> DataFrame:
        attempt_ids = F.explode(
            F.sequence(F.lit(attempt_range[0]), F.lit(attempt_range[-1]))
        )
        attempts = repartition_by_key(
            prompts.withColumn("attempt", attempt_ids), [*PROMPT_COLUMNS, "attempt"]
        )
        seeded = attempts.withColumn(
            "_seed", random_bits(seed, "spelling", *PROMPT_COLUMNS, "attempt")
        )
        return self._spell(seeded, dropout, MAX_GENERATED_CHARS)

    def write_varied(
        self,
        prompts: DataFrame,
        n_variants: int = 5,
        dropout: float = DROPOUT,
        seed: int = 0,
        patience: int = 1000,
    ) -> DataFrame:
        """Generate ``n_variants`` unique names per distinct prompt, with dropout enabled.

        Returns ``category``, ``start_letter``, the request count ``n_requests``, and a 1-based
        ``variant`` with its ``name``. Prompts with too few unique names are retried. A model may be
        unable to generate enough, so after ``patience`` attempts per variant, the number still
        missing is reported as the prompt's ``shortfall``. Output is deterministic for a given seed.
        """
        group_columns = [*PROMPT_COLUMNS, "n_requests"]
        pending = (
            prompts.filter(F.isnull("reason"))
            .groupBy(*PROMPT_COLUMNS)
            .count()
            .toDF(*group_columns)
        )
        attempt_range = range(n_variants * min(INITIAL_ATTEMPTS_PER_VARIANT, patience))
        unique_names = None
        while unique_names is None or (attempt_range and not pending.isEmpty()):
            generated = self._attempts(pending, attempt_range, dropout, seed)
            generated = (
                generated
                if unique_names is None
                else generated.unionByName(unique_names)
            )
            unique_names = pin(
                generated.groupBy(*group_columns, "name").agg(
                    F.min("attempt").alias("attempt")
                )
            )
            pending = (
                unique_names.groupBy(*group_columns)
                .count()
                .filter(F.col("count") < n_variants)
                .drop("count")
            )
            attempt_range = range(
                attempt_range.stop, min(4 * attempt_range.stop, n_variants * patience)
            )
        selected = head_rows(unique_names, ["attempt"], n_variants, by=PROMPT_COLUMNS)
        shortfall = (
            n_variants - F.max("rank").over(Window.partitionBy(*PROMPT_COLUMNS))
        ).alias("shortfall")
        return selected.select(
            *group_columns, F.col("rank").alias("variant"), "name", shortfall
        )
