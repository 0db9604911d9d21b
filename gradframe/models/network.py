"""The network interface used for training and scoring, and model inference on DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradframe import arrow
from gradframe.kernels.layers import EMBED, Backward, Gradient, Layer, Stack, Weights
from gradframe.kernels.losses import Loss, cross_entropy
from gradframe.operators.joins import add_from_dictionary
from gradframe.operators.vocabulary import (
    VectorIndex,
    Vocabulary,
    add_from_token_ids,
    encode_tokens,
    find_id_positions,
    vocabulary_table,
)
from gradframe.runtime import broadcast_limit, pin

VECTOR_SCHEMA = "token_id bigint, vector array<double>"
MAX_WEIGHT_BYTES = 512 << 20
TOKENS_PER_DRAW = 4096


class Evaluation(NamedTuple):
    """A batch's summed loss, its normalizing weight, and the lazily computed gradient of the sum."""

    loss: float
    weight: float
    gradient: Callable[[], Gradient]

    @classmethod
    def of(
        cls,
        losses: np.ndarray,
        grad_output: np.ndarray,
        backward: Backward,
        sample_weights: np.ndarray | None = None,
    ) -> Evaluation:
        """Build from per-row losses and output gradients, with optional sample weights."""
        if sample_weights is None:
            sample_weights = np.ones(len(losses))
        else:
            grad_output = grad_output * sample_weights[:, None].astype(
                grad_output.dtype
            )

        def compute_gradient() -> Gradient:
            gradient = {}
            backward(grad_output, gradient)
            return gradient

        return cls(
            float(losses @ sample_weights),
            float(sample_weights.sum()),
            compute_gradient,
        )


class Network:
    """Base class for an architecture and its loss, computed on one slice of a table at a time.

    ``inputs`` and ``targets`` name the columns it reads. A network with token embeddings of
    dimension ``vector_width`` stores them under ``EMBED`` and lists its token id columns in
    ``token_columns``, input column first. If ``scores_every_token`` is set, each example depends on
    all embeddings. A slice holds about ``slice_values`` values.

    With a nonzero ``state_width``, examples are consecutive sequence windows ordered by key. The
    inputs then include a window's ``start`` state and whether it ``continues`` the previous window;
    if so, mini-batch training starts it from that window's final state.
    """

    inputs: Sequence[str] = ("features",)
    targets: Sequence[str] = ("label",)
    outputs = "scores array<double>"
    token_columns: Sequence[str] = ()
    vector_width = 0
    scores_every_token = False
    state_width = 0
    slice_values = 1 << 15
    mini_batch_precision: type = np.float32

    def initial(self, rng: np.random.Generator) -> Weights:
        """Return initial weights, excluding token embeddings."""
        raise NotImplementedError

    def initial_vectors(self, rng: np.random.Generator, n_tokens: int) -> np.ndarray:
        """Return initial embeddings for ``n_tokens`` tokens."""
        return rng.normal(0, 0.1, (n_tokens, self.vector_width))

    def constrain(self, weights: Weights) -> None:
        """Project the weights in place onto their convex constraint set after an update."""

    def evaluate(
        self, weights: Weights, batch: pa.RecordBatch, rng: np.random.Generator
    ) -> Evaluation:
        """Compute the training loss for a batch."""
        raise NotImplementedError

    def advance(
        self, weights: Weights, batch: pa.RecordBatch, rng: np.random.Generator
    ) -> tuple[Evaluation, np.ndarray]:
        """Return the training loss and each row's final state. Requires a ``state_width``."""
        raise NotImplementedError

    def predict(
        self, weights: Weights, batch: pa.RecordBatch
    ) -> Sequence[arrow.Values]:
        """Compute the ``outputs`` columns for a batch, treating each row independently."""
        raise NotImplementedError


def weights_dtype(weights: Weights) -> np.dtype:
    """Return the floating-point dtype of a network's weights."""
    return next(iter(weights.values())).dtype


class FeedForward(Network):
    """A feed-forward network with configurable layers and loss over fixed-length feature vectors."""

    def __init__(
        self,
        layers: Sequence[Layer],
        loss: Loss = cross_entropy,
        features: str = "features",
        label: str = "label",
    ):
        self.layers = Stack(tuple(layers))
        self.loss = loss
        self.inputs, self.targets = (features,), (label,)

    def initial(self, rng):
        return self.layers.initial(rng)

    def _forward(
        self, weights: Weights, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, Backward]:
        return self.layers(
            weights, arrow.matrix(batch[self.inputs[0]], weights_dtype(weights))
        )

    def evaluate(self, weights, batch, rng):
        outputs, backward = self._forward(weights, batch)
        return Evaluation.of(
            *self.loss(outputs, arrow.flatten_values(batch[self.targets[0]])), backward
        )

    def predict(self, weights, batch):
        return [self._forward(weights, batch)[0]]


def with_local_ids(
    batch: pa.RecordBatch, columns: Sequence[str], ids: np.ndarray
) -> pa.RecordBatch:
    """Replace the token ids in the given scalar or list columns with their indices in ``ids``."""
    for name in columns:
        indices = find_id_positions(ids, batch[name])
        is_list = pa.types.is_list(batch[name].type)
        column = (
            arrow.to_list_array(indices, arrow.value_lengths(batch[name]))
            if is_list
            else pa.array(indices)
        )
        batch = batch.set_column(batch.schema.get_field_index(name), name, column)
    return batch


@dataclass(frozen=True)
class Model:
    """A network with its weights.

    ``weights`` are bounded in size and broadcast. Token embeddings grow with the data: they are
    stored in ``weights`` up to the broadcast limit, and in the ``vectors`` DataFrame above it.
    """

    network: Network
    weights: Weights
    vectors: DataFrame | None = None

    def __post_init__(self):
        size_bytes = sum(values.nbytes for values in self.weights.values())
        if size_bytes > MAX_WEIGHT_BYTES:
            raise ValueError(
                f"{size_bytes} bytes of weights are too many to send to every task"
            )

    @classmethod
    def untrained(
        cls, spark: SparkSession, network: Network, n_tokens: int = 0, seed: int = 0
    ) -> Model:
        """Create a randomly initialized model for a vocabulary of size ``n_tokens``."""
        weights = network.initial(np.random.default_rng(seed))
        if not network.token_columns:
            return cls(network, weights)

        def init_chunk(offset: int) -> np.ndarray:
            chunk_size = min(TOKENS_PER_DRAW, n_tokens - offset)
            return network.initial_vectors(
                np.random.default_rng([seed, offset, 1]), chunk_size
            )

        if 8 * n_tokens * network.vector_width <= broadcast_limit(spark):
            chunks = [
                init_chunk(offset)
                for offset in range(0, max(n_tokens, 1), TOKENS_PER_DRAW)
            ]
            return cls(network, {**weights, EMBED: np.vstack(chunks)})

        schema = arrow.arrow_schema(VECTOR_SCHEMA)

        def init_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for offset in (
                offset for batch in batches for offset in batch["id"].to_pylist()
            ):
                vectors = init_chunk(offset)
                yield arrow.record_batch(
                    [offset + np.arange(len(vectors)), vectors], schema
                )

        offsets = spark.range(0, n_tokens, TOKENS_PER_DRAW)
        return cls(network, weights, offsets.mapInArrow(init_partition, VECTOR_SCHEMA))

    @property
    def fixed_weights(self) -> Weights:
        """The weights, excluding token embeddings."""
        return {name: values for name, values in self.weights.items() if name != EMBED}

    def count_tokens(self) -> int:
        """Count the token embeddings, whether stored in memory or in a DataFrame."""
        return (
            len(self.weights[EMBED]) if self.vectors is None else self.vectors.count()
        )

    def with_tokens_of(self, other: Model, spark: SparkSession) -> Model:
        """Append the embeddings of ``other``, switching to a DataFrame above the broadcast limit."""
        if self.vectors is None and other.vectors is None:
            matrices = self.weights[EMBED], other.weights[EMBED]
            if sum(matrix.nbytes for matrix in matrices) <= broadcast_limit(spark):
                return Model(self.network, {**self.weights, EMBED: np.vstack(matrices)})
        shifted_ids = F.col("token_id") + self.count_tokens()
        new_vectors = other.vector_table(spark).withColumn("token_id", shifted_ids)
        return Model(
            self.network,
            self.fixed_weights,
            pin(self.vector_table(spark).union(new_vectors)),
        )

    def vector_table(self, spark: SparkSession) -> DataFrame:
        """Return all embeddings as ``token_id`` and ``vector``, however they are stored."""
        if self.vectors is not None:
            return self.vectors
        vectors = self.weights[EMBED]
        return arrow.dataframe_from_columns(
            spark, [np.arange(len(vectors)), vectors], VECTOR_SCHEMA
        )

    def named_vectors(self, spark: SparkSession, vocabulary: Vocabulary) -> DataFrame:
        """Return :meth:`vector_table` with a ``token`` column, null for ids not in the vocabulary."""
        tokens = vocabulary_table(spark, vocabulary)
        joined = self.vector_table(spark).join(tokens, "token_id", "left")
        return joined.select("token", "token_id", "vector")

    def transform(self, df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        """Replace the network's input columns with its outputs, computed in double precision.

        With broadcast weights there is no shuffle and ``df`` may be streaming. Embeddings stored in
        a DataFrame are joined to the rows first, which requires a unique ``key``.
        """
        network = self.network
        output_args = network.outputs, network.inputs, network.slice_values
        broadcast_weights = df.sparkSession.sparkContext.broadcast(self.weights)
        if self.vectors is None:
            return arrow.add_columns(
                df,
                lambda batch: network.predict(broadcast_weights.value, batch),
                *output_args,
            )

        id_column = network.token_columns[0]

        def make_predictor(embeddings: pa.Table) -> arrow.Kernel:
            index = VectorIndex(embeddings, network.vector_width)
            weights = {**broadcast_weights.value, EMBED: index.matrix}
            return lambda batch: network.predict(
                weights, with_local_ids(batch, [id_column], index.ids)
            )

        return add_from_dictionary(
            df, key, id_column, self.vectors, make_predictor, *output_args
        )

    def transform_tokens(
        self, df: DataFrame, key: Sequence[str], vocabulary: Vocabulary, unknown_id: int
    ) -> DataFrame:
        """Replace ``tokens`` with the outputs of a network whose only input is ``token_ids``.

        With broadcast weights, encoding and scoring share a single pass through Python.
        """
        if self.vectors is not None:
            return self.transform(encode_tokens(df, key, vocabulary, unknown_id), key)
        network = self.network
        broadcast_weights = df.sparkSession.sparkContext.broadcast(self.weights)
        return add_from_token_ids(
            df,
            key,
            vocabulary,
            lambda ids: network.predict(
                broadcast_weights.value, pa.record_batch({"token_ids": ids})
            ),
            network.outputs,
            unknown_id,
            slice_values=network.slice_values,
        )
