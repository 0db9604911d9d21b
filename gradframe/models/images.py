"""Image classifiers: three CNNs and one LSTM for digits, and two CNNs for radar scenes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradframe.functions import scores as S
from gradframe.functions.tensors import PIXEL_MAX, concat_features
from gradframe.kernels import layers as L
from gradframe.kernels.normalized_convolutions import NormalizedConvolutions
from gradframe.kernels.recurrent import Lstm, last_row_indices
from gradframe.models.network import FeedForward, Model
from gradframe.models.parameters import SavedModel
from gradframe.operators.standardize import channel_moments, explode_channels
from gradframe.sources.band_json import BAND_SHAPE, BANDS
from gradframe.training.schedule import Adam, GradientDescent, Schedule
from gradframe.training.trainer import FitResult, fit_model

DIGIT_SHAPE = (1, 28, 28)
RADAR_SHAPE = (len(BANDS), *BAND_SHAPE)
# When scenes are convolved one at a time, larger batches amortize reading the dense weights.
RADAR_SLICE_VALUES = 1 << 18


def build_conv_layers(
    shape: tuple[int, int, int],
    filters: Sequence[int],
    size: int = 3,
    padding: int = 0,
    first: bool = True,
) -> tuple[list[L.Layer], int]:
    """Return ``conv1``, ``conv2``, ... with ReLU and 2x2 pooling, and the flattened output size."""
    channels, height, width = shape
    layers = []
    for i, n_filters in enumerate(filters, 1):
        block = L.ConvBlock(
            f"conv{i}", channels, n_filters, size, padding, first and i == 1
        )
        channels = n_filters
        height = block.pooled_side(height)
        width = block.pooled_side(width)
        layers.append(block)
    return [*layers, L.Flatten()], channels * height * width


def build_dense_layers(
    widths: Sequence[int], activation: type[L.Layer] = L.Relu
) -> list[L.Layer]:
    """Build ``fc1``, ``fc2``, ... with activations, then ``out``; ``widths`` runs input to output."""
    *hidden_dims, output_dims = pairwise(widths)
    layers = []
    for i, (n_inputs, n_outputs) in enumerate(hidden_dims, 1):
        layers += [L.Dense(f"fc{i}", n_inputs, n_outputs), activation()]
    return [*layers, L.Dense("out", *output_dims)]


class RowLstm(L.Layer):
    """Runs an LSTM over a single-channel image's rows, top to bottom, and scores its last output."""

    def __init__(self, width: int, units: int, classes: int):
        self.lstm = Lstm("lstm", width, units)
        self.out = L.Dense("out", units, classes)

    def initial(self, rng):
        return self.lstm.initial(rng) | self.out.initial(rng)

    def __call__(self, weights, x):
        lengths = np.full(len(x), x.shape[1])
        rows = x.reshape(-1, self.lstm.inputs)
        return self.lstm.read_out(
            self.out, weights, rows, lengths, last_row_indices(lengths)
        )


def _build_digit_network(layers: Sequence[L.Layer]) -> FeedForward:
    return FeedForward(
        [L.ImageInput(DIGIT_SHAPE, PIXEL_MAX), *layers], features="pixels"
    )


def _build_digit_convnet(
    filters: Sequence[int],
    size: int,
    padding: int,
    hidden: Sequence[int],
    activation: type[L.Layer] = L.Relu,
) -> FeedForward:
    conv_layers, n_features = build_conv_layers(DIGIT_SHAPE, filters, size, padding)
    return _build_digit_network(
        conv_layers + build_dense_layers([n_features, *hidden, 10], activation)
    )


def _build_radar_convnet(filters: Sequence[int], padding: int) -> FeedForward:
    (*blocks, flatten), n_features = build_conv_layers(
        RADAR_SHAPE, filters, padding=padding, first=False
    )
    convolutions = NormalizedConvolutions(
        L.ChannelNorm("norm", len(BANDS)), tuple(blocks)
    )
    feature_layers = [L.ImageInput(RADAR_SHAPE), convolutions, flatten]
    network = FeedForward(
        feature_layers + build_dense_layers([n_features, 120, 84, 2]), features="image"
    )
    if not padding:
        network.slice_values = RADAR_SLICE_VALUES
    return network


class Preset(NamedTuple):
    """A network architecture and its default training schedule."""

    network: FeedForward
    schedule: Schedule


PRESETS = {
    "digit_deep": Preset(
        _build_digit_convnet([16, 32, 64], size=3, padding=0, hidden=[30]),
        Schedule(Adam(0.003), batch_size=8, min_updates=200),
    ),
    "digit_sigmoid": Preset(
        _build_digit_convnet(
            [16, 32], size=3, padding=1, hidden=[120], activation=L.Sigmoid
        ),
        Schedule(Adam(0.002), batch_size=8, min_updates=150),
    ),
    "digit_wide": Preset(
        _build_digit_convnet([16, 32], size=5, padding=2, hidden=[120, 80]),
        Schedule(Adam(0.002), batch_size=8, min_updates=150),
    ),
    "row_lstm": Preset(
        _build_digit_network([RowLstm(width=28, units=64, classes=10)]),
        Schedule(Adam(0.01), batch_size=16, min_updates=200, max_norm=1.0),
    ),
    "radar_deep": Preset(
        _build_radar_convnet([16, 32, 64], padding=0),
        Schedule(Adam(0.001), batch_size=5, min_updates=50, sync_every=25),
    ),
    "radar_wide": Preset(
        _build_radar_convnet([32, 64], padding=1),
        Schedule(
            GradientDescent(0.03),
            batch_size=4,
            min_updates=60,
            sync_every=20,
            max_norm=2,
        ),
    ),
}


def load_image_model(parameters_df: DataFrame, preset: str) -> Model:
    """Load the model saved under the name ``preset``, checking it matches that architecture."""
    return SavedModel.load(parameters_df, preset).as_model(PRESETS[preset].network)


def fit_digit_classifier(
    images_df: DataFrame,
    key_cols: Sequence[str],
    preset: str,
    schedule: Schedule | None = None,
) -> FitResult:
    """Train a digit preset on the ``pixels`` (0 to 255) and ``label`` columns."""
    network, default_schedule = PRESETS[preset]
    schedule = schedule or default_schedule
    initial_model = Model.untrained(images_df.sparkSession, network, seed=schedule.seed)
    return fit_model(images_df, key_cols, initial_model, schedule)


def classify_digits(images_df: DataFrame, model: Model) -> DataFrame:
    """Replace ``pixels`` with the ``predicted`` digit and its ``probability``. Supports streaming."""
    prediction_cols = {
        "predicted": S.argmax("scores"),
        "probability": S.max_probability("scores"),
    }
    return model.transform(images_df).withColumns(prediction_cols).drop("scores")


def predict_digit_probabilities(images_df: DataFrame, model: Model) -> DataFrame:
    """Replace ``pixels`` with ``probs`` for all ten classes and the ``predicted`` digit."""
    probs_df = (
        model.transform(images_df)
        .withColumn("probs", S.softmax("scores"))
        .drop("scores")
    )
    return probs_df.withColumn("predicted", S.argmax("probs"))


def stack_radar_bands(scenes_df: DataFrame) -> DataFrame:
    """Replace the band columns with a flattened two-channel ``image``."""
    return scenes_df.withColumn("image", concat_features(*BANDS)).drop(*BANDS)


def fit_band_standardization(scenes_df: DataFrame, model: Model) -> Model:
    """Return a radar model that standardizes each band by its mean and variance in ``scenes_df``.

    These statistics are frozen, so a scene's score never depends on the other scenes in its batch.
    """
    norm_params = model.weights["norm"].copy()
    for channel, mean, variance in channel_moments(
        explode_channels(scenes_df, BANDS)
    ).collect():
        norm_params[channel, :2] = mean, variance
    return Model(model.network, {**model.weights, "norm": norm_params})


def predict_iceberg_probability(scenes_df: DataFrame, model: Model) -> DataFrame:
    """Replace the band columns with the ``probability`` that the scene shows an iceberg."""
    scored_df = model.transform(stack_radar_bands(scenes_df))
    return scored_df.withColumn(
        "probability", S.class_probability("scores", F.lit(1))
    ).drop("scores")
