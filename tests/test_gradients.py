"""Tests for network gradients and trainable parameter counts."""

import numpy as np
import pyarrow as pa
import pytest
from gradframe.kernels.layers import EMBED, ConvBlock, Dense, Sigmoid
from gradframe.models.images import PRESETS
from gradframe.models.letters import LetterLstm
from gradframe.models.names import NameClassifierRnn, NameGeneratorRnn
from gradframe.models.sequences import StepRegressor
from gradframe.models.tagger import TaggerLstm

RNG = np.random.default_rng(0)
DIGITS_BATCH = {"pixels": RNG.integers(0, 256, (3, 784)), "label": [0, 9, 4]}
SCENES_BATCH = {"image": RNG.normal(size=(2, 11250)), "label": [0, 1]}
NAMES_BATCH = {
    "char_ids": [[3], [1, 56, 2, 2], [7, 0]],
    "category_id": [0, 2, 1],
    "weight": [1, 0.5, 2],
}
VECTORS_BATCH = {"features": RNG.normal(size=(4, 3))}


def init_weights(network, n_tokens, rng):
    weights = network.initial(rng)
    if network.token_columns:
        weights[EMBED] = network.initial_vectors(rng, n_tokens)
    return weights


def test_max_pool_ties_do_not_duplicate_gradient():
    identity = {"conv": np.ones((1, 1)), "conv.bias": np.zeros(1)}
    pooled, backward = ConvBlock("conv", 1, 1, size=1)(identity, np.ones((1, 3, 3, 1)))
    assert pooled.shape == (1, 1, 1, 1)
    assert backward(np.full(pooled.shape, 5.0), {}).sum() == 5


@pytest.mark.parametrize(
    ("network", "n_tokens", "size"),
    [
        (PRESETS["digit_deep"].network, 0, 25_556),
        (PRESETS["digit_sigmoid"].network, 0, 194_290),
        (PRESETS["digit_wide"].network, 0, 212_018),
        (PRESETS["radar_deep"].network, 0, 410_218),
        (PRESETS["radar_wide"].network, 0, 2_517_882),
        (PRESETS["row_lstm"].network, 0, 256 * 93 + 10 * 65),
        (StepRegressor(), 0, 32 * 34 + 33),
        (LetterLstm(), 0, 26 * 3 + 40 * 14 + 26 * 11),
        (TaggerLstm(3), 9, 9 * 6 + 24 * 13 + 3 * 7),
        (NameClassifierRnn(18), 0, 23_808 + 186 * 18),
        (NameGeneratorRnn(18), 0, 46_248 + 187 * 18),
    ],
)
def test_trainable_parameter_count(network, n_tokens, size):
    weights = init_weights(network, n_tokens, np.random.default_rng(0))
    n_norm_stats = 2 * len(weights.get("norm", ()))
    assert sum(w.size for w in weights.values()) - n_norm_stats == size
