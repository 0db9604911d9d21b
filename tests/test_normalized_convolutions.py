"""Tests that fused per-image convolutions match the unfused layers and use less memory."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from gradframe import arrow
from gradframe.kernels.layers import ChannelNorm, ConvBlock, Stack
from gradframe.kernels.normalized_convolutions import NormalizedConvolutions
from gradframe.models.images import PRESETS

NORM = ChannelNorm("norm", 2)
BLOCKS = {
    "deep": (ConvBlock("a", 2, 4), ConvBlock("b", 4, 5), ConvBlock("c", 5, 3)),
    "single": (ConvBlock("a", 2, 1, size=4),),
    "mixed sizes": (
        ConvBlock("a", 2, 3, 1),
        ConvBlock("b", 3, 2, 5),
        ConvBlock("c", 2, 3, 1),
    ),
    "padded": (ConvBlock("a", 2, 3, padding=1), ConvBlock("b", 3, 2)),
}


def run_fused_and_unfused(blocks, images):
    """Return (fused, unfused) pairs for the output and each parameter gradient."""
    rng = np.random.default_rng(0)
    unfused = Stack((NORM, *blocks))
    results = []
    weights = {
        name: w + rng.normal(0, 0.2, w.shape)
        for name, w in unfused.initial(rng).items()
    }
    weights["norm"][:, 2] = -1.5, 0
    weights = {name: w.astype(images.dtype) for name, w in weights.items()}
    for layer in (NormalizedConvolutions(NORM, blocks), unfused):
        output, backward = layer(weights, images)
        results.append({"output": output})
        grad_output = np.cos(np.arange(output.size, dtype=output.dtype))
        backward(grad_output.reshape(output.shape), results[-1])
    assert results[0].keys() == results[1].keys() == {"output", *weights}
    return [(results[0][name], expected) for name, expected in results[1].items()]


@pytest.fixture
def images():
    """Return three images: noise, constant (all pooling inputs tie) and binary (some tie)."""
    batch = np.random.default_rng(1).normal(size=(3, 43, 36, 2))
    batch[1], batch[2] = 0.7, batch[2] > 1.5
    return batch


@pytest.mark.parametrize("blocks", BLOCKS)
def test_outputs_and_gradients_match_unfused_layers(images, blocks):
    for actual, expected in run_fused_and_unfused(BLOCKS[blocks], images):
        assert actual == pytest.approx(expected, rel=1e-11, abs=1e-11)


def test_float32_results_match_unfused_layers_exactly(images):
    for actual, expected in run_fused_and_unfused(
        BLOCKS["deep"], images.astype(np.float32)
    ):
        assert np.array_equal(actual, expected)


def test_exact_radar_gradient_does_not_retain_patches_or_feature_maps():
    network = PRESETS["radar_deep"].network
    rng = np.random.default_rng(0)
    n_scenes = 32
    pixels = arrow.to_arrow(rng.normal(size=(n_scenes, 11_250)))
    batch = pa.record_batch({"image": pixels, "label": [1] * n_scenes})
    weights = network.initial(rng)
    tracemalloc.start()
    try:
        network.evaluate(weights, batch, rng).gradient()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    # Retaining the patches and feature maps would take 3.6 MB per scene.
    assert peak_bytes / n_scenes < 1.5e6
