"""Per-image reference training loop for saved image models, independent of the library."""

from __future__ import annotations

from collections import defaultdict
from itertools import product

import numpy as np

from tests.support.by_hand import log_softmax, one_hot

KERNEL_OFFSETS = list(product(range(3), repeat=2))


def _convolve(model, layer, image):
    """Return the pooled activations, the im2col patches and the max-pooling argmax indices."""
    side = (image.shape[1] - 2) // 2 * 2
    patches = np.stack(
        [image[:, i : i + side, j : j + side] for i, j in KERNEL_OFFSETS], axis=1
    )
    patches = patches.reshape(-1, side * side)
    conv_out = model.w[layer] @ patches + model.b[layer][:, None]
    corners = np.arange(side * side).reshape(side, side)[::2, ::2].reshape(-1, 1)
    offsets = np.array([0, 1, side, side + 1])
    max_indices = (
        corners.T + offsets[conv_out[:, corners + offsets].round(11).argmax(axis=2)]
    )
    pooled = np.maximum(np.take_along_axis(conv_out, max_indices, axis=1), 0)
    return pooled.reshape(-1, side // 2, side // 2), patches, max_indices


def _loss_and_gradient(model, layers, x, label, grads):
    """Return the loss and its gradient w.r.t. ``x``; add parameter gradients to ``grads``."""
    if not layers:
        return -log_softmax(x)[label], np.exp(log_softmax(x)) - one_hot(label, len(x))
    layer, *next_layers = layers
    if layer == "norm":
        mean, variance, scale = model.w[layer].T[..., None, None]
        normalized = (x - mean) / np.sqrt(variance + 1e-5)
        y = scale * normalized + model.b[layer][:, None, None]
        loss, grad_y = _loss_and_gradient(model, next_layers, y, label, grads)
        grads["w", layer] += np.outer((grad_y * normalized).sum(axis=(1, 2)), [0, 0, 1])
        grads["b", layer] += grad_y.sum(axis=(1, 2))
        return loss, None
    if not layer.startswith("conv"):
        y = model.relu(layer, x.ravel()) if next_layers else model.apply(layer, x)
        loss, grad_y = _loss_and_gradient(model, next_layers, y, label, grads)
        grad_y = grad_y * (y > 0) if next_layers else grad_y
        grads["w", layer] += np.outer(grad_y, x)
        grads["b", layer] += grad_y
        return loss, (grad_y @ model.w[layer]).reshape(x.shape)
    y, patches, max_indices = _convolve(model, layer, x)
    loss, grad_y = _loss_and_gradient(model, next_layers, y, label, grads)
    side = 2 * y.shape[1]
    grad_conv = np.zeros((len(y), side * side))
    grad_x = np.zeros(x.shape)
    np.put_along_axis(
        grad_conv, max_indices, (grad_y * (y > 0)).reshape(len(y), -1), axis=1
    )
    grads["w", layer] += grad_conv @ patches.T
    grads["b", layer] += grad_conv.sum(axis=1)
    grad_patches = (model.w[layer].T @ grad_conv).reshape(
        len(x), len(KERNEL_OFFSETS), side, side
    )
    for offset_idx, (i, j) in enumerate(KERNEL_OFFSETS):
        grad_x[:, i : i + side, j : j + side] += grad_patches[:, offset_idx]
    return loss, grad_x


def adam_losses(model, examples, n_updates):
    """Yield the mean loss after 0, 1, 2, ... in-place Adam updates with learning rate 0.001."""
    layer_order = ("norm", "conv1", "conv2", "conv3", "fc1", "fc2", "out")
    layers = [layer for layer in layer_order if layer in model.w]
    exp_avg = defaultdict(float)
    exp_avg_sq = defaultdict(float)
    for step in range(1, n_updates + 2):
        grads = defaultdict(float)
        yield np.mean(
            [_loss_and_gradient(model, layers, *pair, grads)[0] for pair in examples]
        )
        for key, grad_sum in grads.items():
            exp_avg[key] = 0.9 * exp_avg[key] + 0.1 * grad_sum / len(examples)
            exp_avg_sq[key] = (
                0.999 * exp_avg_sq[key] + 0.001 * (grad_sum / len(examples)) ** 2
            )
            denom = np.sqrt(exp_avg_sq[key] / (1 - 0.999**step)) + 1e-8
            getattr(model, key[0])[key[1]] -= (
                0.001 * exp_avg[key] / (1 - 0.9**step) / denom
            )
