"""Feed-forward layers.

Calling a layer returns its output and a backward function. That function takes the gradient of
the loss with respect to the output, stores the parameter gradients and returns the input gradient.
Weights are keyed by layer name, with one row per unit, and biases by ``bias_key(name)``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

EMBED = "embed"
# Added to the variance to avoid division by zero when standardizing constant inputs.
EPSILON = 1e-5
# Max pooling treats values this close as tied, so rounding never decides which gets the gradient.
TIE_TOLERANCE = 1e-12


class SparseGradient(NamedTuple):
    """A weight gradient that is zero except for the rows in ``index``."""

    index: np.ndarray | slice
    values: np.ndarray


Weights = dict[str, np.ndarray]
Gradient = dict[str, np.ndarray | SparseGradient]
Backward = Callable[[np.ndarray, Gradient], np.ndarray | None]


def bias_key(layer_name: str) -> str:
    """Return the key under which a layer's biases are stored."""
    return f"{layer_name}.bias"


def sigmoid(z: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * z)


def init_affine_weights(
    rng: np.random.Generator, name: str, n_outputs: int, n_inputs: int, bound: float
) -> Weights:
    """Initialize weights uniformly in ``[-bound, bound)`` and biases to zero."""
    return {
        name: rng.uniform(-bound, bound, (n_outputs, n_inputs)),
        bias_key(name): np.zeros(n_outputs),
    }


class Layer:
    """Base class for network layers. Subclass it to define a custom layer."""

    def initial(self, rng: np.random.Generator) -> Weights:
        """Return the layer's initial weights, if it has any."""
        return {}

    def __call__(self, weights: Weights, x: np.ndarray) -> tuple[np.ndarray, Backward]:
        raise NotImplementedError


@dataclass(frozen=True)
class Stack(Layer):
    """A container that applies layers sequentially."""

    layers: Sequence[Layer]

    def initial(self, rng):
        return {
            name: w for layer in self.layers for name, w in layer.initial(rng).items()
        }

    def __call__(self, weights, x):
        backward_fns = []
        for layer in self.layers:
            x, backward_fn = layer(weights, x)
            backward_fns.append(backward_fn)

        def backward(grad, param_grads):
            for backward_fn in reversed(backward_fns):
                if (grad := backward_fn(grad, param_grads)) is None:
                    break
            return grad

        return x, backward


@dataclass(frozen=True)
class Dense(Layer):
    """A fully connected layer. The default ``gain`` preserves input variance at initialization."""

    name: str
    inputs: int
    outputs: int
    gain: float = 1.0

    def initial(self, rng):
        bound = self.gain * (3 / self.inputs) ** 0.5
        return init_affine_weights(rng, self.name, self.outputs, self.inputs, bound)

    def __call__(self, weights, x):
        def backward(grad, param_grads):
            param_grads[self.name] = grad.T @ x
            param_grads[bias_key(self.name)] = grad.sum(axis=0)
            return grad @ weights[self.name]

        return x @ weights[self.name].T + weights[bias_key(self.name)], backward


class Relu(Layer):
    """Element-wise ReLU activation, ``max(x, 0)``."""

    def __call__(self, weights, x):
        return np.maximum(x, 0), lambda grad, _: grad * (x > 0)


class Sigmoid(Layer):
    """Element-wise sigmoid activation."""

    def __call__(self, weights, x):
        y = sigmoid(x)
        return y, lambda grad, _: grad * y * (1 - y)


class Tanh(Layer):
    """Element-wise tanh activation."""

    def __call__(self, weights, x):
        y = np.tanh(x)
        return y, lambda grad, _: grad * (1 - y * y)


@dataclass(frozen=True)
class ImageInput(Layer):
    """Reshapes flat ``(channel, row, column)`` input to channel-last and divides by ``divisor``."""

    shape: tuple[int, int, int]
    divisor: float = 1.0

    def __call__(self, weights, x):
        return (
            x.reshape(-1, *self.shape).transpose(0, 2, 3, 1) / self.divisor,
            lambda *_: None,
        )


@dataclass(frozen=True)
class ChannelNorm(Layer):
    """Normalizes each channel with a stored ``(mean, variance, scale)``, not batch statistics.

    Only the scale and bias are learned. It returns no input gradient, so it must be the network's
    first layer with weights.
    """

    name: str
    channels: int

    def initial(self, rng):
        identity_params = np.tile([0.0, 1.0, 1.0], (self.channels, 1))
        return {
            self.name: identity_params,
            bias_key(self.name): np.zeros(self.channels),
        }

    def __call__(self, weights, x):
        mean, variance, scale = weights[self.name].T
        normalized = (x - mean) / np.sqrt(variance + EPSILON)

        def backward(grad, param_grads):
            param_grads[self.name] = np.zeros_like(weights[self.name])
            param_grads[self.name][:, 2] = np.einsum("nhwc,nhwc->c", grad, normalized)
            param_grads[bias_key(self.name)] = np.einsum("nhwc->c", grad)

        return normalized * scale + weights[bias_key(self.name)], backward


@dataclass(frozen=True)
class ConvBlock(Layer):
    """Stride-1 convolution (cross-correlation) followed by ReLU and 2x2 max pooling.

    Pooling drops a trailing odd row or column and routes the gradient to the first of any tied
    maxima. A block with ``first`` set does not compute an input gradient.
    """

    name: str
    channels: int
    filters: int
    size: int = 3
    padding: int = 0
    first: bool = False

    def initial(self, rng):
        fan_in = self.channels * self.size**2
        return init_affine_weights(
            rng, self.name, self.filters, fan_in, (6 / fan_in) ** 0.5
        )

    def pooled_side(self, input_size: int) -> int:
        """Return the output height or width for the given input height or width."""
        return (input_size + 2 * self.padding - self.size + 1) // 2

    def _patches(self, padded: np.ndarray, height: int, width: int) -> np.ndarray:
        """Extract the input patches (im2col), grouped by position in the pooling window."""
        windows = sliding_window_view(padded, (self.size, self.size), axis=(1, 2))
        blocks = windows[:, : 2 * height, : 2 * width].reshape(
            -1, height, 2, width, 2, self.channels, self.size, self.size
        )
        output_axes = (2, 4, 0, 1, 3)
        kernel_axes = (6, 7, 5)
        patch_size = self.channels * self.size**2
        # Copying is fastest along whichever axis is longer.
        if self.channels * self.size < width:
            return (
                blocks.transpose(*kernel_axes, *output_axes).reshape(patch_size, -1).T
            )
        return blocks.transpose(*output_axes, *kernel_axes).reshape(-1, patch_size)

    def _input_slope(
        self, grad_conv: np.ndarray, kernel: np.ndarray, shape: tuple
    ) -> np.ndarray:
        n, height, width = grad_conv.shape[2:5]
        grad_flat = grad_conv.transpose(2, 3, 0, 4, 1, 5).reshape(-1, self.filters)
        grad_input = np.zeros(shape, kernel.dtype)
        pad = self.padding
        for i, j in product(range(self.size), repeat=2):
            partial_grad = (grad_flat @ kernel[i, j].T).reshape(
                n, 2 * height, 2 * width, -1
            )
            grad_input[:, i : i + 2 * height, j : j + 2 * width] += partial_grad
        return grad_input[:, pad : shape[1] - pad, pad : shape[2] - pad]

    def __call__(self, weights, x):
        pad = (self.padding, self.padding)
        padded = np.pad(x, [(0, 0), pad, pad, (0, 0)]) if self.padding else x
        shape = (len(x), *map(self.pooled_side, x.shape[1:3]), self.filters)
        patches = self._patches(padded, *shape[1:3])
        filters = weights[self.name].reshape(self.filters, -1, self.size, self.size)
        kernel = filters.transpose(2, 3, 1, 0).copy()
        conv_out = (patches @ kernel.reshape(-1, self.filters)).reshape(
            4, -1, self.filters
        )
        pooled = conv_out.max(axis=0)
        y = np.maximum(pooled + weights[bias_key(self.name)], 0)

        def backward(grad, param_grads):
            grad = grad.reshape(y.shape) * (y > 0)
            param_grads[bias_key(self.name)] = np.ones(len(grad), grad.dtype) @ grad
            grad_conv = np.empty_like(conv_out)
            tie_threshold = pooled - TIE_TOLERANCE
            for values, grad_values in zip(conv_out, grad_conv, strict=True):
                grad -= np.multiply(grad, values >= tie_threshold, out=grad_values)
            grad_kernel = (patches.T @ grad_conv.reshape(-1, self.filters)).reshape(
                kernel.shape
            )
            param_grads[self.name] = grad_kernel.transpose(3, 2, 0, 1).reshape(
                self.filters, -1
            )
            if self.first:
                return None
            return self._input_slope(
                grad_conv.reshape(2, 2, *shape), kernel, padded.shape
            )

        return y.reshape(shape), backward


class Flatten(Layer):
    """Flattens channel-last images to vectors in ``(channel, row, column)`` order."""

    def __call__(self, weights, x):
        channel_first = x.transpose(0, 3, 1, 2)
        return (
            channel_first.reshape(len(x), -1),
            lambda grad, _: grad.reshape(channel_first.shape).transpose(0, 2, 3, 1),
        )


def _unique_with_inverse(
    ids: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return unique ids and inverse indices. For dense ids, counting is faster than sorting."""
    if vocab_size > 4 * len(ids):
        return np.unique(ids, return_inverse=True)
    seen = np.bincount(ids, minlength=vocab_size) > 0
    return np.flatnonzero(seen), (np.cumsum(seen) - 1)[ids]


def sum_rows_by_group(
    rows: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum ``rows`` by group id, returning one row for each of the ``n_groups`` groups."""
    width = rows.shape[1]
    flat_idx = (group_ids * width)[:, None] + np.arange(width)
    return np.bincount(flat_idx.ravel(), rows.ravel(), n_groups * width).reshape(
        n_groups, width
    )


class Embedding(Layer):
    """Looks up token ids in the ``EMBED`` table. Negative ids map to the zero vector."""

    def __call__(self, weights, x):
        table, is_known = weights[EMBED], x >= 0
        ids = x[is_known]
        vectors = np.zeros((len(x), table.shape[1]), table.dtype)
        vectors[is_known] = table[ids]

        def backward(grad, param_grads):
            unique_ids, inverse = _unique_with_inverse(ids, len(table))
            sums = sum_rows_by_group(grad[is_known], inverse, len(unique_ids))
            param_grads[EMBED] = SparseGradient(
                unique_ids, sums.astype(grad.dtype, copy=False)
            )

        return vectors, backward
