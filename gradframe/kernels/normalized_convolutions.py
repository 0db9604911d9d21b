"""A fused normalization and convolution layer for large images.

The feature maps of one large image fill a core's cache, so images pass through all blocks one at a
time, and patches are views instead of copies. Pixels that a later pooling step would drop in a
trailing odd row or column are never computed. The normalization is folded into the first block's
filters, so its gradient is derived from theirs without computing a per-pixel input gradient.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from numpy.lib.stride_tricks import as_strided

from gradframe.kernels.layers import (
    EPSILON,
    TIE_TOLERANCE,
    ChannelNorm,
    ConvBlock,
    Layer,
    Stack,
    bias_key,
)

CACHE_LINE = 64


def _aligned(*shape: int) -> np.ndarray:
    """Allocate cache-line-aligned zeros, since small matmuls read their operands in place."""
    buffer = np.zeros(math.prod(shape) + CACHE_LINE)
    offset = -buffer.ctypes.data % CACHE_LINE // buffer.itemsize
    return buffer[offset : offset + math.prod(shape)].reshape(shape)


class _Filters:
    """``(filter, channel, row, column)`` weights and scratch buffers for one channel-last image.

    ``height`` and ``width`` must produce a whole number of pooling windows.
    """

    def __init__(self, filters: np.ndarray, bias: np.ndarray, height: int, width: int):
        n_filters, channels, size, _ = filters.shape
        self.size = size
        rows = height - size + 1
        columns = width - size + 1
        self.taps = _aligned(size * size * channels, n_filters)
        self.taps[:] = filters.T.reshape(self.taps.shape)
        self.mirrored = _aligned(size, 1, size * n_filters, channels)
        flipped = filters[:, :, ::-1, ::-1].transpose(2, 3, 0, 1)
        self.mirrored[:] = flipped.reshape(self.mirrored.shape)
        self.corners = _aligned(2, 2, rows // 2, columns // 2, n_filters)
        self.bias = np.broadcast_to(bias, self.corners.shape[2:]).copy()

        # Store each pixel followed by those below it so that every patch is contiguous.
        stacked = _aligned(rows, width, size * channels)
        row_stride, col_stride, itemsize = stacked.strides
        shape = (2, 2, columns // 2, rows // 2, len(self.taps))
        self.patches = as_strided(
            stacked,
            shape,
            (row_stride, col_stride, 2 * col_stride, 2 * row_stride, itemsize),
        )
        self.pixels = stacked.view(f"V{channels * itemsize}")

        # With gradient rows as wide as the image, each kernel position is a fixed offset, and
        # adjacent rows share their left and right zero padding.
        pad = (size - 1) * (width + 1)
        padded = _aligned(rows * width + 2 * pad, n_filters)
        self.at_responses = padded[pad : pad + rows * width - size + 1]
        self.at_grid = padded[pad : pad + rows * width].reshape(rows, width, -1)[
            :, :columns
        ]
        row_stride = width * n_filters * itemsize
        col_stride = n_filters * itemsize
        shape = (size, width, height, size * n_filters)
        self.at_runs = as_strided(
            padded, shape, (row_stride, col_stride, row_stride, itemsize)
        )

    def _load(self, image: np.ndarray) -> None:
        pixels = image.view(self.pixels.dtype)[:, :, 0]
        for row in range(self.size):
            self.pixels[:, :, row] = pixels[row : row + len(self.pixels)]

    def pool(self, image: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's output and a mask of the first maximum in each pooling window."""
        self._load(image)
        np.matmul(self.patches, self.taps, out=self.corners.swapaxes(2, 3))
        pooled = self.corners.max(axis=(0, 1))
        pool_mask = self.corners >= pooled - TIE_TOLERANCE
        unassigned = np.ones(pooled.shape, bool)
        for position_mask in pool_mask.reshape(4, *pooled.shape):
            position_mask &= unassigned
            unassigned ^= position_mask
        pooled += self.bias
        return np.maximum(pooled, 0, out=pooled), pool_mask

    def gradient(
        self, image: np.ndarray, pool_mask: np.ndarray, grad: np.ndarray
    ) -> np.ndarray:
        """Return only the kernel (``taps``) gradient. Optimized for images with few channels."""
        self._load(image)
        grad_conv = np.multiply(pool_mask, grad, out=self.corners)
        return (self.patches.swapaxes(3, 4) @ grad_conv.swapaxes(2, 3)).sum(
            axis=(0, 1, 2)
        )

    def backward(
        self, image: np.ndarray, pool_mask: np.ndarray, grad: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients with respect to the kernel (``taps``) and the input image."""
        grad_conv = np.multiply(pool_mask, grad, out=self.corners)
        for row, column in product(range(2), repeat=2):
            self.at_grid[row::2, column::2] = grad_conv[row, column]
        row_stride, col_stride, itemsize = image.strides
        shape = (self.size, self.size, image.shape[2], len(self.at_responses))
        grad_kernel = (
            as_strided(image, shape, (col_stride, row_stride, itemsize, col_stride))
            @ self.at_responses
        )
        partial_grads = np.empty((self.size, *image.shape))
        np.matmul(self.at_runs, self.mirrored, out=partial_grads.swapaxes(1, 2))
        return grad_kernel.reshape(self.taps.shape), partial_grads.sum(axis=0)


@dataclass(frozen=True)
class NormalizedConvolutions(Layer):
    """Equivalent to ``norm`` followed by ``blocks``, up to rounding. Returns no input gradient.

    Falls back to the unfused layers if any block is padded, since the padding is not normalized.
    Single precision also falls back, because a different summation order would change the model
    trained from a given seed.
    """

    norm: ChannelNorm
    blocks: Sequence[ConvBlock]

    @property
    def _separate(self) -> Stack:
        return Stack((self.norm, *self.blocks))

    def initial(self, rng):
        return self._separate.initial(rng)

    def _used_sides(self, size: int) -> list[int]:
        """Return, for each block, how many leading input rows or columns reach the final output."""
        input_sizes = []
        for block in self.blocks:
            size = block.pooled_side(size)
        for block in reversed(self.blocks):
            size = 2 * size + block.size - 1
            input_sizes.insert(0, size)
        return input_sizes

    def __call__(self, weights, x):
        if x.dtype != np.float64 or any(block.padding for block in self.blocks):
            return self._separate(weights, x)
        norm_key, (heights, widths) = self.norm.name, map(
            self._used_sides, x.shape[1:3]
        )
        (mean, variance, scale), shift = (
            weights[norm_key].T,
            weights[bias_key(norm_key)],
        )
        filters = [
            weights[b.name].reshape(b.filters, -1, b.size, b.size) for b in self.blocks
        ]
        biases = [weights[bias_key(block.name)] for block in self.blocks]
        channel_sums = filters[0].sum(axis=(2, 3))
        fused_filters = filters[0] * scale[:, None, None]
        fused_bias = biases[0] + channel_sums @ shift
        convs = list(
            map(
                _Filters,
                [fused_filters, *filters[1:]],
                [fused_bias, *biases[1:]],
                heights,
                widths,
            )
        )

        outputs, tapes = [], []
        for image in x[:, : heights[0], : widths[0]]:
            planes = zip(
                image.transpose(2, 0, 1), mean, np.sqrt(variance + EPSILON), strict=True
            )
            image, tape = np.empty(image.shape), []
            for channel, (plane, channel_mean, channel_std) in enumerate(planes):
                image[:, :, channel] = (plane - channel_mean) / channel_std
            for conv in convs:
                pooled, pool_mask = conv.pool(image)
                tape.append((image, pool_mask, pooled))
                image = pooled
            outputs.append(image)
            tapes.append(tape)

        def backward(grad_outputs, param_grads):
            grad_kernels = [np.zeros_like(conv.taps) for conv in convs]
            grad_biases = [np.zeros_like(bias) for bias in biases]
            for grad, tape in zip(
                np.ascontiguousarray(grad_outputs), tapes, strict=True
            ):
                for i, (image, pool_mask, pooled) in reversed(list(enumerate(tape))):
                    grad = grad * (pooled > 0)
                    grad_biases[i] += grad.sum(axis=0).sum(axis=0)
                    if i:
                        grad_kernel, grad = convs[i].backward(image, pool_mask, grad)
                    else:
                        grad_kernel = convs[i].gradient(image, pool_mask, grad)
                    grad_kernels[i] += grad_kernel
            grad_filters = [
                g.reshape(w.shape[::-1]).T for g, w in zip(grad_kernels, filters)
            ]
            param_grads[norm_key] = np.zeros_like(weights[norm_key])
            param_grads[norm_key][:, 2] = (grad_filters[0] * filters[0]).sum(
                axis=(0, 2, 3)
            )
            param_grads[bias_key(norm_key)] = grad_biases[0] @ channel_sums
            shift_term = np.outer(grad_biases[0], shift)[:, :, None, None]
            grad_filters[0] = grad_filters[0] * scale[:, None, None] + shift_term
            for block, grad_filter, grad_bias in zip(
                self.blocks, grad_filters, grad_biases
            ):
                param_grads[block.name] = grad_filter.reshape(block.filters, -1)
                param_grads[bias_key(block.name)] = grad_bias

        return np.stack(outputs), backward
