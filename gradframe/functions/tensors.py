"""Reshaping and element-wise operations on row-major array columns. Null inputs return null."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradframe.functions.arrays import (
    ColumnOrName,
    to_column,
    array_literal,
    indices,
    let,
)
from gradframe.functions.random import uniform

PIXEL_MAX = 255
# One compiled slice per tensor row is faster than an interpreted lambda, until the generated code
# becomes too large for the JIT.
MAX_SLICES = 32

ACTIVATIONS = {
    "relu": lambda z: F.when(z < 0, 0.0).otherwise(z),
    "sigmoid": lambda z: 1 / (1 + F.exp(-z)),
    "tanh": lambda z: F.tanh(z),
}


def assemble_features(*columns: ColumnOrName) -> Column:
    """Assemble numeric columns, in order, into a float32 vector."""
    return F.array(*(to_column(name).cast("float") for name in columns))


def concat_features(*vectors: ColumnOrName) -> Column:
    """Concatenate feature vectors."""
    return F.concat(*vectors)


def scale_pixels(pixels: ColumnOrName, divisor: float = PIXEL_MAX) -> Column:
    """Divide pixels by a constant, rather than the observed range, and cast to float32."""
    return F.transform(pixels, lambda value: (value / float(divisor)).cast("float"))


def _split_chunks(values: Column, width: Column) -> Column:
    def split(array: Column) -> Column:
        count = (F.array_size(array) / width).cast("int")
        return F.transform(
            indices(count), lambda i: F.slice(array, i * width + 1, width)
        )

    return let(values, split)


def _reshape_with_slices(
    values: Column, shape: Sequence[int], start: int = 1
) -> Column:
    if len(shape) == 1:
        return F.slice(values, start, shape[0])
    stride = math.prod(shape[1:])
    return F.array(
        *(
            _reshape_with_slices(values, shape[1:], start + i * stride)
            for i in range(shape[0])
        )
    )


def reshape(name: str, shape: Sequence[int]) -> Column:
    """Reshape a flat array column. One dimension may be -1; a size mismatch fails the job."""
    if list(shape).count(-1) > 1 or any(size < 1 and size != -1 for size in shape):
        raise ValueError(f"not a shape: {shape}")
    known_size = math.prod(size for size in shape if size != -1)
    length = F.array_size(name)
    if -1 not in shape and known_size // shape[-1] <= MAX_SLICES:
        nested = _reshape_with_slices(F.col(name), shape)
    else:
        nested = F.col(name)
        inferred_dim = F.greatest((length / known_size).cast("int"), F.lit(1))
        for size in reversed(shape[1:]):
            nested = _split_chunks(nested, inferred_dim if size == -1 else F.lit(size))
    size_mismatch = length % known_size != 0 if -1 in shape else length != known_size
    message = F.format_string(f"cannot reshape %d values to {tuple(shape)}", length)
    return F.when(size_mismatch, F.raise_error(message)).when(~size_mismatch, nested)


def stack_channels(*bands: str, shape: Sequence[int]) -> Column:
    """Reshape the bands and stack them along a new leading axis as float32."""
    ndim = len(shape) + 1
    stacked = F.array(*(reshape(band, shape) for band in bands))
    return stacked.cast("array<" * ndim + "float" + ">" * ndim)


def select_element(values: ColumnOrName, index: int) -> Column:
    """Return the element at a zero-based index, or null if out of range.

    Negative indices count from the end.
    """
    return F.try_element_at(values, F.lit(index + 1 if index >= 0 else index))


def one_hot(index: ColumnOrName, size: int) -> Column:
    """One-hot encode ``index`` as ``size`` integers; an out-of-range index gives all zeros."""
    position = to_column(index).cast("int")
    encoded = F.array_insert(
        F.array_repeat(F.lit(0), max(size - 1, 0)), position + 1, F.lit(1)
    )
    in_range = to_column(index).between(0, size - 1)
    return F.when(in_range, encoded).when(~in_range, F.array_repeat(F.lit(0), size))


def one_hot_sequence(ids: ColumnOrName, size: int) -> Column:
    """One-hot encode each element of ``ids``."""
    rows = [
        [int(position == index) for position in range(size)]
        for index in range(size + 1)
    ]
    lookup = array_literal(rows, "array<int>")
    return F.transform(
        ids, lambda i: lookup[F.when(i.between(0, size - 1), i).otherwise(size)]
    )


def activate(values: ColumnOrName, activation: str) -> Column:
    """Apply ``relu``, ``sigmoid`` or ``tanh`` to every element."""
    return F.transform(values, ACTIVATIONS[activation])


def max_pool(image: ColumnOrName, shape: tuple[int, int], size: int = 2) -> Column:
    """Max-pool one channel over ``size`` x ``size`` windows, dropping partial edge windows."""
    height, width = shape
    window_starts = [
        row * width + col
        for row in range(0, height - size + 1, size)
        for col in range(0, width - size + 1, size)
    ]
    offsets = [row * width + col for row in range(size) for col in range(size)]

    def pool(values: Column) -> Column:
        return F.transform(
            array_literal(window_starts, "int"),
            lambda start: F.greatest(*(values[start + offset] for offset in offsets)),
        )

    return let(image, pool) if size > 1 else to_column(image)


def dropout_mask(
    values: ColumnOrName, key: ColumnOrName, rate: float, seed: int = 0
) -> Column:
    """Build a boolean mask in which each element is false with probability ``rate``.

    The result is deterministic for a given seed, key and position.
    """
    return F.transform(values, lambda _, i: uniform(seed, "dropout", key, i) >= rate)


def apply_dropout(values: ColumnOrName, mask: ColumnOrName, rate: float) -> Column:
    """Zero elements where ``mask`` is false and rescale the rest to preserve the expected value."""
    return F.zip_with(
        values, mask, lambda x, keep: F.when(keep, x / (1 - rate)).otherwise(0.0)
    )
