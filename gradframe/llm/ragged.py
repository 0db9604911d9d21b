"""Ragged arrays: variable-length lists stored as a flat array of values plus offsets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from gradframe import arrow


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + sizes[i])``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def concat_indices(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate arrays of row indices, returning an empty array if there are none."""
    return np.concatenate([np.empty(0, np.int64), *arrays])


def build_struct_lists(
    fields: Mapping[str, arrow.Values], parent_idx: np.ndarray, num_lists: int
) -> pa.Array:
    """Build ``num_lists`` lists of structs from field arrays and ascending parent indices."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return arrow.to_list_array(structs, np.bincount(parent_idx, minlength=num_lists))


def pack_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list into one binary value, so Spark can move it without per-element overhead."""
    values = np.ascontiguousarray(values)
    byte_offsets = (
        offsets.astype(np.int64) * values.itemsize * int(np.prod(values.shape[1:]))
    )
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(values.reshape(-1).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Recover the values and offsets that were passed to :func:`pack_lists`."""
    blobs = column.to_pylist()
    sizes = (
        np.array([len(blob) for blob in blobs], np.int64) // np.dtype(dtype).itemsize
    )
    return np.frombuffer(b"".join(blobs), dtype), sizes_to_offsets(sizes)
