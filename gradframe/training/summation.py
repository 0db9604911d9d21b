"""Tree aggregation of matrix rows across tasks, so no single process receives every partial sum."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradframe.kernels.layers import SparseGradient
from gradframe.runtime import releasing_shuffles

# Maps each name to ascending row indices and a matrix of those rows. Missing rows are zero.
Sums = dict[str, SparseGradient]

PIECE_SCHEMA = (
    "name string, piece bigint, source bigint, dtype string, rows binary, data binary"
)
PIECE_VALUES = 1 << 17
FAN_IN = 64
# Partial sums up to this total size are collected directly, as a shuffle isn't worth the cost.
COLLECT_BYTES = 2 << 20
# Target input size per aggregation task.
TASK_BYTES = 8 << 20


def dense_rows(matrix: np.ndarray) -> SparseGradient:
    """Wrap a dense matrix in a ``SparseGradient`` that includes every row."""
    return SparseGradient(np.arange(len(matrix)), matrix)


def add(terms: Sequence[SparseGradient]) -> SparseGradient:
    """Sum sparse gradients in the given order."""
    index = np.unique(np.concatenate([term.index for term in terms]))
    values = np.zeros((len(index), terms[0].values.shape[1]), terms[0].values.dtype)
    for term in terms:
        values[index.searchsorted(term.index)] += term.values
    return SparseGradient(index, values)


def rows_per_piece(width: int) -> int:
    """Return the number of consecutive rows per piece (chunk) for the given row width."""
    return math.ceil(PIECE_VALUES / width)


def piece_ranges(index: np.ndarray, width: int) -> Iterator[tuple[int, slice]]:
    """Group ascending row indices by piece, returning each piece ID with its slice of ``index``."""
    piece_ids, starts = np.unique(index // rows_per_piece(width), return_index=True)
    return zip(
        piece_ids.tolist(),
        (slice(*bounds) for bounds in pairwise([*starts, len(index)])),
    )


def to_pieces(source: int, sums: Sums) -> list[dict]:
    """Serialise sums into table rows of bounded size. ``source`` is the 0-based sender ID."""
    pieces = []
    for name, (index, values) in sums.items():
        for piece_id, row_slice in piece_ranges(index, values.shape[1]):
            metadata = {
                "name": name,
                "piece": piece_id,
                "source": source,
                "dtype": values.dtype.name,
            }
            pieces.append(
                metadata
                | {
                    "rows": index[row_slice].tobytes(),
                    "data": values[row_slice].tobytes(),
                }
            )
    return pieces


def decode_piece(piece: dict) -> SparseGradient:
    """Deserialise one row produced by :func:`to_pieces`."""
    index = np.frombuffer(piece["rows"], np.int64)
    return SparseGradient(
        index, np.frombuffer(piece["data"], piece["dtype"]).reshape(len(index), -1)
    )


def _sum_pieces(pieces: pa.Table) -> Sums:
    """Sum pieces by name, in source order so the results are reproducible."""
    sorted_pieces = sorted(
        pieces.to_pylist(), key=lambda piece: (piece["name"], piece["source"])
    )
    by_name = groupby(sorted_pieces, lambda piece: piece["name"])
    return {
        name: add([decode_piece(piece) for piece in group]) for name, group in by_name
    }


def _merge_pieces(pieces: pa.Table) -> pa.Table:
    return pa.Table.from_pylist(
        to_pieces(pieces["group"][0].as_py(), _sum_pieces(pieces))
    )


def total(pieces: DataFrame, sources: int, bytes_each: int) -> Sums:
    """Sum pieces by name, tree-aggregating on the executors to limit what the driver collects."""
    n_cores = pieces.sparkSession.sparkContext.defaultParallelism
    group_keys = ("name", "piece", "group")
    while sources > 1 and sources * bytes_each > COLLECT_BYTES:
        n_tasks = min(n_cores, math.ceil(sources * bytes_each / TASK_BYTES))
        partitioned_df = pieces.withColumn(
            "group", F.expr(f"source div {FAN_IN}")
        ).repartition(n_tasks, *group_keys)
        pieces = partitioned_df.groupBy(*group_keys).applyInArrow(
            _merge_pieces, PIECE_SCHEMA
        )
        sources = math.ceil(sources / FAN_IN)
    with releasing_shuffles(pieces) as aggregated_df:
        return _sum_pieces(aggregated_df.toArrow())
