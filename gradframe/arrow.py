"""Utilities for running NumPy kernels on Spark's Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Values = np.ndarray | pa.Array | Sequence
Kernel = Callable[[pa.RecordBatch], Sequence[Values]]

MAX_SLICE_VALUES = 1 << 20
MALLOC_WARMUP_BYTES = 30 << 20


def enable_memory_reuse() -> None:
    """Make this worker reuse temporary array memory, which halves the runtime of most kernels.

    The C allocator returns large blocks to the OS until a larger block has been freed.
    """
    np.empty(MALLOC_WARMUP_BYTES, np.uint8)


def value_lengths(column: pa.Array) -> np.ndarray:
    """Return the length of each list or binary value, or 0 for null."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return length_fn(column).fill_null(0).to_numpy().astype(np.int64)


def flatten_values(column: pa.Array) -> np.ndarray:
    """Flatten a scalar, list or binary (uint8) column into a 1-D array in row order."""
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        return np.frombuffer(b"".join(column.to_pylist()), np.uint8)
    values = column.flatten() if pa.types.is_list(column.type) else column
    if values.null_count:
        raise ValueError("a numeric input holds nulls")
    return values.to_numpy(zero_copy_only=False)


def matrix(column: pa.Array, dtype: np.dtype = np.float64) -> np.ndarray:
    """Convert equal-length lists or binary values to the rows of a matrix."""
    lengths = value_lengths(column)
    if lengths.min() != lengths.max():
        raise ValueError(
            f"vectors differ in length: {lengths.min()} to {lengths.max()}"
        )
    return flatten_values(column).astype(dtype, copy=False).reshape(len(column), -1)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, to_arrow(values))


def to_binary_array(values: np.ndarray) -> pa.Array:
    """Pack each row into a binary value, which Spark transfers without per-element conversion."""
    row_type = pa.binary(values[0].nbytes)
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(row_type, len(values), [None, data]).cast(pa.binary())


def to_arrow(values: Values) -> pa.Array:
    """Convert ``values`` to an Arrow array; a matrix becomes one list per row."""
    if isinstance(values, np.ndarray) and values.ndim == 2:
        return to_list_array(values.ravel(), np.full(len(values), values.shape[1]))
    return values if isinstance(values, pa.Array) else pa.array(values)


def record_batch(columns: Sequence[Values], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from ``columns``, cast to the types in ``schema``."""
    arrays = [
        to_arrow(c).cast(field.type) for c, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def dataframe_from_columns(
    spark: SparkSession, columns: Sequence[Values], ddl: str
) -> DataFrame:
    """Create a DataFrame from small in-memory columns, such as model weights or a training log."""
    batch = record_batch(columns, arrow_schema(ddl))
    return spark.createDataFrame(
        pa.Table.from_batches([batch]), StructType.fromDDL(ddl)
    )


def dataframe_from_rows(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from in-memory rows; see :func:`dataframe_from_columns`.

    The result has a single partition, so it is written as one file rather than one per core.
    """
    columns = [[row[i] for row in rows] for i in range(len(arrow_schema(ddl)))]
    return dataframe_from_columns(spark, columns, ddl).coalesce(1)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive batches until they reach ``min_bytes``, to amortise per-batch overhead."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.concat_batches(buffered) if len(buffered) > 1 else batch
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def split_batch(batch: pa.RecordBatch, max_values: int) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows, about ``max_values`` values per slice, to limit kernel memory."""
    sizes = np.ones(len(batch), np.int64)
    for column in batch.columns:
        if pa.types.is_list(column.type) or pa.types.is_binary(column.type):
            sizes += value_lengths(column)
    starts = np.unique((np.cumsum(sizes) - sizes) // max_values, return_index=True)[1]
    for start, stop in pairwise([*starts, len(batch)]):
        yield batch.slice(start, stop - start)


class SchemaExtension:
    """Extends ``schema`` with a kernel's output columns (``ddl``), omitting those in ``drop``."""

    def __init__(
        self, schema: StructType, ddl: str, drop: Collection[str], slice_values: int
    ):
        retained_fields = [field for field in schema if field.name not in drop]
        self.schema = StructType(retained_fields + StructType.fromDDL(ddl).fields)
        self.arrow_schema = to_arrow_schema(self.schema)
        self._kept = [field.name for field in retained_fields]
        self._slice_values = slice_values

    def apply(
        self, kernel: Kernel, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Run ``kernel`` on each slice of a task's batches and append its output columns."""
        enable_memory_reuse()
        for batch in coalesce_batches(batches, 8 * self._slice_values):
            for rows in split_batch(batch, self._slice_values):
                retained_columns = (rows[name] for name in self._kept)
                yield record_batch(
                    [*retained_columns, *kernel(rows)], self.arrow_schema
                )


def add_columns(
    df: DataFrame,
    kernel: Kernel,
    ddl: str,
    drop: Collection[str] = (),
    slice_values: int = MAX_SLICE_VALUES,
) -> DataFrame:
    """Append the ``ddl`` columns computed by ``kernel`` for each slice of rows, without a shuffle.

    Every column of ``df`` is serialised to the Python worker, so select the required columns first.
    Columns in ``drop`` are omitted from the result.
    """
    extension = SchemaExtension(df.schema, ddl, drop, slice_values)
    return df.mapInArrow(
        lambda batches: extension.apply(kernel, batches), extension.schema
    )
