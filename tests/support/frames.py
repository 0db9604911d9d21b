"""Test helpers for reading, comparing and inspecting DataFrames."""

from __future__ import annotations

import io
import math
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def read_stored_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_tuples(df):
    table = df if isinstance(df, pa.Table) else df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def _is_close(left, right):
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and (
            left == right or all(map(_is_close, left, right))
        )
    if isinstance(left, float) and isinstance(right, float | int):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def _to_python_tuple(row):
    return tuple(
        v.tolist() if isinstance(v, np.ndarray | np.generic) else v for v in row
    )


def _order(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, repr(row)


def assert_rows(df, expected):
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual = df if isinstance(df, list) else collect_tuples(df)
    actual, expected = (
        sorted(map(_to_python_tuple, rows), key=_order) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if not _is_close(actual_row, expected_row):
            raise AssertionError(
                f"got {actual_row!r:.600}, expected {expected_row!r:.600}"
            )
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_columns(df, ddl):
    assert ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes) == ddl, df.dtypes


def assert_matches_sql(df, sql, data_dir):
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        expected = conn.sql(sql).to_arrow_table()
    assert_columns(
        df,
        ", ".join(
            f"{f.name} {f.dataType.simpleString()}"
            for f in from_arrow_schema(expected.schema)
        ),
    )
    assert_rows(df, collect_tuples(expected))
