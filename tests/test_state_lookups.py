"""Tests for bulk key lookups in a state table without a full table scan."""

from itertools import pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from gradframe.runtime import ADAPTIVE_SETTING
from gradframe.sources.snapshots import KeyedTable, covering_ranges
from tests.support.frames import assert_rows, settings

LOWEST, HIGHEST = -(2**63), 2**63 - 1


def count_scanned_rows(df):
    """Return the total rows output by the Parquet scans. ``df`` must already have been executed."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    metrics = (scan.metrics() for scan in scans if "parquet" in scan.nodeName())
    return sum(scan_metrics.apply("numOutputRows").value() for scan_metrics in metrics)


@given(st.lists(st.integers(-9, 9) | st.integers(LOWEST, HIGHEST)), st.integers(1, 6))
def test_ranges_cover_all_keys_and_exclude_largest_gaps(keys, limit):
    ranges = covering_ranges(np.array(keys, np.int64), limit)
    assert len(ranges) <= limit
    assert all(any(low <= key <= high for low, high in ranges) for key in keys)
    gaps = sorted(
        (high - low - 1 for low, high in pairwise(sorted(set(keys)))), reverse=True
    )
    assert sum(high - low + 1 for low, high in ranges) == len(set(keys)) + sum(
        gaps[limit - 1 :]
    )


def test_clustered_key_lookup_avoids_full_table_scan(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, n bigint", ["id"])
    table.upsert(spark.range(1_000_000).selectExpr("id", "id AS n"))
    table.upsert(
        spark.range(999_000, 999_100).selectExpr("id", "-id AS n"), keep="id % 2 = 0"
    )
    keys = [LOWEST, None, *range(500), *range(999_000, 1_000_500), HIGHEST]
    with settings(spark, {ADAPTIVE_SETTING: "false"}):
        matched_df = table.read(
            near=spark.createDataFrame([(key,) for key in keys], "id bigint")
        )
        rows = matched_df.collect()
    unchanged = [(i, i) for i in (*range(500), *range(999_100, 1_000_000))]
    assert_rows(rows, unchanged + [(i, -i) for i in range(999_000, 999_100, 2)])
    assert len(rows) <= count_scanned_rows(matched_df) < 50_000


def test_bulk_lookup_supports_string_keys(spark, tmp_path, either_way):
    table = KeyedTable(spark, str(tmp_path), "name string, n bigint", ["name"])
    table.upsert(spark.range(400).selectExpr("string(id) AS name", "id AS n"))
    matched_df = table.read(near=spark.range(100, 500).selectExpr("string(id) AS name"))
    assert_rows(matched_df, [(str(i), i) for i in range(100, 400)])
