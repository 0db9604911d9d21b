"""Ingest raw name, radar and digit files into tables, with a per-file audit summary."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradframe import arrow
from gradframe.runtime import pin
from gradframe.sources import band_json, idx, labeled_lines
from gradframe.sources.contents import read_contents
from gradframe.sources.files import list_files, literal_path
from gradframe.sources.folders import HadoopPath
from gradframe.sources.tables import write_table


class IngestResult(NamedTuple):
    """Per-file summary (``files``) and ``rejected`` files and records for one input location."""

    files: DataFrame
    rejected: DataFrame


def _summarize_files(
    files: DataFrame, records: DataFrame, kind: str, value: Column
) -> DataFrame:
    """Count total and valid records per file, and sum ``value`` over valid records as a checksum.

    A record is valid if its ``reason`` is null.
    """
    is_valid = F.isnull("reason")
    totals = records.groupBy("path").agg(
        F.count("*").alias("n_records"),
        F.count_if(is_valid).alias("n_usable"),
        F.sum(F.when(is_valid, value)).alias("checksum"),
    )
    summary = files.select(F.lit(kind).alias("kind"), "path").join(
        totals, "path", "left"
    )
    return summary.fillna(0)


def _load_names(spark: SparkSession, paths: str, output: str) -> IngestResult:
    contents = read_contents(spark, paths, labeled_lines.SEPARATORS)
    lines = pin(
        labeled_lines.label_lines(labeled_lines.chunks_to_lines(contents.chunks))
    )
    reason = F.when(F.col("line") == "", "blank").when(
        F.col("name") == "", "outside_alphabet"
    )
    lines = lines.withColumn("reason", reason)
    write_table(
        lines.filter("reason IS NULL").drop("line", "reason"), f"{output}/names"
    )
    rejected = lines.selectExpr("path", "string(line_no) AS record", "reason").dropna()
    corrupt_files = contents.damaged.selectExpr("path", "NULL", "'damaged_archive'")
    # Even an empty file produces one line, so there is no need to list the directories again.
    file_paths = lines.select("path").union(contents.damaged).distinct()
    files = _summarize_files(file_paths, lines, "names", F.length("name"))
    return IngestResult(
        files, rejected.union(corrupt_files).withColumn("kind", F.lit("names"))
    )


def _load_scenes(spark: SparkSession, paths: str, output: str) -> IngestResult:
    scenes = pin(
        band_json.read_band_json(spark, paths).withColumn("reason", band_json.fault())
    )
    write_table(scenes.filter("reason IS NULL").drop("reason"), f"{output}/scenes")
    rejected = scenes.filter("reason IS NOT NULL")
    files = _summarize_files(
        list_files(spark, paths), scenes, "radar", F.col("is_iceberg")
    )
    return IngestResult(
        files, rejected.selectExpr("'radar' AS kind", "path", "id AS record", "reason")
    )


def _byte_sums(batch: pa.RecordBatch) -> list[list[int]]:
    return [
        [
            int(np.frombuffer(data, np.uint8).sum())
            for data in batch["records"].to_pylist()
        ]
    ]


def _load_images(
    spark: SparkSession, paths: str, output: str, layout: str
) -> IngestResult:
    idx_files = idx.read_idx_files(spark, paths, layout=layout)
    write_table(idx.labelled_records(idx_files), f"{output}/images")
    chunks = idx_files.pieces.select("file_name", "records")
    sums = arrow.add_columns(chunks, _byte_sums, "total bigint", drop=["records"])
    checksums = sums.groupBy("file_name").agg(F.sum("total").alias("checksum"))
    count = F.when(F.isnull("reason"), F.col("count"))
    files = idx_files.headers.join(checksums, "file_name", "left").select(
        "kind", F.col("file_name").alias("path"), "checksum", count.alias("n_records")
    )
    rejected = idx.get_invalid_files(idx_files)
    rejected = rejected.selectExpr(
        "kind", "file_name AS path", "string(NULL) AS record", "reason"
    )
    return IngestResult(
        files.withColumn("n_usable", F.col("n_records")).fillna(0), rejected
    )


def _with_relative_paths(df: DataFrame, location: str) -> DataFrame:
    """Make ``path`` relative to ``location``, or use the file name if ``location`` is a file."""
    prefix = HadoopPath(df.sparkSession, location).qualified().rstrip("/") + "/"
    path = F.col("path")
    relative_path = F.when(
        path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1))
    )
    return df.withColumn(
        "path", relative_path.otherwise(F.substring_index(path, "/", -1))
    )


def ingest_raw_files(
    spark: SparkSession,
    output: str,
    names: str | None = None,
    radar: str | None = None,
    digits: str | None = None,
    digit_layout: str = idx.FILE_NAME_PATTERN,
) -> DataFrame:
    """Ingest all files under the given locations, on any file system the session can access.

    Writes valid ``names`` with their category, valid ``scenes``, and ``images`` with their labels.
    Invalid files and records are written to ``rejected`` with a reason; ``record`` is null for
    file-level rejections. Returns the ``files`` table: each file's ``kind``, relative ``path``,
    ``n_records``, ``n_usable`` and a ``checksum`` over its valid records. The checksum is the sum
    of name lengths, scene iceberg labels, or image and label bytes, depending on the source.
    """
    results = []
    if names:
        results.append((names, _load_names(spark, literal_path(names), output)))
    if radar:
        results.append((radar, _load_scenes(spark, literal_path(radar), output)))
    if digits:
        results.append(
            (digits, _load_images(spark, literal_path(digits), output, digit_layout))
        )
    if not results:
        raise ValueError("name at least one location to load")

    def union_and_write(table: str, *columns: str) -> DataFrame:
        dfs = (
            _with_relative_paths(getattr(result, table), location)
            for location, result in results
        )
        combined = reduce(lambda acc, df: acc.unionByName(df), dfs)
        return write_table(
            combined.select("kind", "path", *columns), f"{output}/{table}"
        )

    union_and_write("rejected", "record", "reason")
    return union_and_write("files", "n_records", "n_usable", "checksum")
