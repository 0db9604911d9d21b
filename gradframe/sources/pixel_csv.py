"""Reader for CSV files with a header and one greyscale image per line.

Each line holds a label (``train`` split only) followed by the pixels. Images have no ID and are
identified by their position in the files. Spark's CSV reader skips blank lines and loses that
position, so the lines are read as text and parsed here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradframe.operators.joins import lookup
from gradframe.operators.numbering import (
    ROW_ID_COLUMN,
    partition_id,
    sort_into_partitions,
)
from gradframe.runtime import filter_without_pushdown, pin
from gradframe.sources.files import Paths, read_numbered_lines
from gradframe.sources.tables import write_table

LINE_KEY = ("file_name", "line_no")
LINES_PER_STRETCH = 1 << 14


@dataclass(frozen=True)
class PixelSchema:
    """The expected fields of a line: ``label`` if the file has one, ``pixel0``, ``pixel1``, ..."""

    n_pixels: int = 28 * 28
    max_pixel: int = 255
    max_label: int = 9

    def header(self) -> Column:
        """Return the expected CSV header for the row's ``split``."""
        pixels = ",".join(f"pixel{i}" for i in range(self.n_pixels))
        return F.when(F.col("split") == "train", f"label,{pixels}").otherwise(pixels)


DIGITS = PixelSchema()


def read_pixel_lines(spark: SparkSession, paths: Paths, split: str) -> DataFrame:
    """Read CSV files as ``file_name``, ``line_no``, ``split`` and ``line``. Line 0 is the header."""
    lines = read_numbered_lines(spark, paths).withColumnRenamed("path", "file_name")
    return lines.select(*LINE_KEY, F.lit(split).alias("split"), "line")


def _is_data_line() -> Column:
    return (F.col("line_no") > 0) & (F.col("line") != "")


def with_image_ids(lines: DataFrame) -> DataFrame:
    """Add an ``image_id`` that numbers each split's data lines from 1.

    Invalid lines are numbered too, so they don't shift other IDs. The text is not shuffled, only a
    summary of each large bucket of line numbers: its data line count and the gaps between them.
    """
    bucket_key = ["split", "file_name", "_stretch"]
    line_no = F.col("line_no")
    bucketed = lines.withColumn("_stretch", F.floor(line_no / LINES_PER_STRETCH))
    gaps = F.array_except(
        F.sequence(F.min(line_no), F.max(line_no)), F.collect_list(line_no)
    )
    aggregates = (
        F.count("*").alias("n"),
        F.min(line_no).alias("first"),
        gaps.alias("_gaps"),
    )
    buckets = sort_into_partitions(
        bucketed.filter(_is_data_line()).groupBy(*bucket_key).agg(*aggregates),
        bucket_key,
    )
    buckets = buckets.withColumn("part", partition_id())

    def count_preceding(*partition_by: str, order_by: str) -> Column:
        return F.sum("n").over(
            Window.partitionBy(*partition_by).orderBy(order_by)
        ) - F.col("n")

    partitions = buckets.groupBy("split", "part").agg(F.sum("n").alias("n"))
    partitions = partitions.select(
        "split", "part", count_preceding("split", order_by="part").alias("before")
    )
    offset = (
        F.col("before")
        + count_preceding("split", "part", order_by=ROW_ID_COLUMN)
        + 1
        - F.col("first")
    )
    offsets = buckets.join(partitions, ["split", "part"]).select(
        *bucket_key, "_gaps", offset.alias("_shift")
    )
    image_id = (
        line_no + F.col("_shift") - F.size(F.filter("_gaps", lambda gap: gap < line_no))
    )
    joined = lookup(bucketed, pin(offsets), bucket_key, ["line_no"])
    return joined.select(
        *lines.columns, F.when(_is_data_line(), image_id).alias("image_id")
    )


def _parse_integers(line: Column) -> Column:
    """Parse a line as an integer array, or null unless every field is digits that fit an int.

    Wrapped in brackets, such a line is JSON, and parsing it is much faster than split and cast.
    """
    as_json = F.concat(F.lit("["), line, F.lit("]"))
    parsed = F.from_json(as_json, "array<int>", {"allowNumericLeadingZeros": "true"})
    return F.when(line.rlike(r"\A[0-9,]*\z"), parsed)


def parse_pixel_lines(lines: DataFrame, schema: PixelSchema = DIGITS) -> DataFrame:
    """Add ``status``, ``label`` and ``pixels`` to the data lines. Supports streaming DataFrames.

    The status is ``bad_width`` for a wrong number of fields, ``bad_value`` for a non-digit or
    out-of-range field, and ``ok`` otherwise. Only ``ok`` lines have pixels or a label. Headers that
    match the schema are dropped; the rest are kept with status ``bad_header``.
    """
    has_label = F.col("split") == "train"
    is_header = F.col("line_no") == 0
    expected_width = schema.n_pixels + has_label.cast("int")
    is_valid = (
        (F.array_size("_fields") == expected_width)
        & (F.array_max("_fields") <= schema.max_pixel)
        & (~has_label | (F.get("_fields", 0) <= schema.max_label))
    )
    status = (
        F.when(is_header, "bad_header")
        .when(is_valid, "ok")
        .when(F.array_size(F.split("line", ",")) != expected_width, "bad_width")
        .otherwise("bad_value")
    )
    is_ok = F.col("status") == "ok"
    return (
        lines.filter(_is_data_line() | (is_header & (F.col("line") != schema.header())))
        .withColumn("_fields", _parse_integers(F.col("line")))
        .withColumn("status", status)
        .select(
            *lines.columns,
            "status",
            F.when(is_ok & has_label, F.get("_fields", 0))
            .cast("bigint")
            .alias("label"),
            F.when(is_ok, F.slice("_fields", -schema.n_pixels, schema.n_pixels)).alias(
                "pixels"
            ),
        )
    )


def get_valid_images(lines: DataFrame, schema: PixelSchema = DIGITS) -> DataFrame:
    """Return the ``ok`` lines, with ``label`` and ``pixels`` in place of the raw text."""
    parsed = parse_pixel_lines(lines, schema)
    return filter_without_pushdown(parsed, F.col("status") == "ok").drop(
        "line", "status"
    )


def ingest_pixel_lines(
    lines: DataFrame, output: str, schema: PixelSchema = DIGITS
) -> DataFrame:
    """Parse once and write partitioned by status, with valid images in ``<output>/status=ok``.

    Only invalid lines keep their raw text. Returns all data lines, with their ``image_id``.
    """
    parsed = parse_pixel_lines(with_image_ids(lines), schema)
    parsed = parsed.withColumn("line", F.when(F.col("status") != "ok", F.col("line")))
    written = write_table(parsed, output, partition_by=["status"]).filter(
        F.col("line_no") > 0
    )
    return written.select(*LINE_KEY, "split", "image_id", "status", "label", "pixels")
