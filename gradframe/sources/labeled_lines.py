"""Reader for UTF-8 text files with one name per line, using the file name as the category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradframe.functions.text import (
    LINE_END,
    NAME_ALPHABET,
    WHITESPACE,
    ascii_fold,
    label_from_path,
    split_lines,
)
from gradframe.operators.joins import join_one_to_one
from gradframe.runtime import filter_without_pushdown, pin
from gradframe.sources.contents import read_contents
from gradframe.sources.files import Paths

NAME_KEY = ("path", "line_no")
SEPARATORS = b"\n\r"


def split_files(files: DataFrame) -> DataFrame:
    """Trim each ``content`` and split it into ``path``, zero-based ``line_no`` and ``line`` rows."""
    return files.select(
        "path", F.posexplode(split_lines("content")).alias("line_no", "line")
    )


def _with_line_offsets(chunks: DataFrame) -> DataFrame:
    """Return line offsets and line break counts per chunk, skipping leading and trailing blanks."""
    whitespace = F.lit(WHITESPACE)
    offset = F.col("at")
    file_window = Window.partitionBy("path")
    summaries = chunks.select(
        "path",
        "at",
        F.when(F.btrim("text", whitespace) != "", offset).alias("filled"),
        F.regexp_count("text", F.lit(LINE_END)).alias("ends"),
        F.regexp_count(F.ltrim("text", whitespace), F.lit(LINE_END)).alias(
            "later_ends"
        ),
    )
    first, last = (
        F.nvl(agg_fn("filled").over(file_window), F.lit(0)) for agg_fn in (F.min, F.max)
    )
    line_breaks = F.when(offset == F.col("first"), F.col("later_ends")).otherwise(
        F.col("ends")
    )
    line_offset = F.sum(line_breaks).over(file_window.orderBy(offset)) - line_breaks
    return (
        summaries.withColumns({"first": first, "last": last})
        .filter(offset.between(F.col("first"), F.col("last")))
        .select(
            "path",
            "at",
            "first",
            "last",
            line_breaks.alias("ends"),
            line_offset.alias("before"),
        )
    )


def chunks_to_lines(chunks: DataFrame) -> DataFrame:
    """Convert chunks split on ``SEPARATORS`` to the same lines that :func:`split_files` returns."""
    data, join_keys = F.col("data"), ["path", "at"]
    is_split_crlf = (F.col("after") == b"\r") & (F.substring(data, 1, 1) == b"\n")
    text = (
        F.when(is_split_crlf, F.substr(data, F.lit(2))).otherwise(data).cast("string")
    )
    text_chunks = chunks.select("path", "at", F.make_valid_utf8(text).alias("text"))

    whitespace = F.lit(WHITESPACE)
    is_last = F.col("at") == F.col("last")
    text = F.col("text")
    text = F.when(F.col("at") == F.col("first"), F.ltrim(text, whitespace)).otherwise(
        text
    )
    text = F.when(is_last, F.rtrim(text, whitespace)).otherwise(text)
    lines = F.slice(F.split(text, LINE_END), 1, F.col("ends") + is_last.cast("int"))
    return (
        join_one_to_one(text_chunks, pin(_with_line_offsets(text_chunks)), join_keys)
        .select("path", "before", F.posexplode(lines).alias("no", "line"))
        .select(
            "path", (F.col("before") + F.col("no")).cast("int").alias("line_no"), "line"
        )
    )


def read_lines(spark: SparkSession, pattern: Paths) -> DataFrame:
    """Read lines from uncompressed or gzipped files of any size. Raise on a corrupt archive."""
    chunks, corrupt_files = read_contents(spark, pattern, SEPARATORS)
    if archive := corrupt_files.first():
        raise ValueError(f"{archive.path} is a damaged archive")
    return chunks_to_lines(chunks)


def label_lines(lines: DataFrame, alphabet: str = NAME_ALPHABET) -> DataFrame:
    """Add each line's ``category`` and its ``name``, the line ASCII-folded to ``alphabet``."""
    return lines.select(
        *NAME_KEY,
        label_from_path("path").alias("category"),
        "line",
        ascii_fold("line", alphabet).alias("name"),
    )


def names(lines: DataFrame, alphabet: str = NAME_ALPHABET) -> DataFrame:
    """Return ``path``, ``line_no``, ``category`` and ASCII-folded ``name``, dropping empty names."""
    return filter_without_pushdown(
        label_lines(lines, alphabet), F.col("name") != ""
    ).drop("line")
