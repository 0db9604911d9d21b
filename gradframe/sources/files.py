"""Spark readers for files of any size: file listings, numbered lines and delimited fragments."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradframe.operators.numbering import number_runs, with_row_ids
from gradframe.runtime import session_settings, task_count

Paths = str | Sequence[str]

IGNORE_LOCALITY_SETTING = "spark.sql.sources.ignoreDataLocality"
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def scan_files(spark: SparkSession, paths: Paths, source: str, **options) -> DataFrame:
    """Load files, glob patterns or directories (recursively) in the format ``source``.

    By default, Spark runs one listing task per directory and fetches every file's block locations.
    For small files that costs more than reading them, and on a mounted file system it spawns a
    process per file, so listing parallelism is capped and data locality is ignored.
    """
    listing_settings = {
        IGNORE_LOCALITY_SETTING: "true",
        LISTING_TASKS_SETTING: str(task_count(spark)),
    }
    with session_settings(spark, listing_settings):
        locations = [paths] if isinstance(paths, str) else list(paths)
        return spark.read.load(locations, source, recursiveFileLookup=True, **options)


def file_path(uri: str = "_metadata.file_path") -> Column:
    """Return the URL-decoded path of the file being scanned."""
    normalized_uri = F.regexp_replace(uri, r"^(\w+):///", "$1:/")
    return F.url_decode(F.replace(normalized_uri, F.lit("+"), F.lit("%2B")))


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def split_bytes(spark: SparkSession) -> int:
    """Return the maximum input split size in bytes, as used by Spark's built-in readers."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def list_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Return the ``path`` and ``size`` of every file."""
    return _sizes(scan_files(spark, paths, "binaryFile"))


def list_scanned_files(df: DataFrame) -> DataFrame:
    """Like :func:`list_files`, but reuse the file index of the single scan behind ``df``.

    Each listing sends one entry per file to the driver, and a second may find different files.
    """
    spark = df.sparkSession
    relation = df._jdf.queryExecution().analyzed().collectLeaves().head().relation()
    binary_format = (
        spark._jvm.org.apache.spark.sql.execution.datasources.binaryfile.BinaryFileFormat
    )
    layout = (
        relation.location(),
        relation.partitionSchema(),
        binary_format.schema(),
        relation.bucketSpec(),
    )
    binary_relation = relation.copy(
        *layout, binary_format(), relation.options(), relation.sparkSession()
    )
    return _sizes(
        DataFrame(spark._jsparkSession.baseRelationToDataFrame(binary_relation), spark)
    )


def _sizes(scan: DataFrame) -> DataFrame:
    """Return the file sizes of a binary scan. It skips empty files, so add them from its listing."""
    spark = scan.sparkSession
    uris = spark._jsparkSession.createDataset(
        spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            scan._jdf.inputFiles()
        ),
        spark._jvm.org.apache.spark.sql.Encoders.STRING(),
    )
    listed_files = DataFrame(uris.toDF(), spark).select(file_path("value"), F.lit(0))
    scanned_files = scan.select(file_path().alias("path"), "length").coalesce(
        task_count(spark)
    )
    return (
        scanned_files.union(listed_files)
        .groupBy("path")
        .agg(F.max("length").alias("size"))
    )


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified path to a PyArrow file system and the path within it."""
    root, name = re.fullmatch(r"(\w+:(?://[^/]*)?)(.*)", path, re.DOTALL).groups()
    file_system, prefix = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", root) + "/")
    return file_system, prefix.rstrip("/") + name


def read_fragments(
    spark: SparkSession, paths: Paths, separator: bytes, **options
) -> DataFrame:
    """Split files on ``separator`` into rows of ``uri``, ``block`` and binary ``data``.

    ``block`` is the start offset of the input split, and rows are in order within each split.
    Partitions are coalesced because Spark would start a task for every few dozen files, however
    small.
    """
    options |= {"encoding": "ISO-8859-1", "lineSep": separator.decode("latin-1")}
    fragments = scan_files(
        spark, paths, "text", schema="text string", **options
    ).select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("text").cast("binary").alias("data"),
    )
    return fragments.coalesce(task_count(spark))


def read_numbered_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read text files as ``path``, zero-based ``line_no`` and ``line``, including blank lines.

    A large file is read by many tasks. Each numbers the lines of its own split, offset by the line
    counts of the preceding splits, so the lines themselves are never shuffled. Partitions are
    coalesced because Spark would start a task for every few dozen files, however small.
    """
    text_df = scan_files(spark, paths, "text", schema="line string")
    lines = text_df.select(
        file_path().alias("path"), "_metadata.file_block_start", "line"
    )
    lines_with_ids = with_row_ids(lines.coalesce(task_count(spark)))
    numbered = number_runs(
        lines_with_ids, ["path"], F.col("file_block_start"), "line_no"
    )
    return numbered.select("path", "line_no", "line")
