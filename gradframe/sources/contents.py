"""Read the exact bytes of files in chunks, using the session's Hadoop file systems.

Spark's text reader distributes a file across tasks and splits it on a separator, regardless of the
other bytes. Restoring the separators yields chunks of the original content. The reader discards the
byte order mark (BOM) and any trailing separator; both are inferred from the file size.

A fragment that is too long for one row is skipped, causing a size mismatch for its file. Such files
are retried with the next separator. The last separator is used without a fragment length limit.
"""

from __future__ import annotations

import codecs
import gzip
import io
import zlib
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradframe import arrow
from gradframe.operators.joins import join_one_to_one, lookup
from gradframe.operators.numbering import with_exclusive_cumsum
from gradframe.runtime import no_broadcast, pin, row_bytes, repartition_by_key
from gradframe.sources.files import (
    Paths,
    file_path,
    list_scanned_files,
    literal_path,
    read_fragments,
    split_bytes,
)

CHUNK_SCHEMA = "path string, at bigint, after binary, data binary"
CHUNK_KEY = ("path", "block", "no")
FRAGMENTS_PER_CHUNK = 4096
DECOMPRESSED_CHUNK_BYTES = 1 << 20
FRAGMENT_BYTES = 8 << 20
FRAGMENT_LIMIT_SETTING = "mapreduce.input.linerecordreader.line.maxlength"
GZIP_MAGIC = b"\x1f\x8b"
# Only broadcast the chunk offsets if that avoids shuffling at least this many times their size.
BROADCAST_SIZE_RATIO = 10

# File size minus the bytes read (each fragment plus a separator) when no fragment was skipped,
# for files without and with a BOM.
UNMARKED, MARKED = (-1, 0), (2, 3)


class FileContents(NamedTuple):
    """The ``chunks`` of every readable file and, in ``damaged``, each corrupt archive's ``path``.

    A chunk has a ``path``, its ``data``, its byte offset ``at`` and the preceding byte ``after``.
    It ends at a separator or at the end of the file. An empty file has one empty chunk.
    """

    chunks: DataFrame
    damaged: DataFrame


def concat_in_order(column: str, *order_by: str) -> Column:
    """Concatenate the string or binary values of a bounded group, sorted by ``order_by``."""
    return F.expr(
        f"listagg({column}) WITHIN GROUP (ORDER BY {', '.join(order_by)})"
    ).alias(column)


def _raw_read_options(spark: SparkSession) -> dict[str, str]:
    """Return reader options that disable automatic decompression of ``.gz`` files."""
    codec = spark._jvm.org.apache.hadoop.io.compress.PassthroughCodec
    return {"io.compression.codecs": codec.CLASSNAME, codec.OPT_EXTENSION: ".gz"}


def _read_chunks(
    spark: SparkSession, paths: Paths, separator: bytes, limit: int | None
) -> DataFrame:
    """Read chunks of separator-terminated fragments, plus a leading empty chunk for each file."""
    options = _raw_read_options(spark) | (
        {FRAGMENT_LIMIT_SETTING: limit} if limit else {}
    )
    fragments = read_fragments(spark, paths, separator, **options)
    if limit:
        # At the end of a split, the reader truncates an oversized fragment instead of skipping it.
        fragments = fragments.filter(
            F.octet_length("data") < limit - len(codecs.BOM_UTF8)
        )
    fragments = fragments.withColumns(
        {
            "slot": F.monotonically_increasing_id(),
            "data": F.concat("data", F.lit(separator)),
        }
    )
    chunks = fragments.groupBy(
        "uri", "block", F.expr(f"slot div {FRAGMENTS_PER_CHUNK} AS no")
    )
    chunks = chunks.agg(file_path("uri").alias("path"), concat_in_order("data", "slot"))
    sentinels = list_scanned_files(fragments).selectExpr(
        "*", "-1L AS block", "0L AS no", "x'' AS data"
    )
    return pin(chunks.drop("uri").unionByName(sentinels, allowMissingColumns=True))


def _compute_chunk_offsets(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's offset and its file's ``size``, ``missing`` bytes and ``is_archive``."""
    has_gzip_magic = F.when(
        F.col("block") >= 0, F.substring("data", 1, 2) == GZIP_MAGIC
    ).alias("magic")
    sizes = pin(
        chunks.select(
            *CHUNK_KEY, "size", F.octet_length("data").alias("bytes"), has_gzip_magic
        )
    )
    file_stats = sizes.groupBy("path").agg(
        F.max("size").alias("size"),
        (F.max("size") - F.sum("bytes")).alias("missing"),
        F.min_by("magic", F.struct(F.col("block") < 0, "block", "no")).alias("magic"),
    )
    offsets = with_exclusive_cumsum(
        sizes, F.col("bytes"), "at", ["path"], "block", "no"
    )
    is_archive = F.coalesce(
        F.col("magic") & F.col("missing").isin(*UNMARKED), F.lit(False)
    )
    return pin(
        offsets.select(*CHUNK_KEY, "at")
        .join(no_broadcast(file_stats), "path")
        .filter((F.col("block") >= 0) | F.isnull("magic"))
        .select(*CHUNK_KEY, "at", "size", "missing", is_archive.alias("is_archive"))
    )


def _join_offsets(chunks: DataFrame, offsets: DataFrame) -> DataFrame:
    """Join chunks to their offsets, preferring a broadcast to avoid shuffling large chunks.

    Small chunks are barely larger than their offset rows, so they are shuffled instead.
    """
    content_bytes = F.sum(F.when(F.col("at") == 0, F.col("size")))
    if offsets.agg(
        content_bytes >= BROADCAST_SIZE_RATIO * F.sum(row_bytes(offsets))
    ).first()[0]:
        return lookup(chunks, offsets, CHUNK_KEY, ["no"], "inner")
    return join_one_to_one(chunks, offsets, CHUNK_KEY)


def _restore_chunk_bytes(
    chunks: DataFrame, offsets: DataFrame, separator: bytes
) -> DataFrame:
    """Return the chunks in ``offsets``, restoring the BOM and trimming an extra final separator."""
    has_bom = F.col("missing").isin(*MARKED)
    is_first = F.col("at") == 0
    data = F.col("data")
    offset = F.when(has_bom & ~is_first, F.col("at") + len(codecs.BOM_UTF8)).otherwise(
        F.col("at")
    )
    data = F.when(has_bom & is_first, F.concat(F.lit(codecs.BOM_UTF8), data)).otherwise(
        data
    )
    extra_bytes = (offset + F.octet_length(data) == F.col("size") + 1).cast("int")
    return _join_offsets(chunks.drop("size"), offsets).select(
        "path",
        offset.alias("at"),
        F.when(~is_first, F.lit(separator)).alias("after"),
        F.substring(data, F.lit(1), F.octet_length(data) - extra_bytes).alias("data"),
        "is_archive",
    )


class _ChunkStream(io.RawIOBase):
    """A read-only file-like object over an iterable of byte strings."""

    def __init__(self, parts: Iterable[bytes]):
        self._parts = filter(None, parts)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._parts, b""))
        size = min(len(buffer), len(remaining))
        buffer[:size], self._rest = remaining[:size], remaining[size:]
        return size


def _unpack(path: str, parts: Iterable[bytes], separators: bytes) -> Iterator[tuple]:
    """Yield a gzip archive's decompressed chunks; if corrupt, end with its path and null fields."""
    offset, previous_byte, buffer = 0, None, b""
    try:
        with gzip.GzipFile(fileobj=io.BufferedReader(_ChunkStream(parts))) as gzip_file:
            while data := gzip_file.read(DECOMPRESSED_CHUNK_BYTES):
                buffer += data
                if end := 1 + max(map(buffer.rfind, separators)):
                    yield path, offset, previous_byte, buffer[:end]
                    offset, previous_byte, buffer = (
                        offset + end,
                        buffer[end - 1 : end],
                        buffer[end:],
                    )
        if buffer or not offset:
            yield path, offset, previous_byte, buffer
    except (gzip.BadGzipFile, EOFError, zlib.error):
        yield path, None, None, None


def _decompress_batches(
    batches: Iterable[pa.RecordBatch], separators: bytes, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    for path, file_chunks in groupby(chunks, lambda chunk: chunk["path"]):
        for row in _unpack(path, (chunk["data"] for chunk in file_chunks), separators):
            yield arrow.record_batch([[value] for value in row], schema)


def read_contents(spark: SparkSession, paths: Paths, separators: bytes) -> FileContents:
    """Read files in chunks, splitting each on the first of ``separators`` that occurs often enough.

    Uncompressed files are read in parallel. Each gzip archive, regardless of its file extension,
    is decompressed by a single task.
    """
    limit = max(min(FRAGMENT_BYTES, split_bytes(spark)), 16)
    chunk_dfs = []
    has_archives = False
    for attempt, byte in enumerate(separators, 1):
        separator = bytes([byte])
        is_last = attempt == len(separators)
        chunks = _read_chunks(spark, paths, separator, None if is_last else limit)
        offsets = _compute_chunk_offsets(chunks)
        is_complete = F.col("missing").isin(*UNMARKED, *MARKED) | is_last
        chunk_dfs.append(
            _restore_chunk_bytes(chunks, offsets.filter(is_complete), separator)
        )
        # Safe to collect: each file exceeds the limit, and Spark's listing already holds its path.
        retry_paths = F.collect_set(F.when(~is_complete, F.col("path")))
        retry_paths, n_archive_chunks = offsets.agg(
            retry_paths, F.count_if("is_archive")
        ).first()
        paths = list(map(literal_path, retry_paths))
        has_archives = has_archives or bool(n_archive_chunks)
        if not paths:
            break
    raw_chunks = reduce(lambda acc, df: acc.union(df), chunk_dfs)
    uncompressed = raw_chunks.filter("NOT is_archive").drop("is_archive")
    if not has_archives:
        return FileContents(uncompressed, uncompressed.select("path").limit(0))
    compressed = repartition_by_key(
        raw_chunks.filter("is_archive"), ["path"]
    ).sortWithinPartitions("path", "at")
    decompress = partial(
        _decompress_batches,
        separators=separators,
        schema=arrow.arrow_schema(CHUNK_SCHEMA),
    )
    decompressed = pin(compressed.mapInArrow(decompress, CHUNK_SCHEMA))
    corrupt_files = pin(
        decompressed.filter("at IS NULL").select(
            "path", F.lit(True).alias("is_damaged")
        )
    )
    valid_chunks = lookup(decompressed, corrupt_files, ["path"], ["at"]).filter(
        "is_damaged IS NULL"
    )
    valid_chunks = repartition_by_key(
        valid_chunks.select(uncompressed.columns), ["path", "at"]
    )
    return FileContents(uncompressed.union(valid_chunks), corrupt_files.select("path"))
