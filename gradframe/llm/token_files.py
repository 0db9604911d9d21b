"""Store a corpus as compressed token id shards with random access to individual documents.

Documents are range-partitioned and sorted by id. Each task tokenizes its partition and packs it
into size-bounded shard files. Spark writes, commits and reads these like any other output, so they
work on any configured file system and tolerate task failures. The index is built from the shard
footers alone.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradframe import arrow
from gradframe.llm.ragged import sizes_to_offsets, pack_lists, run_offsets
from gradframe.llm.seekable import FOOTER_MAGIC, ShardReader, ShardWriter
from gradframe.llm.sharing import broadcast_by_value
from gradframe.llm.stages import checkpoint, text_bytes
from gradframe.llm.tokenizing import TextEncoder
from gradframe.operators.joins import lookup
from gradframe.operators.numbering import with_exclusive_cumsum
from gradframe.runtime import fits_broadcast, no_broadcast, task_count
from gradframe.sources.files import literal_path
from gradframe.sources.folders import replacing

SHARD_TOKENS = 1 << 24
TEXT_SLICE_BYTES = 2 << 20
INDEX_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, file string, frame int, offset bigint"
# Spark's text writer passes bytes through and appends a line separator to each row. With one row
# per file, the separator supplies the shard format's trailing magic number.
FILE_END = struct.pack("<I", FOOTER_MAGIC)
SHARD_WRITE_OPTIONS = {
    "lineSep": FILE_END.decode("latin-1"),
    "encoding": "ISO-8859-1",
    "maxRecordsPerFile": 1,
}


def _pack_shards(
    batches: Iterable[pa.RecordBatch],
    shared: Broadcast,
    end_id: int,
    shard_tokens: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and yield one row per shard, numbered by partition id and write order."""
    arrow.enable_memory_reuse()
    encoder = shared.value
    shard_numbers = count(TaskContext.get().partitionId() << 32)
    end_bytes, shard = np.array(end_id, encoder.id_type).tobytes(), None

    def serialize_shard() -> pa.RecordBatch:
        return pa.record_batch({"content": [shard.content().removesuffix(FILE_END)]})

    for batch in arrow.coalesce_batches(batches, TEXT_SLICE_BYTES):
        for rows in arrow.split_batch(batch, TEXT_SLICE_BYTES):
            for doc_id, token_ids in zip(
                rows["doc_id"].to_pylist(), encoder.encode(rows["text"])
            ):
                shard = shard or ShardWriter(next(shard_numbers), len(end_bytes), level)
                shard.add(doc_id, token_ids + end_bytes)
                if shard.n_tokens >= shard_tokens:
                    yield serialize_shard()
                    shard = None
    if shard:
        yield serialize_shard()


def _read_shard_files(
    spark: SparkSession, path: str, file_names: Iterable[str] = ("",), **options
) -> DataFrame:
    paths = [literal_path(f"{path}/shards/{name}") for name in file_names]
    files_df = spark.read.format("binaryFile").load(paths, **options)
    return files_df.filter("length > 0").select(
        F.col("_metadata.file_name").alias("file"), "content"
    )


def _open_shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[ShardReader, dict]]:
    for row in (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        yield ShardReader(io.BytesIO(row["content"])), row


def _build_index(spark: SparkSession, path: str) -> DataFrame:
    ddl = (
        "file string, number bigint, total bigint, "
        "doc_id array<bigint>, n_tokens array<bigint>, offset array<bigint>"
    )
    schema = arrow.arrow_schema(ddl)

    def read_footers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, row in _open_shards(batches):
            shard_metadata = row["file"], shard.number, shard.n_tokens.sum()
            values = *shard_metadata, shard.doc_ids, shard.n_tokens, shard.offsets
            yield arrow.record_batch([[value] for value in values], schema)

    footers_df = checkpoint(
        _read_shard_files(spark, path).mapInArrow(read_footers, ddl)
    )
    footers_df = footers_df.withColumn("task", F.shiftright("number", 32))
    offsets_df = with_exclusive_cumsum(
        footers_df, F.col("total"), "before", [], "task", "number"
    )
    documents = F.arrays_zip("doc_id", "n_tokens", "offset")
    documents = F.posexplode(documents).alias("frame", "document")
    index_df = offsets_df.select("file", "before", documents).select("*", "document.*")
    index_df = index_df.withColumn("start", F.col("before") + F.col("offset"))
    return index_df.select(arrow.arrow_schema(INDEX_SCHEMA).names)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's global token offset (``start``), ``n_tokens`` and shard location."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{literal_path(path)}/index")


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
    level: int = 1,
    literal_specials: bool = False,
) -> None:
    """Write the token ids of each ``text``, followed by ``end_id``, in ascending ``doc_id`` order.

    Creates a ``shards`` directory (see :mod:`gradframe.llm.seekable` for the format) and an
    ``index`` table under ``path``. Existing output is replaced only once both are complete. A shard
    is closed when it reaches ``shard_tokens`` ids. ``tokenizer_file`` is only needed on the driver.

    A null or empty text produces only the end id, and a text is never split across frames. Null
    ids sort first. Rows with the same id are ordered by text hash, and duplicates are preserved.
    Other columns are ignored. Empty input produces an empty index.
    """
    spark = docs_df.sparkSession
    encoder = TextEncoder(
        Path(tokenizer_file).read_text(encoding="utf-8"), literal_specials
    )
    if not 0 <= end_id <= np.iinfo(encoder.id_type).max:
        raise ValueError(
            f"the end id {end_id} doesn't fit the width of this tokenizer's ids"
        )
    sort_keys = "doc_id", F.xxhash64("text")
    texts_df = docs_df.select(F.col("doc_id").cast("bigint"), text_bytes())
    texts_df = texts_df.repartitionByRange(
        task_count(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    options = {"end_id": end_id, "shard_tokens": shard_tokens, "level": level}
    pack = partial(_pack_shards, shared=broadcast_by_value(spark, encoder), **options)
    shards_df = texts_df.mapInArrow(pack, "content binary").select(
        F.col("content").cast("string")
    )
    with replacing(spark, path) as staging_path:
        shards_df.write.options(**SHARD_WRITE_OPTIONS).text(
            f"{staging_path}/shards", compression="none"
        )
        _build_index(spark, staging_path).write.parquet(f"{staging_path}/index")


def _unpack_documents(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema, packed: bool
) -> Iterator[pa.RecordBatch]:
    for shard, row in _open_shards(batches):
        requested = np.array(row["frames"] or range(len(shard.doc_ids)))
        chunk_ids = np.cumsum(shard.n_tokens[requested]) // arrow.MAX_SLICE_VALUES
        for start, end in pairwise(run_offsets(chunk_ids)):
            frames, sizes = (
                requested[start:end].tolist(),
                shard.n_tokens[requested[start:end]],
            )
            ids = np.concatenate(
                [shard.token_ids(frame) for frame in frames], dtype="<u4"
            )
            ids = (
                pack_lists(ids, sizes_to_offsets(sizes))
                if packed
                else arrow.to_list_array(ids, sizes)
            )
            doc_ids = [shard.doc_ids[frame] for frame in frames]
            yield arrow.record_batch(
                [doc_ids, row["before"] + shard.offsets[frames], ids], schema
            )


def read_token_files(
    spark: SparkSession,
    path: str,
    doc_ids_df: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read ``doc_id``, ``start`` and ``token_ids``, optionally filtered to ``doc_ids_df``.

    Only shards containing requested documents are opened, and only the requested frames are
    decompressed. The job fails on a frame checksum mismatch or if an indexed file is missing. Token
    ids are returned as an array or, if ``packed``, as little-endian uint32s in one binary value.
    """
    ddl = (
        f"doc_id bigint, start bigint, token_ids {'binary' if packed else 'array<int>'}"
    )
    index_df = read_token_index(spark, path)
    shard_start = F.min(F.col("start") - F.col("offset"))
    if doc_ids_df is None:
        index_df = index_df.filter("frame = 0")
        frames = F.lit(None).cast("array<int>")
    else:
        index_df = index_df.join(doc_ids_df.select("doc_id"), "doc_id", "semi")
        frames = F.sort_array(F.collect_list("frame"))
    requests_df = checkpoint(
        index_df.groupBy("file").agg(
            shard_start.alias("before"), frames.alias("frames")
        )
    )
    # Safe to collect: Spark's file listing also holds these names on the driver.
    file_names = requests_df.select("file").toArrow()["file"].to_pylist()
    if not file_names:
        return arrow.dataframe_from_rows(spark, [], ddl)
    requests_df = (
        F.broadcast(requests_df)
        if fits_broadcast(requests_df)
        else no_broadcast(requests_df)
    )
    unpack = partial(_unpack_documents, schema=arrow.arrow_schema(ddl), packed=packed)
    return (
        _read_shard_files(spark, path, file_names)
        .join(requests_df, "file")
        .mapInArrow(unpack, ddl)
    )


def _find_corrupt_frames(content: bytes) -> list[int] | None:
    """Return the indices of frames that fail their checksums, or None if the footer is corrupt."""
    try:
        shard = ShardReader(io.BytesIO(content))
    except ValueError:
        return None
    corrupt_frames = []
    for frame in range(len(shard.doc_ids)):
        try:
            shard.token_ids(frame)
        except ValueError:
            corrupt_frames.append(frame)
    return corrupt_frames


def _inspect_files(rows: pa.RecordBatch) -> list[pa.Array]:
    return [
        pa.array(
            map(_find_corrupt_frames, rows["content"].to_pylist()), pa.list_(pa.int32())
        )
    ]


def audit_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, ``file``, ``frame`` and ``fault`` for every unreadable document.

    Decompresses every frame and verifies its checksum, without failing the job on corruption. A
    ``damaged_frame`` affects one document. A ``damaged_tail`` (corrupt footer) or an
    ``unreadable_file`` (missing, empty or failing file system checksums) affects every document in
    the file. Valid files and empty corpora produce no rows.
    """
    contents_df = _read_shard_files(spark, path, ignoreCorruptFiles=True)
    files_df = checkpoint(
        arrow.add_columns(
            contents_df, _inspect_files, "damaged array<int>", ["content"]
        )
    )
    footers_df = files_df.select("file", F.isnotnull("damaged").alias("has_tail"))
    corrupt_df = files_df.select(
        "file", F.explode("damaged").alias("frame"), F.lit(True).alias("failed")
    )
    frame_key = ["file", "frame"]
    index_df = read_token_index(spark, path).select("doc_id", *frame_key)
    status_df = lookup(
        lookup(index_df, footers_df, ["file"], frame_key),
        corrupt_df,
        frame_key,
        frame_key,
    )
    fault = (
        F.when(F.isnull("has_tail"), "unreadable_file")
        .when(~F.col("has_tail"), "damaged_tail")
        .when(F.col("failed"), "damaged_frame")
    )
    return status_df.select("doc_id", *frame_key, fault.alias("fault")).filter(
        "fault IS NOT NULL"
    )
