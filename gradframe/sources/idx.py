"""Reader for digit datasets in the binary IDX format. Each shard has an image and a label file."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradframe.functions.arrays import ColumnOrName, indices, let
from gradframe.functions.text import characters
from gradframe.operators.joins import lookup
from gradframe.runtime import no_broadcast, pin, task_count
from gradframe.sources.contents import concat_in_order, read_contents
from gradframe.sources.files import Paths, split_bytes

# The header consists of big-endian 32-bit integers: the magic number, the record count and, for
# images, the height and width. One unsigned byte per pixel or label follows.
IMAGES_MAGIC = 2051
LABELS_MAGIC = 2049
IMAGE_SIDE = 28
HEADER_BYTES = {"images": 16, "labels": 8}
RECORD_BYTES = {"images": IMAGE_SIDE * IMAGE_SIDE, "labels": 1}

RECORD_KEY = ("shard_id", "record_no")
RECORDS_PER_PIECE = 4096
FILE_NAME_PATTERN = r"^(.*)-(images|labels)[^/]*$"
# Files are split across tasks on pixel value 255, falling back to 0 where 255 is too rare.
SEPARATORS = b"\xff\x00"


class IdxFiles(NamedTuple):
    """The ``headers`` of all files, and the record batches (``pieces``) of the valid ones.

    Both have ``file_name``, ``shard_id``, ``kind`` and the declared ``count``. A header has a
    ``reason`` if its file is invalid. A batch holds the ``records`` starting at index ``first``.
    """

    headers: DataFrame
    pieces: DataFrame


def _by_kind(values: dict[str, int]) -> Column:
    return F.when(F.col("kind") == "images", values["images"]).otherwise(
        values["labels"]
    )


def _header_integer(index: int) -> Column:
    hex_digits = F.hex(F.substring("header", 4 * index + 1, 4))
    return F.conv(hex_digits, 16, 10).try_cast("bigint")


def _validate_headers(files: DataFrame) -> DataFrame:
    """Replace ``header`` and ``length`` (-1 for a corrupt archive) with ``count`` and ``reason``."""
    is_images = F.col("kind") == "images"
    length = F.col("length")
    expected_magic = F.when(is_images, IMAGES_MAGIC).otherwise(LABELS_MAGIC)
    expected_length = _by_kind(HEADER_BYTES) + _header_integer(1) * _by_kind(
        RECORD_BYTES
    )
    reason = (
        F.when(~F.col("kind").isin("images", "labels"), "unknown_kind")
        .when(length < 0, "damaged_archive")
        .when(F.zeroifnull(length) == 0, "empty")
        .when(length < _by_kind(HEADER_BYTES), "truncated")
        .when(_header_integer(0) != expected_magic, "bad_magic")
        .when(
            is_images
            & ((_header_integer(2) != IMAGE_SIDE) | (_header_integer(3) != IMAGE_SIDE)),
            "bad_shape",
        )
        .when(length < expected_length, "truncated")
        .when(length > expected_length, "trailing_bytes")
    )
    validated = files.withColumns({"count": _header_integer(1), "reason": reason})
    return validated.drop("header", "length")


def parse_idx_rows(files: DataFrame) -> IdxFiles:
    """Parse IDX files from rows of ``file_name``, ``shard_id``, ``kind`` and ``content``."""
    header = F.substring("content", 1, HEADER_BYTES["images"])
    validated = _validate_headers(
        files.withColumns({"header": header, "length": F.octet_length("content")})
    )
    records = F.substr("content", _by_kind(HEADER_BYTES) + 1).alias("records")
    batches = validated.filter(F.isnull("reason")).select(
        "file_name",
        "shard_id",
        "kind",
        "count",
        F.lit(0).cast("bigint").alias("first"),
        records,
    )
    return IdxFiles(validated.drop("content"), batches)


def _slice_byte_range(start: Column, end: Column) -> Column:
    """Return the part of a chunk's ``data`` within the file's byte range ``[start, end)``."""
    offset = F.greatest(start - F.col("at"), F.lit(0))
    return F.substring(
        "data", (offset + 1).cast("int"), (end - F.col("at") - offset).cast("int")
    )


def _align_to_records(chunks: DataFrame, kind: str) -> DataFrame:
    """Regroup the chunks of valid files into batches aligned to record boundaries."""
    spark = chunks.sparkSession
    header_bytes = HEADER_BYTES[kind]
    record_bytes = RECORD_BYTES[kind]
    batch_size = min(RECORDS_PER_PIECE, max(1, split_bytes(spark) // record_bytes))
    first, last = (
        F.expr(
            f"greatest({offset} - {header_bytes}, 0) div {batch_size * record_bytes} * {batch_size}"
        )
        for offset in ("at", "at + octet_length(data) - 1")
    )
    start = header_bytes + F.col("first") * record_bytes
    return (
        chunks.filter(F.col("kind") == kind)
        .withColumn("first", F.explode(F.sequence(first, last, F.lit(batch_size))))
        .withColumn(
            "records", _slice_byte_range(start, start + batch_size * record_bytes)
        )
        .repartition(task_count(spark), "file_name", "first")
        .groupBy("file_name", "shard_id", "kind", "count", "first")
        .agg(concat_in_order("records", "at"))
    )


def read_idx_files(
    spark: SparkSession,
    paths: Paths,
    shard_id: Callable[[Column], Column] = lambda stem: stem,
    layout: str = FILE_NAME_PATTERN,
) -> IdxFiles:
    """Read uncompressed or gzipped files named ``<shard>-images*`` and ``<shard>-labels*``.

    The two capture groups of the regex ``layout`` extract the shard and kind from a path.
    ``shard_id`` optionally maps the first group to a shard ID. A large uncompressed file is read by
    many tasks, while an archive of any size is read in chunks by a single task.
    """
    chunks, corrupt_files = read_contents(spark, paths, SEPARATORS)
    chunks = chunks.withColumnRenamed("path", "file_name")
    max_header_bytes = HEADER_BYTES["images"]
    files = (
        chunks.withColumn(
            "header",
            F.when(
                chunks.at < max_header_bytes,
                _slice_byte_range(F.lit(0), F.lit(max_header_bytes)),
            ),
        )
        .groupBy("file_name")
        .agg(
            concat_in_order("header", "at"),
            F.sum(F.octet_length("data")).alias("length"),
        )
        .union(corrupt_files.selectExpr("path", "NULL", "-1"))
    )
    stem, kind = (F.regexp_extract("file_name", layout, group) for group in (1, 2))
    headers = pin(
        _validate_headers(files.withColumns({"shard_id": shard_id(stem), "kind": kind}))
    )
    valid_chunks = lookup(
        chunks, headers.filter(F.isnull("reason")), ["file_name"], ["at"], "inner"
    )
    return IdxFiles(
        headers,
        _align_to_records(valid_chunks, "images").union(
            _align_to_records(valid_chunks, "labels")
        ),
    )


def _extract_records(files: IdxFiles, kind: str, output_col: str) -> DataFrame:
    record_bytes = RECORD_BYTES[kind]

    def split_records(records: Column) -> Column:
        record_indices = indices((F.octet_length(records) / record_bytes).cast("int"))
        return F.transform(
            record_indices,
            lambda i: F.substring(records, i * record_bytes + 1, record_bytes),
        )

    records = files.pieces.filter(F.col("kind") == kind).select(
        "shard_id",
        "count",
        "first",
        F.posexplode(let("records", split_records)).alias("no", output_col),
    )
    record_no = (F.col("first") + F.col("no")).alias("record_no")
    return records.select("shard_id", record_no, "count", output_col)


def _extract_images(files: IdxFiles) -> DataFrame:
    images = _extract_records(files, "images", "pixels")
    return images.repartition(task_count(images.sparkSession), *RECORD_KEY, "count")


def image_records(files: IdxFiles) -> DataFrame:
    """Return one row per image in the valid files, with binary ``pixels``, evenly partitioned."""
    return _extract_images(files).drop("count")


def labelled_records(files: IdxFiles) -> DataFrame:
    """Return :func:`image_records` with a ``label`` column.

    The label is null unless the shard has a valid label file with the same record count.
    """
    labels = _extract_records(files, "labels", "label")
    labels = labels.withColumn("label", F.conv(F.hex("label"), 16, 10).cast("bigint"))
    joined = _extract_images(files).join(
        no_broadcast(labels), [*RECORD_KEY, "count"], "left"
    )
    return joined.select(*RECORD_KEY, "label", "pixels")


def unsigned_bytes(data: ColumnOrName) -> Column:
    """Convert a binary column to an array of integers from 0 to 255."""
    return F.transform(
        characters(F.decode(data, "ISO-8859-1")), lambda char: F.ascii(char)
    )


def get_invalid_files(files: IdxFiles) -> DataFrame:
    """Return files that are invalid, unpaired or mismatched in record count, with a ``reason``."""
    shards = (
        files.headers.filter(F.isnull("reason"))
        .groupBy("shard_id")
        .agg(
            F.when(F.min("kind") == F.max("kind"), "unpaired")
            .when(F.min("count") != F.max("count"), "count_mismatch")
            .alias("pairing")
        )
    )
    return (
        files.headers.join(shards, "shard_id", "left")
        .select(
            "file_name",
            "shard_id",
            "kind",
            F.coalesce("reason", "pairing").alias("reason"),
        )
        .filter(F.isnotnull("reason"))
    )
