"""Round-trip digests for verifying that conversation formatting is lossless."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradframe import arrow
from gradframe.llm.chat import format_conversations, extract_loss_text, parse_turns

DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)


def _format_and_parse(turns: DataFrame) -> DataFrame:
    formatted = F.col("formatted")
    parsed = format_conversations(turns).withColumns(
        {
            "turns": parse_turns(formatted),
            "loss": extract_loss_text(formatted, F.col("loss_spans")),
        }
    )
    turns_with_role = F.filter("turns", lambda turn: turn["role"].isNotNull())
    lines = F.transform(
        turns_with_role,
        lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit("")),
    )
    return parsed.select(
        F.col("conv_id").cast("bigint"),
        F.size("turns").cast("bigint").alias("n_turns"),
        F.array_join(lines, "").alias("lines"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        "loss",
        F.length(formatted).cast("bigint").alias("formatted_chars"),
        F.filter("turns", lambda turn: turn["role"].isNull())["text"].alias("resumed"),
        F.try_element_at("turns", F.lit(-1))["role"].alias("last_role"),
        "segment",
        "split",
    )


def _hash_segments(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash each conversation's segments incrementally, since SHA-256 cannot be parallelized."""
    segments = (row for batch in batches for row in batch.to_pylist())
    for conv_id, conv_segments in groupby(segments, lambda row: row["conv_id"]):
        turns_hash, loss_hash, role = hashlib.sha256(), hashlib.sha256(), None
        totals = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], 0)
        for segment in conv_segments:
            turns_hash.update(
                "".join(f"{role}\n{text}\n" for text in segment["resumed"]).encode()
            )
            turns_hash.update(segment["lines"].encode())
            role = role if segment["last_role"] is None else segment["last_role"]
            loss_hash.update(segment["loss"].encode())
            totals = {name: total + segment[name] for name, total in totals.items()}
        digests = {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, **totals, **digests}], schema
        )


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and hash their turns and loss text, returning ``DIGEST_SCHEMA`` rows."""
    segments = _format_and_parse(turns)
    schema = arrow.arrow_schema(DIGEST_SCHEMA)
    unsplit_df = segments.filter("NOT split")
    split_df = segments.filter("split")
    unsplit_df = unsplit_df.drop("resumed", "last_role", "segment", "split")
    unsplit_df = unsplit_df.withColumns(
        {name: F.sha2(name, 256) for name in ("lines", "loss")}
    )
    if split_df.isEmpty():
        return unsplit_df.toDF(*schema.names)
    split_df = split_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return split_df.mapInArrow(partial(_hash_segments, schema), DIGEST_SCHEMA).union(
        unsplit_df
    )
