"""Exact round-trip tests for token files, using synthetic text and simulated corruption."""

from __future__ import annotations

import io
import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from gradframe.llm import queries, tokenizing
from gradframe.llm.seekable import ShardReader, ShardWriter
from gradframe.llm.token_files import (
    audit_token_files,
    read_token_files,
    read_token_index,
    write_token_files,
)
from gradframe.llm.tokenizing import TextEncoder
from tests.llm.support import random_words, table, with_columns
from tests.support.frames import (
    assert_columns,
    assert_rows,
    read_stored_rows,
    collect_tuples,
)

EOS_TOKEN_ID = 2
EDGE_CASE_STRINGS = [
    *" \t\n\r\x0b\x1c\x85   　.,!?'aZ7é中́🙂\x00",
    "'s",
    "<|endoftext|>",
]


def tokenizer_file(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(Path(tokenizer_file()).read_text())


def encode(encoder, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()).cast(pa.binary()))
    return [np.frombuffer(ids, encoder.id_type).tolist() for ids in encoded]


def expected_token_rows(rows, reference_encode):
    ids = [reference_encode(text) + [EOS_TOKEN_ID] for _, text in rows]
    return list(
        zip((doc_id for doc_id, _ in rows), accumulate(map(len, ids), initial=0), ids)
    )


@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join) | st.text(),
        min_size=1,
    )
)
@settings(max_examples=400, deadline=None)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizing, "REMEMBERED_PIECES", 50)
        assert encoder.word_by_word and encode(encoder, texts) == list(
            map(plain, texts)
        )


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = tokenizer_file("word_bpe_49k.json")
    text = "Two  Words, twice: two words."
    encoder = TextEncoder(Path(path).read_text())
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert not encoder.word_by_word and encode(encoder, [text, ""]) == [expected, []]


def test_special_tokens_can_be_encoded_as_literal_text(encoder):
    literal_encoder = TextEncoder(
        Path(tokenizer_file()).read_text(), literal_specials=True
    )
    assert encode(encoder, ["<|endoftext|>"]) == [[50256]]
    assert 50256 not in encode(literal_encoder, ["<|endoftext|>"])[0]


def test_shard_corruption_is_detected_or_harmless():
    documents = [(None, [9]), (-4, [70_000, 1] * 40), (5, [3, 2])]
    writer = ShardWriter(7, 4, 1)
    for doc_id, ids in documents:
        writer.add(doc_id, np.array(ids, "<u4").tobytes())

    def read_shard(content):
        shard = ShardReader(io.BytesIO(content))
        return [
            (doc_id, shard.token_ids(i).tolist())
            for i, doc_id in enumerate(shard.doc_ids)
        ]

    content, n_rejected = writer.content(), 0
    assert read_shard(content) == documents
    for i in range(len(content)):
        with pytest.raises(ValueError):
            read_shard(content[:i])
        try:
            assert (
                read_shard(content[:i] + bytes([content[i] ^ 1]) + content[i + 1 :])
                == documents
            )
        except ValueError:
            n_rejected += 1
    assert n_rejected > 0.8 * len(content)


def test_sample_round_trip(spark, sample_dir, plain):
    rows = sorted(
        (row["doc_id"], row["text"])
        for row in read_stored_rows(sample_dir, "documents")
    )
    result = queries.stored_token_ids(spark, sample_dir)
    assert_columns(
        result, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for doc_id, start, ids in expected_token_rows(rows, plain)
    ]
    assert_rows(result, expected)


def test_shards_are_valid_zstd_and_only_requested_frames_are_decompressed(
    spark, tmp_path, plain
):
    rows = [(n, " ".join(random_words(20, n))) for n in range(200)]
    path = f"{tmp_path}/ids [1]"
    write_token_files(
        table(spark, rows), path, tokenizer_file(), EOS_TOKEN_ID, shard_tokens=1000
    )
    expected = expected_token_rows(rows, plain)
    index = sorted(read_token_index(spark, path).collect())
    files = [
        Path(path, "shards", name) for name in dict.fromkeys(row.file for row in index)
    ]
    compressed = b"".join(file.read_bytes() for file in files)
    raw = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert len(files) > 16
    assert np.frombuffer(raw, "<u2").tolist() == [
        n for _, _, ids in expected for n in ids
    ]

    for checksum in Path(path, "shards").glob(".*.crc"):
        checksum.unlink()
    content = files[0].read_bytes()
    files[0].write_bytes(content[:20] + bytes([content[20] ^ 1]) + content[21:])
    files[1].unlink()

    def read_docs(*doc_ids):
        return read_token_files(
            spark, path, table(spark, [(doc_id, "") for doc_id in doc_ids])
        )

    assert_rows(read_docs(1, 150, 150, 999, None), [expected[1], expected[150]])
    assert_rows(read_docs(999), [])
    with pytest.raises(PySparkException, match="frame 0 is damaged"):
        read_docs(0).collect()
    with pytest.raises(PySparkException, match=files[1].name):
        read_token_files(spark, path)


def test_edge_case_rows_round_trip_on_spark_only_filesystem(spark, mounted, plain):
    long_text = " ".join(random_words(30_000, 0)) + "x" * 5000
    path = f"{mounted}/ids"
    rows = [
        (None, "no id"),
        (-(2**63), None),
        (1, "twice"),
        (1, "twice"),
        (2, ""),
        (2**62, long_text),
    ]
    for input_rows in ([(9, "an earlier corpus")], rows[::-1]):
        docs = with_columns(table(spark, input_rows), "content", "start", "file")
        write_token_files(docs, path, tokenizer_file(), EOS_TOKEN_ID)
    assert_rows(read_token_files(spark, path), expected_token_rows(rows, plain))


def test_duplicate_id_order_is_independent_of_partitioning(spark, tmp_path):
    rows = [(n % 2, f"text {n}" * n) for n in range(20)]
    results = []
    for partitions in (1, 5):
        docs = table(spark, rows, partitions=partitions)
        path = f"{tmp_path}/{partitions}"
        write_token_files(docs, path, tokenizer_file(), EOS_TOKEN_ID)
        results.append(sorted(collect_tuples(read_token_files(spark, path))))
    assert results[0] == results[1] and len(results[0]) == 20


def test_empty_table(spark, tmp_path):
    write_token_files(
        table(spark, []), f"{tmp_path}/ids", tokenizer_file(), EOS_TOKEN_ID
    )
    assert_rows(read_token_files(spark, f"{tmp_path}/ids"), [])
    assert_rows(audit_token_files(spark, f"{tmp_path}/ids"), [])


def test_audit_reports_exactly_the_unreadable_documents(spark, tmp_path):
    rows = [(n or None, " ".join(random_words(20, n))) for n in range(40)]
    path = f"{tmp_path}/ids"
    write_token_files(table(spark, rows), path, tokenizer_file(), EOS_TOKEN_ID)
    index = sorted(read_token_index(spark, path).collect(), key=lambda row: row.start)
    files = [
        Path(path, "shards", name) for name in dict.fromkeys(row.file for row in index)
    ]
    corrupt, truncated, bad_crc, missing = files[:4]
    for file in (corrupt, truncated):
        file.with_name(f".{file.name}.crc").unlink()
    for file in (corrupt, bad_crc):
        content = file.read_bytes()
        file.write_bytes(content[:20] + bytes([content[20] ^ 1]) + content[21:])
    truncated.write_bytes(truncated.read_bytes()[:-1])
    missing.unlink()

    errors = {file.name: "unreadable_file" for file in (bad_crc, missing)} | {
        truncated.name: "damaged_tail"
    }
    error_rows = [
        (r.doc_id, r.file, r.frame, errors[r.file]) for r in index if r.file in errors
    ]
    assert len(error_rows) < len(rows) / 2
    assert_rows(
        audit_token_files(spark, path),
        [(None, corrupt.name, 0, "damaged_frame"), *error_rows],
    )
