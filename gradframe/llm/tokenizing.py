"""Encode texts with a trained tokenizer, caching the token ids of each word.

A byte-level tokenizer splits text into words before applying merges, so a text's ids are the
concatenation of its words' ids. Texts are split at boundaries the tokenizer is guaranteed to use,
and only pieces missing from the worker's cache are tokenized. Other tokenizers encode whole texts.
"""

from __future__ import annotations

import json
import string
from collections.abc import Sequence
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer

from gradframe import arrow
from gradframe.llm.ragged import sizes_to_offsets, pack_lists

# On overflow, a worker's cache keeps its oldest half, which tends to hold the most frequent pieces.
REMEMBERED_PIECES = 1_000_000
MAX_CACHED_PIECE_BYTES = 64
PIECES_PER_CALL = 256

# No UTF-8 whitespace character starts with one of these bytes.
WORD_STARTS = bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
TRAILING_PUNCTUATION = b".,;:!?"


def _byte_mask(data: bytes, byte_values: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(byte in byte_values for byte in range(256))), bool
    )


def find_safe_splits(data: bytes) -> np.ndarray:
    """Return a mask of split points: spaces before a word and punctuation after a letter."""
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = _byte_mask(data, b" ")[:-1] & _byte_mask(data, WORD_STARTS)[1:]
    is_split[1:-1] |= (
        _byte_mask(data, string.ascii_letters.encode())[:-1]
        & _byte_mask(data, TRAILING_PUNCTUATION)[1:]
    )
    return is_split


def _encodes_word_by_word(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    spans_split = (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or find_safe_splits(token["content"].encode() + b"a").any()
        for token in config["added_tokens"]
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not (
            config["normalizer"] or config["model"].get("dropout") or any(spans_split)
        )
    )


class TextEncoder:
    """Tokenizer loaded from ``tokenizer_json``, with padding and truncation disabled.

    With ``literal_specials``, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str, literal_specials: bool = False):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._literal_specials = literal_specials
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.word_by_word = _encodes_word_by_word(json.loads(tokenizer_json))
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1
        self.id_type = np.dtype("<u2" if self.n_ids <= 1 << 16 else "<u4")
        self._known: dict[bytes, bytes] = {}

    def _encode(self, text: str | Sequence[str], **options) -> Encoding:
        """Encode a single input. Batch encoding would create a thread and a cache per core."""
        return self._tokenizer.encode(text, add_special_tokens=False, **options)

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        chunks = list(
            batched(
                (piece.decode(errors="replace") for piece in pieces), PIECES_PER_CALL
            )
        )
        encodings = [self._encode(chunk, is_pretokenized=True) for chunk in chunks]
        ids = np.fromiter(
            chain.from_iterable(enc.ids for enc in encodings), self.id_type
        )
        sizes = [
            np.bincount(enc.word_ids, minlength=len(chunk))
            for enc, chunk in zip(encodings, chunks)
        ]
        return pack_lists(ids, sizes_to_offsets(np.concatenate(sizes))).to_pylist()

    def _recall(self, pieces: list[bytes]) -> list[bytes]:
        encoded_pieces = list(map(self._known.get, pieces))
        cache_misses = [i for i, ids in enumerate(encoded_pieces) if ids is None]
        for indices in batched(cache_misses, 32 * PIECES_PER_CALL):
            for i, ids in zip(
                indices, self._encode_pieces([pieces[i] for i in indices])
            ):
                encoded_pieces[i] = ids
                if len(pieces[i]) <= MAX_CACHED_PIECE_BYTES:
                    self._known[pieces[i]] = ids
        if len(self._known) > REMEMBERED_PIECES:
            for _ in range(len(self._known) - REMEMBERED_PIECES // 2):
                self._known.popitem()
        return encoded_pieces

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each UTF-8 text as the raw bytes of an ``id_type`` array."""
        self._tokenizer.encode_special_tokens = self._literal_specials
        if not self.word_by_word:
            encodings = (
                self._encode(text.decode(errors="replace"))
                for text in texts.to_pylist()
            )
            return [np.array(enc.ids, self.id_type).tobytes() for enc in encodings]
        data = b"".join(texts.to_pylist())
        text_offsets = sizes_to_offsets(arrow.value_lengths(texts))
        is_split = find_safe_splits(data)
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)
        pieces = pack_lists(np.frombuffer(data, np.uint8), splits).dictionary_encode()
        ids = pa.array(self._recall(pieces.dictionary.to_pylist()), pa.binary())
        ids_by_text = arrow.to_list_array(
            ids.take(pieces.indices), np.diff(np.searchsorted(splits, text_offsets))
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()
