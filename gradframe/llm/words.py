"""Extract ASCII-lowercased words with Spark expressions, or hash them for use in task kernels."""

from __future__ import annotations

import re
import string
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from gradframe import arrow
from gradframe.llm.ragged import sizes_to_offsets, parent_indices, concat_ranges

# Words are delimited by ASCII whitespace or by any non-alphanumeric ASCII character, respectively.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def extract_lowercase_words(text: Column, word_pattern: str) -> Column:
    """Lowercase the ASCII letters in ``text`` and return the array of ``word_pattern`` matches."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(word_pattern), 0)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each input bit affects all output bits."""
    values = values ^ (values >> 30)
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


class WordBatch:
    """The words in a batch of UTF-8 texts, indexed consecutively across the batch."""

    def __init__(self, texts: pa.Array, word_pattern: str):
        # Pad with trailing spaces so an 8-byte read from the start of any word stays in bounds.
        self._data = b" ".join([b"", *texts.to_pylist(), b" " * 8]).lower()
        matches = re.compile(word_pattern).fullmatch
        word_byte_table = bytes(matches(chr(byte)) is not None for byte in range(256))
        is_word_byte = np.frombuffer(self._data.translate(word_byte_table), bool)
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._text_starts = sizes_to_offsets(arrow.value_lengths(texts) + 1) + 1
        self.bounds = np.searchsorted(self._edges[::2], self._text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._edges) // 2

    @cached_property
    def row(self) -> np.ndarray:
        """Row index of the text containing each word."""
        return parent_indices(self.counts)

    @cached_property
    def position(self) -> np.ndarray:
        """Position of each word within its text."""
        return concat_ranges(0, self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """Number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all the bytes of each word."""
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))

        def hash_chunks(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            return mix64(
                uint64_view[starts] << (8 * np.maximum(8 - sizes, 0)).view(np.uint64)
            )

        starts = self._edges[::2]
        sizes = self._edges[1::2] - self._edges[::2]
        hashes = hash_chunks(starts, sizes) + sizes.view(np.uint64) * GOLDEN_RATIO_64
        long_words = np.flatnonzero(sizes > 8)
        n_extra_chunks = (sizes[long_words] - 1) // 8
        indices = np.repeat(long_words, n_extra_chunks)
        offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunk_hashes = hash_chunks(
            starts[indices] + offsets, sizes[indices] - offsets
        ) + offsets.view(np.uint64)
        np.add.at(hashes, indices, mix64(chunk_hashes))
        return mix64(hashes)

    def shingles(self, width: int) -> np.ndarray:
        """Hash the ``width``-word shingle starting at each word, truncated at the end of its text."""
        hashes = self.hashes.copy()
        for shift in range(1, min(width, len(self))):
            prefix_hashes = hashes[:-shift]
            extended_hashes = prefix_hashes * GOLDEN_RATIO_64 + self.hashes[shift:]
            np.copyto(
                prefix_hashes, extended_hashes, where=self.remaining[:-shift] > shift
            )
        return mix64(hashes)

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices."""
        offsets = np.concatenate([self._edges, [len(self._data)]])
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return words_and_separators.take(2 * indices)

    def byte_range(self, row: int, start: int, end: int) -> tuple[int, int]:
        """Return the byte range of words ``[start, end)`` within the text at ``row``."""
        first_word = self.bounds[row]
        text_start = self._text_starts[row]
        return (
            self._edges[2 * (first_word + start)] - text_start,
            self._edges[2 * (first_word + end) - 1] - text_start,
        )
