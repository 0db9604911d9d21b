"""Shard routing for an n-gram model, and serialisation of the n-grams sent to each shard.

N-grams are partitioned by their first word, so a shard sees all the continuations of its
contexts. To limit skew, a context too frequent for one shard is further partitioned by the next
word, and its totals are stored in a separate small table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gradframe import arrow
from gradframe.llm.ragged import (
    sizes_to_offsets,
    parent_indices,
    pack_lists,
    run_offsets,
    unpack,
)
from gradframe.llm.words import GOLDEN_RATIO_64, SPACED_WORD, WordBatch, mix64

# Start- and end-of-text tokens. An n-gram that runs past the end is padded with zeros.
START, END = 1, 2
MESSAGE_SCHEMA = "shard int, heads binary, repeats binary, tails binary"


def extend(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the keys of the contexts extended by one word. A single word's key is its hash."""
    return mix64(keys.view(np.uint64) * GOLDEN_RATIO_64 + words).view(np.int64)


@dataclass(frozen=True)
class FrequentContexts:
    """Sorted keys, counts and continuation counts of the contexts that are split across shards."""

    keys: np.ndarray
    counts: np.ndarray | None = None
    continuations: np.ndarray | None = None

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``keys`` found in the table, and their table indices."""
        table_idx = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        matched_idx = (
            np.flatnonzero(self.keys[table_idx] == keys)
            if len(self.keys)
            else table_idx[:0]
        )
        return matched_idx, table_idx[matched_idx]


class NgramBatch:
    """The n-grams starting at each word and boundary token in a batch of texts.

    The head (first word) is a 63-bit hash. The tail words only need to be distinguished within
    that context, so their hashes are truncated to 32 bits.
    """

    def __init__(self, texts: pa.Array, order: int):
        words = WordBatch(texts, SPACED_WORD)
        self.bounds = sizes_to_offsets(words.counts + 2)
        self.heads = np.full(self.bounds[-1], END)
        self.heads[self.bounds[:-1]] = START
        self.heads[np.arange(len(words)) + 2 * words.row + 1] = words.hashes >> 1
        self.tails = np.empty((len(self.heads), order - 1), np.uint32)
        next_words = self.heads.astype(np.uint32)
        for step in range(order - 1):
            next_words = np.roll(next_words, -1)
            next_words[self.bounds[1:] - 1] = 0
            self.tails[:, step] = next_words

    def route(
        self, frequent_contexts: FrequentContexts
    ) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Return each n-gram's partition key and the frequent-context matches at each step."""
        keys = self.heads.copy()
        frequent_idx = np.arange(len(self.heads))
        matches_by_step = []
        for words in self.tails.T:
            matched_idx, table_idx = frequent_contexts.find(keys[frequent_idx])
            frequent_idx = frequent_idx[matched_idx]
            matches_by_step.append((frequent_idx, table_idx))
            keys[frequent_idx] = extend(keys[frequent_idx], words[frequent_idx])
        return keys, matches_by_step


class OutgoingNgrams:
    """A batch's deduplicated n-grams, grouped by head and packed into one message per shard."""

    def __init__(self, ngrams: NgramBatch, partition_keys: np.ndarray, num_shards: int):
        shard_ids = partition_keys.view(np.uint64) % num_shards
        ngram_hashes = ngrams.heads
        for words in ngrams.tails.T:
            ngram_hashes = extend(ngram_hashes, words)
        # A single sort on a composite key groups rows by shard, then by head, then by n-gram.
        secondary_keys = (ngrams.heads << 44).view(np.uint64) | (
            ngram_hashes.view(np.uint64) >> 20
        )
        shard_bits = num_shards.bit_length()
        self._order = np.argsort(
            (shard_ids << (64 - shard_bits)) | (secondary_keys >> shard_bits)
        )
        run_bounds = run_offsets(ngram_hashes[self._order])
        distinct_idx = self._order[run_bounds[:-1]]
        self.counts = np.diff(run_bounds)
        self._shard = shard_ids[distinct_idx]
        self._heads = ngrams.heads[distinct_idx]
        self._tails = ngrams.tails.take(distinct_idx, axis=0)
        self.head_bounds = run_offsets(self._shard, self._heads)
        self.shard_bounds = run_offsets(self._shard)

    def messages(self) -> list[arrow.Values]:
        """Return the ``MESSAGE_SCHEMA`` columns, ordered by shard."""
        shard_head_bounds = np.searchsorted(self.head_bounds, self.shard_bounds)
        return [
            self._shard[self.shard_bounds[:-1]],
            pack_lists(self._heads[self.head_bounds[:-1]], shard_head_bounds),
            pack_lists(np.diff(self.head_bounds).astype(np.uint32), shard_head_bounds),
            pack_lists(self._tails, self.shard_bounds),
        ]

    def places(self) -> np.ndarray:
        """Return the index of each input n-gram among the deduplicated n-grams."""
        inverse_idx = np.empty_like(self._order)
        inverse_idx[self._order] = parent_indices(self.counts)
        return inverse_idx


class IncomingNgrams:
    """The n-grams unpacked from all messages sent to one shard, with each message's offsets."""

    def __init__(self, messages: pa.Table, order: int):
        self.heads, self.head_bounds = unpack(messages["heads"], np.int64)
        self.repeats, _ = unpack(messages["repeats"], np.uint32)
        tails, bounds = unpack(messages["tails"], np.uint32)
        self.tails = tails.reshape(-1, order - 1)
        self.bounds = bounds // (order - 1)
