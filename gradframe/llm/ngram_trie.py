"""An n-gram model shard, stored as a memory-mapped trie with Elias-Fano encoded levels.

Below the first level, a node's children are a range of the next level, given by monotone pointers.
A child is stored as its word ID plus the last value of the preceding ranges, which makes the
whole level monotone too. Probabilities and back-off weights are quantised to one byte each.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gradframe.llm.ragged import sizes_to_offsets

# Code c decodes to 10 ** -(c / 68) ** 2, so precision is highest near 1. The last code means 0.
CODE_SCALE = 68
CERTAIN, IMPOSSIBLE = 0, 255
PROBABILITIES = np.append(10.0 ** -((np.arange(IMPOSSIBLE) / CODE_SCALE) ** 2), 0.0)
MAX_LOW_BITS = 56


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Quantise each positive probability to the nearest one-byte code."""
    codes = np.rint(CODE_SCALE * np.sqrt(-np.log10(probabilities)))
    return np.minimum(codes, IMPOSSIBLE - 1).astype(np.uint8)


class EliasFano:
    """A non-decreasing sequence of non-negative integers, read in place from its encoded bytes.

    The low bits of each value are bit-packed, and the high bits are stored as unary-coded gaps.
    The constructor builds a select index over the ones and zeros of the unary part.
    """

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        """Encode ``values`` as a header, unary high bits, low bits and padding for 8-byte reads."""
        values = values.astype("<i8")
        width = min(
            max((int(values[-1]) // len(values)).bit_length() - 1, 0), MAX_LOW_BITS
        )
        unary = np.zeros(len(values) + (values[-1] >> width) + 2, bool)
        unary[(values >> width) + np.arange(len(values))] = True
        bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), 1, width, "little")
        high = np.packbits(unary)
        low = np.packbits(bits, bitorder="little")
        return b"".join([np.array([width, len(high)], "<i8"), high, low, bytes(8)])

    def __init__(self, encoded: bytes | pa.Buffer):
        self._width, high_size = np.frombuffer(encoded, "<i8", 2).tolist()
        unary = np.unpackbits(np.frombuffer(encoded, np.uint8, high_size, 16)).view(
            bool
        )
        self._ones = np.flatnonzero(unary)
        zeros = np.flatnonzero(~unary)
        self._first_with_high = np.append(0, zeros - np.arange(len(zeros)))
        self._eights = np.ndarray(
            len(encoded) - high_size - 23, "<i8", encoded, 16 + high_size, (1,)
        )

    def __len__(self) -> int:
        return len(self._ones)

    def _low(self, index: np.ndarray) -> np.ndarray:
        bit_offset = index * self._width
        return (self._eights[bit_offset >> 3] >> (bit_offset & 7)) & (
            (1 << self._width) - 1
        )

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        return ((self._ones[index] - index) << self._width) | self._low(index)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        high = np.minimum(targets >> self._width, len(self._first_with_high) - 2)
        low = targets & ((1 << self._width) - 1)
        index = self._first_with_high[high]
        limit = self._first_with_high[high + 1]
        is_match = np.zeros(len(targets), bool)
        active_idx = np.flatnonzero(index < limit)
        while len(active_idx):
            middle = (index[active_idx] + limit[active_idx]) >> 1
            difference = self._low(middle) - low[active_idx]
            is_below = difference < 0
            is_match[active_idx[difference == 0]] = True
            index[active_idx[is_below]], limit[active_idx[~is_below]] = (
                middle[is_below] + 1,
                middle[~is_below],
            )
            active_idx = active_idx[index[active_idx] < limit[active_idx]]
        return index, is_match


@dataclass(frozen=True)
class Level:
    """Trie nodes at one depth, sorted by parent and word ID. ``backoffs`` is indexed by parent."""

    parents: np.ndarray
    words: np.ndarray
    probabilities: np.ndarray
    backoffs: np.ndarray

    def parts(self) -> list[bytes]:
        """Encode the level's pointers, words, probabilities and back-off weights."""
        pointers = sizes_to_offsets(np.bincount(self.parents))
        bases = sizes_to_offsets(self.words[pointers[1:] - 1] + 1)
        return [
            EliasFano.encode(pointers),
            EliasFano.encode(np.append(0, bases[self.parents] + self.words + 1)),
            quantise(self.probabilities).tobytes(),
            quantise(self.backoffs).tobytes(),
        ]


def encode_trie(
    roots: np.ndarray,
    counts: np.ndarray,
    vocabulary: np.ndarray,
    levels: Sequence[Level],
) -> bytes:
    """Serialise the root words, their counts, the tail vocabulary and the levels to Arrow IPC."""
    parts = [
        EliasFano.encode(values)
        for values in (roots, sizes_to_offsets(counts), vocabulary)
    ]
    parts += [part for level in levels for part in level.parts()]
    batch = pa.record_batch({"part": parts})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


class Trie:
    """A shard read in place from the serialised buffer ``image``, or empty if none is given."""

    def __init__(self, image: pa.Buffer | None = None):
        parts = [] if image is None else pa.ipc.open_file(image).get_batch(0)["part"]
        self._parts = [part.as_buffer() for part in parts]

    @classmethod
    def mapped(cls, path: str) -> Trie:
        """Memory-map a shard file, so that only the pages accessed are read."""
        with pa.memory_map(path) as file:
            return cls(file.read_buffer())

    def _levels(self) -> Iterator[tuple[EliasFano, EliasFano, np.ndarray, np.ndarray]]:
        for offset in range(3, len(self._parts), 4):
            codes = (
                np.frombuffer(part, np.uint8)
                for part in self._parts[offset + 2 : offset + 4]
            )
            yield EliasFano(self._parts[offset]), EliasFano(
                self._parts[offset + 1]
            ), *codes

    def walk(
        self, heads: np.ndarray, repeats: np.ndarray, tails: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up n-grams in the trie. ``repeats`` gives the number of ``tails`` rows per head.

        Returns the head counts, and two codes per n-gram and step: the back-off weight of the
        parent node and the probability of the child node.
        """
        codes = np.full((*tails.shape, 2), [CERTAIN, IMPOSSIBLE], np.uint8)
        if not self._parts:
            return np.zeros_like(heads), codes
        roots, cumulative_counts, vocabulary = map(EliasFano, self._parts[:3])
        node, found = roots.successor(heads)
        counts = cumulative_counts[node + found] - cumulative_counts[node]
        active_idx = np.flatnonzero(np.repeat(found, repeats))
        node = np.repeat(node, repeats)[active_idx]
        for step, (pointers, words, probabilities, backoffs) in enumerate(
            self._levels()
        ):
            codes[active_idx, step, 0] = backoffs[node]
            word_ids, in_vocabulary = vocabulary.successor(
                tails[active_idx, step].astype(np.int64)
            )
            active_idx = active_idx[in_vocabulary]
            node = node[in_vocabulary]
            word_ids = word_ids[in_vocabulary]
            child, found = words.successor(words[pointers[node]] + word_ids + 1)
            found &= child <= pointers[node + 1]
            active_idx = active_idx[found]
            node = child[found] - 1
            codes[active_idx, step, 1] = probabilities[node]
        return counts, codes
