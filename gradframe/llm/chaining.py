"""Task-local chaining and alignment of the seeds shared by a pair of documents."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# A matching word scores 1. Extension stops more than MAX_DROP below the best score (X-drop).
EDIT_COST = 4
MAX_DROP = 12


class Anchor(NamedTuple):
    """Seeds on one diagonal: the first seed's position in each text and the offset to the last."""

    here: int
    there: int
    reach: int


class AlignedSegment(NamedTuple):
    """A local alignment: a half-open word range in each text and the edit count between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    def moved(self, offset: int, source_offset: int) -> AlignedSegment:
        """Return this segment shifted by the given word offset in each text."""
        source_span = self.source_start + source_offset, self.source_end + source_offset
        return AlignedSegment(
            self.start + offset, self.end + offset, *source_span, self.edits
        )


class MaxFenwickTree:
    """A Fenwick tree for prefix maximum queries."""

    def __init__(self, size: int, min_entry: tuple):
        self._tree = [min_entry] * (size + 1)

    def put(self, index: int, entry: tuple) -> None:
        """Update the maximum at the zero-based ``index`` with ``entry``."""
        index += 1
        while index < len(self._tree):
            self._tree[index] = max(self._tree[index], entry)
            index += index & -index

    def before(self, index: int) -> tuple:
        """Return the maximum entry at any position less than ``index``."""
        best = self._tree[0]
        while index:
            best = max(best, self._tree[index])
            index -= index & -index
        return best


def score_chains(
    anchors: Sequence[Anchor], seed_words: int, gap_cost: float
) -> list[tuple[float, int]]:
    """Return the score and predecessor of the best chain ending at each anchor.

    Anchors must be sorted by ``here``. A chain advances in both texts. Its score is its anchors'
    word count minus ``gap_cost`` for each word between them in either text. That cost decomposes
    into one term per anchor, so the best predecessor is a prefix maximum over source positions.
    """
    source_ends = sorted({anchor.there + anchor.reach for anchor in anchors})
    pending = sorted(
        range(len(anchors)), key=lambda i: -(anchors[i].here + anchors[i].reach)
    )
    tree = MaxFenwickTree(len(source_ends), (0.0, -1))
    scores = []
    for anchor in anchors:
        while (candidate := anchors[pending[-1]]).here + candidate.reach < anchor.here:
            idx = pending.pop()
            adjusted_score = scores[idx][0] + gap_cost * (
                candidate.here + candidate.there + 2 * candidate.reach
            )
            tree.put(
                bisect_left(source_ends, candidate.there + candidate.reach),
                (adjusted_score, idx),
            )
        adjusted_score, predecessor = tree.before(
            bisect_left(source_ends, anchor.there)
        )
        gain = adjusted_score - gap_cost * (anchor.here + anchor.there)
        scores.append(
            (anchor.reach + seed_words + max(gain, 0), predecessor if gain > 0 else -1)
        )
    return scores


def build_chains(
    anchors: Sequence[Anchor], seed_words: int, gap_cost: float, max_gap: int
) -> Iterator[list[Anchor]]:
    """Partition anchors into chains, highest score first, splitting at gaps over ``max_gap``."""
    scores = score_chains(anchors, seed_words, gap_cost)
    visited = {-1}
    for idx in sorted(range(len(anchors)), key=lambda i: -scores[i][0]):
        chain = []
        while idx not in visited:
            pos, source_pos, extent = anchors[idx]
            if (
                chain
                and max(chain[-1].here - pos, chain[-1].there - source_pos) - extent
                > max_gap
            ):
                break
            visited.add(idx)
            chain.append(anchors[idx])
            idx = scores[idx][1]
        if chain:
            yield chain[::-1]


def _extend_alignment(
    text: Sequence[int], source: Sequence[int], text_range: range, source_range: range
) -> tuple[int, int, int]:
    """Return the words consumed from each text and the edit count of the best extension.

    Each iteration allows one more edit along the given ranges and keeps the furthest point on
    every diagonal that has not been pruned by the X-drop threshold.
    """
    size = len(text_range)
    source_size = len(source_range)
    best = (0, 0, 0)
    best_score = 0.0
    edits = 0
    frontier = {0: 0}
    while frontier:
        next_frontier = {}
        for diagonal, i in frontier.items():
            j = i - diagonal
            while (
                i < size
                and j < source_size
                and text[text_range[i]] == source[source_range[j]]
            ):
                i, j = i + 1, j + 1
            score = (i + j) / 2 - EDIT_COST * edits
            if i > size or j > source_size or score < best_score - MAX_DROP:
                continue
            if score > best_score:
                best, best_score = (i, j, edits), score
            for neighbour, start in (
                (diagonal - 1, i),
                (diagonal, i + 1),
                (diagonal + 1, i + 1),
            ):
                if start > next_frontier.get(neighbour, -1):
                    next_frontier[neighbour] = start
        frontier, edits = next_frontier, edits + 1
    return best


def align(
    text: Sequence[int], source: Sequence[int], chain: Sequence[Anchor]
) -> list[AlignedSegment]:
    """Extend the chain's anchors, in order, into local alignments that overlap in neither text."""
    segments, end, source_end = [], 0, 0
    for anchor_pos, anchor_source_pos, extent in chain:
        shift = anchor_source_pos - anchor_pos
        pos = anchor_pos
        stop = min(anchor_pos + extent + 1, len(text), len(source) - shift)
        while (pos := max(pos, end, source_end - shift)) < stop:
            source_pos = pos + shift
            if text[pos] == source[source_pos]:
                left_len, source_left_len, left_edits = _extend_alignment(
                    text,
                    source,
                    range(end, pos)[::-1],
                    range(source_end, source_pos)[::-1],
                )
                right_len, source_right_len, right_edits = _extend_alignment(
                    text, source, range(pos, len(text)), range(source_pos, len(source))
                )
                end = pos + right_len
                source_end = source_pos + source_right_len
                edits = left_edits + right_edits
                segments.append(
                    AlignedSegment(
                        pos - left_len,
                        end,
                        source_pos - source_left_len,
                        source_end,
                        edits,
                    )
                )
            pos += 1
    return segments
