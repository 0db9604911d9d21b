"""Vectorized analysis of seed matches, performed before any document text is fetched.

Spans are the columns of a three-row array: document id, start and exclusive end.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

from gradframe.llm.ragged import parent_indices, concat_ranges, run_offsets
from gradframe.llm.seeding import HEAD_WORDS, SEED_WORDS

# Seeds that start at most this far apart leave no uncovered words between their heads.
MAX_SEED_GAP = SEED_WORDS - HEAD_WORDS
# Maximum number of unrelated anchors between the two anchors of a junction.
JUNCTION_SKIPS = 2


def _to_global_offsets(doc_ids: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Encode span bounds as offsets comparable across documents, given all ids in sorted order."""
    return spans[1:] + (doc_ids.searchsorted(spans[0]) << 33)


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans into sorted, disjoint spans."""
    spans = spans[:, np.lexsort(spans[1::-1])]
    starts, ends = _to_global_offsets(np.unique(spans[0]), spans)
    first_idx = np.flatnonzero(
        starts > np.append(starts[:1] - 1, np.maximum.accumulate(ends)[:-1])
    )
    return np.stack([*spans[:2, first_idx], np.maximum.reduceat(spans[2], first_idx)])


def find_overlaps(
    spans: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs where ``spans`` overlap the sorted, disjoint ``targets``."""
    doc_ids = np.union1d(spans[0], targets[0])
    (starts, ends), (target_starts, target_ends) = _to_global_offsets(
        doc_ids, spans
    ), _to_global_offsets(doc_ids, targets)
    first_idx = target_ends.searchsorted(starts, "right")
    counts = np.maximum(target_starts.searchsorted(ends) - first_idx, 0)
    return parent_indices(counts), concat_ranges(first_idx, counts)


@dataclass(frozen=True)
class Anchors:
    """Runs of nearby seeds on the same diagonal, stored as parallel arrays.

    ``last_close`` is the position of the last seed in the surrounding cluster, across all sources.
    """

    doc: np.ndarray
    source: np.ndarray
    here: np.ndarray
    there: np.ndarray
    last_close: np.ndarray
    reach: np.ndarray

    @classmethod
    def of(cls, matches: np.ndarray) -> Anchors:
        """Build anchors from matches sorted by document and position, preserving that order."""
        doc, pos, source, source_pos = (
            matches[name] for name in ("doc", "here", "source", "there")
        )
        cluster_offsets = run_offsets(
            doc, np.cumsum(np.diff(pos, prepend=0) > MAX_SEED_GAP)
        )
        cluster_last_pos = np.repeat(
            pos[cluster_offsets[1:] - 1], np.diff(cluster_offsets)
        )
        columns = np.stack([doc, source, pos, source_pos, cluster_last_pos])
        doc, source, pos, source_pos, _ = columns = columns[
            :, np.lexsort((pos - source_pos, source, doc))
        ]
        runs = run_offsets(
            doc,
            source,
            pos - source_pos,
            np.cumsum(np.diff(pos, prepend=0) > MAX_SEED_GAP),
        )
        anchors = cls(*columns[:, runs[:-1]], pos[runs[1:] - 1] - pos[runs[:-1]])
        return anchors.take(np.lexsort((anchors.here, anchors.doc)))

    def take(self, indexer: np.ndarray) -> Anchors:
        """Select anchors by index array or boolean mask."""
        return Anchors(*(getattr(self, field.name)[indexer] for field in fields(self)))

    def spans(self, before: int = 0) -> np.ndarray:
        """Return each anchor's span of seed start positions, extended left by ``before`` words."""
        return np.stack([self.doc, self.here - before, self.here + self.reach + 1])

    def outer_ties(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last index of each group of tied anchors.

        Ties occur in tandem repeats, where all anchors point to the same source position.
        """
        sort_keys = self.reach, self.there, self.source, self.last_close, self.doc
        order = np.lexsort(sort_keys)
        group_offsets = run_offsets(*(column[order] for column in sort_keys))
        return order[group_offsets[:-1]], order[group_offsets[1:] - 1]

    def unexplained(self, length: int) -> np.ndarray:
        """Return start ranges of possible repeats of ``length`` words that no anchor covers.

        Every seed of a repeated run has a match. So does every seed of its first occurrence, unless
        a seed first appears there, in which case an anchor points to it. The returned ranges
        include both occurrences.
        """
        ends = self.last_close + SEED_WORDS - length + 1
        dense = merge_spans(np.stack([self.doc, self.here, ends])[:, ends > self.here])
        ends = self.here + self.reach + HEAD_WORDS - length + 1
        covers_runs = (ends > self.here) & (self.source < self.doc)
        covered = merge_spans(np.stack([self.doc, self.here, ends])[:, covers_runs])
        # Covered spans lie within dense spans, so pairing the sorted bounds gives the difference.
        bounds = np.hstack(
            [spans[[0, side]] for spans in (dense, covered) for side in (1, 2)]
        )
        doc_ids, bounds = bounds[:, np.lexsort(bounds[::-1])]
        uncovered = np.stack([doc_ids[::2], bounds[::2], bounds[1::2]])[
            :, bounds[1::2] > bounds[::2]
        ]

        padded_spans = self.spans(before=length - SEED_WORDS)
        anchor_idx, span_idx = find_overlaps(padded_spans, uncovered)
        overlaps = np.clip(uncovered[1:, span_idx], *padded_spans[1:, anchor_idx])
        source_bounds = np.maximum(overlaps + (self.there - self.here)[anchor_idx], 0)
        return merge_spans(
            np.hstack([uncovered, np.vstack([self.source[anchor_idx], source_bounds])])
        )

    def junctions(self, max_gap: int) -> tuple[np.ndarray, np.ndarray]:
        """Return index pairs of anchors that follow closely in the document but not the source."""
        count = len(self.doc)
        successor_counts = np.minimum(JUNCTION_SKIPS + 1, count - 1 - np.arange(count))
        left = parent_indices(successor_counts)
        right = concat_ranges(np.arange(count) + 1, successor_counts)

        def is_within_gap(doc_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
            gap = positions[right] - positions[left] - self.reach[left]
            return (doc_ids[left] == doc_ids[right]) & (gap >= 0) & (gap <= max_gap)

        is_junction = is_within_gap(self.doc, self.here) & ~is_within_gap(
            self.source, self.there
        )
        return left[is_junction], right[is_junction]
