"""Per-batch kernels for detecting repeated passages."""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gradframe import arrow
from gradframe.llm.anchoring import Anchors, find_overlaps, merge_spans
from gradframe.llm.chaining import MAX_DROP, Anchor, AlignedSegment, align, build_chains
from gradframe.llm.ragged import (
    sizes_to_offsets,
    parent_indices,
    pack_lists,
    concat_ranges,
    run_offsets,
    build_struct_lists,
    unpack,
)
from gradframe.llm.seeding import HEAD_WORDS, MATCH_DTYPE, SEED_WORDS, TIEBREAK_WORDS
from gradframe.llm.words import (
    GOLDEN_RATIO_64,
    MIX_MULTIPLIERS,
    SPACED_WORD,
    WordBatch,
    mix64,
)

# There are three row types: a chain, with three integers per anchor; a ``junction`` at position
# ``at``; or the starts and ends of a document's ``open`` seeds and of its ``unexplained`` runs.
CANDIDATE_SCHEMA = (
    "doc_id bigint, source_id bigint, anchors array<int>, start int, source_start int, end int, "
    "source_end int, junction bigint, at int, open array<int>, unexplained array<int>"
)
EXCERPT_SCHEMA = "chain bigint, doc_id bigint, text_hash bigint, start int, anchors array<int>, words binary"
ALIGNMENT_SCHEMA = (
    "doc_id bigint, text_hash bigint, source_id bigint, source_hash bigint, "
    "pieces array<struct<start int, end int, source_start int, source_end int, edits int>>"
)
RUN_SCHEMA = "doc_id bigint, text_hash bigint, at int, seed bigint"
SKETCH_SCHEMA = "doc_id bigint, sketch binary"
# The sketch of a chain's source excerpt, and the word range to compare in the later document.
PROBE_SCHEMA = "doc_id bigint, chain bigint, start int, end int, sketch binary"

PREFILTER_BITS = 21
# More words per batch would give the prefilter too many false positives.
PREFILTER_WORDS = 1 << PREFILTER_BITS - 4

SpanList = list[tuple[int, int]]
# The 32-bit word hashes of a batch of excerpts, and the offsets that delimit each excerpt.
HashedWords = tuple[np.ndarray, np.ndarray]


def _rolling_hashes(words: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the ``window_size`` words at each position by combining possibly overlapping halves."""
    hashes = mix64(words.astype(np.uint64))
    current_size = 1
    while current_size < window_size:
        shift = min(current_size, window_size - current_size)
        hashes[:-shift] = mix64(hashes[:-shift] * GOLDEN_RATIO_64 + hashes[shift:])
        current_size += shift
    return hashes.view(np.int64)


def _group_spans_by_document(spans: np.ndarray) -> dict[int, SpanList]:
    spans_by_doc = defaultdict(list)
    for doc_id, start, end in spans.T.tolist():
        spans_by_doc[doc_id].append((start, end))
    return spans_by_doc


def sketch_texts(rows: pa.RecordBatch) -> list[arrow.Values]:
    """Return ``SKETCH_SCHEMA`` columns, keeping one byte of each word's hash."""
    words = WordBatch(rows["text"], SPACED_WORD)
    return [rows["doc_id"], pack_lists(words.hashes.astype(np.uint8), words.bounds)]


def cut_probes(rows: pa.RecordBatch) -> list[arrow.Values]:
    """Extract each sketch's ``wanted`` word ranges as ``PROBE_SCHEMA`` columns."""
    sketches = rows["sketch"].to_pylist()
    row_idx = parent_indices(arrow.value_lengths(rows["wanted"]))
    starts, ends, *target_columns = rows["wanted"].flatten().flatten()
    slices = np.column_stack(
        [row_idx, arrow.flatten_values(starts), arrow.flatten_values(ends)]
    ).tolist()
    return [*target_columns, [sketches[idx][start:end] for idx, start, end in slices]]


def cut_excerpts(rows: pa.RecordBatch) -> list[arrow.Values]:
    """Extract each text's ``wanted`` word ranges as ``EXCERPT_SCHEMA`` columns."""
    words = WordBatch(rows["text"], SPACED_WORD)
    row_idx = parent_indices(arrow.value_lengths(rows["wanted"]))
    chain_ids, starts, ends, anchors = rows["wanted"].flatten().flatten()
    sizes = np.maximum(
        np.minimum(arrow.flatten_values(ends), words.counts[row_idx])
        - arrow.flatten_values(starts),
        0,
    )
    hashes = words.hashes.astype(np.uint32)[
        concat_ranges(words.bounds[row_idx] + arrow.flatten_values(starts), sizes)
    ]
    key_columns = rows["doc_id"].take(row_idx), rows["text_hash"].take(row_idx)
    return [
        chain_ids,
        *key_columns,
        starts,
        anchors,
        pack_lists(hashes, sizes_to_offsets(sizes)),
    ]


def _iter_excerpt_pairs(
    excerpts: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield (target, source) row indices per chain; there are several only if texts share an ID."""
    is_target = excerpts["anchors"].is_valid().to_pylist()
    text_hashes = excerpts["text_hash"].to_pylist()
    for start, end in pairwise(bounds.tolist()):
        sources, targets = sides = {}, {}
        for row_idx in range(start, end):
            sides[is_target[row_idx]][text_hashes[row_idx]] = row_idx
        yield from product(targets.values(), sources.values())


def _unpack_sketches(sketches: Sequence[bytes]) -> HashedWords:
    words = np.frombuffer(b"".join(sketches), np.uint8) * GOLDEN_RATIO_64.astype(
        np.uint32
    )
    return words, sizes_to_offsets([len(sketch) for sketch in sketches])


def _approximate_head_hashes(excerpts: HashedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return a cheap seed head hash per position, salted by pair index, and the excerpt offsets."""
    heads, bounds = excerpts
    for shift, multiplier in zip((1, 2), MIX_MULTIPLIERS):
        heads = heads[:-shift] * multiplier.astype(np.uint32) + heads[shift:]
    salts = mix64(np.arange(len(bounds) - 1, dtype=np.uint64)).astype(np.uint32)
    return heads + np.repeat(salts, np.diff(bounds))[: len(heads)], bounds


def _find_possible_matches(hashes: np.ndarray, known_hashes: np.ndarray) -> np.ndarray:
    """Return the indices of all ``hashes`` in ``known_hashes``, plus a few false positives."""
    bitmap = np.zeros(1 << PREFILTER_BITS, bool)
    bitmap.put(known_hashes >> 32 - PREFILTER_BITS, True)
    return np.flatnonzero(bitmap.take(hashes >> 32 - PREFILTER_BITS))


def _count_spanned_words(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the words per excerpt covered by heads at sorted ``positions``, bridging short gaps."""
    pair_idx = bounds.searchsorted(positions, "right") - 1
    steps = np.diff(positions, append=0)
    is_bridged = (np.diff(pair_idx, append=-1) == 0) & (steps <= SEED_WORDS + MAX_DROP)
    return np.bincount(
        pair_idx, np.where(is_bridged, steps, HEAD_WORDS), len(bounds) - 1
    )


def _shared_words_upper_bound(target: HashedWords, source: HashedWords) -> np.ndarray:
    """Return an upper bound per excerpt pair on the words that shared heads span on both sides."""
    (target_heads, target_bounds), (source_heads, source_bounds) = (
        _approximate_head_hashes(target),
        _approximate_head_hashes(source),
    )
    source_idx = _find_possible_matches(source_heads, target_heads)
    target_idx = _find_possible_matches(
        target_heads << 32 - PREFILTER_BITS,
        source_heads[source_idx] << 32 - PREFILTER_BITS,
    )
    source_idx = source_idx[
        _find_possible_matches(source_heads[source_idx], target_heads[target_idx])
    ]
    return np.minimum(
        _count_spanned_words(target_idx, target_bounds),
        _count_spanned_words(source_idx, source_bounds),
    )


class _Excerpts:
    """The target or source side of a batch of excerpt pairs, with a hash of every seed head."""

    def __init__(self, rows: pa.RecordBatch):
        self.names = [rows["doc_id"], rows["text_hash"]]
        self.origins = arrow.flatten_values(rows["start"])
        self._words, self.bounds = unpack(rows["words"], np.uint32)
        self.pair = parent_indices(np.diff(self.bounds))
        self.position = concat_ranges(self.origins, np.diff(self.bounds))
        self.starts = concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - HEAD_WORDS + 1, 0)
        )
        self.heads = pa.array(
            (_rolling_hashes(self._words, HEAD_WORDS) + self.pair)[self.starts]
        )

    def words(self, pair_idx: int) -> list[int]:
        return self._words[self.bounds[pair_idx] : self.bounds[pair_idx + 1]].tolist()

    def mark(
        self, pair_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the words in the given ranges, each relative to its pair's full text."""
        low = self.bounds[pair_idx]
        high = self.bounds[pair_idx + 1]
        shift = self.origins[pair_idx]
        starts, ends = (np.clip(pos - shift + low, low, high) for pos in (starts, ends))
        mask = np.zeros(len(self._words), bool)
        mask[concat_ranges(starts, np.maximum(ends - starts, 0))] = True
        return mask


def _find_additional_anchors(
    target: _Excerpts, source: _Excerpts, anchors: pa.Array
) -> dict[int, list[Anchor]]:
    """Find each pair's shared runs that have no anchor because their seeds matched elsewhere."""
    anchor_pair_idx = parent_indices(arrow.value_lengths(anchors) // 3)
    target_pos, source_pos, reach = arrow.flatten_values(anchors).reshape(-1, 3).T
    match_idx = pc.index_in(target.heads, source.heads).fill_null(-1).to_numpy()
    target_idx = target.starts[match_idx >= 0]
    source_idx = source.starts[match_idx[match_idx >= 0]]
    is_anchored = target.mark(
        anchor_pair_idx, target_pos, target_pos + reach + SEED_WORDS
    )[target_idx]
    is_anchored |= source.mark(
        anchor_pair_idx, source_pos, source_pos + reach + SEED_WORDS
    )[source_idx]
    target_idx = target_idx[~is_anchored]
    source_idx = source_idx[~is_anchored]
    repeat_bounds = run_offsets(target_idx - np.arange(len(target_idx)), source_idx)
    endpoints = np.union1d(repeat_bounds[:-1], repeat_bounds[1:] - 1)
    target_idx = target_idx[endpoints]
    source_idx = source_idx[endpoints]
    run_bounds = run_offsets(
        target_idx - np.arange(len(target_idx)), target_idx - source_idx
    )
    anchors_by_pair = defaultdict(list)
    target_idx = target_idx[run_bounds[:-1]]
    source_idx = source_idx[run_bounds[:-1]]
    fields = (
        target.pair[target_idx],
        target.position[target_idx],
        source.position[source_idx],
        np.diff(run_bounds) - 1,
    )
    for pair_idx, *anchor in np.column_stack(fields).tolist():
        anchors_by_pair[pair_idx].append(Anchor(*anchor))
    return anchors_by_pair


@dataclass(frozen=True)
class PassageMatcher:
    """Thresholds and matching logic for detecting repeated passages.

    A chain is a passage if ``min_words`` of its words align, in segments of at least
    ``piece_words``; an alignment has fewer than one edit per four words. Three quarters of that
    length must be covered by shared seeds or short gaps between them, which can be checked before
    the texts are fetched.
    """

    min_words: int = 50
    piece_words: int = 8
    gap_cost: float = 0.05
    max_gap: int = 96

    def __post_init__(self):
        if self.min_words < SEED_WORDS:
            raise ValueError(f"a passage of fewer than {SEED_WORDS} words has no seed")

    @property
    def seeded_words(self) -> int:
        """The minimum number of words that a passage's seeds must span."""
        return 3 * self.min_words // 4

    def _stretches(
        self, matches: np.ndarray, max_gap: int, min_coverage: int
    ) -> np.ndarray:
        """Merge sorted seed matches into spans and filter them by coverage.

        Spans at most ``max_gap`` apart form a group, which must cover ``min_coverage`` words.
        """
        distinct_idx = run_offsets(matches["doc"], matches["here"])[:-1]
        doc_ids = matches["doc"][distinct_idx]
        positions = matches["here"][distinct_idx]
        steps = np.diff(positions, prepend=0)
        run_bounds = run_offsets(doc_ids, np.cumsum(steps > SEED_WORDS + MAX_DROP))
        # An isolated seed spans an edit, after which a few more words may align without a seed.
        ends = (positions + SEED_WORDS + HEAD_WORDS * (steps != 1))[run_bounds[1:] - 1]
        spans = np.stack([doc_ids[run_bounds[:-1]], positions[run_bounds[:-1]], ends])
        doc_ids, starts, ends = spans = spans[:, ends - spans[1] >= self.piece_words]
        group_bounds = run_offsets(
            doc_ids, np.cumsum(starts - np.roll(ends, 1) > max_gap)
        )
        meets_threshold = (
            np.diff(sizes_to_offsets(ends - starts)[group_bounds]) >= min_coverage
        )
        return spans[:, np.repeat(meets_threshold, np.diff(group_bounds))]

    def _margin(self, spans: SpanList, pos: int) -> int:
        """Return how many words past a chain's end may hold segments that complete a passage."""
        margin = self.min_words + TIEBREAK_WORDS
        covered_words = 0
        first_idx = bisect_right(spans, pos, key=lambda span: span[1])
        for start, end in spans[first_idx : first_idx + self.min_words]:
            if covered_words >= self.min_words or start - pos > self.max_gap:
                break
            margin = margin + self.max_gap
            covered_words = covered_words + end - max(start, pos)
            pos = end
        return margin

    def _chains(self, anchors: Anchors) -> Iterator[tuple[int, int, list[Anchor]]]:
        anchors = anchors.take(np.lexsort((anchors.source, anchors.doc)))
        ids = np.column_stack([anchors.doc, anchors.source]).tolist()
        rows = np.column_stack([anchors.here, anchors.there, anchors.reach]).tolist()
        for start, end in pairwise(run_offsets(anchors.doc, anchors.source).tolist()):
            pair_anchors = [Anchor(*row) for row in rows[start:end]]
            chains = (
                build_chains(
                    pair_anchors, self.piece_words, self.gap_cost, self.max_gap
                )
                if pair_anchors[1:]
                else [pair_anchors]
            )
            yield from ((*ids[start], chain) for chain in chains)

    def _junctions(self, anchors: Anchors) -> list[list[int]]:
        """Return the document ID, position and hash of each junction between short anchors.

        The hash covers the seed on each side of the gap. Seeds are identified by their first
        occurrence, so texts with the same junction get the same hash.
        """
        short_anchors = anchors.take(anchors.reach + SEED_WORDS < self.min_words)
        left, right = short_anchors.junctions(self.max_gap)
        seeds = (
            short_anchors.source[left],
            (short_anchors.there + short_anchors.reach)[left],
        )
        seeds = np.column_stack(
            [*seeds, short_anchors.source[right], short_anchors.there[right]]
        )
        locations = (
            short_anchors.doc[left],
            (short_anchors.here + short_anchors.reach)[left],
        )
        return np.column_stack(
            [*locations, _rolling_hashes(seeds.ravel(), 4)[::4]]
        ).tolist()

    def leads(
        self,
        packed: pa.RecordBatch,
        _: np.ndarray,
        schema: pa.Schema,
        to_firsts: bool = True,
    ) -> list[pa.Array]:
        """Build ``CANDIDATE_SCHEMA`` columns from all seed matches for a batch of documents.

        Junctions and unexplained runs are only emitted if ``to_firsts`` is set, meaning that the
        matches point to each seed's first occurrence.
        """
        matches = unpack(packed["records"], MATCH_DTYPE)[0]
        matches = matches.take(np.lexsort((matches["here"], matches["doc"])))
        seeded_spans = self._stretches(matches, self.max_gap, self.seeded_words)
        anchors = Anchors.of(matches)
        forward_spans = _group_spans_by_document(seeded_spans)
        candidates = []
        reversed_spans = {
            doc_id: [(-end, -start) for start, end in doc_spans[::-1]]
            for doc_id, doc_spans in forward_spans.items()
        }

        def get_margins(doc_id: int, first_pos: int, last_pos: int) -> tuple[int, int]:
            right_margin = self._margin(forward_spans[doc_id], last_pos + SEED_WORDS)
            return self._margin(reversed_spans[doc_id], -first_pos), right_margin

        spans_by_column = {
            "open": self._stretches(matches[matches["open"]], 0, self.min_words)
        }
        if to_firsts:
            spans_by_column["unexplained"] = anchors.unexplained(self.min_words)
        for column_name, spans in spans_by_column.items():
            for doc_id, doc_spans in _group_spans_by_document(spans).items():
                candidates.append(
                    {
                        "doc_id": doc_id,
                        column_name: [pos for span in doc_spans for pos in span],
                    }
                )

        anchors = anchors.take(
            np.unique(find_overlaps(anchors.spans(), seeded_spans)[0])
        )
        anchors = anchors.take(anchors.source < anchors.doc)
        first_idx, last_idx = anchors.outer_ties()
        for doc_id, source_id, chain in self._chains(
            anchors.take(np.union1d(first_idx, last_idx))
        ):
            left_margin, right_margin = get_margins(
                doc_id, chain[0].here, chain[-1].here + chain[-1].reach
            )
            starts = [max(pos - left_margin, 0) for pos in chain[0][:2]]
            ends = [pos + chain[-1].reach + right_margin for pos in chain[-1][:2]]
            flat_anchors = [value for anchor in chain for value in anchor]
            candidates.append(
                dict(
                    zip(schema.names, [doc_id, source_id, flat_anchors, *starts, *ends])
                )
            )
        unambiguous_anchors = anchors.take(np.sort(first_idx[first_idx == last_idx]))
        for doc_id, pos, junction in (
            self._junctions(unambiguous_anchors) if to_firsts else ()
        ):
            left_margin, right_margin = get_margins(doc_id, pos, pos)
            location = {
                "doc_id": doc_id,
                "start": pos - left_margin,
                "at": pos,
                "end": pos + right_margin,
            }
            candidates.append({**location, "junction": junction})
        return pa.RecordBatch.from_pylist(candidates, schema).columns

    def screen(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Prefilter chains by comparing sketches, and yield the ``chain`` IDs worth aligning.

        Each document's sketches must directly precede its ``PROBE_SCHEMA`` rows. Equal words have
        equal sketches, so there are no false negatives.
        """
        current_doc_id, doc_sketches = None, set()
        for rows in (
            rows
            for batch in batches
            for rows in arrow.split_batch(batch, PREFILTER_WORDS)
        ):
            pairs = []
            for doc_id, chain_id, start, end, sketch in zip(*rows.to_pydict().values()):
                if doc_id != current_doc_id:
                    current_doc_id, doc_sketches = doc_id, set()
                if chain_id is None:
                    doc_sketches.add(sketch)
                else:
                    pairs += [
                        (chain_id, doc_sketch[start:end], sketch)
                        for doc_sketch in doc_sketches
                    ]
            if pairs:
                chain_ids, *sides = zip(*pairs)
                meets_threshold = (
                    _shared_words_upper_bound(*map(_unpack_sketches, sides))
                    >= self.seeded_words
                )
                yield pa.record_batch(
                    {"chain": np.array(chain_ids, np.int64)[meets_threshold]}
                )

    def _completed(
        self, original_anchors: list[Anchor], extra_anchors: list[Anchor] | None
    ) -> list[list[Anchor]]:
        """Rebuild the chains with ``extra_anchors``, keeping those with an original anchor."""
        if not extra_anchors:
            return [original_anchors]
        chains = build_chains(
            sorted(original_anchors + extra_anchors),
            self.piece_words,
            self.gap_cost,
            self.max_gap,
        )
        original_set = set(original_anchors)
        return [chain for chain in chains if not original_set.isdisjoint(chain)]

    def _aligned(
        self, target: _Excerpts, source: _Excerpts, anchors: pa.Array
    ) -> np.ndarray:
        """Return a (pair index, ``AlignedSegment`` fields) row per segment of each passage."""
        segment_rows = []
        origins = np.column_stack([target.origins, source.origins]).tolist()
        extra_anchors = _find_additional_anchors(target, source, anchors)
        for pair_idx, (flat_anchors, (target_origin, source_origin)) in enumerate(
            zip(anchors.to_pylist(), origins)
        ):
            original_anchors = [
                Anchor(*fields)
                for fields in zip(
                    flat_anchors[::3], flat_anchors[1::3], flat_anchors[2::3]
                )
            ]
            for chain in self._completed(original_anchors, extra_anchors.get(pair_idx)):
                chain = [
                    Anchor(
                        target_pos - target_origin, source_pos - source_origin, reach
                    )
                    for target_pos, source_pos, reach in chain
                ]
                segments = align(target.words(pair_idx), source.words(pair_idx), chain)
                segments = [
                    segment
                    for segment in segments
                    if segment.end - segment.start >= self.piece_words
                ]
                if (
                    sum(segment.end - segment.start for segment in segments)
                    >= self.min_words
                ):
                    segment_rows += [
                        (pair_idx, *segment.moved(target_origin, source_origin))
                        for segment in segments
                    ]
        return np.array(segment_rows, np.int64).reshape(
            -1, 1 + len(AlignedSegment._fields)
        )

    def align(self, excerpts: pa.RecordBatch, bounds: np.ndarray) -> list[arrow.Values]:
        """Align the excerpts of a batch of chains and return ``ALIGNMENT_SCHEMA`` columns."""
        pairs = np.array(list(_iter_excerpt_pairs(excerpts, bounds)), int).reshape(
            -1, 2
        )
        sides = (
            unpack(excerpts["words"].take(row_idx), np.uint32) for row_idx in pairs.T
        )
        pairs = pairs[_shared_words_upper_bound(*sides) >= self.seeded_words]
        target, source = (_Excerpts(excerpts.take(row_idx)) for row_idx in pairs.T)
        anchors = excerpts["anchors"].take(pairs[:, 0])
        segments = [self._aligned(target, source, anchors)]

        # A passage-length anchor counts as a segment, even if the alignment chose another path.
        is_covered = target.mark(*segments[0].T[:3])
        anchor_pair_idx = parent_indices(arrow.value_lengths(anchors) // 3)
        anchor_rows = np.column_stack(
            [
                anchor_pair_idx,
                arrow.flatten_values(anchors).reshape(-1, 3) + [0, 0, HEAD_WORDS],
            ]
        )
        for pair_idx, target_pos, source_pos, size in anchor_rows[
            anchor_rows[:, -1] >= self.min_words
        ].tolist():
            target_offset = target_pos - target.origins[pair_idx]
            source_offset = source_pos - source.origins[pair_idx]
            if is_covered[target.bounds[pair_idx] : target.bounds[pair_idx + 1]][
                target_offset : target_offset + size
            ].all():
                continue
            words = target.words(pair_idx)[target_offset : target_offset + size]
            if (
                len(words) == size
                and words
                == source.words(pair_idx)[source_offset : source_offset + size]
            ):
                segments.append(
                    [
                        pair_idx,
                        target_pos,
                        target_pos + size,
                        source_pos,
                        source_pos + size,
                        0,
                    ]
                )
        segments = np.vstack(segments)
        pair_idx, *fields = segments[np.argsort(segments[:, 0], kind="stable")].T
        segment_lists = build_struct_lists(
            dict(zip(AlignedSegment._fields, fields)), pair_idx, len(pairs)
        )
        return [
            column.take(np.unique(pair_idx))
            for column in (*target.names, *source.names, segment_lists)
        ]

    def runs(self, rows: pa.RecordBatch) -> list[arrow.Values]:
        """Hash ``min_words`` words at each ``unexplained`` position into ``RUN_SCHEMA`` columns."""
        words = WordBatch(rows["text"], SPACED_WORD)
        endpoints = rows["unexplained"]
        spans = np.vstack(
            [
                parent_indices(arrow.value_lengths(endpoints) // 2),
                arrow.flatten_values(endpoints).reshape(-1, 2).T,
            ]
        )
        row_idx, starts, ends = merge_spans(spans)
        sizes = np.maximum(
            np.minimum(ends, words.counts[row_idx] - self.min_words + 1) - starts, 0
        )
        row_idx, positions = np.repeat(row_idx, sizes), concat_ranges(starts, sizes)
        seeds = _rolling_hashes(words.hashes, self.min_words)[
            words.bounds[row_idx] + positions
        ]
        # Keep the first and last of identical overlapping runs, as found in repetitive text.
        # Those two cover the same words as the whole group.
        group_keys = seeds, positions // self.min_words, row_idx
        order = np.lexsort(group_keys)
        group_bounds = run_offsets(*(column[order] for column in group_keys))
        selected_idx = order[np.union1d(group_bounds[:-1], group_bounds[1:] - 1)]
        return [
            *(
                rows[name].take(row_idx[selected_idx])
                for name in ("doc_id", "text_hash")
            ),
            positions[selected_idx],
            seeds[selected_idx],
        ]

    def regions(self, rows: pa.RecordBatch) -> list[arrow.Values]:
        """Return the start and end positions of the ``open`` regions that remain unmatched.

        A window of ``min_words`` consecutive open words is unmatched if no one passage contains it.
        """
        region_endpoints, window_size = [], self.min_words
        for endpoints, passages in zip(
            rows["open"].to_pylist(), rows["passages"].to_pylist()
        ):
            positions = concat_ranges(np.array(endpoints[::2]), np.diff(endpoints)[::2])
            starts, ends = np.array([[-1, -SEED_WORDS], *sorted(passages or ())]).T
            max_ends = np.maximum.accumulate(ends)[
                np.searchsorted(starts, positions, "right") - 1
            ]
            first_pos = positions[: 1 - window_size]
            last_pos = positions[window_size - 1 :]
            # The last seed of a passage may extend past its end.
            is_unmatched = (last_pos - first_pos < window_size) & (
                last_pos >= max_ends[: len(first_pos)] + SEED_WORDS
            )
            positions = positions[np.convolve(is_unmatched, np.ones(window_size, bool))]
            run_bounds = run_offsets(positions - np.arange(len(positions)))
            region_endpoints.append(
                np.column_stack(
                    [positions[run_bounds[:-1]], positions[run_bounds[1:] - 1] + 1]
                ).ravel()
            )
        return [region_endpoints]
