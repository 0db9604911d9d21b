"""Seed extraction and matching. Every repeated passage shares a seed with its source.

A seed is a four-word head plus a two-word tail, either contiguous or separated by a one-word gap.
Both variants are generated at every word and match each other, so a seed tolerates a substitution,
insertion or deletion. An alignment starts with a seed if each of its prefixes has fewer than one
edit per four words.

There is one seed position per word, so positions are shuffled as packed binary records, in buckets
that a task sorts one at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from gradframe import arrow
from gradframe.llm.ragged import (
    parent_indices,
    pack_lists,
    concat_ranges,
    run_offsets,
    unpack,
)
from gradframe.llm.words import GOLDEN_RATIO_64, SPACED_WORD, WordBatch, mix64

HEAD_WORDS, SEED_WORDS = 4, 6
# Occurrences of a seed within this many words of each other are aligned in the same excerpt.
TIEBREAK_WORDS = 16
PACKED_SCHEMA = "bucket bigint, records binary"
POSITION_DTYPE = np.dtype(
    [("head", "<u4"), ("next", "<u2"), ("skip", "<u2"), ("at", "<i4"), ("doc", "<i8")]
)
# ``open`` marks a position that has not yet been paired with all other occurrences of its seed.
MATCH_DTYPE = np.dtype(
    [
        ("doc", "<i8"),
        ("here", "<i4"),
        ("open", "?"),
        ("source", "<i8"),
        ("there", "<i4"),
    ]
)


def _pack_by_bucket(
    records: np.ndarray, bucket_ids: np.ndarray, buckets: int
) -> list[arrow.Values]:
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable")
    offsets = run_offsets(bucket_ids[order])
    return [bucket_ids[order[offsets[:-1]]], pack_lists(records.take(order), offsets)]


def _positions_in_regions(regions: pa.Array, words: WordBatch) -> np.ndarray:
    row_idx, (start, end) = (
        parent_indices(arrow.value_lengths(regions) // 2),
        arrow.flatten_values(regions).reshape(-1, 2).T,
    )
    sizes = np.minimum(end, words.counts[row_idx]) - start - SEED_WORDS + 1
    return concat_ranges(words.bounds[row_idx] + start, np.maximum(sizes, 0))


def seed_places(rows: pa.RecordBatch, buckets: int, share: range) -> list[arrow.Values]:
    """Return packed ``POSITION_DTYPE`` records, bucketed by head hash, for buckets in ``share``.

    If the batch has a ``regions`` column, seeds are extracted only from those regions.
    """
    words = WordBatch(rows["text"], SPACED_WORD)
    hashes = np.append(words.hashes, np.zeros(HEAD_WORDS - 1, np.uint64))
    bigrams = hashes[:-1] * GOLDEN_RATIO_64 + hashes[1:]
    heads = mix64(bigrams[:-2] * GOLDEN_RATIO_64 * GOLDEN_RATIO_64 + bigrams[2:])
    bucket_ids = (heads >> 32) * np.uint64(buckets) >> 32
    in_range = (bucket_ids >= share.start) & (bucket_ids < share.stop)
    starts = (
        _positions_in_regions(rows["regions"], words)
        if "regions" in rows.schema.names
        else None
    )
    starts = np.flatnonzero(in_range) if starts is None else starts[in_range[starts]]
    row_idx = parent_indices(np.diff(starts.searchsorted(words.bounds)))
    remaining = words.bounds[row_idx + 1] - starts
    starts, row_idx, remaining = (
        column[remaining >= SEED_WORDS] for column in (starts, row_idx, remaining)
    )
    positions = np.empty(len(starts), POSITION_DTYPE)
    positions["head"], positions["next"] = heads[starts], mix64(
        bigrams[starts + HEAD_WORDS]
    )
    positions["skip"] = mix64(bigrams[starts + HEAD_WORDS + (remaining > SEED_WORDS)])
    positions["doc"], positions["at"] = (
        arrow.flatten_values(rows["doc_id"])[row_idx],
        starts - words.bounds[row_idx],
    )
    return _pack_by_bucket(positions, bucket_ids[starts], buckets)


def _group_repeated_seeds(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the position indices of each repeated seed in corpus order, and the group offsets."""
    by_head = np.sort(
        positions["head"].astype(np.int64) << 32 | np.arange(len(positions))
    )
    sizes = np.diff(run_offsets(by_head >> 32))
    candidates = np.sort(by_head[np.repeat(sizes > 1, sizes)] & 0xFFFFFFFF)
    candidates = candidates[
        np.lexsort((positions["at"][candidates], positions["doc"][candidates]))
    ]
    positions = positions.take(candidates)

    gapped_idx = np.flatnonzero(positions["skip"] != positions["next"])
    pos_idx = np.concatenate([np.arange(len(positions)), gapped_idx])
    tails = np.concatenate([positions["next"], positions["skip"][gapped_idx]])
    seeds = pa.array(
        positions["head"][pos_idx].astype(np.int64) << 16 | tails
    ).dictionary_encode()
    by_seed = np.sort(seeds.indices.to_numpy().astype(np.int64) << 32 | pos_idx)
    sizes = np.diff(run_offsets(by_seed >> 32))
    repeated = by_seed[np.repeat(sizes > 1, sizes)]
    return candidates[repeated & 0xFFFFFFFF], run_offsets(repeated >> 32)


def _running_argmax_by_seed(seed_ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each run of nearby occurrences, return the index of its seed's longest run so far."""
    max_offsets = run_offsets(np.maximum.accumulate(seed_ids << 32 | sizes))
    return np.repeat(max_offsets[:-1], np.diff(max_offsets))


def match_seeds(
    rows: pa.RecordBatch, _: np.ndarray, buckets: int, partners: int
) -> list[arrow.Values]:
    """Pair each occurrence of a cross-document seed with the seed's first ``partners`` occurrences.

    In repetitive text, nearby occurrences of a seed form a run that counts as one partner. If
    ``partners > 1``, occurrences after the first in a run are paired with the longest run in an
    earlier document, which subsumes the shorter ones. Returns packed ``MATCH_DTYPE`` records,
    bucketed by the later document.
    """
    positions = unpack(rows["records"], POSITION_DTYPE)[0]
    pos_idx, offsets = _group_repeated_seeds(positions)
    doc_ids = positions["doc"][pos_idx]
    sizes = np.diff(offsets)
    first = np.repeat(offsets[:-1], sizes)
    last = np.repeat(offsets[1:] - 1, sizes)
    exceeds_gap = np.diff(positions["at"][pos_idx], prepend=0) > TIEBREAK_WORDS
    run_starts = run_offsets(first, doc_ids, np.cumsum(exceeds_gap))
    doc_starts = run_offsets(first, doc_ids)
    run_ids = parent_indices(np.diff(run_starts))
    idx = np.arange(len(pos_idx))
    first_run_in_doc = np.repeat(run_ids[doc_starts[:-1]], np.diff(doc_starts))
    num_prior_runs = first_run_in_doc - run_ids[first]
    source_run = run_ids[first]
    num_matches = np.clip(num_prior_runs, idx > first, partners) * (
        doc_ids[first] < doc_ids[last]
    )
    is_open = run_ids - source_run >= partners
    if partners > 1:
        is_repeat = idx > run_starts[run_ids]
        longest_run = _running_argmax_by_seed(
            first[run_starts[:-1]], np.diff(run_starts)
        )
        num_matches[is_repeat], is_open[is_repeat] = (
            num_prior_runs[is_repeat] > 0,
            False,
        )
        source_run[is_repeat] = longest_run[first_run_in_doc[is_repeat] - 1]
    target_idx = parent_indices(num_matches)
    source_idx = run_starts[concat_ranges(source_run, num_matches)]
    # Deduplicate pairs: both seed variants of a position usually match the same source position.
    pairs = np.sort(
        pos_idx[target_idx] << 32 | pos_idx[source_idx] << 1 | is_open[target_idx]
    )
    pairs = pairs[run_offsets(pairs >> 1)[1:] - 1]
    target = positions.take(pairs >> 32)
    source = positions.take((pairs & 0xFFFFFFFF) >> 1)
    fields = target["doc"], target["at"], pairs & 1, source["doc"], source["at"]
    matches = np.rec.fromarrays(fields, dtype=MATCH_DTYPE)
    return _pack_by_bucket(
        matches, mix64(target["doc"].astype(np.uint64)) % np.uint64(buckets), buckets
    )
