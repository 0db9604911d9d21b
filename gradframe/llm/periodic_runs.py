"""Detection of periodic runs (consecutive repeats of a phrase) by recursive frequency splitting.

A run spans at least two periods, so each of its words occurs at least twice in it. A segment can
therefore be split at any word that is unique within it, which may make more words unique in the
resulting parts. Ordinary prose is eliminated after a few rounds. Only segments that cannot be split
are scanned, lag by lag. Each text is processed independently, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain, compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradframe import arrow
from gradframe.llm.ragged import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    build_struct_lists,
)

MIN_RUN_WORDS = 12
# Maximum number of vectorized splitting rounds. The few remaining segments are split one by one.
BULK_ROUNDS = 12
WORD_WITH_WHITESPACE_PATTERN = rb"\s*+\S+|\s+"
RESULT_SCHEMA = (
    "n_words bigint, runs array<struct<start int, length int, period int>>, text binary"
)


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the words, returning their ids and the offsets that delimit the texts."""
    tokens = pc.ascii_split_whitespace(
        texts.fill_null(b"").cast(pa.binary()).view(pa.string())
    )
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    token_ids = tokens.flatten().dictionary_encode().indices.to_numpy()
    return (
        token_ids[is_word],
        sizes_to_offsets(is_word)[sizes_to_offsets(arrow.value_lengths(tokens))],
    )


def _find_nearest_occurrences(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each word's previous and next occurrence (out of bounds if none)."""
    sorted_keys = np.sort(words.astype(np.int64) << 32 | np.arange(len(words)))
    repeats = np.flatnonzero(np.diff(sorted_keys >> 32) == 0)
    earlier = sorted_keys[repeats] & 0xFFFFFFFF
    later = sorted_keys[repeats + 1] & 0xFFFFFFFF
    before = np.full(len(words), -1)
    after = np.full(len(words), len(words))
    before[later], after[earlier] = earlier, later
    return before, after


def _split_from_both_ends(
    segments: list[list[int]], before: np.ndarray, after: np.ndarray, min_words: int
) -> Iterator[tuple[int, int]]:
    """Yield stable segments, scanning from both ends so a split is linear in its smaller part."""
    while segments:
        start, end = segments.pop()
        if end - start < min_words:
            continue
        scan_order = (
            pos
            for i in range((end - start + 1) // 2)
            for pos in (start + i, end - 1 - i)
        )
        split_pos = next(
            (pos for pos in scan_order if before[pos] < start and after[pos] >= end),
            None,
        )
        if split_pos is None:
            yield start, end
        else:
            segments += [[start, split_pos], [split_pos + 1, end]]


def find_stable_segments(
    words: np.ndarray, offsets: np.ndarray, min_words: int
) -> np.ndarray:
    """Return the bounds of maximal segments of at least ``min_words`` where every word repeats."""
    before, after = _find_nearest_occurrences(words)
    segments = np.column_stack([offsets[:-1], offsets[1:]])[
        np.diff(offsets) >= min_words
    ]
    stable = []
    while len(segments) and len(stable) < BULK_ROUNDS:
        starts, ends = segments.T
        positions = concat_ranges(starts, ends - starts)
        segment_ids = parent_indices(ends - starts)
        is_unique = (before[positions] < starts[segment_ids]) & (
            after[positions] >= ends[segment_ids]
        )
        needs_split = np.bincount(segment_ids[is_unique], minlength=len(segments)) > 0
        stable.append(segments[~needs_split])
        starts = np.sort(
            np.concatenate([starts[needs_split], positions[is_unique] + 1]),
            kind="stable",
        )
        ends = np.sort(
            np.concatenate([ends[needs_split], positions[is_unique]]), kind="stable"
        )
        segments = np.column_stack([starts, ends])[ends - starts >= min_words]
    remaining = list(_split_from_both_ends(segments.tolist(), before, after, min_words))
    return np.vstack([*stable, np.array(remaining, np.int64).reshape(-1, 2)])


class _PhraseIndex:
    """Prefix-doubling index of all phrases of 1, 2, 4, ... words, for exact span comparison."""

    def __init__(self, words: np.ndarray, max_length: int):
        self._levels = [words]
        for level in range(max_length.bit_length() - 1):
            phrase_ids, width = self._levels[-1], 1 << level
            pairs = phrase_ids[:-width].astype(np.int64) << 32 | phrase_ids[width:]
            self._levels.append(pd.factorize(pairs)[0].astype(np.int32))

    def agreement(
        self, at: np.ndarray, lag: np.ndarray, max_length: np.ndarray, step: int
    ) -> np.ndarray:
        """Return the match length between ``at`` and ``at + lag``, backwards if ``step`` is -1."""
        match_length = np.zeros_like(at)
        for level, phrase_ids in reversed(list(enumerate(self._levels))):
            width = 1 << level
            active = np.flatnonzero(match_length + width <= max_length)
            start = at[active] + (
                match_length[active] if step > 0 else -match_length[active] - width
            )
            match_length[active] += width * (
                phrase_ids[start] == phrase_ids[start + lag[active]]
            )
        return match_length


def _keep_minimal_periods(runs: np.ndarray) -> np.ndarray:
    """Deduplicate runs detected at multiples of their period, keeping the smallest period."""
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[run_offsets(runs[:, 0], runs[:, 1])[:-1]]


def find_periodic_runs(
    words: np.ndarray, segments: np.ndarray, min_words: int
) -> np.ndarray:
    """Return the start, length and period of each run in the segments, sorted by start and period.

    When the lag equals its period, a run has a known minimum number of consecutive matching words.
    Probing at that stride cannot miss it, so all lags of ``n`` words take about ``n ln n`` probes.
    """
    sizes = segments[:, 1] - segments[:, 0]
    original_positions = concat_ranges(segments[:, 0], sizes)
    offsets = sizes_to_offsets(sizes)
    words = words[original_positions]
    max_length = int(sizes.max(initial=0))
    phrase_index = _PhraseIndex(words, max_length)
    results = [np.empty((0, 3), np.int64)]
    for min_lag in (1 << level for level in range((max_length // 2).bit_length())):
        n_lags = np.clip(sizes // 2 - min_lag + 1, 0, min_lag)
        segment_ids = parent_indices(n_lags)
        lag = concat_ranges(min_lag, n_lags)
        stride = np.maximum(lag, min_words - lag)
        n_probes = (sizes[segment_ids] - lag) // stride
        lag_indices = parent_indices(n_probes)
        probes = (
            offsets[segment_ids][lag_indices]
            + concat_ranges(1, n_probes) * stride[lag_indices]
            - 1
        )
        is_match = words[probes] == words[probes + lag[lag_indices]]
        probes = probes[is_match]
        segment_ids = segment_ids[lag_indices[is_match]]
        lag = lag[lag_indices[is_match]]
        start = probes - phrase_index.agreement(
            probes, lag, probes - offsets[segment_ids], -1
        )
        end = (
            probes
            + lag
            + phrase_index.agreement(
                probes, lag, offsets[segment_ids + 1] - lag - probes, 1
            )
        )
        runs = np.column_stack([original_positions[start], end - start, lag])
        results.append(
            _keep_minimal_periods(runs[end - start >= np.maximum(min_words, 2 * lag)])
        )
    runs = _keep_minimal_periods(np.vstack(results))
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse_runs_batch(rows: pa.RecordBatch, min_words: int) -> list[arrow.Values]:
    words, offsets = _encode_words(rows["text"])
    start, length, period = find_periodic_runs(
        words, find_stable_segments(words, offsets, min_words), min_words
    ).T
    row_indices = np.searchsorted(offsets, start, side="right") - 1
    start_counts, end_counts = (
        np.bincount(start + n, minlength=len(words) + 1) for n in (period, length)
    )
    keep_mask = np.cumsum(start_counts - end_counts) == 0
    texts = rows["text"].to_pylist()
    for i in np.unique(row_indices):
        row_mask = [*keep_mask[offsets[i] : offsets[i + 1]].tolist(), True]
        texts[i] = b"".join(
            compress(re.findall(WORD_WITH_WHITESPACE_PATTERN, texts[i]), row_mask)
        )
    runs = {"start": start - offsets[row_indices], "length": length, "period": period}
    return [np.diff(offsets), build_struct_lists(runs, row_indices, len(rows)), texts]


def collapse_periodic_runs(
    docs: DataFrame, min_words: int = MIN_RUN_WORDS
) -> DataFrame:
    """Find every periodic run of words, and keep only the first period of each.

    A run is a maximal periodic span of at least ``min_words`` words and two periods. Its ``period``
    is the smallest lag at which its words match, case-sensitively. Returns one row per input row,
    with ``doc_id``, ``n_words``, ``runs`` (sorted by start and period; they may overlap or nest)
    and ``text``, from which every word in a run after its first period is removed. The whitespace
    preceding a removed word is removed with it.

    Null texts stay null and, like blank texts, have no words or runs. Long texts are never
    truncated. Rows are processed independently, so null ids and duplicate rows pass through. Other
    columns are ignored, and empty input produces an empty result.
    """
    if min_words < 2:
        raise ValueError("a run has at least two words")
    texts = docs.select("doc_id", F.col("text").cast("binary"))
    collapsed = arrow.add_columns(
        texts,
        partial(_collapse_runs_batch, min_words=min_words),
        RESULT_SCHEMA,
        ["text"],
    )
    return collapsed.withColumn("text", F.col("text").cast("string"))


def drop_periodic_repeats(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Replace ``text`` with the text from :func:`collapse_periodic_runs`, without a shuffle.

    All rows are kept, including duplicates, and null texts stay null. Other columns are preserved
    regardless of name and are never serialized to Python. Empty input produces an empty result.
    """
    if min_words < 2:
        raise ValueError("a run has at least two words")

    @F.arrow_udf("binary")
    def collapse_runs(texts: pa.Array) -> pa.Array:
        slices = arrow.split_batch(
            pa.record_batch({"text": texts}), arrow.MAX_SLICE_VALUES
        )
        collapsed = chain.from_iterable(
            _collapse_runs_batch(rows, min_words)[-1] for rows in slices
        )
        return pa.array(collapsed, pa.binary())

    return docs.withColumn(
        "text", collapse_runs(F.col("text").cast("binary")).cast("string")
    )


def summarize_periodic_runs(collapsed: DataFrame) -> DataFrame:
    """Return each document's longest run and SHA-256 digests of its runs and remaining words.

    Ties go to the first run. The four longest-run columns are null for documents with no runs.
    """
    lengths = F.col("runs.length")
    longest_run = F.get(
        "runs", F.array_position(lengths, F.array_max(lengths)).cast("int") - 1
    )
    start, length, period = (
        longest_run[name].cast("bigint") for name in ("start", "length", "period")
    )
    run_lines = F.transform(
        "runs",
        lambda run: F.format_string("%d,%d,%d\n", run.start, run.length, run.period),
    )
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(r"\S+"), 0)
    return collapsed.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.call_function("div", 1000 * length, period).alias("exponent_milli"),
        F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.array_join(words, " "), 256).alias("collapsed_sha256"),
    )
