"""Detect benchmark contamination in documents using a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles, sorted by ascending corpus frequency. A
document can only match a window if it contains a shingle from the prefix of that order, so only
prefixes are joined. Documents emit a shingle and its context words only if it passes a fixed-size
bitmap filter. Document texts are never shuffled, and the benchmark may be of any size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradframe import arrow
from gradframe.llm.ragged import concat_indices, concat_ranges, build_struct_lists
from gradframe.llm.stages import (
    map_slices,
    row_fingerprint,
    checkpoint,
    text_bytes,
    anti_join,
)
from gradframe.llm.words import PLAIN_WORD, WordBatch
from gradframe.operators.joins import lookup
from gradframe.runtime import no_broadcast

SHINGLE_WORDS = 3
BITMAP_BITS = 1 << 26


@dataclass(frozen=True)
class ShingleFilter:
    """A fixed-size (8 MiB) bitmap filter for shingles, with false positives but no false negatives."""

    bitmap: Broadcast
    widths: list[int]

    @classmethod
    def of(cls, shingles: DataFrame, widths: list[int]) -> ShingleFilter:
        """Build a filter from the ``shingle`` column, which holds shingles of the given widths."""
        bits = shingles.select(F.pmod("shingle", BITMAP_BITS).cast("int").alias("bit"))
        bitmasks = bits.groupBy(F.shiftright("bit", 6)).agg(
            F.expr("bit_or(shiftleft(1L, bit % 64))")
        )
        indices, values = (column.to_numpy() for column in bitmasks.toArrow().columns)
        bitmap = np.zeros(BITMAP_BITS // 64, np.int64)
        bitmap[indices] = values
        return cls(shingles.sparkSession.sparkContext.broadcast(bitmap), widths)

    def admit(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and hashes of shingles that pass the filter, in text order."""
        starts, hashes = [], []
        for width in self.widths:
            shingles = words.shingles(width).view(np.int64)
            bitmasks = self.bitmap.value.take((shingles & (BITMAP_BITS - 1)) >> 6)
            matches = np.flatnonzero((bitmasks >> (shingles & 63)) & 1)
            starts.append(matches[words.remaining[matches] >= width])
            hashes.append(shingles[starts[-1]])
        order = np.argsort(concat_indices(starts))
        return concat_indices(starts)[order], concat_indices(hashes)[order]


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the sliding windows of each item, with their words and shingles in text order."""

    def extract_windows(batch: pa.RecordBatch) -> list[pa.Array]:
        words = WordBatch(batch["text"], PLAIN_WORD)
        starts = np.flatnonzero(
            (words.remaining >= window_words) | (words.position == 0)
        )
        sizes = np.minimum(words.remaining[starts], window_words)
        width = min(SHINGLE_WORDS, window_words)
        shingle_counts = np.maximum(sizes - width + 1, 1)
        shingles = words.shingles(width).view(np.int64)[
            concat_ranges(starts, shingle_counts)
        ]
        word_lists = arrow.to_list_array(
            words.strings(concat_ranges(starts, sizes)), sizes
        )
        windows = {
            "words": word_lists,
            "shingles": arrow.to_list_array(shingles, shingle_counts),
        }
        return [build_struct_lists(windows, words.row[starts], len(batch))]

    ddl = "windows array<struct<words array<binary>, shingles array<bigint>>>"
    items = arrow.add_columns(
        benchmark.select("item_id", text_bytes()), extract_windows, ddl, drop=["text"]
    )
    return items.select("item_id", F.inline("windows"))


def _count_corpus_shingles(
    texts: DataFrame, shingle_filter: ShingleFilter
) -> DataFrame:
    def count_shingles(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            shingle_filter.admit(WordBatch(batch["text"], PLAIN_WORD))[1],
            return_counts=True,
        )

    partial_counts = map_slices(
        texts.select("text"), count_shingles, "shingle bigint, n bigint"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("n").alias("n"))


def _select_prefix_shingles(
    shingles: DataFrame, corpus_counts: DataFrame, max_edits: int
) -> DataFrame:
    """Select each window's rarest shingles, one more than its allowed ``edits`` can change."""
    entry = F.struct(F.zeroifnull("n").alias("n"), "shingle", "offset")
    by_window = shingles.join(no_broadcast(corpus_counts), "shingle", "left").groupBy(
        "words"
    )
    allowed_edits = F.least(
        F.lit(max_edits), F.floor((F.size("by_rarity") - 1) / SHINGLE_WORDS)
    )
    prefix = F.slice("by_rarity", 1, (allowed_edits * SHINGLE_WORDS + 1).cast("int"))
    return (
        by_window.agg(F.sort_array(F.collect_list(entry)).alias("by_rarity"))
        .select("words", allowed_edits.alias("edits"), F.inline(prefix))
        .drop("n")
    )


def _build_probes(
    texts: DataFrame, shingle_filter: ShingleFilter, window_words: int
) -> DataFrame:
    """Return each document's candidate shingles, with enough context words to verify a window."""

    def extract_probes(batch: pa.RecordBatch) -> list[arrow.Values]:
        words = WordBatch(batch["text"], PLAIN_WORD)
        starts, shingles = shingle_filter.admit(words)
        row_indices = np.searchsorted(words.bounds, starts, side="right") - 1
        positions = starts - words.bounds[row_indices]
        n_before = np.minimum(positions, window_words - 1)
        sizes = n_before + np.minimum(words.remaining[starts], window_words)
        context = arrow.to_list_array(
            words.strings(concat_ranges(starts - n_before, sizes)), sizes
        )
        probes = {
            "shingle": shingles,
            "position": positions,
            "before": n_before,
            "around": context,
        }
        return [words.counts, build_struct_lists(probes, row_indices, len(batch))]

    probe_ddl = "shingle bigint, position int, before int, around array<binary>"
    ddl = f"n_words bigint, probes array<struct<{probe_ddl}>>"
    return arrow.add_columns(texts, extract_probes, ddl, drop=["text"])


def _aggregate_hits(matches: DataFrame, windows: DataFrame) -> DataFrame:
    """Aggregate matches into ``hit_words`` and ``item_ids`` for each matched ``row``.

    Windows shared by the same set of items form an equivalence class, keyed by the set's size and
    two XOR checksums. A row is joined to a class's items once, however many of its windows match.
    """
    first_hash, second_hash = (
        F.bit_xor(F.xxhash64(F.lit(salt), "item_id")) for salt in (1, 2)
    )
    class_key = F.struct(
        F.count("*").alias("n"), first_hash.alias("first"), second_hash.alias("second")
    )
    classes = checkpoint(windows.groupBy("words").agg(class_key.alias("class")))
    class_items = checkpoint(
        windows.join(no_broadcast(classes), "words")
        .select("class", "item_id")
        .distinct()
    )
    by_row = lookup(matches, classes, ["words"], ["row"], "inner").groupBy("row")
    hit_words = F.array_distinct(F.flatten(F.collect_set("covered"))).alias("hit_words")
    hits = checkpoint(by_row.agg(hit_words, F.collect_set("class").alias("classes")))
    matched_classes = hits.select("row", F.explode("classes").alias("class"))
    items = lookup(matched_classes, class_items, ["class"], ["row"], "inner").groupBy(
        "row"
    )
    items = items.agg(F.collect_set("item_id").alias("item_ids"))
    return hits.drop("classes").join(no_broadcast(items), "row")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, max_edits: int = 0
) -> DataFrame:
    """Find every occurrence of ``window_words`` consecutive words of a benchmark item.

    A shorter item is treated as a single window. Up to ``max_edits`` word substitutions are allowed
    per window, capped so that at least one shingle always stays intact. Returns ``doc_id``,
    ``n_words``, ``hit_words`` (the sorted word positions covered by any match) and ``item_ids``
    (sorted and distinct) for every input row.

    Null or empty text in either input has no words, and texts are never truncated. Rows are
    processed independently, so null ids and duplicate rows are preserved. Duplicate items count
    once; an item with a null id contributes to ``hit_words`` but not ``item_ids``. Other columns are
    ignored. An empty benchmark produces no matches, and empty ``docs`` produces an empty result.
    """
    texts = docs.select("doc_id", text_bytes())
    windows = checkpoint(_build_benchmark_windows(benchmark, window_words).distinct())
    width = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    widths = [row[0] for row in windows.select(width).distinct().collect()]
    shingles = windows.drop("item_id").distinct()
    shingles = shingles.select(
        "words", F.posexplode("shingles").alias("offset", "shingle")
    )
    corpus_counts = _count_corpus_shingles(texts, ShingleFilter.of(shingles, widths))
    prefixes = checkpoint(_select_prefix_shingles(shingles, corpus_counts, max_edits))

    doc_probes = _build_probes(texts, ShingleFilter.of(prefixes, widths), window_words)
    doc_probes = checkpoint(
        doc_probes.withColumn("row", F.monotonically_increasing_id())
    )
    probes = doc_probes.select("row", "n_words", F.inline("probes"))
    window_size = F.size("words")
    start = F.col("position") - F.col("offset")
    aligned = F.slice(
        "around",
        F.greatest(F.col("before") - F.col("offset"), F.lit(0)) + 1,
        window_size,
    )
    n_mismatches = F.size(
        F.array_remove(F.zip_with("words", aligned, lambda a, b: a == b), True)
    )
    matches = (
        lookup(probes, prefixes, ["shingle"], ["row"], "inner")
        .filter(window_size <= F.col("n_words"))
        .filter(start.between(0, F.col("n_words") - window_size))
        .filter(n_mismatches <= F.col("edits"))
        .select(
            "row", "words", F.sequence(start, start + window_size - 1).alias("covered")
        )
    )
    hits = _aggregate_hits(matches, windows)
    hit_columns = (
        F.sort_array(F.coalesce(name, F.array())).alias(name)
        for name in hits.columns[1:]
    )
    return doc_probes.join(no_broadcast(hits), "row", "left").select(
        "doc_id", "n_words", *hit_columns
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, max_edits: int = 0
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    texts = docs.select(row_fingerprint().alias("doc_id"), "text")
    contamination = find_contamination(texts, benchmark, window_words, max_edits)
    return anti_join(
        docs,
        row_fingerprint(),
        contamination.filter(F.size("hit_words") > 0).select("doc_id"),
    )
