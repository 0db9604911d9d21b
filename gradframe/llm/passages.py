"""Exact and near-duplicate passage detection across documents, using collinear chaining.

Each seed is joined to its first occurrence in the corpus, so the number of matches is linear rather
than quadratic in the number of documents sharing a passage. Matches are chained per document, and
only the words around chains with enough nearby matches are fetched from the two texts for
alignment. Spurious matches grow faster than the corpus, so large sets of chains are prefiltered
first, using one byte per word of the source text only.

A passage can be missed when all of its seeds match earlier fragments of it. Three mechanisms
recover such passages. Each junction between two fragments is joined to its own first occurrence.
So is every unexplained run of the minimum passage length, which guarantees that no exact duplicate
of that length is missed. Finally, the search is repeated on regions where matched seeds cover that
length but no passage was found. Each pass matches a seed against more of its earliest occurrences
in those regions, until no regions remain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradframe import arrow
from gradframe.llm.passage_kernels import (
    ALIGNMENT_SCHEMA,
    EXCERPT_SCHEMA,
    CANDIDATE_SCHEMA,
    PROBE_SCHEMA,
    RUN_SCHEMA,
    SKETCH_SCHEMA,
    PassageMatcher,
    cut_excerpts,
    cut_probes,
    sketch_texts,
)
from gradframe.llm.ragged import parent_indices
from gradframe.llm.seeding import PACKED_SCHEMA, match_seeds, seed_places
from gradframe.llm.stages import (
    semi_join,
    map_groups,
    map_slices,
    checkpoint,
    text_bytes,
)
from gradframe.llm.words import SPACED_WORD, WordBatch
from gradframe.operators.numbering import ROW_BITS
from gradframe.runtime import fits_broadcast, no_broadcast, task_count

TEXT_PAIR_KEY = ("doc_id", "text_hash", "source_id", "source_hash")
# Bytes of input text per seed bucket.
BUCKET_BYTES = 2 << 20
WORD_BYTES = 6
# Bytes per chain word across both excerpts, and the target excerpt bytes per task.
EXCERPT_BYTES = 8
TASK_BYTES = 1 << 18
SHORT_LIST = 64
# Seeds are larger than their text, so they are processed in passes to limit disk usage.
MAX_PASSES = 3
# Disk budget for excerpts: a fraction of the corpus size, with a lower bound in bytes.
ROOM_SHARE = 0.5
LEAST_ROOM = 8 << 20
# Each search pass multiplies the number of occurrences a seed is matched against by this factor.
PARTNER_GROWTH = 8


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.union(right), dfs)


def _with_first_occurrence(seeds: DataFrame) -> DataFrame:
    """Join later occurrences of each multi-document ``seed`` to its ``first`` occurrence."""
    occurrence = F.struct(*seeds.drop("seed").columns)
    earliest = seeds.groupBy("seed").agg(
        F.min(occurrence).alias("first"), F.max("doc_id").alias("last")
    )
    earliest = checkpoint(earliest.filter("first.doc_id < last").drop("last"))
    return seeds.join(no_broadcast(earliest), "seed").filter(
        occurrence > F.col("first")
    )


def _find_seed_matches(
    texts: DataFrame, size: int, partners: int
) -> tuple[DataFrame, int]:
    """Return the packed seed matches and a task count for them. Buckets are sized by bytes."""
    n_buckets = math.ceil(size * partners / BUCKET_BYTES)
    matches = []
    n_passes = min(
        MAX_PASSES,
        math.ceil(n_buckets / texts.sparkSession.sparkContext.defaultParallelism),
    )
    n_tasks = min(task_count(texts.sparkSession), math.ceil(n_buckets / n_passes))
    for bucket_range in pairwise(
        n_buckets * i // n_passes for i in range(n_passes + 1)
    ):
        seed_kernel = partial(
            seed_places, buckets=n_buckets, share=range(*bucket_range)
        )
        seeds = map_slices(
            texts.drop("text_hash"), seed_kernel, PACKED_SCHEMA, BUCKET_BYTES
        )
        match_kernel = partial(match_seeds, buckets=n_buckets, partners=partners)
        matches.append(
            checkpoint(
                map_groups(seeds, ["bucket"], match_kernel, PACKED_SCHEMA, n_tasks)
            )
        )
    return _union(matches), n_tasks


def _find_candidates(
    texts: DataFrame, size: int, partners: int, matcher: PassageMatcher
) -> DataFrame:
    matches, n_tasks = _find_seed_matches(texts, size, partners)
    kernel = partial(
        matcher.leads,
        schema=arrow.arrow_schema(CANDIDATE_SCHEMA),
        to_firsts=partners == 1,
    )
    return checkpoint(
        map_groups(matches, ["bucket"], kernel, CANDIDATE_SCHEMA, n_tasks)
    )


def _chains(candidates: DataFrame, max_gap: int) -> DataFrame:
    """Return chains with unique ids, including one from each junction to its first occurrence."""
    direct_chains = candidates.filter("source_id IS NOT NULL").drop(
        "junction", "at", "open", "unexplained"
    )
    junctions = candidates.selectExpr(
        "doc_id", "at", "start", "end", "junction AS seed"
    ).dropna()
    matches = _with_first_occurrence(junctions).filter("doc_id > first.doc_id")
    # Deduplicate nearby junctions on the same diagonal, as they would extend to the same chain.
    dedup_keys = map(
        F.expr, ["doc_id", "first.doc_id", "first.at - at", f"at div {max_gap + 1}"]
    )
    deduplicated = matches.groupBy(*dedup_keys).agg(
        F.min(F.struct(*matches.columns)).alias("one")
    )
    junction_chains = deduplicated.select("one.*").selectExpr(
        *("doc_id", "first.doc_id", "array(at, first.at, 0)"),
        *(
            "greatest(start, 0)",
            "greatest(start - at + first.at, 0)",
            "end",
            "end - at + first.at",
        ),
    )
    return checkpoint(
        direct_chains.union(junction_chains).withColumn(
            "chain", F.monotonically_increasing_id()
        )
    )


def _group_requests_by_document(requests: DataFrame) -> DataFrame:
    """Group requests by ``doc_id``, collecting the remaining columns into ``wanted`` arrays."""
    # Group by chain partition as well, so that no array grows larger than a partition. Short
    # arrays from neighbouring partitions are then merged, so most texts are sliced only once.
    grouped = requests.groupBy(
        "doc_id", F.shiftright("chain", ROW_BITS).alias("partition")
    )
    grouped = grouped.agg(
        F.collect_list(F.struct(*requests.columns[1:])).alias("wanted")
    )
    long_list_key = F.when(F.size("wanted") > SHORT_LIST, F.col("partition"))
    grouped = grouped.groupBy(
        "doc_id", F.expr(f"partition div {SHORT_LIST}"), long_list_key
    )
    return grouped.agg(F.flatten(F.collect_list("wanted")).alias("wanted"))[
        ["doc_id", "wanted"]
    ]


def _extract_excerpts(chains: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract the hashed words around each chain from both texts. The later one has the anchors."""
    target_requests = chains.select("doc_id", "chain", "start", "end", "anchors")
    source_requests = chains.select(
        "source_id", "chain", "source_start", "source_end", F.lit(None)
    )
    requests = _group_requests_by_document(target_requests.union(source_requests))
    return map_slices(
        requests.join(no_broadcast(texts), "doc_id"), cut_excerpts, EXCERPT_SCHEMA
    )


def _count_excerpt_words(chains: DataFrame) -> int:
    return chains.agg(F.sum(F.col("end") - F.col("start"))).first()[0] or 1


def _turns(size: int, disk_budget: float) -> list[Column]:
    """Return one ``doc_id`` hash filter per batch needed to fit ``size`` bytes in the budget."""
    n_batches = math.ceil(size / disk_budget)
    return [F.pmod(F.xxhash64("doc_id"), n_batches) == i for i in range(n_batches)]


def _prefilter_chains(
    chains: DataFrame, texts: DataFrame, turns: list[Column], matcher: PassageMatcher
) -> DataFrame:
    """Use text sketches to keep only the chains whose two excerpts may share enough words."""
    sketches = checkpoint(
        map_slices(texts.drop("text_hash"), sketch_texts, SKETCH_SCHEMA)
    )
    kept_ids = []
    for in_batch in turns:
        requests = chains.filter(in_batch).selectExpr(
            *("source_id AS doc_id", "source_start", "source_end"),
            *("doc_id AS later_id", "chain", "start", "end"),
        )
        probes = map_slices(
            _group_requests_by_document(requests).join(
                no_broadcast(sketches), "doc_id"
            ),
            cut_probes,
            PROBE_SCHEMA,
        )
        rows = probes.unionByName(sketches.filter(in_batch), allowMissingColumns=True)
        sorted_rows = rows.repartition("doc_id").sortWithinPartitions("doc_id", "chain")
        kept_ids.append(
            checkpoint(sorted_rows.mapInArrow(matcher.screen, "chain bigint"))
        )
    return checkpoint(semi_join(chains, F.col("chain"), _union(kept_ids)))


def _aligned(
    chains: DataFrame, texts: DataFrame, disk_budget: float, matcher: PassageMatcher
) -> DataFrame:
    """Align all chains, keeping about ``disk_budget`` bytes of excerpts on disk at a time."""
    n_words = _count_excerpt_words(chains)
    alignments = []
    if exceeds_budget := EXCERPT_BYTES * n_words > disk_budget:
        chains = _prefilter_chains(chains, texts, _turns(n_words, disk_budget), matcher)
        n_words = _count_excerpt_words(chains)
    n_tasks = min(
        task_count(texts.sparkSession), math.ceil(EXCERPT_BYTES * n_words / TASK_BYTES)
    )
    for in_batch in _turns(EXCERPT_BYTES * n_words, disk_budget):
        batch = chains.filter(in_batch)
        doc_ids = batch.select(F.explode(F.array("doc_id", "source_id"))).distinct()
        excerpts = _extract_excerpts(
            batch,
            semi_join(texts, F.col("doc_id"), doc_ids) if exceeds_budget else texts,
        )
        alignments.append(
            checkpoint(
                map_groups(
                    excerpts, ["chain"], matcher.align, ALIGNMENT_SCHEMA, n_tasks
                )
            )
        )
    return _union(alignments)


def _find_missed_repeats(runs: DataFrame, length: int) -> DataFrame:
    """Find unexplained runs that also occur in an earlier document, and merge adjacent ones."""
    matches = _with_first_occurrence(runs).filter("doc_id > first.doc_id")
    matches = matches.selectExpr(
        "doc_id", "text_hash", "first.doc_id", "first.text_hash", "first.at - at", "at"
    ).toDF(*TEXT_PAIR_KEY, "shift", "at")
    diagonal_window = Window.partitionBy(*TEXT_PAIR_KEY, "shift").orderBy("at")
    return (
        matches.withColumn("island", F.col("at") - F.dense_rank().over(diagonal_window))
        .groupBy(*TEXT_PAIR_KEY, "shift", "island")
        .agg(F.min("at").alias("start"), (F.max("at") + length).alias("end"))
        .selectExpr(*TEXT_PAIR_KEY, "start", "end", "start + shift", "end + shift", "0")
    )


def _find_unresolved_texts(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the texts that have ``open`` seeds or ``unexplained`` runs, with their boundaries."""
    boundaries = candidates.select(
        "doc_id", F.posexplode("unexplained"), "unexplained"
    ).filter("pos % 2 = 0")
    # Keep one range per start position, so each array is bounded by the length of its text.
    spans = boundaries.groupBy("doc_id", "col").agg(
        F.expr("max(unexplained[pos + 1]) AS end")
    )
    spans_agg = F.flatten(F.collect_list(F.array("col", "end"))).alias("unexplained")
    open_seeds = candidates.select("doc_id", "open").dropna()
    unresolved = checkpoint(
        spans.groupBy("doc_id")
        .agg(spans_agg)
        .join(no_broadcast(open_seeds), "doc_id", "full")
    )
    unresolved_texts = semi_join(texts, F.col("doc_id"), unresolved.select("doc_id"))
    return checkpoint(unresolved_texts.join(no_broadcast(unresolved), "doc_id"))


def _with_search_regions(
    unresolved: DataFrame, alignments: DataFrame, matcher: PassageMatcher
) -> DataFrame:
    """Return the texts that need another search pass, with the ``regions`` to search."""
    join_keys = ["doc_id", "text_hash"]
    passage_span = F.array(F.array_min("pieces.start"), F.array_max("pieces.end"))
    passages = alignments.groupBy(join_keys).agg(
        F.collect_set(passage_span).alias("passages")
    )
    rows = (
        unresolved.drop("unexplained")
        .dropna(subset="open")
        .join(no_broadcast(passages), join_keys, "left")
    )
    with_regions = arrow.add_columns(
        rows, matcher.regions, "regions array<int>", ["open", "passages"]
    )
    return checkpoint(with_regions.filter(F.size("regions") > 0))


def _run_search_passes(
    texts: DataFrame, matcher: PassageMatcher
) -> Iterator[DataFrame]:
    """Yield aligned segments from the full texts, then from each pass's unresolved regions."""
    partners = 1
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 1
    disk_budget = max(ROOM_SHARE * size, LEAST_ROOM)
    while size:
        candidates = _find_candidates(texts, size, partners, matcher)
        texts = texts.drop("regions")
        alignments = _aligned(
            _chains(candidates, matcher.max_gap), texts, disk_budget, matcher
        )
        yield alignments.select(*TEXT_PAIR_KEY, F.inline("pieces"))
        if candidates.dropna("all", subset=["open", "unexplained"]).isEmpty():
            return
        unresolved = _find_unresolved_texts(texts, candidates)
        if partners == 1:
            runs = map_slices(
                unresolved.dropna(subset="unexplained"), matcher.runs, RUN_SCHEMA
            )
            yield _find_missed_repeats(checkpoint(runs), matcher.min_words)
        texts = _with_search_regions(unresolved, alignments, matcher)
        partners = partners * PARTNER_GROWTH
        # Starts and ends are interleaved, so their alternating sum is the regions' word count.
        n_words = F.aggregate("regions", F.lit(0), lambda acc, boundary: boundary - acc)
        size = WORD_BYTES * (texts.agg(F.sum(n_words)).first()[0] or 0)


def find_repeated_passages(
    docs: DataFrame, matcher: PassageMatcher = PassageMatcher()
) -> DataFrame:
    """Find the aligned segments of every passage duplicated from a document with a smaller id.

    Returns the ids and text hashes in ``TEXT_PAIR_KEY``, ``start``, ``end``, ``source_start``,
    ``source_end`` and ``edits``. Positions are zero-based word offsets with exclusive ends.
    Duplicates within a document are ignored. See :func:`remove_repeated_passages` for edge cases.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64("text").alias("text_hash"),
        text_bytes(),
    )
    return _union(list(_run_search_passes(texts, matcher)))


def _remove_spans(rows: pa.RecordBatch) -> list[arrow.Values]:
    words = WordBatch(rows["whole"].fill_null(b""), SPACED_WORD)
    texts = rows["whole"].to_pylist()
    is_repeated, is_removed = np.zeros((2, len(words)), bool)
    row_indices = parent_indices(arrow.value_lengths(rows["marks"]))
    for offset, mark in zip(
        words.bounds[row_indices], rows["marks"].flatten().to_pylist()
    ):
        is_repeated[offset + mark["start"] : offset + mark["end"]] = True
        is_removed[offset + mark["start"] : offset + mark["end"]] |= mark["later"]
    spans = [[] for _ in texts]
    for i in np.unique(row_indices):
        row_mask = is_removed[words.bounds[i] : words.bounds[i + 1]]
        boundaries = np.flatnonzero(
            np.diff(row_mask, prepend=False, append=False)
        ).tolist()
        spans[i] = list(zip(boundaries[::2], boundaries[1::2]))
        byte_offsets = [
            0,
            *(pos for span in spans[i] for pos in words.byte_range(i, *span)),
            None,
        ]
        texts[i] = b"".join(
            texts[i][a:b] for a, b in zip(byte_offsets[::2], byte_offsets[1::2])
        )
    totals = (
        np.bincount(words.row[mask], minlength=len(rows))
        for mask in (is_repeated, is_removed)
    )
    return [
        words.counts,
        *totals,
        [[dict(start=a, end=b) for a, b in row_spans] for row_spans in spans],
        texts,
    ]


def _join_marks(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """Left-join ``marks``, without shuffling unmarked texts if the marked ids can be broadcast."""
    join_keys = ["doc_id", "text_hash"]
    marked_ids = marks.select("doc_id")
    if not fits_broadcast(marked_ids):
        return rows.join(no_broadcast(marks), join_keys, "left")
    matched, unmatched = (
        rows.join(F.broadcast(marked_ids), "doc_id", how) for how in ("semi", "anti")
    )
    return matched.join(no_broadcast(marks), join_keys, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def remove_repeated_passages(
    docs: DataFrame, matcher: PassageMatcher = PassageMatcher()
) -> DataFrame:
    """Deduplicate passages, keeping each one only in the first document that contains it.

    Returns one row per input row, with ``doc_id``, ``n_words``, ``repeated_words`` (words in
    duplicated passages, whether as source or copy), ``removed_words``, ``removed_spans`` (word
    offsets) and the remaining ``text``. Only ``doc_id`` and ``text`` are read.

    Null texts stay null, and long texts are never truncated. Rows with a null id pass through
    unchanged. Rows that share an id are not compared with each other, and all are returned. Empty
    input produces an empty result.
    """
    passages = checkpoint(find_repeated_passages(docs, matcher))
    duplicate_spans = passages.select(
        "doc_id", "text_hash", "start", "end", F.lit(True).alias("later")
    )
    source_spans = passages.select(
        "source_id", "source_hash", "source_start", "source_end", F.lit(False)
    )
    # Keep one mark per start position, so each array is bounded by the length of its text.
    marks = duplicate_spans.union(source_spans).groupBy(
        "doc_id", "text_hash", "start", "later"
    )
    marks = marks.agg(F.max("end").alias("end")).groupBy("doc_id", "text_hash")
    marks = marks.agg(F.collect_list(F.struct("start", "end", "later")).alias("marks"))
    rows = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.col("text").cast("binary").alias("whole"),
    )
    rows = _join_marks(rows, checkpoint(marks))
    output_schema = (
        "n_words bigint, repeated_words bigint, removed_words bigint, "
        "removed_spans array<struct<start int, end int>>, text binary"
    )
    cleaned = arrow.add_columns(
        rows, _remove_spans, output_schema, drop=["text_hash", "whole", "marks"]
    )
    return cleaned.withColumn("text", F.col("text").cast("string"))
