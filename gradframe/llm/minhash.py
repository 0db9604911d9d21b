"""Near-duplicate detection with circulant MinHash, verified against the full shingle sets.

Documents with identical shingle sets are deduplicated first. The rest are bucketed by LSH band,
and each bucket is verified in tiles of bounded size. A tile emits only the edges needed to preserve
connectivity, so the edge count scales with the number of documents rather than the number of pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradframe import arrow
from gradframe.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    contract_to_stars,
    with_component,
)
from gradframe.llm.ragged import concat_indices, parent_indices, pack_lists, run_offsets
from gradframe.llm.stages import (
    map_groups,
    map_slices,
    row_fingerprint,
    checkpoint,
    text_bytes,
    anti_join,
)
from gradframe.llm.tiles import assign_block, block_and_partners, block_layout
from gradframe.llm.words import GOLDEN_RATIO_64, SPACED_WORD, WordBatch, mix64
from gradframe.runtime import no_broadcast, task_count

# Documents with more shingles than this occupy multiple slots in a block.
SHINGLES_PER_PLACE = 1024
BATCH_ROWS = 2048


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and candidate generation settings for near-duplicate detection.

    With the default bands, the false negative rate exactly at the threshold is five in a million.
    ``block_size`` limits how many documents one task compares and does not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 32
    band_rows: int = 4
    universe_bits: int = 22
    block_size: int = 512
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = WordBatch(texts, SPACED_WORD)
        shingles = words.shingles(self.shingle_words)
        sizes = np.minimum(
            words.counts, np.maximum(words.counts - self.shingle_words + 1, 1)
        )
        sorted_runs = (
            np.sort(shingles[start : start + size])
            for start, size in zip(words.bounds, sizes)
        )
        return [
            np.concatenate([run[:1], run[1:][run[1:] != run[:-1]]])
            for run in sorted_runs
        ]

    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial permutation and the circulant one, which is padded to wrap around."""
        rng = np.random.default_rng(self.seed)
        size = 1 << self.universe_bits
        initial_perm, circulant_perm = (
            rng.permutation(size).astype(np.uint32) for _ in range(2)
        )
        return initial_perm, np.resize(
            circulant_perm, size + self.bands * self.band_rows - 1
        )

    def signatures(
        self,
        sets: list[np.ndarray],
        initial_perm: np.ndarray,
        circulant_perm: np.ndarray,
    ) -> np.ndarray:
        """Compute each set's minimum under ``initial_perm`` followed by each shift of ``circulant_perm``."""
        shifts = sliding_window_view(circulant_perm, self.bands * self.band_rows)
        signatures = np.full((len(sets), shifts.shape[1]), len(initial_perm), np.uint32)
        for signature, shingles in zip(signatures, sets):
            permuted = initial_perm[shingles >> (64 - self.universe_bits)]
            for start in range(0, len(permuted), BATCH_ROWS):
                batch_min = shifts[permuted[start : start + BATCH_ROWS]].min(axis=0)
                np.minimum(signature, batch_min, out=signature)
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to an LSH bucket key."""
        keys = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.band_rows):
            keys = mix64(keys * GOLDEN_RATIO_64 + signatures[:, row :: self.band_rows])
        return keys.view(np.int64)

    def similar_pairs(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs in a tile whose exact Jaccard similarity meets the threshold."""
        sizes = np.array([len(shingles) for shingles in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles)
        doc_freqs = np.diff(run_offsets(shingles[order]))
        doc_idx = parent_indices(sizes)[order[np.repeat(doc_freqs > 1, doc_freqs)]]
        shingle_idx = parent_indices(doc_freqs[doc_freqs > 1])
        overlap = np.zeros((len(sets), len(sets)))
        for start, end in pairwise(run_offsets(shingle_idx // BATCH_ROWS)):
            incidence = np.zeros(
                (shingle_idx[end - 1] - shingle_idx[start] + 1, len(sets)), np.float32
            )
            incidence[
                shingle_idx[start:end] - shingle_idx[start], doc_idx[start:end]
            ] = 1
            overlap += incidence.T @ incidence
        return np.nonzero(
            100 * overlap >= self.min_percent * (sizes[:, None] + sizes - overlap)
        )


def _compute_signatures(texts: DataFrame, method: MinHash) -> DataFrame:
    permutations = texts.sparkSession.sparkContext.broadcast(method.permutations())

    def kernel(batch: pa.RecordBatch) -> list[arrow.Values]:
        sets = method.shingle_sets(batch["text"])
        checksums = np.array(
            [(shingles.sum(), (shingles * shingles).sum()) for shingles in sets]
        )
        return [
            [len(shingles) for shingles in sets],
            pack_lists(checksums, np.arange(len(sets) + 1)),
            method.buckets(method.signatures(sets, *permutations.value)),
        ]

    ddl = "n_shingles bigint, set_hash binary, buckets array<bigint>"
    return arrow.add_columns(texts, kernel, ddl, drop=["text"])


def _find_bucket_members(distinct_docs: DataFrame, method: MinHash) -> DataFrame:
    """Return the members of multi-document buckets, deduplicating buckets with identical members."""
    slots = F.ceil(F.col("n_shingles") / SHINGLES_PER_PLACE).alias("places")
    members = distinct_docs.select(
        "doc_id", slots, F.explode("buckets").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("n"),
        F.min("doc_id").alias("anchor"),
        F.bit_xor(F.xxhash64("doc_id")).alias("membership"),
        F.ceil(F.sum("places") / method.block_size).alias("blocks"),
    )
    by_membership = buckets.filter("n > 1").groupBy("anchor", "membership", "blocks")
    distinct_buckets = by_membership.agg(F.min("bucket").alias("bucket")).drop(
        "membership"
    )
    return members.join(no_broadcast(checkpoint(distinct_buckets)), "bucket")


def _verify_candidates(
    members: DataFrame, tiles: Column, texts: DataFrame, method: MinHash
) -> DataFrame:
    """Shuffle each member's text to the given ``tiles`` of its bucket and find edges within each tile."""

    def kernel(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        ids = arrow.flatten_values(batch["doc_id"])
        sets = method.shingle_sets(batch["text"])
        nodes, parents = [], []
        for start, end in pairwise(offsets):
            left, right = method.similar_pairs(sets[start:end])
            node, parent = contract_to_stars(
                ids[start + left[left < right]], ids[start + right[left < right]]
            )
            nodes.append(node)
            parents.append(parent)
        return concat_indices(nodes), concat_indices(parents)

    tiled = members.join(no_broadcast(texts), "doc_id").withColumn(
        "tile", F.explode(tiles)
    )
    tiled = tiled.select(F.xxhash64("bucket", "tile").alias("tile"), "doc_id", "text")
    return map_groups(
        tiled, ["tile"], kernel, EDGE_SCHEMA, task_count(texts.sparkSession)
    )


def _find_edges_within_blocks(
    members: DataFrame, texts: DataFrame, method: MinHash
) -> DataFrame:
    """Find edges within each block.

    Replicating a bucket's anchor document to all its blocks connects a cluster in linear time.
    """
    tiles = F.when(
        F.col("doc_id") == F.col("anchor"), F.sequence(F.lit(0), F.col("blocks") - 1)
    )
    tiles = tiles.otherwise(F.array(assign_block("blocks", "doc_id")))
    return _verify_candidates(members, tiles, texts, method)


def _filter_cross_component_candidates(docs: DataFrame, method: MinHash) -> DataFrame:
    """Keep documents that share enough shingles with other components for a match to be possible.

    This prunes documents that only share a common passage, without any pairwise comparison.
    """

    def kernel(batch: pa.RecordBatch) -> list[arrow.Values]:
        sets = method.shingle_sets(batch["text"])
        sizes = np.array([len(shingles) for shingles in sets])
        row_idx = parent_indices(sizes)
        shingles = np.concatenate(sets).view(np.int64)
        return [
            batch["doc_id"].take(row_idx),
            batch["component_id"].take(row_idx),
            sizes[row_idx],
            shingles,
        ]

    ddl = "doc_id bigint, component_id bigint, size bigint, shingle bigint"
    shingles = checkpoint(map_slices(docs, kernel, ddl))
    spans_components = (F.min("component_id") < F.max("component_id")).alias("crosses")
    shared_shingles = checkpoint(
        shingles.groupBy("shingle").agg(spans_components).filter("crosses")
    )
    shared_by_doc = shingles.join(
        no_broadcast(shared_shingles), "shingle", "semi"
    ).groupBy("doc_id", "component_id")
    meets_threshold = (100 * F.count("*") >= method.min_percent * F.min("size")).alias(
        "enough"
    )
    return shared_by_doc.agg(meets_threshold).filter("enough").drop("enough")


def _find_edges_between_blocks(
    large_buckets: DataFrame, texts: DataFrame, components: DataFrame, method: MinHash
) -> DataFrame:
    """Find the remaining edges in multi-block buckets; pairs in the largest component need no check."""
    docs = with_component(
        texts.join(no_broadcast(large_buckets), "doc_id", "semi"), "doc_id", components
    )
    members = checkpoint(
        large_buckets.join(
            no_broadcast(_filter_cross_component_candidates(docs, method)), "doc_id"
        )
    )
    layout = block_layout(members, "component_id", F.col("places"), method.block_size)
    members = members.join(
        no_broadcast(checkpoint(layout.filter("other_blocks > 0"))), "bucket"
    )
    block, partners = block_and_partners("doc_id", "component_id")
    # A tile compares all its members, so there is no need to pair a block with itself.
    other_blocks = F.array_remove(partners, block)
    tiles = F.transform(other_blocks, lambda other: F.sort_array(F.array(block, other)))
    return _verify_candidates(members, tiles, texts, method)


def find_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Cluster documents into connected components of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's smallest id) and ``kept``
    for every row; only ``doc_id`` and ``text`` are read. Text shorter than a shingle counts as one
    shingle, and long text is never truncated. Null or blank text never matches. Rows with a null
    id never match either; they are kept with a null component. Rows with the same id share their
    edges and are all returned. Empty input returns an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), text_bytes())
    signatures = checkpoint(_compute_signatures(texts, method))
    is_comparable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    by_shingle_set = signatures.filter(is_comparable).groupBy(
        "set_hash", "n_shingles", "buckets"
    )
    distinct_docs = checkpoint(by_shingle_set.agg(F.min("doc_id").alias("doc_id")))

    members = checkpoint(_find_bucket_members(distinct_docs, method))
    texts = checkpoint(texts.join(no_broadcast(members), "doc_id", "semi").distinct())
    components = connected_components(_find_edges_within_blocks(members, texts, method))
    large_buckets = members.filter("blocks > 1").select("bucket", "doc_id", "places")
    if not large_buckets.isEmpty():
        cross_block_edges = _find_edges_between_blocks(
            large_buckets, texts, components, method
        )
        components = connected_components(components.unionByName(cross_block_edges))

    set_components = with_component(distinct_docs, "doc_id", components).select(
        "set_hash", "component_id"
    )
    component = F.when(is_comparable, F.col("component_id")).otherwise(F.col("doc_id"))
    return signatures.join(no_broadcast(set_components), "set_hash", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Keep one row per :func:`find_near_duplicates` cluster, preserving all columns.

    Rows with the same id and text are also deduplicated.
    """
    key = F.struct(F.col("doc_id").cast("bigint").alias("doc_id"))
    by_id = find_near_duplicates(docs, method).groupBy("doc_id")
    dedup_status = by_id.agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
    dedup_status = checkpoint(dedup_status.filter("NOT kept OR rows > 1"))
    retained_docs = anti_join(docs, key, dedup_status.filter("NOT kept").select(key))
    if dedup_status.filter("kept").isEmpty():
        return retained_docs
    keyed_rows = retained_docs.select(
        row_fingerprint().alias("key"), F.struct("*").alias("row")
    )
    return keyed_rows.dropDuplicates(["key"]).select("row.*")
